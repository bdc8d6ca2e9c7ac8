import hashlib
import random
import re

from starloom.llm import repeated_windows
from starloom.llm.repeated_windows import drop_repeated_passages, drop_repeated_passages_query


def brute_force(rows, width):
    """Words kept of each document, comparing every window as a tuple of words."""
    words = [(key if key is not None else float("inf"), re.findall(r"[^ \t-\r]+", text or "")) for key, text in rows]
    first = {}
    for key, w in words:
        for k in range(len(w) - width + 1):
            window = tuple(w[k : k + width])
            first[window] = min(first.get(window, (key, k)), (key, k))
    out = []
    for key, w in words:
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k : k + width])] < (key, k):
                gone.update(range(k, k + width))
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def test_odd_rows(spark, monkeypatch):
    random.seed(2)
    word = lambda: random.choice("a b c d é ff gg".split())
    passage = " ".join(f"p{k}" for k in range(30))
    texts = [None, "", " ", "one", "x y " * 40, passage, f"start {passage}\n\nend", passage.replace(" ", "\t"), "z " * 9000]
    texts += [" ".join(word() for _ in range(random.randrange(90))) for _ in range(60)]
    texts += [f"{random.random()} {passage} {random.random()} {random.random()}" for _ in range(300)]
    ids = random.sample(range(-500, 500), len(texts))
    rows = [*zip(ids, texts, strict=True), (None, passage), (ids[6], texts[6]), (ids[6], "other text " * 15)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, doc int").repartition(3)
    for width, share in ((20, 1e-4), (5, 1e-4), (20, 1.0)):
        monkeypatch.setattr(repeated_windows, "HOT_SHARE", share)
        got = drop_repeated_passages(docs, width=width).collect()
        expected = [(key, *r) for (key, _), r in zip(rows, brute_force(rows, width), strict=True)]
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_documents(spark, sf_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    expected = {(key, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for (key, _), (n, gone, kept) in zip(rows, brute_force(rows, 20), strict=True)}
    assert {tuple(r) for r in drop_repeated_passages_query(spark, sf_dir).collect()} == expected

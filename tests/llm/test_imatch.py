import hashlib
import re
from collections import Counter

import pytest

from starloom.llm.imatch import Band, band_lexicon, edited_fingerprints, edited_fingerprints_query


def edited_texts(rows):
    """The text with its last third replaced by the start of the next document, descending ids."""
    rows = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    out = {}
    for k, (key, text) in enumerate(rows):
        text, other = text or "", rows[(k + 1) % len(rows)][1] or ""
        third = len(text) // 3
        out[key] = text[: len(text) - third] + other[:third]
    return out


def check(rows, out):
    edited = edited_texts(rows)
    texts = dict(rows)
    assert len(out) == len(rows)
    prints = {}
    for r in out:
        assert r.n_chars == len(texts[r.doc_id] or "")
        assert r.edited_sha256 == hashlib.sha256(edited[r.doc_id].encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert prints.setdefault(texts[r.doc_id] or "", r.fingerprint) == r.fingerprint
        assert prints.setdefault(edited[r.doc_id], r.edited_fingerprint) == r.edited_fingerprint


def test_odd_rows(spark):
    rows = [(7, "eine kleine übung"), (3, None), (5, ""), (None, "no id here"), (2, "x " * 30000), (9, "eine kleine übung"), (-1, "日本語のテキスト")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, fingerprint string")
    check(rows, edited_fingerprints(docs.unionAll(docs.where("doc_id = 7"))).collect())
    assert edited_fingerprints(docs.limit(0)).count() == 0
    assert edited_fingerprints(docs.where("doc_id = 7")).first().near_next == 1


def test_documents(spark, sf_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    out = edited_fingerprints_query(spark, sf_dir)
    assert "Python" not in out._jdf.queryExecution().toString()
    out = out.collect()
    check(rows, out)
    assert sum(r.near_edited > r.near_next for r in out) > 0.9 * len(out)


def test_likeness_equals_that_of_plain_term_sets(spark, tiny_dir):
    docs, band = spark.read.parquet(f"{tiny_dir}/documents.parquet"), Band()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    terms = lambda text: {"", *re.split(r"[ \t-\r]+", text.lower())}
    frequency = Counter(t for text in texts.values() for t in terms(text))
    codes = {r.term: r.code for r in band_lexicon(docs, len(texts), band).collect()}
    assert set(codes) == {t for t, n in frequency.items() if t == "" or band.lowest * len(texts) <= n <= band.highest * len(texts)}

    def parts(text):
        own = terms(text)
        sets = [frozenset(t for t in own if codes.get(t, 0) >> bit & 1) for bit in range(band.chains * band.levels)]
        return sets if any(sets[: band.chains]) else [frozenset(own), *sets[1:]]

    def likeness(a, b):
        pairs = [(x, y) for x, y in zip(parts(a), parts(b), strict=True) if x or y]
        return sum(x == y for x, y in pairs) / max(len(pairs), 1)

    edited, down = edited_texts(list(texts.items())), sorted(texts, reverse=True)
    after = dict(zip(down, [*down[1:], down[0]], strict=True))
    for r in edited_fingerprints(docs, band).collect():
        assert r.near_edited == pytest.approx(likeness(texts[r.doc_id], edited[r.doc_id]))
        assert r.near_next == pytest.approx(likeness(texts[r.doc_id], texts[after[r.doc_id]]))

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import jaccard_join
from starloom.llm.jaccard_join import common_among, common_shingles, drop_similar, joined, shingle_sets, signatures, similar_documents_query, similar_texts
from starloom.llm.text_arrays import text_chunks


def brute_force(rows, width, percent):
    """Component and number of links of each document over all pairs with similar shingle sets."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\v", " ").split()
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    label, links = list(range(len(rows))), [0] * len(rows)

    def find(a):
        while label[a] != a:
            a = label[a]
        return a

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b])):
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[find(a)] = find(b)
                    links[a] += 1
                    links[b] += 1
    smallest = {}
    for k, (key, _) in enumerate(rows):
        smallest[find(k)] = min(smallest.get(find(k), key), key)
    return {(key, len(sets[k]), smallest[find(k)], links[k]) for k, (key, _) in enumerate(rows)}


def edited(words, edits):
    words = list(words)
    for _ in range(edits):
        words[random.randrange(len(words))] = f"new{random.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(1)
    for n in [*range(5, 60), 200, 900] * 8:
        base = rng.integers(0, 1 << 44, n, dtype=np.uint64)
        lost = int(rng.integers(0, n - percent * n // 100 + 1))
        other = np.append(base[lost:], rng.integers(0, 1 << 44, int(rng.integers(0, 3)), dtype=np.uint64))
        both = [np.unique(base), np.unique(other)]
        same = len(np.intersect1d(*both))
        if 100 * same >= percent * len(np.union1d(*both)) and same < len(both[0]) + len(both[1]) - same:
            keys, owner = signatures(np.concatenate(both), np.cumsum([0, *map(len, both)]), percent)
            assert len(np.intersect1d(keys[owner == 0], keys[owner == 1]))


def test_components_with_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 20)
    random.seed(4)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one TWO"), (905, "one"), (906, "x y z"), (907, "é y Z")]
    for group in range(6):
        base = [f"w{random.randrange(5000)}" for _ in range(60 + 40 * group)]
        rows += [(1000 * group + 7 * k % 101, edited(base, random.randrange(6))) for k in range(50 if group == 2 else 12)]
    rows += [(7000 + k, "the same line again " * 9) for k in range(40)] + [(8000, "long text here " * 20000), (8001, "long text here " * 20000)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, node string").repartition(3)
    for width, percent in ((3, 90), (5, 80)):
        got = {tuple(r) for r in similar_texts(docs, width=width, percent=percent).select("doc_id", "n_shingles", "component_id", "n_links").collect()}
        assert got == brute_force(rows, width, percent)
    left = drop_similar(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(key for key, n, first, _ in brute_force(rows, 5, 80) if key == first or not n)
    assert similar_texts(docs.limit(0)).count() == 0
    nulls = similar_texts(spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id) for r in nulls.collect()) == [(0, 3), (3, 3), (3, 3)]


def test_documents(spark, sf_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    assert {tuple(r) for r in similar_documents_query(spark, sf_dir).select("doc_id", "n_shingles", "component_id", "n_links").collect()} == brute_force(rows, 3, 90)


def test_chunks_do_not_change_the_sets():
    texts = ["a b c d", None, "a b c d e", "", "q"]
    whole = [shingle_sets(d, o, 3) for _, _, d, o in text_chunks(pa.array(texts))]
    parts = [shingle_sets(d, o, 3) for _, _, d, o in text_chunks(pa.array(texts), 1)]
    assert np.concatenate([f for f, _ in parts]).tolist() == whole[0][0].tolist()


def test_similar_sets_share_a_signature_whatever_is_common():
    rng = np.random.default_rng(4)
    for size in (3, 12, 60, 400):
        for share in (0.0, 0.3, 1.0):
            first = np.unique(rng.integers(1, 1 << 40, size, dtype=np.uint64))
            changed = int(len(first) * 0.2 / 1.8)  # leaves eight tenths in common
            second = np.unique(np.append(first[changed:], rng.integers(1, 1 << 40, changed, dtype=np.uint64)))
            common = np.unique(rng.choice(first, int(len(first) * share), replace=False))
            keys, owner = signatures(np.append(first, second), np.array([0, len(first), len(first) + len(second)]), 80, common)
            assert set(keys[owner == 0].tolist()) & set(keys[owner == 1].tolist())


def test_shared_notice_does_not_bring_strangers_together():
    rng = np.random.default_rng(9)
    notice = np.unique(rng.integers(1, 1 << 40, 40, dtype=np.uint64))
    sets = [np.unique(np.append(notice, rng.integers(1, 1 << 40, 200, dtype=np.uint64))) for _ in range(60)]
    begins = np.append(0, np.cumsum([len(s) for s in sets]))
    moved = lambda common: len(joined(*[x.astype(np.uint64) for x in signatures(np.concatenate(sets), begins, 80, common)])[2])
    assert moved(None) > 30 and moved(notice) == 0


def test_common_shingles_are_counted_over_all_texts(spark):
    own = F.concat_ws(" ", *[F.concat(F.lit(c), "id") for c in "abc"])
    notice = F.when(F.col("id") % 5000 == 7, " all rights reserved").when(F.col("id") % 10_000 == 8, " some rights reserved").otherwise("")
    texts = spark.range(60_000).select(F.concat(own, notice).alias("_text"))  # 12 texts have the first notice, 6 the second
    of = lambda text: shingle_sets(*[x for x in text_chunks(pa.array([text]))][0][2:], 3)[0]
    marks = common_shingles(texts, 3)
    assert common_among(of("All rights reserved"), marks).tolist() == of("all rights reserved").tolist()
    assert not len(common_among(of("some rights reserved"), marks)) and not len(common_among(of("a5 b5 c5"), marks))


def test_sets_that_share_single_shingles_stay_apart():
    rng = np.random.default_rng(5)
    own = rng.integers(1, 1 << 40, (400, 60), dtype=np.uint64)
    own[:, ::3] = rng.integers(1, 3000, (400, 20), dtype=np.uint64)  # a few sets share each of these
    sets = [np.unique(s) for s in own]
    keys, owner = signatures(np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets])), 80)
    assert len(joined(keys, owner.astype(np.uint64))[2]) < 20

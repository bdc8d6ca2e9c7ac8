import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm.ppm_score import ORDER, PAIR, ByteTrie, _common_contexts, _sequences, score_texts, text_scores_query


def plain_ppm(training, text):
    """Byte by byte with sets of excluded bytes, as the method is usually told."""
    follow = defaultdict(Counter)
    for t, times in Counter(training).items():
        t = b"\0" * ORDER + t + b"\0"
        for k in range(ORDER, len(t)):
            for n in range(ORDER + 1):
                follow[t[k - n : k]][t[k]] += times
    total, text = 0.0, b"\0" * ORDER + text + b"\0"
    for k in range(ORDER, len(text)):
        excluded = set()
        for n in range(ORDER, -1, -1):
            seen = {b: c for b, c in follow[text[k - n : k]].items() if b not in excluded}
            if not seen:
                continue
            whole = 2 * sum(seen.values())
            if text[k] in seen:
                total += math.log10((2 * seen[text[k]] - 1) / whole)
                break
            total += math.log10(len(seen) / whole)
            excluded |= set(seen)
        else:
            total -= math.log10(256 - len(excluded))
    return total


def trie_of(texts):
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    return ByteTrie(*np.unique(_sequences(data, offsets), return_counts=True))


def test_table_lookups_equal_the_plain_method():
    random.seed(8)
    texts = ["".join(random.choices("abcd e", k=random.randrange(60))).encode() for _ in range(30)]
    trie = trie_of(texts)
    for text in [b"", b"abcd", b"xyz abc", "é".encode(), *["".join(random.choices("abcdefg ", k=40)).encode() for _ in range(50)]]:
        got = trie.log10(_sequences(np.frombuffer(text, np.uint8), np.array([0, len(text)]))).sum()
        assert got == pytest.approx(plain_ppm(texts, text))


def test_all_bytes_together_have_probability_one():
    trie = trie_of([b"some words and some more words", b"and then"])
    for before in (b"some", b"\0\0\0\0", b"d th", b"qqqq", b"xx w"):
        ahead = int.from_bytes(before, "big") << 8
        assert (10 ** trie.log10(np.array([ahead + b for b in range(256)], np.uint64))).sum() == pytest.approx(1)


def base_scores(rows):
    words = lambda t: [*re.findall(r"[^ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in t or "")), None]
    out = {key: zlib.crc32(("" if key is None else str(key)).encode()) % 7 == 2 for key, _ in rows}
    counts = Counter(w for key, t in rows if not out[key] for w in words(t))
    n = sum(counts.values())
    score = lambda t: sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in words(t))
    return {key: (out[key], len(words(t)), sum(w in counts for w in words(t)), n, score(t)) for key, t in rows}


def check(rows, got):
    expected = base_scores(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == expected[r.doc_id][:4]
        assert r.base_score == pytest.approx(expected[r.doc_id][4]) and r.score <= 0


def test_odd_rows(spark):
    rows = [(k, t) for k, t in enumerate([None, "", " ", "A a\tb", "é É", "b " * 50000, *["some words"] * 20])] + [(None, "x")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, block int").repartition(2)
    check(rows, score_texts(docs).collect())
    assert score_texts(docs.limit(0)).count() == 0


def test_rare_sequences_count_in_a_large_corpus(spark):
    random.seed(3)
    rare = ["".join(random.choices("abcdefgh ", k=40)) for _ in range(60)]
    rows = [*enumerate(rare), *((k, "the same common line " * 5) for k in range(100, 30000))]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 110").collect()
    training = [t.encode() for k, t in rows if zlib.crc32(str(k).encode()) % 7 != 2]
    assert len({r.held_out for r in got}) == 2
    for r in got:
        assert r.score == pytest.approx(plain_ppm(training, dict(rows)[r.doc_id].encode()))


def test_bytes_spread_over_rare_contexts_keep_their_counts(spark):
    random.seed(5)
    spread = ["".join(random.choices("abcdefghijklm", k=4)) + "q" + random.choice("uvw") for _ in range(400)]
    rows = [*enumerate(spread), *((k, "the same common line " * 5) for k in range(1000, 30000))]
    asked = next(k for k in range(400, 1000) if zlib.crc32(str(k).encode()) % 7 == 2)
    rows.append((asked, "nnnnq line qv"))
    training = [t.encode() for k, t in rows if zlib.crc32(str(k).encode()) % 7 != 2]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where(f"doc_id = {asked}").first()
    assert got.held_out and got.score == pytest.approx(plain_ppm(training, b"nnnnq line qv"))


def test_common_pairs_are_split_and_score_the_same(spark):
    random.seed(7)
    rows = [(k, "".join(random.choices("abc", [6, 3, 1], k=random.randrange(1, 30)))) for k in range(300)] + [(300, "abxba"), (301, "xabab")]
    training = [t.encode() for k, t in rows if zlib.crc32(str(k).encode()) % 7 != 2]
    pairs, times = np.unique(np.concatenate([_sequences(np.frombuffer(t, np.uint8), np.array([0, len(t)])) & PAIR for t in training]), return_counts=True)
    common = np.flatnonzero(_common_contexts(pairs.astype(np.int64), times, 8))
    assert int.from_bytes(b"aa", "big") in common and 0 < len(common) < 8
    for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r.score == pytest.approx(plain_ppm(training, dict(rows)[r.doc_id].encode()))


def test_held_out_documents_take_under_three_bits_a_byte(spark, sf_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    got = text_scores_query(spark, sf_dir).collect()
    check(rows, got)
    size = {key: len(t.encode()) + 1 for key, t in rows}
    unseen = [r for r in got if r.held_out]
    assert -sum(r.score for r in unseen) / math.log10(2) < 3 * sum(size[r.doc_id] for r in unseen)

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starloom.llm.two_fit_packing import pack_pieces, packed_documents_query, plan_sequences, token_pieces, vocabulary_path


def check_places(placed, room):
    """Every sequence is filled from 0 without gaps or overlaps; returns how many there are."""
    sequences = defaultdict(list)
    for length, sequence, offset in placed:
        sequences[sequence].append((offset, length))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= room
    return len(sequences)


def test_documents_packed_whole(spark, sf_dir):
    library = Tokenizer.from_file(vocabulary_path())
    expected = {}
    for doc in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect():
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected[doc.doc_id, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    got = packed_documents_query(spark, sf_dir).collect()
    assert len(got) == len(expected)
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == expected
    sequences = check_places([(r.length, r.sequence_id, r.offset) for r in got], 2048)
    assert sequences <= -(-sum(r.length for r in got) // 2048) + 1


def test_two_pieces_replace_the_shortest():
    # Greedy filling takes 6 and 3; 2 and 2 fill the gap that the 3 leaves.
    count = np.zeros(11, np.int64)
    count[[6, 3]], count[2] = 1, 2
    plan = list(zip(*plan_sequences(count, 10), strict=True))
    assert sorted((length, sequence, each) for length, _, each, sequence, _ in plan) == [(2, 0, 2), (3, 1, 1), (6, 0, 1)]


def test_random_lengths_need_few_sequences():
    rng = np.random.default_rng(3)
    for low, high, room in ((1, 60, 100), (20, 45, 100), (51, 100, 100), (1, 2048, 2048)):
        count = np.bincount(rng.integers(low, high + 1, 3000), minlength=room + 1)
        lengths, firsts, each, sequences, offsets = plan_sequences(count, room)
        placed = []
        for n in np.flatnonzero(count):
            rows = np.flatnonzero(lengths == n)
            ends = np.append(firsts[rows][1:], count[n])
            assert firsts[rows][0] == 0
            for k, end in zip(rows, ends, strict=True):
                placed += [(n, sequences[k] + i // each[k], offsets[k] + i % each[k] * n) for i in range(end - firsts[k])]
        total = int((count * np.arange(room + 1)).sum())
        assert len(placed) == 3000
        long = int(count[room // 2 + 1 :].sum())  # no two of these share a sequence
        assert check_places(placed, room) <= 1.06 * max(-(-total // room), long) + 1


def test_odd_documents(spark):
    library = Tokenizer.from_file(vocabulary_path())
    texts = [None, "", " \t\n", "É́ é<|endoftext|>x ", "Don't 12345 ΑΣ Σ x\u0085y", "word " * 9000, "same", "same", "x" * 5000]
    frame = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, offset int")
    rows = token_pieces(frame, vocabulary_path(), ["doc_id", "offset"]).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found[r.doc_id]) and r.offset == 7
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert [found[k] for k in range(len(texts))] == [[*library.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    assert token_pieces(frame, vocabulary_path(), ["doc_id"], end_id=None).where("doc_id < 3").count() == 0


def test_pieces_without_a_place(spark):
    rows = [("a", 3), ("a", 3), ("b", None), ("c", 0), ("d", 11), (None, 10)]
    frame = spark.createDataFrame(rows, "offset string, length int").repartition(3)
    got = pack_pieces(frame, 10).collect()
    placed = [r for r in got if r.sequence_id is not None]
    assert len(got) == 6 and sorted(r.length for r in placed) == [3, 3, 10]
    assert check_places([(r.length, r.sequence_id, r.offset) for r in placed], 10) == 2
    assert pack_pieces(frame.limit(0), 10).count() == 0

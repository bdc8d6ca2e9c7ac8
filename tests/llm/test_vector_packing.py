import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starloom.llm.byte_bpe import vocabulary_path
from starloom.llm.vector_packing import Limits, pack_texts, packed_documents_query


def check(pieces, expected, limits):
    """Every id of every example lies in one piece, and every sequence keeps the limits without gaps."""
    sequences, examples = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        examples[p.doc_id].append(p)
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        assert at <= limits.tokens and len(parts) <= limits.segments and sum(p.loss_tokens for p in parts) <= limits.loss_tokens
    for key, ids in expected.items():
        parts = sorted(examples[key], key=lambda p: p.start)
        assert [p.start for p in parts] == np.cumsum([0, *[p.length for p in parts]])[:-1].tolist()
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in parts]).tolist() == ids
        assert {p.example_tokens for p in parts} == {len(ids)}
    return sequences


def test_instruction_examples_keep_all_limits(spark):
    library = Tokenizer.from_file(vocabulary_path())
    rows = [(k, "why is this so " * (k % 7), "because it is " * (k * k % 90), 1) for k in range(400)]  # made up for the test
    limits = Limits(tokens=256, segments=6, loss_tokens=120, shortest_cut=4)
    frame = spark.createDataFrame(rows, "doc_id long, q string, text string, ids int").repartition(2)
    pieces = pack_texts(frame, vocabulary_path(), ["doc_id", "ids"], prompt="q", limits=limits).collect()
    encode = lambda t: library.encode(t, add_special_tokens=False).ids
    expected = {k: encode(q) + encode(t) + [1] for k, q, t, _ in rows}
    sequences = check(pieces, expected, limits)
    loss = sum(len(encode(t)) + 1 for _, _, t, _ in rows)
    assert sum(p.loss_tokens for p in pieces) == loss
    assert len(sequences) <= 1.1 * loss / limits.loss_tokens + 4


def test_nulls_long_texts_and_empty_tables(spark):
    library = Tokenizer.from_file(vocabulary_path())
    rows = [(1, None), (2, ""), (None, "x"), (4, "long text " * 9000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    expected = {k: library.encode(t or "", add_special_tokens=False).ids + [1] for k, t in rows}
    check(pack_texts(frame, vocabulary_path(), ["doc_id"]).collect(), expected, Limits())
    assert pack_texts(frame.limit(0), vocabulary_path(), ["doc_id"]).count() == 0


def test_documents_leave_little_padding(spark, sf_dir):
    pieces = packed_documents_query(spark, sf_dir)
    tokens, sequences = pieces.selectExpr("sum(length)", "count(distinct sequence_id)").first()
    assert tokens >= 0.99 * 2048 * sequences
    assert pieces.where("start = 0").count() == spark.read.parquet(f"{sf_dir}/documents.parquet").count()


def test_pieces_hold_the_ids_of_whole_documents(spark, tiny_dir):
    library = Tokenizer.from_file(vocabulary_path())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    ids = {k: np.array([*library.encode(t, add_special_tokens=False).ids, 1], "<u4") for k, t in texts.items()}
    pieces = packed_documents_query(spark, tiny_dir).collect()
    covered, filled = defaultdict(int), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == covered[p.doc_id] and p.length > 0 and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        covered[p.doc_id] += p.length
    assert covered == {k: len(i) for k, i in ids.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 2048

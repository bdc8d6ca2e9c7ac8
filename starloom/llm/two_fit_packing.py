"""Packing whole documents into as few sequences as possible: best two fit.

How documents fit together depends on their lengths alone, and there are only
as many lengths as a sequence has tokens. So the number of pieces of each
length is all that planning needs: a table of bounded size, however large the
corpus. The plan fills a sequence greedily, longest pieces first, then
replaces its shortest piece by two others that fit the widened gap more
tightly, and repeats the sequence found as often as the pieces last.

Pieces then take their places by number: each is the n-th of its length,
counted by the task it lies in and the pieces of earlier tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from starloom.llm.text_arrays import NOT_SPACE, KeyTable, hash_spans, ranges, split_words, text_chunks
from starloom.session import cut_lineage

VOCABULARY_FILE = "word_bpe_49k.json"
MAX_KEPT_WORDS = 400_000


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class WordIds:
    """Token ids of texts by a tokenizer that never joins what white space parts.

    Each word is tokenised on its own, once, and its ids are kept in a table of
    bounded size; keep one object per Python worker.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.kept, self.flat, self.first, self.size = KeyTable(), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents of a chunk, and where each document's ids begin."""
        starts, ends, words = split_words(data, offsets, NOT_SPACE)
        keys = hash_spans(data, starts, ends)
        if self.kept.count > MAX_KEPT_WORDS:
            self._forget()
        number = self.kept.find(keys)
        if (new := np.flatnonzero(number < 0)).size:
            fresh, at = np.unique(keys[new], return_index=True)
            texts = [data[starts[k] : ends[k]].tobytes().decode() for k in new[at]]
            found = [e.ids for e in self.library.encode_batch(texts, add_special_tokens=False)]
            size = np.array([len(ids) for ids in found])
            self.kept.add(fresh)
            self.first = np.append(self.first, len(self.flat) + np.cumsum(size) - size)
            self.size = np.append(self.size, size)
            self.flat = np.append(self.flat, np.array([i for ids in found for i in ids], np.int32))
            number[new] = self.kept.find(keys[new])
        size = self.size[number]
        before = np.append(0, np.cumsum(size))
        return self.flat[ranges(self.first[number], size)], before[words]


_encoders: dict[int, WordIds] = {}


def _worker_encoder(vocabulary: str) -> WordIds:
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordIds(vocabulary)
    return _encoders[key]


def token_pieces(
    docs: DataFrame, vocabulary_file: str, keys: Sequence[str], text: str = "text", end_id: int | None = 0, tokens: int = 2048
) -> DataFrame:
    """The documents' token ids, followed by ``end_id``, in pieces of at most ``tokens``.

    Columns: ``keys``, ``piece`` from 0, ``start`` (the document's ids before
    the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit). Only the
    last piece of a document is shorter than ``tokens``. A NULL text counts as
    empty; a document without any id has no row; repeated rows have their
    pieces each. A key named like an added column is replaced by it.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    added = [StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()), StructField("ids", BinaryType())]
    keys = [k for k in keys if k not in [f.name for f in added]]
    schema = StructType([*[docs.schema[k] for k in keys], *added])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(vocabulary.value)
        end = np.array([] if end_id is None else [end_id])
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(len(keys))):
                flat, begins = encoder.encode(data, offsets)
                flat = np.insert(flat, np.repeat(begins[1:], len(end)), np.tile(end, last - first)).astype("<u4")
                begins = begins + np.arange(len(begins)) * len(end)
                size = np.diff(begins)
                pieces = -(-size // tokens)
                doc, piece = np.repeat(np.arange(len(size)), pieces), ranges(np.zeros(len(size)), pieces)
                start = piece * tokens
                length = np.minimum(size[doc] - start, tokens)
                at = begins[doc] + start
                ids = pa.array([flat[a : a + n].tobytes() for a, n in zip(at.tolist(), length.tolist(), strict=True)], pa.binary())
                carried = [c[first:last].take(pa.array(doc)) for c in batch.columns[: len(keys)]]
                yield pa.RecordBatch.from_arrays([*carried, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), ids], names=schema.names)

    return docs.select(*keys, F.col(text).alias("_text")).mapInArrow(cut, schema)


def plan_sequences(count: np.ndarray, room: int) -> tuple[np.ndarray, ...]:
    """Places for ``count[n]`` pieces of each length ``n`` in sequences of ``room`` tokens.

    Returns the plan by length and then by the piece's number within its
    length, as columns: length, first number, pieces per sequence, first
    sequence and offset of the first of the pieces there.
    """
    count, used, sequence = count.copy(), np.zeros(len(count), np.int64), 0
    sizes, plan = np.arange(room + 1), []

    def longest() -> np.ndarray:
        """For each gap the longest piece left that fits it, 0 if none does."""
        return np.maximum.accumulate(np.where(count[: room + 1] > 0, sizes, 0))

    def take(length: int) -> None:
        count[length] -= 1
        held.append(length)
        if not count[length]:
            fits[length:] = np.where(fits[length:] == length, fits[length - 1], fits[length:])

    fits = longest()
    while fits[room]:
        held: list[int] = []
        gap = room
        while fits[gap]:
            take(int(fits[gap]))
            gap = room - sum(held)
        while gap and len(held) > 1:
            shortest = min(held)
            wide = gap + shortest
            one = sizes[1 : wide + 1][count[1 : wide + 1] > 0]
            two = fits[wide - one]
            twice = (two == one) & (count[one] == 1)  # the same piece cannot be taken twice
            two[twice] = fits[one[twice] - 1]
            both = np.where(two > 0, one + two, 0)
            if not len(both) or both.max() <= shortest:
                break
            best = int(both.argmax())
            held.remove(shortest)
            count[shortest] += 1
            fits = longest()
            take(int(one[best]))
            take(int(two[best]))
            gap = room - sum(held)
        lengths, each = np.unique(held, return_counts=True)
        more = int((count[lengths] // each).min())  # sequences like this one that the pieces left allow
        offset = 0
        for length, n in zip(lengths.tolist(), each.tolist(), strict=True):
            plan.append((length, used[length], n, sequence, offset))
            used[length] += n * (more + 1)
            count[length] -= n * more
            offset += length * n
        sequence += more + 1
        if more:
            fits = longest()
    columns = np.array(sorted(plan), np.int64).reshape(-1, 5).T
    return tuple(columns)


def pack_pieces(pieces: DataFrame, tokens: int = 2048, length: str = "length") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each one's place.

    No piece is cut; no sequence has more than ``tokens``; pieces in one lie
    without gaps from offset 0. Carry only the columns you need: all of them are
    shuffled once. A piece longer than ``tokens``, or without a length above 0,
    cannot be placed and has NULL in both columns, which replace columns of the
    same name. Repeated rows have a place each.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    size = F.col("_piece").getField(length)
    held = cut_lineage(pieces.select(F.struct(*names).alias("_piece")))
    row = F.monotonically_increasing_id()  # the same whenever the checkpoint is read
    held = held.select("_piece", F.when(size.between(1, tokens), size).cast("long").alias("_length"), row.alias("_row"), F.shiftright(row, 33).alias("_part"))
    per_part = held.where("_length IS NOT NULL").groupBy("_part", "_length").agg(F.count("*").alias("_n"))
    per_part = cut_lineage(per_part)
    count = np.zeros(tokens + 1, np.int64)
    for n, total in per_part.groupBy("_length").agg(F.sum("_n")).collect():  # at most one row per length
        count[n] = total
    plan = held.sparkSession.sparkContext.broadcast(plan_sequences(count, tokens))

    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("_part", "_length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part", "_length").orderBy("_row")
    numbered = held.withColumn("_nth", F.row_number().over(within) - 1).join(before, ["_part", "_length"], "left")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, each, sequences, offsets = plan.value
        key = lengths << 48 | firsts
        for batch in batches:
            known = batch.column(1).is_valid()
            n, nth = (batch.column(k).fill_null(0).to_numpy(zero_copy_only=False) for k in (1, 2))
            at = np.maximum(np.searchsorted(key, n << 48 | nth, "right") - 1, 0)
            ahead, per = (nth - firsts[at], each[at]) if len(key) else (nth, 1)
            sequence = sequences[at] + ahead // per if len(key) else nth
            offset = offsets[at] + ahead % per * n if len(key) else nth
            missing = ~known.to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sequence, mask=missing), pa.array(offset, mask=missing)], names=["_piece", "sequence_id", "offset"])

    schema = StructType([held.schema["_piece"], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    placed = numbered.select("_piece", "_length", (F.col("_before") + F.col("_nth")).alias("_number")).mapInArrow(place, schema)
    return placed.select("_piece.*", "sequence_id", "offset")


def packed_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, as whole as they fit, with a checksum per piece."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = token_pieces(docs, vocabulary_path(), ["doc_id"])
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))

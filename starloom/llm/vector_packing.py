"""Packing tokenised examples into training sequences under several limits.

Each sequence has room for so many tokens, examples and loss-bearing tokens.
A task packs the examples of its own input split, so no row is shuffled: it
keeps a bounded pool of waiting pieces and puts next into the open sequence
the piece whose sizes have the largest dot product with the room left. Where
no whole piece fits, the longest one is cut, so little padding remains.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from starloom.llm.byte_bpe import vocabulary_path, worker_encoder
from starloom.llm.text_arrays import text_chunks

PIECE_COLUMNS = ("start", "length", "loss_tokens", "ids", "example_tokens", "sequence_id", "offset")
_POOL = 1024
_ROWS_PER_BATCH = 2000


@dataclass(frozen=True)
class Limits:
    """What a sequence may hold, and the shortest piece worth cutting off an example."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048
    shortest_cut: int = 16


class SequencePacker:
    """Packs examples in the order they come; ``take`` hands over finished pieces."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence, self.out = limits, first_sequence, []
        # A waiting piece: the example's key, its ids, where the piece starts and the tokens without loss still in it.
        self.waiting: list[tuple[tuple, np.ndarray, int]] = []
        self.length, self.silent = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, examples: Sequence[tuple[tuple, np.ndarray, int]]) -> None:
        """Add ``(key, ids, prompt_tokens)``; the prompt's tokens bear no loss."""
        length, silent = [], []
        for key, ids, prompt in examples:
            start = 0
            while len(ids) - start >= self.limits.tokens and self._room(prompt - start, self.limits.tokens, self.limits.loss_tokens) == self.limits.tokens:
                self._put(key, ids, start, self.limits.tokens, prompt - start, 0)
                self.sequence += 1
                start += self.limits.tokens
            if start < len(ids):
                self.waiting.append((key, ids, start))
                length.append(len(ids) - start)
                silent.append(max(prompt - start, 0))
        self.length, self.silent = np.append(self.length, length).astype(np.int64), np.append(self.silent, silent).astype(np.int64)
        if len(self.waiting) >= _POOL:
            self.pack(_POOL // 2)

    def pack(self, leave: int = 0) -> None:
        """Fill sequences until at most ``leave`` pieces wait."""
        size = self.limits
        while len(self.waiting) > leave:
            tokens, segments, loss, offset = size.tokens, size.segments, size.loss_tokens, 0
            open_ = self.length > 0
            while tokens and segments:
                losses = np.maximum(self.length - self.silent, 0)
                fits = open_ & (self.length <= tokens) & (losses <= loss)
                if fits.any():
                    likeness = self.length * (tokens / size.tokens**2) + losses * (loss / size.loss_tokens**2) + segments / size.segments**2
                    best = int(np.argmax(np.where(fits, likeness, -1.0)))
                    cut = int(self.length[best])
                elif open_.any():
                    best = int(np.argmax(self.length))
                    cut = self._room(int(self.silent[best]), tokens, loss)
                    if cut < min(size.shortest_cut, size.tokens, size.loss_tokens):
                        break
                else:
                    break
                key, ids, start = self.waiting[best]
                silent = int(self.silent[best])
                self._put(key, ids, start, cut, silent, offset)
                self.waiting[best] = key, ids, start + cut
                self.length[best] -= cut
                self.silent[best] = max(silent - cut, 0)
                open_[best] = self.length[best] > 0
                tokens, segments, offset = tokens - cut, segments - 1, offset + cut
                loss -= max(cut - silent, 0)
            self.sequence += 1
            stay = np.flatnonzero(self.length)
            self.waiting = [self.waiting[i] for i in stay]
            self.length, self.silent = self.length[stay], self.silent[stay]

    @staticmethod
    def _room(silent: int, tokens: int, loss: int) -> int:
        return min(tokens, max(silent, 0) + loss)

    def _put(self, key: tuple, ids: np.ndarray, start: int, length: int, silent: int, offset: int) -> None:
        loss = length - min(max(silent, 0), length)
        piece = ids[start : start + length].astype("<u4").tobytes()
        self.out.append((*key, start, length, loss, piece, len(ids), self.sequence, offset))

    def take(self) -> list[tuple]:
        """The pieces placed since the last call."""
        out, self.out = self.out, []
        return out


def pack_texts(
    examples: DataFrame,
    vocabulary_file: str,
    keys: Sequence[str],
    text: str = "text",
    prompt: str | None = None,
    end_id: int | None = 1,
    limits: Limits | None = None,
) -> DataFrame:
    """Tokenise ``examples`` and pack them: one row per piece of an example.

    An example is the optional ``prompt``, whose tokens bear no loss, then the
    ``text``, then ``end_id``. Columns: ``keys``, ``start`` (the example's
    tokens before the piece), ``length``, ``loss_tokens``, ``ids``
    (little-endian unsigned 32-bit), ``example_tokens``, ``sequence_id`` and
    ``offset`` in that sequence. Every token lies in exactly one piece. NULL
    texts count as empty, an example without any token has no row, repeated
    rows are packed as often as they come, and other columns are left out; a
    key named like an added column is replaced by it.
    """
    limits = limits or Limits()
    with open(vocabulary_file, "rb") as f:
        vocabulary = examples.sparkSession.sparkContext.broadcast(f.read())
    keys = [k for k in keys if k not in PIECE_COLUMNS]
    added = [StructField(c, BinaryType() if c == "ids" else LongType()) for c in PIECE_COLUMNS]
    schema = StructType([*[examples.schema[k] for k in keys], *added])
    columns = [*[F.col(k) for k in keys], F.col(text).alias("_text"), *([F.col(prompt).alias("_prompt")] if prompt else [])]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_encoder(vocabulary.value)
        packer = SequencePacker(limits, TaskContext.get().partitionId() << 36)
        types = pa.schema([])
        end = np.array([] if end_id is None else [end_id], np.int32)

        def finished() -> Iterator[pa.RecordBatch]:
            rows = packer.take()
            for k in range(0, len(rows), _ROWS_PER_BATCH):
                values = list(zip(*rows[k : k + _ROWS_PER_BATCH], strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types.types, strict=True)], schema=types)

        def encoded(column: pa.Array) -> list[np.ndarray]:
            out = []
            for _, _, data, offsets in text_chunks(column):
                flat, begins = bpe.encode(data, offsets)
                out += [flat[a:b] for a, b in zip(begins[:-1], begins[1:], strict=True)]
            return out

        for batch in batches:
            types = pa.schema([*[batch.schema.field(k) for k in range(len(keys))], *[(c, pa.binary() if c == "ids" else pa.int64()) for c in PIECE_COLUMNS]])
            for k in range(0, len(batch), _POOL):
                part = batch.slice(k, _POOL)
                ids = encoded(part.column("_text"))
                asked = encoded(part.column("_prompt")) if prompt else [end[:0]] * len(part)
                key = list(zip(*[part.column(k).to_pylist() for k in range(len(keys))], strict=True)) or [()] * len(part)
                packer.add([(x, np.concatenate([q, i, end]), len(q)) for x, q, i in zip(key, asked, ids, strict=True)])
                yield from finished()
        packer.pack()
        yield from finished()

    return examples.select(*columns).mapInArrow(pack, schema)


def packed_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum per piece."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_texts(docs, vocabulary_path(), ["doc_id"]).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "loss_tokens",
    )

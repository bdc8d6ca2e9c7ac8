"""Compressing vectors to one byte per part, in exact integer arithmetic.

Vectors become fixed-point integers and are cut into parts. Each part position
has a codebook, which rounds of nearest-entry assignment and averaging move
towards the data. Distances are compared on the integer Walsh-Hadamard
transform of the zero-padded parts and entries: it multiplies every squared
distance by the padded length and gathers most of a difference in the
coefficients with few sign changes, so summing squares in that order rules out
most entries after a few of them. No step uses floating point.

A round is one pass over the vectors. Each task sums the parts of every entry,
so what is shuffled and collected has the size of the codebooks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text_arrays import ranges

SCALE = 1024
_ROWS = 2048


def padded_length(width: int) -> int:
    """The power of two that holds ``width`` values."""
    return 1 << max(width - 1, 0).bit_length()


@lru_cache
def _by_sign_changes(size: int) -> np.ndarray:
    """Places of the transform's coefficients in order of the sign changes of their rows."""
    rows = _butterflies(np.eye(size, dtype=np.int64))
    return np.argsort((rows[1:] != rows[:-1]).sum(axis=0), kind="stable")


def _butterflies(x: np.ndarray) -> np.ndarray:
    shape, half = x.shape, 1
    while half < shape[-1]:
        pairs = x.reshape(-1, 2, half)
        x = np.stack([pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1)
        half *= 2
    return x.reshape(shape)


def walsh(x: np.ndarray) -> np.ndarray:
    """Integer Walsh-Hadamard transform of the rows of ``x``, zero-padded, fewest sign changes first."""
    size = padded_length(x.shape[-1])
    padded = np.zeros((*x.shape[:-1], size), np.int64)
    padded[..., : x.shape[-1]] = x
    return _butterflies(padded)[..., _by_sign_changes(size)]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed row the nearest transformed entry, the first of several, and its squared distance.

    The distance is that of the transforms, which is the parts' own times the
    padded length.
    """
    size, columns = rows.shape[1], np.ascontiguousarray(rows.T)
    table, step = np.ascontiguousarray(entries.T), max(1, rows.shape[1] // 8)
    so_far, k = np.zeros((len(rows), len(entries)), np.int64), 0
    while True:
        for k in range(k, min(k + step, size)):
            difference = columns[k][:, None] - table[k]
            difference *= difference
            so_far += difference
        k += 1
        likely = so_far.argmin(axis=1)
        bound = ((rows - entries[likely]) ** 2).sum(axis=1)
        open_ = so_far <= bound[:, None]
        if k >= size or np.count_nonzero(open_) * 8 <= open_.size:
            break
    row, entry = np.nonzero(open_)
    left = so_far[row, entry]
    for k in range(k, size):
        left += (columns[k][row] - table[k][entry]) ** 2
        stay = left <= bound[row]
        row, entry, left = row[stay], entry[stay], left[stay]
    heads = np.searchsorted(row, np.arange(len(rows)))
    least = np.minimum.reduceat(left, heads) if len(rows) else left
    found = np.flatnonzero(left == least[row])
    return entry[found[np.searchsorted(row[found], np.arange(len(rows)))]], least


def fixed_point(column: pa.Array, width: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a list column without NULL or non-finite values, as integers of ``width`` columns, and which they are."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.cast(column.flatten(), pa.float64()).to_numpy(zero_copy_only=False)  # NULL becomes NaN
    bad = np.append(0, np.cumsum(~np.isfinite(values)))
    ends = np.cumsum(lengths)
    kept = column.is_valid().to_numpy(zero_copy_only=False) & (bad[ends] == bad[ends - lengths])
    out = np.zeros((int(kept.sum()), width), np.int64)
    length = lengths[kept]
    scaled = np.floor(values[ranges(ends[kept] - length, length)] * SCALE)
    out.reshape(-1)[ranges(np.arange(len(out)) * width, length)] = np.clip(scaled, -limit, limit).astype(np.int64)
    return out, kept


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks for ``vectors`` and encode every vector with them.

    Returns ``vectors`` without the column ``vector`` but with ``code``, one
    byte per part, and ``error``, the squared distance between the vector and
    its code in units of 1/1024 squared; and the codebooks by part, entry and
    position. A codebook starts as that part of the vectors with the smallest
    keys. An entry that no part is nearest to stays as it is.

    Rows whose vector is NULL or holds NULL, NaN or infinite values are left
    out. Shorter vectors count as filled up with zeros. Repeated rows are
    encoded each and weigh as often as they come. A component too large for
    exact 64-bit sums (above 23,000 in parts of up to 16) counts as the largest
    one that is not. Columns named ``code`` or ``error`` are replaced. An empty
    table gives an empty result and empty codebooks.
    """
    if entries > 256:
        raise ValueError("a code has one byte per part, so a codebook has at most 256 entries")
    longest = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    part = max(1, -(-longest // parts))
    width, size = part * parts, padded_length(part)
    limit = math.isqrt((1 << 63) // (4 * size**3)) - 1

    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    smallest = vectors.where(F.col(vector).isNotNull() & finite).select(key, vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(entries)
    start = pa.array([r[1] for r in smallest.collect()], pa.list_(pa.float64()))
    books = fixed_point(start, width, limit)[0].reshape(-1, parts, part).transpose(1, 0, 2)

    def assigned(column: pa.Array, books: np.ndarray, tables: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        for first in range(0, len(column), _ROWS):
            rows, kept = fixed_point(column.slice(first, _ROWS), width, limit)
            cut = rows.reshape(-1, parts, part)
            found = [nearest(walsh(cut[:, p]), tables[p]) for p in range(parts)] if len(rows) else [(np.zeros(0, np.int64),) * 2] * parts
            yield cut, kept, np.stack([f[0] for f in found]), sum(f[1] for f in found) // size

    sums = [f"s{k}" for k in range(part)]
    for _ in range(rounds if books.size else 0):

        def add(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total, count, tables = np.zeros_like(books), np.zeros(books.shape[:2], np.int64), walsh(books)
            for batch in batches:
                for cut, _, code, _ in assigned(batch.column(0), books, tables):
                    for p in range(parts):
                        np.add.at(total[p], code[p], cut[:, p])
                        count[p] += np.bincount(code[p], minlength=books.shape[1])
            p, e = np.nonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (p, e, count[p, e], *total[p, e].T)], names=["part", "entry", "n", *sums])

        schema = ", ".join(f"{c} long" for c in ["part", "entry", "n", *sums])
        per_task = vectors.select(vector).mapInArrow(add, schema)
        moved = books.copy()
        for p, e, n, *total in per_task.groupBy("part", "entry").agg(*[F.sum(c) for c in ["n", *sums]]).collect():
            moved[p, e] = [t // n for t in total]
        books = moved

    carried = [f for f in vectors.schema.fields if f.name not in (vector, "code", "error")]
    names = [f.name for f in carried]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = walsh(books)
        for batch in batches:
            for k, (_, kept, code, error) in enumerate(assigned(batch.column(len(names)), books, tables)):
                held = batch.slice(k * _ROWS, _ROWS).filter(pa.array(kept))
                codes = pa.array([row.tobytes() for row in code.T.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([*held.columns[:-1], codes, pa.array(error, pa.int64())], names=[*names, "code", "error"])

    out = vectors.select(*names, vector)
    schema = type(vectors.schema)(carried).add("code", "binary").add("error", "long")
    return out.mapInArrow(encode, schema), books


def vector_codes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` with each one's error, that of its label, and a digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    of_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )

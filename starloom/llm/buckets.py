"""Shuffling numpy arrays by key with one row per bucket and batch.

Where a step needs all entries with equal 64-bit keys together but has tens of
entries per document, a task sorts the entries of a batch by bucket and sends
each bucket's part as packed bytes. The bucket count follows the session's
shuffle partitions, so a bucket stays as small as any other shuffle partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def bucket_count(spark: SparkSession, per_partition: int = 4) -> int:
    """Buckets for one shuffle: a few per shuffle partition, so that they even out."""
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))


def scatter(keys: np.ndarray, n_buckets: int, names: list[str], arrays: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row ``(bucket, *names)`` with packed bytes for each bucket that has entries."""
    if not len(keys):
        return
    bucket = (keys % np.uint64(n_buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
    full = np.flatnonzero(np.diff(bounds))
    sorted_ = [a[order] for a in arrays]
    columns = [pa.array([a[bounds[b] : bounds[b + 1]].tobytes() for b in full], pa.binary()) for a in sorted_]
    yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *columns], names=["bucket", *names])


def gather(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The entries of all rows of a packed column, in row order."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)

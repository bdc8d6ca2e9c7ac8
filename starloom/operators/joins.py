"""Join helpers: one match per key, and broadcasts only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count is one small job over a dimension table; above the bound the
    plain DataFrame is returned and Spark picks a shuffle join (or broadcasts
    on its own when its size estimate is under the threshold).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def lowest_per_key(df: DataFrame, keys: Sequence[str], pick: str, carry: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the lowest ``pick`` value, with ``carry`` columns."""
    best = df.groupBy(*keys).agg(F.min(F.struct(F.col(pick), *[F.col(c) for c in carry])).alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(c).alias(c) for c in [pick, *carry]])


def strict_lookup(value: Column, key: Column, what: str) -> Column:
    """``value`` where the lookup matched; fail the job naming the key where it did not."""
    msg = F.concat(F.lit(f"unknown {what}: "), key.cast("string"))
    return F.when(value.isNull() & key.isNotNull(), F.raise_error(msg)).otherwise(value)

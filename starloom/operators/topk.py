"""Top-k rows per group without sorting a hot group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` sorts each group
in one task. Here each group is first cut into hash slices of a column that
tells its rows apart; the top k of every slice are kept (a window per slice),
and the final top k per group is chosen among at most ``k * slices``
candidates. The overall top k of a group is always among its slices' top k,
so the answer is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    slice_cols: Sequence[str],
    slices: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must be a total
    order within the group), with their rank from 1."""
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*[F.col(c) for c in slice_cols]), F.lit(slices)))
    local = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    candidates = sliced.withColumn("_local", F.row_number().over(local)).filter(F.col("_local") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = candidates.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)
    return ranked.drop("_slice", "_local")

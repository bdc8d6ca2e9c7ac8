"""Generic aggregations: per-group facts and frequencies of whole values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_facts(df: DataFrame, group_col: str, fact_col: str) -> DataFrame:
    """Per group: ``max_<fact>``, ``min_<fact>`` and ``average_<fact>`` in one aggregation."""
    f = F.col(fact_col)
    return df.groupBy(group_col).agg(
        F.max(f).alias(f"max_{fact_col}"),
        F.min(f).alias(f"min_{fact_col}"),
        F.avg(f).alias(f"average_{fact_col}"),
    )


def value_frequency(df: DataFrame, col: str = "value") -> DataFrame:
    """How often each whole value (for text, each whole line) occurs.

    Counted with a partial aggregation, so a value repeated in a third of the
    input is summed per task before the shuffle."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def count_of(df: DataFrame, value: str, col: str = "value") -> DataFrame:
    """How often one given value occurs (0 when it never does)."""
    return df.agg(F.count_if(F.col(col) == value).alias("count"))

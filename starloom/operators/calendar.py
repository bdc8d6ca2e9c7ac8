"""Calendars: the days between the first and the last that a table holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def every_day(df: DataFrame, day: str = "day") -> DataFrame:
    """One row, ``day``, for each calendar day from the first to the last in the date column ``day``; none if there is no date."""
    ends = df.agg(F.min(day).alias("_first"), F.max(day).alias("_last")).where("_first IS NOT NULL")
    return ends.select(F.explode(F.sequence("_first", "_last")).alias("day"))

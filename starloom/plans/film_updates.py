"""The wide title table kept up to date from daily deliveries of the film files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.changes import append_changes, current_rows
from starloom.plans.films import WIDE_COLUMNS, wide_titles

KEY = ["title_key"]


def load_delivery(delivery: dict[str, DataFrame], table_path: str) -> DataFrame:
    """Bring the stored wide table up to date with a delivery of the four film tables.

    Every delivery is complete, so a title it lacks is removed. Only titles whose
    row is new or differs are written; returns ``title_key`` and ``change`` of these.
    Loading a delivery again writes and returns nothing.
    """
    wide = wide_titles(*[delivery[n] for n in ("title_basics", "title_crew", "crew_names", "title_ratings")])
    return append_changes(wide, table_path, KEY).where("change <> 'removed'").select("title_key", "change")


def stored_titles(spark: SparkSession, table_path: str) -> DataFrame:
    """The wide table as the last delivery left it."""
    return current_rows(spark, table_path, KEY).select(*WIDE_COLUMNS)

"""Erasing users from the event lake: every event, and their row in the users table.

The lake holds the events in a folder per UTC day. Only days on which an erased
user was active are written again. What stays of them is first written to a work
folder, as a table can't be read while it is replaced; if a run is cut short in
the middle of that, the rows are still there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import functions as SF
from starloom.operators.loads import replace_periods
from starloom.plans.music import dim_users
from starloom.session import cut_lineage, drop_work_dir, new_work_dir, use_utc
from starloom.sources import read_table, write_parquet

LEFT_PAGE = "Cancellation Confirmation"


def store_events(events: DataFrame, lake: str) -> None:
    """Write all events by UTC day, repeats included, to ``lake``/events, and the users seen in plays to ``lake``/users."""
    write_parquet(events.withColumn("day", SF.epoch_ms_to_date("ts")), f"{lake}/events", partition_by=["day"])
    write_parquet(dim_users(events), f"{lake}/users")


def users_who_left(events: DataFrame) -> DataFrame:
    """The distinct known users with an event on the page that confirms a cancellation."""
    return events.where((F.col("page") == LEFT_PAGE) & (F.col("userId") != "")).select("userId").distinct()


def erase_users(spark: SparkSession, lake: str, users: DataFrame | None = None) -> DataFrame:
    """Erase ``users`` (column ``userId``; by default those who left) from the lake and account for each stored day.

    Returns, and keeps in the session's work folder, ``day``, ``events`` before the run, ``erased`` and
    ``users_left``, the known users still there. Guests belong to nobody and
    stay, even if ``users`` holds an empty id. The rows that stay keep their
    values and repeats. Running it again erases nothing.
    """
    events = spark.read.parquet(f"{lake}/events")
    wanted = users if users is not None else users_who_left(events)
    gone = cut_lineage(wanted.where("userId <> ''").select("userId").distinct())
    work, account = new_work_dir(spark, "erasure"), new_work_dir(spark, "erasure_account")

    per_user = events.groupBy("day", "userId").agg(F.count("*").alias("_rows")).join(gone.withColumn("_gone", F.lit(True)), "userId", "left")
    report = per_user.groupBy("day").agg(
        F.sum("_rows").alias("events"),
        F.coalesce(F.sum(F.when(F.col("_gone"), F.col("_rows"))), F.lit(0)).alias("erased"),
        F.count_if(F.col("_gone").isNull() & (F.col("userId") != "")).alias("users_left"),
    )
    report.write.parquet(account)
    report = spark.read.parquet(account)

    days = [r.day for r in report.where("erased > 0").select("day").collect()]
    if days:
        events.where(F.col("day").isin(days)).join(gone, "userId", "left_anti").select(*events.columns).write.parquet(f"{work}/events")
        replace_periods(spark.read.parquet(f"{work}/events"), f"{lake}/events", "day", days)
    known = spark.read.parquet(f"{lake}/users")
    named = gone.withColumnRenamed("userId", "user_id")
    if not known.join(named, "user_id", "left_semi").isEmpty():
        known.join(named, "user_id", "left_anti").select(*known.columns).write.parquet(f"{work}/users")
        spark.read.parquet(f"{work}/users").write.mode("overwrite").parquet(f"{lake}/users")
    drop_work_dir(spark, work)
    return report


def erase_users_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store all events in a fresh lake, erase the users who left, and return the account."""
    use_utc(spark)
    lake = new_work_dir(spark, "event_lake")
    store_events(read_table(spark, sf_dir, "listen_events"), lake)
    return erase_users(spark, lake)


# ------------------------------------------------------------ SQL stating the expected answer (DuckDB)

ERASED_PER_DAY_SQL = f"""
WITH gone AS (SELECT DISTINCT userId FROM listen_events WHERE page = '{LEFT_PAGE}' AND userId <> '')
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS day, COUNT(*) AS events, COUNT(g.userId) AS erased,
       COUNT(DISTINCT CASE WHEN g.userId IS NULL AND e.userId <> '' THEN e.userId END) AS users_left
FROM listen_events e LEFT JOIN gone g ON g.userId = e.userId GROUP BY 1
"""

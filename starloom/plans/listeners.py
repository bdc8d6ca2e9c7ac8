"""Listeners of the music service: their subscription history and their browsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import functions as SF
from starloom.operators.windows import previous_row
from starloom.plans.music import EVENT_KEY, EVENT_ORDER, events_once, known_user_events
from starloom.session import use_utc
from starloom.sources import read_table

CLIENT_PRODUCTS = {"chrome": "Chrome", "firefox": "Firefox", "safari": "Safari", "version": "Version"}


def level_history(events: DataFrame) -> DataFrame:
    """A row for each stretch of a user's events with the same subscription level.

    Events are ordered by time and key, whatever file they arrived in. A period
    ends where the next begins, the last one is open, and a return to an earlier
    level is a period of its own. Only the events that begin a period, a few per
    user, are numbered together."""
    seen = known_user_events(events).select(F.col("userId").alias("user_id"), *EVENT_ORDER, "level")
    after = previous_row(seen, ["user_id"], EVENT_ORDER, ["level"])
    begins = after.where(F.col("previous").isNull() | ~F.col("previous.level").eqNullSafe(F.col("level")))
    within = Window.partitionBy("user_id").orderBy(*EVENT_ORDER)
    start = SF.epoch_ms_to_timestamp("ts")
    return begins.select(
        "user_id",
        F.row_number().over(within).cast("long").alias("period"),
        "level",
        start.alias("valid_from"),
        F.lead(start).over(within).alias("valid_to"),
        F.lead("ts").over(within).isNull().alias("is_current"),
    )


def client_versions(events: DataFrame) -> DataFrame:
    """Events and users for each combination of the browser versions that user agents name.

    There are few agents, so events are counted per agent and user before an
    agent's text is taken apart."""
    agents = events_once(events.where("userAgent IS NOT NULL").select(*EVENT_KEY, "userId", "userAgent"))
    counted = agents.groupBy("userAgent", "userId").agg(F.count("*").alias("_events"))
    products = counted.select("userId", "_events", SF.text_to_map(F.replace("userAgent", F.lit('"'), F.lit(""))).alias("_products"))
    versions = SF.map_to_columns(products, "_products", list(CLIENT_PRODUCTS.values()))
    versions = versions.select("userId", "_events", *[F.col(name).alias(f"_{c}") for c, name in CLIENT_PRODUCTS.items()])
    by = [F.col(f"_{c}").alias(c) for c in CLIENT_PRODUCTS]
    return versions.groupBy(*by).agg(
        F.sum("_events").alias("events"), F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("users")
    )


def cohort_activity(events: DataFrame) -> DataFrame:
    """How much of each registration month's listeners is active in each ISO week (Monday, UTC).

    A listener belongs to the month of their earliest registration; those
    without one are left out. ``cohort_users`` are all listeners of the month
    that the events know. Weeks without an active one have no row. Only the
    weeks of a user, not their events, are looked at together."""
    week = F.date_trunc("week", SF.epoch_ms_to_date("ts").cast("timestamp")).cast("date")
    weeks = events.where("userId <> ''").groupBy("userId", week.alias("week")).agg(F.min(F.col("registration").cast("long")).alias("_since"))
    user = Window.partitionBy("userId")
    placed = weeks.select(
        "week",
        F.trunc(SF.epoch_ms_to_date(F.min("_since").over(user)), "month").alias("cohort"),
        (F.row_number().over(user.orderBy("week")) == 1).alias("_first"),
    )
    active = placed.where("cohort IS NOT NULL").groupBy("cohort", "week").agg(F.count("*").alias("active_users"), F.count_if("_first").alias("_new"))
    total = F.sum("_new").over(Window.partitionBy("cohort"))
    return active.select("cohort", "week", "active_users", total.alias("cohort_users"), (F.col("active_users") / total).alias("share"))


# ------------------------------------------------------------ queries over a table folder

def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, sf_dir, "listen_events")


def level_history_query(spark, sf_dir):
    return level_history(_events(spark, sf_dir))


def client_versions_query(spark, sf_dir):
    return client_versions(_events(spark, sf_dir))


def cohort_activity_query(spark, sf_dir):
    return cohort_activity(_events(spark, sf_dir))


# ------------------------------------------------------------ SQL stating the expected answers (DuckDB)

LEVEL_PERIODS_SQL = """
WITH e AS (SELECT DISTINCT userId, ts, sessionId, itemInSession, level FROM listen_events WHERE userId <> ''),
steps AS (
  SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS before FROM e
), begins AS (SELECT * FROM steps WHERE before IS DISTINCT FROM level)
SELECT userId AS user_id, row_number() OVER w AS period, level, to_timestamp(ts // 1000) AS valid_from,
       to_timestamp(lead(ts) OVER w // 1000) AS valid_to, lead(ts) OVER w IS NULL AS is_current
FROM begins WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession)
"""


def _version(product: str) -> str:
    named = f"list_filter(string_split(replace(userAgent, '\"', ''), ' '), lambda x: starts_with(x, '{product}/'))[1]"
    return f"substr({named}, {len(product) + 2})"


CLIENT_VERSIONS_SQL = f"""
SELECT {", ".join(f"{_version(name)} AS {c}" for c, name in CLIENT_PRODUCTS.items())},
       COUNT(*) AS events, COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users
FROM (SELECT DISTINCT sessionId, itemInSession, userId, userAgent FROM listen_events WHERE userAgent IS NOT NULL)
GROUP BY 1, 2, 3, 4
"""

ACTIVITY_BY_REGISTRATION_MONTH_SQL = """
WITH days AS (SELECT userId, registration, DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS day FROM listen_events WHERE userId <> ''),
joined AS (SELECT userId, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(min(registration) / 86400000) AS INTEGER)) AS DATE) AS cohort
           FROM days GROUP BY userId HAVING min(registration) IS NOT NULL),
sizes AS (SELECT cohort, COUNT(*) AS cohort_users FROM joined GROUP BY cohort)
SELECT cohort, CAST(date_trunc('week', day) AS DATE) AS week, COUNT(DISTINCT userId) AS active_users, cohort_users,
       COUNT(DISTINCT userId) / cohort_users AS share
FROM days JOIN joined USING (userId) JOIN sizes USING (cohort) GROUP BY cohort, 2, cohort_users
"""

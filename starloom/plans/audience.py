"""How many people use the music service, how long they stay, and what they play most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import functions as SF
from starloom.functions.udfs import python_column
from starloom.operators.calendar import every_day
from starloom.operators.topk import top_k_per_group
from starloom.plans.matching import clean_text
from starloom.plans.music import plays
from starloom.session import use_utc
from starloom.sources import read_table

REACH_DAYS = {"day_users": 1, "week_users": 7, "month_users": 30}


def _monday(ms: str) -> Column:
    """The Monday (UTC) of the week of an epoch-millisecond value."""
    day = SF.epoch_ms_to_date(ms)
    return F.date_sub(day, F.weekday(day))


def active_users_by_day(events: DataFrame) -> DataFrame:
    """Distinct known users of each day and of the 7 and 30 days that end with it, and the day's share of the latter.

    A user who is active on a day counts from that day until the span is over or
    the next active day takes over, so each contributes one start and one end
    per active day and span, whatever its length. Adding these up day by day
    gives the distinct users without listing a user once per day of the span.
    """
    active = events.where("userId <> ''").select("userId", SF.epoch_ms_to_date("ts").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("userId").orderBy("day"))
    stays = active.withColumn("_next", following)
    steps = F.array(*[
        F.struct(day.alias("day"), *[F.lit(change if c == name else 0).alias(c) for c in REACH_DAYS])
        for name, days in REACH_DAYS.items()
        for day, change in ((F.col("day"), 1), (F.least(F.date_add("day", days), F.col("_next")), -1))
    ])
    changes = stays.select(F.explode(steps).alias("s")).groupBy("s.day").agg(*[F.sum(f"s.{c}").alias(c) for c in REACH_DAYS])
    so_far = Window.orderBy("day")  # one row per calendar day
    counts = every_day(active).join(changes, "day", "left").select("day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in REACH_DAYS])
    return counts.withColumn("stickiness", F.try_divide("day_users", "month_users"))


def retention_by_cohort(events: DataFrame) -> DataFrame:
    """For each registration month and week, the active users and those who are active in the next week too.

    A user belongs to the month of the earliest registration in any event; those
    without one form the NULL cohort. Nothing is known yet about who returns
    after the last week, so its retention is NULL.
    """
    weeks = events.where("userId <> ''").groupBy("userId", _monday("ts").alias("week")).agg(F.min("registration").alias("_since"))
    user = Window.partitionBy("userId")
    placed = weeks.select(
        "week",
        F.trunc(SF.epoch_ms_to_date(F.min("_since").over(user)), "month").alias("cohort"),
        (F.lead("week").over(user.orderBy("week")) == F.date_add("week", 7)).alias("_stays"),
    )
    counted = placed.groupBy("cohort", "week").agg(F.count("*").alias("active_users"), F.count_if("_stays").alias("_stayed"))
    is_last = F.col("week") == F.max("week").over(Window.partitionBy())  # one row per cohort and week
    known = counted.withColumn("retained_users", F.when(~is_last, F.col("_stayed")))
    return known.select("cohort", "week", "active_users", "retained_users", (F.col("retained_users") / F.col("active_users")).alias("retention"))


def weekly_song_chart(events: DataFrame, places: int = 100) -> DataFrame:
    """The ``places`` most played songs of each week with their place the week before and their weeks on the chart.

    Songs are told apart by cleaned title and artist. Plays are added up per
    listener before their texts are cleaned, and a popular song's listeners are
    spread over tasks. More plays come first, then more listeners, then the text.
    """
    clean = python_column(clean_text, "string")
    named = plays(events).where("song IS NOT NULL AND artist IS NOT NULL")
    heard = named.groupBy(_monday("ts").alias("week"), "song", "artist", "userId").agg(F.count("*").alias("plays"))
    heard = heard.select("week", clean("song").alias("song"), clean("artist").alias("artist"), "userId", "plays")
    each = heard.groupBy("week", "song", "artist", "userId").agg(F.sum("plays").alias("plays"))
    songs = each.groupBy("week", "song", "artist").agg(F.sum("plays").alias("plays"), F.count_if(F.col("userId") != "").alias("listeners"))
    order = [F.desc("plays"), F.desc("listeners"), F.asc("song"), F.asc("artist")]
    chart = top_k_per_group(songs, ["week"], order, places, ["song", "artist"])
    run = Window.partitionBy("song", "artist").orderBy("week")
    last_week = F.lag("week").over(run) == F.date_sub("week", 7)
    return chart.select(
        "week", "rank", "song", "artist", "plays", "listeners",
        F.when(last_week, F.lag("rank").over(run)).alias("previous_rank"),
        F.row_number().over(run).alias("weeks_on_chart"),
    )


# ------------------------------------------------------------ queries over a table folder

def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, sf_dir, "listen_events")


def active_users_by_day_query(spark, sf_dir):
    return active_users_by_day(_events(spark, sf_dir))


def retention_by_cohort_query(spark, sf_dir):
    return retention_by_cohort(_events(spark, sf_dir))


def weekly_song_chart_query(spark, sf_dir):
    return weekly_song_chart(_events(spark, sf_dir))


# ------------------------------------------------------------ SQL stating the expected answers (DuckDB)

_DAY = "DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER)"

ACTIVE_USERS_SQL = f"""
WITH a AS (SELECT DISTINCT userId, {_DAY} AS day FROM listen_events WHERE userId <> ''),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM a),
n AS (
  SELECT d.day, COUNT(DISTINCT CASE WHEN a.day = d.day THEN userId END) AS day_users,
         COUNT(DISTINCT CASE WHEN a.day > d.day - 7 THEN userId END) AS week_users, COUNT(DISTINCT userId) AS month_users
  FROM days d LEFT JOIN a ON a.day <= d.day AND a.day > d.day - 30 GROUP BY d.day
)
SELECT *, CASE WHEN month_users > 0 THEN day_users / month_users END AS stickiness FROM n
"""

RETENTION_BY_REGISTRATION_MONTH_SQL = f"""
WITH e AS (SELECT userId, registration, CAST(date_trunc('week', {_DAY}) AS DATE) AS week FROM listen_events WHERE userId <> ''),
u AS (SELECT userId, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(min(registration) / 86400000) AS INTEGER)) AS DATE) AS cohort
      FROM e GROUP BY userId),
a AS (SELECT DISTINCT userId, week FROM e),
n AS (
  SELECT cohort, a.week, COUNT(*) AS active_users,
         CASE WHEN a.week < (SELECT max(week) FROM a) THEN COUNT(later.userId) END AS retained_users
  FROM a JOIN u USING (userId) LEFT JOIN a later ON later.userId = a.userId AND later.week = a.week + 7 GROUP BY cohort, a.week
)
SELECT *, retained_users / active_users AS retention FROM n
"""

SONG_CHART_SQL = f"""
WITH p AS (
  SELECT DISTINCT sessionId, itemInSession, CAST(date_trunc('week', {_DAY}) AS DATE) AS week, userId,
         trim(lower(nfc_normalize(song)), ' ') AS song, trim(lower(nfc_normalize(artist)), ' ') AS artist
  FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
), s AS (
  SELECT week, song, artist, COUNT(*) AS plays, COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners FROM p GROUP BY 1, 2, 3
), c AS (
  SELECT week, row_number() OVER (PARTITION BY week ORDER BY plays DESC, listeners DESC, song, artist) AS rank, song, artist, plays, listeners
  FROM s QUALIFY rank <= 100
)
SELECT c.*, b.rank AS previous_rank, (SELECT COUNT(*) FROM c x WHERE x.song = c.song AND x.artist = c.artist AND x.week <= c.week) AS weeks_on_chart
FROM c LEFT JOIN c b ON b.song = c.song AND b.artist = c.artist AND b.week = c.week - 7
"""

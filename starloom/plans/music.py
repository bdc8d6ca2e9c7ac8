"""Music streaming: app events and a song catalogue, modelled as a play star.

Events arrive as daily JSON-lines files. A play is an event on the
``NextSong`` page. An event is identified by (sessionId, itemInSession), and
rows sharing that key are copies of one event (a file delivered twice), so
events are de-duplicated on the key; Spark does that with a partial
aggregation, so copies collapse before the shuffle.

Time is epoch milliseconds in UTC; ``start_time`` is cut to whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import functions as SF
from starloom.operators import quality
from starloom.operators.dedup import first_per_key, last_per_key
from starloom.operators.joins import lowest_per_key
from starloom.operators.keys import dense_keys
from starloom.operators.layout import KEY_HASH, create_database, write_keyed_table
from starloom.operators.loads import (
    append_new_keys,
    expand_first_last,
    insert_ignore,
    last_wins,
    merge_first_kept,
    merge_first_last,
    summarize_first_last,
    write_version,
)
from starloom.operators.topk import top_k_per_group
from starloom.operators.windows import running_flag_count
from starloom.session import cut_lineage, new_work_dir, use_utc
from starloom.sources import read_table, rebalance, write_many_folders

PLAY_PAGE = "NextSong"
EVENT_KEY = ["sessionId", "itemInSession"]
EVENT_ORDER = ["ts", "sessionId", "itemInSession"]

# Declared event schema (the raw file layout), used wherever events are read from text.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.LongType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
    ]
)

SONG_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("num_songs", T.LongType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("year", T.LongType()),
    ]
)


# ------------------------------------------------------------ events

def events_once(events: DataFrame) -> DataFrame:
    """Each event once: copies sharing (sessionId, itemInSession) collapse."""
    return events.dropDuplicates(EVENT_KEY)


def plays(events: DataFrame) -> DataFrame:
    """Each play once. The page filter runs before the de-duplication, in the scan."""
    return events.filter(F.col("page") == PLAY_PAGE).dropDuplicates(EVENT_KEY)


def known_user_events(events: DataFrame) -> DataFrame:
    """Each event of a logged-in user once (guests have an empty userId)."""
    return events_once(events.filter(F.col("userId") != ""))


def start_time() -> Column:
    return SF.epoch_ms_to_timestamp("ts")


def songs_once(catalog: DataFrame) -> DataFrame:
    """Each catalogue song once; rows sharing a song id are copies."""
    return catalog.filter(F.col("song_id").isNotNull()).dropDuplicates(["song_id"])


# ------------------------------------------------------------ dimensions

def dim_songs(catalog: DataFrame) -> DataFrame:
    return (
        catalog.filter(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration")
        .distinct()
    )


def dim_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist attribute rows: an artist whose location text varies
    between songs has one row per variant."""
    return (
        catalog.filter(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


ARTIST_ORDER = ["location", "name", "latitude", "longitude"]


def artists_one_per_id(catalog: DataFrame) -> DataFrame:
    """One row per artist: the first attribute row by location, name, latitude, longitude."""
    return first_per_key(dim_artists(catalog), ["artist_id"], ARTIST_ORDER)


def dim_users(events: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """One row per user seen in plays, with names, gender and level of the last play.

    With ``distinct_rows`` every distinct (user, names, gender, level) row is
    kept instead, so a user whose level changed appears once per level."""
    p = plays(events).filter(F.col("userId") != "")
    if distinct_rows:
        return p.select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        ).distinct()
    last = last_per_key(
        p.select(F.col("userId").alias("user_id"), *EVENT_ORDER, "firstName", "lastName", "gender", "level"),
        ["user_id"],
        EVENT_ORDER,
    )
    return last.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def time_parts(ts_col: str = "start_time") -> list[Column]:
    t = F.col(ts_col)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        SF.weekday(t, SF.WEEKDAY_SUNDAY_1).alias("weekday"),
    ]


def dim_time(events: DataFrame) -> DataFrame:
    """Calendar parts (UTC) of each distinct play start time; weekday Sunday=1."""
    starts = plays(events).select(start_time().alias("start_time")).distinct()
    return starts.select("start_time", *time_parts())


# ------------------------------------------------------------ plays matched to songs

def _songplay(p: DataFrame, song_id: Column, artist_id: Column) -> list[Column]:
    return [
        start_time().alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("level"),
        song_id.alias("song_id"),
        artist_id.alias("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


SONGPLAY_COLUMNS = [
    "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "item_in_session", "location", "user_agent",
]

_MATCH_KEYS = {
    "title": [("song", "title")],
    "title_artist": [("song", "title"), ("artist", "artist_name")],
    "title_artist_duration": [("song", "title"), ("artist", "artist_name"), ("length", "duration")],
}


def _cond(keys) -> Column:
    cond = F.lit(True)
    for play_col, song_col in keys:
        cond = cond & (F.col(play_col) == F.col(song_col))
    return cond


def songplays_all_matches(events: DataFrame, catalog: DataFrame, match: str = "title") -> DataFrame:
    """Every distinct (play, song) pair whose match columns are equal; unmatched plays are absent.

    A popular title makes a hot join key; adaptive execution splits skewed
    join partitions at run time.
    """
    keys = _MATCH_KEYS[match]
    s = songs_once(catalog).select("song_id", "artist_id", *[sc for _, sc in keys])
    s = s.withColumnRenamed("artist_id", "_song_artist_id")
    j = plays(events).join(s, _cond(keys))
    return j.select(*_songplay(j, F.col("song_id"), F.col("_song_artist_id")))


def lowest_song_per_key(catalog: DataFrame, match: str) -> DataFrame:
    """One catalogue song per match key: the lowest song id, with its artist."""
    keys = [sc for _, sc in _MATCH_KEYS[match]]
    best = lowest_per_key(songs_once(catalog), keys, "song_id", ["artist_id"])
    return best.select(*keys, F.col("song_id").alias("_song_id"), F.col("artist_id").alias("_song_artist_id"))


def songplays_first_match(
    events: DataFrame, catalog: DataFrame, match: str = "title_artist_duration", keep_unmatched: bool = True
) -> DataFrame:
    """One row per play with at most one song: the lowest song id among the
    catalogue songs equal on the match columns; no match gives NULL ids (or
    drops the play when ``keep_unmatched`` is false)."""
    keys = _MATCH_KEYS[match]
    best = lowest_song_per_key(catalog, match)
    j = plays(events).join(best, _cond(keys), "left" if keep_unmatched else "inner")
    return j.select(*_songplay(j, F.col("_song_id"), F.col("_song_artist_id")))


def songplay_hash_id() -> Column:
    """Hex key of a play from its identifying columns, so it is unique per play."""
    return SF.hash_key([F.col("session_id"), F.col("item_in_session")], sep="|")


# ------------------------------------------------------------ simple answers

def plays_by_hour(events: DataFrame) -> DataFrame:
    return plays(events).groupBy(SF.epoch_ms_hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("plays"))


def distinct_users_by_gender(events: DataFrame) -> DataFrame:
    return (
        events.filter(F.col("userId") != "")
        .groupBy("gender")
        .agg(F.count_distinct("userId").alias("users"))
    )


def pages_not_visited_by_guests(events: DataFrame) -> DataFrame:
    pages = events.select("page").distinct()
    guest_pages = events.filter(F.col("userId") == "").select("page").distinct()
    return pages.subtract(guest_pages)


def top_artists_by_plays(events: DataFrame, k: int = 10) -> DataFrame:
    counts = plays(events).filter(F.col("artist").isNotNull()).groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))
    return counts.orderBy(F.col("plays").desc(), F.col("artist").asc()).limit(k)


def song_title_frequency(events: DataFrame) -> DataFrame:
    return plays(events).filter(F.col("song").isNotNull()).groupBy("song").agg(F.count(F.lit(1)).alias("plays"))


def event_log_summary(events: DataFrame) -> DataFrame:
    """Row count, time range, total listening time and distinct users, in one scan.

    Lengths carry five decimals, so they are summed exactly in decimal."""
    return events.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.sum(F.col("length").cast("decimal(20,5)")).cast("double").alias("total_length"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("users"),
    )


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Typed describe: count, mean, sample standard deviation, min and max per column."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"_c{i}"),
            F.avg(x).alias(f"_m{i}"),
            F.stddev_samp(x).alias(f"_s{i}"),
            F.min(x).alias(f"_lo{i}"),
            F.max(x).alias(f"_hi{i}"),
        ]
    agg = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"_c{i}").cast("long").alias("count"),
            F.col(f"_m{i}").alias("mean"),
            F.when(F.col(f"_c{i}") >= 2, F.col(f"_s{i}")).alias("stddev"),
            F.col(f"_lo{i}").alias("min"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def event_null_profile(events: DataFrame) -> DataFrame:
    return quality.null_profile(events)


EVENT_KEY_CANDIDATES = [["sessionId", "itemInSession"], ["sessionId", "itemInSession", "ts"], ["userId", "ts"]]


def event_key_profile(events: DataFrame) -> DataFrame:
    return quality.key_profile(events, EVENT_KEY_CANDIDATES)


def approx_listeners_per_song(events: DataFrame, lg_k: int = SF.HLL_LG_K) -> DataFrame:
    """Distinct listeners per song text, estimated with a mergeable HLL sketch."""
    p = plays(events).filter(F.col("song").isNotNull() & (F.col("userId") != ""))
    return p.groupBy("song").agg(SF.approx_distinct("userId", lg_k).alias("listeners"))


def approx_session_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 99th percentile of plays per session (rank error 1/accuracy)."""
    per_session = plays(events).groupBy("sessionId").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.25, 0.5, 0.75, 0.99], accuracy)
    return per_session.agg(q.alias("q")).select(
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])]
    )


# ------------------------------------------------------------ event sequences

def _sequence_base(events: DataFrame) -> DataFrame:
    return known_user_events(events).select("userId", "sessionId", "itemInSession", "ts", "page")


def _sequence_out(df: DataFrame, col: str) -> DataFrame:
    return df.select(
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "ts",
        "page",
        col,
    )


def churn_phase(events: DataFrame, marker: str = "Submit Downgrade") -> DataFrame:
    """Per event, how many marker events the user has at or after its ts (0 = after the last)."""
    x = running_flag_count(
        _sequence_base(events), ["userId"], "ts", F.col("page") == marker, "phase", at_or_after=True, frame="range"
    )
    return _sequence_out(x, "phase")


def home_periods(events: DataFrame, frame: str = "range", marker: str = "Home") -> DataFrame:
    """Number the periods between a user's marker (Home) visits.

    ``range``: events sharing a ts share the number. ``rows``: events are taken
    one by one in (ts, sessionId, itemInSession) order."""
    x = running_flag_count(
        _sequence_base(events),
        ["userId"],
        "ts",
        F.col("page") == marker,
        "period",
        frame=frame,
        tie_cols=["sessionId", "itemInSession"],
    )
    return _sequence_out(x, "period")


def avg_plays_between_home(events: DataFrame) -> DataFrame:
    """Mean plays per (user, period between Home visits), over groups that have plays."""
    periods = home_periods(events, frame="rows")
    per_group = periods.filter(F.col("page") == PLAY_PAGE).groupBy("user_id", "period").agg(F.count(F.lit(1)).alias("n"))
    return per_group.agg(F.avg("n").alias("avg_plays"))


def churn_user_features(events: DataFrame) -> DataFrame:
    """One row per user with activity counts, paid status and the churn label, in one aggregation."""
    e = known_user_events(events)

    def pages(name: str) -> Column:
        return F.count_if(F.col("page") == name).cast("long")

    last = F.max(F.struct(*[F.col(c) for c in EVENT_ORDER], F.col("level"))).alias("_last")
    agg = e.groupBy(F.col("userId").alias("user_id")).agg(
        pages(PLAY_PAGE).alias("plays"),
        pages("Thumbs Up").alias("thumbs_up"),
        pages("Thumbs Down").alias("thumbs_down"),
        pages("Submit Downgrade").alias("downgrades"),
        pages("Add Friend").alias("friends"),
        F.count_distinct("sessionId").alias("sessions"),
        last,
        ((F.max("ts") - F.min("ts")) / F.lit(86_400_000.0)).alias("active_days"),
        (F.count_if(F.col("page") == "Cancellation Confirmation") > 0).alias("churned"),
    )
    return agg.select(
        "user_id", "plays", "thumbs_up", "thumbs_down", "downgrades", "friends", "sessions",
        (F.col("_last.level") == "paid").alias("paid"), "active_days", "churned",
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (user, session) of logged-in users: first and last event time,
    events, plays, distinct songs played and the level at the session's last event.
    One aggregation; a long session is summed per task before the shuffle."""
    e = known_user_events(events)
    last = F.max(F.struct(F.col("ts"), F.col("itemInSession"), F.col("level"))).alias("_last")
    agg = e.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.min("ts").alias("started_ms"),
        F.max("ts").alias("ended_ms"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.count_distinct(F.when(F.col("page") == PLAY_PAGE, F.col("song"))).alias("distinct_songs"),
        last,
    )
    return agg.select(
        "user_id", "session_id", "started_ms", "ended_ms", "events", "plays", "distinct_songs",
        F.col("_last.level").alias("last_level"),
    )


def top_songs_per_user(events: DataFrame, k: int = 5) -> DataFrame:
    """Each logged-in user's k most played song texts (ties by song text), with
    play counts. Plays are counted per (user, song) first; the ranking then
    runs over those counts in slices, so a user with a vast history is not
    sorted in one task."""
    counts = (
        plays(events)
        .filter((F.col("userId") != "") & F.col("song").isNotNull())
        .groupBy(F.col("userId").alias("user_id"), "song")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    top = top_k_per_group(counts, ["user_id"], [F.col("plays").desc(), F.col("song").asc()], k, ["song"])
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "song", "plays")


def weekly_retention(events: DataFrame) -> DataFrame:
    """Per ISO week (Monday, UTC): users active that week, how many of them are
    active again the following week, and that share, NULL for the last week,
    which no later one can tell about. The self-join pairs one row per (user,
    week) with the same user's next week only."""
    weeks = (
        events.filter(F.col("userId") != "")
        .select(F.col("userId").alias("user_id"), F.date_trunc("week", SF.epoch_ms_to_date("ts").cast("timestamp")).cast("date").alias("week"))
        .distinct()
    )
    nxt = weeks.select("user_id", F.date_sub("week", 7).alias("week"), F.lit(1).alias("_back"))
    j = weeks.join(nxt, ["user_id", "week"], "left")
    return j.groupBy("week").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count("_back").alias("retained_users"),
    ).select(
        "week",
        "active_users",
        "retained_users",
        # One row per week is left, so looking at all of them together is cheap.
        F.when(F.lead("week").over(Window.orderBy("week")).isNotNull(), F.col("retained_users") / F.col("active_users")).alias("retention"),
    )


FILE_DAY_PATTERN = r"(\d{4}-\d{2}-\d{2})-events"


def late_event_report(events: DataFrame) -> DataFrame:
    """Per delivery file: rows, rows whose UTC event day is before the file's day,
    and the largest delay in days (0 when none is late). Sizes how late data
    can arrive, which bounds how long an incremental load must look back. A file
    without a day in its name has no late rows."""
    file_day = F.regexp_extract("file_name", FILE_DAY_PATTERN, 1).try_cast("date")
    late_days = F.datediff(file_day, SF.epoch_ms_to_date("ts"))
    return events.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late_days > 0).alias("late_rows"),
        F.greatest(F.coalesce(F.max(late_days), F.lit(0)), F.lit(0)).alias("max_days_late"),
    )


# ------------------------------------------------------------ keyed tables

def plays_by_session_item_rows(events: DataFrame) -> DataFrame:
    return plays(events).select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "artist",
        "song",
        "length",
    )


def plays_by_user_session_rows(events: DataFrame) -> DataFrame:
    return plays(events).filter(F.col("userId") != "").select(
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "artist",
        "song",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )


def listeners_by_song_rows(events: DataFrame) -> DataFrame:
    return plays(events).filter(F.col("song").isNotNull()).select(
        "song",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )


KEYED_TABLES = {
    # name: (rows, partition key, clustering columns)
    "plays_by_session_item": (plays_by_session_item_rows, ["session_id"], ["item_in_session"]),
    "plays_by_user_session": (plays_by_user_session_rows, ["user_id", "session_id"], ["item_in_session"]),
    "listeners_by_song": (listeners_by_song_rows, ["song"], ["session_id", "item_in_session"]),
}


def build_keyed_table(spark: SparkSession, events: DataFrame, name: str, location: str, buckets: int | None = None) -> str:
    """Write one query's keyed table under ``location`` and return its table name."""
    rows, key, clustering = KEYED_TABLES[name]
    db = create_database(spark, location, "music_keyed")
    return write_keyed_table(rows(events), f"{db}.{name}", key, clustering, buckets)


# ------------------------------------------------------------ loads

SONG_ORDER = ["title", "artist_id", "year", "duration"]


def songs_last_wins(catalog: DataFrame) -> DataFrame:
    """What a store keyed on song id keeps when every row overwrites the last:
    the greatest row per id by (year, duration, title, artist_id)."""
    rows = catalog.select("song_id", "title", "artist_id", "year", "duration")
    return last_wins(rows, ["song_id"], ["year", "duration", "title", "artist_id"])


def song_surrogate_keys(catalog: DataFrame) -> DataFrame:
    ids = catalog.filter(F.col("song_id").isNotNull()).select("song_id").distinct()
    return dense_keys(ids, ["song_id"], "song_key", rows_unique=True).select("song_key", "song_id")


ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
ARTIST_TABLE_SCHEMA = "artist_id string, name string, location string, latitude double, longitude double"


def load_artists_insert_ignore(spark: SparkSession, catalog: DataFrame, base: str, loads: int = 2) -> DataFrame:
    """Load the catalogue's artists into an (initially empty) artist table
    ``loads`` times; only unseen ids are added, the first row per id winning."""
    path = None
    for i in range(loads):
        target = spark.createDataFrame([], ARTIST_TABLE_SCHEMA) if path is None else spark.read.parquet(path)
        merged = insert_ignore(target, dim_artists(catalog), ["artist_id"], ARTIST_ORDER)
        path = write_version(merged, base, i)
    return spark.read.parquet(path)


USER_FIRST = ["first_name", "last_name", "gender"]
USER_LAST = ["level"]
USER_COLUMNS = ["user_id", *USER_FIRST, *USER_LAST]


def user_summaries(events: DataFrame, batch_col: str | None = None) -> DataFrame:
    """Per user (and batch), names and gender of the first play and level of the last."""
    p = plays(events).filter(F.col("userId") != "").select(
        F.col("userId").alias("user_id"),
        *EVENT_ORDER,
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *([batch_col] if batch_col else []),
    )
    keys = ["user_id"] + ([batch_col] if batch_col else [])
    return summarize_first_last(p, keys, EVENT_ORDER, USER_FIRST, USER_LAST)


def upsert_users_by_batch(spark: SparkSession, events: DataFrame, batch_col: str, base: str) -> DataFrame:
    """Apply plays to the users table one batch (delivery file) at a time.

    New users are inserted with the names of their first play in that batch,
    which they keep, even if a later batch brings an earlier play; known users
    take the level of their latest play. The per-batch summaries are computed in
    one distributed pass and written partitioned by batch, so each step reads
    only its own batch; each batch then rewrites the (small) users table as a
    new version. Re-applying a batch changes nothing. The batch list (one value per
    delivery file) is the only thing collected.
    """
    summary_path = f"{base}/batch_summaries"
    user_summaries(events, batch_col).write.partitionBy(batch_col).parquet(summary_path)
    summaries = spark.read.parquet(summary_path)
    batches = [r[0] for r in summaries.select(batch_col).distinct().orderBy(batch_col).collect()]
    schema = summaries.drop(batch_col).schema
    path = None
    for i, b in enumerate(batches):
        target = spark.createDataFrame([], schema) if path is None else spark.read.parquet(path)
        batch = summaries.filter(F.col(batch_col) == b).drop(batch_col)
        path = write_version(merge_first_kept(target, batch, ["user_id"]), f"{base}/users", i)
    if path is None:
        return spark.createDataFrame([], "user_id string, first_name string, last_name string, gender string, level string")
    return expand_first_last(spark.read.parquet(path), ["user_id"], USER_FIRST, USER_LAST)


# ------------------------------------------------------------ whole jobs

def lake_star(events: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The five star tables of the lake job.

    The fact keeps plays whose song and artist equal a catalogue song's title
    and artist name (lowest song id on several), numbered with a dense,
    deterministic ``songplay_id``.
    """
    matched = songplays_first_match(events, catalog, match="title_artist", keep_unmatched=False)
    # Plays are already one row per (session_id, item_in_session).
    fact = dense_keys(matched, ["session_id", "item_in_session"], "songplay_id", rows_unique=True).select(
        "songplay_id", *SONGPLAY_COLUMNS, F.year("start_time").alias("year"), F.month("start_time").alias("month")
    )
    time = dim_time(events)
    return {
        "songplays": fact,
        "users": dim_users(events),
        "songs": songs_once(catalog).select("song_id", "title", "artist_id", "year", "duration"),
        "artists": artists_one_per_id(catalog),
        "time": time,
    }


LAKE_PARTITIONS = {
    "songs": ["year", "artist_id"],
    "time": ["year", "month"],
    "songplays": ["year", "month"],
    "users": None,
    "artists": None,
}


def write_lake_star(star: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write the star as Parquet (partitioned as above), overwriting earlier output."""
    paths = {}
    for name, df in star.items():
        path = f"{out_dir}/{name}"
        parts = LAKE_PARTITIONS[name]
        if name == "songs":  # a folder per year and artist
            write_many_folders(df, path, parts)
        elif parts:
            rebalance(df, parts).write.mode("overwrite").partitionBy(*parts).parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


STAR_KEYS = {"songplays": "songplay_id", "users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}


def star_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """Report: non-empty tables, non-NULL unique keys, non-negative song measures,
    and every fact user present in the users table."""
    parts = []
    for name, key in STAR_KEYS.items():
        nonneg = ["duration", "year"] if name == "songs" else []
        parts.append(quality.table_checks(tables[name], name, True, [key], nonneg, [[key]]))
    parts.append(quality.foreign_key_check(tables["songplays"], "songplays", "user_id", tables["users"], "user_id"))
    return quality.union_reports(parts)


def warehouse_staging(events: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed staging copies of the raw events and songs under the declared schemas."""
    ev = events.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields])
    so = catalog.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SONG_SCHEMA.fields])
    return ev, so


def warehouse_load(spark: SparkSession, events: DataFrame, catalog: DataFrame, base: str) -> DataFrame:
    """Scheduled warehouse load: stage, append the fact, reload four dimensions, check.

    The fact keeps every play, with song and artist ids from a song equal on
    title, artist and duration (lowest id), and a hex ``songplay_id``. Plays
    already in the fact are not appended again, so a rerun adds nothing; the
    check reads only the fact partitions of the days being loaded.
    Raises if any of the five tables is empty.
    """
    stage_ev, stage_so = warehouse_staging(events, catalog)
    stage_ev.write.mode("overwrite").parquet(f"{base}/staging_events")
    stage_so.write.mode("overwrite").parquet(f"{base}/staging_songs")
    ev = spark.read.schema(EVENT_SCHEMA).parquet(f"{base}/staging_events")
    so = spark.read.schema(SONG_SCHEMA).parquet(f"{base}/staging_songs")

    fact_path = f"{base}/songplays"
    m = songplays_first_match(ev, so, "title_artist_duration")
    new_fact = m.select(
        songplay_hash_id().alias("songplay_id"), *SONGPLAY_COLUMNS, SF.epoch_ms_to_date(F.unix_millis("start_time")).alias("start_day")
    )
    # The fact is partitioned by play day; a load compares its plays only with
    # the stored plays of the same days.
    append_new_keys(spark, new_fact, fact_path, ["songplay_id"], "start_day")
    fact = spark.read.parquet(fact_path).select("songplay_id", *SONGPLAY_COLUMNS)

    dims = {
        "users": dim_users(ev),
        "songs": dim_songs(so),
        "artists": dim_artists(so),
        "time": fact.select("start_time").distinct().select("start_time", *time_parts()),
    }
    for name, df in dims.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    tables = {name: spark.read.parquet(f"{base}/{name}") for name in ["songplays", *dims]}
    report = quality.union_reports([quality.table_checks(df, name) for name, df in tables.items()])
    quality.raise_on_failure(report)
    return fact


def keyed_load(spark: SparkSession, events: DataFrame, catalog: DataFrame, base: str, runs: int = 2) -> dict[str, str]:
    """Client-style load, rerunnable: songs and artists insert-if-absent, users
    upserted, distinct times, and plays matched to at most one song with no
    duplicate play keys. Each run writes new versions; returns the last paths."""
    paths: dict[str, str | None] = {"songs": None, "artists": None, "users": None, "time": None, "songplays": None}
    song_rows = songs_once(catalog).select("song_id", "title", "artist_id", "year", "duration")
    user_summary = cut_lineage(user_summaries(events))  # a row per user, which every run merges
    starts = plays(events).select(start_time().alias("start_time")).distinct().select("start_time", *time_parts())
    for run in range(runs):
        def current(name, like):
            p = paths[name]
            return spark.createDataFrame([], like.schema) if p is None else spark.read.parquet(p)

        songs = insert_ignore(current("songs", song_rows), song_rows, ["song_id"], SONG_ORDER)
        arts = dim_artists(catalog)
        artists = insert_ignore(current("artists", arts), arts, ["artist_id"], ARTIST_ORDER)
        users = merge_first_last(current("users", user_summary), user_summary, ["user_id"])
        time = current("time", starts).unionByName(starts).distinct()
        # Known plays are left out before songs are looked up, so a rerun moves each event once.
        fresh, songplays = events, None
        if paths["songplays"]:
            songplays = spark.read.parquet(paths["songplays"])
            stored = songplays.select(F.col("session_id").alias("sessionId"), F.col("item_in_session").alias("itemInSession"))
            fresh = events.join(stored, EVENT_KEY, "left_anti")
        matched = songplays_first_match(fresh, catalog, "title_artist_duration")
        songplays = songplays.unionByName(matched) if songplays else matched
        for name, df in [("songs", songs), ("artists", artists), ("users", users), ("time", time), ("songplays", songplays)]:
            paths[name] = write_version(df, f"{base}/{name}", run)
    return {k: v for k, v in paths.items() if v}


# ------------------------------------------------------------ queries over a table folder

def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, sf_dir, "listen_events")


def _catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "song_catalog")


def dim_songs_query(spark, sf_dir):
    return dim_songs(_catalog(spark, sf_dir))


def dim_artists_query(spark, sf_dir):
    return dim_artists(_catalog(spark, sf_dir))


def dim_users_query(spark, sf_dir):
    return dim_users(_events(spark, sf_dir))


def dim_time_query(spark, sf_dir):
    return dim_time(_events(spark, sf_dir))


def songplays_title_match_query(spark, sf_dir):
    return songplays_all_matches(_events(spark, sf_dir), _catalog(spark, sf_dir), "title")


def songplays_title_artist_query(spark, sf_dir):
    return songplays_all_matches(_events(spark, sf_dir), _catalog(spark, sf_dir), "title_artist")


def songplays_first_match_query(spark, sf_dir):
    return songplays_first_match(_events(spark, sf_dir), _catalog(spark, sf_dir), "title_artist_duration")


def plays_by_hour_query(spark, sf_dir):
    return plays_by_hour(_events(spark, sf_dir))


def distinct_users_by_gender_query(spark, sf_dir):
    return distinct_users_by_gender(_events(spark, sf_dir))


def pages_not_visited_by_guests_query(spark, sf_dir):
    return pages_not_visited_by_guests(_events(spark, sf_dir))


def top_artists_by_plays_query(spark, sf_dir):
    return top_artists_by_plays(_events(spark, sf_dir))


def song_title_frequency_query(spark, sf_dir):
    return song_title_frequency(_events(spark, sf_dir))


def event_log_summary_query(spark, sf_dir):
    return event_log_summary(_events(spark, sf_dir))


def song_length_describe_query(spark, sf_dir):
    return describe_columns(_events(spark, sf_dir), ["length", "itemInSession"])


def event_null_profile_query(spark, sf_dir):
    return event_null_profile(_events(spark, sf_dir))


def event_key_profile_query(spark, sf_dir):
    return event_key_profile(_events(spark, sf_dir))


def approx_listeners_per_song_query(spark, sf_dir):
    return approx_listeners_per_song(_events(spark, sf_dir))


def approx_session_length_quantiles_query(spark, sf_dir):
    return approx_session_length_quantiles(_events(spark, sf_dir))


def churn_phase_query(spark, sf_dir):
    return churn_phase(_events(spark, sf_dir))


def home_periods_range_query(spark, sf_dir):
    return home_periods(_events(spark, sf_dir), "range")


def home_periods_rows_query(spark, sf_dir):
    return home_periods(_events(spark, sf_dir), "rows")


def avg_plays_between_home_query(spark, sf_dir):
    return avg_plays_between_home(_events(spark, sf_dir))


def session_summary_query(spark, sf_dir):
    return session_summary(_events(spark, sf_dir))


def top_songs_per_user_query(spark, sf_dir):
    return top_songs_per_user(_events(spark, sf_dir))


def weekly_retention_query(spark, sf_dir):
    return weekly_retention(_events(spark, sf_dir))


def late_event_report_query(spark, sf_dir):
    return late_event_report(_events(spark, sf_dir))


def churn_user_features_query(spark, sf_dir):
    return churn_user_features(_events(spark, sf_dir))


def _keyed_query(spark, sf_dir, name):
    table = build_keyed_table(spark, _events(spark, sf_dir), name, new_work_dir(spark, name))
    return spark.table(table).drop(KEY_HASH)


def plays_by_session_item_query(spark, sf_dir):
    return _keyed_query(spark, sf_dir, "plays_by_session_item")


def plays_by_user_session_query(spark, sf_dir):
    return _keyed_query(spark, sf_dir, "plays_by_user_session")


def listeners_by_song_query(spark, sf_dir):
    return _keyed_query(spark, sf_dir, "listeners_by_song")


def songs_last_wins_query(spark, sf_dir):
    return songs_last_wins(_catalog(spark, sf_dir))


def song_surrogate_keys_query(spark, sf_dir):
    return song_surrogate_keys(_catalog(spark, sf_dir))


def artists_insert_ignore_query(spark, sf_dir):
    return load_artists_insert_ignore(spark, _catalog(spark, sf_dir), new_work_dir(spark, "artists"))


def user_level_upsert_query(spark, sf_dir):
    return upsert_users_by_batch(spark, _events(spark, sf_dir), "file_name", new_work_dir(spark, "users_upsert"))


def music_lake_star_query(spark, sf_dir):
    """Run the lake job and return the written play fact."""
    star = lake_star(_events(spark, sf_dir), _catalog(spark, sf_dir))
    paths = write_lake_star(star, new_work_dir(spark, "music_lake"))
    cols = ["songplay_id", *SONGPLAY_COLUMNS, "year", "month"]
    return spark.read.parquet(paths["songplays"]).select(*cols)


def star_quality_report_query(spark, sf_dir):
    """Build and write the star, write the check report, then fail if a check failed."""
    base = new_work_dir(spark, "music_star_checks")
    paths = write_lake_star(lake_star(_events(spark, sf_dir), _catalog(spark, sf_dir)), base)
    tables = {k: spark.read.parquet(v) for k, v in paths.items()}
    report_path = f"{base}/quality_report"
    star_quality(tables).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    quality.raise_on_failure(report)
    return report


def music_warehouse_load_query(spark, sf_dir):
    return warehouse_load(spark, _events(spark, sf_dir), _catalog(spark, sf_dir), new_work_dir(spark, "music_warehouse"))


def music_keyed_load_query(spark, sf_dir):
    paths = keyed_load(spark, _events(spark, sf_dir), _catalog(spark, sf_dir), new_work_dir(spark, "music_keyed_load"))
    return expand_first_last(spark.read.parquet(paths["users"]), ["user_id"], USER_FIRST, USER_LAST)


# ------------------------------------------------------------ SQL stating the expected answers (DuckDB)

_PLAYS = "(SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong')"
_USER_EVENTS = "(SELECT DISTINCT * FROM listen_events WHERE userId <> '')"
_SONGPLAY_SELECT = """to_timestamp(p.ts // 1000) AS start_time, p.userId AS user_id, p.level,
       s.song_id, s.artist_id, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.location, p.userAgent AS user_agent"""

SONG_DIMENSION_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL
"""

ARTIST_ATTRIBUTE_ROWS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL
"""

USERS_LATEST_PLAY_SQL = f"""
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
  FROM {_PLAYS} WHERE userId <> '') WHERE rn = 1
"""

PLAY_TIME_PARTS_SQL = f"""
SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year,
       CAST(dayofweek(t) + 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT to_timestamp(ts // 1000) AS t FROM {_PLAYS})
"""

PLAYS_MATCHING_TITLE_SQL = f"""
SELECT {_SONGPLAY_SELECT}
FROM {_PLAYS} p JOIN (SELECT DISTINCT song_id, title, artist_id FROM song_catalog WHERE song_id IS NOT NULL) s
  ON p.song = s.title
"""

PLAYS_MATCHING_TITLE_ARTIST_SQL = f"""
SELECT {_SONGPLAY_SELECT}
FROM {_PLAYS} p
JOIN (SELECT DISTINCT song_id, title, artist_name, artist_id FROM song_catalog WHERE song_id IS NOT NULL) s
  ON p.song = s.title AND p.artist = s.artist_name
"""

PLAYS_FIRST_SONG_MATCH_SQL = f"""
SELECT {_SONGPLAY_SELECT}
FROM {_PLAYS} p
LEFT JOIN (SELECT title, artist_name, duration, min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id
           FROM song_catalog WHERE song_id IS NOT NULL GROUP BY title, artist_name, duration) s
  ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
"""

PLAYS_FACT_WITH_HASH_KEY_SQL = f"""
SELECT md5(CAST(p.sessionId AS VARCHAR) || '|' || CAST(p.itemInSession AS VARCHAR)) AS songplay_id,
       {_SONGPLAY_SELECT}
FROM {_PLAYS} p
LEFT JOIN (SELECT title, artist_name, duration, min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id
           FROM song_catalog WHERE song_id IS NOT NULL GROUP BY title, artist_name, duration) s
  ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
"""

PLAYS_PER_HOUR_SQL = f"""
SELECT CAST(hour(to_timestamp(ts // 1000)) AS INTEGER) AS hour, COUNT(*) AS plays FROM {_PLAYS} GROUP BY 1
"""

USERS_PER_GENDER_SQL = """
SELECT gender, COUNT(DISTINCT userId) AS users FROM listen_events WHERE userId <> '' GROUP BY gender
"""

PAGES_NEVER_SEEN_BY_GUESTS_SQL = """
SELECT DISTINCT page FROM listen_events EXCEPT SELECT DISTINCT page FROM listen_events WHERE userId = ''
"""

TOP_ARTISTS_SQL = f"""
SELECT artist, COUNT(*) AS plays FROM {_PLAYS} WHERE artist IS NOT NULL GROUP BY artist
ORDER BY plays DESC, artist ASC LIMIT 10
"""

PLAYS_PER_SONG_TEXT_SQL = f"""
SELECT song, COUNT(*) AS plays FROM {_PLAYS} WHERE song IS NOT NULL GROUP BY song
"""

EVENT_LOG_TOTALS_SQL = """
SELECT COUNT(*) AS rows, min(ts) AS min_ts, max(ts) AS max_ts,
       CAST(SUM(CAST(length AS DECIMAL(20,5))) AS DOUBLE) AS total_length,
       COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users
FROM listen_events
"""

LENGTH_AND_ITEM_STATS_SQL = """
SELECT 'length' AS "column", COUNT(length) AS count, avg(length) AS mean,
       CASE WHEN COUNT(length) >= 2 THEN stddev_samp(length) END AS stddev,
       CAST(min(length) AS DOUBLE) AS min, CAST(max(length) AS DOUBLE) AS max FROM listen_events
UNION ALL
SELECT 'itemInSession', COUNT(itemInSession), avg(itemInSession),
       CASE WHEN COUNT(itemInSession) >= 2 THEN stddev_samp(itemInSession) END,
       CAST(min(itemInSession) AS DOUBLE), CAST(max(itemInSession) AS DOUBLE) FROM listen_events
"""

# One SELECT per event column, generated from the column list.
EVENT_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, COUNT(*) AS rows FROM listen_events"
    for c in [f.name for f in EVENT_SCHEMA.fields] + ["file_name"]
)

EVENT_KEY_UNIQUENESS_SQL = """
SELECT 'sessionId,itemInSession' AS key, COUNT(*) AS rows, COUNT(DISTINCT (sessionId, itemInSession)) AS distinct_keys,
       COUNT(*) = COUNT(DISTINCT (sessionId, itemInSession)) AS "unique" FROM listen_events
UNION ALL
SELECT 'sessionId,itemInSession,ts', COUNT(*), COUNT(DISTINCT (sessionId, itemInSession, ts)),
       COUNT(*) = COUNT(DISTINCT (sessionId, itemInSession, ts)) FROM listen_events
UNION ALL
SELECT 'userId,ts', COUNT(*), COUNT(DISTINCT (userId, ts)), COUNT(*) = COUNT(DISTINCT (userId, ts)) FROM listen_events
"""

DOWNGRADES_AT_OR_AFTER_SQL = f"""
SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, ts, page,
       CAST(SUM(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) OVER (
         PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS phase
FROM {_USER_EVENTS}
"""

HOME_PERIODS_BY_TS_SQL = f"""
SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, ts, page,
       CAST(SUM(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
         PARTITION BY userId ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS period
FROM {_USER_EVENTS}
"""

HOME_PERIODS_BY_ROW_SQL = f"""
SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, ts, page,
       CAST(SUM(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
         PARTITION BY userId ORDER BY ts, sessionId, itemInSession
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS period
FROM {_USER_EVENTS}
"""

MEAN_PLAYS_PER_HOME_PERIOD_SQL = f"""
SELECT avg(n) AS avg_plays FROM (
  SELECT user_id, period, COUNT(*) AS n FROM ({HOME_PERIODS_BY_ROW_SQL}) WHERE page = 'NextSong'
  GROUP BY user_id, period)
"""

USER_CHURN_FEATURES_SQL = f"""
SELECT userId AS user_id,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       COUNT(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
       COUNT(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrades,
       COUNT(*) FILTER (WHERE page = 'Add Friend') AS friends,
       COUNT(DISTINCT sessionId) AS sessions,
       (list(level ORDER BY ts DESC, sessionId DESC, itemInSession DESC))[1] = 'paid' AS paid,
       (max(ts) - min(ts)) / 86400000.0 AS active_days,
       bool_or(page = 'Cancellation Confirmation') AS churned
FROM {_USER_EVENTS} GROUP BY userId
"""

SESSION_SUMMARY_SQL = f"""
SELECT userId AS user_id, sessionId AS session_id, min(ts) AS started_ms, max(ts) AS ended_ms, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT CASE WHEN page = 'NextSong' THEN song END) AS distinct_songs,
       (list(level ORDER BY ts DESC, itemInSession DESC))[1] AS last_level
FROM {_USER_EVENTS} GROUP BY userId, sessionId
"""

LATE_EVENTS_PER_FILE_SQL = r"""
SELECT file_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE file_day - event_day > 0) AS late_rows,
       CAST(greatest(coalesce(max(file_day - event_day), 0), 0) AS INTEGER) AS max_days_late
FROM (SELECT file_name, TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})-events', 1) AS DATE) AS file_day,
             DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS event_day FROM listen_events)
GROUP BY file_name
"""

TOP_SONGS_PER_USER_SQL = f"""
SELECT user_id, CAST(rk AS INTEGER) AS rank, song, plays FROM (
  SELECT user_id, song, plays, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, song ASC) AS rk FROM (
    SELECT userId AS user_id, song, COUNT(*) AS plays FROM {_PLAYS}
    WHERE userId <> '' AND song IS NOT NULL GROUP BY userId, song))
WHERE rk <= 5
"""

WEEKLY_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT userId AS user_id,
                  CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER)) AS DATE) AS week
           FROM listen_events WHERE userId <> '')
SELECT a.week, COUNT(*) AS active_users, COUNT(b.user_id) AS retained_users,
       CASE WHEN a.week < (SELECT max(week) FROM w) THEN COUNT(b.user_id) / COUNT(*) END AS retention
FROM w a LEFT JOIN w b ON b.user_id = a.user_id AND b.week = a.week + INTERVAL 7 DAY
GROUP BY a.week
"""

SONG_LAST_WRITE_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id
     ORDER BY year DESC NULLS LAST, duration DESC NULLS LAST, title DESC NULLS LAST, artist_id DESC NULLS LAST) AS rn
  FROM song_catalog WHERE song_id IS NOT NULL) WHERE rn = 1
"""

ARTIST_FIRST_ROW_SQL = """
SELECT artist_id, name, location, latitude, longitude FROM (
  SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude,
         row_number() OVER (PARTITION BY artist_id ORDER BY artist_location ASC NULLS FIRST,
           artist_name ASC NULLS FIRST, artist_latitude ASC NULLS FIRST, artist_longitude ASC NULLS FIRST) AS rn
  FROM song_catalog WHERE artist_id IS NOT NULL) WHERE rn = 1
"""

USERS_FIRST_NAMES_LATEST_LEVEL_SQL = f"""
SELECT userId AS user_id,
       (list(firstName ORDER BY ts, sessionId, itemInSession))[1] AS first_name,
       (list(lastName ORDER BY ts, sessionId, itemInSession))[1] AS last_name,
       (list(gender ORDER BY ts, sessionId, itemInSession))[1] AS gender,
       (list(level ORDER BY ts DESC, sessionId DESC, itemInSession DESC))[1] AS level
FROM {_PLAYS} WHERE userId <> '' GROUP BY userId
"""

USERS_FIRST_BATCH_NAMES_LATEST_LEVEL_SQL = f"""
SELECT userId AS user_id,
       (list(firstName ORDER BY file_name, ts, sessionId, itemInSession))[1] AS first_name,
       (list(lastName ORDER BY file_name, ts, sessionId, itemInSession))[1] AS last_name,
       (list(gender ORDER BY file_name, ts, sessionId, itemInSession))[1] AS gender,
       (list(level ORDER BY ts DESC, sessionId DESC, itemInSession DESC))[1] AS level
FROM {_PLAYS} WHERE userId <> '' GROUP BY userId
"""

PLAY_BY_SESSION_ITEM_SQL = f"""
SELECT sessionId AS session_id, itemInSession AS item_in_session, artist, song, length FROM {_PLAYS}
"""

PLAYLIST_BY_USER_SESSION_SQL = f"""
SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, artist, song,
       firstName AS first_name, lastName AS last_name
FROM {_PLAYS} WHERE userId <> ''
"""

LISTENERS_OF_SONG_SQL = f"""
SELECT song, sessionId AS session_id, itemInSession AS item_in_session, firstName AS first_name, lastName AS last_name
FROM {_PLAYS} WHERE song IS NOT NULL
"""


# ------------------------------------------------------------ churn model

CHURN_FEATURES = ["plays", "thumbs_up", "thumbs_down", "downgrades", "friends", "sessions", "active_days", "paid_flag"]


def train_churn_model(features: DataFrame, max_iter: int = 50, reg: float = 0.01):
    """Fit a standardised logistic regression of ``churned`` on the activity
    features with Spark MLlib; returns the fitted pipeline."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    data = features.withColumn("paid_flag", F.col("paid").cast("double")).withColumn("label", F.col("churned").cast("double"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(maxIter=max_iter, regParam=reg, labelCol="label", featuresCol="features"),
        ]
    )
    return pipeline.fit(data)


def score_churn(model, features: DataFrame) -> DataFrame:
    """Per user: the churn label, the model's churn probability and its prediction."""
    from pyspark.ml.functions import vector_to_array

    data = features.withColumn("paid_flag", F.col("paid").cast("double"))
    scored = model.transform(data)
    return scored.select(
        "user_id",
        "churned",
        vector_to_array("probability")[1].alias("churn_probability"),
        (F.col("prediction") == 1.0).alias("predicted_churn"),
    )


def churn_model_query(spark, sf_dir):
    """Train on every user's features and score each user."""
    features = churn_user_features(_events(spark, sf_dir)).cache()
    model = train_churn_model(features)
    model.write().overwrite().save(new_work_dir(spark, "churn_model"))
    return score_churn(model, features)

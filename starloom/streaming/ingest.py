"""Incremental ingest of daily event files with Structured Streaming.

The file source remembers in its checkpoint which files it has read, so a
restart reads no file twice and a run with no new files adds nothing. Each
micro-batch is merged into its target with ``foreachBatch``: the batch's
plays are de-duplicated on their event key, and compared only with the rows
already stored for the event days the batch touches (the target is
partitioned by event day, so that read is pruned to a few partitions). A
replayed batch therefore writes nothing new, and late rows land in the day
they belong to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import functions as SF
from starloom.operators.loads import append_new_keys, not_stored
from starloom.plans.music import EVENT_KEY, EVENT_SCHEMA, PLAY_PAGE, lowest_song_per_key

# Where a delivery file sits relative to the log root: log_data/YYYY/MM/<day>-events.json.
FILE_NAME_PATTERN = r"(log_data/.+)$"
# Copied files keep their modification times, so a new file can look years old.
MAX_FILE_AGE = "36500d"


def event_file_stream(
    spark: SparkSession,
    source_dir: str,
    files_per_trigger: int | None = None,
    schema: T.StructType = EVENT_SCHEMA,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """Stream the JSON-lines event files under ``source_dir`` with a declared schema,
    adding the delivery file's name relative to the log root. Files that are more
    than ``max_file_age`` older than the newest one read are skipped."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    reader = reader.option("maxFileAge", max_file_age)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.json(source_dir).withColumn(
        "file_name", F.regexp_extract(F.col("_metadata.file_path"), FILE_NAME_PATTERN, 1)
    )


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_play_fact(
    spark: SparkSession,
    source_dir: str,
    catalog: DataFrame,
    fact_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each newly arrived file's plays to the play fact, matched to the
    lowest catalogue song equal on title, artist and duration (else NULL).

    Runs all available files (in micro-batches of ``files_per_trigger``) and
    stops; call again when new files arrive. Returns the fact table.
    """
    best = lowest_song_per_key(catalog, "title_artist_duration").cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = ["session_id", "item_in_session"]
        plays = batch.filter(F.col("page") == PLAY_PAGE).withColumnsRenamed(dict(zip(EVENT_KEY, key, strict=True)))
        # Stored plays and copies are left out before songs are looked up.
        fresh, days = not_stored(batch.sparkSession, plays.withColumn("event_day", SF.epoch_ms_to_date("ts")), fact_path, key, "event_day")
        if not days:
            return
        j = fresh.dropDuplicates(key).join(
            best,
            (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name")) & (F.col("length") == F.col("duration")),
            "left",
        )
        rows = j.select(
            SF.epoch_ms_to_timestamp("ts").alias("start_time"),
            F.col("userId").alias("user_id"),
            "level",
            F.col("_song_id").alias("song_id"),
            *key,
            "file_name",
            "event_day",
        )
        rows.write.mode("append").partitionBy("event_day").parquet(fact_path)

    _run(event_file_stream(spark, source_dir, files_per_trigger), handle, checkpoint)
    best.unpersist()
    return spark.read.parquet(fact_path)


def stream_daily_plays(
    spark: SparkSession, source_dir: str, base: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Keep a count of plays per UTC event day as files arrive, late rows included.

    Each batch adds its unseen play keys to a day-partitioned key table, then
    recounts only the days it touched and replaces those days' counts.
    """
    keys_path, counts_path = f"{base}/play_keys", f"{base}/daily_plays"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        plays = batch.filter(F.col("page") == PLAY_PAGE).select(*EVENT_KEY, SF.epoch_ms_to_date("ts").alias("day"))
        days = append_new_keys(session, plays.dropDuplicates(EVENT_KEY), keys_path, EVENT_KEY, "day")
        if not days:
            return
        counts = (
            session.read.parquet(keys_path)
            .filter(F.col("day").isin(days))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("plays"))
        )
        (
            counts.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(counts_path)
        )

    _run(event_file_stream(spark, source_dir, files_per_trigger), handle, checkpoint)
    return spark.read.parquet(counts_path).select("day", "plays")

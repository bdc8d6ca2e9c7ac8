"""Why plays find no song in the catalogue.

A play matches a song on title, artist and duration, exactly. The plays left
over are matched again in steps that ask for less: without the duration, then
on cleaned text. What still finds nothing is absent from the catalogue.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.udfs import python_column, register_sql_function
from starloom.operators.joins import lowest_per_key
from starloom.plans.music import plays, songs_once
from starloom.session import use_utc
from starloom.sources import read_table

CLEANING_FUNCTION = "clean_song_text"


def clean_text(text: str | None) -> str | None:
    """``text`` with composed accents, in lower case, without spaces at its ends."""
    return None if text is None else unicodedata.normalize("NFC", text).lower().strip(" ")


def _cleaned(df: DataFrame, columns: dict[str, str], clean: Callable[[Column], Column] | str) -> DataFrame:
    """Add each cleaned column under its new name; SQL text sees the value as ``text``."""
    for name, column in columns.items():
        if isinstance(clean, str):
            df = df.withColumn("text", F.col(column)).withColumn(name, F.expr(clean)).drop("text")
        else:
            df = df.withColumn(name, clean(F.col(column)))
    return df


def unmatched_plays(events: DataFrame, catalog: DataFrame, clean: Callable[[Column], Column] | str | None = None) -> DataFrame:
    """A row for each (song, artist) of plays that no catalogue song equals in title, artist and duration.

    ``reason`` is ``duration`` if a song has this title and artist, ``text`` if
    one has after cleaning, else ``absent``; ``song_id`` is the lowest of the
    songs found. ``clean`` replaces :func:`clean_text`: a function of a column,
    or SQL text over a column ``text`` such as ``lower(trim(text))``, which may
    call the caller's registered functions. Only distinct texts are cleaned.
    """
    clean = clean or python_column(clean_text, "string")
    songs = songs_once(catalog).select("song_id", "title", "artist_name", "duration")
    same = (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name"))
    left = plays(events).select("song", "artist", "length", "userId").join(songs, same & (F.col("length") == F.col("duration")), "left_anti")
    wanted = left.groupBy("song", "artist").agg(
        F.count("*").alias("plays"), F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners")
    )
    exact = lowest_per_key(songs, ["title", "artist_name"], "song_id").withColumnRenamed("song_id", "_exact")
    told = wanted.join(exact, same, "left").drop("title", "artist_name")
    unknown = _cleaned(told.where("_exact IS NULL"), {"_title": "song", "_artist": "artist"}, clean)
    loose = lowest_per_key(_cleaned(exact, {"_title": "title", "_artist": "artist_name"}, clean), ["_title", "_artist"], "_exact")
    found = unknown.drop("_exact").join(loose.withColumnRenamed("_exact", "_loose"), ["_title", "_artist"], "left")
    columns = ["song", "artist", "reason", "song_id", "plays", "listeners"]
    by_duration = told.where("_exact IS NOT NULL").withColumns({"reason": F.lit("duration"), "song_id": F.col("_exact")})
    by_text = found.withColumns({"reason": F.when(F.col("_loose").isNotNull(), "text").otherwise("absent"), "song_id": F.col("_loose")})
    return by_duration.select(*columns).unionByName(by_text.select(*columns))


def unmatched_plays_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaning is called from SQL text, as a caller's own would be."""
    use_utc(spark)
    register_sql_function(spark, CLEANING_FUNCTION, clean_text, "string")
    events, catalog = read_table(spark, sf_dir, "listen_events"), read_table(spark, sf_dir, "song_catalog")
    return unmatched_plays(events, catalog, f"{CLEANING_FUNCTION}(text)")


# ------------------------------------------------------------ SQL stating the expected answer (DuckDB)

UNMATCHED_SONGS_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, song, artist, length, userId FROM listen_events WHERE page = 'NextSong'),
u AS (
  SELECT song, artist, COUNT(*) AS plays, COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
  FROM p WHERE NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length)
  GROUP BY song, artist
), exact AS (SELECT title, artist_name, min(song_id) AS id FROM song_catalog GROUP BY 1, 2),
loose AS (
  SELECT trim(lower(nfc_normalize(title)), ' ') AS title, trim(lower(nfc_normalize(artist_name)), ' ') AS artist_name, min(song_id) AS id
  FROM song_catalog GROUP BY 1, 2
)
SELECT u.song, u.artist, CASE WHEN e.id IS NOT NULL THEN 'duration' WHEN l.id IS NOT NULL THEN 'text' ELSE 'absent' END AS reason,
       coalesce(e.id, l.id) AS song_id, plays, listeners
FROM u LEFT JOIN exact e ON u.song = e.title AND u.artist = e.artist_name
LEFT JOIN loose l ON trim(lower(nfc_normalize(u.song)), ' ') = l.title AND trim(lower(nfc_normalize(u.artist)), ' ') = l.artist_name
"""

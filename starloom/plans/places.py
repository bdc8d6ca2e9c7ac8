"""Where artists come from, told by the nearest city, since location texts are empty or unclean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import lowest_per_key
from starloom.operators.nearest import nearest_sites
from starloom.plans.cities import CITY_COORDINATES_SQL, city_coordinates
from starloom.session import use_utc
from starloom.sources import read_table

ON_GLOBE = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def artist_cities(catalog: DataFrame, cities: DataFrame) -> DataFrame:
    """The nearest city, its country and the distance for each artist with a known place.

    An artist's place is that of the song with the lowest id among those with
    coordinates on the globe. Cities without such coordinates take no part; if
    none has any, the city is NULL.
    """
    songs = catalog.select("artist_id", "song_id", F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))
    artists = lowest_per_key(songs.where("artist_id IS NOT NULL").where(ON_GLOBE), ["artist_id"], "song_id", ["latitude", "longitude"])
    known = city_coordinates(cities).where(ON_GLOBE)
    named = known.select(F.col("id").alias("city_id"), F.col("name").alias("city"), "country")
    found = nearest_sites(artists, known).withColumnRenamed("id", "city_id").join(named, "city_id")
    return artists.join(found, ["latitude", "longitude"], "left").select("artist_id", "city_id", "city", "country", "distance_km")


def artist_cities_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return artist_cities(read_table(spark, sf_dir, "song_catalog"), read_table(spark, sf_dir, "city_points"))


# ------------------------------------------------------------ SQL stating the expected answer (DuckDB)

_HALF_CHORD = (
    "sqrt(pow(sin(radians(a.latitude - c.latitude) / 2), 2)"
    " + cos(radians(a.latitude)) * cos(radians(c.latitude)) * pow(sin(radians(a.longitude - c.longitude) / 2), 2))"
)

NEAREST_CITY_SQL = f"""
WITH a AS (
  SELECT artist_id, arg_min(artist_latitude, song_id) AS latitude, arg_min(artist_longitude, song_id) AS longitude FROM song_catalog
  WHERE artist_id IS NOT NULL AND artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180 GROUP BY artist_id
), c AS (SELECT * FROM ({CITY_COORDINATES_SQL}) WHERE {ON_GLOBE})
SELECT artist_id, c.id AS city_id, c.name AS city, c.country, round(2 * 6371 * asin(least(1, {_HALF_CHORD})), 6) AS distance_km
FROM a LEFT JOIN c ON true
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY round({_HALF_CHORD}, 12), c.id) = 1
"""

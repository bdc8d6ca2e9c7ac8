"""City list: ``POINT(x y)`` text into longitude and latitude columns.

The first coordinate of a WKT point is the longitude. Anything that is not a
point with two plain decimal numbers (``POINT EMPTY``, NULL, junk) gives NULL
coordinates rather than an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import use_utc
from starloom.sources import read_table, write_csv

_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)"
POINT_PATTERN = rf"^POINT\(({_NUMBER}) ({_NUMBER})\)$"

CITY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("coords", T.StringType()),
        T.StructField("start_year", T.LongType()),
        T.StructField("url_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_state", T.StringType()),
    ]
)


def point_coordinates(c: str) -> tuple[F.Column, F.Column]:
    ok = F.coalesce(F.col(c).rlike(POINT_PATTERN), F.lit(False))
    lon = F.when(ok, F.regexp_extract(F.col(c), POINT_PATTERN, 1).try_cast("double"))
    lat = F.when(ok, F.regexp_extract(F.col(c), POINT_PATTERN, 2).try_cast("double"))
    return lon, lat


def city_coordinates(cities: DataFrame, keep: list[str] | None = None) -> DataFrame:
    lon, lat = point_coordinates("coords")
    keep = keep if keep is not None else ["country"]
    return cities.select("id", "name", lon.alias("longitude"), lat.alias("latitude"), *keep)


EXPORT_COLUMNS = ["start_year", "url_name", "country", "country_state"]


def city_export_job(spark: SparkSession, csv_in: str, csv_out: str) -> DataFrame:
    """Whole city job: read the city CSV, split the coordinates, write a CSV with
    a header, and return what was written, read back."""
    cities = spark.read.option("header", "true").option("escape", '"').schema(CITY_SCHEMA).csv(csv_in)
    out = city_coordinates(cities, EXPORT_COLUMNS)
    write_csv(out, csv_out, mode="overwrite")
    schema = (
        "id bigint, name string, longitude double, latitude double, start_year bigint, url_name string, "
        "country string, country_state string"
    )
    return spark.read.option("header", "true").option("escape", '"').schema(schema).csv(csv_out)


def city_coordinates_query(spark, sf_dir):
    use_utc(spark)
    return city_coordinates(read_table(spark, sf_dir, "city_points"))


CITY_COORDINATES_SQL = f"""
SELECT id, name,
       CASE WHEN regexp_matches(coords, '{POINT_PATTERN}') THEN TRY_CAST(regexp_extract(coords, '{POINT_PATTERN}', 1) AS DOUBLE) END AS longitude,
       CASE WHEN regexp_matches(coords, '{POINT_PATTERN}') THEN TRY_CAST(regexp_extract(coords, '{POINT_PATTERN}', 2) AS DOUBLE) END AS latitude,
       country
FROM city_points
"""

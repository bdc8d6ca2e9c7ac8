"""The nearest of many sites on a globe for each of many places, exactly and without comparing all of them.

Places and sites are points on a unit sphere, which lies in a grid of cubes that
splits into finer ones level by level. Going down, a place keeps only the cubes
that can still hold its nearest site: those no farther away than the nearest of
one known site per cube. In the end it meets the sites of a few small cubes.
Places at the far side of the date line or near a pole need no special care.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
# Each level's cubes are a quarter as wide as those before; the last ones are about 6 km wide.
LEVELS = 6
# A sphere passes through some ten thousand cubes of the third level at most.
_SMALL_LEVELS = 3
_AXES = ("x", "y", "z")


def _on_sphere(lat: str, lon: str) -> Column:
    north, east = F.radians(lat), F.radians(lon)
    return F.struct((F.cos(north) * F.cos(east)).alias("x"), (F.cos(north) * F.sin(east)).alias("y"), F.sin(north).alias("z"))


def _cube(point: str, level: int) -> Column:
    return F.struct(*[F.floor(F.col(f"{point}.{a}") * F.lit(4.0**level)).alias(a) for a in _AXES])


def _length(*sides: Column) -> Column:
    return F.sqrt(sum(s * s for s in sides))


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Distance on a sphere of the Earth's mean radius, in kilometres."""
    half = lambda a, b: F.sin((F.radians(a) - F.radians(b)) / 2)
    h = F.pow(half(lat1, lat2), F.lit(2)) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(half(lon1, lon2), F.lit(2))
    return F.asin(F.least(F.sqrt(h), F.lit(1.0))) * (2 * EARTH_KM)


def nearest_sites(places: DataFrame, sites: DataFrame) -> DataFrame:
    """``latitude``, ``longitude``, ``id`` and ``distance_km`` of the nearest site for each distinct place.

    ``places`` has ``latitude`` and ``longitude``, ``sites`` has ``id`` as well;
    none is NULL and all lie on the globe. Of sites equally near (to a micrometre), the lowest
    ``id`` counts. Without sites there are no rows.
    """
    at = sites.select("id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")).withColumn("_site", _on_sphere("_lat", "_lon"))
    left = places.select("latitude", "longitude").distinct().withColumn("_place", _on_sphere("latitude", "longitude"))
    # The cubes of width 1 that a unit sphere can touch.
    top = F.array(*[F.struct(*[F.lit(n).cast("long").alias(a) for n, a in zip(corner, _AXES, strict=True)]) for corner in product((-1, 0, 1), repeat=3)])
    left = left.withColumn("_in", F.explode(top))
    place = Window.partitionBy("latitude", "longitude")
    for level in range(1, LEVELS):
        width = 4.0**-level
        cubes = at.groupBy(_cube("_site", level).alias("_cube"), _cube("_site", level - 1).alias("_above")).agg(F.min("_site").alias("_one"))
        if level < _SMALL_LEVELS:
            cubes = F.broadcast(cubes)
        outside = [F.greatest(F.abs(F.col(f"_place.{a}") - (F.col(f"_cube.{a}") + 0.5) * width) - width / 2, F.lit(0.0)) for a in _AXES]
        known = _length(*[F.col(f"_place.{a}") - F.col(f"_one.{a}") for a in _AXES])
        met = left.join(cubes, F.col("_in") == F.col("_above")).withColumn("_reach", F.min(known).over(place))
        left = met.where(_length(*outside) <= F.col("_reach") + 1e-9).select("latitude", "longitude", "_place", F.col("_cube").alias("_in"))
    pairs = left.join(at.withColumn("_cube", _cube("_site", LEVELS - 1)), F.col("_in") == F.col("_cube"))
    distance = great_circle_km("latitude", "longitude", "_lat", "_lon")
    best = pairs.groupBy("latitude", "longitude").agg(F.min(F.struct(F.round(distance, 9).alias("_rounded"), "id", distance.alias("km"))).alias("_best"))
    return best.select("latitude", "longitude", "_best.id", F.col("_best.km").alias("distance_km"))

"""Tables that are brought up to date by adding what changed.

Parquet tables have no MERGE. Instead of writing a table again for a few changed
rows, each run appends the new, changed and removed ones under its own version;
the latest version of a key is its current row. A run only becomes part of the
table once it is written whole. Reading costs more with each version, so
:func:`compact_changes` writes the current rows to a fresh table now and then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHANGE, VERSION = "change", "version"


def _versions(spark: SparkSession, path: str) -> list[int]:
    """The versions that are whole: Spark marks a finished write with a ``_SUCCESS`` file."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{VERSION}=*/_SUCCESS")
    done = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(s.getPath().getParent().getName().split("=")[1]) for s in done or [])


def _read_versions(spark: SparkSession, path: str, versions: Sequence[int]) -> DataFrame:
    return spark.read.option("basePath", path).parquet(*[f"{path}/{VERSION}={v}" for v in versions])


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The table at ``path`` as its last finished run left it."""
    versions = _versions(spark, path)
    stored = _read_versions(spark, path, versions)
    rest = [c for c in stored.columns if c not in (*keys, CHANGE, VERSION)]
    if len(versions) == 1:
        return stored.select(*keys, *rest)
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(CHANGE, *rest), VERSION).alias("_row"))
    return latest.where(F.col(f"_row.{CHANGE}") != "removed").select(*keys, *[F.col("_row").getField(c).alias(c) for c in rest])


def append_changes(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Make the table at ``path`` hold exactly ``rows``, and return what was written: the rows with their ``change``.

    ``change`` is ``new``, ``changed`` or ``removed`` (with the old values). NULL
    equals NULL, and rows that stay as they are aren't written. ``keys`` are never
    NULL and occur once. The first run creates the table.
    """
    spark = rows.sparkSession
    versions = _versions(spark, path)
    if not versions:
        found = rows.withColumn(CHANGE, F.lit("new"))
    else:
        rest = [c for c in rows.columns if c not in keys]
        old = current_rows(spark, path, keys).select(*keys, F.struct(*rest).alias("_old"))
        both = rows.select(*keys, F.struct(*rest).alias("_new")).join(old, list(keys), "full")
        change = F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "removed").when(~F.col("_old").eqNullSafe(F.col("_new")), "changed")
        found = both.withColumn(CHANGE, change).where(F.col(CHANGE).isNotNull()).withColumn("_row", F.coalesce("_new", "_old"))
        found = found.select(*keys, *[F.col("_row").getField(c).alias(c) for c in rest], CHANGE)
    number = versions[-1] + 1 if versions else 1
    # Overwriting clears what a run that was cut short may have left under this number.
    found.write.mode("overwrite").parquet(f"{path}/{VERSION}={number}")
    return spark.read.parquet(f"{path}/{VERSION}={number}")


def compact_changes(spark: SparkSession, path: str, new_path: str, keys: Sequence[str]) -> DataFrame:
    """Write the current rows of the table at ``path`` as the first version of a new table at ``new_path``."""
    return append_changes(current_rows(spark, path, keys), new_path, keys)

"""Session settings and the shared work folder.

Jobs that write intermediate or output tables need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``. When
the session does not name one, the folder falls back to a ``_starloom`` folder
under the SQL warehouse, which is shared storage on a cluster as well, and the
context's checkpoint folder is pointed there so ``DataFrame.checkpoint`` works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "_starloom"
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_made: set[str] = set()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every time column here is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for this library's tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/") + "/" + _WORK_SUBDIR
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir returns <dir>/<application uuid>; share its parent.
        return current.rstrip("/").rsplit("/", 1)[0] + "/" + _WORK_SUBDIR
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = warehouse + "/" + _WORK_SUBDIR
    sc.setCheckpointDir(root + "/checkpoints")
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the work root for one run of a job."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def drop_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_work_dir` handed out in this session, with all that is in it."""
    if path not in _made:
        raise ValueError(f"not a work folder of this session: {path}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _made.discard(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of an executor, unlike local ones.
    Nothing reads the shuffles that led to ``df`` again, so Spark is told to
    delete their files at once; a job of many rounds would otherwise hold the
    shuffles of all of them until the driver's memory is next collected.
    """
    spark = df.sparkSession
    work_root(spark)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # the setting holds for frames made under it
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)

"""Readers and writers.

Every path is a Hadoop file-system URI, so object stores need nothing extra.
Schemas are declared by default; inference is opt-in because it costs a full
extra pass over the input and silently changes types between runs.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The text that marks a missing value in tab-separated film files.
TSV_NULL = "\\N"

# Characters that folder names of partition values hold as % and two hex digits.
_ESCAPED = {code: f"%{code:02X}" for code in [*range(1, 32), 127, *b"\"#%'*/:=?\\{[]^"]}
# Folder name of NULL and of empty text, which share one.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines under a path or glob; the schema is inferred only when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_tree(
    spark: SparkSession,
    root: str,
    schema: T.StructType | str,
    suffix: str = ".json",
    path_column: str = "source_path",
) -> DataFrame:
    """Every ``*<suffix>`` file at any depth under ``root``, one small file per JSON object.

    Files are fetched whole and parsed line by line: Spark's line reader copies
    the Hadoop settings for each file, which takes longer than reading a small
    one. Only compressed files go through it. The source file of each row is
    kept in ``path_column``.
    """
    options = {"recursiveFileLookup": "true", "pathGlobFilter": f"*{suffix}"}
    path = F.col("_metadata.file_path").alias(path_column)
    if suffix.endswith(COMPRESSED_SUFFIXES):
        return spark.read.schema(schema).options(**options).json(root).select("*", path)
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    files = spark.read.format("binaryFile").options(**options).load(root)
    lines = files.select(F.explode(F.split(F.col("content").cast("string"), "\r\n|\r|\n")).alias("_line"), path)
    # A line may hold an array of objects; one that is no JSON gives a row of NULLs.
    objects = F.coalesce(F.from_json("_line", T.ArrayType(fields)), F.array(F.lit(None).cast(fields)))
    return lines.where(F.trim("_line") != "").select(F.inline(objects), path_column)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    header: bool = True,
    sep: str = ",",
    infer: bool = False,
    null_value: str | None = None,
    quote: str | None = '"',
    escape: str | None = '"',
    multiline: bool = False,
) -> DataFrame:
    """Delimited text with a header line.

    With a schema the columns bind by position and the header line is skipped.
    Doubled quotes inside a field need ``escape='"'``, which is the default.
    """
    reader = spark.read.option("header", str(header).lower()).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "true")
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = reader.option("quote", "" if quote is None else quote)
    if escape is not None:
        reader = reader.option("escape", escape)
    if multiline:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def records_span_lines(spark: SparkSession, path: str, glob: str = "*") -> bool:
    """Whether any CSV file under ``path`` may hold a line break inside a field.

    As long as every line has an even number of quotes, each starts and ends
    outside a quoted field. Lines are counted by all tasks, a large file by many.
    """
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", "\n")
    odd = F.regexp_count("value", F.lit('"')) % 2 == 1
    return not files.text(path).where(odd | F.col("value").rlike(r"(?s)\r.")).isEmpty()


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType | str, glob: str = "*", null_value: str = "") -> DataFrame:
    """All CSV files at any depth under ``path`` whose names match ``glob``, with headers and doubled quotes.

    Files are split over tasks, unless a field holds a line break: then only a
    reader that starts at the top of a file can tell where a record ends.
    """
    reader = spark.read.schema(schema).option("header", "true").option("escape", '"').option("nullValue", null_value)
    reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    return reader.option("multiLine", records_span_lines(spark, path, glob)).csv(path)


def read_tsv_nulls(spark: SparkSession, path: str, columns: Sequence[str], header: bool = True) -> DataFrame:
    """Tab-separated text of string columns with ``\\N`` read as NULL in every column.

    Quoting is off: in this format a leading double quote is part of a title,
    and with quoting on it would swallow the rest of the line.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv(spark, path, schema=schema, header=header, sep="\t", null_value=TSV_NULL, quote=None, escape=None)


def read_tsv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated text as string columns named by the header line of its files.

    No schema is declared and nothing is interpreted: quotes are ordinary, and an
    empty field is an empty string, which CSV readers cannot tell from a missing one."""
    names = read_csv(spark, path, sep="\t", quote=None, escape=None).columns
    lines = spark.read.text(path).where(F.col("value") != "\t".join(names))
    fields = F.split("value", "\t", -1)
    return lines.select(*[F.get(fields, i).alias(c) for i, c in enumerate(names)])


def null_markers_to_null(df: DataFrame, markers: Sequence[str] = (TSV_NULL,)) -> DataFrame:
    """Turn marker strings such as ``\\N`` into NULL in every string column."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c.isin(*markers), F.lit(None).cast("string")).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a ``value`` column; gzip and other codecs by file suffix."""
    return spark.read.text(path)


UNSPLITTABLE_SUFFIXES = (".gz", ".zst", ".zip", ".lz4", ".snappy")
COMPRESSED_SUFFIXES = (*UNSPLITTABLE_SUFFIXES, ".bz2", ".deflate")


def read_text_spread(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Read text lines and make sure they are spread over many tasks.

    Split parts are read one task per part (or per split). A compressed file
    that cannot be split is read by one task, so when fewer such files than
    ``min_partitions`` arrive, the lines are dealt out by their number so that
    later stages run in parallel. (Without a column to deal by, Spark first sorts
    all lines of a file in one task.)
    """
    df = spark.read.text(path)
    target = min_partitions or spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) < target and all(f.endswith(UNSPLITTABLE_SUFFIXES) for f in files):
        df = df.withColumn("_line", F.monotonically_increasing_id()).repartition(target, "_line").drop("_line")
    return df


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
    compression: str = "snappy",
) -> None:
    """Write Parquet. With partition columns the rows are first rebalanced on
    them, so each task writes few files instead of one per partition value,
    and adaptive execution splits a partition value holding many rows over
    several tasks instead of one."""
    writer_df = df
    if partition_by:
        writer_df = rebalance(df, partition_by)
        writer = writer_df.write.mode(mode).partitionBy(*partition_by)
    else:
        writer = writer_df.write.mode(mode)
    writer.option("compression", compression).parquet(path)


def write_many_folders(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write Parquet partitioned into very many small folders, replacing what ``path`` holds.

    The folders are dealt out to a fixed number of tasks, which Spark does not
    merge for holding few bytes. On mounted disks Hadoop starts a process for
    each folder and file it makes, to set permissions, so there the tasks write
    their files themselves; each gets its name once it is whole, the same name
    if its task runs again.
    """
    spark = df.sparkSession
    dealt = df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getUri().getScheme() != "file":
        dealt.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return
    df.limit(0).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    top = store.makeQualified(target).toUri().getPath()
    names = [c for c in df.columns if c not in partition_by]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, half = f"part-{TaskContext.get().partitionId():05d}.parquet", f".{uuid.uuid4().hex}"
        folder, out, written = None, None, 0

        def close() -> None:
            if out is not None:
                out.close()
                os.replace(f"{folder}/{half}", f"{folder}/{file}")

        for batch in batches:
            values = zip(*[batch.column(c).to_pylist() for c in partition_by], strict=True)
            folders = ["/".join([top, *[f"{c}={v.translate(_ESCAPED) or _NO_VALUE}" for c, v in zip(partition_by, row, strict=True)]]) for row in values]
            rows, first = batch.select(names), 0
            for name, run in groupby(folders):
                if name != folder:
                    close()
                    folder, written = name, written + 1
                    os.makedirs(folder, exist_ok=True)
                    out = pq.ParquetWriter(f"{folder}/{half}", rows.schema)
                length = len(list(run))
                out.write_batch(rows.slice(first, length))
                first += length
        close()
        yield pa.RecordBatch.from_pydict({"folders": [written]})

    as_text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in partition_by}
    dealt.withColumns(as_text).sortWithinPartitions(*partition_by).mapInArrow(write, "folders long").agg(F.sum("folders")).collect()


def rebalance(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cluster rows on ``cols`` for a partitioned write; adaptive execution
    splits skewed clusters and merges small ones (the REBALANCE hint)."""
    return df.hint("rebalance", *cols)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    header: bool = True,
    quote_all: bool = False,
    partition_by: Sequence[str] | None = None,
    num_files: int | None = None,
    sep: str = ",",
    null_value: str | None = None,
) -> None:
    """Write CSV with a header.

    ``partition_by`` writes one folder per value; ``num_files`` writes exactly
    that many files (one per partition after a round-robin repartition).
    With ``quote_all`` NULL looks like an empty string unless ``null_value`` names a text for it.
    """
    out = df
    if num_files is not None:
        out = out.repartition(num_files)
    writer = (
        out.write.mode(mode).option("header", str(header).lower()).option("sep", sep).option("escape", '"')
        # Keep text exactly as it is: the writer trims edge spaces by default.
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    )
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    if quote_all:
        writer = writer.option("quoteAll", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)

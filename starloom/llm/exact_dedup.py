"""Exact duplicates of whole texts, found without gathering a group of copies.

Copies are merged where they are read, then per salted digest, then per digest,
each time comparing the full text, so a text that a third of all documents
share is one row per task before it is shuffled. What goes back to the
documents is one small row per distinct text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import unused_names

SALTS = 32


def without_space(text: Column) -> Column:
    """``text`` without blanks, tabs and line breaks; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _id_key(key: Column) -> Column:
    """A value that equals for equal ids, and for NULL ids."""
    return F.coalesce(key.cast("string"), F.lit("no id"))


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document, which document of its group of equal texts stays.

    Texts are equal when they are identical without white space; NULL counts as
    empty. The longest original text stays, of those the one with the smallest
    id, NULL ids last. Columns: ``key``, ``n_chars``, ``text_sha256``,
    ``keep_id``, ``group_size`` (rows of the group) and ``kept``. Rows that
    repeat both id and text are one document and yield one row; rows that share
    an id but not the text are documents of their own.
    """
    read = docs.select(
        F.col(key).alias("_id"), F.length(F.coalesce(F.col(text), F.lit(""))).alias("n_chars"), without_space(F.col(text)).alias("_content")
    ).withColumn("text_sha256", F.sha2("_content", 256))
    order = F.struct(-F.col("n_chars"), F.col("_id").isNull().alias("no_id"), F.col("_id"))
    salted = (
        read.withColumn("_salt", F.pmod(F.xxhash64("_id"), F.lit(SALTS)))
        .groupBy("text_sha256", "_salt", "_content")
        .agg(F.min(order).alias("_best"), F.count("*").alias("_rows"))
    )
    winners = (
        salted.groupBy("text_sha256", "_content")
        .agg(F.min("_best").alias("_best"), F.sum("_rows").alias("group_size"))
        .select("text_sha256", "group_size", F.col("_best._id").alias("keep_id"), (-F.col("_best.col1")).alias("_keep_chars"))
    )
    members = read.select("_id", "n_chars", "text_sha256").distinct()
    return members.join(winners, "text_sha256").select(
        F.col("_id").alias(key),
        "n_chars",
        "text_sha256",
        "keep_id",
        "group_size",
        (F.col("_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("_keep_chars"))).alias("kept"),
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row left of each group that :func:`copy_groups` finds."""
    same = unused_names(docs.columns, "_sha256", "_n_chars", "_key")
    stays = copy_groups(docs, key, text).where("kept").select("text_sha256", "n_chars", _id_key(F.col(key)).alias("_key")).toDF(*same)
    found = [F.sha2(without_space(F.col(text)), 256), F.length(F.coalesce(F.col(text), F.lit(""))), _id_key(F.col(key))]
    marked = docs.withColumns(dict(zip(same, found, strict=True)))
    # The join leaves the rows partitioned and sorted by its keys, so dropping repeats moves nothing.
    return marked.join(stays, same, "left_semi").dropDuplicates(same).select(*docs.columns)


def copy_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return copy_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

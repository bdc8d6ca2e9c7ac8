"""Catalog tables: create if absent, append by column name or position, replace
with a query's result, drop, and run caller SQL over named DataFrames.

Parquet catalog tables enforce neither keys nor NOT NULL; keys are load
operators (``loads``) and checks (``quality``) instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_table(spark: SparkSession, table: str, ddl: str, location: str | None = None) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with a column DDL (``"a int, b string"``), as Parquet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet{where}")
    return table


def insert_rows(spark: SparkSession, table: str, columns: Sequence[str], rows: DataFrame) -> None:
    """Append ``rows`` to the named columns of ``table`` in one batched write;
    columns not named are NULL."""
    target = spark.table(table)
    named = rows.toDF(*columns)
    missing = [f for f in target.schema.fields if f.name not in columns]
    for f in missing:
        named = named.withColumn(f.name, F.lit(None).cast(f.dataType))
    named.select(*target.columns).write.insertInto(table, overwrite=False)


def insert_by_position(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append (or, with ``overwrite``, truncate and reload) ``df`` into ``table``,
    binding columns by position as a warehouse COPY does."""
    df.write.insertInto(table, overwrite=overwrite)


def replace_table_as(df: DataFrame, table: str, location: str | None = None) -> str:
    """Replace ``table`` with the rows of ``df`` (drop, then create as select)."""
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return table


def switch_table(df: DataFrame, table: str, folder: str) -> str:
    """Refresh ``table`` with the rows of ``df``, written to ``folder``, which must be new.

    The table changes over only when the new rows are complete, so a query that
    starts meanwhile sees the old ones, and ``df`` may read the table itself.
    The columns stay those the table was created with.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.write.parquet(folder)
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")
        return table
    df.select(*spark.table(table).columns).write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return table


def answer_in_database(spark: SparkSession, database: str, query: str, folder: str) -> DataFrame:
    """Write the answer to the caller's ``query`` over the tables of ``database`` to ``folder`` and read it back.

    The query names the tables alone. It runs in a session of its own, where no
    temporary view can stand in for a table. Once written, the answer outlives the tables.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    own.sql(f"USE {database}")
    own.sql(query).write.parquet(folder)
    return spark.read.parquet(folder)


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], query: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run caller SQL (CTEs and subqueries included) over DataFrames registered
    as temporary views under the given names. ``args`` binds named parameters
    (``:name``) safely instead of formatting values into the text."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args) if args else None)

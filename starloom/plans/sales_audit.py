"""What becomes of every sale row on its way into the sales star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.rental import MONEY, SALE_TABLES
from starloom.session import use_utc
from starloom.sources import read_tables

# In the order in which they are looked for: the first that applies counts.
OUTCOMES = ("no order", "no customer", "no nation", "no part", "loaded")


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    """The distinct keys of a dimension, marked by ``flag``."""
    return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def sales_load_audit(t: dict[str, DataFrame]) -> DataFrame:
    """Rows and money of the line items that reach the sales fact, and of those that each join drops.

    One row per outcome, also where nothing has it. Places are looked up once per
    order and films once per line; lines are then added up per order before the
    two meet, so an order with very many lines is a row per task by then.
    """
    placed = t["nation"].join(t["region"], F.col("n_regionkey") == F.col("r_regionkey"), "left_semi")
    customers = t["customer"].select("c_custkey", "c_nationkey").join(_known(placed, "n_nationkey", "_place"), F.col("c_nationkey") == F.col("n_nationkey"), "left")
    orders = t["orders"].select("o_orderkey", "o_custkey").join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
    lost = F.when(F.col("c_custkey").isNull(), "no customer").when(F.col("_place").isNull(), "no nation").otherwise("ordered")
    orders = orders.select("o_orderkey", lost.alias("_order"))

    lines = t["lineitem"].select("l_orderkey", "l_partkey", F.col("l_extendedprice").cast(MONEY).alias("_price"))
    lines = lines.join(_known(t["part"], "p_partkey", "_film"), F.col("l_partkey") == F.col("p_partkey"), "left")
    lines = lines.groupBy("l_orderkey", "_film").agg(F.count("*").alias("_rows"), F.sum("_price").alias("_money"))

    reached = F.when(F.col("_order") != "ordered", F.col("_order")).when(F.col("_film").isNull(), "no part").otherwise("loaded")
    outcome = F.when(F.col("_order").isNull(), "no order").otherwise(reached)
    totals = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left").groupBy(outcome.alias("outcome")).agg(F.sum("_rows").alias("_rows"), F.sum("_money").alias("_money"))
    every = totals.sparkSession.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return every.join(totals, "outcome", "left").select(
        "outcome", F.coalesce("_rows", F.lit(0)).alias("sales"), F.coalesce(F.col("_money").cast("double"), F.lit(0.0)).alias("amount")
    )


def sales_load_audit_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return sales_load_audit(read_tables(spark, sf_dir, SALE_TABLES))


# ------------------------------------------------------------ SQL stating the expected answer (DuckDB)

LOAD_OUTCOMES_SQL = f"""
WITH s AS (
  SELECT CASE WHEN l_orderkey NOT IN (SELECT o_orderkey FROM orders) THEN 'no order'
              WHEN NOT EXISTS (SELECT 1 FROM customer WHERE c_custkey = o_custkey) THEN 'no customer'
              WHEN NOT EXISTS (SELECT 1 FROM customer JOIN nation ON n_nationkey = c_nationkey JOIN region ON r_regionkey = n_regionkey
                               WHERE c_custkey = o_custkey) THEN 'no nation'
              WHEN NOT EXISTS (SELECT 1 FROM part WHERE p_partkey = l_partkey) THEN 'no part' ELSE 'loaded' END AS outcome,
         CAST(l_extendedprice AS DECIMAL(18, 2)) AS price
  FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
)
SELECT outcome, COUNT(s.outcome) AS sales, CAST(coalesce(sum(price), 0) AS DOUBLE) AS amount
FROM (SELECT unnest({list(OUTCOMES)}) AS outcome) LEFT JOIN s USING (outcome) GROUP BY outcome
"""

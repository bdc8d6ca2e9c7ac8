"""A store's transactions, normalised step by step and denormalised for reading.

A transaction is an order: the customer's name, the cashier (order priority),
the year, and the albums bought (the part names of its line items, in line
order). The steps mirror textbook normalisation: first normal form explodes
the album list, third normal form moves cashiers to their own keyed table,
and the read tables fold everything back together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import dense_keys
from starloom.operators.layout import create_database
from starloom.operators.tables import answer_in_database, create_table, drop_table, insert_rows
from starloom.operators.windows import running_flag_count
from starloom.session import new_work_dir, use_utc
from starloom.sources import read_tables

ALBUM_ORDER = ["l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice"]


def transactions(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """One row per order with customer name (NULL when unknown), cashier and year."""
    c = customer.select("c_custkey", F.col("c_name").alias("customer_name"))
    return orders.join(c, F.col("o_custkey") == F.col("c_custkey"), "left").select(
        F.col("o_orderkey").alias("transaction_id"),
        "customer_name",
        F.col("o_orderpriority").alias("cashier_name"),
        F.year("o_orderdate").alias("year"),
    )


def albums_1nf(orders: DataFrame, customer: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """First normal form: one row per (transaction, album position), positions from 0.

    Positions are counted over each order's own line items, so no list is
    ever built; lines without a known part are not albums.
    """
    lines = lineitem.select("l_orderkey", *ALBUM_ORDER).join(
        part.select("p_partkey", F.col("p_name").alias("album_name")), F.col("l_partkey") == F.col("p_partkey")
    )
    # Position = lines of the order before this one, ascending with NULLs last as
    # SQL databases order by default. Counted per (order, line number) chunk plus
    # a carry, so even an order holding a third of all lines is split over tasks.
    counted = running_flag_count(
        lines, ["l_orderkey"], ALBUM_ORDER[0], F.lit(True), "_upto",
        frame="rows", tie_cols=ALBUM_ORDER[1:], chunk_size=1, nulls_last=True,
    )
    positioned = counted.select(
        F.col("l_orderkey").alias("transaction_id"),
        (F.col("_upto") - 1).cast("int").alias("position"),
        "album_name",
    )
    return transactions(orders, customer).join(positioned, "transaction_id").select(
        "transaction_id", "customer_name", "cashier_name", "year", "position", "album_name"
    )


def split_2nf(orders: DataFrame, customer: DataFrame, lineitem: DataFrame, part: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Second normal form: a header table keyed by transaction and a detail
    table keyed by (transaction, position) holding the albums."""
    one_nf = albums_1nf(orders, customer, lineitem, part)
    header = transactions(orders, customer)
    detail = one_nf.select("transaction_id", "position", "album_name")
    return header, detail


PURCHASES_2NF = """
SELECT album_id, transaction_id, customer_name, cashier_name, year, album_purchased
FROM transactions JOIN albums USING (transaction_id)
"""


def tables_2nf(
    spark: SparkSession, orders: DataFrame, customer: DataFrame, lineitem: DataFrame, part: DataFrame, out_dir: str, query: str = PURCHASES_2NF
) -> DataFrame:
    """Fill catalog tables in second normal form, answer ``query`` over them, and drop them.

    ``transactions`` has a row per order and ``albums`` one per line item of a
    known order and part, with an id of its own, since equal line items are
    separate albums. The default query joins them back, one row per album.
    """
    database = create_database(spark, f"{out_dir}/tables", "store")
    header, detail = f"{database}.transactions", f"{database}.albums"
    try:
        create_table(spark, header, "transaction_id BIGINT, customer_name STRING, cashier_name STRING, year INT")
        create_table(spark, detail, "album_id BIGINT, transaction_id BIGINT, album_purchased STRING")
        insert_rows(spark, header, ["transaction_id", "customer_name", "cashier_name", "year"], transactions(orders, customer))
        bought = (
            lineitem.select("l_orderkey", "l_partkey")
            .join(orders.select("o_orderkey"), F.col("l_orderkey") == F.col("o_orderkey"), "left_semi")
            .join(part.select("p_partkey", "p_name"), F.col("l_partkey") == F.col("p_partkey"))
        )
        albums = bought.select("p_name", "l_orderkey", F.monotonically_increasing_id())
        insert_rows(spark, detail, ["album_purchased", "transaction_id", "album_id"], albums)
        return answer_in_database(spark, database, query, f"{out_dir}/answer")
    finally:
        drop_table(spark, header)
        drop_table(spark, detail)
        spark.sql(f"DROP DATABASE IF EXISTS {database}")


def cashier_table(orders: DataFrame) -> DataFrame:
    """Third normal form: each distinct cashier with a dense, deterministic id."""
    names = orders.select(F.col("o_orderpriority").alias("cashier_name")).distinct()
    return dense_keys(names, ["cashier_name"], "employee_id", rows_unique=True).select("employee_id", "cashier_name")


def split_3nf(orders: DataFrame, customer: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the employees table and the transactions table that keeps only the
    employee id. Returns both paths."""
    employees = cashier_table(orders)
    # A NULL cashier is a cashier too: match it null-safely.
    t = transactions(orders, customer).withColumnRenamed("cashier_name", "cashier_name_tx")
    tx = t.join(employees, t.cashier_name_tx.eqNullSafe(employees.cashier_name), "left").select(
        "transaction_id", "customer_name", "year", "employee_id"
    )
    emp_path, tx_path = f"{out_dir}/employees", f"{out_dir}/transactions"
    employees.write.mode("overwrite").parquet(emp_path)
    tx.write.mode("overwrite").parquet(tx_path)
    return emp_path, tx_path


def join_back_3nf(spark: SparkSession, emp_path: str, tx_path: str) -> DataFrame:
    """Recover each transaction's cashier from the employees table."""
    employees = spark.read.parquet(emp_path)
    tx = spark.read.parquet(tx_path)
    return tx.join(employees, "employee_id", "left").select(
        "transaction_id", "customer_name", "year", "employee_id", "cashier_name"
    )


def cashier_sales(orders: DataFrame) -> DataFrame:
    """Denormalised read table: sales and transaction count per cashier."""
    return orders.groupBy(F.col("o_orderpriority").alias("cashier_name")).agg(
        F.sum(F.col("o_totalprice").cast("decimal(18,2)")).cast("double").alias("sales"),
        F.count(F.lit(1)).alias("transactions"),
    )


def big_spenders(orders: DataFrame, customer: DataFrame, nation: DataFrame, min_spent: float = 400000.0) -> DataFrame:
    """Large orders enriched by left joins with customer and nation; unmatched orders stay."""
    big = orders.filter(F.col("o_totalprice") > min_spent).select("o_orderkey", "o_custkey", "o_totalprice")
    return (
        big.join(customer.select("c_custkey", "c_name", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"), "left")
        .join(nation.select("n_nationkey", "n_name"), F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .select(
            "o_orderkey",
            F.col("c_name").alias("customer_name"),
            F.col("n_name").alias("nation"),
            F.col("o_totalprice").alias("spent"),
        )
    )


# ------------------------------------------------------------ queries over a table folder

def _t(spark, sf_dir, names):
    use_utc(spark)
    return read_tables(spark, sf_dir, names)


def albums_1nf_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir, ("orders", "customer", "lineitem", "part"))
    return albums_1nf(t["orders"], t["customer"], t["lineitem"], t["part"])


def split_3nf_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir, ("orders", "customer"))
    emp, tx = split_3nf(t["orders"], t["customer"], new_work_dir(spark, "orders_3nf"))
    return join_back_3nf(spark, emp, tx)


def tables_2nf_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir, ("orders", "customer", "lineitem", "part"))
    return tables_2nf(spark, t["orders"], t["customer"], t["lineitem"], t["part"], new_work_dir(spark, "store_2nf"))


def cashier_sales_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cashier_sales(_t(spark, sf_dir, ("orders",))["orders"])


def big_spenders_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir, ("orders", "customer", "nation"))
    return big_spenders(t["orders"], t["customer"], t["nation"])


# ------------------------------------------------------------ SQL stating the expected answers (DuckDB)

ALBUMS_FIRST_NORMAL_FORM_SQL = """
WITH lines AS (
  SELECT l.l_orderkey, p.p_name AS album_name,
         CAST(row_number() OVER (PARTITION BY l.l_orderkey
              ORDER BY l.l_linenumber, l.l_partkey, l.l_suppkey, l.l_extendedprice) - 1 AS INTEGER) AS position
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
)
SELECT o.o_orderkey AS transaction_id, c.c_name AS customer_name, o.o_orderpriority AS cashier_name,
       CAST(year(o.o_orderdate) AS INTEGER) AS year, lines.position, lines.album_name
FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey
JOIN lines ON lines.l_orderkey = o.o_orderkey
"""

SALES_PER_CASHIER_SQL = """
SELECT o_orderpriority AS cashier_name, CAST(SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS sales,
       COUNT(*) AS transactions
FROM orders GROUP BY 1
"""

BIG_SPENDER_ORDERS_SQL = """
SELECT o.o_orderkey, c.c_name AS customer_name, n.n_name AS nation, o.o_totalprice AS spent
FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
WHERE o.o_totalprice > 400000
"""

# Without album_id, whose values are free.
PURCHASED_ALBUMS_SQL = """
SELECT o.o_orderkey AS transaction_id, c.c_name AS customer_name, o.o_orderpriority AS cashier_name,
       CAST(year(o.o_orderdate) AS INTEGER) AS year, p.p_name AS album_purchased
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN part p ON l.l_partkey = p.p_partkey
LEFT JOIN customer c ON o.o_custkey = c.c_custkey
"""

"""Rental sales: normalised tables, the star schema built from them, and OLAP over it.

The normalised model is the order-processing schema: a sale is a line item of
an order, paid by the order's customer, for a part standing in for a film.
Film = part (title = name, rating = type), customer city = nation, district =
region plus nation parity, country = region, store = supplier, and a sale's
store is the customer's home store (``customer key % 10``).

Money is summed as ``decimal(18,2)`` and reported as double at the end, so
totals are exact and do not depend on partitioning or summation order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import functions as SF
from starloom.operators.keys import dense_keys
from starloom.session import new_work_dir, use_utc
from starloom.sources import read_tables

SALE_TABLES = ("lineitem", "orders", "customer", "nation", "region", "part")

# Film languages, picked by film key.
LANGUAGES = ["English", "Italian", "Japanese", "Mandarin", "French", "German"]

MONEY = "decimal(18,2)"


def _money_total(c: str = "amount") -> F.Column:
    return F.sum(F.col(c)).cast("double")


# ------------------------------------------------------------ normalised side

def sales(t: dict[str, DataFrame]) -> DataFrame:
    """One row per sale (line item, repeats counted) with every attribute the
    rental questions group by. Rows lacking any parent are dropped."""
    li = t["lineitem"].select("l_orderkey", "l_partkey", F.col("l_extendedprice").cast(MONEY).alias("amount"))
    orders = t["orders"].select("o_orderkey", "o_custkey", "o_orderdate")
    cust = t["customer"].select("c_custkey", "c_nationkey")
    nation = t["nation"].select("n_nationkey", "n_name", "n_regionkey")
    region = t["region"].select("r_regionkey", "r_name")
    part = t["part"].select("p_partkey", "p_name", "p_type")
    # Filters on films reach the line items, and those on places the orders, before the two large sides meet.
    places = cust.join(nation, F.col("c_nationkey") == F.col("n_nationkey")).join(region, F.col("n_regionkey") == F.col("r_regionkey"))
    sold = li.join(part, F.col("l_partkey") == F.col("p_partkey"))
    bought = orders.join(places, F.col("o_custkey") == F.col("c_custkey"))
    return (
        sold.join(bought, F.col("l_orderkey") == F.col("o_orderkey"))
        .select(
            "amount",
            F.col("p_name").alias("title"),
            F.col("p_type").alias("rating"),
            F.col("n_name").alias("city"),
            F.col("r_name").alias("country"),
            _district(F.col("r_name"), F.col("n_nationkey")).alias("district"),
            F.month("o_orderdate").alias("month"),
            F.dayofmonth("o_orderdate").alias("day"),
        )
    )


def _district(region_name: F.Column, nation_key: F.Column) -> F.Column:
    return F.concat(region_name, F.lit("-"), F.pmod(nation_key, F.lit(2)).cast("string"))


def revenue_by(df: DataFrame, *keys: str) -> DataFrame:
    """Sum of sale amounts per key, as double."""
    return df.groupBy(*keys).agg(_money_total().alias("revenue"))


def revenue_3nf(t: dict[str, DataFrame]) -> DataFrame:
    """Revenue by film title, month (years pooled) and customer city from the normalised tables."""
    return revenue_by(sales(t), "title", "month", "city")


# ------------------------------------------------------------ dimensions

def dim_date(lineitem: DataFrame | None, orders: DataFrame) -> DataFrame:
    """One row per date that has a sale, with calendar parts and an ISO weekend flag.

    Without ``lineitem`` every order date is kept: a superset that still joins
    every sale, for queries that only look dates up and should not scan the
    line items a second time.
    """
    if lineitem is not None:
        sold = lineitem.select(F.col("l_orderkey").alias("o_orderkey")).distinct()
        orders = orders.join(sold, "o_orderkey", "left_semi")
    d = orders.select(F.to_date("o_orderdate").alias("date")).distinct()
    return d.select(
        SF.date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.weekofyear("date").alias("week"),
        (F.weekday("date") >= 5).alias("is_weekend"),
    )


def dim_customer(customer: DataFrame, nation: DataFrame, region: DataFrame, as_of: _dt.date) -> DataFrame:
    """Customers flattened with city, district and country. Both validity dates
    are ``as_of``: the dimension keeps no history."""
    day = F.lit(as_of).cast("date")
    return (
        customer.join(nation, customer.c_nationkey == nation.n_nationkey)
        .join(region, F.col("n_regionkey") == F.col("r_regionkey"))
        .select(
            F.col("c_custkey").alias("customer_key"),
            F.col("c_name").alias("name"),
            F.col("n_name").alias("city"),
            _district(F.col("r_name"), F.col("n_nationkey")).alias("district"),
            F.col("r_name").alias("country"),
            F.pmod(F.col("c_custkey"), F.lit(10)).cast("long").alias("home_store"),
            (F.col("c_acctbal") >= 0).alias("active"),
            day.alias("start_date"),
            day.alias("end_date"),
        )
    )


def dim_movie(part: DataFrame) -> DataFrame:
    """Films with a language and an optional original language, both from the film key."""
    langs = F.array(*[F.lit(x) for x in LANGUAGES])
    n = len(LANGUAGES)
    key = F.col("p_partkey")
    return part.select(
        key.alias("movie_key"),
        F.col("p_name").alias("title"),
        F.col("p_type").alias("rating"),
        F.col("p_size").alias("length"),
        F.element_at(langs, (F.pmod(key, F.lit(n)) + 1).cast("int")).alias("language"),
        F.when(F.pmod(key, F.lit(4)) == 0, F.lit(None).cast("string"))
        .otherwise(F.element_at(langs, (F.pmod(key + 1, F.lit(n)) + 1).cast("int")))
        .alias("original_language"),
    )


def dim_store(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Stores (suppliers) flattened with city, country and manager."""
    return (
        supplier.join(nation, supplier.s_nationkey == nation.n_nationkey)
        .join(region, F.col("n_regionkey") == F.col("r_regionkey"))
        .select(
            F.col("s_suppkey").alias("store_key"),
            F.col("s_name").alias("manager"),
            F.col("n_name").alias("city"),
            F.col("r_name").alias("country"),
        )
    )


def fact_sales(t: dict[str, DataFrame], with_key: bool = True) -> DataFrame:
    """One row per sale with its dimension keys and amount.

    ``sales_key`` is dense and deterministic: it numbers sales by every
    line-item column, so identical line items are interchangeable.
    """
    li = t["lineitem"]
    li_cols = li.columns
    joined = (
        li.join(t["orders"].select("o_orderkey", "o_custkey", "o_orderdate"), li.l_orderkey == F.col("o_orderkey"))
        .join(t["customer"].select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
        .join(t["nation"].select("n_nationkey", "n_regionkey"), F.col("c_nationkey") == F.col("n_nationkey"))
        .join(t["region"].select("r_regionkey"), F.col("n_regionkey") == F.col("r_regionkey"))
        .join(t["part"].select("p_partkey"), F.col("l_partkey") == F.col("p_partkey"))
    )
    fact = joined.select(
        *li_cols,
        SF.date_key("o_orderdate").alias("date_key"),
        F.col("c_custkey").alias("customer_key"),
        F.col("p_partkey").alias("movie_key"),
        F.pmod(F.col("c_custkey"), F.lit(10)).cast("long").alias("store_key"),
        F.col("l_extendedprice").cast(MONEY).alias("sales_amount"),
    )
    out = ["date_key", "customer_key", "movie_key", "store_key", "sales_amount"]
    if not with_key:
        return fact.select(*out)
    return dense_keys(fact, li_cols, "sales_key").select("sales_key", *out)


def revenue_star(
    fact: DataFrame, dates: DataFrame, customers: DataFrame, movies: DataFrame
) -> DataFrame:
    """Revenue by film title, month and customer city from the star."""
    # A sale whose order has no date carries a NULL date key, which the date
    # dimension holds as its unknown-date member: match keys null-safely.
    d = dates.select(F.col("date_key").alias("_date_key"), "month")
    return (
        fact.join(d, fact.date_key.eqNullSafe(d._date_key))
        .join(customers.select("customer_key", "city"), "customer_key")
        .join(movies.select("movie_key", "title"), "movie_key")
        .groupBy("title", "month", "city")
        .agg(F.sum("sales_amount").cast("double").alias("revenue"))
    )


def revenue_before_load(lineitem: DataFrame, orders: DataFrame, dates: DataFrame, customers: DataFrame, movies: DataFrame) -> DataFrame:
    """The answer of ``revenue_star`` from the dimensions and the sales that are still to be loaded.

    Month and city belong to the order, so they are looked up once per order,
    and the title once per line, before the two large sides meet. These lookups
    drop sales lacking a customer, nation, region or part, as loading the fact does.
    """
    month = dates.select(F.col("date_key").alias("_date_key"), "month")
    bought = (
        orders.select("o_orderkey", F.col("o_custkey").alias("customer_key"), SF.date_key("o_orderdate").alias("date_key"))
        .join(month, F.col("date_key").eqNullSafe(F.col("_date_key")))
        .join(customers.select("customer_key", "city"), "customer_key")
    )
    sold = lineitem.select("l_orderkey", F.col("l_partkey").alias("movie_key"), F.col("l_extendedprice").cast(MONEY).alias("amount")).join(
        movies.select("movie_key", "title"), "movie_key"
    )
    return revenue_by(sold.join(bought, F.col("l_orderkey") == F.col("o_orderkey")), "title", "month", "city")


# ------------------------------------------------------------ OLAP

def olap_base(s: DataFrame) -> DataFrame:
    return revenue_by(s, "day", "rating", "city")


def olap_slice(s: DataFrame, rating: str = "PROMO") -> DataFrame:
    return olap_base(s.filter(F.col("rating") == rating))


def olap_dice(
    s: DataFrame,
    ratings=("PROMO", "STANDARD"),
    cities=("NATION_1", "NATION_5", "NATION_9"),
    days=(1, 15, 30),
) -> DataFrame:
    cond = F.col("rating").isin(*ratings) & F.col("city").isin(*cities) & F.col("day").isin(*days)
    return olap_base(s.filter(cond))


def olap_roll_up(s: DataFrame) -> DataFrame:
    """City rolled up to country: regroup at the parent level, no subtotal rows."""
    return revenue_by(s, "day", "rating", "country")


def olap_drill_down(s: DataFrame) -> DataFrame:
    """Country drilled down to district."""
    return revenue_by(s, "day", "rating", "district")


_LEVEL_BY_GROUPING_ID = {0: "month_country", 1: "month", 2: "country", 3: "total"}


def _level() -> F.Column:
    gid = F.grouping_id("month", "country")
    expr = F.lit(None).cast("string")
    for k, name in _LEVEL_BY_GROUPING_ID.items():
        expr = F.when(gid == k, F.lit(name)).otherwise(expr)
    return expr


def _finest(s: DataFrame) -> DataFrame:
    """Sales summed at the finest (month, country) grain. Sums add up exactly, so
    the coarser levels are computed from this small table instead of expanding
    every sale once per level."""
    return s.groupBy("month", "country").agg(F.sum("amount").alias("amount"))


def olap_grouping_sets(s: DataFrame) -> DataFrame:
    """Total, by month, by country and by both, in one result."""
    g = _finest(s).groupingSets([[], ["month"], ["country"], ["month", "country"]], "month", "country")
    return g.agg(_level().alias("level"), _money_total().alias("revenue")).select(
        "level", "month", "country", "revenue"
    )


def olap_cube(s: DataFrame) -> DataFrame:
    """Every subset of (month, country); equal to ``olap_grouping_sets``."""
    return (
        _finest(s).cube("month", "country")
        .agg(_level().alias("level"), _money_total().alias("revenue"))
        .select("level", "month", "country", "revenue")
    )


def union_all_levels(s: DataFrame) -> DataFrame:
    """The cube's four aggregates computed separately and stacked, month as text.

    All four add up the (month, country) totals, whose shuffle Spark reuses.
    """
    s = _finest(s)
    m = F.col("month").cast("string").alias("month")
    parts = [
        s.agg(_money_total().alias("revenue")),
        s.groupBy("month").agg(_money_total().alias("revenue")).select(m, "revenue"),
        s.groupBy("country").agg(_money_total().alias("revenue")),
        s.groupBy("month", "country").agg(_money_total().alias("revenue")).select(m, "country", "revenue"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(F.col("month").cast("string").alias("month"), F.col("country").cast("string"), "revenue")


def per_order(lineitem: DataFrame, **sums: F.Column) -> DataFrame:
    """Line items summed per order (plus a line count) before they meet the orders.

    Every line of an order shares the order's date and customer, so answers
    grouped by those can be summed per order first: the join then sees one
    row per order instead of one per line, and the line side arrives already
    partitioned on the join key.
    """
    return lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        *[F.sum(c).alias(name) for name, c in sums.items()], F.count(F.lit(1)).alias("lines")
    )


def revenue_by_month(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments per month number, years pooled."""
    j = per_order(lineitem, amount=F.col("l_extendedprice").cast(MONEY)).join(
        orders.select("o_orderkey", "o_orderdate"), "o_orderkey"
    )
    return j.groupBy(F.month("o_orderdate").alias("month")).agg(
        _money_total().alias("revenue"), F.sum("lines").cast("long").alias("payments")
    )


def top_films_by_revenue(lineitem: DataFrame, part: DataFrame, k: int = 10) -> DataFrame:
    j = lineitem.select("l_partkey", F.col("l_extendedprice").cast(MONEY).alias("amount")).join(
        part.select("p_partkey", F.col("p_name").alias("title")), F.col("l_partkey") == F.col("p_partkey")
    )
    agg = j.groupBy("title").agg(_money_total().alias("revenue"))
    return agg.orderBy(F.col("revenue").desc(), F.col("title").asc()).limit(k)


def top_cities_by_revenue(t: dict[str, DataFrame], k: int = 10) -> DataFrame:
    j = (
        per_order(t["lineitem"], amount=F.col("l_extendedprice").cast(MONEY))
        .join(t["orders"].select("o_orderkey", "o_custkey"), "o_orderkey")
        .join(t["customer"].select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
        .join(t["nation"].select("n_nationkey", F.col("n_name").alias("city")), F.col("c_nationkey") == F.col("n_nationkey"))
    )
    agg = j.groupBy("city").agg(_money_total().alias("revenue"))
    return agg.orderBy(F.col("revenue").desc(), F.col("city").asc()).limit(k)


# ------------------------------------------------------------ whole job

DEFAULT_AS_OF = _dt.date(2026, 1, 1)


def build_star(t: dict[str, DataFrame], out_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> dict[str, str]:
    """Write the date, customer, movie and store dimensions and the sales fact as Parquet.

    Returns the path of each written table. Overwrites an earlier build.
    """
    tables = {
        "dim_date": dim_date(t["lineitem"], t["orders"]),
        "dim_customer": dim_customer(t["customer"], t["nation"], t["region"], as_of),
        "dim_movie": dim_movie(t["part"]),
        "dim_store": dim_store(t["supplier"], t["nation"], t["region"]),
        "fact_sales": fact_sales(t),
    }
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def orphan_fact_keys(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Count fact rows whose key is missing from its dimension, per dimension."""
    fact = spark.read.parquet(paths["fact_sales"])
    checks = [
        ("dim_date", "date_key", "date_key"),
        ("dim_customer", "customer_key", "customer_key"),
        ("dim_movie", "movie_key", "movie_key"),
        ("dim_store", "store_key", "store_key"),
    ]
    parts = []
    for dim, fk, pk in checks:
        d = spark.read.parquet(paths[dim]).select(F.col(pk).alias("_pk"))
        parts.append(fact.join(d, fact[fk].eqNullSafe(d["_pk"]), "left_anti").agg(F.count(F.lit(1)).alias("orphans")).select(F.lit(dim).alias("dimension"), "orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ queries over a table folder

def _t(spark: SparkSession, sf_dir: str, names=SALE_TABLES) -> dict[str, DataFrame]:
    use_utc(spark)
    return read_tables(spark, sf_dir, names)


def revenue_3nf_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return revenue_3nf(_t(spark, sf_dir))


def revenue_star_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return revenue_before_load(
        t["lineitem"],
        t["orders"],
        dim_date(None, t["orders"]),
        dim_customer(t["customer"], t["nation"], t["region"], DEFAULT_AS_OF),
        dim_movie(t["part"]),
    )


def olap_base_query(spark, sf_dir):
    return olap_base(sales(_t(spark, sf_dir)))


def olap_slice_query(spark, sf_dir):
    return olap_slice(sales(_t(spark, sf_dir)))


def olap_dice_query(spark, sf_dir):
    return olap_dice(sales(_t(spark, sf_dir)))


def olap_roll_up_query(spark, sf_dir):
    return olap_roll_up(sales(_t(spark, sf_dir)))


def olap_drill_down_query(spark, sf_dir):
    return olap_drill_down(sales(_t(spark, sf_dir)))


def olap_grouping_sets_query(spark, sf_dir):
    return olap_grouping_sets(sales(_t(spark, sf_dir)))


def olap_cube_query(spark, sf_dir):
    return olap_cube(sales(_t(spark, sf_dir)))


def union_all_levels_query(spark, sf_dir):
    return union_all_levels(sales(_t(spark, sf_dir)))


def revenue_by_month_query(spark, sf_dir):
    t = _t(spark, sf_dir, ("lineitem", "orders"))
    return revenue_by_month(t["lineitem"], t["orders"])


def top_films_by_revenue_query(spark, sf_dir):
    t = _t(spark, sf_dir, ("lineitem", "part"))
    return top_films_by_revenue(t["lineitem"], t["part"])


def top_cities_by_revenue_query(spark, sf_dir):
    return top_cities_by_revenue(_t(spark, sf_dir, ("lineitem", "orders", "customer", "nation")))


def dim_date_query(spark, sf_dir):
    t = _t(spark, sf_dir, ("lineitem", "orders"))
    return dim_date(t["lineitem"], t["orders"])


def dim_customer_query(spark, sf_dir):
    t = _t(spark, sf_dir, ("customer", "nation", "region"))
    return dim_customer(t["customer"], t["nation"], t["region"], DEFAULT_AS_OF)


def dim_movie_query(spark, sf_dir):
    return dim_movie(_t(spark, sf_dir, ("part",))["part"])


def dim_store_query(spark, sf_dir):
    t = _t(spark, sf_dir, ("supplier", "nation", "region"))
    return dim_store(t["supplier"], t["nation"], t["region"])


def rental_star_build_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and write the star, check that every fact key has its dimension row,
    and return the written fact."""
    t = _t(spark, sf_dir, SALE_TABLES + ("supplier",))
    paths = build_star(t, new_work_dir(spark, "rental_star"))
    bad = orphan_fact_keys(spark, paths).filter(F.col("orphans") > 0).collect()
    if bad:
        raise ValueError(f"fact keys missing from dimensions: {[(r.dimension, r.orphans) for r in bad]}")
    return spark.read.parquet(paths["fact_sales"]).select(
        "sales_key", "date_key", "customer_key", "movie_key", "store_key", "sales_amount"
    )


# ------------------------------------------------------------ SQL stating the expected answers (DuckDB)

SALES_CTE_SQL = """
WITH sales AS (
  SELECT CAST(l.l_extendedprice AS DECIMAL(18,2)) AS amount, p.p_name AS title, p.p_type AS rating,
         n.n_name AS city, r.r_name AS country,
         r.r_name || '-' || CAST(n.n_nationkey % 2 AS VARCHAR) AS district,
         CAST(month(o.o_orderdate) AS INTEGER) AS month, CAST(day(o.o_orderdate) AS INTEGER) AS day
  FROM lineitem l
  JOIN orders o ON l.l_orderkey = o.o_orderkey
  JOIN customer c ON o.o_custkey = c.c_custkey
  JOIN nation n ON c.c_nationkey = n.n_nationkey
  JOIN region r ON n.n_regionkey = r.r_regionkey
  JOIN part p ON l.l_partkey = p.p_partkey
)
"""

REVENUE_BY_TITLE_MONTH_CITY_SQL = SALES_CTE_SQL + """
SELECT title, month, city, CAST(SUM(amount) AS DOUBLE) AS revenue FROM sales GROUP BY title, month, city
"""

REVENUE_BY_DAY_RATING_CITY_SQL = SALES_CTE_SQL + """
SELECT day, rating, city, CAST(SUM(amount) AS DOUBLE) AS revenue FROM sales GROUP BY day, rating, city
"""

PROMO_REVENUE_BY_DAY_CITY_SQL = SALES_CTE_SQL + """
SELECT day, rating, city, CAST(SUM(amount) AS DOUBLE) AS revenue FROM sales
WHERE rating = 'PROMO' GROUP BY day, rating, city
"""

DICED_REVENUE_SQL = SALES_CTE_SQL + """
SELECT day, rating, city, CAST(SUM(amount) AS DOUBLE) AS revenue FROM sales
WHERE rating IN ('PROMO', 'STANDARD') AND city IN ('NATION_1', 'NATION_5', 'NATION_9') AND day IN (1, 15, 30)
GROUP BY day, rating, city
"""

REVENUE_BY_DAY_RATING_COUNTRY_SQL = SALES_CTE_SQL + """
SELECT day, rating, country, CAST(SUM(amount) AS DOUBLE) AS revenue FROM sales GROUP BY day, rating, country
"""

REVENUE_BY_DAY_RATING_DISTRICT_SQL = SALES_CTE_SQL + """
SELECT day, rating, district, CAST(SUM(amount) AS DOUBLE) AS revenue FROM sales GROUP BY day, rating, district
"""

REVENUE_MONTH_COUNTRY_LEVELS_SQL = SALES_CTE_SQL + """
SELECT CASE GROUPING(month, country) WHEN 0 THEN 'month_country' WHEN 1 THEN 'month'
            WHEN 2 THEN 'country' ELSE 'total' END AS level,
       month, country, CAST(SUM(amount) AS DOUBLE) AS revenue
FROM sales GROUP BY GROUPING SETS ((), (month), (country), (month, country))
"""

REVENUE_MONTH_TEXT_COUNTRY_UNION_SQL = SALES_CTE_SQL + """
SELECT NULL::VARCHAR AS month, NULL::VARCHAR AS country, CAST(SUM(amount) AS DOUBLE) AS revenue FROM sales
UNION ALL SELECT CAST(month AS VARCHAR), NULL, CAST(SUM(amount) AS DOUBLE) FROM sales GROUP BY month
UNION ALL SELECT NULL, country, CAST(SUM(amount) AS DOUBLE) FROM sales GROUP BY country
UNION ALL SELECT CAST(month AS VARCHAR), country, CAST(SUM(amount) AS DOUBLE) FROM sales GROUP BY month, country
"""

REVENUE_BY_MONTH_SQL = """
SELECT CAST(month(o.o_orderdate) AS INTEGER) AS month,
       CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue, COUNT(*) AS payments
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey GROUP BY 1
"""

TOP_FILMS_BY_REVENUE_SQL = """
SELECT p.p_name AS title, CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
GROUP BY 1 ORDER BY revenue DESC, title ASC LIMIT 10
"""

TOP_CITIES_BY_REVENUE_SQL = """
SELECT n.n_name AS city, CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY 1 ORDER BY revenue DESC, city ASC LIMIT 10
"""

SALE_DATES_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(weekofyear(d) AS INTEGER) AS week, isodow(d) >= 6 AS is_weekend
FROM (SELECT DISTINCT CAST(o_orderdate AS DATE) AS d FROM orders
      WHERE o_orderkey IN (SELECT l_orderkey FROM lineitem))
"""

CUSTOMER_DIMENSION_SQL = """
SELECT c.c_custkey AS customer_key, c.c_name AS name, n.n_name AS city,
       r.r_name || '-' || CAST(n.n_nationkey % 2 AS VARCHAR) AS district, r.r_name AS country,
       c.c_custkey % 10 AS home_store, c.c_acctbal >= 0 AS active,
       DATE '2026-01-01' AS start_date, DATE '2026-01-01' AS end_date
FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
"""

MOVIE_DIMENSION_SQL = """
SELECT p_partkey AS movie_key, p_name AS title, p_type AS rating, p_size AS length,
       ['English','Italian','Japanese','Mandarin','French','German'][p_partkey % 6 + 1] AS language,
       CASE WHEN p_partkey % 4 = 0 THEN NULL
            ELSE ['English','Italian','Japanese','Mandarin','French','German'][(p_partkey + 1) % 6 + 1] END
         AS original_language
FROM part
"""

STORE_DIMENSION_SQL = """
SELECT s.s_suppkey AS store_key, s.s_name AS manager, n.n_name AS city, r.r_name AS country
FROM supplier s JOIN nation n ON s.s_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
"""

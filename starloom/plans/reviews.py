"""Product reviews exported from a row store: columnar copies, normal forms,
read tables, validation and the similar-products graph.

Product attributes repeat on every review; the normal forms move them into a
product table keyed by product id, taking the most frequent value of each
attribute (ties to the smallest) so stray spellings do not split a product.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import functions as SF
from starloom.operators.graph import connected_components
from starloom.session import new_work_dir, use_utc
from starloom.sources import read_quoted_csv, read_table

PRODUCT_ATTRIBUTES = ["product_title", "product_group", "product_category", "product_subcategory", "product_sales_rank"]
REVIEW_KEYS = ["customer_id", "product_id", "review_date"]

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("review_rating", T.LongType()),
        T.StructField("review_votes", T.LongType()),
        T.StructField("review_helpful_votes", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("product_sales_rank", T.LongType()),
        T.StructField("product_group", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_subcategory", T.StringType()),
        T.StructField("similar_product_ids", T.ArrayType(T.StringType())),
    ]
)


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.distinct()


def avg_rating_by_title(
    reviews: DataFrame, start: _dt.date = _dt.date(2025, 1, 1), end: _dt.date = _dt.date(2025, 6, 30), k: int = 20
) -> DataFrame:
    """Mean rating per exact product title for reviews in [start, end]; first k titles by name."""
    in_range = reviews.filter(F.col("review_date").between(F.lit(start), F.lit(end)))
    agg = in_range.groupBy("product_title").agg(F.avg("review_rating").alias("avg_rating"))
    return agg.orderBy(F.col("product_title").asc()).limit(k)


def reviews_1nf(reviews: DataFrame) -> DataFrame:
    """One row per element of each distinct review's similar-products list, with its position."""
    return distinct_reviews(reviews).select(
        *REVIEW_KEYS, F.posexplode("similar_product_ids").alias("position", "similar_product_id")
    ).select("customer_id", "product_id", "review_date", F.col("position").cast("int"), "similar_product_id")


def products_3nf(reviews: DataFrame) -> DataFrame:
    """One row per product: the most frequent value of each attribute over its
    distinct review rows (ties: the smallest), and the review count."""
    d = distinct_reviews(reviews)
    return d.groupBy("product_id").agg(
        *[F.mode(c, deterministic=True).alias(c) for c in PRODUCT_ATTRIBUTES[:4]],
        F.mode("product_sales_rank", deterministic=True).alias("product_sales_rank"),
        F.count(F.lit(1)).alias("reviews"),
    ).select("product_id", *PRODUCT_ATTRIBUTES, "reviews")


def split_3nf(reviews: DataFrame, base: str) -> tuple[str, str]:
    """Write the product table and the review table that keeps only the product id."""
    products = products_3nf(reviews)
    review_rows = distinct_reviews(reviews).drop(*PRODUCT_ATTRIBUTES)
    products.write.mode("overwrite").parquet(f"{base}/products")
    review_rows.write.mode("overwrite").parquet(f"{base}/reviews")
    return f"{base}/products", f"{base}/reviews"


def product_review_summary(reviews: DataFrame) -> DataFrame:
    d = distinct_reviews(reviews)
    return d.groupBy("product_id").agg(
        F.mode("product_title", deterministic=True).alias("product_title"),
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_rating").alias("avg_rating"),
        F.sum("review_helpful_votes").cast("long").alias("helpful_votes"),
    )


def approx_reviewers_by_group(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("product_group").agg(SF.approx_distinct("customer_id").alias("reviewers"))


def vote_problems(reviews: DataFrame) -> DataFrame:
    """Each row with its list of problems (empty when clean)."""
    too_helpful = F.col("review_helpful_votes") > F.col("review_votes")
    out_of_range = F.col("review_rating").isNotNull() & ~F.col("review_rating").between(1, 5)
    return reviews.withColumn(
        "_reasons",
        F.array_compact(
            F.array(
                F.when(F.coalesce(too_helpful, F.lit(False)), F.lit("helpful_gt_votes")),
                F.when(out_of_range, F.lit("rating_range")),
            )
        ),
    )


def validate_votes(reviews: DataFrame, base: str) -> tuple[str, str]:
    """Write clean rows to the clean table and bad rows, one per reason, to a quarantine."""
    tagged = vote_problems(reviews)
    clean = tagged.filter(F.size("_reasons") == 0).drop("_reasons")
    bad = tagged.select("*", F.explode("_reasons").alias("reason")).drop("_reasons")
    clean.write.mode("overwrite").parquet(f"{base}/clean")
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    return f"{base}/clean", f"{base}/quarantine"


def similar_product_components(reviews: DataFrame) -> DataFrame:
    """Connected clusters of the undirected similar-products graph, labelled by
    the smallest product id in each."""
    links = reviews.select(F.col("product_id").alias("src"), F.explode("similar_product_ids").alias("dst")).filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )
    nodes = (
        reviews.select(F.col("product_id").alias("id"))
        .unionByName(links.select(F.col("dst").alias("id")))
        .filter(F.col("id").isNotNull())
    )
    return connected_components(nodes, links).select(F.col("id").alias("product_id"), "component")


# ------------------------------------------------------------ columnar conversion

def parse_brace_list(c: str) -> F.Column:
    """Brace-delimited text list ``{a,b}`` to an array; ``{}`` is empty, NULL stays NULL."""
    inner = F.regexp_replace(F.col(c), r"^\{|\}$", "")
    return F.when(F.col(c).isNull(), F.lit(None).cast("array<string>")).when(inner == "", F.array().cast("array<string>")).otherwise(
        F.split(inner, ",")
    )


def convert_csv_to_columnar(spark: SparkSession, csv_path: str, out_path: str, compression: str = "zstd") -> DataFrame:
    """Read the review CSV export (list column as brace text) and write it as
    compressed Parquet; returns the written copy."""
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == "similar_product_ids" else f.dataType) for f in REVIEW_SCHEMA.fields]
    )
    raw = read_quoted_csv(spark, csv_path, text_schema)
    typed = raw.withColumn("similar_product_ids", parse_brace_list("similar_product_ids"))
    typed.write.mode("overwrite").option("compression", compression).parquet(out_path)
    return spark.read.parquet(out_path)


# ------------------------------------------------------------ queries over a table folder

def _r(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, sf_dir, "product_reviews")


def review_avg_rating_query(spark, sf_dir):
    return avg_rating_by_title(_r(spark, sf_dir))


def reviews_1nf_query(spark, sf_dir):
    return reviews_1nf(_r(spark, sf_dir))


def reviews_3nf_products_query(spark, sf_dir):
    products, _ = split_3nf(_r(spark, sf_dir), new_work_dir(spark, "reviews_3nf"))
    return spark.read.parquet(products)


def product_review_summary_query(spark, sf_dir):
    return product_review_summary(_r(spark, sf_dir))


def approx_reviewers_by_group_query(spark, sf_dir):
    return approx_reviewers_by_group(_r(spark, sf_dir))


def review_vote_validation_query(spark, sf_dir):
    _, quarantine = validate_votes(_r(spark, sf_dir), new_work_dir(spark, "review_validation"))
    return spark.read.parquet(quarantine).select(
        "customer_id", "product_id", "review_date", "review_votes", "review_helpful_votes", "reason"
    )


def similar_product_components_query(spark, sf_dir):
    return similar_product_components(_r(spark, sf_dir))


# ------------------------------------------------------------ SQL stating the expected answers (DuckDB)

AVG_RATING_FIRST_TITLES_SQL = """
SELECT product_title, avg(review_rating) AS avg_rating FROM product_reviews
WHERE review_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY product_title ORDER BY product_title LIMIT 20
"""

SIMILAR_PRODUCTS_1NF_SQL = """
SELECT customer_id, product_id, review_date, CAST(pos - 1 AS INTEGER) AS position, similar_product_id FROM (
  SELECT customer_id, product_id, review_date, unnest(similar_product_ids) AS similar_product_id,
         unnest(range(1, len(similar_product_ids) + 1)) AS pos
  FROM (SELECT DISTINCT * FROM product_reviews) WHERE len(similar_product_ids) > 0)
"""

_MODE = "(list({c} ORDER BY n DESC, {c} ASC))[1]"

PRODUCTS_3NF_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM product_reviews),
""" + ",\n".join(
    f"m_{c} AS (SELECT product_id, (list({c} ORDER BY n DESC, {c} ASC NULLS LAST))[1] AS {c} FROM "
    f"(SELECT product_id, {c}, COUNT(*) AS n FROM d GROUP BY ALL) GROUP BY product_id)"
    for c in PRODUCT_ATTRIBUTES
) + """
SELECT p.product_id, m_product_title.product_title, m_product_group.product_group, m_product_category.product_category,
       m_product_subcategory.product_subcategory, m_product_sales_rank.product_sales_rank, p.reviews
FROM (SELECT product_id, COUNT(*) AS reviews FROM d GROUP BY product_id) p
""" + "\n".join(f"JOIN m_{c} USING (product_id)" for c in PRODUCT_ATTRIBUTES)

PRODUCT_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM product_reviews),
t AS (SELECT product_id, (list(product_title ORDER BY n DESC, product_title ASC NULLS LAST))[1] AS product_title
      FROM (SELECT product_id, product_title, COUNT(*) AS n FROM d GROUP BY ALL) GROUP BY product_id)
SELECT d.product_id, t.product_title, COUNT(*) AS reviews, avg(review_rating) AS avg_rating,
       CAST(SUM(review_helpful_votes) AS BIGINT) AS helpful_votes
FROM d JOIN t USING (product_id) GROUP BY d.product_id, t.product_title
"""

VOTE_PROBLEMS_SQL = """
SELECT customer_id, product_id, review_date, review_votes, review_helpful_votes, 'helpful_gt_votes' AS reason
FROM product_reviews WHERE review_helpful_votes > review_votes
UNION ALL
SELECT customer_id, product_id, review_date, review_votes, review_helpful_votes, 'rating_range'
FROM product_reviews WHERE review_rating IS NOT NULL AND (review_rating < 1 OR review_rating > 5)
"""

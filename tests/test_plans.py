"""Physical-plan checks: filters reach the scans, columns are pruned, native
queries run no Python, and answers do not depend on the partition count."""

import re

import pytest

from starloom.plans import films, music, rental, reviews, weblog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.split("\n") if "FileScan parquet" in line]


def test_play_filter_pushed_and_columns_pruned(spark, sf_dir):
    plan = plan_of(music.plays_by_hour_query(spark, sf_dir))
    (scan,) = scans(plan)
    assert "EqualTo(page,NextSong)" in scan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert set(re.findall(r"(\w+):", read_schema)) == {"itemInSession", "page", "sessionId", "ts"}


def test_review_date_range_pushed(spark, sf_dir):
    plan = plan_of(reviews.review_avg_rating_query(spark, sf_dir))
    (scan,) = scans(plan)
    assert "GreaterThanOrEqual(review_date" in scan and "LessThanOrEqual(review_date" in scan


@pytest.mark.parametrize(
    "query",
    [rental.revenue_3nf_query, rental.olap_cube_query, music.churn_phase_query, music.dim_users_query,
     weblog.access_log_parse_query, films.resolve_crew_names_query, reviews.product_review_summary_query],
    ids=lambda q: q.__name__,
)
def test_native_queries_run_no_python(spark, sf_dir, query):
    plan = plan_of(query(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_cube_expands_only_the_finest_grain(spark, sf_dir):
    plan = plan_of(rental.olap_cube_query(spark, sf_dir))
    expand_at = plan.find("Expand")
    join_at = plan.find("Join")
    # The Expand sits above the join and its aggregation, so it copies (month, country) sums, not sales.
    assert expand_at != -1 and join_at > expand_at


@pytest.mark.parametrize(
    "query",
    [rental.revenue_star_query, music.home_periods_rows_query, music.songplays_first_match_query, music.song_surrogate_keys_query],
    ids=lambda q: q.__name__,
)
def test_answers_do_not_depend_on_partition_count(spark, sf_dir, query):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            return query(spark, sf_dir).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.enabled")

    one, many = run(1), run(13)
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)


def test_busy_day_of_one_user_is_counted_in_many_chunks(spark):
    from pyspark.sql import functions as F

    from starloom.operators.windows import TEN_MINUTES_MS, running_flag_count

    day = spark.range(0, 86_400_000, 60_000).select(F.lit("busy").alias("u"), F.col("id").alias("ts"))
    got = running_flag_count(day, ["u"], "ts", F.col("ts") % 120_000 == 0, "n").collect()
    assert all(r.n == r.ts // 120_000 + 1 for r in got) and len(got) == 1440
    assert 86_400_000 // TEN_MINUTES_MS == 144


def test_sales_fact_runs_each_source_join_once(spark, tiny_dir):
    from starloom.sources import read_tables

    fact = rental.fact_sales(read_tables(spark, tiny_dir, rental.SALE_TABLES))
    fact.write.format("noop").mode("overwrite").save()
    total = fact.agg({"sales_key": "max"})
    total.collect()
    ran = plan_of(total).split("Initial Plan")[0]
    assert sorted(re.search(r"\[([a-z])_", s).group(1) for s in scans(ran)) == ["c", "l", "n", "o", "p", "r"]


def test_crew_lists_are_cut_without_ranking(spark, sf_dir):
    assert "Window" not in plan_of(films.resolve_crew_names_query(spark, sf_dir))

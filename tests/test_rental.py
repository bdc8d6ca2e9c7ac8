import pytest
from pyspark.sql import functions as F

from starloom.plans import rental
from tests.compare import assert_same

ORACLE_CASES = [
    (rental.revenue_3nf_query, rental.REVENUE_BY_TITLE_MONTH_CITY_SQL),
    (rental.revenue_star_query, rental.REVENUE_BY_TITLE_MONTH_CITY_SQL),
    (rental.olap_base_query, rental.REVENUE_BY_DAY_RATING_CITY_SQL),
    (rental.olap_slice_query, rental.PROMO_REVENUE_BY_DAY_CITY_SQL),
    (rental.olap_dice_query, rental.DICED_REVENUE_SQL),
    (rental.olap_roll_up_query, rental.REVENUE_BY_DAY_RATING_COUNTRY_SQL),
    (rental.olap_drill_down_query, rental.REVENUE_BY_DAY_RATING_DISTRICT_SQL),
    (rental.olap_grouping_sets_query, rental.REVENUE_MONTH_COUNTRY_LEVELS_SQL),
    (rental.olap_cube_query, rental.REVENUE_MONTH_COUNTRY_LEVELS_SQL),
    (rental.union_all_levels_query, rental.REVENUE_MONTH_TEXT_COUNTRY_UNION_SQL),
    (rental.revenue_by_month_query, rental.REVENUE_BY_MONTH_SQL),
    (rental.top_films_by_revenue_query, rental.TOP_FILMS_BY_REVENUE_SQL),
    (rental.top_cities_by_revenue_query, rental.TOP_CITIES_BY_REVENUE_SQL),
    (rental.dim_date_query, rental.SALE_DATES_SQL),
    (rental.dim_customer_query, rental.CUSTOMER_DIMENSION_SQL),
    (rental.dim_movie_query, rental.MOVIE_DIMENSION_SQL),
    (rental.dim_store_query, rental.STORE_DIMENSION_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_expected_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sql, sf_dir)


def test_star_equals_3nf_and_cube_equals_union(spark, sf_dir):
    star = rental.revenue_star_query(spark, sf_dir)
    nf3 = rental.revenue_3nf_query(spark, sf_dir)
    assert star.exceptAll(nf3).count() == 0 and nf3.exceptAll(star).count() == 0
    cube = rental.olap_cube_query(spark, sf_dir)
    union = rental.union_all_levels_query(spark, sf_dir)
    as_text = cube.select(F.col("month").cast("string").alias("month"), "country", "revenue")
    assert as_text.exceptAll(union).count() == 0 and union.exceptAll(as_text).count() == 0


def test_star_build_keys_unique_and_found(spark, tiny_dir):
    fact = rental.rental_star_build_query(spark, tiny_dir)
    n = fact.count()
    assert n > 0
    assert fact.select("sales_key").distinct().count() == n
    keys = [r.sales_key for r in fact.select("sales_key").collect()]
    assert sorted(keys) == list(range(1, n + 1))


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


def test_star_build_on_odd_rows_finds_every_key(spark, odd_dir):
    fact = rental.rental_star_build_query(spark, odd_dir)
    assert fact.select("sales_key").distinct().count() == fact.count()

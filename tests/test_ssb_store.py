import pytest
from pyspark.sql import functions as F

from starloom.plans import store
from starloom.sources import read_tables
from tests.compare import assert_same

ORACLE_CASES = [
    (store.albums_1nf_query, store.ALBUMS_FIRST_NORMAL_FORM_SQL),
    (store.cashier_sales_query, store.SALES_PER_CASHIER_SQL),
    (store.big_spenders_query, store.BIG_SPENDER_ORDERS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_expected_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sql, sf_dir)


def test_3nf_split_restores_every_transaction(spark, sf_dir):
    got = store.split_3nf_query(spark, sf_dir)
    t = read_tables(spark, sf_dir, ["orders", "customer"])
    want = store.transactions(t["orders"], t["customer"])
    got_cols = got.select("transaction_id", "customer_name", "cashier_name", "year")
    assert got.count() == want.count()
    assert got_cols.exceptAll(want.select(*got_cols.columns)).count() == 0
    ids = got.groupBy("cashier_name").agg(F.countDistinct("employee_id").alias("n"))
    assert ids.filter("n != 1").count() == 0
    assert got.select("employee_id").distinct().count() == got.select("cashier_name").distinct().count()


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)

"""Jobs that compare rows with the ones before them, and the tables they keep."""

import datetime as dt

import pytest

from starloom import functions as SF
from starloom.operators.windows import previous_row
from starloom.plans import bikes, listeners, matching, store, weblog
from starloom.session import new_work_dir
from tests.compare import assert_same, duck, rows

CASES = [
    (bikes.relocations_query, bikes.BIKE_MOVES_SQL),
    (weblog.visits_query, weblog.HOST_VISITS_SQL),
    (listeners.level_history_query, listeners.LEVEL_PERIODS_SQL),
    (listeners.client_versions_query, listeners.CLIENT_VERSIONS_SQL),
    (listeners.cohort_activity_query, listeners.ACTIVITY_BY_REGISTRATION_MONTH_SQL),
    (matching.unmatched_plays_query, matching.UNMATCHED_SONGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same(query(spark, tables), sql, tables)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_second_normal_form_joins_back(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = store.tables_2nf_query(spark, tables).toPandas()
    assert list(got.columns) == ["album_id", "transaction_id", "customer_name", "cashier_name", "year", "album_purchased"]
    assert got.album_id.notna().all() and got.album_id.is_unique
    assert sorted(rows(got.drop(columns="album_id")), key=repr) == sorted(rows(duck(store.PURCHASED_ALBUMS_SQL, tables)), key=repr)


def test_tables_answer_any_query_and_are_dropped(spark):
    before = spark.sql("SHOW DATABASES").count()
    orders = spark.createDataFrame([(1, 7, "5-LOW", dt.date(2020, 2, 1)), (2, 8, None, None)], "o_orderkey long, o_custkey long, o_orderpriority string, o_orderdate date")
    customer = spark.createDataFrame([(7, "Ada")], "c_custkey long, c_name string")
    lines = spark.createDataFrame([(1, 3), (1, 3), (2, 4), (2, 99), (5, 3)], "l_orderkey long, l_partkey long")
    part = spark.createDataFrame([(3, "Blue"), (4, None)], "p_partkey long, p_name string")
    spark.range(1).createOrReplaceTempView("transactions")  # must not stand in for the table
    query = "WITH t AS (SELECT * FROM transactions) SELECT customer_name, count(album_id) AS n FROM t LEFT JOIN albums USING (transaction_id) GROUP BY 1"
    answer = store.tables_2nf(spark, orders, customer, lines, part, new_work_dir(spark, "any_query"), query)
    assert {tuple(r) for r in answer.collect()} == {("Ada", 2), (None, 1)}
    assert spark.sql("SHOW DATABASES").count() == before
    spark.catalog.dropTempView("transactions")


def test_previous_row_across_chunks(spark):
    data = [("a", 0, 1), ("a", 5, 2), ("a", 5, 3), ("a", 10, 4), ("a", 99, 5), ("b", 7, 6), (None, 1, 7), (None, 30, None), (None, 31, 9)]
    frame = spark.createDataFrame(data, "g string, t long, n int")
    got = {(r.g, r.t, r.n): r.previous and r.previous.n for r in previous_row(frame, ["g"], ["t", "n"], ["n"], chunk_size=10).collect()}
    assert got == {
        ("a", 0, 1): None, ("a", 5, 2): 1, ("a", 5, 3): 2, ("a", 10, 4): 3, ("a", 99, 5): 4,
        ("b", 7, 6): None, (None, 1, 7): None, (None, 30, None): 7, (None, 31, 9): None,
    }


def test_visits_end_after_more_than_thirty_minutes(spark):
    line = lambda host, time, endpoint="/a", status=200, size="5": f'{host} - - [{time} +0000] "GET {endpoint} HTTP/1.0" {status} {size}'
    lines = [
        line("h", "01/Jan/2026:23:50:00"), line("h", "02/Jan/2026:00:20:00", "/b", 404, "-"), line("h", "02/Jan/2026:00:20:00", "/b"),
        line("h", "02/Jan/2026:00:50:01"), line("H", "02/Jan/2026:00:20:00"), line("h", "31/Feb/2026:00:20:00"), "junk", "",
    ]
    got = weblog.visits(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert {(r.host, r.visit_start.strftime("%d %H:%M:%S"), r.visit_end.strftime("%H:%M:%S"), r.requests, r.endpoints, r.bytes, r.errors) for r in got} == {
        ("h", "01 23:50:00", "00:20:00", 3, 2, 10, 1), ("h", "02 00:50:01", "00:50:01", 1, 1, 5, 0), ("H", "02 00:20:00", "00:20:00", 1, 1, 5, 0),
    }


def test_return_to_an_earlier_level_is_a_new_period(spark):
    data = [("u", 1, k, 1000 * k + 999, level) for k, level in enumerate(["free", "free", "paid", "free"])] + [("", 2, 0, 5, "free"), ("u", 1, 2, 2999, "paid")]
    events = spark.createDataFrame(data, "userId string, sessionId long, itemInSession long, ts long, level string")
    got = listeners.level_history(events).orderBy("period").collect()
    assert [(r.period, r.level, r.valid_from.second, r.valid_to and r.valid_to.second, r.is_current) for r in got] == [
        (1, "free", 0, 2, False), (2, "paid", 2, 3, False), (3, "free", 3, None, True),
    ]


def test_first_of_equal_names_counts(spark):
    frame = spark.createDataFrame([("A/1/x b A/2 C/ /d",), (None,), ("",)], "agent string")
    assert [r[0] for r in frame.select(SF.text_to_map("agent")).collect()] == [{"A": "1/x", "C": "", "": "d"}, None, {}]


def test_callers_own_cleaning(spark):
    events = spark.createDataFrame(
        [("Song!", "X", 1.0, "u", 1, 1, "NextSong"), ("song", "X", 1.0, "", 1, 2, "NextSong"), (None, "X", 1.0, "u", 1, 3, "NextSong"), ("SONG", "X", None, "u", 1, 4, "NextSong")],
        "song string, artist string, length double, userId string, sessionId long, itemInSession long, page string",
    )
    catalog = spark.createDataFrame([("s2", "SONG", "X", 1.0), ("s1", "SONG", "X", 2.0)], "song_id string, title string, artist_name string, duration double")
    reasons = lambda clean: {r.song: (r.reason, r.song_id, r.plays, r.listeners) for r in matching.unmatched_plays(events, catalog, clean).collect()}
    assert reasons(None) == {"Song!": ("absent", None, 1, 1), "song": ("text", "s1", 1, 0), None: ("absent", None, 1, 1), "SONG": ("duration", "s1", 1, 1)}
    assert reasons("upper(replace(text, '!', ''))")["Song!"] == ("text", "s1", 1, 1)


def test_cohort_is_the_month_of_the_earliest_registration(spark):
    day = 86_400_000
    rows = [("a", 0, 40.0 * day), ("a", day, 3.0 * day), ("a", 9 * day, None), ("b", 9 * day, 30.0 * day), ("c", 0, None), ("", 0, 1.0), ("d", 0, 31.0 * day)]
    events = spark.createDataFrame(rows, "userId string, ts long, registration double")
    got = sorted((str(r.cohort), str(r.week), r.active_users, r.cohort_users, r.share) for r in listeners.cohort_activity(events).collect())
    assert got == [("1970-01-01", "1969-12-29", 1, 2, 0.5), ("1970-01-01", "1970-01-05", 2, 2, 1.0), ("1970-02-01", "1969-12-29", 1, 1, 1.0)]

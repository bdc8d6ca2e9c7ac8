"""Reports on audiences, fleets, sales, film people and places: against SQL, and at their borders."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from starloom.operators.nearest import nearest_sites
from starloom.plans import audience, filmography, fleet, places, sales_audit
from starloom.session import new_work_dir
from tests.compare import assert_same

DAY_MS = 86_400_000
CASES = [
    (audience.active_users_by_day_query, audience.ACTIVE_USERS_SQL),
    (audience.retention_by_cohort_query, audience.RETENTION_BY_REGISTRATION_MONTH_SQL),
    (audience.weekly_song_chart_query, audience.SONG_CHART_SQL),
    (fleet.peak_rides_query, fleet.RIDES_AT_ONCE_SQL),
    (sales_audit.sales_load_audit_query, sales_audit.LOAD_OUTCOMES_SQL),
    (filmography.person_filmography_query, filmography.WORK_PER_PERSON_SQL),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_equals_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same(query(spark, tables), sql, tables)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_artists_are_placed_in_the_nearest_city(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found = places.artist_cities_query(spark, tables)
    assert_same(found.withColumn("distance_km", F.round("distance_km", 6)), places.NEAREST_CITY_SQL, tables)


def test_a_user_counts_until_the_span_is_over(spark):
    events = spark.createDataFrame([("a", 0), ("a", 5), ("b", 7 * DAY_MS), ("a", 37 * DAY_MS), ("", 50 * DAY_MS)], "userId string, ts long")
    got = {r.day.toordinal() - dt.date(1970, 1, 1).toordinal(): tuple(r)[1:] for r in audience.active_users_by_day(events).collect()}
    assert sorted(got) == list(range(38))
    assert got[0] == (1, 1, 1, 1.0) and got[6] == (0, 1, 1, 0.0) and got[7] == (1, 1, 2, 0.5)
    assert got[29] == (0, 0, 2, 0.0) and got[30] == (0, 0, 1, 0.0) and got[36] == (0, 0, 1, 0.0) and got[37] == (1, 1, 1, 1.0)


def test_days_without_any_active_user_in_a_month(spark):
    events = spark.createDataFrame([("a", 0), ("a", 40 * DAY_MS)], "userId string, ts long")
    got = {tuple(r)[1:] for r in audience.active_users_by_day(events).where("day BETWEEN '1970-02-01' AND '1970-02-08'").collect()}
    assert got == {(0, 0, 0, None)}
    assert audience.active_users_by_day(events.limit(0)).count() == 0


def test_retention_of_the_last_week_is_unknown(spark):
    monday = 4 * DAY_MS  # 5 January 1970
    rows = [("a", monday, 40.0 * DAY_MS), ("a", monday + 7 * DAY_MS, 3.0 * DAY_MS), ("b", monday, None), ("b", monday + 21 * DAY_MS, None), ("", 0, 1.0)]
    got = audience.retention_by_cohort(spark.createDataFrame(rows, "userId string, ts long, registration double")).collect()
    assert {(r.cohort and r.cohort.month, r.week.day, r.active_users, r.retained_users, r.retention) for r in got} == {
        (1, 5, 1, 1, 1.0), (1, 12, 1, 0, 0.0), (None, 5, 1, 0, 0.0), (None, 26, 1, None, None),
    }


def test_chart_counts_spellings_as_one_song(spark):
    week = 7 * DAY_MS
    heard = [("Café ", "X", "u", 0), ("café", "x", "", 0), ("b", "x", "u", 0), ("b", "x", "v", 0), ("b", "x", "v", week), ("café", "x", "u", 3 * week), ("b", "x", "u", 3 * week)]
    rows = [(*h, 1, k, "NextSong") for k, h in enumerate(heard)] + [("b", "x", "v", week, 1, 4, "NextSong"), (None, "x", "v", 0, 2, 0, "NextSong"), ("b", "x", "v", 0, 2, 1, "Home")]
    events = spark.createDataFrame(rows, "song string, artist string, userId string, ts long, sessionId long, itemInSession long, page string")
    got = audience.weekly_song_chart(events).orderBy("week", "rank").collect()
    assert [(r["rank"], r.song, r.plays, r.listeners, r.previous_rank, r.weeks_on_chart) for r in got] == [
        (1, "b", 2, 2, None, 1), (2, "café", 2, 1, None, 1), (1, "b", 1, 1, 1, 2), (1, "b", 1, 1, None, 3), (2, "café", 1, 1, None, 2),
    ]
    assert audience.weekly_song_chart(events, 1).count() == 3


def test_rides_that_touch_do_not_overlap(spark):
    at = lambda day, hour, us=0: dt.datetime(2026, 1, day, hour, 0, 0, us)
    rides = [(at(1, 8), at(1, 9)), (at(1, 9), at(1, 10)), (at(1, 23), at(4, 1)), (at(4, 0, 1), at(4, 2)), (at(5, 3), at(5, 3)), (at(6, 3), at(5, 1)), (at(7, 22), at(8, 0))]
    got = fleet.peak_rides(spark.createDataFrame(rides, "start_time timestamp, end_time timestamp")).collect()
    assert {(r.day.day, r.peak, r.peak_at) for r in got} == {(1, 1, at(1, 8)), (2, 1, at(2, 0)), (3, 1, at(3, 0)), (4, 2, at(4, 0, 1)), (7, 1, at(7, 22))}


def test_forecast_follows_the_station(spark):
    """Station 1 is used on weekends only, station 2 has no arrivals, station 3 no departures."""
    first = dt.datetime(2026, 1, 1)
    trips = []
    for k in range(84):
        start = first + dt.timedelta(days=k, hours=9)
        trips += [(1, 3, start)] * (20 if start.weekday() >= 5 else 0) + [(2, 1, start)] * 4
    frame = spark.createDataFrame([(a, b, s, s + dt.timedelta(minutes=5)) for a, b, s in trips], "from_station_id long, to_station_id long, start_time timestamp, end_time timestamp")
    out = new_work_dir(spark, "forecast_test")
    got = {(r.station_id, r.day): r for r in fleet.plan_week(frame, out).collect()}
    week = [dt.date(2026, 3, 26) + dt.timedelta(days=k) for k in range(7)]
    assert set(got) == {(s, d) for s in (1, 2, 3) for d in week}
    assert all(math.isfinite(x) and x >= 0 for r in got.values() for x in (r.departures, r.arrivals))
    assert all(got[2, d].arrivals == 0 and got[3, d].departures == 0 for d in week)
    assert min(got[1, d].departures for d in week if d.weekday() >= 5) > 2 * max(got[1, d].departures for d in week if d.weekday() < 5)
    errors = {r.method: r for r in spark.read.parquet(f"{out}/errors").collect()}
    assert errors["forecast"].departures_error < errors["daily mean"].departures_error
    assert fleet.plan_week(frame.limit(0), new_work_dir(spark, "forecast_test")).count() == 0


def test_first_reason_that_applies_counts(spark):
    t = {
        "lineitem": ([(9, 1, 1.0), (1, 99, 2.0), (2, 99, 4.0), (3, None, 8.0), (3, 1, None), (3, 1, 0.5), (3, 1, 0.5), (4, 1, 16.0)], "l_orderkey long, l_partkey long, l_extendedprice double"),
        "orders": ([(1, None), (2, 5), (3, 6), (4, 7)], "o_orderkey long, o_custkey long"),
        "customer": ([(5, 50), (6, 60), (7, None)], "c_custkey long, c_nationkey long"),
        "nation": ([(50, 8), (60, 1)], "n_nationkey long, n_regionkey long"),
        "region": ([(1,)], "r_regionkey long"),
        "part": ([(1,), (None,)], "p_partkey long"),
    }
    frames = {n: spark.createDataFrame(*rows) for n, rows in t.items()}
    expected = {"no order": (1, 1.0), "no customer": (1, 2.0), "no nation": (2, 20.0), "no part": (1, 8.0), "loaded": (3, 1.0)}
    assert {r.outcome: (r.sales, r.amount) for r in sales_audit.sales_load_audit(frames).collect()} == expected
    frames["lineitem"] = frames["lineitem"].limit(0)
    assert {tuple(r) for r in sales_audit.sales_load_audit(frames).collect()} == {(o, 0, 0.0) for o in sales_audit.OUTCOMES}


def test_filmography_skips_what_is_missing(spark):
    crew = spark.createDataFrame([("t1", "a,a,", "a,b"), ("t2", "\\N", "b"), ("t9", "a", None)], "tconst string, directors string, writers string")
    titles = spark.createDataFrame([("t1", "1999"), ("t2", "soon")], "tconst string, startYear string")
    ratings = spark.createDataFrame([("t1", "8.0", "3"), ("t2", "NaN", "5"), ("t9", "2.0", "1")], "tconst string, averageRating string, numVotes string")
    names = spark.createDataFrame([("a", "Ada"), ("b", "\\N")], "nconst string, primaryName string")
    got = {tuple(r) for r in filmography.person_filmography(titles, crew, names, ratings).collect()}
    assert got == {("a", "Ada", 2, 1, 2, 1999, 1999, 4, 6.5), ("b", None, 0, 2, 2, 1999, 1999, 3, 8.0)}


def test_nearest_site_anywhere_on_the_globe(spark):
    """Random sites, some in dense groups, and places far from all of them, compared one by one."""
    rng = random.Random(5)
    sites = [(k, rng.gauss(48, 0.3), rng.gauss(9, 0.3)) for k in range(300)] + [(k, rng.uniform(-60, 70), rng.uniform(-180, 180)) for k in range(300, 340)]
    sites += [(900, 10.0, 179.5), (901, 10.0, 179.5), (902, 89.9, 0.0)]
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)] + [(rng.gauss(48, 0.5), rng.gauss(9, 0.5)) for _ in range(50)]
    spots += [(10.0, -179.9), (90.0, 77.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (10.0, 179.5), (10.0, 179.5)]

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2)))

    frame = spark.createDataFrame(spots, "latitude double, longitude double")
    got = {(r.latitude, r.longitude): r for r in nearest_sites(frame, spark.createDataFrame(sites, "id long, latitude double, longitude double")).collect()}
    assert set(got) == set(spots)
    for spot, r in got.items():
        distance, site = min((round(km(*spot, *at), 6), k) for k, *at in sites)
        assert r.id == site and abs(r.distance_km - distance) < 1e-5


def test_artists_without_any_known_city(spark):
    catalog = spark.createDataFrame([("a", "s2", 1.0, 2.0), ("a", "s1", 95.0, 2.0), ("b", "s3", None, 2.0), (None, "s4", 1.0, 2.0)], "artist_id string, song_id string, artist_latitude double, artist_longitude double")
    cities = spark.createDataFrame([(1, "Nowhere", "POINT EMPTY", "X")], "id long, name string, coords string, country string")
    assert [tuple(r) for r in places.artist_cities(catalog, cities).collect()] == [("a", None, None, None, None)]

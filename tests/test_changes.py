"""Tables that are changed in place: daily deliveries and the erasure of users."""

import pytest
from pyspark.sql import functions as F

from starloom.operators.changes import append_changes, compact_changes, current_rows
from starloom.plans import erasure, film_updates, films
from starloom.session import new_work_dir
from starloom.sources import read_table, read_tables
from tests.compare import assert_same

SCHEMA = "id long, name string, size double"


def test_only_changes_are_written(spark):
    path = new_work_dir(spark, "changes")
    load = lambda rows: {(r.id, r.name, r.change) for r in append_changes(spark.createDataFrame(rows, SCHEMA), path, ["id"]).collect()}
    stored = lambda: {tuple(r) for r in current_rows(spark, path, ["id"]).collect()}
    assert load([(1, "a", None), (2, None, 2.0), (3, "c", 3.0)]) == {(1, "a", "new"), (2, None, "new"), (3, "c", "new")}
    second = [(1, "a", None), (2, "b", 2.0), (4, None, None)]
    assert load(second) == {(2, "b", "changed"), (3, "c", "removed"), (4, None, "new")}
    assert stored() == set(second)
    assert load(second) == set() and stored() == set(second)
    assert load([(3, "c", 3.0)]) == {(1, "a", "removed"), (2, "b", "removed"), (3, "c", "new"), (4, None, "removed")}
    assert compact_changes(spark, path, path + "_compact", ["id"]).count() == 1
    assert [tuple(r) for r in current_rows(spark, path + "_compact", ["id"]).collect()] == [(3, "c", 3.0)]


def test_a_run_cut_short_leaves_the_table_as_it_was(spark):
    path = new_work_dir(spark, "cut_short")
    rows = spark.createDataFrame([(1, "a", 1.0)], SCHEMA)
    append_changes(rows, path, ["id"])
    unfinished = rows.withColumns({"name": F.lit("half"), "change": F.lit("changed")})
    unfinished.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/version=2")
    assert current_rows(spark, path, ["id"]).first().name == "a"
    assert append_changes(rows.withColumn("name", F.lit("b")), path, ["id"]).count() == 1
    assert [r.name for r in current_rows(spark, path, ["id"]).collect()] == ["b"]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_updated_titles_equal_a_full_build(spark, request, folder):
    tables = request.getfixturevalue(folder)
    path = new_work_dir(spark, "titles")
    today = read_tables(spark, tables, ["title_basics", "title_crew", "crew_names", "title_ratings"])
    person = today["crew_names"].where("primaryName <> '\\\\N'").agg(F.min("nconst")).first()[0]
    before = today | {
        "title_basics": today["title_basics"].where("titleType <> 'movie'"),
        "crew_names": today["crew_names"].withColumn("primaryName", F.when(F.col("nconst") == person, "Former Name").otherwise(F.col("primaryName"))),
    }
    assert film_updates.load_delivery(before, path).where("change <> 'new'").isEmpty()
    changed = film_updates.load_delivery(today, path)
    assert changed.where("change = 'new'").count() == today["title_basics"].where("titleType = 'movie'").count()
    assert changed.count() < today["title_basics"].count()
    assert_same(film_updates.stored_titles(spark, path), films.WIDE_TITLES_SQL, tables)
    assert film_updates.load_delivery(today, path).count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_erased_users_are_gone_everywhere(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lake = new_work_dir(spark, "lake")
    events = read_table(spark, tables, "listen_events")
    erasure.store_events(events, lake)
    assert_same(erasure.erase_users(spark, lake), erasure.ERASED_PER_DAY_SQL, tables)
    gone = erasure.users_who_left(events)
    stay = events.join(gone, "userId", "left_anti").select(*events.columns)
    left = spark.read.parquet(f"{lake}/events").select(*events.columns)
    assert left.count() == stay.count() and left.exceptAll(stay).isEmpty()
    users = spark.read.parquet(f"{lake}/users")
    assert users.count() > 0 and users.join(gone, users.user_id == gone.userId).isEmpty()
    assert erasure.erase_users(spark, lake, gone).where("erased > 0").isEmpty()


def test_a_day_may_lose_all_its_rows(spark):
    day = 86_400_000
    people = [("a", 0, "Home"), ("a", day, "NextSong"), ("A", day * 2, "NextSong"), ("", day * 2, "Home"), ("", day * 2, "Home"), ("a", day * 2, "Home")]
    rows = [(u, ts, 1, k, page, "F", "L", "X", "free") for k, (u, ts, page) in enumerate(people)]
    events = spark.createDataFrame(rows, "userId string, ts long, sessionId long, itemInSession long, page string, firstName string, lastName string, gender string, level string")
    lake = new_work_dir(spark, "small_lake")
    erasure.store_events(events, lake)
    erase = lambda *ids: sorted((r.day.day, r.events, r.erased, r.users_left) for r in erasure.erase_users(spark, lake, spark.createDataFrame([(i,) for i in ids], "userId string")).collect())
    assert erase("a", "a", "", "unknown") == [(1, 1, 1, 0), (2, 1, 1, 0), (3, 4, 1, 1)]
    assert erase("a") == [(3, 3, 0, 1)]
    assert [r.user_id for r in spark.read.parquet(f"{lake}/users").collect()] == ["A"]

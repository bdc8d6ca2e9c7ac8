"""Unit tests of the generic operators on small rows built here, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import functions as SF
from starloom.functions.udfs import python_column, register_sql_function
from starloom.operators import aggregates, tables, windows
from starloom.operators.graph import connected_components
from starloom.plans import store


def test_running_count_range_and_rows_with_ties_across_chunks(spark):
    day = 86_400_000
    rows = [("u", 0, 0, "Home"), ("u", 10, 1, "NextSong"), ("u", 10, 2, "Home"), ("u", day + 5, 3, "NextSong"), ("v", 3, 0, "NextSong")]
    df = spark.createDataFrame(rows, "u string, ts long, i int, page string")
    flag = F.col("page") == "Home"
    rng = {(r.u, r.i): r.n for r in windows.running_flag_count(df, ["u"], "ts", flag, "n", frame="range").collect()}
    assert rng == {("u", 0): 1, ("u", 1): 2, ("u", 2): 2, ("u", 3): 2, ("v", 0): 0}
    rws = {(r.u, r.i): r.n for r in windows.running_flag_count(df, ["u"], "ts", flag, "n", frame="rows", tie_cols=["i"]).collect()}
    assert rws == {("u", 0): 1, ("u", 1): 1, ("u", 2): 2, ("u", 3): 2, ("v", 0): 0}
    after = {(r.u, r.i): r.n for r in windows.running_flag_count(df, ["u"], "ts", flag, "n", at_or_after=True).collect()}
    assert after == {("u", 0): 2, ("u", 1): 1, ("u", 2): 1, ("u", 3): 0, ("v", 0): 0}


def test_components_on_chain_and_isolated(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "id string")
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("f", "e"), ("g", "g")], "src string, dst string")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", "g": "g"}


def test_epoch_and_date_parts(spark):
    df = spark.createDataFrame([(1767226826942,)], "ts long")
    r = df.select(
        SF.epoch_ms_to_timestamp("ts").alias("t"), SF.epoch_ms_hour("ts").alias("h"), SF.epoch_ms_to_date("ts").alias("d")
    ).select("t", "h", "d", SF.weekday("d").alias("w"), SF.weekday("d", SF.WEEKDAY_ISO).alias("iso"), SF.date_key("d").alias("k")).collect()[0]
    assert r.h == 0 and r.d == dt.date(2026, 1, 1) and r.k == 20260101 and r.w == 5 and r.iso == 4
    assert r.t.replace(tzinfo=None) == dt.datetime(2026, 1, 1, 0, 20, 26)


def test_lists_and_hash(spark):
    df = spark.createDataFrame([("a,b,c", "x", None), (None, "y", "z")], "l string, p string, q string")
    r = df.select(SF.list_length("l").alias("n"), SF.hash_key(["p", "q"], "|").alias("h")).collect()
    assert [x.n for x in r] == [3, 0] and r[0].h is None and len(r[1].h) == 32


def test_tables_sql_and_udfs(spark):
    loc = spark.conf.get("spark.checkpoint.dir") + "/tables_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS optest LOCATION '{loc}'")
    tables.create_table(spark, "optest.t", "a int, b string, c double")
    tables.insert_rows(spark, "optest.t", ["a", "b"], spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string"))
    assert spark.table("optest.t").filter("c IS NULL").count() == 2
    got = tables.sql_over_views(spark, {"v": spark.table("optest.t")}, "WITH w AS (SELECT * FROM v WHERE a > :m) SELECT b FROM w", {"m": 1})
    assert [r.b for r in got.collect()] == ["y"]
    tables.drop_table(spark, "optest.t")
    register_sql_function(spark, "shout", lambda s: None if s is None else s.upper() + "!", "string")
    assert spark.sql("SELECT shout('hi') AS s").first().s == "HI!"
    up = python_column(lambda s: None if s is None else s[::-1], "string")
    assert spark.createDataFrame([("abc",), (None,)], "s string").select(up("s").alias("r")).collect()[0].r == "cba"


def test_group_facts_and_line_frequency(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "g string, f double")
    got = {r.g: (r.max_f, r.min_f, r.average_f) for r in aggregates.group_facts(df, "g", "f").collect()}
    assert got == {"a": (3.0, 1.0, 2.0), "b": (None, None, None)}
    lines = spark.createDataFrame([("x y",), ("x y",), ("",)], "value string")
    assert {r.value: r["count"] for r in aggregates.value_frequency(lines).collect()} == {"x y": 2, "": 1}
    assert aggregates.count_of(lines, "nope").first()["count"] == 0


def test_map_to_columns(spark):
    df = spark.createDataFrame([({"host": "h", "x": "1"},)], "m map<string,string>")
    r = SF.map_to_columns(df, "m", ["host", "missing"]).collect()[0]
    assert (r.host, r.missing) == ("h", None)


def test_2nf_split_joins_back(spark, tiny_dir):
    from starloom.sources import read_tables

    t = read_tables(spark, tiny_dir, ["orders", "customer", "lineitem", "part"])
    header, detail = store.split_2nf(t["orders"], t["customer"], t["lineitem"], t["part"])
    one_nf = store.albums_1nf(t["orders"], t["customer"], t["lineitem"], t["part"])
    back = header.join(detail, "transaction_id").select(*one_nf.columns)
    assert back.exceptAll(one_nf).count() == 0 and one_nf.exceptAll(back).count() == 0


def test_running_count_nulls_last_and_null_groups(spark):
    df = spark.createDataFrame(
        [("g", 1, "x"), ("g", None, "y"), ("g", 2, "z"), (None, 5, "w"), (None, 6, "v")], "g string, n int, tag string"
    )
    got = {r.tag: r.c for r in windows.running_flag_count(df, ["g"], "n", F.lit(True), "c", frame="rows", chunk_size=1, nulls_last=True).collect()}
    assert got == {"x": 1, "z": 2, "y": 3, "w": 1, "v": 2}


def test_top_k_per_group_matches_brute_force(spark):
    from starloom.operators.topk import top_k_per_group

    rows = [("hot", f"s{i:03d}", (i * 37) % 11) for i in range(300)] + [("cold", "a", 1), ("cold", "b", 1), (None, "z", 4)]
    df = spark.createDataFrame(rows, "g string, s string, n int")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("s").asc()], 4, ["s"], slices=8).collect()
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:4]
        want[g] = [(m[1], i + 1) for i, m in enumerate(members)]
    have = {}
    for r in got:
        have.setdefault(r.g, []).append((r.s, r["rank"]))
    assert {g: sorted(v, key=lambda x: x[1]) for g, v in have.items()} == want


def test_readers_infer_and_spread(spark):
    from starloom import sources

    base = spark.conf.get("spark.checkpoint.dir") + "/readers_test"
    # Made-up rows for the test: a quoted comma, a doubled quote and scientific notation.
    csv = spark.createDataFrame([(1, 'a, "b"', 1.5e12), (2, "c", 2.0)], "id int, txt string, x double")
    sources.write_csv(csv.coalesce(1), base + "/csv", mode="overwrite")
    inferred = sources.read_csv(spark, base + "/csv", infer=True)
    assert dict(inferred.dtypes) == {"id": "int", "txt": "string", "x": "double"}
    assert sorted(r.txt for r in inferred.collect()) == ['a, "b"', "c"]
    spark.createDataFrame([('{"a": 1, "b": "x"}',), ('{"a": 2}',)], "value string").coalesce(1).write.mode("overwrite").text(base + "/json")
    js = sources.read_json_lines(spark, base + "/json")
    assert dict(js.dtypes) == {"a": "bigint", "b": "string"} and js.count() == 2
    lines = spark.createDataFrame([(f"line {i}",) for i in range(1000)], "value string")
    lines.coalesce(1).write.mode("overwrite").option("compression", "gzip").text(base + "/gz")
    spread = sources.read_text_spread(spark, base + "/gz", min_partitions=4)
    assert spread.rdd.getNumPartitions() == 4 and spread.count() == 1000


def test_weekday_conventions(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 4),), (dt.date(2026, 1, 5),)], "d date")  # a Sunday and a Monday
    rows = df.select(*[SF.weekday("d", c).alias(c) for c in (SF.WEEKDAY_SUNDAY_1, SF.WEEKDAY_SUNDAY_0, SF.WEEKDAY_MONDAY_0, SF.WEEKDAY_ISO)]).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 6, 7), (2, 1, 0, 1)]
    with pytest.raises(ValueError):
        SF.weekday("d", "nope")


def test_users_latest_level_or_distinct_rows(spark):
    from starloom.plans import music

    # Made-up plays of one user whose level changes, plus a guest play.
    cols = "userId string, firstName string, lastName string, gender string, level string, ts long, sessionId long, itemInSession long, page string"
    events = spark.createDataFrame(
        [("7", "Ann", "Lee", "F", "free", 1, 1, 0, "NextSong"), ("7", "Ann", "Lee", "F", "paid", 2, 1, 1, "NextSong"),
         ("", None, None, None, "free", 3, 2, 0, "NextSong")],
        cols,
    )
    latest = music.dim_users(events).collect()
    assert [(r.user_id, r.level) for r in latest] == [("7", "paid")]
    every = sorted(r.level for r in music.dim_users(events, distinct_rows=True).collect())
    assert every == ["free", "paid"]


def test_customer_dimension_validity_dates(spark, tiny_dir):
    from starloom.plans import rental
    from starloom.sources import read_tables

    t = read_tables(spark, tiny_dir, ["customer", "nation", "region"])
    day = dt.date(2030, 5, 17)
    rows = rental.dim_customer(t["customer"], t["nation"], t["region"], day).select("start_date", "end_date").distinct().collect()
    assert [(r.start_date, r.end_date) for r in rows] == [(day, day)]


def test_point_and_brace_list_parsing(spark):
    from starloom.plans import cities, reviews

    pts = spark.createDataFrame(
        [(1, "POINT(138.6 -34.9)"), (2, "POINT(-14 0)"), (3, "POINT(+.5 2.)"), (4, "POINT EMPTY"), (5, None), (6, "POINT(1 2) x")],
        "id int, coords string",
    )
    lon, lat = cities.point_coordinates("coords")
    got = {r.id: (r.lon, r.lat) for r in pts.select("id", lon.alias("lon"), lat.alias("lat")).collect()}
    assert got == {1: (138.6, -34.9), 2: (-14.0, 0.0), 3: (0.5, 2.0), 4: (None, None), 5: (None, None), 6: (None, None)}
    lists = spark.createDataFrame([(1, "{a,b,a}"), (2, "{}"), (3, None), (4, "{x}")], "id int, l string")
    parsed = {r.id: r.arr for r in lists.select("id", reviews.parse_brace_list("l").alias("arr")).collect()}
    assert parsed == {1: ["a", "b", "a"], 2: [], 3: None, 4: ["x"]}


def test_work_root_prefers_checkpoint_setting_then_warehouse():
    from starloom import session

    class Conf:
        def __init__(self, values):
            self.values = values

        def get(self, key, default=None):
            return self.values.get(key, default)

    class Context:
        def __init__(self):
            self.set_to = None

        def getCheckpointDir(self):
            return None

        def setCheckpointDir(self, path):
            self.set_to = path

    class Session:
        def __init__(self, values):
            self.conf = Conf(values)
            self.sparkContext = Context()

    shared = Session({"spark.checkpoint.dir": "hdfs://nn/shared/ck/"})
    assert session.work_root(shared) == "hdfs://nn/shared/ck/_starloom" and shared.sparkContext.set_to is None
    bare = Session({"spark.sql.warehouse.dir": "s3a://bucket/warehouse"})
    assert session.work_root(bare) == "s3a://bucket/warehouse/_starloom"
    assert bare.sparkContext.set_to == "s3a://bucket/warehouse/_starloom/checkpoints"


def test_partitioned_parquet_round_trip(spark):
    from starloom import sources

    base = spark.conf.get("spark.checkpoint.dir") + "/partitioned_test"
    df = spark.createDataFrame([(y, m, f"r{y}{m}{i}") for y in (2025, 2026) for m in (1, 2) for i in range(3)], "year int, month int, v string")
    sources.write_parquet(df, base, mode="overwrite", partition_by=["year", "month"])
    back = spark.read.parquet(base)
    assert back.select("year", "month", "v").exceptAll(df).count() == 0 and back.count() == df.count()
    import os

    folders = os.listdir(base.replace("file:", ""))
    assert "year=2025" in folders and "year=2026" in folders


def test_load_modes_by_position_and_replace(spark):
    loc = spark.conf.get("spark.checkpoint.dir") + "/load_modes_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS loadtest LOCATION '{loc}'")
    tables.create_table(spark, "loadtest.dim", "k int, name string")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    tables.insert_by_position(first, "loadtest.dim")
    tables.insert_by_position(first, "loadtest.dim")
    assert spark.table("loadtest.dim").count() == 4
    tables.insert_by_position(spark.createDataFrame([(3, "c")], "x int, y string"), "loadtest.dim", overwrite=True)
    assert [tuple(r) for r in spark.table("loadtest.dim").collect()] == [(3, "c")]
    tables.replace_table_as(spark.createDataFrame([(9,)], "z int"), "loadtest.other", loc + "/other")
    tables.replace_table_as(spark.createDataFrame([(7,), (8,)], "z int"), "loadtest.other", loc + "/other")
    assert sorted(r.z for r in spark.table("loadtest.other").collect()) == [7, 8]

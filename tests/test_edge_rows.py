"""Rows written by hand for cases that the sample tables hold seldom or never."""

import datetime as dt
import os

from starloom.operators import graph
from starloom.plans import bikes, music, weblog
from starloom.streaming import ingest

DAY = dt.date(2026, 3, 1)


def day_file(folder, day, lines):
    path = folder / "log_data" / "2026" / "03" / f"{day}-events.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))
    return path


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    written = []
    cut = graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: written.append(1) or cut(df))
    order = [k * 389 % 1000 for k in range(1000)]
    edges = spark.createDataFrame(list(zip(order[:-1], order[1:], strict=True)), "src long, dst long")
    got = graph.connected_components(spark.range(1001), edges).collect()
    assert {r.component for r in got if r.id < 1000} == {0} and len(got) == 1001
    assert len(written) < 30


def test_old_files_are_ingested(spark, tmp_path):
    def read():
        query = ingest.event_file_stream(spark, str(tmp_path / "in")).writeStream.format("parquet").trigger(availableNow=True)
        query.option("checkpointLocation", str(tmp_path / "state")).start(str(tmp_path / "out")).awaitTermination()
        return sorted(r.ts for r in spark.read.parquet(str(tmp_path / "out")).collect())

    day_file(tmp_path / "in", DAY, ['{"ts": 1}'])
    assert read() == [1]
    late = day_file(tmp_path / "in", DAY + dt.timedelta(days=1), ['{"ts": 2}'])
    os.utime(late, (late.stat().st_mtime - 10 * 86400,) * 2)
    assert read() == [1, 2]


def test_log_line_with_a_control_character_is_valid(spark):
    line = '10.0.0.1 - me [01/Mar/2026:10:00:00 +0000] "GET /a\u0001b HTTP/1.0" 200 12'
    rows = weblog.parse_access_log(spark.createDataFrame([(line,), ("no\u0001log",), (line.replace("\u0001", ""),)], "value string")).collect()
    assert [r.is_valid for r in rows] == [True, False, True]
    assert [r.endpoint for r in rows] == ["/a\u0001b", None, "/ab"]


def test_arrivals_count_on_the_day_the_trip_ends(spark):
    trips = spark.sql("SELECT 1 AS from_station_id, 2 AS to_station_id, timestamp'2026-03-01 23:50:00' AS start_time, timestamp'2026-03-02 00:10:00' AS end_time")
    got = {(r.station_id, r.day.day): (r.departures, r.arrivals, r.net_inflow) for r in bikes.station_daily_balance(trips).collect()}
    assert got == {(1, 1): (1, 0, -1), (2, 2): (0, 1, 1)}


def test_file_without_a_day_and_the_last_week(spark):
    day = 86_400_000
    events = spark.createDataFrame([("a", 0, "odd.json"), ("a", 7 * day, "1970-01-09-events.json"), ("b", 0, "odd.json")], "userId string, ts long, file_name string")
    assert {r.file_name: (r.rows, r.late_rows, r.max_days_late) for r in music.late_event_report(events).collect()} == {
        "odd.json": (2, 0, 0),
        "1970-01-09-events.json": (1, 1, 1),
    }
    assert [(r.active_users, r.retained_users, r.retention) for r in music.weekly_retention(events).orderBy("week").collect()] == [(2, 1, 0.5), (1, 0, None)]

"""Loads that must not move or keep more than they need."""

import datetime as dt
import gzip
import json

from pyspark.sql import functions as F
from starloom.plans import music
from starloom.sources import read_json_tree, read_text_spread, write_many_folders
from starloom.streaming import ingest


def test_lines_of_one_compressed_file_are_spread_without_sorting(spark, tmp_path):
    lines = ["b", "", "a", "b"] * 50
    (tmp_path / "log.gz").write_bytes(gzip.compress("".join(f"{x}\n" for x in lines).encode()))
    spread = read_text_spread(spark, str(tmp_path / "log.gz"), 4)
    assert spread.rdd.getNumPartitions() == 4 and sorted(r.value for r in spread.collect()) == sorted(lines)
    assert "RoundRobin" not in spread._jdf.queryExecution().executedPlan().toString()


def test_many_small_folders_are_dealt_out_and_read_back(spark, tmp_path):
    values = ["", None, "a/b", "é=1", "50%", "x y", "[^]", "AR0"]  # made up to need escaping
    rows = spark.range(400).select("id", (F.col("id") % 7).alias("year"), F.get(F.array(*map(F.lit, values)), (F.col("id") % 8).cast("int")).alias("artist"))
    write_many_folders(rows, str(tmp_path / "many"), ["year", "artist"])
    write_many_folders(rows.where("id >= 40"), str(tmp_path / "many"), ["year", "artist"])  # replaces all of the first
    rows.where("id >= 40").write.partitionBy("year", "artist").parquet(str(tmp_path / "plain"))
    many, plain = [spark.read.parquet(str(tmp_path / name)) for name in ("many", "plain")]
    assert many.schema == plain.schema
    assert sorted(map(str, many.collect())) == sorted(map(str, plain.collect()))
    folders = lambda name: {str(f.parent.relative_to(tmp_path / name)) for f in (tmp_path / name).rglob("part-*.parquet")}
    assert folders("many") == folders("plain")
    writers = {f.name for f in (tmp_path / "many").rglob("part-*.parquet")}
    assert len(writers) > 1  # few bytes, yet several tasks


SONGS = [("S1", 1, "A1", None, None, "", "Kel", "Mir", 2.5, 1990)]


def _play(session, item):
    return {"sessionId": session, "itemInSession": item, "ts": 1541000000000 + item, "page": "NextSong", "userId": "7", "song": "Mir", "artist": "Kel", "length": 2.5}


def test_second_load_looks_up_no_song_for_known_plays(spark, tmp_path, monkeypatch):
    looked_up, match = [], music.songplays_first_match

    def counted(events, *rest):
        looked_up.append(events.count())
        return match(events, *rest)

    monkeypatch.setattr(music, "songplays_first_match", counted)
    events = spark.createDataFrame([_play(1, k) for k in range(5)], music.EVENT_SCHEMA)
    paths = music.keyed_load(spark, events, spark.createDataFrame(SONGS, music.SONG_SCHEMA), str(tmp_path / "load"))
    assert looked_up == [5, 0]
    assert sorted((r.item_in_session, r.song_id) for r in spark.read.parquet(paths["songplays"]).collect()) == [(k, "S1") for k in range(5)]


def test_stored_plays_are_left_out_before_songs_are_looked_up(spark, tmp_path, monkeypatch):
    compared, check = [], ingest.not_stored

    def seen(session, rows, *rest):
        fresh, days = check(session, rows, *rest)
        compared.append(("song_id" in rows.columns, fresh.count()))
        return fresh, days

    monkeypatch.setattr(ingest, "not_stored", seen)
    folder = tmp_path / "in/log_data/2018/10"
    folder.mkdir(parents=True)
    for day, items in ((30, range(3)), (31, range(4))):  # the second file brings three plays again
        (folder / f"2018-10-{day}-events.json").write_text("".join(json.dumps(_play(1, k)) + "\n" for k in items))
        catalog = spark.createDataFrame(SONGS, music.SONG_SCHEMA)
        fact = ingest.ingest_play_fact(spark, str(tmp_path / "in"), catalog, str(tmp_path / "fact"), str(tmp_path / "checkpoint"))
    assert compared == [(False, 3), (False, 1)]
    assert sorted((r.item_in_session, r.song_id) for r in fact.collect()) == [(k, "S1") for k in range(4)]


def test_small_json_files_are_fetched_whole(spark, tmp_path):
    # Lines made up for the test, some of them broken on purpose.
    texts = {"a/1.json": '{"k": "x", "n": 1}', "a/b/2.json": '{"k": "y", "n": "no"}\r\n\n[{"k": "z"}, {"n": 2}]\n[]\nno json', "a/3.txt": '{"k": "w"}', "4.json": ""}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, newline="")
    got = read_json_tree(spark, str(tmp_path), "k string, n long")
    assert "FileScan binaryFile" in got._jdf.queryExecution().executedPlan().toString()
    rows = sorted((r.source_path.rsplit("/", 1)[1], str(r.k), r.n or 0) for r in got.collect())
    assert rows == [("1.json", "x", 1), ("2.json", "None", 0), ("2.json", "None", 2), ("2.json", "y", 0), ("2.json", "z", 0)]

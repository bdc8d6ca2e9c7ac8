"""Incremental ingest: each file once, copies under new names add nothing, restarts resume."""

import json
import os

from starloom.streaming import ingest


def _write(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")


def _play(session, item, ts, song="Song A"):
    # Made-up play events for the test.
    return {"sessionId": session, "itemInSession": item, "ts": ts, "page": "NextSong", "userId": "7",
            "level": "free", "song": song, "artist": "Band", "length": 200.5}


def test_file_stream_ingest_is_exactly_once(spark):
    base = spark.conf.get("spark.checkpoint.dir").replace("file:", "") + "/stream_test"
    src = base + "/incoming/log_data/2026/01"
    catalog = spark.createDataFrame(
        [("S2", "Song A", "Band", 200.5, "A1"), ("S1", "Song A", "Band", 200.5, "A2")],
        "song_id string, title string, artist_name string, duration double, artist_id string",
    )
    day = 1767225600000  # 2026-01-01T00:00:00Z
    _write(src, "2026-01-01-events.json", [_play(1, 0, day + 1000), _play(1, 1, day + 2000), {"sessionId": 1, "itemInSession": 2, "ts": day + 3000, "page": "Home", "userId": "7"}])
    _write(src, "2026-01-02-events.json", [_play(2, 0, day + 86_400_000 + 5)])
    fact, ckpt = base + "/fact", base + "/ckpt"
    first = ingest.ingest_play_fact(spark, base + "/incoming", catalog, fact, ckpt, files_per_trigger=1)
    assert first.count() == 3
    assert {r.song_id for r in first.collect()} == {"S1"}
    # The first file delivered again under another name, plus a late play in a later file.
    _write(src, "2026-01-03-events.json", [_play(1, 0, day + 1000), _play(1, 1, day + 2000), _play(3, 0, day + 500, song="Unknown")])
    second = ingest.ingest_play_fact(spark, base + "/incoming", catalog, fact, ckpt, files_per_trigger=1)
    rows = second.collect()
    assert len(rows) == 4 and len({(r.session_id, r.item_in_session) for r in rows}) == 4
    late = [r for r in rows if r.session_id == 3][0]
    assert late.song_id is None and str(late.event_day) == "2026-01-01"
    again = ingest.ingest_play_fact(spark, base + "/incoming", catalog, fact, ckpt, files_per_trigger=1)
    assert again.count() == 4

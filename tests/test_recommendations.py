import random

import numpy as np
from pyspark.sql import functions as F

from starloom.plans import recommendations
from starloom.session import new_work_dir

SCHEMA = "userId string, song string, artist string, sessionId long, itemInSession long, page string"


def test_taste_beats_the_most_played_songs(spark):
    rng = random.Random(1)
    data = []
    for user in range(60):  # listeners made up for the test: each likes one of four groups of songs, and everybody two hits
        liked = [f"{user % 4}-{k}" for k in range(25)]
        for k, song in enumerate([*rng.sample(liked, 14), "hit 1", "hit 2", *([] if user % 2 else ["hit 3"])]):
            data.append((f"u{user}", song, "x", user, k, "NextSong"))
    events = spark.createDataFrame([*data, *data[:50], ("", "guest", "x", 99, 1, "NextSong"), ("u1", None, "x", 99, 2, "NextSong")], SCHEMA)
    out = new_work_dir(spark, "recommendations_test")
    got = recommendations.recommend_songs(events, out).collect()
    rates = {r.taste_weight: r.hit_rate for r in spark.read.parquet(f"{out}/hit_rates").collect()}
    assert max(rates.values()) > 1.5 * rates[0.0]
    played = {(user, song) for user, song, *_ in data}
    assert len(got) == 600 and not {(r.user_id, r.song) for r in got} & played
    mine = sum(r.song.startswith(f"{int(r.user_id[1:]) % 4}-") for r in got)
    assert mine > 0.6 * len(got)  # one in four by chance


def test_every_listener_gets_what_is_left(spark):
    data = [("a", "1", "x", 1, 1, "NextSong"), ("a", "2", "x", 1, 2, "NextSong"), ("b", "2", "x", 2, 1, "NextSong"), ("c", "3", "y", 3, 1, "NextSong"), ("c", "3", "y", 3, 2, "Home")]
    events = spark.createDataFrame(data, SCHEMA)
    got = recommendations.recommend_songs(events, new_work_dir(spark, "few"))
    assert {(r.user_id, r.song) for r in got.collect()} == {("a", "3"), ("b", "1"), ("b", "3"), ("c", "1"), ("c", "2")}
    assert recommendations.recommend_songs(events.limit(0), new_work_dir(spark, "none")).count() == 0


def test_ranks_and_scores(spark, sf_dir):
    got = recommendations.song_recommendations_query(spark, sf_dir)
    assert dict(got.dtypes) == {"user_id": "string", "rank": "int", "song": "string", "artist": "string", "score": "double"}
    rows = got.orderBy("user_id", "rank").collect()
    for a, b in zip(rows, rows[1:], strict=False):
        assert (b.rank == a.rank + 1 and b.score <= a.score) if a.user_id == b.user_id else (a.rank == 10 and b.rank == 1)
    assert got.groupBy("user_id").agg(F.collect_list("song").alias("songs")).select("songs").distinct().count() > 5


def test_search_stops_early_and_finds_the_best(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "SONGS_PER_BLOCK", 300)
    monkeypatch.setattr(recommendations, "_SONGS_AT_ONCE", 50)
    rng = np.random.default_rng(3)
    mine = np.append(rng.normal(size=(70, 4)), np.ones((70, 1)), axis=1).astype(np.float32)
    theirs = (rng.normal(size=(2000, 5)) * rng.pareto(1.5, (2000, 1))).astype(np.float32)
    known = {(user, int(item)) for user in range(70) for item in [*np.argsort(-(theirs @ mine[user]))[:5], user]}
    vectors = [spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "id int, features array<float>") for x in (mine, theirs)]
    rounds = []
    monkeypatch.setattr(recommendations, "cut_lineage", lambda df: rounds.append(df.columns) or df.localCheckpoint())
    got = recommendations.best_unplayed(spark.createDataFrame(sorted(known), "user int, item int"), *vectors, 10).collect()
    score = mine @ theirs.T
    score[tuple(np.array(sorted(known)).T)] = -np.inf
    assert {(r.user, r["rank"]): r.item for r in got} == {(u, k + 1): int(i) for u in range(70) for k, i in enumerate(np.argsort(-score[u])[:10])}
    assert sum("more" in columns for columns in rounds) < 5  # of seven blocks

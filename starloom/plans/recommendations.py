"""Songs for each listener, learned from what all listeners play.

Matrix factorisation gives every listener and every song a short vector; the
songs whose vectors point the listener's way are recommended unless already
played. How well known a song is enters as one more number, and held-out plays
decide how much the listener's taste weighs beside it. The same search with that
number alone yields each listener's most popular unplayed songs, for comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import dense_keys
from starloom.plans.music import plays
from starloom.session import cut_lineage, new_work_dir, use_utc
from starloom.sources import read_table

SONGS_PER_BLOCK = 100_000
TASTE_WEIGHTS = (0.1, 0.3, 1.0)
_USERS_AT_ONCE = 64
_SONGS_AT_ONCE = 2048


def play_counts(events: DataFrame) -> DataFrame:
    """How often each known user played each (song, artist) text, with integer ids for both."""
    known = plays(events).where("userId <> '' AND song IS NOT NULL AND artist IS NOT NULL")
    counts = cut_lineage(known.groupBy(F.col("userId").alias("user_id"), "song", "artist").agg(F.count("*").alias("plays")))
    users = dense_keys(counts.select("user_id").distinct(), ["user_id"], "user", 0, rows_unique=True)
    songs = dense_keys(counts.select("song", "artist").distinct(), ["song", "artist"], "item", 0, rows_unique=True)
    numbered = counts.join(users, "user_id").join(songs, ["song", "artist"])
    return cut_lineage(numbered.withColumns({"user": F.col("user").cast("int"), "item": F.col("item").cast("int")}))


def taste_vectors(counts: DataFrame, rank: int = 24, weight: float = 10.0, smoothing: float = 0.1, rounds: int = 10) -> tuple[DataFrame, DataFrame]:
    """Vectors of users and of songs, each as (id, features), from implicit play counts."""
    als = ALS(rank=rank, alpha=weight, regParam=smoothing, maxIter=rounds, implicitPrefs=True, userCol="user", itemCol="item", ratingCol="plays", seed=7)
    model = als.fit(counts.select("user", "item", F.col("plays").cast("float").alias("plays")))
    return model.userFactors, model.itemFactors


def popularity_vectors(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same for every user, and the share of users who played it for every song."""
    users = counts.select(F.col("user").alias("id")).distinct().withColumn("features", F.array(F.lit(1.0).cast("float")))
    songs = counts.groupBy(F.col("item").alias("id")).agg(F.array((F.count("*") / users.count()).cast("float")).alias("features"))
    return users, songs


def blended(taste: tuple[DataFrame, DataFrame], popularity: tuple[DataFrame, DataFrame], weight: float) -> tuple[DataFrame, DataFrame]:
    """Vectors whose product is ``weight`` times that of the first pair plus that of the second."""
    weighed = F.transform("features", lambda x: (x * F.lit(weight)).cast("float"))
    users, songs = [b.withColumnRenamed("features", "_more") for b in popularity]
    both = F.concat("features", "_more").alias("features")
    return taste[0].join(users, "id").select("id", both), taste[1].withColumn("features", weighed).join(songs, "id").select("id", both)


def _strength(typical: float = 0.0) -> tuple[F.Column, F.Column]:
    """Length of a vector without its last number, and the most it can yield with a vector of length ``typical``."""
    rest = F.slice("features", F.lit(1), F.size("features") - 1)
    length = F.sqrt(F.aggregate(rest, F.lit(0.0), lambda total, x: total + x * x.cast("double")))
    return length, length * F.lit(typical) + F.abs(F.element_at("features", -1))


def _most(vectors: np.ndarray) -> np.ndarray:
    """For each vector its length without the last number, and that number's size: two factors of a bound on any product."""
    return np.stack([np.linalg.norm(vectors[:, :-1], axis=1), np.abs(vectors[:, -1])], axis=1)


def best_unplayed(counts: DataFrame, users: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """For each user the ``k`` songs with the largest product of vectors among those not in ``counts``.

    Songs are compared in blocks of bounded size, those with the longest vectors
    first. No product exceeds that of the lengths, so a user is done as soon as
    no song that is left can beat the ``k`` found; most never meet the many
    little known songs. Columns: ``user``, ``item``, ``rank``, ``score``.
    """
    played = counts.groupBy(F.col("user").alias("id")).agg(F.collect_set("item").alias("played"))
    none = [F.array_repeat(F.lit(-1), k).alias("items"), F.array_repeat(F.lit(float("-inf")).cast("float"), k).alias("scores")]
    waiting = cut_lineage(users.join(played, "id").select("id", "features", "played", *none))
    typical = waiting.agg(F.avg(_strength()[0])).first()[0] or 0.0
    blocks = songs.count() // SONGS_PER_BLOCK + 1
    ranged = songs.select("id", "features").repartitionByRange(blocks, _strength(typical)[1].desc(), "id")
    songs = cut_lineage(ranged.withColumn("block", F.spark_partition_id()))
    length, last = _strength()
    tops = songs.groupBy("block").agg(F.max(length).alias("length"), F.max(last).alias("last")).orderBy("block").collect()
    layout, found = "id int, features array<float>, played array<int>, items array<int>, scores array<float>, more boolean", []
    for at, top in enumerate(tops):
        block = songs.where(F.col("block") == top.block).toArrow()
        vectors = np.stack(block["features"].to_numpy())
        order = np.argsort(-(_most(vectors) @ [typical, 1.0]), kind="stable")
        ids, vectors = block["id"].to_numpy()[order], vectors[order]
        later = np.array([[t.length, t.last] for t in tops[at + 1 :]] or [[0.0, 0.0]]).max(axis=0)
        slices = np.maximum.reduceat(_most(vectors), np.arange(0, len(ids), _SONGS_AT_ONCE))
        slices = np.maximum.accumulate(slices[::-1])[::-1]  # what this slice and those behind it can reach
        shared = songs.sparkSession.sparkContext.broadcast((ids, np.argsort(ids), vectors, slices, later, at + 1 < len(tops)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, by_id, vectors, slices, later, more = shared.value
            for batch in batches:
                for first in range(0, len(batch), _USERS_AT_ONCE):
                    part = batch.slice(first, _USERS_AT_ONCE)
                    mine, items, scores = (np.stack(part[c].to_numpy(zero_copy_only=False)) for c in ("features", "items", "scores"))
                    reach = _most(mine) * 1.0001  # products are rounded
                    known = part["played"].flatten().to_numpy()
                    row = np.repeat(np.arange(len(part)), part["played"].value_lengths().to_numpy())
                    place = by_id[np.minimum(np.searchsorted(ids, known, sorter=by_id), len(ids) - 1)]
                    row, place = row[ids[place] == known], place[ids[place] == known]
                    row, place = row[np.argsort(place)], np.sort(place)
                    for number, low in enumerate(range(0, len(ids), _SONGS_AT_ONCE)):
                        if not (reach @ slices[number] >= scores.min(axis=1)).any():
                            break
                        score = mine @ vectors[low : low + _SONGS_AT_ONCE].T
                        a, b = np.searchsorted(place, (low, low + _SONGS_AT_ONCE))
                        score[row[a:b], place[a:b] - low] = -np.inf
                        for user in np.flatnonzero(score.max(axis=1) >= scores.min(axis=1)):
                            all_scores = np.append(scores[user], score[user])
                            all_items = np.append(items[user], ids[low : low + _SONGS_AT_ONCE])
                            few = np.flatnonzero(all_scores >= np.partition(all_scores, -k)[-k])
                            few = few[np.lexsort((all_items[few], -all_scores[few]))[:k]]
                            items[user], scores[user] = all_items[few], all_scores[few]
                    ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * k)
                    lists = [pa.ListArray.from_arrays(ends, pa.array(x.ravel())) for x in (items, scores)]
                    unsettled = pa.array((reach @ later >= scores.min(axis=1)) & more)
                    yield pa.RecordBatch.from_arrays([part["id"], part["features"], part["played"], *lists, unsettled], names=["id", "features", "played", "items", "scores", "more"])

        seen = cut_lineage(waiting.mapInArrow(search, layout))
        found.append(seen.where("NOT more").select("id", "items", "scores"))
        waiting = seen.where("more").drop("more")
        if waiting.isEmpty():
            break
    if not found:
        return counts.select("user", "item", F.lit(0).alias("rank"), F.lit(0.0).alias("score")).limit(0)
    best = reduce(DataFrame.unionByName, found).select(F.col("id").alias("user"), F.posexplode(F.arrays_zip("items", "scores")).alias("place", "song"))
    return best.where("song.items >= 0").select("user", F.col("song.items").alias("item"), (F.col("place") + 1).alias("rank"), F.col("song.scores").cast("double").alias("score"))


def hit_rates(counts: DataFrame, k: int = 10, one_in: int = 5) -> DataFrame:
    """How many of ``k`` recommended songs are plays that were held out, for each weight of taste and for the most played songs.

    One in ``one_in`` (user, song) pairs is held out. Columns: ``taste_weight``
    (0 for the most played songs), ``recommended``, ``hits``, ``hit_rate``.
    """
    held_out = F.pmod(F.xxhash64("user_id", "song", "artist"), F.lit(one_in)) == 0
    seen, hidden = counts.where(~held_out), counts.where(held_out).select("user", "item", F.lit(1).alias("hit"))
    popularity, rates = popularity_vectors(seen), []
    taste = None if seen.isEmpty() else taste_vectors(seen)
    for weight in (0.0, *(TASTE_WEIGHTS if taste else ())):
        vectors = blended(taste, popularity, weight) if weight else popularity
        offered = best_unplayed(seen, *vectors, k).join(hidden, ["user", "item"], "left")
        rates.append(offered.agg(F.lit(weight).alias("taste_weight"), F.count("*").alias("recommended"), F.count("hit").alias("hits")))
    return reduce(DataFrame.unionByName, rates).withColumn("hit_rate", F.try_divide("hits", "recommended"))


def recommend_songs(events: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """``k`` songs per user that others played and the user did not, best first; fewer if there are no more.

    The recommendations always follow the user's own plays too, with the weight
    that found most held-out ones. Writes the hit rates on held-out plays to ``out_dir``/hit_rates and the
    recommendations to ``out_dir``/songs, and returns the latter."""
    counts = play_counts(events)
    hit_rates(counts, k).write.mode("overwrite").parquet(f"{out_dir}/hit_rates")
    tried = events.sparkSession.read.parquet(f"{out_dir}/hit_rates").where("taste_weight > 0").orderBy(F.desc("hits"), "taste_weight").first()
    vectors = popularity_vectors(counts)
    if not counts.isEmpty():
        vectors = blended(taste_vectors(counts), vectors, tried.taste_weight if tried else TASTE_WEIGHTS[0])
    best = best_unplayed(counts, *vectors, k)
    users, songs = counts.select("user", "user_id").distinct(), counts.select("item", "song", "artist").distinct()
    best.join(users, "user").join(songs, "item").select("user_id", F.col("rank").cast("int"), "song", "artist", "score").write.mode("overwrite").parquet(f"{out_dir}/songs")
    return events.sparkSession.read.parquet(f"{out_dir}/songs")


def song_recommendations_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return recommend_songs(read_table(spark, sf_dir, "listen_events"), new_work_dir(spark, "recommendations"))

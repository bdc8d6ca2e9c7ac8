"""Document quality from text evidence and from what else its site holds.

A small logistic model turns the style and the telling words of a text into log
odds. Sites, and sections within sites, then get an expected share of good
documents by empirical Bayes: their own mean, drawn towards the level above the
more, the fewer documents they have and the less sites differ from each other.
A document's quality combines its own odds with those of its section.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starloom.llm import unused_names
from starloom.llm.license_scan import WORD_BYTES
from starloom.llm.text_arrays import LOWER, NOT_SPACE, byte_set, hash_spans, split_words, text_chunks
from starloom.operators.joins import broadcast_if_bounded
from starloom.session import cut_lineage

MAX_LABELLED = 20_000
MAX_TELLING_WORDS = 2_000
LEAST_SURPRISE = 14.0
MAX_BROADCAST_SECTIONS = 500_000

_UPPER = byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = byte_set(b"0123456789")
_SIGNS = byte_set(b"!#$%&*+/<=>?@[\\]^_`{|}~")


@dataclass(frozen=True)
class Model:
    """Telling words, by hash, with their log odds for bad texts, and the weights of the features."""

    words: np.ndarray
    odds: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_odds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log odds of each text of a chunk to be good."""
        x = (features(data, offsets, self.words, self.odds) - self.centre) / self.scale
        return x @ self.weights[1:] + self.weights[0]


def features(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Style and telling words of each text of a chunk."""
    size = np.maximum(np.diff(offsets), 1)
    per_text = lambda flags, bounds: np.diff(np.append(0, np.cumsum(flags))[bounds])
    share = lambda members: per_text(members[data], offsets) / size
    starts, ends, bounds = split_words(data, offsets, NOT_SPACE)
    tokens, count = hash_spans(data, starts, ends), np.maximum(np.diff(bounds), 1)
    again = np.append(False, tokens[1:] == tokens[:-1])[: len(tokens)]
    lower = LOWER[data]
    starts, ends, found = split_words(lower, offsets, WORD_BYTES)
    at = hash_spans(lower, starts, ends)
    value = np.zeros(len(at))
    if len(words):
        place = np.minimum(np.searchsorted(words, at), len(words) - 1)
        value = np.where(words[place] == at, odds[place], 0.0)
    bad = per_text(np.maximum(value, 0), found)
    good = per_text(np.maximum(-value, 0), found) / np.maximum(np.diff(found), 1)
    signs = share(_SIGNS)
    return np.column_stack(
        [share(_UPPER), np.sqrt(signs), share(_DIGITS), per_text(again, bounds) / count, np.log(count), size / count, np.minimum(bad, 20), np.sqrt(np.maximum(bad, 0)), good]
    )


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, the first for the constant."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([1e-3, *[penalty] * (x.shape[1] - 1)])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", max_labelled: int = MAX_LABELLED, max_words: int = MAX_TELLING_WORDS
) -> Model | None:
    """Fit on up to ``max_labelled`` labelled documents; None if they are all good or all bad.

    A document is good if its ``quality`` is 1 and its ``toxic`` is not, in all of its labels. One half
    of the sample finds the telling words, the ``max_words`` surest ones, and the other half weighs the features.
    """
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    known = labels.where("quality IS NOT NULL").select(F.col(key).alias("_id"), good.alias("good"))
    # A bounded sample, drawn by a hash of the id.
    sample = known.groupBy("_id").agg(F.min("good").alias("good")).orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)
    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("text"))
    held = texts.join(F.broadcast(sample), "_id").select("text", "good", (F.xxhash64("_id", F.lit(1)) % 2 == 0).alias("weigh"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = batch.column("good").to_numpy()
            for first, _, data, offsets in text_chunks(batch.column("text")):
                data = LOWER[data]
                starts, ends, bounds = split_words(data, offsets, WORD_BYTES)
                at, owner = hash_spans(data, starts, ends), np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
                order = np.lexsort((at, owner))
                at, owner = at[order], owner[order]
                once = np.append(True, (np.diff(owner) != 0) | (at[1:] != at[:-1]))[: len(at)]
                yield pa.RecordBatch.from_arrays([pa.array(at[once].view(np.int64)), pa.array(good[first + owner[once]])], names=["word", "good"])

    totals = {r["good"]: r["count"] for r in held.where("not weigh").groupBy("good").count().collect()}
    if len(totals) < 2:
        return None
    counts = held.where("not weigh").select("text", "good").mapInArrow(words, "word long, good int").groupBy("word").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    odds = F.log((F.col("bad") + 0.5) / (totals[0] + 1)) - F.log((F.col("good") + 0.5) / (totals[1] + 1))
    n, share = F.col("bad") + F.col("good"), totals[0] / (totals[0] + totals[1])
    surprise = lambda seen, expected: F.when(seen > 0, 2 * seen * F.log(seen / (n * expected))).otherwise(0.0)
    sure = surprise(F.col("bad"), share) + surprise(F.col("good"), 1 - share)  # likelihood ratio against no difference
    top = counts.select("word", odds.alias("odds"), sure.alias("sure")).where(F.col("sure") >= LEAST_SURPRISE).orderBy(F.desc("sure"), "word").limit(max_words).collect()
    telling = np.array([r.word for r in top], np.int64).view(np.uint64)
    order = np.argsort(telling)
    telling, value = telling[order], np.array([r.odds for r in top])[order]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                x = features(data, offsets, telling, value)
                flat = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([flat, batch.column("good")[first:end]], names=["x", "good"])

    rows = held.where("weigh").select("text", "good").mapInArrow(describe, "x array<double>, good int").collect()
    y = np.array([r.good for r in rows], float)
    if len(set(y.tolist())) < 2:
        return None
    x = np.array([r.x for r in rows])
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    return Model(telling, value, centre, scale, _logistic((x - centre) / scale, y))


def _strength(groups: DataFrame, above: Column, total: str, count: str) -> float:
    """How many documents the share ``above`` a group weighs beside its own, by how much groups really differ."""
    mean = F.col(total) / F.col(count)
    spread = groups.agg(
        (F.sum(F.col(count) * above * (1 - above)) / F.sum(count)).alias("inside"),
        (F.sum(F.col(count) * (mean - above) ** 2) / F.sum(count)).alias("between"),
        (F.count("*") / F.sum(count)).alias("noise"),
    ).first()
    inside = spread["inside"] or 0.0
    between = max((spread["between"] or 0.0) - inside * (spread["noise"] or 0.0), 1e-9)
    return min(max(inside / between - 1, 1.0), 1e6)


def _odds(share: Column) -> Column:
    bounded = F.least(F.greatest(share, F.lit(0.001)), F.lit(0.999))
    return F.log(bounded / (1 - bounded))


def rate_quality(docs: DataFrame, labels: DataFrame, site: str, section: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``quality``, the probability that a document is good, ``evidence`` and ``section_share``.

    ``evidence`` are the log odds from the text alone and ``section_share`` is
    the expected share of good documents in the section, judged by its other
    documents, its site and the whole table. NULL texts count as
    empty, NULL sites and sections are groups of their own, and repeated rows
    each count. When the labels do not tell good from bad, every document has
    quality 1. Columns named like the added ones are replaced.
    """
    added = ["evidence", "section_share", "quality"]
    docs = docs.drop(*[c for c in added if c in docs.columns])
    model = fit(docs, labels, key, text)
    if model is None:
        return docs.withColumns({"evidence": F.lit(0.0), "section_share": F.lit(1.0), "quality": F.lit(1.0)})
    held = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [held.value.log_odds(data, offsets) for _, _, data, offsets in text_chunks(batch.column(text))]
            if odds:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(odds))], names=[*batch.schema.names, "evidence"])

    names = unused_names([*docs.columns, *added], "_site", "_section", "_good", "_n", "_above")
    site_name, section_name, good, n, above = names
    groups = {site_name: F.coalesce(F.col(site).cast("string"), F.lit("\0")), section_name: F.coalesce(F.col(section).cast("string"), F.lit("\0"))}
    weighed = lambda rows: rows.mapInArrow(weigh, StructType([*rows.schema, StructField("evidence", DoubleType())]))
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    parts = weighed(docs.select(text, *[c.alias(n) for n, c in groups.items()])).groupBy(*groups).agg(F.sum(chance).alias(good), F.count("*").alias(n))
    parts = cut_lineage(parts)
    whole = parts.agg((F.sum(good) / F.sum(n)).alias("share")).first()["share"] or 0.5
    sites = parts.groupBy(site_name).agg(F.sum(good).alias(good), F.sum(n).alias(n))
    pull = _strength(sites, F.lit(whole), good, n)
    parts = parts.join(sites.select(site_name, ((F.col(good) + pull * whole) / (F.col(n) + pull)).alias(above)), site_name)
    pull = _strength(parts, F.col(above), good, n)
    rated = weighed(docs.withColumns(groups)).join(broadcast_if_bounded(parts, MAX_BROADCAST_SECTIONS), list(groups))
    # A document's own evidence counts once, so it is taken out of its section.
    rated = rated.withColumn("section_share", (F.col(good) - chance + pull * F.col(above)) / (F.col(n) - 1 + pull))
    odds = F.col("evidence") + _odds(F.col("section_share")) - _odds(F.lit(whole))
    return rated.select(*docs.columns, "evidence", "section_share", (1 / (1 + F.exp(-odds))).alias("quality"))


def site_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with languages as the sections of each source."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    rated = rate_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), "source", "lang")
    return rated.drop("text").withColumn("kept", F.col("quality") >= 0.5)

"""Log probabilities of texts from prediction by partial matching and word counts.

The byte model is a trie of contexts of up to four bytes with the counts of
the bytes that followed them. A byte that never followed the longest known
context costs an escape to the next shorter one, where the bytes already ruled
out no longer take part. Each first sight of a byte gives half a count to the
escape. With a fixed trie, the chance of a byte depends only on itself and the
four bytes before it, so it is worked out once for each such sequence.

Word and sequence counts grow with the corpus and are never sent whole to
anyone: each block of documents asks about its own words and sequences, and the
parts of the vocabulary and of the trie answer. A part of the trie holds all
sequences whose contexts end in the same two bytes, so every context of two
bytes or more is whole in one part. Shorter contexts have at most 65,536 counts,
which every part gets. Two bytes that are so common that they would fill a part
alone are split by the byte before them. No more such pairs than parts can
exist, so what follows them, 256 counts a pair at most, goes to every part too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.buckets import bucket_count, gather, scatter
from starloom.llm.text_arrays import LOWER, NOT_SPACE, KeyTable, hash_spans, mix, split_words, text_chunks
from starloom.session import cut_lineage

ORDER = 4
END = np.uint64(0xE0D)  # stands for the end of a text among the word hashes
_END_BYTE = 0  # ends each text, and comes before its first byte
PAIR = np.uint64(0xFFFF)


def _sequences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte and the end of each text, the ``ORDER`` bytes before it and itself as one number."""
    size = np.diff(offsets)
    out = np.zeros(len(data) + len(size), np.uint64)
    at = np.arange(len(data)) + np.repeat(np.arange(len(size)), size)
    out[at] = data
    first = offsets[:-1] + np.arange(len(size))
    value, place = out.copy(), np.arange(len(out)) - np.repeat(first, size + 1)
    for back in range(1, min(ORDER, len(out) - 1) + 1):
        value[back:] |= (out[: len(out) - back] * (place[back:] >= back)) << np.uint64(8 * back)
    return value


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts


class ByteTrie:
    """Escape costs, exclusions and log probabilities of a fixed context trie.

    With ``pairs``, the counts of every two bytes in a row, ``sequences`` may be
    a part of all, as long as it is whole for each two bytes that end a context.
    For two bytes that begin some of ``triples``, the counts of three bytes in a
    row, it need only be whole for each three bytes that end a context.
    """

    def __init__(
        self,
        sequences: np.ndarray,
        counts: np.ndarray,
        pairs: tuple[np.ndarray, np.ndarray] | None = None,
        triples: tuple[np.ndarray, np.ndarray] | None = None,
    ):
        keys, values = [], []
        self.context_keys, self.stay, self.escape, self.parent_total, self.parent_escape = [], [], [], [], []
        seen = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # the contexts' bytes one order above, for exclusion
        for order in range(ORDER, -1, -1):
            if order == 2 and triples:
                own = ~np.isin(sequences >> np.uint64(8) & PAIR, triples[0] >> np.uint64(8))
                sequences = np.append(sequences[own] & np.uint64(0xFFFFFF), triples[0])
                counts = np.append(counts[own], triples[1])
            if order == 1 and pairs:
                sequences, counts = pairs
            tail, count = _sum_by_key(sequences & np.uint64((1 << 8 * (order + 1)) - 1), counts)
            context, number = np.unique(tail >> np.uint64(8), return_inverse=True)
            n, kinds = np.bincount(number, count, len(context)), np.bincount(number, minlength=len(context))
            # What the bytes of a context one byte longer take away from this one.
            longer, tails = seen
            at = np.searchsorted(tail, tails)
            holder, owner = np.unique(longer, return_inverse=True)
            lost, lost_kinds = np.bincount(owner, count[at], len(holder)), np.bincount(owner, minlength=len(holder))
            below = number[at[np.unique(longer, return_index=True)[1]]] if len(longer) else np.zeros(0, int)
            if order < ORDER:
                rest, rest_kinds = 2 * (n[below] - lost), kinds[below] - lost_kinds
                left = rest_kinds > 0
                self.parent_total.append(np.log10(np.where(left, rest, 1)))
                self.parent_escape.append(np.log10(np.where(left, rest_kinds, 1)) - self.parent_total[-1])
            self.context_keys.append(self._named(context, order))
            self.stay.append(np.log10(2 * n))
            self.escape.append(np.log10(kinds) - np.log10(2 * n))
            keys.append(self._named(tail, order) ^ np.uint64(1 << 63))
            values.append(np.log10(2 * count - 1))
            seen = tail >> np.uint64(8), tail & np.uint64((1 << 8 * order) - 1) if order else tail
        self.rest = np.log10(max(256 - len(tail), 1))  # bytes that the corpus never holds
        self.parent_total.append(np.zeros(1))
        self.parent_escape.append(np.zeros(1))
        self.tails, self.contexts = KeyTable(), KeyTable()
        self.tails.add(np.concatenate(keys))
        self.contexts.add(np.concatenate(self.context_keys))
        self.value = np.concatenate(values)
        self.stay, self.escape, self.parent_total, self.parent_escape = (
            np.concatenate(x) for x in (self.stay, self.escape, self.parent_total, self.parent_escape)
        )

    @staticmethod
    def _named(bytes_: np.ndarray, order: int) -> np.ndarray:
        """A key for a byte sequence that tells orders apart and spreads over a table."""
        return (((bytes_ << np.uint64(3)) | np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(1)) ^ (bytes_ >> np.uint64(11))

    def log10(self, sequences: np.ndarray) -> np.ndarray:
        """The log probability of the last byte of each sequence after the bytes before it."""
        out = np.zeros(len(sequences))
        left, from_above = np.arange(len(sequences)), np.full(len(sequences), -1)
        for order in range(ORDER, -1, -1):
            mine = sequences[left] & np.uint64((1 << 8 * (order + 1)) - 1)
            node = self.contexts.find(self._named(mine >> np.uint64(8), order))
            tail = self.tails.find(self._named(mine, order) ^ np.uint64(1 << 63))
            known, plain = node >= 0, from_above < 0
            found = known & (tail >= 0)
            out[left[found]] += self.value[tail[found]] - np.where(plain, self.stay[node], self.parent_total[from_above])[found]
            missed = known & ~found
            out[left[missed]] += np.where(plain, self.escape[node], self.parent_escape[from_above])[missed]
            left, from_above = left[~found], np.where(known, node, from_above)[~found]
        out[left] -= self.rest
        return out


def held_out(key: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept out of training, from its id alone."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds == fold


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and its end, and where each text's begin."""
    starts, ends, words = split_words(data, offsets, NOT_SPACE)
    return np.insert(hash_spans(data, starts, ends), words[1:], END), words + np.arange(len(words))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bytes follow each other in the texts of a task, ends included."""
    times = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch["text"]):
            bytes_ = np.insert(LOWER[data], offsets[1:], _END_BYTE).astype(np.int64)
            times += np.bincount(np.append(_END_BYTE, bytes_[:-1]) << 8 | bytes_, minlength=1 << 16)
    seen = np.flatnonzero(times)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(times[seen])], names=["pair", "times"])


def _common_contexts(pairs: np.ndarray, times: np.ndarray, parts: int) -> np.ndarray:
    """For every two bytes, whether what follows them is more than an even share of ``parts``."""
    before = np.bincount(np.where(pairs & 0xFF == _END_BYTE, 0, pairs), times, 1 << 16)  # all texts start after two ends
    return before * parts > times.sum()


def _spread(sequences: np.ndarray) -> np.ndarray:
    """Distinct keys for distinct sequences, spread over a table."""
    keys = sequences * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(32))


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under models of the texts not held out.

    Texts count with A-Z lower-cased. ``score`` is the byte model's, over the
    bytes of a text and its end. ``base_score`` is that of independent words
    with one added to each count, over the words and one end token. Also:
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and
    ``train_tokens``. NULL texts count as empty, NULL ids as training texts,
    and repeated rows each count. Without any training text, every byte is as
    likely as any other.
    """
    spark = docs.sparkSession
    buckets = bucket_count(spark, 1)  # every block may ask every bucket
    texts = docs.select(F.col(key).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), held_out(F.col(key)).alias("held_out"))
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("_id", "text"), F.lit(buckets)).cast("int"))

    followed = blocks.filter(~F.col("held_out")).select("text").mapInArrow(_count_pairs, "pair long, times long")
    followed = followed.groupBy("pair").agg(F.sum("times").alias("times")).toArrow()  # 65,536 rows at most
    pair_keys, pair_times = (followed[c].to_numpy() for c in ("pair", "times"))
    common = _common_contexts(pair_keys, pair_times, buckets)

    def ask(table: pa.Table) -> pa.Table:
        """The distinct words and byte sequences of a block, and how often they occur in its training texts."""
        training = table["held_out"].to_numpy() == 0
        found: tuple[list, list] = [], []
        for first, _, data, offsets in text_chunks(table["text"]):
            data, counts = LOWER[data], training[first : first + len(offsets) - 1]
            words, begins = _words(data, offsets)
            found[0].append(_sum_by_key(words, np.repeat(counts, np.diff(begins)).astype(np.int64)))
            marked = _sequences(data, offsets) << np.uint64(1) | np.repeat(counts, np.diff(offsets) + 1)
            marked, times = np.unique(marked, return_counts=True)
            found[1].append(_sum_by_key(marked >> np.uint64(1), times * (marked & np.uint64(1)).astype(np.int64)))
        parts = []
        for of_bytes, pieces in enumerate(found):
            keys, times = _sum_by_key(*(np.concatenate(x) for x in zip(*pieces, strict=True)))
            together = keys
            if of_bytes:
                context = keys >> np.uint64(8) & PAIR
                together = mix(np.where(common[context], keys >> np.uint64(8) & np.uint64(0xFFFFFF) | np.uint64(1 << 24), context))
            for part in scatter(together, buckets, ["keys", "times"], [keys, times]):
                same = {"block": pa.array([table["block"][0].as_py()] * len(part), pa.int32()), "of_bytes": [bool(of_bytes)] * len(part)}
                parts.append(pa.table({"bucket": part["bucket"], **same, "keys": part["keys"], "times": part["times"]}))
        return pa.concat_tables(parts)

    def total(table: pa.Table) -> pa.Table:
        """Counts of what follows common pairs of bytes, or with a NULL triple those of all words and of distinct ones."""
        keys, times = _sum_by_key(gather(table["keys"], np.uint64), gather(table["times"], np.int64))
        keys, times = keys[times > 0], times[times > 0]
        if not table["of_bytes"][0].as_py():
            return pa.table({"triple": pa.array([None], pa.int64()), "times": [int(times.sum())], "distinct": [len(keys)]})
        split = common[keys >> np.uint64(8) & PAIR]
        keys, times = _sum_by_key(keys[split] & np.uint64(0xFFFFFF), times[split])
        return pa.table({"triple": keys.astype(np.int64), "times": times, "distinct": np.zeros(len(keys), np.int64)})

    asked = cut_lineage(blocks.groupBy("block").applyInArrow(ask, "bucket int, block int, of_bytes boolean, keys binary, times binary"))
    asked_parts = asked.groupBy("bucket", "of_bytes")
    sums = asked_parts.applyInArrow(total, "triple long, times long, distinct long").groupBy("triple")
    sums = sums.agg(F.sum("times").alias("times"), F.sum("distinct").alias("distinct")).toArrow()  # 256 rows a bucket at most
    of_words = sums.filter(sums["triple"].is_null())
    train_tokens, distinct = (pc.sum(of_words[c]).as_py() or 0 for c in ("times", "distinct"))
    after = sums.filter(sums["triple"].is_valid())
    short = spark.sparkContext.broadcast(
        ((pair_keys.astype(np.uint64), pair_times), (after["triple"].to_numpy().astype(np.uint64), after["times"].to_numpy()))
    )

    def answer(table: pa.Table) -> pa.Table:
        """The training counts of the words asked for, or the log probabilities of the sequences."""
        keys = gather(table["keys"], np.uint64)
        known, values = _sum_by_key(keys, gather(table["times"], np.int64))
        if table["of_bytes"][0].as_py():
            seen, (pairs, triples) = values > 0, short.value
            values = ByteTrie(known[seen], values[seen], pairs, triples).log10(known) if len(pairs[0]) else np.full(len(known), -np.log10(256))
        values = values[np.searchsorted(known, keys)]
        end = np.cumsum([len(k) // 8 for k in table["keys"].to_pylist()])
        cut = [v.tobytes() for v in np.split(values, end[:-1])]
        return pa.table({"block": table["block"], "of_bytes": table["of_bytes"], "keys": table["keys"], "values": pa.array(cut, pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        of_words, of_bytes = answers.filter(pc.invert(answers["of_bytes"])), answers.filter(answers["of_bytes"])
        words, count = _sum_by_key(gather(of_words["keys"], np.uint64), gather(of_words["values"], np.int64))
        sequences, chance = KeyTable(), gather(of_bytes["values"], np.float64)
        sequences.add(_spread(gather(of_bytes["keys"], np.uint64)))
        parts = []
        for first, end, data, offsets in text_chunks(table["text"]):
            data = LOWER[data]
            tokens, begins = _words(data, offsets)
            times = count[np.searchsorted(words, tokens)]
            chances = chance[sequences.find(_spread(_sequences(data, offsets)))]
            heads = offsets[:-1] + np.arange(len(offsets) - 1)
            parts.append(
                pa.table(
                    {
                        "_id": table["_id"][first:end],
                        "held_out": table["held_out"][first:end],
                        "n_tokens": np.diff(begins),
                        "n_known": np.add.reduceat((times > 0).astype(np.int64), begins[:-1]),
                        "log_counts": np.add.reduceat(np.log10(times + 1.0), begins[:-1]),
                        "score": np.add.reduceat(chances, heads),
                    }
                )
            )
        return pa.concat_tables(parts)

    answers = asked_parts.applyInArrow(answer, "block int, of_bytes boolean, keys binary, values binary")
    kind = texts.schema["_id"].dataType.simpleString()
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"_id {kind}, held_out boolean, n_tokens long, n_known long, log_counts double, score double"
    )
    return scored.select(
        F.col("_id").alias(key),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(train_tokens + distinct + 1)))).alias("base_score"),
        "score",
    )


def text_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under models of the documents that are not held out."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))

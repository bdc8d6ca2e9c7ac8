"""Grouping spelling variants: words that are one letter apart.

Every word of the vocabulary is changed in each way that one edit allows, and
each result is looked up in Bloom filters that all tasks hold. Only results
that may be words are shuffled, to an exact join with the vocabulary that
removes what the filters let through wrongly.

A pair is found from one side: an insertion is the other word's deletion, and
of two words that differ in a letter the one with the smaller letter asks. The
filters are sharded by word length, and each filter consists of 64-bit blocks,
so that one memory access answers a lookup. Their size follows the vocabulary
up to a fixed limit; beyond it more words pass, and the join still decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text_arrays import mix
from starloom.session import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]"
FILTER_BYTES = 64 << 20
_SHARDS = 48  # longer words share the last one
_WORDS_PER_BLOCK = 2
_LEAST_BLOCKS = 4096
_STEP = 0xD1342543DE82EF95
_STEP_BACK = np.uint64(pow(_STEP, -1, 1 << 64))
_PROBES = 1 << 20


def letter_runs(docs: DataFrame, text: str = "text", least_length: int = 7, letters: str = LETTERS) -> DataFrame:
    """``docs`` with a row for each maximal run of at least ``least_length`` letters of ``text``, in column ``run`` instead of the text.

    A NULL or empty text has no runs; a column named ``run`` is replaced.
    """
    found = F.regexp_extract_all(text, F.lit(f"{letters}{{{least_length},}}"), F.lit(0))
    return docs.select(*[c for c in docs.columns if c not in (text, "run")], F.explode(found).alias("run"))


def lower_ascii(word: F.Column) -> F.Column:
    """``word`` with A-Z in lower case and every other letter unchanged."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(word.rlike("[A-Z]"), F.translate(word, capitals, capitals.lower())).otherwise(word)


def _value(code: np.ndarray) -> np.ndarray:
    return mix(code.astype(np.uint64) + np.uint64(1))


def _word_hash(total: np.ndarray, length: np.ndarray) -> np.ndarray:
    return mix(total + length.astype(np.uint64) * np.uint64(_STEP))


@dataclass
class WordChunk:
    """The letters of many words in one flat array, with what the hashes of their edits need."""

    words: list[str]

    def __post_init__(self) -> None:
        self.code = np.frombuffer("".join(self.words).encode("utf-32-le"), np.uint32)
        self.length = np.array([len(w) for w in self.words], np.int64)
        self.first = np.cumsum(self.length) - self.length
        self.word = np.repeat(np.arange(len(self.words)), self.length)
        self.place = np.arange(len(self.code)) - self.first[self.word]
        steps = np.full(int(self.length.max(initial=0)) + 1, _STEP, np.uint64)
        steps[:1] = 1
        self.power = np.cumprod(steps, dtype=np.uint64)[self.place]
        self.value = _value(self.code)
        self.sums = np.append(np.uint64(0), np.cumsum(self.value * self.power, dtype=np.uint64))
        self.total = self.sums[self.first + self.length] - self.sums[self.first]


@dataclass
class WordFilters:
    """Blocked Bloom filters by word length: ``blocks`` of shard n begin at ``begins[n]``."""

    begins: np.ndarray
    blocks: np.ndarray

    @staticmethod
    def layout(words_of_length: dict[int, int], max_bytes: int) -> np.ndarray:
        """Where each shard begins, with room for its words unless all shards together pass ``max_bytes``."""
        words = np.zeros(_SHARDS + 1, np.int64)
        for length, n in words_of_length.items():
            words[min(length, _SHARDS)] += n
        wanted = np.maximum(words // _WORDS_PER_BLOCK, _LEAST_BLOCKS) * (words > 0)
        wanted = np.maximum(wanted * min(1.0, max_bytes / 8 / max(wanted.sum(), 1)), words > 0)
        return np.append(0, np.cumsum(wanted.astype(np.int64)))

    @staticmethod
    def address(begins: np.ndarray, key: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block that each hash belongs to, and the five bits of it that a word sets."""
        shard = np.minimum(length, _SHARDS)
        size = (begins[shard + 1] - begins[shard]).astype(np.uint64)
        block = begins[shard] + ((key >> np.uint64(32)) * size >> np.uint64(32)).astype(np.int64)
        bits = np.zeros(np.shape(key), np.uint64)
        for k in range(5):
            bits |= np.uint64(1) << (key >> np.uint64(6 * k) & np.uint64(63))
        return block, bits

    def may_hold(self, key: np.ndarray, length: np.ndarray) -> np.ndarray:
        if not len(self.blocks):
            return np.zeros(np.shape(key), bool)
        has_shard = np.diff(self.begins)[np.minimum(length, _SHARDS)] > 0
        block, bits = self.address(self.begins, key, length)
        return has_shard & (self.blocks[np.minimum(block, len(self.blocks) - 1)] & bits == bits)


def one_edit_away(words: list[str], letters: np.ndarray, filters: WordFilters) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Places in ``words`` and, for each, a word that the filters may hold: one letter shorter, or with a later letter in one place."""
    chunk, values = WordChunk(words), _value(letters)
    step = max(1, _PROBES // max(len(letters), 1))
    for low in range(0, len(chunk.code), step):
        at = np.arange(low, min(low + step, len(chunk.code)))
        word, place, length = chunk.word[at], chunk.place[at], chunk.length[chunk.word[at]]
        # Of equal letters in a row, leaving out any gives the same word.
        last = (place == length - 1) | (chunk.code[np.minimum(at + 1, len(chunk.code) - 1)] != chunk.code[at])
        behind = chunk.sums[chunk.first[word] + length] - chunk.sums[at + 1]
        shorter = chunk.sums[at] - chunk.sums[chunk.first[word]] + behind * _STEP_BACK
        cut = np.flatnonzero(last & (length > 1) & filters.may_hold(_word_hash(shorter, length - 1), length - 1))
        later = letters[None, :] > chunk.code[at][:, None]
        row, letter = np.nonzero(later)
        changed = chunk.total[word[row]] + (values[letter] - chunk.value[at[row]]) * chunk.power[at[row]]
        hit = filters.may_hold(_word_hash(changed, length[row]), length[row])
        row, letter = row[hit], letters[letter[hit]]
        texts = [words[w][:p] + words[w][p + 1 :] for w, p in zip(word[cut].tolist(), place[cut].tolist(), strict=True)]
        texts += [words[w][:p] + chr(c) + words[w][p + 1 :] for w, p, c in zip(word[row].tolist(), place[row].tolist(), letter.tolist(), strict=True)]
        yield np.append(word[cut], word[row]), texts


def _filters(vocabulary: DataFrame, max_bytes: int) -> WordFilters:
    shard = F.least(F.length("word"), F.lit(_SHARDS))
    begins = WordFilters.layout(dict(vocabulary.groupBy(shard).count().collect()), max_bytes)

    def addresses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = WordChunk(batch.column(0).to_pylist())
            block, bits = WordFilters.address(begins, _word_hash(chunk.total, chunk.length), chunk.length)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], names=["block", "bits"])

    set_ = vocabulary.select("word").mapInArrow(addresses, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    table = set_.toArrow()  # at most one row per block
    blocks = np.zeros(int(begins[-1]), np.uint64)
    blocks[table["block"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return WordFilters(begins, blocks)


def group_spellings(
    words: DataFrame, word: str = "word", least_length: int = 7, least_count: int = 2, times: int = 10, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """For each frequent word of ``words`` the better-known spelling it may stand for.

    ``words`` has a row for each occurrence. Words of at least ``least_length``
    letters that occur ``least_count`` times or more take part. Two are near if one
    inserted, deleted or replaced letter turns one into the other. Columns:
    ``word``; ``n``, its occurrences; ``n_near``, how many words are near it;
    ``form``, the most frequent of them (the first in code-point order of
    several) if it occurs at least ``times`` times as often, and ``form_n``, its
    occurrences, else NULL; ``root``, the word that following the forms ends at.

    NULL words are left out; letters of any script take part as they are. The
    filters that every task holds take at most ``filter_bytes``.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants, or following forms may never end")
    counted = words.select(F.col(word).alias("word")).where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = cut_lineage(counted.where(F.col("n") >= least_count))
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter <> ''").distinct()
    known = np.array(sorted(ord(r[0]) for r in letters.collect()), np.uint32)  # at most one row per letter there is
    shared = words.sparkSession.sparkContext.broadcast((known, _filters(vocabulary, filter_bytes)))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, filters = shared.value
        for batch in batches:
            for at, texts in one_edit_away(batch.column(0).to_pylist(), letters, filters):
                rows = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=["word", "n", "near"])

    maybe = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")
    pairs = maybe.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    ends = F.array(F.struct("word", F.col("near").alias("other"), F.col("near_n").alias("other_n")), F.struct(F.col("near").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    both = pairs.select(F.explode(ends).alias("pair")).select("pair.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("_best"))
    form_n = -F.col("_best.less")
    often = form_n >= times * F.col("n")
    found = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(often, F.col("_best.other")).alias("form"), F.when(often, form_n).alias("form_n")
    )
    found = cut_lineage(found)
    steps = found.where("form IS NOT NULL").select("word", "form")
    roots = steps.select("word", F.col("form").alias("root"))
    most, least = vocabulary.agg(F.max("n")).first()[0] or 0, least_count * times * times
    while least <= most:  # a chain of forms grows in frequency, so it has few links
        after = steps.select(F.col("word").alias("root"), F.col("form").alias("_next"))
        roots = roots.join(after, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
        least *= times
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

"""Passages that repeat across or within texts, found by windows of words.

Every window of consecutive words belongs to the bucket of its minimiser, the
smallest hash among its short word groups. Neighbouring windows mostly share
one, so a run of them travels as one packed string. In a bucket all windows are
sorted, which shows exactly which ones also start earlier.

Windows that repeat within a chunk are settled where they are read. Minimisers
that many windows share are found first; their windows are dealt out by their
own hashes instead, so a passage that a third of all texts quote does not end
up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.buckets import bucket_count, gather
from starloom.llm.text_arrays import NOT_SPACE, hash_runs, hash_spans, mix, ranges, split_words, text_chunks
from starloom.session import cut_lineage

GROUP = 4
#: A minimiser with more than this share of all runs is dealt out by window, so there are at most 1 / HOT_SHARE of them.
HOT_SHARE = 1e-4

_NO_ID = (1 << 63) - 1
_ENTRY = np.dtype([("key", "<u8"), ("doc", "<i8"), ("mark", "<u4"), ("start", "<i4"), ("windows", "<i4"), ("bytes", "<i4")])
_SPANS = "doc long, mark long, start int, words int"


class Windows:
    """All windows of ``width`` words of the documents in a chunk."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, width: int):
        self.starts, self.ends, self.words = split_words(data, offsets, NOT_SPACE)
        hashes = hash_spans(data, self.starts, self.ends)
        count = np.maximum(np.diff(self.words) - width + 1, 0)
        self.at = ranges(self.words[:-1], count)  # the first word of each window
        self.doc = np.repeat(np.arange(len(count)), count)
        self.hash = hash_runs(hashes, self.at, self.at + width)
        self.second_hash = hash_runs(mix(hashes), self.at, self.at + width)
        group = min(GROUP, width)
        low = np.full(len(hashes) + width, np.iinfo(np.uint64).max)
        heads = np.arange(max(len(hashes) - group + 1, 0))
        low[heads] = hash_runs(hashes, heads, heads + group)
        where, reach = np.arange(len(low)), 1
        while reach < width - group + 1:
            step = min(reach, width - group + 1 - reach)
            lower = low[step:] < low[:-step]
            low = np.append(np.where(lower, low[step:], low[:-step]), low[-step:])
            where = np.append(np.where(lower, where[step:], where[:-step]), where[-step:])
            reach += step
        self.minimiser, self.where = low[self.at], where[self.at]


def _earlier_elsewhere(first: np.ndarray, second: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows, given by two hashes, also start at an earlier (document, word)."""
    out = np.zeros(len(first), bool)
    ordered = np.sort(first)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        some = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, first), len(twice) - 1)] == first)
        some = some[np.lexsort((start[some], doc[some], second[some], first[some]))]
        new = np.append(True, (np.diff(first[some]) != 0) | (np.diff(second[some]) != 0))
        head = some[np.maximum.accumulate(np.where(new, np.arange(len(some)), 0))]
        out[some] = (doc[some] != doc[head]) | (start[some] != start[head])
    return out


def _runs(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run, where ``joined[i]`` ties entry i to the one before it."""
    heads = np.flatnonzero(~joined)
    return heads, np.append(heads[1:], len(joined))[: len(heads)] - 1


def _covered(doc: np.ndarray, mark: np.ndarray, start: np.ndarray, width: int) -> pa.RecordBatch:
    """Word spans under repeated windows, neighbouring windows in one span."""
    order = np.lexsort((start, mark, doc))
    doc, mark, start = doc[order], mark[order], start[order]
    joined = np.append(False, (np.diff(doc) == 0) & (np.diff(mark.astype(np.int64)) == 0) & (np.diff(start) <= width))[: len(doc)]
    a, b = _runs(joined)
    columns = [doc[a].astype(np.int64), mark[a].astype(np.int64), start[a].astype(np.int32), (start[b] - start[a] + width).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "mark", "start", "words"])


def repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """``texts(doc, text)`` to spans of words under windows that also start earlier.

    ``mark`` tells texts with the same ``doc`` apart.
    """
    spark = texts.sparkSession
    buckets = bucket_count(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                found = Windows(data, offsets, width)
                new = np.append(True, np.diff(found.where) != 0)[: len(found.where)]
                key, times = np.unique(found.minimiser[new], return_counts=True)
                much = times >= max(2, HOT_SHARE * new.sum())
                keys, times = np.append(key[much], np.uint64(0)).view(np.int64), np.append(times[much], new.sum())
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times), pa.array(np.arange(len(keys)) == len(keys) - 1)], names=["key", "times", "whole"])

    counted = texts.select("text").mapInArrow(count, "key long, times long, whole boolean").groupBy("key", "whole").agg(F.sum("times").alias("times"))
    total = F.max(F.when(F.col("whole"), F.col("times")))
    # Both sides are bounded: one total, and at most 1 / HOT_SHARE keys above their share of it.
    runs = counted.where("whole").agg(total).first()[0] or 0
    hot = np.sort(np.array([r.key for r in counted.where(~F.col("whole") & (F.col("times") > max(100, HOT_SHARE * runs))).collect()], np.int64).view(np.uint64))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            ids = batch.column("doc").to_numpy(zero_copy_only=False)
            for first, _, data, offsets in text_chunks(batch.column("text")):
                found = Windows(data, offsets, width)
                doc, mark = ids[first + found.doc], hash_spans(data, offsets[:-1], offsets[1:]).astype(np.uint32)[found.doc]
                start = found.at - found.words[found.doc]
                known = _earlier_elsewhere(found.hash, found.second_hash, doc, start)
                if known.any():
                    spans = _covered(doc[known], mark[known], start[known], width)
                    yield pa.RecordBatch.from_arrays([pa.array(np.arange(spans.num_rows, dtype=np.int32) % buckets), *spans.columns, *[pa.nulls(spans.num_rows, pa.binary())] * 2], names=names)
                fresh = np.flatnonzero(~known)
                if not len(fresh):
                    continue
                often = np.isin(found.minimiser[fresh], hot)
                a, b = _runs(np.append(False, (np.diff(fresh) == 1) & (np.diff(found.where[fresh]) == 0) & (np.diff(found.doc[fresh]) == 0) & ~often[1:]))
                head, tail = fresh[a], fresh[b]
                entry = np.zeros(len(a), _ENTRY)
                entry["key"] = np.where(often[a], found.hash[head], found.minimiser[head])
                entry["doc"], entry["mark"], entry["start"], entry["windows"] = doc[head], mark[head], start[head], tail - head + 1
                low, high = found.starts[found.at[head]], found.ends[found.at[tail] + width - 1]
                entry["bytes"] = high - low
                bucket = (mix(entry["key"]) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
                full = np.flatnonzero(np.diff(bounds))
                raw, entry = data.tobytes(), entry[order]
                strings = [raw[x:y] for x, y in zip(low[order].tolist(), high[order].tolist(), strict=True)]
                cut = list(zip(bounds[full].tolist(), bounds[full + 1].tolist(), strict=True))
                packed = [pa.array([entry[x:y].tobytes() for x, y in cut], pa.binary()), pa.array([packer.compress(b"".join(strings[x:y])) for x, y in cut], pa.binary())]
                nothing = [pa.nulls(len(full), t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *nothing, *packed], names=names)

    names = ["bucket", "doc", "mark", "start", "words", "entries", "strings"]

    def settle(table: pa.Table) -> pa.Table:
        settled = table.filter(table["doc"].is_valid()).select(["doc", "mark", "start", "words"])
        table = table.filter(table["doc"].is_null())
        entry = gather(table["entries"], _ENTRY)
        unpacker = zstandard.ZstdDecompressor()
        text = b"".join(unpacker.decompress(s) for s in table["strings"].to_pylist())
        end = np.cumsum(entry["bytes"], dtype=np.int64)
        _, number, times = np.unique(entry["key"], return_inverse=True, return_counts=True)
        some = np.flatnonzero(times[number] > 1)
        if not len(some):
            return settled
        length = entry["bytes"][some].astype(np.int64)
        data = np.frombuffer(b"".join(text[b - n : b] for b, n in zip(end[some].tolist(), length.tolist(), strict=True)), np.uint8)
        found = Windows(data, np.append(0, np.cumsum(length)), width)
        doc, mark = entry["doc"][some][found.doc], entry["mark"][some][found.doc]
        start = entry["start"][some][found.doc] + found.at - found.words[found.doc]
        known = _earlier_elsewhere(found.hash, found.second_hash, doc, start)
        return pa.concat_tables([settled, pa.Table.from_batches([_covered(doc[known], mark[known], start[known], width)])])

    packed = texts.select("doc", "text").mapInArrow(pack, f"bucket int, {_SPANS}, entries binary, strings binary")
    return packed.groupBy("bucket").applyInArrow(settle, _SPANS)


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 20) -> DataFrame:
    """Remove every word under a window of ``width`` words that also starts earlier.

    Earlier means in a document with a smaller ``key``, an integer, or further
    ahead in the same one; all windows are judged on the texts as given. Returns
    ``key``, ``n_words``, ``n_removed`` and ``kept``, the words that stay joined
    by one space. NULL texts have no words, NULL ids come last, and rows that
    repeat id and text are treated alike, neither being earlier.
    """
    texts = docs.select(F.col(key).alias("_id"), F.coalesce(F.col(key).cast("long"), F.lit(_NO_ID)).alias("doc"), F.col(text).alias("text"))
    spans = repeated_spans(texts, width).groupBy("doc").agg(F.collect_list(F.struct("mark", "start", "words")).alias("spans"))
    spans = cut_lineage(spans)  # frees the disk that the packed windows take before the texts are shuffled
    id_type = texts.schema["_id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                starts, ends, words = split_words(data, offsets, NOT_SPACE)
                spans = batch.column("spans")[first:end]
                owner = np.repeat(np.arange(end - first), np.diff(spans.offsets.to_numpy()) if spans.null_count == 0 else [len(s or ()) for s in spans.to_pylist()])
                mark, start, length = (spans.flatten().field(k).to_numpy() for k in range(3))
                mine = mark == hash_spans(data, offsets[:-1], offsets[1:]).astype(np.uint32)[owner]
                edges = np.zeros(len(starts) + 1, np.int64)
                np.add.at(edges, (words[owner] + start)[mine], 1)
                np.add.at(edges, (words[owner] + start + length)[mine], -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed = np.append(0, np.cumsum(gone))[words]
                stay = np.flatnonzero(~gone)
                last = np.searchsorted(stay, words[1:]) - 1  # no blank after a document's last word
                blank = np.ones(len(stay), np.int64)
                blank[last[(last >= 0) & (np.diff(words) > np.diff(removed))]] = 0
                size = ends[stay] - starts[stay] + blank
                begins = np.append(0, np.cumsum(size))
                # A word's own bytes and the white space after it, which becomes one blank.
                out = data[np.minimum(ranges(starts[stay], size), max(len(data) - 1, 0))] if len(stay) else data[:0]
                out[begins[1:][blank == 1] - 1] = 32
                cuts = begins[np.searchsorted(stay, words)].astype(np.int32)
                kept = pa.StringArray.from_buffers(end - first, pa.py_buffer(cuts), pa.py_buffer(out.tobytes()))
                yield pa.RecordBatch.from_arrays([batch.column("_id")[first:end], pa.array(np.diff(words)), pa.array(np.diff(removed)), kept], names=["_id", "n_words", "n_removed", "kept"])

    return texts.join(spans, "doc", "left").select("_id", "text", "spans").mapInArrow(remove, f"_id {id_type}, n_words long, n_removed long, kept string").withColumnRenamed("_id", key)


def drop_repeated_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

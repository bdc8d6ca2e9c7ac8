"""Similarity join of texts on the Jaccard index of their word shingles.

Candidates come from PartEnum signatures. Sets in the same or neighbouring
size bands that are similar enough differ in at most k shingles, so when the
shingle domain is split into k + t parts they agree on at least t of them. Small
sets have one signature per pair of parts, with t = 2, and others one per part, but
only for their fullest k + 1 parts: of all the parts that similar sets agree on, the fullest
is among those of both. So hardly any signature rests on one single shingle, which strangers
share more and more often as texts are added. Shingles that
many texts have, such as those of a shared notice, are left out of the domain as
long as enough others remain: leaving the same ones out of two sets never makes
them differ more, and a part that holds nothing else would bring strangers together.

Equal sets are one node from the start. Nodes that share signatures form
clusters; inside a cluster the exact index decides, block by block. Every link
is counted for both its ends, but only those of a spanning forest are written,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import unused_names
from starloom.llm.buckets import bucket_count, gather, scatter
from starloom.llm.text_arrays import LOWER, NOT_SPACE, hash_spans, mix, ranges, split_words, text_chunks
from starloom.operators.graph import connected_components
from starloom.session import cut_lineage

BLOCK = 1000
_FEATURE_BITS = 44
_RETRIES = 24
#: Tries to split the domain without its common shingles before all of it is used.
_WITHOUT_COMMON = 2
#: A shingle is common if at least so many texts have it.
COMMON_TEXTS = 10
#: Common shingles are marked in a table of 2 ** 26 bits: a row for each value of their low bits, a bit for each value of the next ones.
_MARK_ROWS, _MARK_BITS = 1 << 12, 1 << 14
_ODD = np.uint64(0x9FB21C651E98DF25)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document of a chunk, as numbers, and where each document's begin.

    A text with fewer words than ``width`` has its whole word sequence as its
    only shingle; a text without words has none.
    """
    data = LOWER[data]
    starts, ends, words = split_words(data, offsets, NOT_SPACE)
    hashes = hash_spans(data, starts, ends)
    count = np.diff(words)
    n = np.where(count == 0, 0, np.maximum(count - width + 1, 1))
    at, length = ranges(words[:-1], n), np.repeat(np.minimum(count, width), n)
    value = hashes[at]
    for k in range(1, width):
        longer = length > k
        value[longer] = mix(value[longer] * _ODD + hashes[at[longer] + k])
    out, begins = [], [0]
    doc = np.repeat(np.arange(len(n)), n).astype(np.uint64)
    room = np.uint64(64 - _FEATURE_BITS)
    for first in range(0, len(n), 1 << int(room)):  # the document's number shares a word with the shingle
        inside = (doc >= first) & (doc < first + (1 << int(room)))
        both = np.sort((doc[inside] - np.uint64(first)) << np.uint64(_FEATURE_BITS) | value[inside] >> room)
        both = both[np.append(True, both[1:] != both[:-1])] if len(both) else both
        sizes = np.bincount((both >> np.uint64(_FEATURE_BITS)).astype(np.int64), minlength=min(len(n) - first, 1 << int(room)))
        begins += (begins[-1] + np.cumsum(sizes)).tolist()
        out.append(both & np.uint64((1 << _FEATURE_BITS) - 1))
    return np.concatenate(out), np.array(begins)


def set_ids(features: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A number for each set that equal sets share; 0 for the empty set."""
    sums = np.append(np.uint64(0), np.cumsum(mix(features + np.uint64(1)), dtype=np.uint64))
    return mix(sums[begins[1:]] - sums[begins[:-1]]) * (np.diff(begins) > 0)


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Largest size of each band; similar sets lie in the same band or in neighbouring ones."""
    tops = [0]
    while tops[-1] < largest:
        tops.append(max((tops[-1] + 1) * 100 // percent, tops[-1] + 1))
    return np.array(tops)


def signatures(features: np.ndarray, begins: np.ndarray, percent: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of all sets, and the set that each belongs to.

    ``common`` holds, sorted, the features to leave out where a set has enough
    others. Similar sets share a signature whatever it holds, if all sets are
    signed with the same.
    """
    size = np.diff(begins)
    tops = size_bands(int(size.max(initial=0)) * 2 + 2, percent)
    band = np.searchsorted(tops, size)
    keys, owners = [], []
    for above in (0, 1):  # for pairs within the band below and this one
        group = band + above
        differ = 2 * tops[group] * (100 - percent) // (100 + percent)
        left = np.flatnonzero((size > 0) & (differ > 0))
        # Each set leaves out the parts it has beyond these, the emptiest ones.
        own = np.minimum(differ, size * (100 - percent) // percent)
        spare = 1 + -(-4 * differ // 5)
        for attempt in range(_RETRIES):
            if not len(left):
                break
            picked = np.where(differ[left] <= 3, 2, spare[left])
            parts = differ[left] + picked
            first = np.cumsum(parts) - parts
            length = size[left]
            mine = features[ranges(begins[left], length)]
            if attempt < _WITHOUT_COMMON and common is not None and len(common):
                rare = common[np.minimum(np.searchsorted(common, mine), len(common) - 1)] != mine
                length = np.bincount(np.repeat(np.arange(len(left)), length)[rare], minlength=len(left))
                mine = mine[rare]
            seed = mix(group[left].astype(np.uint64) * np.uint64(_RETRIES) + np.uint64(attempt + 1))
            drawn = mix(mine ^ np.repeat(seed, length))
            part = np.repeat(first, length) + (drawn % np.repeat(parts, length).astype(np.uint64)).astype(np.int64)
            total = np.zeros(int(parts.sum()), np.uint64)
            np.add.at(total, part, mix(drawn))
            empty = total == 0
            owner = np.repeat(np.arange(len(left)), parts)
            number = np.arange(len(total)) - np.repeat(first, parts)
            named = mix(total + mix(np.repeat(seed, parts) + number.astype(np.uint64)))
            alone = differ[left] > 3
            single = np.flatnonzero(np.repeat(alone, parts) & ~empty)
            filled = np.bincount(owner[single], minlength=len(left))
            # Set, fullness and part number in one word sort the parts of each set, the fullest first.
            lack = 255 - np.minimum(np.bincount(part, minlength=len(total))[single], 255)
            ranked = np.sort(owner[single] << 40 | lack << 32 | number[single])
            kept = np.minimum(filled, own[left] + 1)
            ranked = ranked[ranges(np.cumsum(filled) - filled, kept)]
            single = first[ranked >> 40] + (ranked & 0xFFFFFFFF)
            keys.append(named[single])
            owners.append(left[owner[single]])
            retry = alone & (filled <= own[left])
            for k in np.unique(differ[left][~alone]):
                rows = np.flatnonzero(differ[left] == k)
                for a, b in combinations(range(k + 2), 2):
                    x, y = first[rows] + a, first[rows] + b
                    none = empty[x] & empty[y]
                    keys.append(mix(named[x] * _ODD + named[y])[~none])
                    owners.append(left[rows[~none]])
                    retry[rows[none]] = True
            # Two sets that agree only on parts where both have nothing meet under another split of the domain.
            left = left[retry]
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def joined(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the nodes that share keys, directly or through other nodes.

    Returns the distinct keys with the least node of the group each belongs to,
    and every other node of a group with that least node: one link per node,
    however many keys the nodes share.
    """
    names, node = np.unique(nodes, return_inverse=True)
    order = np.argsort(keys)
    keys, node = keys[order], node[order]
    first = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, bool)
    root = np.arange(len(names))
    one, other = node, node[first][np.cumsum(first) - 1]
    while True:
        a, b = root[one], root[other]
        apart = a != b
        if not apart.any():
            break
        one, other, a, b = one[apart], other[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(names)))
    return keys[first], names[root[node[first]]], names[moved], names[root[moved]]


def _shortened(part: pa.RecordBatch, near: int) -> pa.RecordBatch:
    """Packed nodes as the distinct ones of each row and short places in them, since a set has many signatures."""
    nodes, places, wide = [], [], []
    for held in part.column("nodes").to_pylist():
        distinct, place = np.unique(np.frombuffer(held, np.uint64), return_inverse=True)
        wide.append(len(distinct) > 1 << 16)
        nodes.append(distinct.tobytes())
        places.append(place.astype(np.uint32 if wide[-1] else np.uint16).tobytes())
    columns = [part.column("bucket"), part.column("keys"), pa.array(nodes, pa.binary()), pa.array(places, pa.binary()), pa.array(wide), pa.array([near] * len(wide), pa.int32())]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", "keys", "nodes", "places", "wide", "near"])


def linked_sets(features: list[np.ndarray], copies: np.ndarray, percent: int, split: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set the first one that links lead to, and the copies of all sets it is linked with.

    With ``split``, only links from before it to behind it count.
    """
    sizes = np.array([len(f) for f in features])
    flat, owner = np.concatenate(features), np.repeat(np.arange(len(features)), sizes)
    _, number, count = np.unique(flat, return_inverse=True, return_counts=True)
    shared = count[number] > 1
    number, owner = np.unique(number[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(features), len(features)), np.float32)
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    step = 2048
    for low in range(0, int(number.max(initial=-1)) + 1, step):
        a, b = np.searchsorted(number, (low, low + step))
        has = np.zeros((len(features), step), np.float32)
        has[owner[a:b], number[a:b] - low] = 1
        common += has @ has.T
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    if split:
        near[:split, :split] = near[split:, split:] = False
    np.fill_diagonal(near, False)
    first, waiting = np.arange(len(features)), np.ones(len(features), bool)
    for root in range(len(features)):
        if waiting[root]:
            waiting[root], front = False, [root]
            while front:
                reached = np.flatnonzero(near[front.pop()] & waiting)
                waiting[reached] = False
                first[reached] = root
                front += reached.tolist()
    return first, near @ copies


def common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Marks of the shingles that stand in ``COMMON_TEXTS`` or more of all texts, for :func:`common_among`.

    Every text counts, so a shingle stays common however many texts are added.
    The marks take 8 MB at most. A few other shingles share their bits; that
    only decides what signatures are made of, never which texts are linked.
    """
    buckets = bucket_count(texts.sparkSession)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("_text")):
                features, _ = shingle_sets(data, offsets, width)
                # The row of a shingle is known from its bucket; 32 bits are left to send.
                yield from scatter(features % _MARK_ROWS, _MARK_ROWS, ["rest"], [(features // _MARK_ROWS).astype(np.uint32)])

    def frequent(table: pa.Table) -> pa.Table:
        held, row = table["rest"].to_pylist(), table["bucket"].to_numpy().astype(np.uint64)
        rest = np.frombuffer(b"".join(held), np.uint32)
        both = np.sort(np.repeat(row, [len(x) // 4 for x in held]) << np.uint64(32) | rest)
        often = both[COMMON_TEXTS - 1 :]
        often = np.unique(often[often == both[: len(often)]])
        rows, place = np.unique(often >> np.uint64(32), return_inverse=True)
        bits = np.zeros((len(rows), _MARK_BITS), bool)
        bits[place, often % _MARK_BITS] = True
        return pa.table({"row": rows.astype(np.int32), "marks": pa.array([x.tobytes() for x in np.packbits(bits, axis=1, bitorder="little")], pa.binary())})

    sent = texts.select("_text").mapInArrow(shingles, "bucket int, rest binary")
    found = sent.groupBy(F.pmod("bucket", F.lit(buckets)).alias("_task")).applyInArrow(frequent, "row int, marks binary").toArrow()
    marks = np.zeros((_MARK_ROWS, _MARK_BITS // 8), np.uint8)
    for row, bits in zip(found["row"].to_pylist(), found["marks"].to_pylist(), strict=True):
        marks[row] = np.frombuffer(bits, np.uint8)
    return marks


def common_among(features: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Those of ``features`` that :func:`common_shingles` has marked, sorted."""
    place = features // _MARK_ROWS % _MARK_BITS
    has = marks[features % _MARK_ROWS, place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
    return np.unique(features[has == 1])


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked through shingle sets with a Jaccard index of ``percent`` or more.

    Words are separated by white space and A-Z are lower-cased. Columns:
    ``key``, ``text_hash``, ``n_shingles``, ``component_id``, the smallest id
    that can be reached over links, ``is_first`` for the document with it, and
    ``n_links``, the number of other documents that are similar enough to this one
    themselves. Texts that are NULL or without words link with nothing.
    Repeated rows each have a row and count as documents; NULL ids take part, but are no smallest id
    unless the group has no other.
    """
    spark = docs.sparkSession
    buckets = bucket_count(spark)
    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"), F.xxhash64(text).alias("text_hash"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("_text")):
                features, begins = shingle_sets(data, offsets, width)
                node = pa.array(set_ids(features, begins).view(np.int64))
                columns = [batch.column("_id")[first:end], batch.column("text_hash")[first:end], pa.array(np.diff(begins)), node]
                yield pa.RecordBatch.from_arrays(columns, names=["_id", "text_hash", "n_shingles", "node"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("_text")):
                features, begins = shingle_sets(data, offsets, width)
                keys, owner = signatures(features, begins, percent, common_among(features, common.value))
                nodes = set_ids(features, begins)[owner]
                keys, nodes, a, b = joined(keys, nodes)
                for near, found in ((0, scatter(keys, buckets, ["keys", "nodes"], [keys, nodes])), (1, scatter(a, buckets, ["keys", "nodes"], [a, b]))):
                    for part in found:
                        yield _shortened(part, near)

    def meet(table: pa.Table) -> pa.Table:
        keys = gather(table["keys"], np.uint64)
        places = [np.frombuffer(x, np.uint32 if wide else np.uint16) for x, wide in zip(table["places"].to_pylist(), table["wide"].to_pylist(), strict=True)]
        nodes = np.concatenate([np.frombuffer(n, np.uint64)[x] for n, x in zip(table["nodes"].to_pylist(), places, strict=True)])
        found = np.repeat(table["near"].to_numpy() == 1, [len(x) for x in places])  # links that a task saw within its own rows
        _, _, a, b = joined(keys[~found], nodes[~found])
        return pa.table({"src": np.append(keys[found], a).view(np.int64), "dst": np.append(nodes[found], b).view(np.int64)})

    described = texts.mapInArrow(describe, f"_id {texts.schema['_id'].dataType.simpleString()}, text_hash long, n_shingles long, node long")
    described = cut_lineage(described)
    common = spark.sparkContext.broadcast(common_shingles(texts, width))
    packed = texts.select("_text").mapInArrow(sign, "bucket int, keys binary, nodes binary, places binary, wide boolean, near int")
    maybe = cut_lineage(packed.groupBy("bucket").applyInArrow(meet, "src long, dst long"))
    clusters = connected_components(maybe.select(F.explode(F.array("src", "dst")).alias("id")), maybe)
    sized = clusters.join(clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "component")
    # One text per node is enough to compare it.
    chosen = described.join(sized.withColumnRenamed("id", "node"), "node").groupBy("node", "component", "blocks").agg(F.min("_id").alias("_id"), F.count("*").alias("copies"))
    links = cut_lineage(_compare(texts, chosen, width, percent, buckets))
    labels = connected_components(links.select(F.col("src").alias("id")), links)

    copies = described.where("n_shingles > 0").groupBy("node").agg((F.count("*") - 1).alias("_copies"))
    near = links.groupBy(F.col("src").alias("node")).agg(F.sum("n_links").alias("_near"))
    linked = copies.join(near.join(labels.withColumnRenamed("id", "node"), "node"), "node", "left").where("_copies > 0 OR _near > 0")
    marked = described.join(linked, "node", "left").withColumn("_group", F.coalesce("component", "node"))
    marked = marked.withColumn("n_links", F.coalesce("_copies", F.lit(0)) + F.coalesce("_near", F.lit(0)))
    first = F.struct(F.col("_id").isNull().alias("no_id"), "_id", "text_hash")
    lowest = marked.where("n_shingles > 0").groupBy("_group").agg(F.min(first).alias("_first"))
    columns = ["_id", "text_hash", "n_shingles", "n_links"]
    alone = marked.where("n_shingles = 0").select(*columns, F.col("_id").alias("component_id"), F.lit(True).alias("is_first"))
    grouped = marked.where("n_shingles > 0").join(lowest, "_group")
    grouped = grouped.select(*columns, F.col("_first._id").alias("component_id"), (first == F.col("_first")).alias("is_first"))
    return grouped.unionByName(alone).withColumnRenamed("_id", key)


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the first document left of each group that :func:`similar_texts` finds.

    Rows that repeat the id and text of the first document all stay, as do texts without words.
    """
    known = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("no id"))
    same = unused_names(docs.columns, "_key", "_hash")
    first = similar_texts(docs, key, text, width, percent).where("is_first").select(known(key), "text_hash").toDF(*same)
    marked = docs.withColumns(dict(zip(same, [known(key), F.xxhash64(text)], strict=True)))
    return marked.join(first, same, "left_semi").select(*docs.columns)


def _compare(texts: DataFrame, chosen: DataFrame, width: int, percent: int, buckets: int) -> DataFrame:
    """Links between the chosen nodes of each cluster, as ``(src, dst, n_links)``.

    A linked node has a row for each comparison it has links in: with the first
    node that these lead to, maybe itself, and the number of documents linked.
    A cluster of more than ``BLOCK`` nodes is dealt out by blocks, and each
    pair of blocks is compared in a group of its own.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("_text")):
                features, begins = shingle_sets(data, offsets, width)
                held = pa.array([features[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)], pa.binary())
                same = pa.array(set_ids(features, begins).view(np.int64))
                yield pa.RecordBatch.from_arrays([*[batch.column(c)[first:end] for c in names], same, held], names=[*names, "_found", "features"])

    names = ["node", "component", "blocks", "copies"]
    read = texts.join(chosen.withColumnRenamed("_id", "_chosen"), F.col("_id").eqNullSafe(F.col("_chosen"))).select(*names, "_text")
    held = read.mapInArrow(sets, "node long, component long, blocks long, copies long, _found long, features binary").where("node = _found")
    mine = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = held.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("node", "component", "copies", "mine", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "features")
    task = F.when(F.col("high") == 0, F.pmod(F.xxhash64("component"), F.lit(buckets))).otherwise(F.xxhash64("component", "low", "high"))

    def compare(table: pa.Table) -> pa.Table:
        node, component, copies, mine, low, high = (table[c].to_numpy() for c in ("node", "component", "copies", "mine", "low", "high"))
        features = table["features"]
        order = np.lexsort((node, mine, high, low, component))
        cuts = np.flatnonzero((np.diff(component[order]) != 0) | (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)) + 1
        src, dst, n_links = ([np.zeros(0, np.int64)] for _ in range(3))
        for rows in np.split(order, cuts):
            rows = rows[np.append(True, np.diff(node[rows]) != 0)]  # rows may repeat
            sets_ = [np.frombuffer(features[int(k)].as_py(), np.uint64) for k in rows]
            split = int((mine[rows] == low[rows]).sum()) if low[rows[0]] != high[rows[0]] else 0
            if len(rows) > 1 and split < len(rows):
                first, total = linked_sets(sets_, copies[rows], percent, split)
                has = total > 0
                src.append(node[rows[has]])
                dst.append(node[rows[first[has]]])
                n_links.append(total[has])
        return pa.table({"src": np.concatenate(src), "dst": np.concatenate(dst), "n_links": np.concatenate(n_links)})

    return dealt.groupBy(task.alias("_task")).applyInArrow(compare, "src long, dst long, n_links long")


def similar_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, and each document's number of links."""
    found = similar_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")

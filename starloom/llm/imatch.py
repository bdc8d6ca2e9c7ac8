"""Document fingerprints from the terms in a band of document frequencies.

Very common terms say little about a document and very rare ones change with
every small edit. What lies between forms the lexicon. A fingerprint holds one
hash per random subset of the lexicon, over the sorted distinct terms that the
document has in that subset. Small subsets survive edits of long documents and
large ones tell short documents apart, so the share of equal hashes says how
alike two documents are. Everything here is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_bounded
from starloom.session import cut_lineage


@dataclass(frozen=True)
class Band:
    """Shares of all documents between which a term's document frequency lies.

    A lexicon has at most (mean distinct terms of a document) / ``lowest``
    terms however many documents there are; up to ``max_broadcast_terms`` it is
    broadcast, beyond that it is joined by a shuffle.
    """

    lowest: float = 0.001
    highest: float = 0.1
    chains: int = 6
    levels: int = 8
    max_broadcast_terms: int = 2_000_000


def distinct_terms(text: Column) -> Column:
    """Sorted distinct lower-cased words of ``text``, and the empty term."""
    return F.sort_array(F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower(text), r"[\x20\x09-\x0D]+"))))


def band_lexicon(docs: DataFrame, n_docs: int, band: Band, text: str = "text") -> DataFrame:
    """``(term, code)``: the terms in the band, each with a number that holds its hash above its subsets.

    Bit ``level * chains + chain`` is set for each subset a term is in. Each
    chain starts with a random quarter of the lexicon, and each further level
    holds a random half of the one before. The empty term is always there with
    code 0, in no subset, so that each document has a term to join on.
    """
    frequency = docs.select(F.explode(distinct_terms(F.col(text))).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    inside = frequency.where((F.col("term") == "") | F.col("df").between(band.lowest * n_docs, band.highest * n_docs))
    number = lambda value: F.lit(value).cast("long")
    code = F.shiftleft(F.xxhash64("term"), band.chains * band.levels)
    for level in range(band.levels):
        for chain in range(band.chains):
            drawn = F.xxhash64("term", F.lit(chain)).bitwiseAND((4 << level) - 1) == 0
            code = code.bitwiseOR(F.when(drawn, number(1 << level * band.chains + chain)).otherwise(number(0)))
    return inside.select("term", F.when(F.col("term") == "", number(0)).otherwise(code).alias("code"))


def subset_hashes(rows: DataFrame, terms: str, whole: str, band: Band, parts: str) -> DataFrame:
    """Add column ``parts``: a hash per lexicon subset of the sorted ``terms``, given by their codes, 0 where it has none of them.

    Where no subset has any of the terms, the only part is column ``whole``.
    """
    held, hashes, added = [terms] * band.chains, [], []
    member = lambda bit: lambda code: code.bitwiseAND(F.lit(1 << bit).cast("long")) != 0
    for level in range(band.levels):
        names = [f"_{level}_{chain}" for chain in range(band.chains)]
        rows = rows.withColumns({n: F.filter(held[c], member(level * band.chains + c)) for c, n in enumerate(names)})
        hashes += [F.hash(n).bitwiseXOR(F.hash(F.array().cast("array<bigint>"))) for n in names]
        added += names
        held = names
    # Only the widest subsets can hold a term that no other one holds.
    none = F.size(added[0])
    for name in added[1 : band.chains]:
        none = none + F.size(name)
    alone = F.array(F.col(whole), *[F.lit(0)] * (len(hashes) - 1))
    return rows.withColumn(parts, F.when(none == 0, alone).otherwise(F.array(*hashes))).drop(*added)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts among those that either fingerprint has."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    same = F.size(F.filter(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] != 0)))
    either = F.size(F.filter(pairs, lambda p: (p["a"] != 0) | (p["b"] != 0)))
    return same / F.greatest(either, F.lit(1))


def following(rows: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` of the following row, descending by ``order``; the first follows the last.

    Rows are split into ranges that follow each other. Only the first and last
    row of each range are looked at together.
    """
    down = [F.col(c).desc_nulls_last() for c in order]
    ranged = cut_lineage(rows.repartitionByRange(*down).withColumn("_range", F.spark_partition_id()))
    one = F.struct(*columns)
    inside = Window.partitionBy("_range").orderBy(*down)
    stepped = ranged.withColumns({"_next": F.lead(one).over(inside), "_at": F.row_number().over(inside)})
    heads = stepped.where("_at = 1").select("_range", one.alias("_head"))
    over = Window.orderBy("_range")  # one row per range
    whole = over.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = heads.select("_range", F.coalesce(F.lead("_head").over(over), F.first("_head").over(whole)).alias("_after"))
    chosen = F.coalesce("_next", "_after")
    return stepped.join(after, "_range").select(*rows.columns, *[chosen[c].alias(f"next_{c}") for c in columns])


def edited_fingerprints(docs: DataFrame, band: Band | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are.

    An edited text has its last third replaced by the beginning of the next
    document in descending order of ids, NULL ids last; the first document
    follows the last. NULL texts count as empty. Rows that repeat id and text
    are one document. Columns: ``key``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``.
    """
    band = band or Band()
    texts = docs.select(F.col(key).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    texts = texts.select("*", F.coalesce(F.col("_id").cast("string"), F.lit("no id")).alias("_key"), F.xxhash64("_text").alias("_hash"))
    order = following(
        texts.select("_id", "_key", "_hash", F.length("_text").alias("n_chars")).distinct(), ["_id", "_key", "_hash"], ["_key", "_hash"]
    )
    order = cut_lineage(order)
    lexicon = cut_lineage(band_lexicon(texts, order.count(), band, "_text"))
    lexicon = broadcast_if_bounded(lexicon, band.max_broadcast_terms)

    third = F.floor(F.col("n_chars") / 3).cast("int")
    asked = order.select(F.col("next__key").alias("_key"), F.col("next__hash").alias("_hash"), F.col("_key").alias("_for"), F.col("_hash").alias("_for_hash"), third.alias("_third"))
    unique = texts.select("_key", "_hash", "_text")
    given = unique.join(asked, ["_key", "_hash"]).select(
        F.col("_for").alias("_key"), F.col("_for_hash").alias("_hash"), F.expr("left(_text, _third)").alias("_given")
    )
    both = (
        unique.join(given.join(order, ["_key", "_hash"]), ["_key", "_hash"])
        .withColumn("_edited", F.concat(F.expr("left(_text, n_chars - cast(floor(n_chars / 3) as int))"), "_given"))
        .withColumn("edited_sha256", F.sha2("_edited", 256))
        .drop("_given")
    )
    document = ["_key", "_hash", "_id", "n_chars", "next__key", "next__hash", "edited_sha256"]
    sided = both.withColumn("_side", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        *document, "_side", distinct_terms(F.when(F.col("_side") == 0, F.col("_text")).otherwise(F.col("_edited"))).alias("_terms")
    )
    # Hashed before the terms become rows; beside the explode it would be worked out again for each of them.
    hashed = sided.withColumn("_whole", F.hash("_terms"))
    found = hashed.select(*document, "_side", "_whole", F.explode("_terms").alias("term")).join(lexicon, "term")
    own, edited = F.col("_side") == 0, F.col("_side") == 1
    listed = lambda side: F.sort_array(F.collect_list(F.when(side, F.col("code"))))
    marked = found.groupBy(*document).agg(
        listed(own).alias("_own"),
        listed(edited).alias("_edited"),
        F.max(F.when(own, F.col("_whole"))).alias("_own_whole"),
        F.max(F.when(edited, F.col("_whole"))).alias("_edited_whole"),
    )
    marked = subset_hashes(marked, "_own", "_own_whole", band, "parts")
    marked = cut_lineage(subset_hashes(marked, "_edited", "_edited_whole", band, "edited").select(*document, "parts", "edited"))
    beside = marked.select(F.col("_key").alias("next__key"), F.col("_hash").alias("next__hash"), F.col("parts").alias("beside"))
    written = lambda parts: F.array_join(F.col(parts).cast("array<string>"), ",")
    return marked.join(beside, ["next__key", "next__hash"]).select(
        F.col("_id").alias(key),
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        written("parts").alias("fingerprint"),
        written("edited").alias("edited_fingerprint"),
        likeness(F.col("parts"), F.col("edited")).alias("near_edited"),
        likeness(F.col("parts"), F.col("beside")).alias("near_next"),
    )


def edited_fingerprints_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fingerprints of all documents stand up to an edit, beside those of unrelated documents."""
    return edited_fingerprints(spark.read.parquet(f"{tables_dir}/documents.parquet"))

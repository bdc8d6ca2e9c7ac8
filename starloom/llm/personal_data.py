"""Personal data in texts: fixed forms, and identifiers learnt from their contexts.

E-mail, IP, card and phone numbers and long hexadecimal keys have a form of
their own. They are the seeds: the words that stand before them are patterns.
Spark scores the graph of patterns and the identifiers that follow them in
rounds. A pattern is trusted by the share of its identifiers that are known,
and an identifier by its best pattern. What follows a trusted pattern is then
personal data even if no fixed form matches it: strings with a digit, digit
groups, and any other string if the pattern stays trusted with all such strings
among its identifiers.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import unused_names
from starloom.session import cut_lineage

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "key")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where a run of digits starts keeps long runs linear and finds the same matches.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_KEY = re.compile(r"(?<![0-9A-Za-z])[0-9a-f]{32,64}(?![0-9A-Za-z])")
_DIGIT = re.compile(r"[0-9]")
_LINE = re.compile(r"(?m:^)[^\n0-9@]*+[0-9@][^\n]*")
_IDENTIFIER = re.compile(r"(?<![A-Za-z0-9._@+-])[A-Za-z0-9._@+-]{6,}")
_GROUPS = re.compile(r"(?<![A-Za-z0-9._@+-])\(?[0-9]++(?:[\x20()-]{1,3}[0-9]++)+(?![A-Za-z0-9_@])")
_STRING = re.compile(r"(?<![\w.@+-])[\w@+](?:[\w.@+-]*\w)?")
_EDGE = "\"'`()[]{}<>,;"
_GAP = _EDGE + " \t\r\v\f"
_ENDING = 4
_ZEROS = str.maketrans("123456789", "0" * 9)

@dataclass(frozen=True)
class Trust:
    """When a pattern counts: its support by known identifiers, their least share, and the rounds of scoring."""

    support: int = 3
    share: float = 0.7
    rounds: int = 3


def _passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of everything with a form of its own, leftmost first within a kind."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for kind, form, least, most in (("card", _CARD, 14, 19), ("phone", _PHONE, 10, 15)):
            for m in form.finditer(text):
                digits = re.sub("[^0-9]", "", m[0]) if kind == "phone" or m.end() - m.start() < 10_000 else ""
                if least <= len(digits) <= most and (kind == "phone" or _passes_luhn(digits)):
                    found.append((kind, *m.span()))
        found += [("key", *m.span()) for m in _KEY.finditer(text)]
    return found


def _pattern(before: str) -> str | None:
    """The last two words before an identifier, without case and digits."""
    words = [w.strip(_EDGE) for w in before[-80:].lower().split()[-3:]]
    words = [w for w in words if w][-2:]
    return re.sub("[0-9]", "0", " ".join(words)) if words else None


def _before(text: str, at: int) -> str:
    """Up to 80 characters of the same line before a place."""
    first = max(at - 80, 0)
    return text[max(text.rfind("\n", first, at) + 1, first) : at]


def mentions(text: str) -> list[tuple[str | None, int, int, str | None, str]]:
    """``(kind, start, end, pattern, value)`` of fixed forms, and with kind None of other strings with a digit and of digit groups."""
    seeds = fixed_forms(text)
    out = [(k, a, b, _pattern(text[max(text.rfind("\n", 0, a) + 1, a - 80) : a]), text[a:b]) for k, a, b in seeds]
    if "@" not in text and not _DIGIT.search(text):
        return out
    taken = sorted((a, b) for _, a, b in seeds)
    k = 0
    for line in _LINE.finditer(text):
        for m in _IDENTIFIER.finditer(text, line.start(), line.end()):
            while k < len(taken) and taken[k][1] <= m.start():
                k += 1
            if _DIGIT.search(m[0]) and not (k < len(taken) and taken[k][0] < m.end()):
                pattern = _pattern(text[max(line.start(), m.start() - 80) : m.start()])
                if pattern:
                    out.append((None, *m.span(), pattern, m[0]))
    free = 0
    for m in _GROUPS.finditer(text):
        while free < len(taken) and taken[free][1] <= m.start():
            free += 1
        if m.end() - m.start() >= 6 and not (free < len(taken) and taken[free][0] < m.end()):
            pattern = _pattern(_before(text, m.start()))
            if pattern and not _IDENTIFIER.fullmatch(m[0]):
                out.append((None, *m.span(), pattern, m[0]))
    return out


def other_strings(text: str, endings: frozenset[str]) -> list[tuple[int, int, str, str]]:
    """``(start, end, pattern, value)`` of strings that :func:`mentions` leaves out, after words with one of the endings."""
    out, taken = [], None
    for m in _STRING.finditer(text):
        before = text[max(m.start() - 80, 0) : m.start()].rstrip(_GAP)[-_ENDING:].split()
        if before and before[-1].lstrip(_EDGE).lower().translate(_ZEROS) in endings:
            pattern = _pattern(_before(text, m.start()))
            if pattern:
                if taken is None:
                    taken = sorted((a, b) for _, a, b, _, _ in mentions(text))
                    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
                k = bisect_left(starts, m.end())
                if not k or reach[k - 1] <= m.start():
                    out.append((*m.span(), pattern, m[0]))
    return out


def trusted_patterns(edges: DataFrame, trust: Trust) -> DataFrame:
    """Score ``edges(pattern, value, kind)``, kind NULL for values of unknown kind, and return ``(pattern, learnt, known, size)``."""
    edges = cut_lineage(edges.groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    size = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    known = edges.where("kind IS NOT NULL").groupBy("value", "kind").agg(F.lit(1.0).alias("score"))
    for _ in range(trust.rounds):
        scored = edges.select("pattern", "value").join(known, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("sum"))
        patterns = scored.join(size, "pattern").where((F.col("sum") >= trust.support) & (F.col("sum") >= trust.share * F.col("size")))
        best = patterns.groupBy("pattern").agg(F.max(F.struct(F.col("sum") / F.col("size"), "kind", "sum", "size")).alias("best"))
        best = cut_lineage(best.select("pattern", F.col("best.kind").alias("learnt"), F.col("best.col1").alias("trust"), F.col("best.sum").alias("known"), F.col("best.size").alias("size")))
        guessed = edges.where("kind IS NULL").join(best, "pattern").groupBy("value", F.col("learnt").alias("kind")).agg(F.max("trust").alias("score"))
        known = edges.where("kind IS NOT NULL").groupBy("value", "kind").agg(F.lit(1.0).alias("score")).unionByName(guessed)
    return best.select("pattern", "learnt", "known", "size")


def _row_key(key: str, text: str) -> dict[str, Column]:
    return {"_key": F.coalesce(F.col(key).cast("string"), F.lit("no id")), "_hash": F.xxhash64(F.coalesce(F.col(text), F.lit("")))}


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", trust: Trust | None = None) -> DataFrame:
    """``key`` and ``spans`` of personal data in each text: ``array<struct<start, rank, end, kind, learnt>>``.

    Spans are sorted by start, then kind; ``rank`` is the kind's place in
    ``KINDS`` and ``learnt`` marks those found by context alone. Positions count
    characters. NULL and empty texts have no spans. Rows that repeat id and text
    each have a row; so have NULL ids. ``_key`` and ``_hash`` tell texts apart.
    """
    trust = trust or Trust()
    id_type = docs.schema[key].dataType.simpleString()
    read = docs.select(F.col(key).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text")).withColumns(_row_key("_id", "_text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.string()), ("value", pa.string())]))
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                found = pa.array([[dict(zip(names, m, strict=True)) for m in mentions(t.as_py())] for t in part.column("_text")], kind)
                yield pa.RecordBatch.from_arrays([part.column("_id"), part.column("_key"), part.column("_hash"), found], names=["_id", "_key", "_hash", "found"])

    names = ("kind", "start", "end", "pattern", "value")
    schema = f"_id {id_type}, _key string, _hash long, found array<struct<kind string, start long, end long, pattern string, value string>>"
    found = cut_lineage(read.mapInArrow(find, schema))
    each = found.select("_key", "_hash", F.explode("found").alias("m")).select("_key", "_hash", "m.*").where("pattern IS NOT NULL")
    patterns = trusted_patterns(each.select("pattern", F.xxhash64(F.lower("value")).alias("value"), "kind"), trust)
    rank = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int")
    span = lambda m, kind, learnt: F.struct(
        m["start"].alias("start"), rank(kind).alias("rank"), m["end"].alias("end"), kind.alias("kind"), F.lit(learnt).alias("learnt")
    )
    ends = patterns.select(F.right(F.substring_index("pattern", " ", -1), F.lit(_ENDING)).alias("end")).distinct().collect()
    endings = frozenset(r["end"].lstrip(_EDGE) for r in ends)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, *s) for k, t in enumerate(batch.column("_text")) for s in other_strings(t.as_py(), endings)]
            row, start, end, pattern, value = zip(*rows, strict=True) if rows else ((),) * 5
            at = pa.array(row, pa.int64())
            columns = [batch.column("_key").take(at), batch.column("_hash").take(at), pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(pattern, pa.string()), pa.array(value, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["_key", "_hash", "start", "end", "pattern", "value"])

    others = read.select("_key", "_hash", "_text").mapInArrow(follow, "_key string, _hash long, start long, end long, pattern string, value string")
    others = cut_lineage(others.join(patterns, "pattern"))
    more = others.groupBy("pattern", "learnt", "known", "size").agg(F.countDistinct(F.lower("value")).alias("more"))
    still = more.where(F.col("known") >= trust.share * (F.col("size") + F.col("more"))).select("pattern")
    places = ["_key", "_hash", "start", "end", "learnt"]
    new = each.where("kind IS NULL").join(patterns, "pattern").select(places).unionByName(others.join(still, "pattern").select(places)).distinct()
    new = new.groupBy("_key", "_hash").agg(F.collect_list(span({"start": F.col("start"), "end": F.col("end")}, F.col("learnt"), True)).alias("new"))
    fixed = F.transform(F.filter("found", lambda m: m["kind"].isNotNull()), lambda m: span(m, m["kind"], False))
    both = found.join(new, ["_key", "_hash"], "left").withColumn("fixed", fixed)
    return both.select(F.col("_id").alias(key), "_key", "_hash", F.sort_array(F.concat("fixed", F.coalesce("new", F.array().cast(both.schema["new"].dataType)))).alias("spans"))


def mask_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", trust: Trust | None = None) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets; NULL texts stay NULL.

    Where spans overlap, the one that starts first is replaced as far as the last of them reaches.
    """
    *same, found = unused_names(docs.columns, "_key", "_hash", "_spans")
    spans = find_personal_data(docs, key, text, trust).where("size(spans) > 0").select("_key", "_hash", "spans").toDF(*same, found).dropDuplicates(same)
    columns = docs.columns
    marked = docs.withColumns(dict(zip(same, _row_key(key, text).values(), strict=True))).join(spans, same, "left").select(*columns, found)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text)
            out = texts.to_pylist()
            for k, places in enumerate(batch.column(found).to_pylist()):
                if places:
                    parts, at = [], 0
                    for s in places:
                        if s["start"] >= at:
                            parts += [out[k][at : s["start"]], f"<{s['kind']}>"]
                        at = max(at, s["end"])
                    out[k] = "".join([*parts, out[k][at:]])
            yield pa.RecordBatch.from_arrays([pa.array(out, texts.type) if c == text else batch.column(c) for c in columns], names=columns)

    return marked.mapInArrow(mask, docs.schema)


def personal_data_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: ~s["learnt"] & (s["rank"] <= len(BASE_KINDS)))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: lambda s: s["kind"] == kind
    counts = [F.size(F.filter(base, of_kind(k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))

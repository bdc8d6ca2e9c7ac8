"""Column expressions built from Spark's native functions.

Everything here returns a ``Column`` and stays inside whole-stage code
generation; there is no Python evaluation per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- time

def epoch_ms_to_timestamp(c: ColumnOrName) -> Column:
    """Epoch milliseconds to a timestamp cut to whole seconds (UTC instant)."""
    return F.timestamp_seconds(F.floor(col(c) / F.lit(1000)))


def epoch_ms_to_date(c: ColumnOrName) -> Column:
    """The UTC calendar day of an epoch-millisecond value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col(c) / F.lit(86_400_000)).cast("int"))


def epoch_ms_hour(c: ColumnOrName) -> Column:
    """UTC hour of day 0-23 of an epoch-millisecond value."""
    return F.pmod(F.floor(col(c) / F.lit(3_600_000)), F.lit(24)).cast("int")


# Weekday numbering conventions found in warehouse loaders.
WEEKDAY_SUNDAY_1 = "sunday1"  # Sunday=1 .. Saturday=7
WEEKDAY_SUNDAY_0 = "sunday0"  # Sunday=0 .. Saturday=6
WEEKDAY_MONDAY_0 = "monday0"  # Monday=0 .. Sunday=6
WEEKDAY_ISO = "iso"  # Monday=1 .. Sunday=7


def weekday(d: ColumnOrName, convention: str = WEEKDAY_SUNDAY_1) -> Column:
    sunday1 = F.dayofweek(col(d))
    if convention == WEEKDAY_SUNDAY_1:
        return sunday1
    if convention == WEEKDAY_SUNDAY_0:
        return sunday1 - 1
    if convention == WEEKDAY_MONDAY_0:
        return F.weekday(col(d))
    if convention == WEEKDAY_ISO:
        return F.weekday(col(d)) + 1
    raise ValueError(f"unknown weekday convention {convention!r}")


def date_key(d: ColumnOrName) -> Column:
    """Integer ``yyyymmdd`` key of a date or timestamp (``dd`` is day of month)."""
    return F.date_format(col(d), "yyyyMMdd").cast("int")


def parse_timestamp(c: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse text to a timestamp; text that does not parse gives NULL, never an error."""
    if pattern is None:
        return F.try_to_timestamp(col(c))
    return F.try_to_timestamp(col(c), F.lit(pattern))


# ---------------------------------------------------------------- lists

def split_list(c: ColumnOrName, sep: str = ",") -> Column:
    """Split delimited text into an array, keeping order; NULL stays NULL."""
    return F.split(col(c), _regex_literal(sep))


def list_length(c: ColumnOrName, sep: str = ",") -> Column:
    """Number of items in delimited text, 0 when NULL."""
    return F.coalesce(F.size(split_list(c, sep)), F.lit(0)).cast("int")


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


# ---------------------------------------------------------------- casts

def try_cast(c: ColumnOrName, to: str) -> Column:
    """Cast that gives NULL instead of raising when the value does not fit ``to``."""
    return col(c).try_cast(to)


# ---------------------------------------------------------------- keys

def hash_key(cols: Sequence[ColumnOrName], sep: str = "") -> Column:
    """MD5 hex key over the concatenated text of the columns; NULL if any part is NULL.

    Pass timestamps already rendered (``date_format``) or as epoch numbers so the
    key does not depend on the session's default rendering. A separator keeps
    ``("ab", "c")`` and ``("a", "bc")`` apart.
    """
    parts = [col(c).cast("string") for c in cols]
    if sep:
        joined = parts[0]
        for p in parts[1:]:
            joined = F.concat(joined, F.lit(sep), p)
    else:
        joined = F.concat(*parts)
    return F.md5(joined)


# ---------------------------------------------------------------- sketches

# 2^14 buckets: about 0.8% relative standard error once a sketch leaves its
# exact small-set modes, and at most 8 KB per group and task.
HLL_LG_K = 14


def approx_distinct(c: ColumnOrName, lg_k: int = HLL_LG_K) -> Column:
    """Approximate distinct count from a mergeable HLL sketch.

    Small sets are counted from exact coupon lists, so small groups are not
    thrown off by two values landing in one register; sketches merge map-side,
    so a hot group costs one sketch per task, not its raw values.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col(c), lg_k)).cast("long")


# ---------------------------------------------------------------- maps and text

def map_to_columns(df, map_col: str, keys: Sequence[str]):
    """Spread the named entries of a map column into columns (missing keys give NULL)."""
    return df.select("*", *[F.element_at(F.col(map_col), F.lit(k)).alias(k) for k in keys]).drop(map_col)


def text_to_map(c: ColumnOrName, item_sep: str = " ", value_sep: str = "/") -> Column:
    """A map from text such as ``a/1 b/2``: each item is split at its first ``value_sep``.

    Items without it are left out, and the first of several items with the same
    name counts."""
    items = F.filter(F.split(col(c), _regex_literal(item_sep)), lambda x: x.contains(value_sep))
    names = F.transform(items, lambda x: F.substring_index(x, value_sep, 1))
    values = F.transform(items, lambda x: F.substring(x, F.instr(x, value_sep) + len(value_sep), F.length(x)))
    entries = F.arrays_zip(names.alias("name"), values.alias("value"))
    return F.map_from_entries(F.filter(entries, lambda x, i: F.array_position(names, x["name"]) == i + 1))


def truncate(c: ColumnOrName, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(col(c), 1, n)


def lower_text(c: ColumnOrName) -> Column:
    return F.lower(col(c))

"""Running counts of marker events per group, split so hot groups stay parallel.

A plain ``sum(flag) OVER (PARTITION BY user ORDER BY ts)`` sorts each user's
whole history in one task; one user holding a third of all events would make
that task a third of the job. Here each group's timeline is cut into chunks
(ten minutes of epoch milliseconds by default, so even a group with a third of
all events is spread over many tasks). The count is the sum of two parts:

* the flags of earlier chunks (later chunks, when counting from the end),
  from a window over one row per (group, chunk), which is small;
* the flags inside the row's own chunk, from a window partitioned by
  (group, chunk), so no task holds more than one chunk of one group.

Rows with equal order values always share a chunk, so RANGE frames (peers
counted together) and ROWS frames (a tie-breaker decides) both stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEN_MINUTES_MS = 600_000


def running_flag_count(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    flag: Column,
    out_col: str,
    *,
    at_or_after: bool = False,
    frame: str = "range",
    tie_cols: Sequence[str] = (),
    chunk_size: int = TEN_MINUTES_MS,
    nulls_last: bool = False,
) -> DataFrame:
    """Add ``out_col``: the number of flagged rows of the same group at or before
    each row (``at_or_after=True``: at or after it).

    ``frame="range"`` counts rows with an equal ``order_col`` together;
    ``frame="rows"`` walks rows one by one in (``order_col``, ``tie_cols``) order.
    ``order_col`` is numeric; rows are chunked by ``floor(order_col / chunk_size)``.
    ``nulls_last`` orders NULLs after every value (ascending counts only), as
    SQL databases do by default; otherwise they come first, as in Spark.
    """
    if frame not in ("range", "rows"):
        raise ValueError("frame must be 'range' or 'rows'")
    # The group is one struct column and a NULL order value gets a sentinel chunk
    # at the end it sorts to, so the carry joins back on plain, never-NULL keys
    # (struct equality matches NULL fields) laid out exactly as the windows
    # partition the rows: the join adds no shuffle of the rows.
    sentinel = F.lit(2**63 - 1 if nulls_last and not at_or_after else -(2**63)).cast("long")
    x = (
        df.withColumn("_grp", F.struct(*[F.col(c) for c in by]))
        .withColumn("_chunk", F.coalesce(F.floor(F.col(order_col) / F.lit(chunk_size)).cast("long"), sentinel))
        .withColumn("_flag", F.when(flag, F.lit(1)).otherwise(F.lit(0)).cast("long"))
    )
    per_chunk = x.groupBy("_grp", "_chunk").agg(F.sum("_flag").alias("_chunk_flags"))
    chunk_order = F.col("_chunk").desc() if at_or_after else F.col("_chunk").asc()
    before = Window.partitionBy("_grp").orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select("_grp", "_chunk", F.coalesce(F.sum("_chunk_flags").over(before), F.lit(0)).alias("_carry"))

    def directed(c: str) -> Column:
        if at_or_after:
            return F.col(c).desc()
        return F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc()

    inner_w = Window.partitionBy("_grp", "_chunk")
    if frame == "range":
        inner_w = inner_w.orderBy(directed(order_col)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        inner_w = inner_w.orderBy(directed(order_col), *[directed(c) for c in tie_cols]).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    inner = x.withColumn("_inner", F.sum("_flag").over(inner_w))
    return (
        inner.join(carry, ["_grp", "_chunk"])
        .withColumn(out_col, (F.col("_inner") + F.col("_carry")).cast("long"))
        .drop("_grp", "_chunk", "_flag", "_inner", "_carry")
    )


def previous_row(
    df: DataFrame, by: Sequence[str], order_cols: Sequence[str], carry: Sequence[str], out_col: str = "previous", chunk_size: int = TEN_MINUTES_MS
) -> DataFrame:
    """Add ``out_col``: a struct of the ``carry`` columns of the row just before
    each row in its group, NULL for the group's first row.

    ``order_cols`` must order the rows of a group without ties. The first of
    them is a timestamp or epoch milliseconds, and rows are chunked by it: a row
    finds its predecessor in its own chunk, the first row of a chunk in a table
    with the last row of each earlier chunk.
    """
    first = F.col(order_cols[0])
    if df.schema[order_cols[0]].dataType.typeName().startswith("timestamp"):
        first = F.unix_millis(first)
    chunk = F.coalesce(F.floor(first / F.lit(chunk_size)).cast("long"), F.lit(-(2**63)).cast("long"))
    x = df.withColumns({"_grp": F.struct(*by), "_chunk": chunk, "_row": F.struct(*carry)})
    order = [F.col(c).alias(f"_ord{i}") for i, c in enumerate(order_cols)]
    last = x.groupBy("_grp", "_chunk").agg(F.max(F.struct(*order, "_row")).getField("_row").alias("_last"))
    earlier = last.select("_grp", "_chunk", F.lag("_last").over(Window.partitionBy("_grp").orderBy("_chunk")).alias("_earlier"))
    inside = F.lag("_row").over(Window.partitionBy("_grp", "_chunk").orderBy(*order_cols))
    joined = x.withColumn("_inside", inside).join(earlier, ["_grp", "_chunk"])
    return joined.withColumn(out_col, F.coalesce("_inside", "_earlier")).drop("_grp", "_chunk", "_row", "_inside", "_earlier")

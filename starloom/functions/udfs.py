"""Caller-supplied Python functions as columns and as SQL functions.

Native functions are always preferred; these helpers exist for logic the
caller brings. Scalar functions run Arrow-batched (``useArrow=True``), and
vectorised pandas functions through ``pandas_udf``; both keep the rest of the
plan in generated code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def python_column(f: Callable, return_type: T.DataType | str) -> Callable:
    """Wrap a per-value Python function as a column function, Arrow-batched."""
    return F.udf(f, return_type, useArrow=True)


def pandas_column(f: Callable, return_type: T.DataType | str) -> Callable:
    """Wrap a Series-to-Series pandas function as a vectorised column function."""
    return F.pandas_udf(f, return_type)


def register_sql_function(spark: SparkSession, name: str, f: Callable, return_type: T.DataType | str) -> None:
    """Make a Python function callable from SQL under ``name``, with a declared return type."""
    spark.udf.register(name, F.udf(f, return_type, useArrow=True))

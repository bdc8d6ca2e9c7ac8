"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Each module holds one
operator, which takes and returns DataFrames, and a thin ``*_query(spark,
tables_dir)`` function that applies it to the whole ``documents`` table.
"""

from __future__ import annotations


def unused_names(taken: list[str], *names: str) -> list[str]:
    """``names``, with as many further underscores in front as it takes to clash with none of ``taken``."""
    held, prefix = {c.lower() for c in taken}, ""
    while any((prefix + n).lower() in held for n in names):
        prefix += "_"
    return [prefix + n for n in names]

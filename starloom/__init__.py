"""starloom: raw files to trustworthy analytical tables, as Spark DataFrame jobs.

The package is a library of plain functions: DataFrames and column names in,
DataFrames out. Spark plans and runs everything; nothing passes through the
driver except small, bounded results (counts per check, offsets per bucket).

Layout
------
``sources``    readers and writers for JSON, CSV, TSV, text, Parquet and tables
``functions``  column expressions: time parts, keys, lists, parsing, text
``operators``  generic operators: dedup, upsert, dense keys, checks, joins,
               windows, normalisation, graph components, layout
``plans``      the domain jobs built from those operators
``streaming``  incremental file ingest with Structured Streaming
"""

__all__ = ["session"]

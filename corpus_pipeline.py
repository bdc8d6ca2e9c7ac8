"""From raw documents to packed training sequences, in five written stages.

Each stage works on all documents that the one before it kept. Its result is
written as Parquet to the session's shared work folder and read back, so a lost
executor costs at most one stage's tasks and no plan spans two stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.byte_bpe import vocabulary_path
from starloom.llm.exact_dedup import drop_copies
from starloom.llm.jaccard_join import drop_similar
from starloom.llm.personal_data import mask_personal_data
from starloom.llm.site_quality import rate_quality
from starloom.llm.vector_packing import pack_texts
from starloom.session import drop_work_dir, new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than bad, by their text and their source."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return rate_quality(docs, labels, "source", "lang").where("quality >= 0.5").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return drop_copies(docs)


def keep_one_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by sharing four fifths of their five-word shingles."""
    return drop_similar(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048, one row per piece of a document."""
    return pack_texts(docs, vocabulary_path(), ["doc_id"])


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_copy),
    ("similar texts", keep_one_similar),
    ("personal data", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; only the last result stays in the work folder."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        if before:
            drop_work_dir(spark, before)
        docs, before = spark.read.parquet(folder), folder
    return docs

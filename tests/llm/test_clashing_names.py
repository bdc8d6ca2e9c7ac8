"""Columns of the caller's that are named like those the operators work with."""

from starloom.llm.exact_dedup import drop_copies
from starloom.llm.jaccard_join import drop_similar
from starloom.llm.personal_data import mask_personal_data
from starloom.llm.site_quality import rate_quality


def test_columns_of_the_caller_stay(spark):
    names = ["_key", "_hash", "_sha256", "_n_chars", "_spans", "_site", "_section", "_good", "_N"]
    texts = ["write to ada@example.org today please", "write  to ada@example.org today please", None, "another text entirely, of more words"]  # made up for the test
    frame = spark.createDataFrame([(k, t, *[f"{n}{k}" for n in names]) for k, t in enumerate(texts)], ["doc_id", "text", *names])
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(4)], "doc_id long, quality int, toxic int")
    for out in (drop_copies(frame), drop_similar(frame), mask_personal_data(frame), rate_quality(frame, labels, "_site", "_section").select(*frame.columns)):
        assert out.columns == frame.columns
        rows = out.collect()
        assert len(rows) >= 3 and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)

import hashlib
import re
from collections import defaultdict

from starloom.llm.exact_dedup import copy_groups, copy_groups_query, drop_copies


def expected_groups(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), key is None, key))
    out = set()
    for content, members in groups.items():
        best = min(members, key=lambda m: (m[0], m[1], m[2] or 0))
        for m in members:
            out.add((m[2], best[2], len(members), m == best, hashlib.sha256(content.encode()).hexdigest()))
    return out


def test_groups_on_odd_rows(spark):
    rows = [(5, "a b"), (3, "ab"), (4, "a\tb"), (9, None), (8, ""), (7, " \n"), (None, "ab "), (None, "z"), (2, "q"), (2, "q"), (2, "other"), (1, "x "), (6, "x")]
    rows += [(100 + k, "same text " * 500) for k in range(300)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, kept int")
    got = copy_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(got) == len(rows) - 1 and {tuple(r) for r in got} == expected_groups(rows)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    kept = {(key, sha) for key, _, _, stays, sha in expected_groups(rows) if stays}
    digest = lambda t: hashlib.sha256(re.sub(r"[ \t-\r]", "", t or "").encode()).hexdigest()
    left = left.collect()
    assert {(r.doc_id, digest(r.text)) for r in left} == kept and len(left) == len(kept)
    assert copy_groups(docs.limit(0)).count() == drop_copies(docs.limit(0)).count() == 0


def test_documents(spark, sf_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    assert {tuple(r) for r in copy_groups_query(spark, sf_dir).collect()} == expected_groups(rows)

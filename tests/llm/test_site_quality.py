import math
import random
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from starloom.llm.site_quality import rate_quality, site_quality_query

from tests.conftest import data_dir


def test_held_out_labels(spark):
    """Half of the labels are kept from the model; it must tell good from bad among them."""
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    truth = labels.where(unseen).select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    rated = rate_quality(docs, labels.where(~unseen), "source", "lang").join(truth, "doc_id")
    count = {(r.good, r.kept): r["count"] for r in rated.groupBy("good", (F.col("quality") >= 0.5).alias("kept")).count().collect()}
    assert count[True, True] > 0.98 * (count[True, True] + count.get((True, False), 0))
    assert count[False, False] > 0.85 * (count[False, False] + count.get((False, True), 0))


def test_sites_draw_sparse_sections_towards_them(spark):
    random.seed(1)
    word = lambda: random.choice("the of and when where house tree river stone light".split())
    good = lambda: " ".join(word() for _ in range(80)) + "."
    bad = lambda: " ".join(word().upper() + "!!" for _ in range(80))  # made up for the test
    rows, labels = [], []
    for k in range(800):
        site = ("clean", "junk")[k % 2]
        fine = random.random() < (0.95, 0.1)[k % 2]
        rows.append((k, good() if fine else bad(), site, f"{site}{k % 3}"))
        labels.append((k, int(fine), 0))
    rows += [(900, None, None, None), (901, "", "junk", "new"), (902, good(), "junk", "sparse"), (903, good(), "clean", "sparse"), (903, good(), "clean", "sparse")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, host string, path string, quality double")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    out = rate_quality(docs, known, "host", "path").collect()
    assert len(out) == len(rows)
    by_id = {r.doc_id: r for r in out}
    assert by_id[902].section_share < 0.5 < by_id[903].section_share
    assert sum((by_id[k].quality >= 0.5) == bool(fine) for k, fine, _ in labels) > 0.97 * len(labels)
    one_class = rate_quality(docs, known.where("quality = 1"), "host", "path")
    assert {r.quality for r in one_class.collect()} == {1.0}
    assert rate_quality(docs.limit(0), known, "host", "path").count() == 0


def test_documents(spark, sf_dir):
    rated = site_quality_query(spark, sf_dir)
    assert rated.count() == spark.read.parquet(f"{sf_dir}/documents.parquet").count()


def plain_shares(rows):
    """Shares of good documents in the other documents of each one's section, drawn to the site's and the table's."""
    chance = [1 / (1 + math.exp(-r.evidence)) for r in rows]
    whole = sum(chance) / len(chance)

    def totals(name):
        found = defaultdict(lambda: [0.0, 0])
        for r, c in zip(rows, chance, strict=True):
            found[name(r)][0] += c
            found[name(r)][1] += 1
        return found

    def pull(groups, above):
        inside = sum(n * above(g) * (1 - above(g)) for g, (_, n) in groups.items()) / len(rows)
        between = sum(n * (good / n - above(g)) ** 2 for g, (good, n) in groups.items()) / len(rows)
        return min(max(inside / max(between - inside * len(groups) / len(rows), 1e-9) - 1, 1), 1e6)

    sites, sections = totals(lambda r: r.source), totals(lambda r: (r.source, r.lang))
    k = pull(sites, lambda _: whole)
    drawn = {s: (good + k * whole) / (n + k) for s, (good, n) in sites.items()}
    k = pull(sections, lambda g: drawn[g[0]])
    of = lambda r, c: (sections[r.source, r.lang][0] - c + k * drawn[r.source]) / (sections[r.source, r.lang][1] - 1 + k)
    return whole, [of(r, c) for r, c in zip(rows, chance, strict=True)]


def test_shares_equal_the_plain_formula(spark, sf_dir):
    rows = site_quality_query(spark, sf_dir).collect()
    whole, shares = plain_shares(rows)
    odds = lambda share: math.log(min(max(share, 0.001), 0.999) / (1 - min(max(share, 0.001), 0.999)))
    for r, share in zip(rows, shares, strict=True):
        assert r.section_share == pytest.approx(share)
        assert r.quality == pytest.approx(1 / (1 + math.exp(-(r.evidence + odds(share) - odds(whole)))), abs=1e-9)

import random
import re

from starloom.llm.license_scan import PHRASES, TEMPLATES, LicenceAutomaton, licence_notices_query, scan_licences, words_of


def phrase_places(text):
    """Every place of every phrase, by comparing word lists."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    found = [
        (label, k) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(found)


def test_matching_statistics_equal_brute_force():
    automaton = LicenceAutomaton([("a", "x y x y z"), ("b", "y x x z y x"), ("c", "z z y")], {"x y": "p", "y x": "q"})
    number = {"x": 0, "y": 1, "z": 2}
    texts = [[number[w] for w in t.split()] for t in ("x y x y z", "y x x z y x", "z z y", "x y", "y x")]
    inside = lambda part: any(part == t[k : k + len(part)] for t in texts for k in range(len(t)))
    random.seed(3)
    for _ in range(300):
        run = random.choices(range(3), k=12)
        phrases, matches = automaton.stream(run, 0)
        assert sorted(phrases) == sorted([("p", k) for k in range(11) if run[k : k + 2] == [0, 1]] + [("q", k) for k in range(11) if run[k : k + 2] == [1, 0]])
        for end, length, _ in matches:
            best = max(n for n in range(end + 1) if inside(run[end - n : end]))
            assert length == best


def test_phrases_and_spans(spark):
    mit = TEMPLATES[2][1]
    changed = " ".join(w for k, w in enumerate(mit.split()) if k % 9)  # a grant with words left out
    texts = [None, "", "so cc by cc BY-nc. ALL rights reserved!", "é all\nrights reserved all rights", mit, changed, "general public licenseé", "of the software and the of"]
    texts += ["word " * 40000 + "All rights reserved"]
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    out = {r.doc_id: r for r in scan_licences(docs).collect()}
    for k, text in enumerate(texts):
        assert (out[k].n_words, sorted(map(tuple, out[k].phrases))) == phrase_places(text)
    assert [out[k].spans for k in (0, 1, 7)] == [[], [], []]
    assert out[4].spans[0] == ("mit", 0, len(words_of(mit)) - 1, 1.0)
    assert out[5].spans[0].label == "mit" and 0.6 <= out[5].spans[0].covered < 1
    assert scan_licences(docs.limit(0)).count() == 0


def test_documents(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = licence_notices_query(spark, sf_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, found = phrase_places(texts[r.doc_id])
        assert (r.n_words, r.n_base) == (n_words, len(found))
        assert r.base_labels == ",".join(sorted({label for label, _ in found}))
        assert {*r.base_labels.split(",")} <= {*r.labels.split(","), ""} and 0 <= r.score <= 1
        assert (r.first_word, r.last_word) == ((min(w for _, w in found), max(w for _, w in found)) if found else (None, None))
        assert ("MIT License" in texts[r.doc_id]) == ("mit" in r.labels.split(","))


def test_similar_notices_are_told_apart(spark):
    texts = {
        "Licensed under the BSD License.": "bsd",
        "The album was released under the name Harbour, licensed under the usual terms.": "",
        "Licensed under the MIT License, see below": "mit",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "lgpl",
    }
    frame = spark.createDataFrame([(k,) for k in texts], "text string").selectExpr("text AS name", "text")
    assert {r.name: ",".join(sorted({s.label for s in r.spans})) for r in scan_licences(frame).collect()} == texts


def test_phrase_of_one_word(spark):
    frame = spark.createDataFrame([("a copyleft work",)], "text string")
    assert scan_licences(frame, phrases={"copyleft": "left"}).first().phrases == [("left", 1)]

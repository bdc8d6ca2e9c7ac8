import random
from collections import Counter, defaultdict

import pytest

from starloom.llm.spelling_variants import group_spellings, letter_runs, lower_ascii


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_groups(words, least_length, least_count, times):
    """The same answer by comparing all words that agree when a letter is left out."""
    count = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= least_length and n >= least_count}
    out, alike = {}, defaultdict(set)
    left_out = lambda w: {w, *(w[:k] + w[k + 1 :] for k in range(len(w)))}
    for w in count:
        for short in left_out(w):
            alike[short].add(w)
    for w, n in count.items():
        near = [x for x in set().union(*(alike[short] for short in left_out(w))) if one_edit(w, x)]
        best = min(near, key=lambda x: (-count[x], x), default=None)
        form = best if best and count[best] >= times * n else None
        out[w] = [n, len(near), form, count[form] if form else None]
    for w in out:
        root = w
        while out[root][2]:
            root = out[root][2]
        out[w].append(root)
    return {w: tuple(v) for w, v in out.items()}


def grouped(frame, **options):
    rows = group_spellings(frame, **options).collect()
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("filter_bytes", [64 << 20, 64])  # tiny filters let nearly everything through
def test_groups_match_comparison_of_all_words(spark, filter_bytes):
    rng = random.Random(7)
    words = []
    for _ in range(60):  # words made up for the test, with variants of variants
        word = "".join(rng.choice("abcdéÀ") for _ in range(rng.randint(3, 9)))
        n = rng.choice([400, 60, 9])
        while n >= 1:
            words += [word] * n
            n //= rng.choice([10, 12, 5])
            k = rng.randrange(len(word))
            word = rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice("abxß") + word[k:], word[:k] + rng.choice("abzÿ") + word[k + 1 :]]) or "a"
    words += [None, "", "日本語日本", "日本語日本", "日本語日木", "日本語日木", "a" * 70, "a" * 70, "a" * 69, "a" * 69, "x𝒳xxx", "x𝒳xxx", "xxxxx", "xxxxx"]
    frame = spark.createDataFrame([(w, 1) for w in words], "token string, n int").repartition(3)
    expected = plain_groups(words, 3, 2, 10)
    assert any(v[4] != (v[2] or k) for k, v in expected.items())  # some chains have two links
    assert grouped(frame, word="token", least_length=3, filter_bytes=filter_bytes) == expected


def test_empty_tables(spark):
    frame = spark.createDataFrame([(None,), ("alone",)], "word string")
    assert grouped(frame) == {}
    assert grouped(frame, least_length=1, least_count=1) == {"alone": (1, 0, None, None, "alone")}


def test_runs_of_letters(spark):
    rows = [(1, "Élan-vital ÉCOLEécole x×y, abcdefg1hijklmn"), (2, None), (3, ""), (4, "z" * 300_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = letter_runs(frame)
    assert sorted((r.doc_id, r.run) for r in got.collect()) == [(1, "abcdefg"), (1, "hijklmn"), (1, "ÉCOLEécole"), (4, "z" * 300_000)]
    lower = got.where("doc_id = 1").select(lower_ascii(got["run"]).alias("run"))
    assert "Écoleécole" in {r.run for r in lower.collect()}

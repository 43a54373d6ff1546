"""Spelling variants against a comparison of all pairs of made-up words."""

import numpy as np

from sluice.llm import spelling
from sluice.llm.spelling import long_words, spelling_variants


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts, least_letters, least_occurrences):
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_occurrences}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, n, len(near[w]), form[w], form[w] and words[form[w]], root))
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    words = {"".join(rng.choice(list("abé"), int(n))) for n in rng.integers(1, 8, 400)} | {"x" * 5000, "x" * 5001}
    counts = {w: int(5 ** rng.uniform(0, 4.5)) for w in words}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 9
    table = spark.createDataFrame(rows, "word string").repartition(3)
    found = {tuple(r[c] for c in ("word", "n", "n_near", "form", "form_n", "root"))
             for r in spelling_variants(table, 3, 2).collect()}
    assert found == expected(counts, 3, 2)
    monkeypatch.setattr(spelling, "MAX_BLOCKS", 4)  # a filter that holds nearly everything changes nothing
    assert {r["word"]: r["n_near"] for r in spelling_variants(table, 3, 2).collect()} == {r[0]: r[2] for r in found}


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Ünder-STANDING naïveté's x abcdef1ABCDEFG ÉCOLES"), (2, None), (3, "")],
                                 "doc_id long, text string")
    assert [r["word"] for r in long_words(docs).collect()] == ["standing", "naïveté", "abcdef", "abcdefg", "École".upper().replace("COLE", "cole") + "s"]
    assert spelling_variants(long_words(docs.limit(0))).collect() == []

"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from tidepool.llm.spelling import group_variants, near_words


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    return any(a[:i] + b[i] + a[i + (len(a) == len(b)):] == b for i in range(len(b)))


def _words() -> dict[str, int]:
    """Made-up words of few letters, so that many are one edit apart, with long ones and accents among them."""
    rng = random.Random(9)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(0, 8))): rng.choice([1, 2, 9, 10, 100, 1000]) for _ in range(250)}
    tail = "xyz" * 30
    return words | {tail: 5, tail + "q": 50, "q" + tail: 700, tail[:40] + "é" + tail[41:]: 3, tail[:-1]: 50, "solitary": 1}


@pytest.mark.parametrize("depth", [48, 3])
def test_variants_equal_a_comparison_of_all_pairs(spark, depth):
    words = _words()
    near = {a: [b for b in words if _one_edit(a, b)] for a in words}
    form = {}
    for a, found in near.items():
        best = min(found, key=lambda b: (-words[b], b.encode()), default=None)
        form[a] = best if best is not None and words[best] >= 10 * words[a] else None

    def root(a: str) -> str:
        return a if form[a] is None else root(form[a])

    expected = {(a, form[a], root(a), n, len(near[a]), None if form[a] is None else words[form[a]]) for a, n in words.items()}
    rows = [*words.items(), (None, 4)]
    found = group_variants(spark.createDataFrame([(w, n, "clash") for w, n in rows], "word string, n long, form string"), depth=depth)
    assert {tuple(r) for r in found.collect()} == expected


def test_counts_of_repeated_words_add_up_and_empty_tables_give_nothing(spark):
    rows = [("colour", 5), ("colour", 6), ("colours", 1)]
    found = group_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert {tuple(r) for r in found} == {("colour", None, "colour", 11, 1, None), ("colours", "colour", "colour", 1, 1, 11)}
    assert group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_of_different_lengths_find_each_other_both_ways(spark):
    words = ["heather", "heathery", "rotation", "rotations", "notation", "breathing", "breathings"]
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {tuple(r) for r in found.collect()} == {(a, b) for a in words for b in words if _one_edit(a, b)}
    inner = ["aheiten", "aheitein"]  # made up: the longer word has one letter more inside
    assert {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in inner], "word string")).collect()} == {tuple(inner), tuple(inner[::-1])}

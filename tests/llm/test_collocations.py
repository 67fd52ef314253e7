"""Phrase counts and collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidepool.llm.collocations import compact_paths, count_phrases, find_collocations


def _texts() -> list[tuple[int | None, str | None, str | None]]:
    """Made-up texts of few words, with set phrases, odd white space, capitals and rows without text or language."""
    rng = random.Random(3)
    words = ["the", "of", "élan", "vital", "new", "york", "city", "a", "ß", "to&&"]
    rows = []
    for i in range(150):
        text = "".join(rng.choice([*words, "New York City", "the élan vital", "of  the"]) + rng.choice([" ", " ", " ", "\t", ", ", ". ", "\n", " ; "])
                       for _ in range(rng.randrange(30)))
        rows.append((i, text, rng.choice(["en", "fr", None])))
    return [*rows, (None, None, None), (900, "", "en"), (901, " ,.\n", "de"), (902, "solo", "de"), rows[4], rows[4]]


def _expected(rows, min_count: int, longest: int, top: int) -> tuple[dict, dict]:
    counts: dict[str, Counter] = {}
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            found = counts.setdefault(lang or "und", Counter())
            found.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    best = {}
    for lang, f in counts.items():
        rows = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        for p, a in candidates.items():
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            inside = (b for q, b in candidates.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))))
            if all(100 * b < 50 * a for b in inside):
                rows.append((score, a, " ".join(p), f[p[:k]], f[p[k:]]))
        rows.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        n = sum(c for p, c in f.items() if len(p) == 1)
        best |= {(lang, i + 1): (p, a, left, right, n, score) for i, (score, a, p, left, right) in enumerate(rows[:top])}
    return counts, best


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_counts_and_ranking_equal_a_plain_count(spark, longest):
    rows = _texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, phrase int").repartition(4)
    counted = count_phrases(docs, longest, min_count=10, bucket_bytes=1000)
    counts, best = _expected(rows, 10, longest, 15)
    got = {(r["lang"], r["phrase"]): r["n"] for r in counted.collect()}
    assert got == {(lang, " ".join(p)): n for lang, f in counts.items() for p, n in f.items() if n >= 10} | {
        (lang, None): sum(n for p, n in f.items() if len(p) == 1) for lang, f in counts.items() if f}
    found = find_collocations(counted, longest, top=15).collect()
    assert {(r["lang"], r["rank"]): tuple(r)[2:] for r in found} == best


def test_an_empty_table_has_no_phrases(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert find_collocations(count_phrases(docs)).collect() == []


def test_passages_without_branches_are_compacted(spark):
    """Made-up lines: one passage of seven words in changing surroundings, and one that repeats itself."""
    rows = [(f"w{i} once upon a time there was nothing v{i}", "en") for i in range(12)] + [("x y z x y z x y z", "de")] * 12
    counted = count_phrases(spark.createDataFrame(rows, "text string, lang string"))
    found = {r["passage"]: (r["lang"], r["n_words"], r["n"], len(r["phrases"])) for r in compact_paths(counted).collect()}
    assert found == {"once upon a time there was nothing": ("en", 7, 12, 5), "y z x y": ("de", 4, 24, 2)}
    assert compact_paths(counted.where("lang = 'fr'")).collect() == []

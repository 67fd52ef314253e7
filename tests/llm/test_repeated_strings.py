"""Repeated strings against a count of every string of the least length."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tidepool.llm.repeated_strings import drop_repeated_strings, find_repeats, maximal_repeats, prefix_intervals, repeated_reach

LEAST = 20


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts that share passages, whole copies, periodic stretches and odd rows."""
    rng = random.Random(5)

    def prose(n: int) -> str:
        return "".join(rng.choice("abcdé ") for _ in range(n))

    shared = [prose(rng.choice([19, 20, 25, 60, 200])) for _ in range(8)]
    rows = [(i, prose(rng.randrange(60)) + rng.choice(shared) + prose(rng.randrange(30)) + rng.choice(shared)[rng.randrange(15):])
            for i in range(80)]
    rows += [(100, rows[3][1]), (101, rows[3][1]), (102, rows[3][1]), rows[5], rows[5]]
    rows += [(110, "x" * 300), (111, "ab" * 40), (112, None), (113, ""), (None, shared[4] + "!"), (None, None), (114, "short")]
    return rows


def _expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    raw = [(text or "").encode() for _, text in rows]
    counts = Counter(t[i:i + LEAST] for t in raw for i in range(len(t) - LEAST + 1))
    out = []
    for (doc, _), text in zip(rows, raw):
        gone = [False] * len(text)
        for i in range(len(text) - LEAST + 1):
            if counts[text[i:i + LEAST]] > 1:
                gone[i:i + LEAST] = [True] * LEAST
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((doc, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("group_rows", [20_000, 2])
def test_removal_equals_a_count_of_every_string(spark, group_rows):
    rows = _texts()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, kept string").repartition(5)
    found = drop_repeated_strings(docs, LEAST, group_rows).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted(((*r[:4], bytes(r[4])) for r in found), key=str) == _expected(rows)


def test_repeats_come_with_all_their_places(spark):
    passage = " one passage of more than twenty bytes"
    texts = {i: f"{i}{chr(97 + i)}{passage}{i}" for i in range(4)}
    docs = spark.createDataFrame([*texts.items(), (9, "nothing of that kind at all")], "doc_id long, text string")
    found = find_repeats(docs, LEAST).distinct().collect()
    assert {r["n_places"] for r in found} == {4}
    assert len({bytes(r["row_key"]) for r in found}) == 4
    assert len({(r["begin"], r["length"]) for r in found}) == len({r["repeat"] for r in found}) == len(found) / 4
    assert {i for r in found for i in range(r["begin"], r["begin"] + r["length"])} == set(range(2, 2 + len(passage)))


def test_an_empty_table_has_no_repeats(spark):
    assert drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_the_interval_tree_nests():
    words = sorted(["ana", "anana", "banana", "na", "nana"])
    common = [len(a) if b.startswith(a) else 0 for a, b in zip(words, words[1:])]
    assert sorted(prefix_intervals(common)) == [(0, 0, 5), (2, 3, 5), (3, 0, 2)]


def test_only_strings_that_differ_on_both_sides_are_maximal():
    before, after = [b"xab", b"yab", b"zab"], [b"cdef1", b"cdef2", b"cd"]
    found = {(tuple(sorted(m)), left, right) for m, left, right in maximal_repeats(before, after, [1, 1, 1], 4)}
    assert found == {((0, 1), 2, 4), ((0, 1, 2), 2, 2)}


def test_nested_repeats_are_merged_to_one_stretch_per_member():
    # Made-up members of which each shares a longer beginning with the next than with the others.
    after = [b"x" * i + b"y" * (60 - i) for i in range(4, 50)]
    before = [b"ab"] * len(after)
    copies = [1] * len(after)
    listed = list(maximal_repeats(before, after, copies, 6))
    assert sum(len(members) for members, _, _ in listed) > 20 * len(after)
    assert repeated_reach(before, after, copies, 6) == {
        i: (2, max(right for members, _, right in listed if i in members)) for i in range(len(after))}


def test_bytes_far_from_each_other_are_reached_through_different_repeats():
    before, after = [b"12345", b"x2345", b"y9995"], [b"abcde", b"azzzz", b"abcdz"]
    assert repeated_reach(before, after, [1, 1, 1], 5) == {0: (4, 4), 1: (4, 1), 2: (1, 4)}

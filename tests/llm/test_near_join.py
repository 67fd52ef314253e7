"""Links between similar texts against all pairs compared. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.test_embedding_dedup import brute_force_components
from tidepool.llm.near_join import count_runs, link_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    words = WORD.findall(text or "")
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def similar(a, b):
    return bool(a and b) and len(a & b) >= 0.8 * len(a | b) - 1e-9


def made_up_texts():
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(10**5)}"
    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(60):
        base = [word() for _ in range(rng.choice([1, 3, 30, 120, 400]))] + (passage if rng.random() < 0.4 else [])
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n"]).join(copy))
    hot = [word() for _ in range(150)]
    for _ in range(120):
        copy = list(hot)
        copy[rng.randrange(150)] = word()
        texts.append(" ".join(copy))
    texts += [texts[-1]] * 40 + [texts[0], None, None, "", "", " \n", "short", "short", "two words", "a " * 3000, "a " * 2999]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("sizes", [{}, {"bucket_rows": 20, "block_rows": 30}])
def test_links_equal_all_pairs(spark, sizes):
    rows = [(7 * i + 3, text) for i, text in enumerate(made_up_texts())]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows] + [(None, rows[0][1], "x", "y")], "doc_id long, text string, version string, copies string")
    found = link_texts(docs, recall=0.99999, **sizes).collect()
    sets = [(i, shingle_set(text)) for i, text in rows]
    links = [(a[0], b[0]) for n, a in enumerate(sets) for b in sets[:n] if similar(a[1], b[1])]
    lowest = brute_force_components([i for i, _ in rows], links)
    counts = dict.fromkeys(lowest, 0)
    for a, b in links:
        counts[a] += 1
        counts[b] += 1
    expected = {i: (lowest[i], counts[i], lowest[i] == i) for i in lowest} | {None: (None, 0, True)}
    assert {r["doc_id"]: (r["class_id"], r["n_links"], r["kept"]) for r in found} == expected
    assert len(found) == len(rows) + 1


def test_no_texts(spark):
    assert link_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_more_recall_takes_more_runs():
    assert count_runs(0.8, 0.9, 6) < count_runs(0.8, 0.999, 6) < count_runs(0.7, 0.999, 6) < 60

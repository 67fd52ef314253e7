"""The quality classifier against a plain version of its ratios and its fit. All texts are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tidepool.llm.quality_classifier import BUCKETS, fit, score_texts, text_features, train


def _labelled(n: int, seed: int = 1) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    good, bad = ["river", "stone", "harbour", "evening", "letter"], ["$$$", "BUY!!", "click", "WIN", "click"]
    return [(i, " ".join(rng.choice(good if i % 3 else bad) if rng.random() < 0.7 else rng.choice(["the", "of", "a"]) for _ in range(25)), int(i % 3 > 0))
            for i in range(n)]


def test_features_are_sets_per_text():
    column = pa.array(["one two one two", None, "", "one two one two", "two"])
    buckets, offsets = text_features(column)
    rows = [buckets[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    assert rows[1] == rows[2] == []
    assert rows[0] == rows[3] == sorted(set(rows[0]))
    assert set(rows[4]) & set(rows[0])


def test_fit_equals_a_plain_version():
    """The same model, the hinge loss minimised by small steps down the gradient of its primal form instead."""
    rows = [({*random.Random(i).sample(range(12), 4), 20 + i % 3 % 2}, int(i % 3 > 0)) for i in range(30)]
    model = fit([(np.array(sorted(found), dtype=np.int32), label) for found, label in rows], epochs=2000)
    counts = [[1.0] * BUCKETS, [1.0] * BUCKETS]
    for found, label in rows:
        for bucket in found:
            counts[label][bucket] += 1
    totals = [sum(c) for c in counts]
    ratio = {b: math.log(counts[1][b] / totals[1]) - math.log(counts[0][b] / totals[0]) for b in range(24)}
    assert np.allclose([model.squares[b] for b in ratio], [r * r for r in ratio.values()], atol=1e-5)
    n = [sum(label == k for _, label in rows) for k in (0, 1)]
    vectors = np.zeros((len(rows), 25))
    for i, (found, _) in enumerate(rows):
        length = math.sqrt(sum(ratio[b] ** 2 for b in found))
        vectors[i, [*found, 24]] = [*(ratio[b] / length for b in found), 1.0]
    signs = np.array([1.0 if label else -1.0 for _, label in rows])
    costs = np.array([len(rows) / (2.0 * n[label]) for _, label in rows])

    def loss(weights: np.ndarray) -> float:
        return float(weights @ weights / 2 + costs @ np.maximum(0, 1 - signs * (vectors @ weights)))

    weights, best = np.zeros(25), math.inf
    for step in range(1, 20_000):
        weights = weights - (weights - vectors.T @ (costs * signs * (signs * (vectors @ weights) < 1))) / step
        best = min(best, loss(weights))
    fitted = np.array([*(model.weights[b] / ratio[b] if ratio[b] else 0.0 for b in range(24)), model.intercept])
    assert loss(fitted) <= best * 1.01


@pytest.mark.parametrize(("labels", "expected"), [([1, 1], True), ([0, 0], False), ([], True)])
def test_with_one_label_or_none_all_texts_get_that_label(spark, labels, expected):
    docs = spark.createDataFrame([(0, "some words"), (1, "other words"), (2, None)], "doc_id long, text string")
    model = train(docs, spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int"))
    assert [r["score"] >= 0.5 for r in score_texts(docs, model).collect()] == [expected] * 3


def test_unseen_texts_are_judged_and_odd_rows_get_a_score(spark):
    rows = _labelled(240)
    docs = spark.createDataFrame([(i, text, "clash") for i, text, _ in rows] + [(0, rows[0][1], "clash"), (None, "x", "clash")],
                                 "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(0, 0), (None, 1), (5, None), (7, 3)], "doc_id long, quality int")
    model = train(docs, labels)
    unseen = _labelled(90, seed=2)
    odd = [(1000, None, None), (1001, "", None), (1002, "river stone " * 100_000, 1), (None, "click $$$ BUY!!", 0), (None, "click $$$ BUY!!", 0)]
    found = score_texts(spark.createDataFrame([*unseen, *odd], "doc_id long, text string, score int"), model).collect()
    assert len(found) == len(unseen) + len(odd)
    assert all(0 <= r["score"] <= 1 for r in found)
    held = {text: label for _, text, label in [*unseen, *odd] if label is not None}
    assert all((r["score"] >= 0.5) == held[r["text"]] for r in found if r["text"] in held)
    assert found[-5]["score"] == found[-4]["score"]


def test_the_model_does_not_depend_on_the_order_of_rows(spark):
    rows = _labelled(60)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    one, two = (train(spark.createDataFrame([r[:2] for r in order], "doc_id long, text string").repartition(n), labels)
                for order, n in ((rows, 1), (rows[::-1], 3)))
    assert np.array_equal(one.weights, two.weights) and one.intercept == two.intercept

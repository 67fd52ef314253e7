"""Links between embeddings against all pairs compared. The vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tidepool.llm.components import local_components
from tidepool.llm.embedding_dedup import link_embeddings
from tidepool.operators.graph import connected_components


def brute_force_components(nodes, links):
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


@pytest.mark.parametrize("block_rows", [15, 1000])
def test_links_equal_all_pairs(spark, block_rows):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    x = [b + rng.standard_normal(16) * s for b in base for s in (0, 0.05, 0.1, 0.15)] + [base[0] + rng.standard_normal(16) * 0.04 for _ in range(60)]
    rows = [(1000 - i, v.tolist(), i // 8 % 3) for i, v in enumerate(x)]
    rows += [(2000 + i, x[0].tolist(), 0) for i in range(30)] + [(3000, (x[0] * 7).tolist(), 0), (3001, x[0].tolist(), None)]
    rows += [(4000, None, 0), (4001, [0.0] * 16, 0), (4002, [float("nan")] * 16, 0), (4003, [None] * 16, 0), (4004, [1.0, 2.0], 0),
             (4005, [1.0, 2.0], 0), (4006, [], 0), (4007, [float("inf")] * 16, 0)]
    found = link_embeddings(spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, links string"),
                            block_rows=block_rows, recall=0.99999).collect()
    good = [(i, np.array(v, dtype=float), label) for i, v, label in rows
            if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    links = [(a[0], b[0]) for n, a in enumerate(good) for b in good[:n] if a[2] == b[2] and len(a[1]) == len(b[1])
             and a[1] @ b[1] / np.sqrt((a[1] @ a[1]) * (b[1] @ b[1])) >= 0.98]
    lowest = brute_force_components([r[0] for r in rows], links)
    counts = {r[0]: sum(r[0] in link for link in links) for r in rows}
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
        i: (counts[i], lowest[i], lowest[i] == i) for i in counts}
    assert len(found) == len(rows)


def test_no_vectors(spark):
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_random_graphs(spark):
    rng = np.random.default_rng(1)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 400, size=(250, 2))] + [(i, i + 1) for i in range(500, 560)] + [(7, 7)]
    lowest = brute_force_components({n for link in links for n in link}, links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    linked = {n for a, b in links for n in (a, b) if a != b}
    assert {r["id"]: r["component"] for r in found} == {n: lowest[n] for n in linked}
    a, b = np.array(links).T
    assert local_components(a, b, 600)[sorted(linked)].tolist() == [lowest[n] for n in sorted(linked)]

"""Graph jobs against their DuckDB SQL, plus the PageRank fixture and resume behaviour."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from tidepool.operators import graph as ops
from tidepool.plans import graph_jobs as gj
from tidepool.session import list_children, materialize
from tests.oracle import assert_same, normalized

CASES = [
    ("two_hop_paths", gj.two_hop_paths, gj.TWO_HOP_PATHS_SQL, "end_node bigint, start_node bigint"),
    ("two_hop_path_count", gj.two_hop_path_count, gj.TWO_HOP_PATH_COUNT_SQL, "n_paths bigint"),
    ("node_degrees", gj.node_degrees, gj.NODE_DEGREES_SQL, "node_id bigint, out_degree bigint, in_degree bigint"),
    ("friend_suggestions", gj.friend_suggestions, gj.FRIEND_SUGGESTIONS_SQL,
     "user_id bigint, candidate_id bigint, n_paths bigint"),
    ("friend_circles", gj.friend_circles, gj.FRIEND_CIRCLES_SQL, "user_id bigint, circle_id bigint, circle_size bigint"),
    ("follower_triangles", gj.follower_triangles, gj.FOLLOWER_TRIANGLES_SQL,
     "user_id bigint, n_contacts bigint, n_triangles bigint, clustering double"),
    ("page_bow_tie", gj.page_bow_tie, gj.PAGE_BOW_TIE_SQL,
     "node_id bigint, component_id bigint, component_size bigint, region string"),
    ("edges_to_ranked_graph", gj.edges_to_ranked_graph, gj.EDGES_TO_RANKED_GRAPH_SQL,
     "node_id bigint, rank double, neighbors array<bigint>"),
    ("pagerank_step", gj.pagerank_step, gj.PAGERANK_STEP_SQL, "node_id bigint, rank double, neighbors array<bigint>"),
    ("pagerank", gj.pagerank, gj.PAGERANK_SQL, "node_id bigint, rank double, neighbors array<bigint>"),
    ("follows_pagerank", gj.follows_pagerank, gj.FOLLOWS_PAGERANK_SQL, "node_id bigint, rank double"),
    ("pagerank_top_nodes", gj.pagerank_top_nodes, gj.PAGERANK_TOP_NODES_SQL, "position int, node_id bigint, rank double"),
    ("ranked_graph_text_roundtrip", gj.ranked_graph_text_roundtrip, gj.RANKED_GRAPH_TEXT_ROUNDTRIP_SQL,
     "node_id bigint, rank double, neighbors array<bigint>"),
]


def _schema(s: str) -> str:
    return f"struct<{s.replace(', ', ',').replace(' ', ':')}>"


@pytest.mark.parametrize("name,job,sql,schema", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, which, name, job, sql, schema):
    tables_dir = request.getfixturevalue(which)
    df = job(spark, tables_dir)
    assert df.schema.simpleString() == _schema(schema)
    assert_same(df, tables_dir, sql, digits=9)


def _graph(spark):
    rows = [("a", 0.5, ["b", "b", "c", "d"]), ("b", 0.25, ["a"]), ("c", 0.0, []), ("e", 0.25, ["a"])]
    return spark.createDataFrame(rows, "node_id string, rank double, neighbors array<string>")


def test_pagerank_fixture(spark, scratch):
    one = {r.node_id: r.rank for r in ops.pagerank_step(_graph(spark)).collect()}
    assert one == {"a": 0.5, "b": 0.25, "c": 0.125, "d": 0.125, "e": 0.0}
    two = {r.node_id: (r.rank, r.neighbors) for r in ops.pagerank(_graph(spark), 2, f"{scratch}/pr").collect()}
    assert two == {"a": (0.25, ["b", "b", "c", "d"]), "b": (0.25, ["a"]), "c": (0.125, []),
                   "d": (0.125, []), "e": (0.0, ["a"])}


def test_pagerank_resumes_to_the_same_ranks(spark, small, scratch):
    graph = spark.read.parquet(f"{small}/link_graph.parquet")
    fresh = normalized(ops.pagerank(graph, 6, f"{scratch}/fresh").collect(), 12)
    ops.pagerank(graph, 3, f"{scratch}/stopped")
    assert ops.latest_round(spark, f"{scratch}/stopped")[0] == 3
    # A round that was being written when the run stopped has files but no success marker.
    half = f"{scratch}/stopped/round-0004-00000000dead"
    os.makedirs(half)
    with open(f"{half}/part-00000", "w", encoding="utf-8") as file:
        file.write("1\t0.5\t2")
    resumed = normalized(ops.pagerank(graph, 6, f"{scratch}/stopped").collect(), 12)
    assert resumed == fresh
    # The resumed run keeps its latest round and leaves what the stopped run wrote.
    assert [n[:10] for n in list_children(spark, f"{scratch}/stopped")] == ["round-0003", "round-0004", "round-0006"]


def test_circles_follow_chains_of_mutual_edges_only(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    one_way, loops = [(9, 10), (50, 51), (51, 52), (52, 50)], [(60, 60)]
    edges = spark.createDataFrame(chain * 2 + [(b, a) for a, b in chain] + one_way + loops, "src bigint, dst bigint")
    got = {r.user_id: (r.circle_id, r.circle_size) for r in ops.friend_circles(edges).collect()}
    assert got == {i: (10, 31) for i in range(10, 41)} | {i: (i, 1) for i in (9, 50, 51, 52, 60)}
    assert ops.friend_circles(edges.where("src < 0")).count() == 0


def test_components_of_cycles_chains_and_loops(spark):
    ring = [(i, i % 5 + 1) for i in range(1, 6)]
    chain = [(0, 3), (10, 0), (4, 20), (20, 21), (21, 20), (21, 22)]
    apart = [(30, 31), (31, 30), (40, 40), (10, 41)]
    graph = spark.createDataFrame([(a, [b, b, None]) for a, b in ring + chain + apart] + [(50, None)],
                                  "node_id bigint, neighbors array<bigint>")
    got = {r.node_id: tuple(r)[1:] for r in ops.page_bow_tie(graph).collect()}
    want = {i: (1, 5, "core") for i in range(1, 6)} | {0: (0, 1, "in"), 10: (10, 1, "in")}
    want |= {20: (20, 2, "out"), 21: (20, 2, "out"), 22: (22, 1, "out")}
    want |= {30: (30, 2, "other"), 31: (30, 2, "other")} | {i: (i, 1, "other") for i in (40, 41, 50)}
    assert got == want
    assert ops.page_bow_tie(graph.where("node_id < 0")).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reach_is_close_to_the_exact_number(spark, request, which):
    edges = {tuple(r) for r in spark.read.parquet(f"{request.getfixturevalue(which)}/follows.parquet")
             .select("follower_id", "followee_id").collect()}
    followers = {user: set() for edge in edges for user in edge}
    for follower, author in edges:
        followers[author].add(follower)
    got = {r.user_id: r.reach for r in gj.follower_reach(spark, request.getfixturevalue(which)).collect()}
    assert got.keys() == followers.keys()
    for user in followers:
        reached = {user}
        for _ in range(3):
            reached |= set().union(*(followers[u] for u in reached))
        exact = len(reached) - 1
        assert abs(got[user] - exact) <= 0.1 * exact


def test_two_hop_fixture(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "b"), ("b", "c"), ("b", "a")], "src string, dst string")
    got = sorted(tuple(r) for r in ops.two_hop_paths(edges).collect())
    assert got == sorted([("c", "a"), ("c", "a"), ("a", "a"), ("a", "a"), ("b", "b"), ("b", "b")])
    assert ops.two_hop_path_count(edges).first().n_paths == 6


def test_two_hop_plan_has_no_cartesian_product(spark, small):
    plan = gj.two_hop_paths(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoop" not in plan


def test_edges_to_ranked_graph_keeps_repeats(spark):
    edges = spark.createDataFrame([(1, 3), (1, 2), (1, 3), (2, 2), (4, 1)], "src bigint, dst bigint")
    got = {r.node_id: (r.rank, r.neighbors) for r in ops.edges_to_ranked_graph(edges).collect()}
    assert got == {1: (0.25, [2, 3, 3]), 2: (0.25, [2]), 3: (0.25, []), 4: (0.25, [1])}


def test_degrees_count_self_loops_both_ways(spark):
    edges = spark.createDataFrame([(1, 1), (1, 2), (1, 2)], "src bigint, dst bigint")
    got = {r.node_id: (r.out_degree, r.in_degree) for r in ops.node_degrees(edges).collect()}
    assert got == {1: (3, 1), 2: (0, 2)}
    sugg = ops.friend_suggestions(spark.createDataFrame([(1, 2), (2, 3), (2, 3), (1, 4), (4, 3), (3, 1)],
                                                        "src bigint, dst bigint"))
    assert sorted(tuple(r) for r in sugg.collect()) == [(1, 3, 3), (2, 1, 2), (3, 2, 1), (3, 4, 1), (4, 1, 1)]


def test_suggestions_take_more_tasks_for_more_paths(spark, monkeypatch):
    """A made-up popular account, 0, through which most paths lead."""
    edges = [(a, 0) for a in range(1, 41)] + [(0, c) for c in range(30, 60)] + [(1, 2), (2, 31), (2, 31), (1, 30)]
    df = spark.createDataFrame(edges, "src long, dst long")
    few = ops.friend_suggestions(df).rdd.getNumPartitions()
    monkeypatch.setattr(ops, "_PATHS_PER_TASK", 50)
    found = ops.friend_suggestions(df)
    assert found.rdd.getNumPartitions() > max(few, 20)
    expected = Counter((a, c) for a, b in edges for m, c in edges if m == b and a != c and (a, c) not in edges)
    assert {(r.user_id, r.candidate_id): r.n_paths for r in found.collect()} == expected


def test_labels_spread_without_moving_the_arcs_again(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(ops, "materialize", lambda df, name: rounds.append(
        df._jdf.queryExecution().executedPlan().toString()) or materialize(df, name))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        arcs = materialize(spark.createDataFrame([(1, 2), (2, 3), (3, 4), (7, 8)], "a long, b long"))
        found = ops._spread_lowest(arcs, spark.createDataFrame([(1, 1), (3, 3)], "node_id long, label long")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (4, 1)]
    assert len(rounds) > 3  # the first holds the start, the second is planned before the arcs are in place
    assert not any(re.search(r"hashpartitioning\(a#\d+L?, \d+\), ENSURE_REQUIREMENTS", plan) for plan in rounds[2:])

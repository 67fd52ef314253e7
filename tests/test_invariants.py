"""Laws the results obey whatever the data: symmetry, agreement between forms, sums, and
independence from the partition count."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.operators import flows as flow_ops
from tidepool.operators import graph as graph_ops
from tidepool.operators import state as state_ops
from tidepool.operators import text as text_ops


def _lines(spark, small):
    return spark.read.parquet(f"{small}/text_lines.parquet")


def test_pairs_are_symmetric_and_match_exploded_stripes(spark, small):
    lines = _lines(spark, small)
    pairs = {(r.w1, r.w2): r.n for r in text_ops.cooccurrence_pairs(lines).collect()}
    assert all(pairs[(b, a)] == n for (a, b), n in pairs.items())
    assert all(a != b for a, b in pairs)
    stripes = text_ops.cooccurrence_stripes(lines)
    exploded = {(r.word, r.w2): r.n for r in stripes.select("word", F.explode("stripe").alias("w2", "n")).collect()}
    assert exploded == pairs


def test_merging_stripes_of_two_halves_gives_the_whole(spark, small):
    lines = _lines(spark, small)
    first = lines.where(F.col("line_id") % 2 == 0)
    second = lines.where(F.col("line_id") % 2 == 1)
    halves = text_ops.cooccurrence_stripes(first).unionByName(text_ops.cooccurrence_stripes(second))
    merged = {r.word: r.stripe for r in text_ops.merge_stripes(halves).collect()}
    whole = {r.word: r.stripe for r in text_ops.cooccurrence_stripes(lines).collect()}
    assert merged == whole


def test_relative_frequencies_sum_to_one(spark, small):
    rf = text_ops.relative_frequency(_lines(spark, small))
    sums = rf.groupBy("w1").agg(F.sum("rel_freq").alias("s"), F.max("rel_freq").alias("m")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 and r.m <= 1.0 for r in sums)


def test_port_shares_sum_to_one_hundred(spark, small):
    flows = spark.read.parquet(f"{small}/tcp_flows.parquet")
    rows = flow_ops.port_traffic_summary(flows).collect()
    assert abs(sum(r.pct_flows for r in rows) - 100.0) < 1e-9
    assert abs(sum(r.pct_bytes or 0.0 for r in rows) - 100.0) < 1e-9


def test_pagerank_conserves_rank_without_dangling_nodes(spark, scratch):
    # A made-up graph where every node links somewhere (repeats included).
    rows = [(1, 0.25, [2, 3]), (2, 0.25, [3]), (3, 0.25, [1, 1, 4]), (4, 0.25, [1])]
    graph = spark.createDataFrame(rows, "node_id bigint, rank double, neighbors array<bigint>")
    ranked = graph_ops.pagerank(graph, 5, f"{scratch}/pr").collect()
    assert abs(sum(r.rank for r in ranked) - 1.0) < 1e-12


def test_results_do_not_depend_on_the_partition_count(spark, small):
    lines = _lines(spark, small)
    log = spark.read.parquet(f"{small}/kv_commands.parquet")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                sorted(map(tuple, text_ops.cooccurrence_pairs(lines).collect())),
                sorted(map(tuple, state_ops.running_counters(log).collect()), key=str),
                sorted(map(tuple, state_ops.list_state(log).collect()), key=str),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]

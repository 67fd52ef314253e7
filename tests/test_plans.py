"""Physical-plan properties: pruned scans, no row-at-a-time Python, no Cartesian products,
top-k without a global sort, and partial aggregation before the shuffle."""

from __future__ import annotations

import pytest

from tidepool.operators import text as text_ops
from tidepool.plans import flow_reports as fr
from tidepool.plans import graph_jobs as gj
from tidepool.plans import state_jobs as sj
from tidepool.plans import text_jobs as tj


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


JOBS = [fr.bytes_per_client, fr.top_uploader_largest_flow, fr.port_traffic_summary, fr.flow_overview,
        tj.tokenize_lines, tj.cooccurrence_marginals, tj.cooccurrence_top_neighbors, tj.top_words,
        gj.friend_suggestions, gj.node_degrees, sj.latest_values, sj.hash_state, sj.keyspace_summary]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_rows_or_cartesian_products(spark, small, job):
    plan = _plan(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_flow_scans_read_only_needed_columns(spark, small):
    plan = _plan(fr.bytes_per_client(spark, small))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "unique_bytes_c" in schema and "ip_c" in schema and "fqdn" not in schema and "port_s" not in schema


def test_top_k_uses_take_ordered(spark, small):
    for df in (fr.top_uploaders(spark, small), tj.top_words(spark, small), fr.top_client_server_pairs(spark, small)):
        plan = _optimized(df)
        assert "GlobalLimit" in plan
        physical = df._jdf.queryExecution().sparkPlan().toString()
        assert "TakeOrderedAndProject" in physical


def test_word_count_aggregates_before_the_shuffle(spark, small):
    plan = _plan(text_ops.word_count(spark.read.parquet(f"{small}/text_lines.parquet")))
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Exchange")


def test_top_neighbors_limits_groups_early(spark, small):
    physical = tj.cooccurrence_top_neighbors(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in physical


def test_matrix_rows_are_put_together_without_moving_pairs(spark, small):
    lines = spark.read.parquet(f"{small}/text_lines.parquet")
    merged = text_ops.merge_stripes(text_ops.cooccurrence_stripes(lines, ["source"]).select("word", "stripe"))
    for df in (text_ops.cooccurrence_pairs(lines), text_ops.cooccurrence_stripes(lines), merged):
        assert _plan(df).count("Exchange hashpartitioning") == 2  # lines are spread, then sent to their tokens

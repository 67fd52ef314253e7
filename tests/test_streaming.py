"""Streaming jobs end equal to their batch reports, also when stopped and restarted midway."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from tidepool.operators import state as state_ops
from tidepool.plans import flow_reports as fr
from tidepool.plans import state_jobs as sj
from tidepool.plans import stream_jobs as st
from tidepool.plans import text_jobs as tj
from tidepool.streaming import jobs
from tests.oracle import assert_same, normalized

CASES = [
    ("streaming_word_count", st.streaming_word_count, tj.WORD_COUNT_SQL),
    ("streaming_connections_per_client", st.streaming_connections_per_client, fr.CONNECTIONS_PER_CLIENT_SQL),
    ("streaming_hourly_client_bytes", st.streaming_hourly_client_bytes, fr.HOURLY_CLIENT_TRAFFIC_SQL),
    ("streaming_latest_values", st.streaming_latest_values, sj.LATEST_VALUES_SQL),
    ("streaming_counter_values", st.streaming_counter_values, sj.COUNTER_VALUES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_ends_equal_to_batch(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def _split(spark, src: str, dest: str, parts: int, order: str):
    """Write the table as ``parts`` files in arrival order (each part a later file)."""
    df = spark.read.parquet(src)
    rows = df.orderBy(order).collect()
    size = -(-len(rows) // parts)
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = f"{dest}/part-{i:03d}"
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(part_dir: str, source: str, i: int) -> None:
    """Move a written part's data file into the watched folder under a fresh name."""
    (data,) = glob.glob(f"{part_dir}/*.parquet")
    shutil.copyfile(data, f"{source}/arrival-{i:03d}.parquet")


@pytest.mark.parametrize("table,runner,sql,order", [
    ("kv_commands", jobs.counter_values, sj.COUNTER_VALUES_SQL, "cmd_id"),
    ("kv_commands", jobs.latest_values, sj.LATEST_VALUES_SQL, "cmd_id"),
    ("text_lines", jobs.word_counts, tj.WORD_COUNT_SQL, "line_id"),
    ("tcp_flows", jobs.hourly_client_bytes, fr.HOURLY_CLIENT_TRAFFIC_SQL, "port_c"),
])
def test_restart_neither_loses_nor_double_counts(spark, odd, scratch, table, runner, sql, order):
    # The odd table is cut into files that arrive in two rounds, with a stop in between.
    staged = f"{scratch}/staged"
    parts = _split(spark, f"{odd}/{table}.parquet", staged, 4, order)
    source = f"{scratch}/source"
    state = f"{scratch}/state"
    os.makedirs(source)
    for i, p in enumerate(parts[:2]):
        _land(p, source, i)
    runner(spark, source, state, max_files=1)
    for i, p in enumerate(parts[2:], start=2):
        _land(p, source, i)
    again = runner(spark, source, state, max_files=1)
    assert_same(again, odd, sql)
    # A third run with nothing new changes nothing.
    assert normalized(runner(spark, source, state, max_files=1).collect()) == normalized(again.collect())


def test_counters_with_far_apart_numbers_need_few_stretches(spark, scratch):
    """A made-up log whose places are millions apart, with one far off: stretches follow the commands, not the numbers."""
    rows = [(i, 3_000_000 * i, "hot" if i % 3 else f"k{i % 7}", "SET" if i % 50 == 9 else "INCR", str(i)) for i in range(1000)]
    rows.append((1000, 1 << 60, "hot", "INCR", None))
    log = spark.createDataFrame(rows, "cmd_id long, seq long, key string, op string, value string")
    log.repartition(3).write.parquet(f"{scratch}/log")
    expected: dict[str, tuple[int, int]] = {}
    for _, seq, key, op, value in rows:
        expected[key] = (int(value) if op == "SET" else expected.get(key, (0, 0))[0] + 1, seq)
    found = jobs.counter_values(spark, f"{scratch}/log", f"{scratch}/state", commands=100)
    assert {r["key"]: (r["counter"], r["last_seq"]) for r in found.collect()} == expected
    assert len(glob.glob(f"{scratch}/state/history/block=*")) < 15
    assert {r["key"]: (r["counter"], r["last_seq"]) for r in state_ops.counter_values(log, 100).collect()} == expected

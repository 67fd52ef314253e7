"""Key-value state jobs: DuckDB SQL, a sequential replay of the log, and small fixtures."""

from __future__ import annotations

import re

import pytest

from tidepool.operators import state as ops
from tidepool.plans import state_jobs as sj
from tests.oracle import assert_same, duck_rows, normalized

CASES = [
    ("latest_values", sj.latest_values, sj.LATEST_VALUES_SQL, "key string, value string"),
    ("running_counters", sj.running_counters, sj.RUNNING_COUNTERS_SQL, "key string, seq bigint, counter bigint"),
    ("counter_values", sj.counter_values, sj.COUNTER_VALUES_SQL, "key string, counter bigint, last_seq bigint"),
    ("list_state", sj.list_state, sj.LIST_STATE_SQL, "key string, idx bigint, value string"),
    ("sorted_set_range", sj.sorted_set_range, sj.SORTED_SET_RANGE_SQL,
     "key string, idx bigint, member string, score double"),
    ("hash_state", sj.hash_state, sj.HASH_STATE_SQL, "key string, fields map<string,string>"),
    ("hash_history", sj.hash_history, sj.HASH_HISTORY_SQL,
     "key string, field string, value string, from_seq bigint, from_at timestamp, to_seq bigint, to_at timestamp"),
    ("command_log_quality", sj.command_log_quality, sj.COMMAND_LOG_QUALITY_SQL,
     "cmd_id bigint, seq bigint, key string, op string, reason string"),
    ("keyspace_summary", sj.keyspace_summary, sj.KEYSPACE_SUMMARY_SQL,
     "key string, n_commands bigint, first_at timestamp, last_at timestamp, last_seq bigint"),
]


def _schema(s: str) -> str:
    return f"struct<{s.replace(', ', ',').replace(' ', ':')}>"


@pytest.mark.parametrize("name,job,sql,schema", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, which, name, job, sql, schema):
    tables_dir = request.getfixturevalue(which)
    df = job(spark, tables_dir)
    assert df.schema.simpleString() == _schema(schema)
    assert_same(df, tables_dir, sql)


def _as_int(v):
    if v is not None and re.fullmatch(r"-?[0-9]+", v) and -(2**63) <= int(v) < 2**63:
        return int(v)
    return None


def replay(rows):
    """Apply commands one at a time in seq order, as a single-threaded store would."""
    seen, counters, lists, running = set(), {}, {}, []
    for cmd_id, seq, key, op, value in sorted(rows, key=lambda r: r[1]):
        if cmd_id in seen:
            continue
        seen.add(cmd_id)
        op = op.upper()
        if op == "SET":
            counters[key] = _as_int(value)
        elif op == "INCR":
            c = counters.get(key, 0)
            counters[key] = None if c is None else c + 1
        elif op == "INCRBY":
            d, c = _as_int(value), counters.get(key, 0)
            counters[key] = c if d is None or c is None else c + d
        elif op == "LPUSH" and value is not None:
            lists.setdefault(key, []).insert(0, value)
        elif op == "LPOP":
            if lists.get(key):
                lists[key].pop(0)
        if op in ("SET", "INCR", "INCRBY"):
            running.append((key, seq, counters[key]))
    return running, lists


@pytest.mark.parametrize("which", ["small", "odd"])
def test_counters_and_lists_equal_a_sequential_replay(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = duck_rows(tables_dir, "SELECT cmd_id, seq, key, op, value FROM kv_commands")
    running, lists = replay(rows)
    assert normalized(sj.running_counters(spark, tables_dir).collect()) == normalized(running)
    want_lists = [(k, i, v) for k, items in lists.items() for i, v in enumerate(items)]
    assert normalized(sj.list_state(spark, tables_dir).collect()) == normalized(want_lists)


def _log(spark, commands):
    rows = [(i + 1, i + 1, key, op, field, value, score) for i, (key, op, field, value, score) in enumerate(commands)]
    return spark.createDataFrame(
        rows, "cmd_id bigint, seq bigint, key string, op string, field string, value string, score double")


def test_state_fixtures(spark):
    assert [tuple(r) for r in ops.latest_values(_log(spark, [("k", "SET", None, "p", None),
                                                              ("k", "set", None, "q", None)])).collect()] == [("k", "q")]
    counters = _log(spark, [("c", "INCR", None, None, None), ("c", "SET", None, "7", None),
                            ("c", "INCRBY", None, "5", None), ("c", "incr", None, None, None)])
    assert [r.counter for r in ops.running_counters(counters).orderBy("seq").collect()] == [1, 7, 12, 13]
    lists = _log(spark, [("l", "LPOP", None, None, None), ("l", "LPUSH", None, "p", None),
                         ("l", "LPUSH", None, "q", None), ("l", "LPOP", None, None, None),
                         ("l", "LPUSH", None, "r", None)])
    assert [r.value for r in ops.list_state(lists).orderBy("idx").collect()] == ["r", "p"]
    assert [r.value for r in ops.list_state(lists, -1, -1).collect()] == ["p"]
    zs = _log(spark, [("z", "ZADD", "p", None, 3.0), ("z", "ZADD", "r", None, 2.0),
                      ("z", "ZADD", "q", None, 2.0), ("z", "ZADD", "p", None, 1.0)])
    assert [(r.member, r.score) for r in ops.sorted_set_range(zs).orderBy("idx").collect()] == [
        ("p", 1.0), ("q", 2.0), ("r", 2.0)]
    hs = _log(spark, [("h", "HSET", "u", "1", None), ("h", "HSET", "v", "2", None), ("h", "HSET", "u", "3", None),
                      ("h", "HSET", "U", "4", None)])
    assert ops.hash_state(hs).first().fields == {"u": "3", "v": "2", "U": "4"}


def test_bad_counter_values(spark):
    # Made-up commands exercising non-integer arguments.
    log = _log(spark, [("c", "SET", None, " 7", None), ("c", "INCR", None, None, None),
                       ("c", "SET", None, "1e3", None), ("c", "SET", None, "-4", None),
                       ("c", "INCRBY", None, "2.5", None), ("c", "INCRBY", None, "99999999999999999999", None),
                       ("c", "INCRBY", None, "-6", None)])
    assert [r.counter for r in ops.running_counters(log).orderBy("seq").collect()] == [None, None, None, -4, -4, -4, -10]
    assert [tuple(r) for r in ops.counter_values(log).collect()] == [("c", -10, 7)]


def test_hot_key_scans_split_across_chunks(spark):
    # One key spread over many range partitions must give the same running values.
    commands = [("hot", "INCRBY", None, str(i % 5), None) if i % 17 else ("hot", "SET", None, str(i), None)
                for i in range(1, 400)]
    commands += [("q", "LPUSH", None, f"v{i}", None) if i % 3 else ("q", "LPOP", None, None, None)
                 for i in range(1, 300)]
    log = _log(spark, commands)
    rows = [(r.cmd_id, r.seq, r.key, r.op, r.value) for r in log.collect()]
    running, lists = replay(rows)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        got = normalized(ops.running_counters(log).collect())
        got_lists = normalized(ops.list_state(log).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert got == normalized(running)
    assert got_lists == normalized([(k, i, v) for k, items in lists.items() for i, v in enumerate(items)])


def test_compaction_restarts_without_rewriting(spark, small, scratch):
    first = {r.table: (r.n_rows, r.n_keys) for r in sj.kv_state_compaction(spark, small, f"{scratch}/kv").collect()}
    assert set(first) == set(sj.STATE_TABLES)
    again = {r.table: (r.n_rows, r.n_keys) for r in sj.kv_state_compaction(spark, small, f"{scratch}/kv").collect()}
    assert again == first
    assert first["strings"][0] == sj.latest_values(spark, small).count()


def test_large_increments_around_a_set(spark):
    big = str(9 * 10**18)
    log = _log(spark, [("c", "INCRBY", None, big, None), ("c", "SET", None, "0", None), ("c", "INCRBY", None, big, None),
                       ("c", "INCRBY", None, big, None), ("c", "INCRBY", None, "-" + big, None)])
    assert [r.counter for r in ops.running_counters(log).orderBy("seq").collect()] == [int(big), 0, int(big), None, int(big)]
    for block in (1, 2, 100):
        assert [tuple(r) for r in ops.counter_values(log, block).collect()] == [("c", int(big), 5)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_counters_summed_in_short_stretches(spark, request, which):
    log = spark.read.parquet(f"{request.getfixturevalue(which)}/kv_commands.parquet")
    assert normalized(ops.counter_values(log, 7).collect()) == normalized(ops.counter_values(log).collect())


def test_commands_are_picked_before_copies_are_dropped(spark, small):
    log = spark.read.parquet(f"{small}/kv_commands.parquet")
    for table in (ops.counter_parts(log), ops.quarantine(log)):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert plan.rindex("Filter") > plan.rindex("Aggregate [cmd_id")


def replay_reads(commands, reads):
    """Reply of every read, by applying both logs one command at a time."""
    strings, lists, hashes, sets, replies, seen = {}, {}, {}, {}, {}, set()
    whole = [(*c, 0, -1) for c in commands]
    for cmd_id, seq, key, op, field, value, score, start, stop in sorted(whole + reads, key=lambda r: r[1]):
        if cmd_id in seen:
            continue
        seen.add(cmd_id)
        op = op.upper()
        if op == "SET":
            strings[key] = (value, _as_int(value))
        elif op in ("INCR", "INCRBY"):
            text, number = strings.get(key, (None, 0))
            delta = 1 if op == "INCR" else _as_int(value) or 0
            strings[key] = (text, None) if number is None else (str(number + delta), number + delta)
        elif op == "LPUSH" and value is not None:
            lists.setdefault(key, []).insert(0, value)
        elif op == "LPOP" and lists.get(key):
            lists[key].pop(0)
        elif op == "HSET" and field is not None:
            hashes.setdefault(key, {})[field] = value
        elif op == "ZADD" and field is not None and score is not None:
            sets.setdefault(key, {})[field] = score
        elif op == "GET":
            replies[cmd_id] = strings.get(key, (None,))[0]
        elif op == "HGET":
            replies[cmd_id] = hashes.get(key, {}).get(field)
        elif op == "HGETALL":
            replies[cmd_id] = dict(hashes.get(key, {}))
        elif op in ("LRANGE", "ZRANGE"):
            held = sets.get(key, {})
            items = lists.get(key, []) if op == "LRANGE" else sorted(held, key=lambda m: (held[m], m.encode()))
            if start is None or stop is None:
                replies[cmd_id] = None
            else:
                first, last = (max(start + len(items), 0) if start < 0 else start), (stop + len(items) if stop < 0 else stop)
                replies[cmd_id] = items[first:last + 1] if last >= first else []
    return replies


@pytest.mark.parametrize("which", ["small", "odd"])
def test_read_replies_equal_a_sequential_replay(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    commands = duck_rows(tables_dir, "SELECT cmd_id, seq, key, op, field, value, score FROM kv_commands")
    reads = duck_rows(tables_dir, f"SELECT cmd_id, seq, key, op, field, NULL, NULL, start, stop FROM '{tables_dir}/kv_reads.parquet'")
    want = replay_reads([tuple(r) for r in commands], [tuple(r) for r in reads])
    rows = sj.read_command_replies(spark, tables_dir).collect()
    got = {r.cmd_id: {"HGETALL": r.fields, "LRANGE": r["items"], "ZRANGE": r["items"]}.get(r.op.upper(), r.reply) for r in rows}
    assert len(rows) == len(got) == len(want)
    assert {k: (v, want[k]) for k, v in got.items() if v != want[k]} == {}


def test_read_replies_follow_the_log(spark):
    log = _log(spark, [("s", "GET", None, None, None), ("s", "SET", None, "a", None), ("s", "GET", None, None, None),
                       ("c", "INCR", None, None, None), ("c", "GET", None, None, None),
                       ("h", "HSET", "f", "1", None), ("h", "HGET", "f", None, None), ("h", "HGET", "g", None, None),
                       ("h", "HGETALL", None, None, None), ("h", "HSET", "g", "2", None), ("h", "HSET", "f", "3", None),
                       ("h", "HGETALL", None, None, None), ("e", "HGETALL", None, None, None),
                       ("s", "INCR", None, None, None), ("s", "GET", None, None, None),
                       ("s", "HSET", "", "b", None), ("s", "GET", None, None, None), ("s", "HGET", "", None, None),
                       ("q", "LPOP", None, None, None), ("q", "LPUSH", None, "x", None), ("q", "LPUSH", None, "y", None),
                       ("q", "LRANGE", None, None, None), ("z", "ZADD", "m", None, 2.0), ("z", "ZADD", "n", None, 1.0),
                       ("z", "ZRANGE", None, None, None)])
    got = {r.seq: (r.reply, r.fields) for r in ops.get_replies(log).collect()}
    assert got == {1: (None, None), 3: ("a", None), 5: ("1", None), 7: ("1", None), 8: (None, None),
                   9: ("{f=1}", {"f": "1"}), 12: ("{f=3, g=2}", {"f": "3", "g": "2"}), 13: ("{}", {}),
                   15: ("a", None), 17: ("a", None), 18: ("b", None), 22: ("[y, x]", None), 25: ("[n, m]", None)}

"""Key-value command-log jobs over ``kv_commands``: state tables, validation and activity."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import state as ops
from tidepool.plans import tables
from tidepool.session import list_children, path_exists, work_dir

# SQL building blocks (DuckDB statements of the results): one row per command, its normalized op, and integer parsing.
_DISTINCT = "commands AS (SELECT DISTINCT ON (cmd_id) *, upper(op) AS cmd FROM kv_commands)"
_INT = "CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"


def latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value of every key's last SET."""
    return ops.latest_values(tables.kv_commands(spark, tables_dir))


LATEST_VALUES_SQL = f"""
WITH {_DISTINCT}
SELECT key, value FROM (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
  FROM commands WHERE cmd = 'SET')
WHERE rn = 1
"""


def running_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counter's value after each SET, INCR and INCRBY."""
    return ops.running_counters(tables.kv_commands(spark, tables_dir))


_COUNTER_STEPS = f"""
{_DISTINCT},
steps AS (
  SELECT key, seq, cmd,
         CASE WHEN cmd = 'INCR' THEN 1 WHEN cmd = 'INCRBY' THEN coalesce({_INT.format(v="value")}, 0)
              ELSE 0 END AS delta,
         CASE WHEN cmd = 'SET' THEN {_INT.format(v="value")} END AS set_value,
         sum(CASE WHEN cmd = 'SET' THEN 1 ELSE 0 END)
           OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS epoch
  FROM commands WHERE cmd IN ('SET', 'INCR', 'INCRBY')),
counters AS (
  SELECT key, seq,
         CAST(CASE WHEN epoch = 0 THEN sum(delta) OVER w
                   ELSE first_value(set_value) OVER w + sum(delta) OVER w END AS BIGINT) AS counter
  FROM steps
  WINDOW w AS (PARTITION BY key, epoch ORDER BY seq ROWS UNBOUNDED PRECEDING))"""

RUNNING_COUNTERS_SQL = f"WITH {_COUNTER_STEPS} SELECT key, seq, counter FROM counters"


def counter_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counter's final value and the seq of its last counter command."""
    return ops.counter_values(tables.kv_commands(spark, tables_dir))


COUNTER_VALUES_SQL = f"""
WITH {_COUNTER_STEPS}
SELECT key, counter, seq AS last_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM counters)
WHERE rn = 1
"""


def list_state(spark: SparkSession, tables_dir: str, start: int = 0, stop: int = -1) -> DataFrame:
    """Surviving list items, newest first, over an index range."""
    return ops.list_state(tables.kv_commands(spark, tables_dir), start, stop)


LIST_STATE_SQL = f"""
WITH {_DISTINCT},
l AS (SELECT key, seq, cmd, value FROM commands
      WHERE (cmd = 'LPUSH' AND value IS NOT NULL) OR cmd = 'LPOP'),
h AS (SELECT *, sum(CASE WHEN cmd = 'LPUSH' THEN 1 ELSE -1 END)
                  OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS h FROM l),
m AS (SELECT *, min(h) OVER (PARTITION BY key ORDER BY seq
                             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min FROM h),
s AS (SELECT key, seq, value FROM m WHERE cmd = 'LPUSH' AND (later_min IS NULL OR later_min >= h))
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY seq DESC) - 1 AS BIGINT) AS idx, value FROM s
"""


def sorted_set_range(spark: SparkSession, tables_dir: str, start: int = 0, stop: int = -1) -> DataFrame:
    """Sorted-set members by ascending score, over an index range."""
    return ops.sorted_set_range(tables.kv_commands(spark, tables_dir), start, stop)


SORTED_SET_RANGE_SQL = f"""
WITH {_DISTINCT},
z AS (SELECT key, field AS member, score, seq FROM commands
      WHERE cmd = 'ZADD' AND field IS NOT NULL AND score IS NOT NULL),
m AS (SELECT key, member, score FROM (
        SELECT *, row_number() OVER (PARTITION BY key, member ORDER BY seq DESC) AS rn FROM z) WHERE rn = 1)
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY score, member) - 1 AS BIGINT) AS idx, member, score
FROM m
"""


def hash_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest value of every field of every hash, one map per key."""
    return ops.hash_state(tables.kv_commands(spark, tables_dir))


HASH_STATE_SQL = f"""
WITH {_DISTINCT},
f AS (SELECT key, field, value FROM (
        SELECT key, field, value, row_number() OVER (PARTITION BY key, field ORDER BY seq DESC) AS rn
        FROM commands WHERE cmd = 'HSET' AND field IS NOT NULL) WHERE rn = 1)
SELECT key, map_from_entries(list(struct_pack(key := field, value := value))) AS fields FROM f GROUP BY key
"""


def hash_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that a hash field ever had, with the period in which it held."""
    return ops.hash_history(tables.kv_commands(spark, tables_dir))


HASH_HISTORY_SQL = f"""
WITH {_DISTINCT},
changes AS (SELECT * FROM (
        SELECT key, field, value, seq, issued_at, lag(seq) OVER w AS earlier, lag(value) OVER w AS before
        FROM commands WHERE cmd = 'HSET' AND field IS NOT NULL WINDOW w AS (PARTITION BY key, field ORDER BY seq))
    WHERE earlier IS NULL OR before IS DISTINCT FROM value)
SELECT key, field, value, seq AS from_seq, issued_at AS from_at, lead(seq) OVER w AS to_seq, lead(issued_at) OVER w AS to_at
FROM changes WINDOW w AS (PARTITION BY key, field ORDER BY seq)
"""


def command_log_quality(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Commands that cannot be applied, with the reason; written as a Parquet quarantine table
    and returned from it."""
    path = out_dir or work_dir(spark, "quarantine")
    ops.quarantine(tables.kv_commands(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


COMMAND_LOG_QUALITY_SQL = f"""
WITH {_DISTINCT},
r AS (SELECT cmd_id, seq, key, op,
        CASE WHEN cmd NOT IN ({", ".join(f"'{o}'" for o in ops.KNOWN_OPS)}) THEN 'unknown_op'
             WHEN (cmd IN ('SET', 'LPUSH', 'INCRBY', 'HSET') AND value IS NULL)
               OR (cmd = 'ZADD' AND (field IS NULL OR score IS NULL))
               OR (cmd = 'HSET' AND field IS NULL) THEN 'missing_argument'
             WHEN cmd = 'INCRBY' AND {_INT.format(v="value")} IS NULL THEN 'not_integer' END AS reason
      FROM commands)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def keyspace_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commands, first and last command time and last seq per key."""
    return ops.keyspace_summary(tables.kv_commands(spark, tables_dir))


KEYSPACE_SUMMARY_SQL = f"""
WITH {_DISTINCT}
SELECT key, CAST(count(*) AS BIGINT) AS n_commands, min(issued_at) AS first_at, max(issued_at) AS last_at,
       max(seq) AS last_seq
FROM commands GROUP BY key
"""


def read_command_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reply that each read (GET, LRANGE, ZRANGE, HGET, HGETALL) of both logs received at its place in them."""
    return ops.get_replies(tables.kv_commands(spark, tables_dir), tables.read_table(spark, tables_dir, "kv_reads"))


STATE_TABLES = ("strings", "counters", "lists", "sorted_sets", "hashes", "quarantine")


def compact_state(log: DataFrame, out_dir: str) -> DataFrame:
    """Compact a command log into the five state tables plus the quarantine table, as Parquet
    folders under ``out_dir``.

    Each table is written whole into a fresh attempt folder, named after the commands in the log; a
    table with a completed attempt for the same commands is kept, so a stopped run restarts where it
    stopped, a longer log is compacted anew, and nothing written earlier is removed. Returns one row
    per table with its row and key counts, read from the written tables.
    """
    spark = log.sparkSession
    n, ids = log.agg(F.count(F.lit(1)), F.sum(F.xxhash64("cmd_id").cast("decimal(38,0)"))).first()
    mark = f"{n}-{int(ids or 0) % (1 << 64):016x}"
    builders = {
        "strings": lambda: ops.latest_values(log),
        "counters": lambda: ops.counter_values(log),
        "lists": lambda: ops.list_state(log),
        "sorted_sets": lambda: ops.sorted_set_range(log),
        "hashes": lambda: ops.hash_state(log),
        "quarantine": lambda: ops.quarantine(log),
    }
    summaries = []
    for name in STATE_TABLES:
        folder = f"{out_dir.rstrip('/')}/{name}"
        done = [a for a in list_children(spark, folder)
                if a.startswith(f"{mark}-") and path_exists(spark, f"{folder}/{a}/_SUCCESS")]
        if done:
            path = f"{folder}/{done[0]}"
        else:
            path = f"{folder}/{mark}-{uuid.uuid4().hex[:12]}"
            builders[name]().write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        summaries.append(written.agg(
            F.lit(name).alias("table"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("key").alias("n_keys"),
        ))
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


def kv_state_compaction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole command log compacted into state tables, with validation and restart."""
    return compact_state(tables.kv_commands(spark, tables_dir), out_dir or work_dir(spark, "kv_state"))

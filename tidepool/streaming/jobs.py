"""Streaming jobs: the batch reports kept current while rows keep arriving.

Each job reads its table (a Parquet file or folder that new files are added to) as a stream,
keeps its aggregate in Spark's state store, checkpoints progress in ``state_dir``, and upserts
changed keys into a :class:`~tidepool.streaming.changelog.KeyedChangelog`. Running the job again
with the same ``state_dir`` resumes where it stopped. Each returns the current result table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.tokens import tokens
from tidepool.operators import state as state_ops
from tidepool.operators.flows import hour_of_start
from tidepool.session import is_directory, path_exists, work_dir
from tidepool.sources.flow_log import FLOW_SCHEMA
from tidepool.streaming.changelog import KeyedChangelog, run_available


def _source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """A Parquet table as a stream: a folder picks up new files as they land; a single file is
    read from its folder through a file-name filter."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _schema_of(spark: SparkSession, path: str) -> T.StructType:
    return spark.read.parquet(path).schema


def word_counts(spark: SparkSession, lines_path: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """``token, n`` over a stream of corpus lines (``line`` column)."""
    lines = _source(spark, lines_path, _schema_of(spark, lines_path), max_files)
    toks = lines.select(F.explode_outer(tokens("line")).alias("token")).where(F.col("token").isNotNull())
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    sink = KeyedChangelog(f"{state_dir}/table", ["token"], T.StructType([
        T.StructField("token", T.StringType()), T.StructField("n", T.LongType())]))
    run_available(counts, sink, f"{state_dir}/checkpoint", "word_counts")
    return sink.latest(spark)


def connections_per_client(spark: SparkSession, flows_path: str, state_dir: str,
                           max_files: int | None = None) -> DataFrame:
    """``ip_c, n`` over a stream of flow records (null-IP group reports 0)."""
    flows = _source(spark, flows_path, FLOW_SCHEMA, max_files)
    counts = flows.groupBy("ip_c").agg(F.count("ip_c").alias("n"))
    sink = KeyedChangelog(f"{state_dir}/table", ["ip_c"], T.StructType([
        T.StructField("ip_c", T.StringType()), T.StructField("n", T.LongType())]))
    run_available(counts, sink, f"{state_dir}/checkpoint", "connections_per_client")
    return sink.latest(spark)


def hourly_client_bytes(spark: SparkSession, flows_path: str, state_dir: str, max_files: int | None = None,
                        lateness: str | None = None) -> DataFrame:
    """``ip_c, hour, n_flows, up_bytes, down_bytes`` per client and UTC hour of connection start.

    Rows are placed in hourly event-time windows by their start time; a late row updates its
    own hour. Without ``lateness`` every window stays open, so any late row counts; with a
    watermark delay such as ``"6 hours"`` Spark may drop state (and rows) older than that.
    """
    flows = _source(spark, flows_path, FLOW_SCHEMA, max_files)
    timed = flows.select("ip_c", "unique_bytes_c", "unique_bytes_s",
                         hour_of_start(flows).alias("start")).where(F.col("start").isNotNull())
    if lateness:
        timed = timed.withWatermark("start", lateness)
    hourly = timed.groupBy("ip_c", F.window("start", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_flows"),
        F.sum("unique_bytes_c").alias("up_bytes"),
        F.sum("unique_bytes_s").alias("down_bytes"),
    ).select("ip_c", F.col("w.start").alias("hour"), "n_flows", "up_bytes", "down_bytes")
    sink = KeyedChangelog(f"{state_dir}/table", ["ip_c", "hour"], T.StructType([
        T.StructField("ip_c", T.StringType()), T.StructField("hour", T.TimestampType()),
        T.StructField("n_flows", T.LongType()), T.StructField("up_bytes", T.LongType()),
        T.StructField("down_bytes", T.LongType())]))
    run_available(hourly, sink, f"{state_dir}/checkpoint", "hourly_client_bytes")
    return sink.latest(spark)


def latest_values(spark: SparkSession, log_path: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """``key, value``: last-write-wins SET values over a stream of commands.

    The state per key is the winning write with its ``seq`` (a max over ``(seq, value)``), so a
    late SET never overwrites a later one and a replayed copy changes nothing.
    """
    log = _source(spark, log_path, _schema_of(spark, log_path), max_files)
    sets = log.where(F.upper("op") == "SET")
    winners = sets.groupBy("key").agg(F.max(F.struct("seq", "value")).alias("w")).select(
        "key", F.col("w.seq").alias("seq"), F.col("w.value").alias("value"))
    sink = KeyedChangelog(f"{state_dir}/table", ["key"], T.StructType([
        T.StructField("key", T.StringType()), T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType())]))
    run_available(winners, sink, f"{state_dir}/checkpoint", "latest_values")
    return sink.latest(spark).select("key", "value")


class _CounterBatches:
    """``foreachBatch`` step for counters: keep every counter command, then sum up anew the
    stretches of the log that the batch has commands in, for the keys it touched.

    The history has one folder per stretch of the log. The first batch decides how many places in the log a stretch
    has, from how close its commands are numbered, and keeps that with the history. New commands mostly
    belong to the latest stretch, so a batch reads what is recent and the stretches of its late rows.
    A batch that runs again appends its commands again; copies are dropped when they are summed.
    """

    def __init__(self, state_dir: str, table: KeyedChangelog, commands: int):
        self.history = f"{state_dir}/history"
        self.width = f"{state_dir}/stretch_width"
        self.table = table
        self.commands = commands

    def _width(self, batch: DataFrame) -> int:
        """Places in the log per stretch, the same for all batches."""
        spark = batch.sparkSession
        if not path_exists(spark, f"{self.width}/_SUCCESS"):
            width = state_ops.stretch_width(batch, self.commands)
            spark.createDataFrame([(width,)], "width long").write.mode("append").parquet(self.width)
        return spark.read.schema("width long").parquet(self.width).agg(F.min("width")).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        batch.persist()
        width = self._width(batch)
        cmds = batch.where(F.upper("op").isin("SET", "INCR", "INCRBY")).select(
            "cmd_id", "seq", "key", "op", "value", F.floor(F.col("seq") / width).alias("block"))
        touched = [r.block for r in cmds.select("block").distinct().collect()]  # one number per folder
        if touched:
            cmds.write.partitionBy("block").mode("append").parquet(self.history)
            history = spark.read.schema(cmds.drop("block").schema).parquet(*[f"{self.history}/block={b}" for b in touched])
            changed = cmds.select("key", "block").distinct()
            self.table.write_batch(
                state_ops.counter_parts(history, width).join(changed, ["key", "block"], "left_semi"), batch_id)
        batch.unpersist()


def counter_values(spark: SparkSession, log_path: str, state_dir: str, max_files: int | None = None,
                   commands: int = state_ops.STRETCH) -> DataFrame:
    """``key, counter, last_seq`` over a stream of commands, with late and replayed rows.

    A late SET must reset the counter before the increments that follow it in ``seq`` order,
    which no running total can undo. The state table therefore holds each counter in parts, one per
    stretch of the log with about ``commands`` commands: its last SET there and the sum of the increments after
    it. A late command changes the part of its own stretch only; reading the table adds up the parts.
    """
    log = _source(spark, log_path, _schema_of(spark, log_path), max_files)
    last_set = T.StructType([T.StructField("seq", T.LongType()), T.StructField("v", T.LongType())])
    table = KeyedChangelog(f"{state_dir}/table", ["key", "block"], T.StructType([
        T.StructField("key", T.StringType()), T.StructField("block", T.LongType()), T.StructField("last_set", last_set),
        T.StructField("added", T.DecimalType(38, 0)), T.StructField("last_seq", T.LongType())]))
    step = _CounterBatches(state_dir, table, commands)
    query = (
        log.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(step).trigger(availableNow=True)
        .queryName(f"counter_values_{uuid.uuid4().hex[:8]}").start()
    )
    query.awaitTermination()
    return state_ops.counters_from_parts(table.latest(spark))


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a stream's checkpoint and tables (under the checkpoint root)."""
    path = work_dir(spark, name)
    assert not path_exists(spark, path)
    return path

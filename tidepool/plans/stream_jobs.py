"""Streaming jobs over the tables read as streams; each run uses a fresh state folder under the
checkpoint root and returns the final result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans.tables import table_path
from tidepool.streaming import jobs


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts maintained over ``text_lines`` read as a stream."""
    return jobs.word_counts(spark, table_path(tables_dir, "text_lines"), jobs.new_state_dir(spark, "stream_words"))


def streaming_connections_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections per client maintained over ``tcp_flows`` read as a stream."""
    return jobs.connections_per_client(spark, table_path(tables_dir, "tcp_flows"),
                                       jobs.new_state_dir(spark, "stream_connections"))


def streaming_hourly_client_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly traffic per client over ``tcp_flows`` read as a stream, late rows included."""
    return jobs.hourly_client_bytes(spark, table_path(tables_dir, "tcp_flows"),
                                    jobs.new_state_dir(spark, "stream_hourly"))


def streaming_latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-write-wins SET values over ``kv_commands`` read as a stream."""
    return jobs.latest_values(spark, table_path(tables_dir, "kv_commands"), jobs.new_state_dir(spark, "stream_latest"))


def streaming_counter_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter values over ``kv_commands`` read as a stream, late commands in seq order."""
    return jobs.counter_values(spark, table_path(tables_dir, "kv_commands"),
                               jobs.new_state_dir(spark, "stream_counters"))

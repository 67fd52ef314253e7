"""Locating and loading the input tables of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.sources.flow_log import load_flow_table


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The TCP flow table, read with the 113-column flow schema."""
    return load_flow_table(spark, table_path(tables_dir, "tcp_flows"))


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower edges as ``src -> dst`` (follower to followee), keeping ``followed_at``."""
    return read_table(spark, tables_dir, "follows").withColumnRenamed(
        "follower_id", "src").withColumnRenamed("followee_id", "dst")


def link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_graph")


def kv_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kv_commands")

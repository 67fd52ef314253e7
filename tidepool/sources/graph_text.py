"""Graph text formats.

* Edge lists: one edge per line, ``src TAB dst``, optionally followed by more tab-separated
  fields that readers ignore.
* Ranked adjacency: ``node TAB rank TAB neighbour TAB neighbour ...`` with the neighbours in
  link order (repeats kept); a node without links has just two fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.sinks import tab_line, write_lines

# A line holding nothing but whitespace.
BLANK = r"\A\s*\z"


def write_edge_list(edges: DataFrame, path: str, src: str = "src", dst: str = "dst",
                    extra: list[str] | None = None) -> None:
    """Write ``src TAB dst [TAB extra...]`` lines (nulls as empty fields)."""
    write_lines(edges.select(tab_line(src, dst, *(extra or [])).alias("line")), path)


def parse_edge_lines(lines: DataFrame, id_type: str = "string", line_col: str = "value") -> DataFrame:
    """``src, dst`` from edge-list lines. Blank lines are skipped; fields after the second are
    ignored; a non-blank line with fewer than two fields fails the job."""
    body = F.col(line_col)
    fields = F.split(body, "\t", 3)
    kept = lines.where(~body.rlike(BLANK))
    checked = F.when(F.size(fields) >= 2, fields).otherwise(
        F.raise_error(F.concat(F.lit("edge line has fewer than two fields: "), body))
    )
    parsed = kept.select(checked.alias("_f"))
    return parsed.select(F.get("_f", 0).cast(id_type).alias("src"), F.get("_f", 1).cast(id_type).alias("dst"))


def read_edge_list(spark: SparkSession, path: str, id_type: str = "string") -> DataFrame:
    """Edge-list text files as ``src, dst``."""
    return parse_edge_lines(spark.read.text(path), id_type)


def adjacency_line(node: str = "node_id", rank: str = "rank", neighbors: str = "neighbors"):
    """The ranked-adjacency text line of a row."""
    links = F.array_join(F.transform(F.col(neighbors), lambda x: x.cast("string")), "\t")
    return F.when(F.size(neighbors) > 0, F.concat_ws("\t", F.col(node).cast("string"),
                                                      F.col(rank).cast("string"), links)).otherwise(
        F.concat_ws("\t", F.col(node).cast("string"), F.col(rank).cast("string"))
    )


def write_adjacency(graph: DataFrame, path: str, node: str = "node_id", rank: str = "rank",
                    neighbors: str = "neighbors") -> None:
    """Write a ranked graph as adjacency text, readable by :func:`read_adjacency`."""
    write_lines(graph.select(adjacency_line(node, rank, neighbors).alias("line")), path)


def parse_adjacency_lines(lines: DataFrame, id_type: str = "bigint", line_col: str = "value") -> DataFrame:
    """``node_id, rank, neighbors`` from adjacency lines (trailing tabs are not fields)."""
    body = F.regexp_replace(F.col(line_col), r"\t+\z", "")
    kept = lines.where(~F.col(line_col).rlike(BLANK)).select(F.split(body, "\t").alias("_f"))
    return kept.select(
        F.get("_f", 0).cast(id_type).alias("node_id"),
        F.get("_f", 1).cast("double").alias("rank"),
        F.transform(F.slice("_f", 3, F.greatest(F.size("_f") - 2, F.lit(0))),
                    lambda x: x.cast(id_type)).alias("neighbors"),
    )


def read_adjacency(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Adjacency text files as ``node_id, rank, neighbors``."""
    return parse_adjacency_lines(spark.read.text(path), id_type)


def read_ranks(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Only ``node_id, rank`` of adjacency text files; the neighbour list is not parsed."""
    f = F.split(F.col("value"), "\t", 3)
    raw = spark.read.text(path).where(~F.col("value").rlike(BLANK))
    return raw.select(F.get(f, 0).cast(id_type).alias("node_id"), F.get(f, 1).cast("double").alias("rank"))

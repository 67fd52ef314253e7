"""Line-oriented text sources: corpora, and numbered line ranges of large collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.scans import keyed_row_number
from tidepool.session import materialize


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file, folder or glob: ``source, line``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source"), F.col("value").alias("line")
    )


def number_lines(lines: DataFrame, file_col: str, order: list[str]) -> DataFrame:
    """Add ``line_no`` (0-based) within each file in ``order``.

    The numbering is a running count per file computed over range-partitioned chunks, so one
    very large file is spread over many tasks instead of one.
    """
    numbered = keyed_row_number(lines, [file_col], [F.col(o) for o in order], out="_row")
    return numbered.withColumn("line_no", F.col("_row") - 1).drop("_row")


def line_range(lines: DataFrame, first: int, last: int, file_col: str = "source",
               order: list[str] | None = None) -> DataFrame:
    """``source, line_no, line`` for lines numbered ``first..last`` (inclusive, 0-based) in
    every file. A negative ``first`` counts as 0; ``last < first`` selects nothing.

    Only the ``order`` columns, which must identify a line of its file, are shuffled to number the
    lines; the text is joined to the few that are picked."""
    order = order or ["byte_offset"]
    numbered = number_lines(lines.select(file_col, *order), file_col, order)
    picked = materialize(numbered.where(F.col("line_no").between(max(first, 0), last)), "line-numbers")
    same = [lines[c].eqNullSafe(picked[c]) for c in (file_col, *order)]
    return lines.join(picked, same).select(lines[file_col].alias("source"), picked["line_no"], lines["line"])


def read_line_range(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """Inclusive, 0-based line range of every file under ``path``: ``source, line_no, line``.

    The lines of every file split are counted where they lie, and only the counts are shuffled. A line's number is
    the count of the splits before its own, plus its place there. Text is read again from the splits that
    the range touches.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),  # the same in both scans: they share one list of splits
        F.col("value").alias("line"),
    )
    counts = materialize(
        raw.groupBy("source", "_block").agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n")), "line-counts")
    earlier = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    touched = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).where(
        (F.col("_before") <= last) & (F.col("_before") + F.col("_n") > first))
    return raw.join(touched, ["source", "_block"]).withColumn("line_no", F.col("_before") + F.col("_pos") - F.col("_start")).where(
        F.col("line_no").between(max(first, 0), last)).select("source", "line_no", "line")

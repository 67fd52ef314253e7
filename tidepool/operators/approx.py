"""Bounded-memory estimates: distinct counts and heavy hitters, each from one pass over the rows.

Both use Spark's built-in mergeable sketches, so only sketches are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: list[str], value: str, out: str, log_entries: int = 14) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``keys`` group (null keys form groups).

    A theta sketch keeps up to ``2 ** log_entries`` hashes per group: groups with fewer distinct
    values are exact, larger ones have a standard error of ``2 ** (-log_entries / 2)`` (0.8%).
    """
    marked = F.concat(F.lit("="), F.col(value).cast("string"))  # sketches skip empty strings
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(marked, log_entries))
    return df.groupBy(*keys).agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias(out))


def heavy_hitters(items: DataFrame, column: str, phi: float = 0.001, eps: float = 0.0001,
                  out: str = "n_est") -> DataFrame:
    """Items occurring at least ``phi * N`` times, with estimated counts.

    Guarantees: every item with count >= ``phi * N`` is returned; none with count below
    ``(phi - eps) * N``; each estimate lies in ``[count, count + eps * N]``. Null items are not
    counted. The frequent-items sketch overcounts by at most 3.5 N over its table size, which is
    above ``tracked``.
    """
    tracked = math.ceil(4 / eps)
    most = min(tracked, math.ceil(1 / (phi - eps)) + 1)  # no more items can be that frequent
    known = items.where(F.col(column).isNotNull())
    found = known.agg(F.count(F.lit(1)).alias("total"), F.call_function(
        "approx_top_k", F.col(column), F.lit(most), F.lit(tracked)).alias("top"))
    return found.select("total", F.inline("top").alias("item", "n")).where(F.col("n") >= phi * F.col("total")).select(
        F.col("item").alias(column), F.col("n").alias(out))

"""Ordered running aggregates per key that stay balanced when one key is huge.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one task, so a key
holding a third of a log becomes a single straggler. Here the rows are first range-partitioned
on ``(key, order...)``: a hot key then spans many consecutive partitions (chunks), each holding
a contiguous slice of its order. Every scan is computed in two levels:

1. inside each ``(key, chunk)`` slice with an ordinary window (bounded by the partition size);
2. across the slices of a key, from one summary row per slice (at most one per partition), giving
   a carry that is joined back and combined with the local value.

Sums, minima and maxima are supported, running forwards (prefix) or backwards (suffix), with
the current row included or excluded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import materialize, shuffle_partitions

CHUNK = "_chunk"


@dataclass(frozen=True)
class Scan:
    """One running aggregate: ``out = kind(expr)`` over earlier (or later) rows of the key."""

    out: str
    kind: str  # "sum", "min" or "max"
    expr: Column
    backward: bool = False
    inclusive: bool = True


_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


def chunk_by_range(df: DataFrame, keys: list[str], order: list[Column | str],
                   num_partitions: int | None = None) -> DataFrame:
    """Range-partition on keys then ascending order and tag each row with its partition as the chunk.

    Chunk numbers grow along the order within a key; backward scans read the same chunks from
    the other end.

    The range bounds are sampled, and a sample of rows that arrive in no fixed order (after a
    shuffle) can differ between two executions of the same plan. Every scan reads the chunked
    rows in two branches that must agree on the chunks, so the tagged rows are written once to
    the reliable checkpoint folder; this also cuts the lineage before the scans.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    tagged = df.repartitionByRange(n, *keys, *order).withColumn(CHUNK, F.spark_partition_id())
    return materialize(tagged)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if kind == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def keyed_scan(chunked: DataFrame, keys: list[str], order: list[Column], scans: list[Scan]) -> DataFrame:
    """Add the running aggregates in ``scans`` to a frame produced by :func:`chunk_by_range`.

    ``order`` must give a total order within each key (ties make running values arbitrary).
    Scans run in the given order, so a later scan's expression may use an earlier one's output.
    The keys travel as one struct column (struct equality treats null fields as equal), so the
    windows and the carry joins share one hash partitioning of the rows.
    """
    key = "_scan_key"
    out = chunked.withColumn(key, F.struct(*keys))
    for number, scan in enumerate(scans):
        if number:  # every scan reads its input twice: keep the earlier ones from running again
            out = materialize(out, "scan")
        ordering = [o.desc() for o in order] if scan.backward else [o.asc() for o in order]
        end = Window.currentRow if scan.inclusive else -1
        local_w = Window.partitionBy(key, CHUNK).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, end)
        agg = _AGG[scan.kind]
        expr_col, local_col = f"_{scan.out}_expr", f"_{scan.out}_local"
        out = out.withColumn(expr_col, scan.expr).withColumn(local_col, agg(F.col(expr_col)).over(local_w))
        chunk_order = F.col(CHUNK).desc() if scan.backward else F.col(CHUNK).asc()
        carry_w = Window.partitionBy(key).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
        carries = (
            out.groupBy(key, CHUNK)
            .agg(agg(expr_col).alias("_chunk_total"))
            .withColumn("_carry", agg("_chunk_total").over(carry_w))
            .drop("_chunk_total")
        )
        out = (
            out.join(carries, [key, CHUNK], "left")
            .withColumn(scan.out, _combine(scan.kind, F.col("_carry"), F.col(local_col)))
            .drop("_carry", local_col, expr_col)
        )
    return out.drop(key)


def keyed_row_number(df: DataFrame, keys: list[str], order: list[Column], out: str = "row_number",
                     descending: bool = False) -> DataFrame:
    """1-based position of each row within its key in ``order``, balanced across hot keys."""
    chunked = chunk_by_range(df, keys, order)
    result = keyed_scan(chunked, keys, order, [Scan(out, "sum", F.lit(1).cast("bigint"), backward=descending)])
    return result.drop(CHUNK)

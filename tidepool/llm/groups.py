"""Comparing the members of many groups, small and very large ones, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, key: list[str], id_col: str, block_rows: int) -> DataFrame:
    """The members of every group of two or more, dealt so that each pair of a group meets once.

    A group of more than ``block_rows`` members is cut into blocks by a hash of the id, and each
    block goes to every block of its group, itself included. ``meeting`` names the rows that
    meet, ``block`` the block of a row; where a meeting has two blocks, only pairs across them
    count. A meeting has about two blocks of rows at most.
    """
    sizes = members.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows)
    return (
        members.join(sizes, key)
        .withColumn("block", F.pmod(F.xxhash64(F.lit("block"), id_col), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
        .withColumn("meeting", F.xxhash64(*key, F.least("block", "_other"), F.greatest("block", "_other")))
        .drop("_other", "_n")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that cut no group, from batches ordered by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            keys = table[key].to_numpy()
            cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
            if cut:
                yield table.slice(0, cut).combine_chunks()
                held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def pairs_within(keys: np.ndarray, block: np.ndarray, most: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) of rows that meet, in portions; ``keys`` must be ordered."""
    n = len(keys)
    if not n:
        return
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    size = np.diff(np.append(start, n))
    two = np.repeat(np.minimum.reduceat(block, start) != np.maximum.reduceat(block, start), size)
    partners = np.repeat(start + size, size) - np.arange(n) - 1
    total = np.concatenate([[0], np.cumsum(partners)])
    at = 0
    while at < n:
        stop = max(at + 1, int(np.searchsorted(total, total[at] + most, side="right")) - 1)
        i = np.repeat(np.arange(at, stop), partners[at:stop])
        j = i + 1 + np.arange(len(i)) - np.repeat(total[at:stop] - total[at], partners[at:stop])
        meets = ~two[i] | (block[i] != block[j])
        if meets.any():
            yield i[meets], j[meets]
        at = stop

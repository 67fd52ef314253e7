"""Shuffling a collection into shards of equally many rows, in two passes.

The first pass scatters the rows into buckets by a seeded hash of their id; there are as many
buckets as keep each small enough for one task's memory. The second pass shuffles every bucket
(Fisher-Yates) and writes it. The buckets one after the other are a random order of all rows, and
the shards are equal slices of that order, so each bucket goes to one shard or two neighbouring ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import work_dir

_B = "__bucket"


def shuffle_rows(rows: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = 16 << 20,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``rows`` in random order, with the ``shard`` and the ``slot`` in it (from 0) of each row.

    Shards differ by at most one row. The order depends on the rows and the seed only: a bucket is
    sorted before it is shuffled, so a task that runs again gives the same rows again. Null texts
    and ids are kept; rows that are equal throughout are interchangeable. Input columns named
    ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    total = rows.agg(F.count(F.lit(1)).alias("rows"),
                     F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64).alias("bytes")).first()
    n_rows, n_buckets = total["rows"], max(1, math.ceil((total["bytes"] or 0) / bucket_bytes))
    place = F.xxhash64(F.lit(seed), F.col(id_col))
    placed = rows.withColumn(f"{_B}_place", place).withColumn(_B, F.pmod(f"{_B}_place", F.lit(n_buckets)))
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(_B).agg(F.count(F.lit(1)).alias("n"))
        .select(_B, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{_B}_offset"))
    )
    placed = placed.withColumn(f"{_B}_tie", F.xxhash64(*rows.columns)).join(offsets, _B)
    columns = rows.columns

    def shuffle_bucket(bucket: pa.Table) -> pa.Table:
        number, offset = bucket[_B][0].as_py(), bucket[f"{_B}_offset"][0].as_py()
        ordered = pc.sort_indices(bucket, [(f"{_B}_place", "ascending"), (f"{_B}_tie", "ascending")]).to_numpy().copy()
        np.random.Generator(np.random.PCG64([seed, number])).shuffle(ordered)  # Fisher-Yates
        position = offset + np.arange(len(ordered), dtype=np.int64)
        shard = position * n_shards // n_rows
        slot = position - -(-shard * n_rows // n_shards)
        return bucket.select(columns).take(pa.array(ordered)).append_column(
            "shard", pa.array(shard.astype(np.int32))).append_column("slot", pa.array(slot))

    schema = T.StructType([*rows.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    return placed.groupBy(_B).applyInArrow(shuffle_bucket, schema)


def write_shards(shuffled: DataFrame, path: str | None = None) -> DataFrame:
    """Write shuffled rows to one folder per shard, each file in slot order, and return the written table.

    ``path`` defaults to a new folder in the session's checkpoint folder.
    """
    spark = shuffled.sparkSession
    path = path or work_dir(spark, "shards")
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(shuffled.schema).parquet(path)

"""An upsert sink for streaming aggregates: a keyed changelog in Parquet.

Structured Streaming's update mode emits, in every micro-batch, the new value of each key the
batch changed. :class:`KeyedChangelog` appends those rows under ``batch_id=<n>/attempt=<id>``
(``foreachBatch``), and readers take, for every key, the row of the highest batch. Writing a
batch again after a restart lands in a new attempt folder with the same rows, so replays are
harmless and nothing written earlier is ever removed; the streaming checkpoint makes sure no
batch is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import path_exists


class KeyedChangelog:
    """Changelog of per-key values at ``path`` for rows shaped like ``schema``."""

    def __init__(self, path: str, keys: list[str], schema: T.StructType):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback: append the batch's changed keys."""
        target = f"{self.path}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex[:12]}"
        batch.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(target)

    def latest(self, spark: SparkSession) -> DataFrame:
        """The current value of every key: its row from the highest batch written."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType()),
                                                  T.StructField("attempt", T.StringType())])
        rows = spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), "batch_id").alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_available(stream: DataFrame, sink: KeyedChangelog, checkpoint: str, name: str,
                  output_mode: str = "update") -> None:
    """Process everything currently available in the source, then stop.

    Progress and state live in ``checkpoint``: running again with the same folder resumes after
    the last committed batch, so nothing is lost or counted twice.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write_batch)
        .trigger(availableNow=True)
        .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
        .start()
    )
    query.awaitTermination()

"""Near-duplicates among embedding vectors by Euclidean locality-sensitive hashing.

Vectors are brought to unit length, where the cosine fixes the distance. A table's key is made of
random projections, each shifted and cut into steps of one width (p-stable hashing, Datar et al.
2004): near vectors mostly fall into the same steps. Vectors that share a key in any table are
compared exactly. The number of projections grows with the logarithm of the number of vectors, so
that chance meetings stay few, and there are as many tables as the wanted recall needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import local_components
from tidepool.llm.groups import in_blocks, pairs_within, whole_groups
from tidepool.llm.words import scramble
from tidepool.operators.graph import connected_components
from tidepool.session import materialize

WIDTH = 1.6


def same_step(distance: float, width: float = WIDTH) -> float:
    """The chance that one projection puts two vectors at this distance into the same step."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def plan_tables(n_vectors: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table and number of tables."""
    near, far = same_step(math.sqrt(2 - 2 * min_cosine)), same_step(math.sqrt(2))
    n_projections = max(4, math.ceil(math.log(max(n_vectors, 2)) / -math.log(far)) - 2)
    return n_projections, math.ceil(math.log(1 - recall) / math.log(1 - near**n_projections))


def link_embeddings(vectors: DataFrame, min_cosine: float = 0.98, recall: float = 0.9999, seed: int = 0,
                    block_rows: int = 1000, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """One row per vector: its ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal labels whose cosine (in double precision) is at least ``min_cosine`` are
    linked; ``recall`` is the expected share of links found at just that cosine, more above it.
    ``n_links`` counts the vectors linked directly, copies included; ``component_id`` is the smallest
    id that links lead to, and ``kept`` marks the vector with that id. Rows without a label or id,
    and vectors that are null, zero, or hold null or non-finite numbers, have no links. Vectors of
    different lengths are never linked. Ids are taken to be unique.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & fine & F.exists("vector", lambda x: x != 0), F.lit(False))
    checked = materialize(rows.withColumn("valid", valid), "vectors")
    distinct = checked.where("valid").groupBy("label", "vector").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    n_projections, n_tables = plan_tables(checked.count(), min_cosine, recall)

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            lengths = np.diff(ends, prepend=0)
            unit, keys = np.empty(len(flat)), np.zeros((len(lengths), n_tables), dtype=np.uint64)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                at = (ends[own] - length)[:, None] + np.arange(length)
                x = flat[at] / np.abs(flat[at]).max(axis=1, keepdims=True)  # no overflow in the squares
                x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
                unit[at] = x
                rng = np.random.Generator(np.random.PCG64([seed, int(length)]))
                directions, shift = rng.standard_normal((length, n_tables * n_projections)), rng.random(n_tables * n_projections)
                steps = np.floor(x @ directions / WIDTH + shift).astype(np.int64).astype(np.uint64).reshape(len(own), n_tables, -1)
                for p in range(n_projections):
                    keys[own] = scramble(keys[own] * np.uint64(31) + steps[:, :, p] + np.uint64(length + 1))
            width = np.arange(len(lengths) + 1, dtype=np.int32) * n_tables
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), unit), batch.column(2), batch.column(3),
                pa.ListArray.from_arrays(width, keys.view(np.int64).ravel())], names=["label", "vector", "first", "copies", "keys"])

    id_type, label_type = (checked.schema[c].dataType.simpleString() for c in ("id", "label"))
    hashed = materialize(distinct.select("label", "vector", "first", "copies").mapInArrow(
        hash_vectors, f"label {label_type}, vector array<double>, first {id_type}, copies long, keys array<long>"), "hashed-vectors")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "meeting"):
            n = table.num_rows
            unit = [np.asarray(v) for v in table["vector"].to_pylist()]
            same_length = len({len(v) for v in unit}) == 1
            x = np.stack(unit) if same_length else unit
            keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(n, n_tables)
            number, copies = table["number"].to_numpy(), table["copies"].to_numpy()
            label = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
            links, left, right = np.zeros(n), [], []
            for i, j in pairs_within(table["meeting"].to_numpy(), table["block"].to_numpy(), 50_000):
                first = np.argmax(keys[i] == keys[j], axis=1) == number[i]  # this pair's first common table
                i, j = i[first & (label[i] == label[j])], j[first & (label[i] == label[j])]
                if same_length:
                    near = np.einsum("ij,ij->i", x[i], x[j]) >= min_cosine
                else:
                    near = np.array([len(x[a]) == len(x[b]) and x[a] @ x[b] >= min_cosine for a, b in zip(i, j)], dtype=bool)
                i, j = i[near], j[near]
                links += np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
                left.append(i)
                right.append(j)
            if left:
                root = local_components(np.concatenate(left), np.concatenate(right), n)
                found = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([
                    table["first"].combine_chunks().take(found), table["first"].combine_chunks().take(root[found]),
                    pa.array(links[found].astype(np.int64))], names=["first", "other", "links"])

    places = hashed.select("first", "label", F.posexplode("keys").alias("number", "key"))
    meetings = in_blocks(places, ["label", "number", "key"], "first", block_rows).select("first", "number", "block", "meeting")
    found = materialize(
        meetings.join(hashed, "first").repartition("meeting").sortWithinPartitions("meeting")
        .select("first", "label", "vector", "copies", "keys", "number", "block", "meeting")
        .mapInArrow(compare, f"first {id_type}, other {id_type}, links long"), "vector-links")
    components = connected_components(found.select(F.col("first").alias("a"), F.col("other").alias("b")))
    classes = (
        distinct.join(found.groupBy("first").agg(F.sum("links").alias("links")), "first", "left")
        .join(components.withColumnRenamed("id", "first"), "first", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "first").alias("component"), F.lit(True).alias("valid"))
    )
    return (
        checked.join(classes, ["valid", "label", "vector"], "left")
        .withColumn("component_id", F.coalesce("component", "id"))
        .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )

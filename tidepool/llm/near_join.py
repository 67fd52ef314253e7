"""Near-duplicate texts: a similarity join on the sets of their word 5-grams (shingles).

Candidates come from chosen-path splitting (Christiani, Pagh and Sivertsen 2018): all texts start in
one bucket per run; a bucket is split by the values of one or two sampled positions of the texts'
min-hash sketches, each value being a random shingle of its text, and so on, until a bucket is
small. There, sketches are compared pair by pair. An additional position is sampled so often that texts
just similar enough are expected to stay together on one branch, and runs are repeated until the
wanted share of them has met.

Texts linked by sketches form families. Inside a family all pairs are compared exactly, on
whole shingle sets. Large families are compared block by block, and only link counts and a tree of links
leave a task, never its pairs.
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
from tidepool.llm.words import find_words, hash_words, portions, scramble, text_buffer
from tidepool.operators.graph import connected_components
from tidepool.session import materialize

POSITIONS = 128
LEVELS = 3  # split at once, before bucket sizes are looked at again
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(column: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's shingles, repeats included, and the n + 1 offsets of the texts in them.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    raw, offsets = text_buffer(column)
    first, last, rows = find_words(raw, offsets)
    words, counts = hash_words(raw, first, last), np.diff(rows)
    total, begins = np.zeros(len(words), dtype=np.uint64), np.ones(len(words), dtype=bool)
    ends = np.repeat(rows[1:], counts)
    for k in range(size):
        at = np.arange(len(words)) + k
        inside = at < ends
        total = total * np.uint64(0x9E6C63D0876A9A35) + np.where(inside, words[np.minimum(at, len(words) - 1)], np.uint64(0)) if len(words) else total
    place = np.arange(len(words)) - np.repeat(rows[:-1], counts)
    begins = place <= np.repeat(np.maximum(counts - size, 0), counts)
    return scramble(total[begins]), np.concatenate([[0], np.cumsum(np.where(counts, np.maximum(counts - size, 0) + 1, 0))])


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest value of each text's shingles under each of the hash functions; every text must have some."""
    out = np.empty((len(offsets) - 1, POSITIONS), dtype=np.uint32)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = np.minimum.reduceat(hashes * factor, offsets[:-1]) >> np.uint64(32)
    return out


def split(rows: np.ndarray, nodes: np.ndarray, sketches: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """One level down: the buckets that each row of ``sketches`` goes to from its present bucket.

    Every bucket samples one position, and a second one so often that a pair with the given
    similarity is expected to share one child.
    """
    found = []
    for turn, chance in ((1, 1.0), (2, 1 / similarity - 1)):
        draw = scramble(nodes + np.uint64(turn))
        goes = (draw >> np.uint64(11)).astype(np.float64) / 2.0**53 < chance
        position = (scramble(draw) % np.uint64(POSITIONS)).astype(np.int64)[goes]
        value = sketches[rows[goes], position].astype(np.uint64)
        found.append((rows[goes], scramble(scramble(nodes[goes] * np.uint64(5) + position.astype(np.uint64)) + value)))
    return np.concatenate([r for r, _ in found]), np.concatenate([n for _, n in found])


def count_runs(similarity: float, recall: float, depth: int) -> int:
    """Runs after which a pair with just this similarity has shared a bucket at ``depth`` with chance ``recall``."""
    apart, extra = 0.0, 1 / similarity - 1
    for _ in range(depth):
        lost = 1 - similarity + similarity * apart
        apart = (1 - extra) * lost + extra * lost * lost
    return math.ceil(math.log(1 - recall) / math.log(apart))


def link_texts(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999, bucket_rows: int = 500, block_rows: int = 1000,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``class_id``, ``n_links`` and ``kept``.

    Texts are linked if the Jaccard similarity of their shingle sets is at least ``similarity``;
    ``recall`` is the expected share of such links found at just that similarity, more above it.
    ``n_links`` counts the documents linked directly, copies included. ``class_id`` is the smallest id
    that links lead to, and ``kept`` marks the document with that id.

    Null and blank texts have no shingles and no links. Ids are integers; rows with equal ids share a
    class, and rows without an id have no links.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.md5(text_col).alias("version"), F.col(text_col).alias("text")).where(
        F.col("id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    n_runs = count_runs(similarity, recall, 2 * LEVELS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in portions(batch.column(2)):
                found = sketch(*shingles(part))
                n = len(found)
                rows = np.tile(np.arange(n), n_runs)
                nodes = scramble(np.repeat(np.arange(n_runs, dtype=np.uint64), n))
                for _ in range(LEVELS):
                    rows, nodes = split(rows, nodes, found, similarity)
                order = np.argsort(rows, kind="stable")
                offsets = np.searchsorted(rows[order], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(at, n) for c in (0, 1)), pa.array([row.tobytes() for row in found], pa.binary()),
                    pa.array([row.tobytes() for row in found.astype(np.uint8)], pa.binary()),
                    pa.ListArray.from_arrays(offsets, nodes[order].view(np.int64))], names=["id", "version", "sketch", "signs", "nodes"])
                at += n

    id_type = texts.schema["id"].dataType.simpleString()
    distinct = materialize(
        texts.mapInArrow(place, f"id {id_type}, version string, sketch binary, signs binary, nodes array<long>")
        .groupBy("version").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"),
                                F.any_value(F.struct("sketch", "signs", "nodes")).alias("s"))
        .select("version", "first", "copies", "s.*"), "sketches")

    def deeper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype=np.uint32).reshape(-1, POSITIONS)
            rows, nodes = np.arange(len(found)), batch.column(1).to_numpy().view(np.uint64)
            for _ in range(LEVELS if len(found) else 0):
                rows, nodes = split(rows, nodes, found, similarity)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(nodes.view(np.int64))], names=["first", "node"])

    def sized(places: DataFrame) -> DataFrame:
        """Texts by bucket, with the bucket's size, where they have company."""
        sizes = places.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        return materialize(places.join(sizes, "node").select("first", "node", "n"), "buckets")

    upper = sized(distinct.select("first", F.explode("nodes").alias("node")))
    lower = sized(upper.where(F.col("n") > bucket_rows).join(distinct, "first").select("first", "node", "sketch")
                  .mapInArrow(deeper, f"first {id_type}, node long"))

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enough = POSITIONS * (similarity - 4 * math.sqrt(similarity * (1 - similarity) / POSITIONS))
        for table in whole_groups(batches, "node"):
            signs = np.frombuffer(b"".join(table["signs"].to_pylist()), dtype=np.uint8).reshape(-1, POSITIONS)
            left, right = [], []
            for i, j in pairs_within(table["node"].to_numpy(), np.zeros(len(signs), dtype=np.int32)):
                near = np.count_nonzero(signs[i] == signs[j], axis=1) >= enough
                left.append(i[near])
                right.append(j[near])
            if left:
                root = local_components(np.concatenate(left), np.concatenate(right), len(signs))
                linked = np.flatnonzero(root != np.arange(len(root)))
                first = table["first"].combine_chunks()
                yield pa.RecordBatch.from_arrays([first.take(pa.array(linked)), first.take(pa.array(root[linked]))], names=["a", "b"])

    small = upper.where(F.col("n") <= bucket_rows).union(lower.where(F.col("n") <= bucket_rows))
    near = (
        small.join(distinct.select("first", "signs"), "first").repartition("node").sortWithinPartitions("node")
        .select("first", "node", "signs").mapInArrow(compare_sketches, f"a {id_type}, b {id_type}")
    )
    # Texts that still fill a large bucket share six random shingles: one family, to be compared exactly.
    large = lower.where(F.col("n") > bucket_rows)
    near = near.union(large.join(large.groupBy("node").agg(F.min("first").alias("b")), "node").select("first", "b"))
    families = connected_components(near.distinct())

    def compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "meeting", 500):
            meeting = table["meeting"].to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1], [True]]))
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield from _link_sets(table.slice(a, b - a), similarity)

    members = distinct.select("version", "first", "copies").join(families.withColumnRenamed("id", "first"), "first")
    meetings = in_blocks(members, ["component"], "first", block_rows).select("version", "first", "copies", "block", "meeting")
    found = materialize(
        texts.withColumnRenamed("id", "first").join(meetings, ["first", "version"]).repartition("meeting")
        .sortWithinPartitions("meeting", "first", "version").select("first", "copies", "text", "version", "block", "meeting")
        .mapInArrow(compare_sets, f"first {id_type}, other {id_type}, links long"), "text-links")
    components = connected_components(found.select(F.col("first").alias("a"), F.col("other").alias("b")))
    classes = (
        distinct.select("version", "first", "copies")
        .join(found.groupBy("first").agg(F.sum("links").alias("links")), "first", "left")
        .join(components.withColumnRenamed("id", "first"), "first", "left")
        .select("version", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "first").alias("component"))
    )
    version = F.when(F.col(id_col).isNotNull(), F.md5(text_col))
    return (
        docs.select(F.col(id_col).alias("id"), version.alias("version")).join(classes, "version", "left")
        .withColumn("class_id", F.coalesce("component", "id"))
        .select(F.col("id").alias(id_col), "class_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("kept"))
    )


def _link_sets(table: pa.Table, similarity: float) -> Iterator[pa.RecordBatch]:
    """Exact links among the texts of one meeting: per linked text their number and one text it leads to."""
    ids, versions = table["first"].to_numpy(), table["version"].to_pylist()
    fresh = [i for i in range(len(ids)) if not i or (ids[i], versions[i]) != (ids[i - 1], versions[i - 1])]  # repeated rows count once
    table = table.take(pa.array(fresh))
    n, copies, block = table.num_rows, table["copies"].to_numpy(), table["block"].to_numpy()
    hashes, offsets = shingles(table["text"].combine_chunks())
    text = np.repeat(np.arange(n), np.diff(offsets))
    order = np.lexsort((text, hashes))
    hashes, text = hashes[order], text[order]
    once = np.ones(len(hashes), dtype=bool)
    once[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[once], text[once]
    sizes = np.bincount(text, minlength=n)
    _, term, held_by = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = held_by[term] > 1
    text, term = text[shared], np.unique(term[shared], return_inverse=True)[1]  # still ascending by shingle
    common = np.zeros((n, n), dtype=np.float32)
    step = 4096  # shingles at a time
    for at in range(0, int(term[-1]) + 1 if len(term) else 0, step):
        a, b = np.searchsorted(term, [at, at + step])
        holds = np.zeros((n, step), dtype=np.float32)
        holds[text[a:b], term[a:b] - at] = 1
        common += holds @ holds.T
    near = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    near &= (block[:, None] != block[None, :]) if block.min() != block.max() else ~np.eye(n, dtype=bool)
    links = near @ copies
    root = local_components(*np.nonzero(np.triu(near)), n)
    linked = np.flatnonzero(links)
    first = table["first"].combine_chunks()
    if len(linked):
        yield pa.RecordBatch.from_arrays([
            first.take(pa.array(linked)), first.take(pa.array(root[linked])), pa.array(links[linked].astype(np.int64))],
            names=["first", "other", "links"])

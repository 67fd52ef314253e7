"""Removing passages that an earlier document holds, by exact comparison of all word windows.

Windows of consecutive words are sorted into buckets by their minimiser, the three-word sequence
in them with the smallest hash. Neighbouring windows mostly share it, so they travel as one packed
string of words (a super-k-mer) instead of one string each. In its bucket, equal windows meet and
are sorted; all but those of the document with the smallest id are repeats.

Documents are worked on in batches of a few megabytes. A batch sends a passage that many of its
documents share once, with their smallest id, so the most frequent passage of a collection reaches
its bucket once per batch. The buckets answer with the windows that are known from elsewhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.words import find_words, hash_words, scramble, text_buffer

MINIMISER = 3
_B = "__batch"
_LAST_ID = np.iinfo(np.int64).max


def _rolling(words: np.ndarray, window: int, base: int) -> np.ndarray:
    """A hash of every run of ``window`` words."""
    n = len(words) - window + 1
    total = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(window if n > 0 else 0):
        total = total * np.uint64(base) + words[k:k + n]
    return scramble(total)


def _minima(words: np.ndarray, gram: int, window: int) -> np.ndarray:
    """For every window, the smallest hash of ``gram`` consecutive words in it."""
    lowest = _rolling(words, gram, 0xD1342543DE82EF95)
    width, reach = 1, window - gram + 1
    while width < reach:  # minima over ever longer stretches
        step = min(width, reach - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return lowest


def _window_hashes(words: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of the windows that begin at ``starts``."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
    return (_rolling(words, window, 0x2545F4914F6CDD1D)[starts],
            _rolling(scramble(words ^ np.uint64(0x5DEECE66D)), window, 0x9E6C63D0876A9A35)[starts])


def _span_hashes(words: np.ndarray, begin: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """A hash of each run of words, whatever its length and place."""
    base = 0x9E6C63D0876A9A35
    powers = np.cumprod(np.full(len(words), base, dtype=np.uint64), dtype=np.uint64)
    undo = np.cumprod(np.full(len(words), pow(base, -1, 1 << 64), dtype=np.uint64), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
    return scramble((sums[begin + n_words] - sums[begin]) * undo[begin] + n_words.astype(np.uint64))


def _first_documents(h1: np.ndarray, h2: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window, the smallest id among the documents with an equal window."""
    if not len(h1):
        return docs
    order = np.argsort(h1)
    a, b = h1[order], h2[order]
    start = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    lowest = np.repeat(np.minimum.reduceat(docs[order], start), np.diff(np.append(start, len(a))))
    out = np.empty_like(docs)
    out[order] = lowest
    return out


def _steps(values: np.ndarray, cuts: list[int]) -> np.ndarray:
    """Each value less the one before it; the first of each stretch between ``cuts`` stays as it is."""
    out = np.diff(values, prepend=0)
    if len(cuts) > 1:
        out[cuts[:-1]] = values[cuts[:-1]]
    return out


def _undo_steps(steps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])
    return sums[1:] - np.repeat(sums[np.cumsum(lengths) - lengths], lengths)


class _Batch:
    """The words and windows of a batch of documents, in one order however its rows arrived."""

    def __init__(self, table: pa.Table, window: int) -> None:
        self.table = table.take(pc.sort_indices(table, [(f"{_B}_id", "ascending"), (f"{_B}_tie", "ascending")]))
        self.raw, self.offsets = text_buffer(self.table[f"{_B}_text"].combine_chunks())
        self.first, self.last, self.rows = find_words(self.raw, self.offsets)
        self.words = hash_words(self.raw, self.first, self.last)
        counts = np.diff(self.rows)
        has_window = np.ones(len(self.first), dtype=bool)
        tail = np.minimum(counts, window - 1)  # the last words of a text begin no window
        ends = np.repeat(self.rows[1:], tail) - 1 - (np.arange(tail.sum()) - np.repeat(np.cumsum(tail) - tail, tail))
        has_window[ends] = False
        self.starts = np.flatnonzero(has_window)
        ids = self.table[f"{_B}_id"].to_numpy()
        self.docs = np.repeat(ids, counts)[self.starts]

    def super_kmers(self, window: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Minimiser, first window and number of windows of each run of windows, as indices into ``starts``.

        Windows with one of the ``common`` minimisers are told apart by a longer one as well.
        """
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        lowest = _minima(self.words, MINIMISER, window)[self.starts]
        if len(common):
            longer = _minima(self.words, (MINIMISER + window + 1) // 2, window)[self.starts]
            lowest = np.where(np.isin(lowest, common), scramble(lowest + longer), lowest)
        new = np.ones(len(lowest), dtype=bool)
        new[1:] = (lowest[1:] != lowest[:-1]) | (np.diff(self.starts) != 1)
        at = np.flatnonzero(new)
        return lowest[at], at, np.diff(np.append(at, len(lowest)))


def _common_minimisers(batched: DataFrame, window: int, share: float) -> np.ndarray:
    """Minimisers of at least ``share`` of all windows in a seeded sample of the texts; 1 / ``share`` at most.

    They decide only how the windows are spread over buckets.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sizes = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for batch in batches:
            minimiser, _, n = _Batch(pa.Table.from_batches([batch]), window).super_kmers(window, np.zeros(0, dtype=np.uint64))
            found.append(minimiser)
            sizes.append(n)
        keys, group = np.unique(np.concatenate(found), return_inverse=True)
        n = np.bincount(group, np.concatenate(sizes), len(keys)).astype(np.int64)
        kept = n >= share * n.sum()
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *keys[kept].view(np.int64).tolist()], pa.int64()), pa.array([n.sum(), *n[kept]], pa.int64())], names=["minimiser", "n"])

    sample = batched.where(F.pmod(f"{_B}_tie", F.lit(64)) == 0).select(f"{_B}_id", f"{_B}_tie", f"{_B}_text")
    counts = {r["minimiser"]: r["n"] for r in sample.mapInArrow(count, "minimiser long, n long").groupBy("minimiser").agg(
        F.sum("n").alias("n")).sort(F.desc("n")).limit(int(1 / share) + 1).collect()}
    total = counts.pop(None, 0)
    return np.array([m for m, n in counts.items() if n >= share * total], dtype=np.int64).view(np.uint64)


def drop_repeated_passages(docs: DataFrame, window: int = 13, batch_bytes: int = 4 << 20, common_share: float = 0.0005, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` without the words that are covered by a window of an earlier document.

    A window is ``window`` consecutive words of one text; one that also begins in a document with a
    smaller id is removed, judged on the texts as they came. Adds ``n_words`` (before) and
    ``n_removed``; input columns of these names are replaced. What stays of a text keeps its white space.

    Texts shorter than a window stay whole, null texts become empty. Ids are integers; documents
    with equal ids don't count as earlier than each other, and those without an id come last.

    Windows whose minimiser makes up ``common_share`` of all are spread over many buckets.
    """
    docs = docs.drop("n_words", "n_removed")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_batches = max(1, math.ceil(total / batch_bytes))
    tie = F.xxhash64(text_col)
    batched = docs.withColumns({
        _B: F.pmod(F.xxhash64(id_col, tie), F.lit(n_batches)).cast("int"),
        f"{_B}_id": F.coalesce(F.col(id_col).cast("long"), F.lit(int(_LAST_ID))), f"{_B}_tie": tie, f"{_B}_text": F.col(text_col),
    }).drop(text_col)

    common = _common_minimisers(batched, window, common_share)

    def pack(table: pa.Table) -> pa.Table:
        number, batch = table[_B][0].as_py(), _Batch(table, window)
        minimiser, at, n = batch.super_kmers(window, common)
        begin, n_words = batch.starts[at], n + window - 1
        same = _span_hashes(batch.words, begin, n_words)
        _, once = np.unique(same, return_index=True)  # rows are in id order: the first has the smallest id
        once = np.sort(once)  # in text order, where neighbours compress well
        bucket = (minimiser[once] % np.uint64(n_batches)).astype(np.int64)
        once = once[np.argsort(bucket, kind="stable")]
        bucket = np.sort(bucket)
        text = batch.raw.tobytes()
        low, high = batch.first[begin[once]].tolist(), batch.last[begin[once] + n_words[once] - 1].tolist()
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(once)] if len(once) else [0]
        packed = [pa.compress(b" ".join([text[low[i]:high[i]] for i in range(a, b)]), "zstd", asbytes=True)
                  for a, b in zip(cuts[:-1], cuts[1:])]
        sizes = [sum(high[a:b]) - sum(low[a:b]) + b - a - 1 for a, b in zip(cuts[:-1], cuts[1:])]
        offsets = pa.array(cuts, pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(kind))) for x, kind in (
            (_steps(begin[once], cuts), np.int32), (n_words[once], np.int32), (_steps(batch.docs[at][once], cuts), np.int64))]
        return pa.table([pa.array(bucket[cuts[:-1]].astype(np.int32) if len(once) else [], pa.int32()),
                         pa.array([number] * len(packed), pa.int32()), pa.array(packed, pa.binary()), pa.array(sizes, pa.int64()), *lists],
                        names=["bucket", "batch", "packed", "size", "begin", "n_words", "doc"])

    def unpack(table: pa.Table) -> tuple[np.ndarray, ...]:
        """Two hashes, document, batch and place of every window in some packed rows."""
        texts = [pa.decompress(p, size, "zstd", asbytes=True) for p, size in zip(table["packed"].to_pylist(), table["size"].to_pylist())]
        raw = np.frombuffer(b" ".join(texts), dtype=np.uint8)
        del texts
        words = hash_words(raw, *find_words(raw, np.array([0, len(raw)]))[:2])
        begin, n_words, doc = (table[c].combine_chunks().flatten().to_numpy() for c in ("begin", "n_words", "doc"))
        held = table["begin"].combine_chunks().value_lengths().to_numpy()
        begin, doc, batch = _undo_steps(begin, held), _undo_steps(doc, held), np.repeat(table["batch"].to_numpy(), held)
        n = n_words.astype(np.int64) - window + 1
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        starts = np.repeat(np.cumsum(n_words, dtype=np.int64) - n_words, n) + within
        return *_window_hashes(words, starts, window), np.repeat(doc, n), np.repeat(batch, n), (np.repeat(begin, n) + within).astype(np.int32)

    def sort_windows(table: pa.Table) -> pa.Table:
        portion = np.cumsum(table["size"].to_numpy()) >> 20  # a megabyte at a time, as words take far more room than windows
        cuts = np.flatnonzero(np.concatenate([[True], portion[1:] != portion[:-1], [True]])).tolist()
        h1, h2, docs_of, batch, place = (np.concatenate(c) for c in zip(*(unpack(table.slice(a, b - a)) for a, b in zip(cuts[:-1], cuts[1:]))))
        known = _first_documents(h1, h2, docs_of) < docs_of
        to, at = batch[known], place[known]
        order = np.argsort(to, kind="stable")
        numbers, cuts = np.unique(to[order], return_index=True)
        return pa.table([pa.array(numbers.astype(np.int32)), pa.ListArray.from_arrays(
            np.append(cuts, len(to)).astype(np.int32), pa.array(at[order].astype(np.int32)))], names=[_B, "known"])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        batch = _Batch(table, window)
        known = np.zeros(len(batch.first), dtype=bool)
        for part in answers["known"].chunks:
            known[part.flatten().to_numpy()] = True
        h1, h2 = _window_hashes(batch.words, batch.starts, window)
        here = _first_documents(h1, h2, batch.docs)
        elsewhere = np.where(known[batch.starts] & (batch.docs == here), np.int64(-1), np.int64(0))  # before the first one here
        repeated = (here < batch.docs) | (_first_documents(h1, h2, elsewhere) < 0)
        cover = np.zeros(len(batch.first) + 1, dtype=np.int64)
        cover[batch.starts[repeated]] += 1
        np.subtract.at(cover, batch.starts[repeated] + window, 1)
        gone = np.cumsum(cover[:-1]) > 0
        ends = np.append(batch.first[1:], len(batch.raw))  # a word goes with the white space after it
        filled = np.diff(batch.rows) > 0
        ends[batch.rows[1:][filled] - 1] = batch.offsets[1:][filled]
        edges = np.zeros(len(batch.raw) + 1, dtype=np.int8)
        np.add.at(edges, batch.first[gone], 1)
        np.subtract.at(edges, ends[gone], 1)
        stays = np.cumsum(edges[:-1], dtype=np.int8) == 0
        left = np.cumsum(stays, dtype=np.int32)
        offsets = np.where(batch.offsets > 0, left[batch.offsets - 1], 0) if len(left) else batch.offsets
        text = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(batch.raw[stays])])
        removed = np.concatenate([[0], np.cumsum(gone)])[batch.rows]
        columns = {text_col: text.cast(pa.string()), "n_words": pa.array(np.diff(batch.rows)), "n_removed": pa.array(np.diff(removed))}
        return pa.table([columns[c] if c in columns else batch.table[c] for c in schema.names], names=schema.names)

    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    packed = batched.groupBy(_B).applyInArrow(
        pack, "bucket int, batch int, packed binary, size long, begin array<int>, n_words array<int>, doc array<long>")
    answers = packed.groupBy("bucket").applyInArrow(sort_windows, f"{_B} int, known array<int>")
    return batched.groupBy(_B).cogroup(answers.groupBy(_B)).applyInArrow(remove, schema)

"""Byte strings that occur more than once in a collection, found with suffix arrays around shared anchors.

Every string of ``least`` bytes holds an anchor: the place whose next bytes have the smallest hash.
Equal strings have it at the same distance from their start, so a repeat shows as two anchors with
equal bytes around them. Neighbouring strings mostly share their anchor, which leaves one suffix to
sort for every hundred bytes or more of text.

The suffixes of one anchor are sorted and the lengths of their common beginnings scanned with a stack, which gives the
tree of common-prefix intervals. Within an interval the bytes before the anchor decide: suffixes that
continue differently to the left and to the right form a maximal repeat, reported with all its places.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.groups import whole_groups
from tidepool.llm.words import portions, scramble, text_buffer
from tidepool.session import materialize

_STEP = 1 << 20  # bytes looked at together
_BASE = 0x9E6C63D0876A9A35
_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, size=256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, dtype=np.uint64), np.cumprod(np.full(n, base, dtype=np.uint64), dtype=np.uint64)])


def find_anchors(raw: np.ndarray, offsets: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of text whose strings of ``least`` bytes share an anchor, for the texts ``raw[offsets[i]:offsets[i + 1]]``.

    Gives arrays in portions: text, first byte, anchor and end of each stretch (places in ``raw``), a hash of
    the bytes at the anchor, and a hash of the whole stretch.
    """
    gram = max(1, least // 4)
    place_bits = np.uint64((1 << 24) - 1)
    longest = min(_STEP + least, len(raw)) + 1
    powers, undo = _powers(_BASE, longest), _powers(pow(_BASE, -1, 1 << 64), longest)
    for at in range(0, len(raw) - least + 1, _STEP):
        part = raw[at:at + _STEP + least - 1]
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_CODES[part] * powers[:len(part)], dtype=np.uint64)])
        grams = scramble((sums[gram:] - sums[:-gram]) * undo[:len(part) - gram + 1])
        lowest = (grams & ~place_bits) | np.arange(len(grams), dtype=np.uint64)  # of equal hashes the first place wins
        width, reach = 1, least - gram + 1
        while width < reach:  # minima over ever longer stretches
            step = min(width, reach - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        anchor = (lowest & place_bits).astype(np.int64)
        text = np.searchsorted(offsets, np.arange(at, at + len(anchor)), side="right") - 1
        inside = np.arange(at, at + len(anchor)) + least <= offsets[text + 1]
        starts = np.flatnonzero(inside)
        if not len(starts):
            continue
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (np.diff(anchor[starts]) != 0) | (np.diff(starts) != 1) | (np.diff(text[starts]) != 0)
        first = starts[new]
        end = np.append(starts[np.flatnonzero(new)[1:] - 1], starts[-1]) + least
        shape = ((anchor[first] - first) << 32 | (end - first)).astype(np.uint64)
        content = scramble((sums[end] - sums[first]) * undo[first] + scramble(shape))
        yield text[first], first + at, anchor[first] + at, end + at, grams[anchor[first]], content


def prefix_intervals(common: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """The interval tree of sorted strings: ``length, first, end`` for strings first to end - 1 that share ``length`` beginnings.

    ``common[i]`` is the length of the common beginning of strings i and i + 1.
    """
    waiting: list[tuple[int, int]] = []
    for i, length in enumerate([*common, -1]):
        first = i
        while waiting and waiting[-1][0] > length:
            shared, first = waiting.pop()
            yield shared, first, i + 1
        if length >= 0 and (not waiting or waiting[-1][0] < length):
            waiting.append((length, first))


def _common(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def maximal_repeats(before: Sequence[bytes], after: Sequence[bytes], copies: Sequence[int], least: int) -> Iterator[tuple[list[int], int, int]]:
    """Maximal repeats of ``least`` bytes or more around one anchor: their members, and the bytes shared before and after it.

    Member i is a different string each, ``before[i] + after[i]``, the anchor lying between; it occurs ``copies[i]`` times.
    """
    for i, n in enumerate(copies):
        if n > 1 and len(before[i]) + len(after[i]) >= least:
            yield [i], len(before[i]), len(after[i])
    if len(copies) < 2:
        return
    back = [b[::-1] for b in before]
    deepest = max(map(len, back))
    order = sorted(range(len(after)), key=after.__getitem__)
    common = [_common(after[i], after[j]) for i, j in zip(order, order[1:])]
    for right, first, end in prefix_intervals(common):
        need = max(least - right, 0)
        if need > deepest:
            continue
        alike: dict[bytes, list[tuple[bytes, int, int]]] = defaultdict(list)
        branch = 0  # which of the interval's continuations a suffix belongs to
        for place in range(first, end):
            branch += place > first and common[place - 1] == right
            i = order[place]
            if len(back[i]) >= need:
                alike[back[i][:need]].append((back[i], i, branch))
        for found in alike.values():
            if len(found) < 2 or found[0][2] == found[-1][2]:
                continue
            found.sort()
            shared = [_common(a[0], b[0]) for a, b in zip(found, found[1:])]
            for left, low, high in prefix_intervals(shared):
                if any(f[2] != found[low][2] for f in found[low + 1:high]):  # continues in two ways on the right, too
                    yield [i for _, i, _ in found[low:high]], left, right


def repeated_reach(before: Sequence[bytes], after: Sequence[bytes], copies: Sequence[int], least: int) -> dict[int, tuple[int, int]]:
    """For each member with a repeat, how many bytes before and after the anchor lie in repeats; members are as in :func:`maximal_repeats`.

    All repeats around an anchor touch it, so together they cover one stretch of each member.
    """
    reach: dict[int, tuple[int, int]] = {}
    for members, left, right in maximal_repeats(before, after, copies, least):
        for i in members:
            far = reach.get(i, (0, 0))
            if left > far[0] or right > far[1]:
                reach[i] = max(left, far[0]), max(right, far[1])
    return reach


def _row_key(id_col: str, text_col: str) -> Column:
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("-")), F.lit(" "), F.coalesce(text_col, F.lit("")))))


def _search(docs: DataFrame, least: int, group_rows: int, id_col: str, text_col: str, merged: bool) -> tuple[DataFrame, DataFrame]:
    """The stretches of all texts, and the repeats within each different stretch that ``gram`` and ``content`` name.

    Repeats nest, so a stretch that many others resemble has many. ``merged`` gives one row for all that they cover
    in a stretch, without ``repeat`` and ``n_places``.
    """
    texts = docs.select(_row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text")).where(
        F.octet_length(text_col) >= least)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in portions(batch.column(1), _STEP):
                raw, offsets = text_buffer(part)
                for text, first, anchor, end, gram, content in find_anchors(raw, offsets, least):
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(text + at)), pa.array((first - offsets[text]).astype(np.int32)),
                        pa.array((anchor - first).astype(np.int32)), pa.array((end - first).astype(np.int32)),
                        pa.array(gram.view(np.int64)), pa.array(content.view(np.int64))],
                        names=["row_key", "begin", "anchor", "length", "gram", "content"])
                at += len(part)

    pieces = materialize(texts.mapInArrow(
        stretches, "row_key binary, begin int, anchor int, length int, gram long, content long"), "stretches")
    contents = pieces.groupBy("gram", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row_key", "begin", "anchor", "length")).alias("at"))
    anchors = contents.groupBy("gram").agg(F.sum("copies").alias("total"), F.count(F.lit(1)).alias("n")).where("total > 1")
    wanted = contents.join(anchors, "gram").select("gram", "content", "copies", "n", "at.*")
    strings = materialize(
        wanted.join(texts, "row_key").select(
            "gram", "content", "copies", "n", "anchor",
            F.substring(F.col("text").cast("binary"), F.col("begin") + 1, F.col("length")).alias("string")), "repeated-stretches")

    columns = ["gram", "content", "within", "length", *([] if merged else ["repeat", "n_places"])]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram"):
            grams, copies, anchor = (table[c].to_numpy() for c in ("gram", "copies", "anchor"))
            string = table["string"].to_pylist()
            cuts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1], [True]])).tolist()
            rows, begin, length, repeat, places = [], [], [], [], []
            for low, high in zip(cuts[:-1], cuts[1:]):
                at, n = anchor[low:high].tolist(), copies[low:high].tolist()
                before = [s[:a] for s, a in zip(string[low:high], at)]
                after = [s[a:] for s, a in zip(string[low:high], at)]
                if merged:
                    reach = repeated_reach(before, after, n, least)
                    rows += [low + i for i in reach]
                    begin += [at[i] - left for i, (left, _) in reach.items()]
                    length += [left + right for left, right in reach.values()]
                    continue
                for members, left, right in maximal_repeats(before, after, n, least):
                    i = members[0]
                    name = hashlib.blake2b(string[low + i][at[i] - left:at[i] + right], digest_size=8).hexdigest()
                    rows += [low + i for i in members]
                    begin += [at[i] - left for i in members]
                    length += [left + right] * len(members)
                    repeat += [name] * len(members)
                    places += [sum(n[i] for i in members)] * len(members)
            found = table.select(["gram", "content"]).take(pa.array(rows, pa.int64())).combine_chunks()
            names = [] if merged else [pa.array(repeat, pa.string()), pa.array(places, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*(c.combine_chunks() if c.num_chunks != 1 else c.chunk(0) for c in found.columns), pa.array(begin, pa.int32()),
                 pa.array(length, pa.int32()), *names], names=columns)

    sorted_here = (
        strings.where(F.col("n") <= group_rows).select("gram", "content", "copies", "anchor", "string").repartition("gram")
        .dropDuplicates(["gram", "content"])  # repeated rows bring their strings repeatedly
        .sortWithinPartitions("gram").mapInArrow(
            scan, "gram long, content long, within int, length int" + ("" if merged else ", repeat string, n_places long")))
    single = strings.where(F.col("n") > group_rows).dropDuplicates(["gram", "content"]).select(
        "gram", "content", "copies", "string", F.explode(F.sequence(F.lit(0), F.octet_length("string") - least)).alias("within")
    ).select("gram", "content", "copies", "within", F.md5(F.substring("string", F.col("within") + 1, F.lit(least))).alias("repeat"))
    counted = single.join(single.groupBy("repeat").agg(F.sum("copies").alias("n_places")).where("n_places > 1"), "repeat").select(
        "gram", "content", "within", F.lit(least).alias("length"), "repeat", "n_places")
    if merged:
        first, last = F.min("within"), F.max("within")
        counted = counted.groupBy("gram", "content").agg(first.alias("within"), (last - first + least).alias("length"))
    return pieces.select("row_key", "begin", "gram", "content"), sorted_here.union(counted)


def find_repeats(docs: DataFrame, least: int = 400, group_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All places of all repeated strings of ``least`` or more bytes: ``row_key, begin, length, repeat, n_places``.

    ``begin`` and ``length`` are in bytes of the UTF-8 text; ``repeat`` names the string and ``n_places`` counts its
    places in the collection. ``row_key`` is a checksum of id and text, so repeated rows share it and count each. Strings
    are followed as far as their anchor reaches; a longer repeat is reported as overlapping pieces that cover
    the same bytes. Null, empty and short texts have no repeats.

    An anchor with more than ``group_rows`` different surroundings is not sorted in one task: there, every
    string of ``least`` bytes is counted on its own.
    """
    stretches, repeats = _search(docs, least, group_rows, id_col, text_col, merged=False)
    return repeats.join(stretches, ["gram", "content"]).select(
        "row_key", (F.col("begin") + F.col("within")).alias("begin"), "length", "repeat", "n_places")


def drop_repeated_strings(docs: DataFrame, least: int = 400, group_rows: int = 20_000, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with what remains of each text once all bytes are gone that lie in a string of ``least`` bytes occurring twice.

    Every place of such a string goes, the first one too, judged on the texts as they came. Adds ``kept`` (binary, as a
    cut may fall inside a character), ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (removed stretches); input
    columns of these names are replaced. Null texts count as empty; repeated rows are repeats of each other.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    stretches, covered = _search(docs, least, group_rows, id_col, text_col, merged=True)
    begin = F.col("begin") + F.col("within")
    spans = stretches.join(covered, ["gram", "content"]).groupBy(F.col("row_key").alias("__row")).agg(
        F.sort_array(F.collect_set(F.struct(begin.alias("begin"), (begin + F.col("length")).alias("end")))).alias("__spans"))

    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept, removed, counts = texts.fill_null(b"").to_pylist(), np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        begin, end = (found.flatten().field(name).to_numpy().tolist() for name in ("begin", "end"))
        limits = np.concatenate([[0], np.cumsum(found.value_lengths().fill_null(0).to_numpy())])
        for i in np.flatnonzero(np.diff(limits)).tolist():
            text, rest, reached = kept[i], [], -1
            for low, high in zip(begin[limits[i]:limits[i + 1]], end[limits[i]:limits[i + 1]]):
                if low > reached:
                    rest.append(text[max(reached, 0):low])
                reached = max(reached, high)
            kept[i] = b"".join([*rest, text[reached:]])
            removed[i], counts[i] = len(text) - len(kept[i]), len(rest)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed), pa.array(counts)], names=["kept", "n_removed", "n_spans"])

    joined = docs.withColumn("__row", _row_key(id_col, text_col)).join(spans, "__row", "left")
    return joined.withColumn("__cut", cut(F.col(text_col).cast("binary"), "__spans")).select(
        *docs.columns, F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), "__cut.*")

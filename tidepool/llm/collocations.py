"""Phrases whose words belong together, counted as a weighted de Bruijn graph of word sequences.

Only the longest sequences are counted in the texts: each is an edge from the words it begins with to those
it ends with. What flows through a node is the count of its shorter phrase: all edges that leave it, and the
places where a piece of text ends with it. Paths without branches are compacted, which gives the passages that always
come as a whole.

Tasks count the edges of their texts and send them packed, those of one node to one bucket. Nodes of two very
frequent words are spread over many buckets, and their parts added up afterwards.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.words import find_words, hash_words, portions, scramble, text_buffer
from tidepool.operators.graph import connected_components
from tidepool.session import materialize

_BASE = np.uint64(0x9E6C63D0876A9A35)
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_BETWEEN = _ENDS_PIECE.copy()
_BETWEEN[[ord(" "), ord("\t")]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_PACKED = "bucket int, lang string, packed binary, size long, counts binary"


def _prefix_hashes(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on."""
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(length):
        total = total * _BASE + words[at + k]
    return scramble(total)


def _common_words(docs: DataFrame, share: float, text_col: str) -> np.ndarray:
    """Hashes of the words that make up ``share`` of a seeded sample of the texts: at most 1 / ``share``.

    They decide only how the work is spread.
    """
    sample = docs.where(F.pmod(F.xxhash64(text_col), F.lit(64)) == 0).select(
        F.explode(F.split(F.lower(text_col), r"[ \t\n\x0B-\r.,;:!?]+")).alias("word")).where("word <> ''")
    counts = sample.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = [row["word"].encode() for row in counts.where(F.col("n") >= max(share * total, 1)).select("word").limit(int(1 / share)).collect()]
    ends = np.cumsum([len(w) for w in found], dtype=np.int64)
    raw = np.frombuffer(b"".join(found), dtype=np.uint8)
    return np.sort(hash_words(raw, ends - [len(w) for w in found], ends)) if found else np.zeros(0, dtype=np.uint64)


def count_phrases(docs: DataFrame, longest: int = 3, min_count: int = 10, bucket_bytes: int = 4 << 20, lang_col: str = "lang",
                  text_col: str = "text") -> DataFrame:
    """``lang, phrase, n_words, n`` for all phrases of up to ``longest`` words (2 or more) that occur ``min_count`` times.

    Phrases lie within pieces of text between ``. , ; : ! ?`` and line ends; overlapping occurrences count. A to Z are
    lower-cased. Each language also has a row without phrase: the number of all its words. Texts without a language are ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where(F.length("text") > 0)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(1, math.ceil(total / bucket_bytes))
    common = _common_words(texts, 0.001, "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, str], list[tuple[bytes, np.ndarray]]] = defaultdict(list)
        size = 0

        def release() -> pa.RecordBatch:
            keys = sorted(held)
            rows = [(b"\n".join([text for text, _ in held[key]]), np.concatenate([n for _, n in held[key]])) for key in keys]
            held.clear()
            return pa.RecordBatch.from_arrays([
                pa.array([bucket for bucket, _ in keys], pa.int32()), pa.array([lang for _, lang in keys], pa.string()),
                pa.array([pa.compress(text, "zstd", asbytes=True) for text, _ in rows], pa.binary()),
                pa.array([len(text) for text, _ in rows], pa.int64()),
                pa.array([pa.compress(n.tobytes(), "zstd", asbytes=True) for _, n in rows], pa.binary())],
                names=["bucket", "lang", "packed", "size", "counts"])

        for batch in batches:
            at = 0
            for part in portions(batch.column(1), 4 << 20):
                langs = batch.column(0).slice(at, len(part)).dictionary_encode()
                at += len(part)
                for bucket, lang, lines, counts in _edges(part, langs.indices.to_numpy(), longest, common, n_buckets):
                    held[bucket, langs.dictionary[lang].as_py()].append((lines, counts))
                    size += len(lines)
                if size > 64 << 20:
                    yield release()
                    size = 0
        if held:
            yield release()

    def merge(table: pa.Table) -> pa.Table:
        texts = [pa.decompress(p, size, "zstd", asbytes=True) for p, size in zip(table["packed"].to_pylist(), table["size"].to_pylist())]
        counts = [np.frombuffer(pa.decompress(c, 4 * (t.count(b"\n") + 1), "zstd", asbytes=True), dtype=np.uint32)
                  for c, t in zip(table["counts"].to_pylist(), texts)]
        langs = table["lang"].combine_chunks().dictionary_encode()
        lang = np.repeat(langs.indices.to_numpy(), [len(c) for c in counts])
        n, text = np.concatenate(counts), b"\n".join(texts)
        raw = np.frombuffer(text, dtype=np.uint8)
        offsets = np.concatenate([[0], np.flatnonzero(raw == ord("\n")) + 1, [len(raw)]])
        first, last, rows = find_words(raw, offsets, _BETWEEN)
        words, held = hash_words(raw, first, last), np.diff(rows)
        frequent = np.isin(words, common)
        found: list[tuple[str, str | None, int, int]] = []
        single = table["bucket"][0].as_py() >= n_buckets
        for length in (1,) if single else range(2, longest + 1):
            lines = np.flatnonzero(held >= length)
            at = rows[lines]
            keys = _prefix_hashes(words, at, length) + scramble(lang[lines].astype(np.uint64))
            _, example, group = np.unique(keys, return_index=True, return_inverse=True)
            flow = np.bincount(group, n[lines]).astype(np.int64)
            shown = flow >= min_count
            if length == 2:  # parts of a node that is spread over buckets
                shown |= frequent[at[example]] & frequent[at[example] + 1]
            for i, total in zip(example[shown].tolist(), flow[shown].tolist()):
                phrase = text[first[at[i]]:last[at[i] + length - 1]]
                found.append((lang[lines[i]], b" ".join(phrase.split()).decode("utf-8", "replace"), length, total))
        if single:
            found += [(i, None, 0, int(total)) for i, total in enumerate(np.bincount(lang, n)) if total]
        codes, phrases, lengths, totals = zip(*found) if found else ((), (), (), ())
        return pa.table([langs.dictionary.take(pa.array(codes, pa.int32())), pa.array(phrases, pa.string()), pa.array(lengths, pa.int32()),
                         pa.array(totals, pa.int64())], names=["lang", "phrase", "n_words", "n"])

    return (
        texts.mapInArrow(pack, _PACKED).groupBy("bucket").applyInArrow(merge, "lang string, phrase string, n_words int, n long")
        .groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | F.col("phrase").isNull()))


def _edges(texts: pa.Array, lang: np.ndarray, longest: int, common: np.ndarray, n_buckets: int) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Different edges of some texts and the flow of their single words: bucket, language, lines of text and their counts."""
    raw, offsets = text_buffer(texts)
    raw = _LOWER[raw]
    first, last, rows = find_words(raw, offsets, _BETWEEN)
    if not len(first):
        return
    words, text = hash_words(raw, first, last), np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    piece = np.cumsum(_ENDS_PIECE[raw], dtype=np.int32)[first]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(piece) != 0) | (np.diff(text) != 0)]))
    sizes = np.diff(np.append(starts, len(words)))
    left = np.repeat(starts + sizes, sizes) - np.arange(len(words))  # words up to the end of the piece
    lang = lang[text]
    by_lang = scramble(lang.astype(np.uint64))
    padded = np.concatenate([words, np.zeros(longest, dtype=np.uint64)])
    place = np.arange(len(words))
    edge = words.copy()
    for k in range(1, longest):
        edge = edge * _BASE + np.where(left > k, padded[place + k], np.uint64(0))
    node = _prefix_hashes(padded, place, 2)
    frequent = np.append(np.isin(words, common), np.zeros(2, dtype=bool))
    node = np.where(frequent[:-2] & frequent[1:-1], scramble(node + np.where(left > 2, padded[place + 2], np.uint64(0))), node)
    text_bytes = raw.tobytes()
    for chosen, key, bucket, length in (
            (np.flatnonzero(left > 1), edge, node % np.uint64(n_buckets), np.minimum(left, longest)),
            (place, words, words % np.uint64(n_buckets) + np.uint64(n_buckets), np.ones(len(words), dtype=np.int64))):
        if not len(chosen):
            continue
        _, example, counts = np.unique(scramble(key[chosen]) + by_lang[chosen], return_index=True, return_counts=True)
        example = chosen[example]
        target = bucket[example].astype(np.int64) << 20 | lang[example]
        order = np.argsort(target, kind="stable")
        example, counts, target = example[order], counts[order].astype(np.uint32), target[order]
        cuts = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1], [True]])).tolist()
        low, high = first[example].tolist(), last[example + length[example] - 1].tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield int(target[a]) >> 20, int(target[a]) & 0xFFFFF, b"\n".join([text_bytes[i:j] for i, j in zip(low[a:b], high[a:b])]), counts[a:b]


def compact_paths(counts: DataFrame, longest: int = 3) -> DataFrame:
    """Passages that always come as a whole: ``lang, passage, n_words, n, phrases``, from the counts of :func:`count_phrases`.

    A node all of whose occurrences come from one edge and go on to one edge is no branch; the edges
    around it become one path. ``phrases`` lists the phrases of ``longest`` words that a passage consists of. A
    path that leads back to its beginning starts with its smallest phrase.
    """
    edges = counts.where(F.col("n_words") == longest).withColumn("words", F.split("phrase", " "))
    nodes = counts.where(F.col("n_words") == longest - 1).select("lang", F.col("phrase").alias("node"), "n")
    into = edges.select("lang", F.col("phrase").alias("before"), _joined(F.col("words"), 2, longest - 1).alias("node"), "n")
    out = edges.select("lang", F.col("phrase").alias("after"), _joined(F.col("words"), 1, longest - 1).alias("node"), "n")
    on = ["lang", "node", "n"]  # an edge that carries all that flows through the node is its only one
    links = materialize(into.join(nodes, on).join(out, on).select(
        "lang", "before", "after", "n", F.xxhash64("lang", "before").alias("a"), F.xxhash64("lang", "after").alias("b")), "path-links")

    def walk(table: pa.Table) -> pa.Table:
        following = dict(sorted(zip(table["before"].to_pylist(), table["after"].to_pylist())))
        phrases = [next(iter(following.keys() - set(following.values())), next(iter(following)))]
        while (phrase := following.pop(phrases[-1], None)) and phrase != phrases[0]:
            phrases.append(phrase)
        passage = " ".join([phrases[0], *(p.rsplit(" ", 1)[1] for p in phrases[1:])])
        return pa.table([table["lang"].slice(0, 1), pa.array([passage]), pa.array([len(phrases) + longest - 1], pa.int32()), table["n"].slice(0, 1),
                         pa.array([phrases], pa.list_(pa.string()))], names=["lang", "passage", "n_words", "n", "phrases"])

    return links.join(connected_components(links.select("a", "b")).withColumnRenamed("id", "a"), "a").groupBy("component").applyInArrow(
        walk, "lang string, passage string, n_words int, n long, phrases array<string>")


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    """``length`` of the words, from the place ``start`` on."""
    return F.array_join(F.slice(words, start, length), " ")


def find_collocations(counts: DataFrame, longest: int = 3, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language from the counts of :func:`count_phrases`: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut where that explains it best: into parts that occur ``l`` and ``r`` times, with
    the lowest score of ``1000000 * a * a / (l * r)``, rounded down. Phrases go that lie in a longer one
    which has ``share`` per cent of their occurrences. Ties are broken by ``a``, then by the phrase.
    """
    phrases = counts.where("n_words > 0").select("lang", "phrase", "n_words", F.col("n").alias("a"))
    several = phrases.where("n_words > 1").withColumn("words", F.split("phrase", " "))
    part = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("count"))
    wide = [F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")]
    cuts = (
        several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
        .select("lang", "phrase", "a", "k", _joined(F.col("words"), F.lit(1), F.col("k")).alias("head"),
                _joined(F.col("words"), F.col("k") + 1, F.col("n_words") - F.col("k")).alias("tail"))
        .join(part.select("lang", F.col("part").alias("head"), F.col("count").alias("l")), ["lang", "head"])
        .join(part.select("lang", F.col("part").alias("tail"), F.col("count").alias("r")), ["lang", "tail"])
        .withColumns({"above": wide[0] * wide[0] * 1000000, "below": wide[1] * wide[2]})
        .withColumn("score", F.expr("above div below")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = several.where("n_words > 2").select(
        "lang", "a", "words", "n_words", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("length")
    ).select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("length") + 1)).alias("start")).groupBy(
        "lang", _joined(F.col("words"), F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    totals = counts.where("phrase IS NULL").select("lang", "n")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))

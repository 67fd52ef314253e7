"""Byte-level BPE encoding and decoding with a shared, memory-mapped lexicon of frequent words.

The frequent words of a collection are compiled, with their token ids, into a minimal acyclic
transducer: words share their beginnings and their endings, and the number of words that end before
a given path gives each word its index, by which its ids are found. The compiled lexicon is one
flat file that all Python workers of a machine map into memory. Words outside it are merged by the
vocabulary's merge rules, so the ids never depend on which words the lexicon holds.

The vocabulary is a tokenizer file in the JSON format of the ``tokenizers`` library, of the
byte-level kind (no normalizer, no prefix space).
"""

from __future__ import annotations

import hashlib
import heapq
import json
import struct
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import find_words, hash_words, portions, text_buffer
from tidepool.session import materialize, work_dir, write_bytes

#: How byte-level BPE splits a text into the pieces that are merged one by one.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SHORT = 64
_STEP = 1 << 16
_NEVER = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token ids, merge ranks and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], _byte_letters()
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in model["vocab"].items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        spelt = [self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)]
        lengths = np.fromiter(map(len, spelt), dtype=np.int64, count=len(spelt))
        #: The bytes of all tokens in a row, and where in them each token starts and how long it is.
        self.spelling = np.frombuffer(b"".join(spelt), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths
        ids = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.pairs = np.array([a << 32 | b for a, b in self.merges], dtype=np.int64)
        self.pair_ranks = np.argsort(self.pairs)  # merges come in order of rank
        self.pairs = self.pairs[self.pair_ranks]
        self.merged = np.array([new for _, new in self.merges.values()], dtype=np.int64)
        self.byte_ids = np.array([ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])])
        self.pieces = regex.compile(PIECES)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs of ids; pairs that never merge rank last."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], _NEVER)

    def merge(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of every piece by the merge rules: the first pair of the lowest rank goes first.

        Words of one length advance together, by one merge each at a time, and so stay equally long
        until no pair of theirs merges any more.
        """
        out: list[tuple[int, ...]] = [()] * len(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        for i in np.flatnonzero(lengths > _SHORT):
            out[i] = tuple(self._merge_long(self.byte_ids[np.frombuffer(words[i], dtype=np.uint8)].tolist()))
        for length in np.unique(lengths[(lengths > 0) & (lengths <= _SHORT)]):
            rows = np.flatnonzero(lengths == length)
            ids = self.byte_ids[np.frombuffer(b"".join([words[i] for i in rows]), dtype=np.uint8)].reshape(-1, length)
            ranks = self._ranks(ids[:, :-1], ids[:, 1:])
            while len(rows):
                merges = ranks.min(axis=1, initial=_NEVER) < _NEVER
                for i, done in zip(rows[~merges].tolist(), ids[~merges].tolist()):
                    out[i] = tuple(done)
                rows, ids, ranks = rows[merges], ids[merges], ranks[merges]
                if not len(rows):
                    break
                line, at = np.arange(len(rows)), ranks.argmin(axis=1)
                ids[line, at] = self.merged[ranks[line, at]]
                stays = np.ones(ids.shape, dtype=bool)
                stays[line, at + 1] = False
                ids, ranks = ids[stays].reshape(len(rows), -1), ranks[stays[:, 1:]].reshape(len(rows), -1)
                for left in (at - 1, at):  # the pairs that the new token is part of
                    inside = (left >= 0) & (left < ranks.shape[1])
                    i, j = line[inside], left[inside]
                    ranks[i, j] = self._ranks(ids[i, j], ids[i, j + 1])
        return out

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for one long word with a queue of possible merges, in n log n steps."""
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*found, i) for i, pair in enumerate(zip(ids, ids[1:])) if (found := self.merges.get(pair))]
        queue = [(rank, i, new) for rank, new, i in queue]
        heapq.heapify(queue)
        while queue:
            rank, i, new = heapq.heappop(queue)
            j = after[i]
            if ids[i] < 0 or j >= n or self.merges.get((ids[i], ids[j])) != (rank, new):
                continue  # one of the two has been merged since
            ids[i], ids[j] = new, -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (found := self.merges.get((ids[left], ids[right]))):
                    heapq.heappush(queue, (found[0], left, found[1]))
        return [i for i in ids if i >= 0]


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


# --- the lexicon


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """A minimal acyclic transducer from words, in ascending order and without repeats, to id lists.

    States are built from the ends of the words backwards: once no later word can pass through a
    state, it is replaced by an equal one if there is any. Equal states have the same words after
    them, so each transition can hold how many words the state's earlier transitions lead to; the
    sum along a word's path is its index.
    """
    registry: dict[tuple, int] = {}
    words_after: list[int] = []
    states: list[tuple] = []
    path: list[list] = [[False, []]]  # on the way of the latest word: final?, [(byte, state)]

    def close(depth: int) -> None:
        while len(path) > depth:
            final, edges = path.pop()
            state = (final, tuple(edges))
            if state not in registry:
                registry[state] = len(states)
                states.append(state)
                words_after.append(final + sum(words_after[target] for _, target in edges))
            if path:
                path[-1][1][-1] = (path[-1][1][-1][0], registry[state])

    previous, lists = b"", []
    for word, ids in entries:
        shared = next((i for i, (a, b) in enumerate(zip(previous, word)) if a != b), min(len(previous), len(word)))
        close(shared + 1)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        previous = word
        lists.append(ids)
    close(0)
    edges = []
    for number, (final, out) in enumerate(states):
        before = int(final)
        for byte, target in out:
            edges.append((number << 8 | byte, target, before))
            before += words_after[target]
    table = np.array(edges, dtype=np.int64).reshape(-1, 3)  # ascending: states in order, bytes ascending in each
    finals = np.array([final for final, _ in states], dtype=np.int64)
    ends = np.cumsum([0, *map(len, lists)], dtype=np.int64)
    ids = np.array([i for word_ids in lists for i in word_ids], dtype=np.int64)
    sizes = np.array([len(table), len(finals), len(ends), len(ids)], dtype=np.int64)
    return b"".join(part.tobytes() for part in (sizes, table[:, 0], table[:, 1], table[:, 2], finals, ends, ids))


class Lexicon:
    """A compiled lexicon, read in place from its file."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, dtype=np.int64, mode="r")
        n_edges, n_states, n_ends, n_ids = (int(n) for n in data[:4])
        cuts = np.cumsum([4, n_edges, n_edges, n_edges, n_states, n_ends, n_ids])
        self.keys, self.targets, self.before, self.finals, self.ends, self.ids = (
            data[a:b] for a, b in zip(cuts[:-1], cuts[1:]))
        self.root = n_states - 1

    def find(self, words: list[bytes]) -> list[list[int] | None]:
        """The ids of each word, None for words that the lexicon does not hold. All words advance together."""
        if not len(self.keys):
            return [None] * len(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        letters = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        state = np.full(len(words), self.root, dtype=np.int64)
        index = np.zeros(len(words), dtype=np.int64)
        alive = np.flatnonzero(lengths > 0)
        depth = 0
        while len(alive):
            key = state[alive] << 8 | letters[starts[alive] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            state[alive[~known]] = -1
            alive, edge = alive[known], edge[known]
            state[alive] = self.targets[edge]
            index[alive] += self.before[edge]
            depth += 1
            alive = alive[lengths[alive] > depth]
        found = (state >= 0) & (self.finals[state] == 1)
        return [self.ids[self.ends[i]:self.ends[i + 1]].tolist() if ok else None
                for i, ok in zip(index.tolist(), found.tolist())]


@lru_cache(maxsize=2)
def _open_lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


def build_lexicon(docs: DataFrame, tokenizer_path: str, max_words: int = 50_000, text_col: str = "text") -> str:
    """Compile the pieces of the words that make up at least 1 / ``max_words`` of all words of ``docs``; returns its file name.

    Words stand between white space here; only the frequent ones are split into pieces. Every task counts all its
    texts and passes on the words with that share of its own; a word with that share of the whole has it in
    some task. So a task passes on ``max_words`` rows at most, as does the final choice. The file is written to the
    checkpoint folder, from where Spark hands it to every executor, later ones included.
    """
    spark = docs.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        total, rare_below = 0, 1
        for batch in batches:
            for part in portions(batch.column(0)):
                raw, offsets = text_buffer(part)
                first, last, _ = find_words(raw, offsets)
                _, example, found = np.unique(hash_words(raw, first, last), return_index=True, return_counts=True)
                text = raw.tobytes()
                for low, high, n in zip(first[example].tolist(), last[example].tolist(), found.tolist()):
                    counts[text[low:high]] += n
                total += len(first)
                if len(counts) > 20 * max_words and total // (20 * max_words) >= rare_below:
                    rare_below = total // (20 * max_words) + 1  # lossy counting: far below the share needed
                    counts = Counter({w: n for w, n in counts.items() if n >= rare_below})
        frequent = [(w.decode(), n) for w, n in counts.items() if n * max_words >= total]
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *(w for w, _ in frequent)], pa.string()), pa.array([total, *(n for _, n in frequent)], pa.int64())],
            names=["word", "n"])

    counted = materialize(
        docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counted.where(F.col("word").isNull()).first()
    frequent = counted.where(F.col("word").isNotNull() & (F.col("n") * max_words >= (total["n"] if total else 0)))
    vocabulary = load_vocabulary(tokenizer_path)
    pieces = {p for row in frequent.select("word").toLocalIterator() for w in (row["word"], " " + row["word"]) for p in vocabulary.pieces.findall(w)}
    words = sorted(p.encode() for p in pieces)
    path = work_dir(spark, "lexicon")
    write_bytes(spark, path, compile_lexicon(zip(words, vocabulary.merge(words))))
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


# --- encoding and decoding


class Encoder:
    """Encodes texts with a vocabulary and a lexicon; keeps the ids of recent words at hand."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None, keep: int = 200_000) -> None:
        self.vocabulary, self.lexicon, self.keep = vocabulary, lexicon, keep
        self.known: dict[str, bytes] = {}  # ids as little-endian 32-bit integers, ready to be joined

    def _learn(self, words: set[str], pieces: list[list[str]]) -> None:
        """Find the ids of new words; if too many are known, all but those of the present pieces go."""
        if len(self.known) > self.keep:
            self.known, words = {}, set().union(*pieces)
        new = list(words)
        raw = [w.encode() for w in new]
        found = self.lexicon.find(raw) if self.lexicon else [None] * len(new)
        unseen = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(unseen, self.vocabulary.merge([raw[i] for i in unseen])):
            found[i] = ids
        self.known.update((w, struct.pack(f"<{len(ids)}I", *ids)) for w, ids in zip(new, found))
        self.known.update((token, struct.pack("<I", i)) for token, i in self.vocabulary.special.items())

    def _pieces(self, text: str) -> list[str]:
        """The pieces of a text in order; special tokens that it spells out are pieces of their own."""
        find, special = self.vocabulary.pieces.findall, self.vocabulary.split_special
        parts = special.split(text) if special else [text]
        return find(text) if len(parts) == 1 else [p for i, part in enumerate(parts) for p in ([part] if i % 2 else find(part))]

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of every text. New words of all texts are looked up together."""
        pieces = [self._pieces(text) for text in texts]
        new = set().union(*pieces).difference(self.known)
        if new:
            self._learn(new, pieces)
        ids_of = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids_of, p)), dtype="<i4") for p in pieces]


def _spell(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of some token ids; bytes that are not UTF-8 become the replacement character."""
    letters, starts, lengths = vocabulary.spelling
    spelt = []
    for at in range(0, len(ids), _STEP):  # all bytes of many tokens are gathered at once
        part = ids[at:at + _STEP]
        n = lengths[part]
        ends = np.cumsum(n)
        spelt.append(letters[np.arange(ends[-1]) + np.repeat(starts[part] - ends + n, n)].tobytes())
    return b"".join(spelt).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer_path: str, lexicon: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 round_trip: bool = False) -> DataFrame:
    """``id_col, token_ids, ids_sha256`` for every row: the ids and the checksum of them as little-endian 32-bit integers.

    With ``round_trip``, each text is decoded again at once, and ``text_sha256`` is the checksum of what the ids spell.

    ``tokenizer_path`` must exist on every machine; ``lexicon`` is what :func:`build_lexicon`
    returned. Null and empty texts have no tokens; repeated rows are encoded each; other columns
    are left out.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(tokenizer_path)
        encoder = Encoder(vocabulary, _open_lexicon(lexicon) if lexicon else None)
        for batch in batches:
            at = 0
            for part in portions(batch.column(1)):
                ids = encoder.encode(text or "" for text in part.to_pylist())
                columns = {
                    id_col: batch.column(0).slice(at, len(part)),
                    "token_ids": pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids)),
                    "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in ids])}
                if round_trip:
                    columns["text_sha256"] = pa.array([hashlib.sha256(_spell(vocabulary, i).encode()).hexdigest() for i in ids])
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
                at += len(part)

    schema = f"`{id_col}` {id_type}, token_ids array<int>, ids_sha256 string" + ", text_sha256 string" * round_trip
    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", out: str = "text") -> DataFrame:
    """``encoded`` with the texts that its token ids spell; null ids give null, bytes that are not UTF-8 the replacement character."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        vocabulary = load_vocabulary(tokenizer_path)
        flat, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy().tolist()
        return pa.array([_spell(vocabulary, flat[a:b]) if known else None
                         for a, b, known in zip(offsets[:-1], offsets[1:], column.is_valid().to_pylist())], pa.string())

    return encoded.withColumn(out, decode(ids_col))

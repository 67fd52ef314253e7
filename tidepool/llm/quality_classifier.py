"""A quality classifier for whole texts: naive Bayes features under a linear support vector machine.

A text is the set of its n-grams (which ones it holds, not how often). Every n-gram is scaled by
the log ratio of its share among good and among bad documents, each text's vector is brought to
unit length, and a linear model with hinge loss is fitted to the scaled vectors by dual coordinate
descent (Wang and Manning 2012; Hsieh et al. 2008).

The n-grams run over words and over word shapes. The shape of a word keeps the order of its runs
of capitals, small letters, digits and other signs (``Word,`` is ``Aa,``; ``WORD!!`` is ``A!``) and
marks a word that repeats the one before, so that the model can judge words it has never seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.words import find_words, hash_words, portions, scramble, text_buffer

BUCKETS = 1 << 18


def _byte_classes() -> np.ndarray:
    """Capitals, small letters and digits share one code each; letters beyond ASCII count as small."""
    codes = np.arange(256, dtype=np.uint8)
    codes[ord("A"):ord("Z") + 1] = ord("A")
    codes[ord("a"):ord("z") + 1] = ord("a")
    codes[ord("0"):ord("9") + 1] = ord("0")
    codes[128:] = ord("a")
    return codes


_CLASSES = _byte_classes()


def _word_shapes(raw: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of each word's runs of character classes."""
    kinds = _CLASSES[raw]
    run_start = np.ones(len(raw), dtype=bool)
    run_start[1:] = kinds[1:] != kinds[:-1]
    run_start[first] = True
    at = np.flatnonzero(run_start)
    codes = scramble(kinds[at].astype(np.uint64) + np.uint64(1))
    begin, end = np.searchsorted(at, first), np.searchsorted(at, last)
    runs = np.arange(len(at))
    within = runs - begin[np.maximum(np.searchsorted(begin, runs, side="right") - 1, 0)]  # place in the word
    codes = codes * (np.uint64(2) * within.astype(np.uint64) + np.uint64(1))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(codes, dtype=np.uint64)])
    return scramble(sums[end] - sums[begin])


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of every text, each once, and the n + 1 offsets of the texts in them."""
    raw, offsets = text_buffer(column)
    first, last, rows = find_words(raw, offsets)
    n_texts = len(rows) - 1
    if not len(first):
        return np.zeros(0, dtype=np.int32), np.zeros(n_texts + 1, dtype=np.int64)
    text = np.repeat(np.arange(n_texts, dtype=np.uint64), np.diff(rows))
    words = hash_words(raw, first, last)
    same = np.zeros(len(words), dtype=np.uint64)
    same[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    shapes = _word_shapes(raw, first, last) + same
    two = scramble(shapes[:-1] * np.uint64(3) + shapes[1:])
    three = scramble(two[:-1] * np.uint64(5) + shapes[2:])
    grams = [(text, words), (text, scramble(shapes)), (text[1:][text[1:] == text[:-1]], two[text[1:] == text[:-1]])]
    if len(three):
        inside = text[2:] == text[:-2]
        grams.append((text[2:][inside], three[inside]))
    keys = np.unique(np.concatenate([(t << np.uint64(18)) | (g >> np.uint64(46)) for t, g in grams]))
    return (keys & np.uint64(BUCKETS - 1)).astype(np.int32), np.searchsorted(
        keys, np.arange(n_texts + 1, dtype=np.uint64) << np.uint64(18))


@dataclass(frozen=True)
class QualityModel:
    """Ratio times weight of every bucket, the squared ratios for the length, and the intercept."""

    weights: np.ndarray
    squares: np.ndarray
    intercept: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; from 0.5 on a text counts as good."""
        buckets, offsets = text_features(column)
        sums = [np.concatenate([[0.0], np.cumsum(table[buckets], dtype=np.float64)]) for table in (self.weights, self.squares)]
        value, square = (s[offsets[1:]] - s[offsets[:-1]] for s in sums)
        margin = value / np.sqrt(np.maximum(square, 1e-12)) + self.intercept
        return 1.0 / (1.0 + np.exp(-2.0 * np.clip(margin, -100, 100)))


def fit(texts: list[tuple[np.ndarray, int]], penalty: float = 1.0, smoothing: float = 1.0, epochs: int = 20,
        seed: int = 0) -> QualityModel:
    """Fit the model to ``(buckets, label)`` pairs, labels 1 (good) and 0 (bad).

    The rarer label's errors weigh more, so that both labels weigh the same in all. With one label
    only, or no texts, the model gives that label, or 1, to everything.
    """
    labels = np.array([label for _, label in texts], dtype=np.int64)
    n_good, n_bad = int((labels == 1).sum()), int((labels == 0).sum())
    zeros = np.zeros(BUCKETS, dtype=np.float32)
    if not n_good or not n_bad:
        return QualityModel(zeros, zeros, -1.0 if n_bad else 1.0)
    counts = np.full((2, BUCKETS), smoothing)
    for buckets, label in texts:
        counts[label, buckets] += 1
    ratios = np.log((counts[1] / counts[1].sum()) / (counts[0] / counts[0].sum()))
    vectors = []
    for buckets, _ in texts:
        values = ratios[buckets]
        vectors.append(values / max(float(np.sqrt(values @ values)), 1e-6))
    signs = np.where(labels == 1, 1.0, -1.0)
    bounds = penalty * len(texts) / (2.0 * np.where(labels == 1, n_good, n_bad))
    dual, weights, intercept = np.zeros(len(texts)), np.zeros(BUCKETS), 0.0
    rng = np.random.Generator(np.random.PCG64(seed))
    for _ in range(epochs):
        largest = 0.0
        for i in rng.permutation(len(texts)):
            buckets, values = texts[i][0], vectors[i]
            gradient = signs[i] * (weights[buckets] @ values + intercept) - 1.0
            updated = min(max(dual[i] - gradient / 2.0, 0.0), bounds[i])  # unit vector and intercept: squared length 2
            step = (updated - dual[i]) * signs[i]
            if step:
                weights[buckets] += step * values
                intercept += step
                dual[i] = updated
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return QualityModel((weights * ratios).astype(np.float32), (ratios * ratios).astype(np.float32), float(intercept))


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 12_000, seed: int = 0, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit the model to labelled documents, to a random sample of about ``max_texts`` if there are more.

    The sample is drawn by a seeded hash of the id. Only its n-gram buckets reach Spark's driver.
    Labels other than 0 and 1 and rows without an id are left out; an id with both labels counts as bad.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.min(label_col).cast("int").alias("__label"))
    share = min(1.0, max_texts / max(1, known.count()))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 30)) < int(share * (1 << 30))
    chosen = F.broadcast(known.where(draw))  # about max_texts short rows, whatever the size of the tables

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in portions(batch.column(0)):
                buckets, offsets = text_features(part)
                found = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(buckets))
                yield pa.RecordBatch.from_arrays([found, batch.column(1).slice(at, len(part))], names=["buckets", "label"])
                at += len(part)

    found = docs.select(id_col, text_col).join(chosen, id_col).select(text_col, "__label").mapInArrow(
        featurize, "buckets array<int>, label int").toArrow()
    rows = found.column("buckets").combine_chunks()
    flat, starts = rows.values.to_numpy(), rows.offsets.to_numpy()
    texts = [(flat[a:b], label) for a, b, label in zip(starts[:-1], starts[1:], found.column("label").to_pylist(), strict=True)]
    texts.sort(key=lambda t: (t[1], len(t[0]), t[0].tobytes()))  # one order, however the rows arrived
    return fit(texts, seed=seed)


def score_texts(docs: DataFrame, model: QualityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1. Null and empty texts get the score of no n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two numbers per bucket

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        scores = [shared.value.score(part) for part in portions(texts)]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return docs.withColumn(out, quality(text_col))

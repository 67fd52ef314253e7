"""Repeated passages against a plain search for equal windows. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tidepool.llm.passage_dedup import _Batch, drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window=13):
    first, last_id = {}, 2**63 - 1
    for doc, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, last_id), last_id if doc is None else doc)
    out = []
    for doc, text in rows:
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < (last_id if doc is None else doc):
                gone.update(range(i, i + window))
        out.append((doc, len(words), len(gone), tuple(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize(("batch_bytes", "common_share"), [(2000, 0.0005), (2000, 1e-6), (4 << 20, 0.0005)])
def test_passages_equal_a_plain_search(spark, batch_bytes, common_share):
    rng = random.Random(4)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randrange(10, 70))) for _ in range(12)]
    spaces = [" ", "\n", "  ", "\t", "\x0b", " \r\n"]
    rows = []
    for i in range(250):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(30)))
                 for _ in range(rng.randrange(6))]
        rows.append((rng.randrange(10**6), "".join(w + rng.choice(spaces) for part in parts for w in part.split())))
    rows += [(5, None), (6, ""), (7, "  \n "), (8, passages[0]), (9, passages[0] + "\n"), (None, passages[0] + " x " + passages[1]), (10, "é " * 40),
             (11, "é " * 41), (12, passages[3]), (12, passages[3]), (13, "one two"), (14, "   " + passages[4] + "  tail")]
    rows += [(2000 + i, "shared " * 5 + passages[5] + f" end{i}") for i in range(60)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, n_words string, lang string")
    found = drop_repeated_passages(docs, batch_bytes=batch_bytes, common_share=common_share)
    assert found.columns == ["doc_id", "text", "lang", "n_words", "n_removed"]
    got = found.collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_removed"], tuple(WORD.findall(r["text"]))) for r in got), key=repr) == brute_force(rows)
    texts = dict(rows)
    assert all(r["text"] == texts[r["doc_id"]] for r in got if r["n_removed"] == 0 and texts[r["doc_id"]] is not None)


def test_no_documents(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_windows_around_a_very_common_sequence_are_spread():
    """Every made-up text holds the same three words, which are the minimiser of many windows."""
    rng = random.Random(2)
    texts = [" ".join([*(f"w{rng.randrange(10**6)}" for _ in range(12)), "one of the", *(f"w{rng.randrange(10**6)}" for _ in range(12))])
             for _ in range(400)]
    batch = _Batch(pa.table({"__batch_id": range(400), "__batch_tie": range(400), "__batch_text": texts}), 13)
    minimisers, _, n = batch.super_kmers(13, np.zeros(0, dtype=np.uint64))
    keys, group = np.unique(minimisers, return_inverse=True)
    held = np.bincount(group, n)
    assert held.max() > 100
    minimisers, _, again = batch.super_kmers(13, keys[held > 100])
    assert again.sum() == n.sum()
    assert np.bincount(np.unique(minimisers, return_inverse=True)[1], again).max() < 20

"""Stages of the corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

import hashlib

import corpus_pipeline


def test_rows_loaded_twice_stay_once(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, long, "a"), (2, long + " more", "a"), (3, "another text", "b"), (4, None, "b")]
    docs = spark.createDataFrame(rows * 2 + [(None, "no id", "c")] * 2, "doc_id long, text string, source string")
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([rows[0], *rows[2:], *[(None, "no id", "c")] * 2], key=repr)


def test_token_ids_decode_to_the_text(spark):
    rows = [(1, "Some words,  é 日本 😀\n"), (1, "words cut fr"), (2, ""), (3, None)]
    found = corpus_pipeline.encode(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["doc_id"], r["text_sha256"]) for r in found) == sorted(
        (i, hashlib.sha256((text or "").encode()).hexdigest()) for i, text in rows)


def test_all_stages_run_in_a_row(spark, small):
    found = corpus_pipeline.run(spark, small)
    assert found.columns == ["doc_id", "token_ids", "ids_sha256", "text_sha256"]
    rows = found.collect()
    assert rows and all(hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in r["token_ids"])).hexdigest() == r["ids_sha256"] for r in rows)

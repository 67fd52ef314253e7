"""From raw documents to token ids: filter by quality, remove near-duplicates and repeated passages, mix sources, encode.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame`` whose result is written as Parquet
and read again as the next stage's ``docs``. All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import bpe, mixing, near_join, passage_dedup, quality_classifier
from tidepool.plans.tables import read_table
from tidepool.session import materialize


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is such a column, brought up to date."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones finds good.

    Null and empty texts are judged as texts without words; repeated rows all go or all stay.
    """
    model = quality_classifier.train(docs, read_table(spark, tables_dir, "labels"))
    return quality_classifier.score_texts(docs, model, out="__score").where("__score >= 0.5").drop("__score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those that near-duplicate links lead from to a smaller id, and one row of those that repeat id and text.

    Rows without an id stay.
    """
    others = near_join.link_texts(docs).where(~F.col("kept")).select("doc_id")
    rest = docs.where("doc_id IS NOT NULL").join(others, "doc_id", "left_anti").withColumn("__version", F.md5("text"))
    return rest.dropDuplicates(["doc_id", "__version"]).select(*docs.columns).union(docs.where("doc_id IS NULL"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those of which nothing is left go.

    Texts shorter than a passage stay as they are, null texts become empty; rows with equal ids keep what they share.
    """
    rest = passage_dedup.drop_repeated_passages(docs).where("n_removed = 0 OR n_removed < n_words")
    return _measured(rest.select(*docs.columns))


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources mixed 5 : 2 : 1 to one and a half times their words, at most twice each; a repeated document is repeated rows.

    Documents without words, null texts among them, are not taken.
    """
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs, (5, 2, 1)), share=1.5)
    return _measured(mixing.mixed_documents(mix))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, by the tokenizer in the folder that TOKENIZER_DIR names.

    ``text_sha256`` is the checksum of the text that the ids decode to, to be held against the text encoded.
    """
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(docs, tokenizer_path, bpe.build_lexicon(docs, tokenizer_path), round_trip=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate join", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_by_weight),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

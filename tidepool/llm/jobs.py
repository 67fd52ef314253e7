"""Runnable jobs of this subpackage: ``(spark, tables_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import bpe, chat, collocations, embedding_dedup, license_scan, line_rules, mixing, near_join, passage_dedup, quality_classifier, repeated_strings, sharding
from tidepool.llm.words import SEPARATORS
from tidepool.plans.tables import read_table
from tidepool.session import materialize


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once per participant, with the spans a model should learn."""
    return chat.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix takes that weighs the sources 5, 2, 1 and totals 150% of all words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs, (5, 2, 1)), share=1.5)
    return mix.select("doc_id", *[F.col(f"__mix_{c}").alias(c) for c in ("size", "source_size", "target", "taken")])


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled and written to 16 shards; place and size of each row in the written files."""
    shards = sharding.write_shards(sharding.shuffle_rows(read_table(spark, tables_dir, "documents"), 16))
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, lines repeated across a source removed."""
    return line_rules.apply_quality_rules(read_table(spark, tables_dir, "documents")).drop("text")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the labels of the held-out third."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality_classifier.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality_classifier.score_texts(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every text encoded and decoded again: token count and checksums of the ids and of the decoded text.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents")
    return bpe.encode_texts(docs, tokenizer_path, bpe.build_lexicon(docs, tokenizer_path), round_trip=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "ids_sha256", F.col("text_sha256").alias("decoded_sha256"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and verdict of every embedding, near-duplicates being vectors of one label with cosine 0.98 or more."""
    return embedding_dedup.link_embeddings(read_table(spark, tables_dir, "embeddings"))


def passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat passages of earlier documents, and a checksum of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.regexp_replace(F.btrim("text", F.lit(SEPARATORS)), r"[\x20\x09-\x0D]+", " ")
    return passage_dedup.drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, number of links and verdict of every document, texts with 80% of their word 5-grams in common being linked."""
    return near_join.link_texts(read_table(spark, tables_dir, "documents"))


def repeated_string_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document, how many lie in strings of 400 bytes that occur elsewhere too, and a checksum of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_strings.drop_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def collocations_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words of each language that occur together far more often than apart.

    ``passage_words`` is the length of the passage that always surrounds a phrase, where there is one.
    """
    counts = materialize(collocations.count_phrases(read_table(spark, tables_dir, "documents")), "phrase-counts")
    passages = collocations.compact_paths(counts).select(
        "lang", F.explode("phrases").alias("phrase"), F.col("n_words").cast("long").alias("passage_words"))
    return collocations.find_collocations(counts).join(passages, ["lang", "phrase"], "left").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "passage_words")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence of every document: from its own notice, else from the nearest licence file above it.

    ``path`` is the document's id as text, so documents inherit a licence where ids are file paths. Numbered
    documents have none above them and keep to their own notice. ``declared_in`` is the document that a licence is from.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scanned = license_scan.scan_licenses(
        docs.select(F.col("doc_id").cast("string").alias("path"), "text"), license_scan.license_notices(spark))
    return scanned.select(
        "path", "license", "cosine", "declared_in", F.col("path").cast(docs.schema["doc_id"].dataType).alias("doc_id"))

"""Quality rules over single documents, and over lines that a host repeats across documents.

A document first has to pass rules about itself: enough words, few words in repeated passages.
Then the lines of all documents are compared: a line that occurs in many different documents of
one host is navigation, a notice or another piece of its page frame, and is removed from the text
of the document. Documents of which little is left are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.words import SEPARATORS, let, word_count, words_of
from tidepool.session import materialize

WINDOW = 8
_HAS_WORD = r"[^\x20\x09-\x0D]"


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """Words covered by runs of ``window`` words that the array holds twice or more, first ones included."""
    n = F.size(words)
    hashes = F.transform(F.sequence(F.lit(1), n - (window - 1)), lambda i: F.xxhash64(F.slice(words, i, window)))

    def covered(ordered: Column) -> Column:
        def again(x: Column, i: Column) -> Column:
            return (F.coalesce(F.get(ordered, i - 1)["h"] == x["h"], F.lit(False))
                    | F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False)))

        starts = F.sort_array(F.transform(F.filter(ordered, again), lambda x: x["at"]))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.coalesce(F.least(F.lit(window), F.get(p, i + 1) - at), F.lit(window))),
            F.lit(0), lambda total, x: total + x))

    def count(h: Column) -> Column:
        by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(by_hash, covered))

    return F.when(n < window, 0).otherwise(let(hashes, count)).cast("long")


def text_measures(text: Column) -> Column:
    """A struct of the word, symbol and repetition counts of a text; all 0 for null and blank texts."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_HAS_WORD))
    return F.struct(
        F.char_length(F.translate(text, SEPARATORS, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("n"),
                                               repeated_window_words(w).alias("repeated"))).alias("words"),
    )


def _plain_lines(text: Column) -> Column:
    """All lines of a text with their case, digits and spacing set aside."""
    plain = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09\x0B-\x0D]+", " "))
    return F.split(F.translate(plain, "123456789", "000000000"), "\n")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line))


def drop_frequent_lines(docs: DataFrame, max_documents: int = 10, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``docs`` without the lines that more than ``max_documents`` different documents of the same host hold.

    Lines are compared with case, digits and spacing set aside; those without a word stay. Documents with
    equal texts count as one, so copies don't turn a document's own lines into boilerplate.
    Documents without a host form one host. Null texts stay null.
    """
    keys = [F.struct(F.col(host_col).alias("host")).alias("__host"), F.xxhash64(text_col).alias("__version")]
    hashes = F.transform(F.filter(_plain_lines(F.col(text_col)), lambda line: line.rlike(_HAS_WORD)), _line_hash)
    lines = materialize(docs.select(*keys, F.explode(F.array_distinct(hashes)).alias("hash")).distinct(), "lines")
    frequent = lines.groupBy("__host", "hash").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > max_documents)
    found = lines.join(frequent, ["__host", "hash"]).groupBy("__host", "__version").agg(F.collect_list("hash").alias("__frequent"))

    def rest(plain: Column) -> Column:
        return F.array_join(F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains(
            "__frequent", _line_hash(F.get(plain, i)))), "\n")

    text = F.when(F.col("__frequent").isNull(), F.col(text_col)).otherwise(let(_plain_lines(F.col(text_col)), rest))
    return docs.select("*", *keys).join(found, ["__host", "__version"], "left").withColumn(text_col, text).select(*docs.columns)


def apply_quality_rules(docs: DataFrame, min_words: int = 20, max_repeated_pct: int = 30, max_documents: int = 10,
                        min_left: float = 0.3, id_col: str = "doc_id", text_col: str = "text",
                        host_col: str = "source") -> DataFrame:
    """Counts, verdict and the text without its page frame for every document, one row per input row.

    ``text_col``: the text without the lines that :func:`drop_frequent_lines` removes; ``n_line_words``:
    the words in those. All other counts are those of the whole text. ``base_failed``: fewer than
    ``min_words`` words, or more than ``max_repeated_pct`` per cent of them in repeated windows. ``kept``:
    passed, and at least the share ``min_left`` of its words is left.

    Null and empty texts fail. Rows with equal ids are judged separately.
    """
    measured = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"),
                           text_measures(F.col(text_col)).alias("m"))
    n_words, repeated = F.col("m.words.n"), F.col("m.words.repeated")
    return (
        drop_frequent_lines(measured, max_documents, "text", "host")
        .withColumn("n_line_words", n_words - word_count(F.col("text")))
        .withColumn("base_failed", (n_words < min_words) | (100 * repeated > max_repeated_pct * n_words))
        .select(
            F.col("id").alias(id_col), n_words.alias("n_words"), "m.word_chars", "m.n_symbols", "m.n_dup_lines",
            repeated.alias("n_repeat_words"), "n_line_words", "base_failed",
            (~F.col("base_failed") & (n_words - F.col("n_line_words") >= min_left * n_words)).alias("kept"),
            F.col("text").alias(text_col),
        )
    )

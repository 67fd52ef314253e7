"""Corpus jobs over ``text_lines``: word counts, the co-occurrence matrix and its exports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.render import render_map, render_pair
from tidepool.functions.tokens import TOKEN_PATTERN
from tidepool.operators import text as ops
from tidepool.plans import tables
from tidepool.session import materialize, work_dir
from tidepool.sources.sinks import tab_line, write_clustered_sorted, write_key_value_text, write_lines
from tidepool.sources.text import line_range as select_line_range

_ROWS_PER_PART = 4_000_000

# SQL building blocks (DuckDB statements of the results): the corpus tokens, and each line's tokens with counts.
_TOKENS = f"regexp_extract_all(line, '{TOKEN_PATTERN}', 0)"
_LINE_COUNTS = f"""
line_counts AS (
  SELECT line_id, token, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT line_id, unnest({_TOKENS}) AS token FROM text_lines)
  GROUP BY line_id, token),
pairs AS (
  SELECT a.token AS w1, b.token AS w2, CAST(sum(a.n * b.n) AS BIGINT) AS n
  FROM line_counts a JOIN line_counts b ON a.line_id = b.line_id AND a.token <> b.token
  GROUP BY a.token, b.token),
totals AS (SELECT w1, CAST(sum(n) AS BIGINT) AS total FROM pairs GROUP BY w1)"""


def word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None, num_parts: int | None = None) -> DataFrame:
    """Token counts over the corpus, also written as ``token TAB n`` text, hashed by token into
    ``num_parts`` parts and sorted within each."""
    counts = materialize(ops.word_count(tables.text_lines(spark, tables_dir)))
    write_key_value_text(counts, out_dir or work_dir(spark, "word_count"), ["token"], ["n"], num_parts)
    return counts


WORD_COUNT_SQL = f"""
SELECT token, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest({_TOKENS}) AS token FROM text_lines) GROUP BY token
"""


def repeated_phrases(spark: SparkSession, tables_dir: str, min_n: int = 10) -> DataFrame:
    """The set phrases of the corpus, of any length, without fragments that occur only inside longer ones."""
    return ops.repeated_phrases(tables.text_lines(spark, tables_dir), min_n)


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its line and position."""
    return ops.tokenize(tables.text_lines(spark, tables_dir), ["line_id"])


TOKENIZE_LINES_SQL = f"""
SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, token
FROM (SELECT line_id, unnest(t) AS token, unnest(range(1, len(t) + 1)) AS pos
      FROM (SELECT line_id, {_TOKENS} AS t FROM text_lines))
"""


def line_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token within each line."""
    return ops.line_term_counts(tables.text_lines(spark, tables_dir), ["line_id"])


LINE_TERM_COUNTS_SQL = f"""
SELECT line_id, token, CAST(count(*) AS BIGINT) AS n
FROM (SELECT line_id, unnest({_TOKENS}) AS token FROM text_lines) GROUP BY line_id, token
"""


def word_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts kept apart per source file."""
    return ops.word_count_by_source(tables.text_lines(spark, tables_dir))


WORD_COUNT_BY_SOURCE_SQL = f"""
SELECT source, token, CAST(count(*) AS BIGINT) AS n
FROM (SELECT source, unnest({_TOKENS}) AS token FROM text_lines) GROUP BY source, token
"""


def source_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` tokens that set each source file apart most from the others, by tf-idf."""
    return ops.source_keywords(materialize(word_count_by_source(spark, tables_dir), "source-counts"), k)


SOURCE_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNT_BY_SOURCE_SQL}),
d AS (SELECT token, count(*) AS df FROM c GROUP BY token),
s AS (SELECT source, token, n, round(n * ln((SELECT count(DISTINCT source) FROM c) / df), 6) AS score
      FROM c JOIN d USING (token)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY score DESC, token ASC) AS INTEGER) AS rank FROM s)
SELECT source, rank, token, n, score FROM r WHERE rank <= 10
"""


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens."""
    return ops.top_words(tables.text_lines(spark, tables_dir), k)


TOP_WORDS_SQL = f"""
WITH c AS (SELECT token, CAST(count(*) AS BIGINT) AS n
           FROM (SELECT unnest({_TOKENS}) AS token FROM text_lines) GROUP BY token),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, token ASC) AS INTEGER) AS rank, token, n FROM c)
SELECT rank, token, n FROM r WHERE rank <= 100
"""


def cooccurrence_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       num_parts: int | None = None) -> DataFrame:
    """The co-occurrence matrix in pairs form, also written as ``(w1,w2) TAB n`` text hashed by
    the pair into ``num_parts`` parts."""
    pairs = materialize(ops.cooccurrence_pairs(tables.text_lines(spark, tables_dir)).sortWithinPartitions("w1", "w2"))
    write_key_value_text(pairs.select(render_pair("w1", "w2").alias("pair"), "w1", "w2", "n"),
                         out_dir or work_dir(spark, "cooccurrence_pairs"), ["pair"], ["n"], num_parts,
                         sort=False)
    return pairs


COOCCURRENCE_PAIRS_SQL = f"WITH {_LINE_COUNTS} SELECT w1, w2, n FROM pairs"


def cooccurrence_stripes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The co-occurrence matrix by row, also written as ``word TAB {{k=v, ...}}`` text."""
    stripes = materialize(ops.cooccurrence_stripes(tables.text_lines(spark, tables_dir)))
    write_lines(stripes.select(tab_line("word", render_map("stripe")).alias("line")),
                out_dir or work_dir(spark, "cooccurrence_stripes"))
    return stripes


COOCCURRENCE_STRIPES_SQL = f"""
WITH {_LINE_COUNTS},
vocab AS (SELECT DISTINCT unnest({_TOKENS}) AS word FROM text_lines),
rows AS (SELECT w1, map_from_entries(list(struct_pack(key := w2, value := n))) AS stripe
         FROM pairs GROUP BY w1)
SELECT word, coalesce(stripe, map_from_entries(CAST([] AS STRUCT(key VARCHAR, value BIGINT)[]))) AS stripe
FROM vocab LEFT JOIN rows ON vocab.word = rows.w1
"""


def merge_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripes computed separately for every source file, merged into stripes of the corpus."""
    lines = tables.text_lines(spark, tables_dir)
    per_source = ops.cooccurrence_stripes(lines, group_cols=["source"])
    return ops.merge_stripes(per_source.select("word", "stripe"))


MERGE_STRIPES_SQL = COOCCURRENCE_STRIPES_SQL


def cooccurrence_marginals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row sums of the co-occurrence matrix."""
    return ops.cooccurrence_marginals(tables.text_lines(spark, tables_dir))


COOCCURRENCE_MARGINALS_SQL = f"WITH {_LINE_COUNTS} SELECT w1, total FROM totals WHERE total > 0"


def relative_frequency(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       num_parts: int | None = None) -> DataFrame:
    """Pair counts over row sums, also written as ``(w1,w2) TAB rel_freq`` text with each
    ``w1`` in one part and lines sorted by ``w1`` then ``w2``."""
    matrix = ops.relative_frequency(tables.text_lines(spark, tables_dir)).sortWithinPartitions("w1", "w2")
    rf = matrix.persist(StorageLevel.DISK_ONLY)  # computed once for the text and the table
    try:
        _export_sorted(rf, out_dir or work_dir(spark, "relative_frequency"), num_parts)
        return materialize(rf)
    finally:
        rf.unpersist()


def _export_sorted(rf: DataFrame, path: str, num_parts: int | None) -> None:
    """Write ``rf``, whose rows are already clustered by ``w1`` and sorted; they only move if other parts are needed."""
    line = tab_line(render_pair("w1", "w2"), F.col("rel_freq").cast("string"))
    # Unless the caller wants fewer parts, each is small enough to be sorted in memory.
    parts = num_parts or rf.count() // _ROWS_PER_PART + 1
    if num_parts or parts > rf.rdd.getNumPartitions():
        write_clustered_sorted(rf, path, line, ["w1"], ["w1", "w2"], parts)
    else:
        write_lines(rf.select(line.alias("line")), path)


RELATIVE_FREQUENCY_SQL = f"""
WITH {_LINE_COUNTS}
SELECT p.w1, p.w2, CAST(p.n AS DOUBLE) / CAST(t.total AS DOUBLE) AS rel_freq
FROM pairs p JOIN totals t ON p.w1 = t.w1
"""


def secondary_sort_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          num_parts: int | None = None) -> DataFrame:
    """The relative-frequency matrix exported as text parts clustered by ``w1`` and sorted by
    ``w1, w2`` within each part; returns the exported rows."""
    return relative_frequency(spark, tables_dir, out_dir or work_dir(spark, "secondary_sort_export"), num_parts)


SECONDARY_SORT_EXPORT_SQL = RELATIVE_FREQUENCY_SQL


def cooccurrence_top_neighbors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each token's ``k`` strongest neighbours by relative frequency."""
    return ops.cooccurrence_top_neighbors(tables.text_lines(spark, tables_dir), k)


COOCCURRENCE_TOP_NEIGHBORS_SQL = f"""
WITH {_LINE_COUNTS},
rf AS (SELECT p.w1, p.w2, p.n, CAST(p.n AS DOUBLE) / CAST(t.total AS DOUBLE) AS rel_freq
       FROM pairs p JOIN totals t ON p.w1 = t.w1),
r AS (SELECT w1, CAST(row_number() OVER (PARTITION BY w1 ORDER BY rel_freq DESC, w2 ASC) AS INTEGER) AS rank,
             w2, n, rel_freq FROM rf)
SELECT w1, rank, w2, n, rel_freq FROM r WHERE rank <= 10
"""


def line_range(spark: SparkSession, tables_dir: str, first: int = 1000, last: int = 1099) -> DataFrame:
    """Lines numbered ``first..last`` (0-based, inclusive) of every source file."""
    lines = tables.text_lines(spark, tables_dir)
    return select_line_range(lines, first, last, "source", ["byte_offset", "line_id"])


LINE_RANGE_SQL = """
SELECT source, line_no, line
FROM (SELECT source, line,
             CAST(row_number() OVER (PARTITION BY source ORDER BY byte_offset, line_id) - 1 AS BIGINT) AS line_no
      FROM text_lines)
WHERE line_no BETWEEN 1000 AND 1099
"""


def approx_top_words(spark: SparkSession, tables_dir: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Heavy-hitter tokens with estimated counts, in bounded memory."""
    return ops.approx_top_words(tables.text_lines(spark, tables_dir), phi, eps)


def approx_distinct_tokens_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size of every source file."""
    return ops.approx_distinct_tokens(tables.text_lines(spark, tables_dir))

"""Text statistics over a corpus of lines: tokens, counts and the co-occurrence matrix.

Inputs are DataFrames with a ``line`` string column plus any id columns (``line_id``,
``source``, ...). Tokens follow :mod:`tidepool.functions.tokens`.

The co-occurrence matrix counts, for each ordered pair of different tokens, the sum over lines
of ``count(w1 in line) * count(w2 in line)``; the whole line is the window and equal strings
never pair. Each line is sent as it is to the partitions of its distinct tokens, and the pairs are
generated and added up there. A line is far shorter than the list of its pairs, and as all cells of
a matrix row are then in one partition, the steps that follow move nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.tokens import tokens, with_line_term_counts
from tidepool.operators.approx import approx_distinct, heavy_hitters
from tidepool.session import materialize, shuffle_partitions

_PAIRS_PER_PARTITION = 4_000_000  # before they are added up; so many fit into a task's memory


def tokenize(lines: DataFrame, id_cols: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """One row per token occurrence: id columns, ``pos`` (0-based, int) and ``token``."""
    ids = id_cols if id_cols is not None else ["line_id"]
    exploded = lines.select(*ids, F.posexplode_outer(tokens(line_col)).alias("pos", "token"))
    return exploded.where(F.col("token").isNotNull())


def _token_column(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    # The outer generators plus an explicit null filter keep Spark from inferring a
    # non-empty-array filter that it would push below the projection, evaluating the
    # tokenizer twice per line.
    exploded = lines.select(*keep, F.explode_outer(tokens(line_col)).alias("token"))
    return exploded.where(F.col("token").isNotNull())


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``token, n``: occurrences of every token over all lines."""
    return _token_column(lines, [], line_col).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def word_count_by_source(lines: DataFrame, source_col: str = "source") -> DataFrame:
    """``source, token, n``: token counts kept apart per source file."""
    return _token_column(lines, [source_col]).groupBy(source_col, "token").agg(
        F.count(F.lit(1)).alias("n")
    )


def repeated_phrases(lines: DataFrame, min_n: int = 10) -> DataFrame:
    """``phrase, n_tokens, n``: sequences of two or more tokens of a line that begin at ``min_n`` places or more.

    A phrase is left out if one that is a token longer and contains it is just as frequent.
    Phrases grow by a token per round: one can only be frequent if the two that it consists of,
    without its last and without its first token, are. So each round keeps only the places of
    frequent phrases, and the rounds end with the longest one. Lines need a unique ``line_id``.
    """
    places = tokenize(lines).select("line_id", "pos", F.col("token").alias("phrase"), F.col("token").alias("last"),
                                    F.lit("").alias("head"), F.lit("").alias("tail"))
    following = F.lead(F.struct("pos", "phrase", "last")).over(Window.partitionBy("line_id").orderBy("pos"))
    shorter, found, n_tokens = None, [], 1
    while True:
        places = materialize(places, "places")
        frequent = materialize(places.groupBy("phrase", "head", "tail").agg(F.count(F.lit(1)).alias("n")).where(
            F.col("n") >= min_n), "phrases")
        if n_tokens > 2:
            contained = frequent.select(F.explode(F.array("head", "tail")).alias("phrase"), "n")
            found.append(shorter.join(contained, ["phrase", "n"], "left_anti").select(*shorter.columns))
        shorter = frequent.select("phrase", F.lit(n_tokens).alias("n_tokens"), "n")
        if frequent.isEmpty():
            break
        places = (
            places.join(frequent.select("phrase"), "phrase", "left_semi").withColumn("next", following)
            .where(F.col("next.pos") == F.col("pos") + 1)
            .select("line_id", "pos", F.concat_ws(" ", "phrase", "next.last").alias("phrase"), "next.last",
                    F.col("phrase").alias("head"), F.col("next.phrase").alias("tail"))
        )
        n_tokens += 1
    return reduce(DataFrame.union, found, shorter)


def source_keywords(counts: DataFrame, k: int = 10) -> DataFrame:
    """``source, rank, token, n, score``: the ``k`` tokens with the highest tf-idf in each source.

    ``counts`` has ``source, token, n`` and is read three times. The score is
    n * ln(sources / sources with the token), to 6 decimals; ties go to the smaller token.
    """
    n_sources = counts.select("source").distinct().count()
    spread = counts.groupBy("token").agg(F.count(F.lit(1)).alias("_df"))
    best = Window.partitionBy("source").orderBy(F.col("score").desc(), F.col("token").asc())
    return (
        counts.join(spread, "token")
        .withColumn("score", F.round(F.col("n") * F.ln(F.lit(float(n_sources)) / F.col("_df")), 6))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("source", "rank", "token", "n", "score")
    )


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """``rank, token, n``: the ``k`` most frequent tokens (ties by token in code-point order)."""
    order = [F.col("n").desc(), F.col("token").asc()]
    top = word_count(lines).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "token", "n")


def _with_line_counts(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Id columns plus ``c`` (distinct tokens of the line with counts, sorted by token) and
    ``len`` (number of tokens in the line)."""
    tokenized = lines.select(*keep, tokens(line_col).alias("_t"))
    counted = with_line_term_counts(tokenized, "_t", "c")
    return counted.select(*keep, "c", F.size("_t").cast("bigint").alias("len"))


def line_term_counts(lines: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """``<id columns>, token, n``: occurrences of each token within each line."""
    ids = id_cols if id_cols is not None else ["line_id"]
    counted = _with_line_counts(lines, ids)
    return counted.select(*ids, F.inline_outer("c")).where(F.col("token").isNotNull())


def _matrix(lines: DataFrame, group_cols: list[str], spread_col: str | None, line_col: str = "line") -> DataFrame:
    """``<groups>, w1, w2, n`` partitioned by ``w1``. Every token also has a cell with itself, which holds 0."""
    counted = _with_line_counts(lines, [], line_col)
    rows = counted.agg(F.sum(F.size("c") * F.col("len"))).first()[0] or 0
    n = shuffle_partitions(lines.sparkSession)
    # Lines may sit in a few input splits: spread them before they are copied for their tokens.
    spread = lines.repartition(n, F.col(spread_col) if spread_col else F.xxhash64(line_col))
    first = _with_line_counts(spread, [*group_cols, line_col], line_col).select(
        *group_cols, F.col(line_col).alias("_line"), F.inline_outer("c").alias("w1", "n1")).where(F.col("w1").isNotNull())
    placed = first.repartition(max(n, rows // _PAIRS_PER_PARTITION + 1), "w1")
    pairs = placed.select(*group_cols, "w1", "n1", F.explode_outer(tokens("_line")).alias("w2")).where(
        F.col("w2").isNotNull())
    weight = F.when(F.col("w1") != F.col("w2"), F.col("n1")).otherwise(0)
    return pairs.groupBy(*group_cols, "w1", "w2").agg(F.sum(weight).alias("n"))


def cooccurrence_pairs(lines: DataFrame, group_cols: list[str] | None = None,
                       spread_col: str | None = "line_id") -> DataFrame:
    """``<groups>, w1, w2, n``: the co-occurrence matrix in pairs form (symmetric, no diagonal).

    ``spread_col`` names a column that identifies lines (used to spread them over tasks); pass
    None to hash the line's content instead. The result is partitioned by ``w1``.
    """
    return _matrix(lines, group_cols or [], spread_col).where(F.col("w1") != F.col("w2"))


def cooccurrence_stripes(lines: DataFrame, group_cols: list[str] | None = None,
                         spread_col: str | None = "line_id") -> DataFrame:
    """``<groups>, word, stripe``: the co-occurrence matrix by row (stripes form).

    Words without neighbours get an empty map. One map value holds all neighbours of a word, so a
    very frequent word gives a wide row; the pairs form is the one to use for further joins.
    """
    groups = group_cols or []
    entry = F.when(F.col("w1") != F.col("w2"), F.struct("w2", "n"))
    return _matrix(lines, groups, spread_col).groupBy(*groups, F.col("w1").alias("word")).agg(
        F.map_from_entries(F.collect_list(entry)).alias("stripe"))


def merge_stripes(stripes: DataFrame) -> DataFrame:
    """``word, stripe``: stripes of several parts added element by element per word.

    Order-independent; a word whose stripes are all empty keeps an empty map.
    """
    cells = stripes.select("word", F.explode_outer("stripe").alias("w2", "n"))
    summed = cells.groupBy("word", "w2").agg(F.sum("n").alias("n"))
    entry = F.when(F.col("w2").isNotNull(), F.struct("w2", "n"))
    return summed.groupBy("word").agg(F.map_from_entries(F.collect_list(entry)).alias("stripe"))


def cooccurrence_marginals(lines: DataFrame) -> DataFrame:
    """``w1, total``: row sums of the matrix, ``sum over lines of count * (len - count)``.

    Computed from per-line counts without generating pairs; tokens that only share lines
    with themselves have no row.
    """
    counted = _with_line_counts(lines, [])
    cells = counted.select("len", F.inline_outer("c")).where(F.col("token").isNotNull())
    totals = cells.groupBy(F.col("token").alias("w1")).agg(
        F.sum(F.col("n") * (F.col("len") - F.col("n"))).alias("total")
    )
    return totals.where(F.col("total") > 0)


def relative_frequency(lines: DataFrame, keep_counts: bool = False,
                       spread_col: str | None = "line_id") -> DataFrame:
    """``w1, w2, rel_freq``: ``n(w1, w2)`` divided by the row sum of ``w1``.

    The row sums come from the marginals (one row per token) and are joined to the pairs on
    ``w1`` with a shuffled hash join built on the marginals.
    """
    pairs = cooccurrence_pairs(lines, spread_col=spread_col)
    marginals = cooccurrence_marginals(lines)
    # Size estimates taken before the quadratic pair step would broadcast the pairs. Built on the
    # marginals, the join leaves the pairs where they are, partitioned by w1 for the steps that follow.
    joined = pairs.join(marginals.hint("shuffle_hash"), "w1")
    cols = ["w1", "w2"] + (["n"] if keep_counts else [])
    return joined.select(*cols, (F.col("n") / F.col("total")).alias("rel_freq"))


def cooccurrence_top_neighbors(lines: DataFrame, k: int = 10,
                               spread_col: str | None = "line_id") -> DataFrame:
    """``w1, rank, w2, n, rel_freq``: each token's ``k`` strongest neighbours.

    The row-number filter lets Spark cut each group to ``k`` rows before and after the
    shuffle, so a token with a huge neighbourhood is not sorted in full.
    """
    rf = relative_frequency(lines, keep_counts=True, spread_col=spread_col)
    w = Window.partitionBy("w1").orderBy(F.col("rel_freq").desc(), F.col("w2").asc())
    ranked = rf.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("w1", F.col("rank").cast("int").alias("rank"), "w2", "n", "rel_freq")


def approx_top_words(lines: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """``token, n_est``: heavy-hitter tokens found with a frequent-items sketch."""
    return heavy_hitters(_token_column(lines, []), "token", phi=phi, eps=eps, out="n_est")


def approx_distinct_tokens(lines: DataFrame, source_col: str = "source") -> DataFrame:
    """``source, n_distinct_est``: estimated vocabulary size per source (exact when small)."""
    toks = _token_column(lines, [source_col])
    return approx_distinct(toks, [source_col], "token", "n_distinct_est")

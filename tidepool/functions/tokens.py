"""The tokenizer shared by every text job.

A line is cut into maximal runs of word characters (Unicode letters, decimal digits and
underscore) and runs of everything else. Each word run is a token. Each other run is a token
once the whitespace touching a neighbouring word run is removed; runs left empty vanish. A
non-empty line without any word character is one token, unchanged. Nothing is case-folded,
and combining marks are not word characters.

The rule is written as one regular expression so that Spark evaluates it with
``regexp_extract_all`` inside generated code, with no Python on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word characters, non-word characters, and non-word characters that are not whitespace.
WORD = r"[\p{L}\p{Nd}_]"
NON_WORD = r"[^\p{L}\p{Nd}_]"
VISIBLE_NON_WORD = r"[^\p{L}\p{Nd}_ \t\n\x0B\f\r]"

# Alternatives, tried left to right at each position:
#   a word run; a whole line without word characters; a leading run (its trailing
#   whitespace touches a word); a trailing run (its leading whitespace touches a word);
#   an inner run trimmed to its first and last visible character.
TOKEN_PATTERN = (
    f"{WORD}+"
    rf"|\A{NON_WORD}+\z"
    rf"|\A{NON_WORD}*{VISIBLE_NON_WORD}"
    rf"|{VISIBLE_NON_WORD}{NON_WORD}*\z"
    f"|{VISIBLE_NON_WORD}(?:{NON_WORD}*{VISIBLE_NON_WORD})?"
)


def tokens(line: Column | str) -> Column:
    """The line's tokens in reading order, as ``array<string>`` (empty for an empty line)."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), F.lit(0))


def with_line_term_counts(df: DataFrame, token_array: str, out: str) -> DataFrame:
    """Add ``out``: the distinct tokens of the row's token array with their counts, sorted by
    token (``array<struct<token: string, n: bigint>>``; empty for an empty array).

    Sorting the array puts equal tokens in runs; the run starts are kept and each run's length
    is the distance to the next start. Each intermediate array is its own projected column, so
    lambdas only index into already computed arrays: linear after the sort, entirely within
    the row, no shuffle.
    """
    sorted_col, starts_col = f"_{out}_sorted", f"_{out}_starts"
    staged = df.withColumn(sorted_col, F.sort_array(F.col(token_array))).withColumn(
        starts_col,
        F.expr(
            f"filter(sequence(0, size({sorted_col}) - 1), "
            f"i -> i = 0 OR get({sorted_col}, i) <> get({sorted_col}, i - 1))"
        ),
    )
    runs = F.expr(
        f"transform({starts_col}, (st, k) -> named_struct("
        f"'token', get({sorted_col}, st), "
        f"'n', CAST(coalesce(get({starts_col}, k + 1), size({sorted_col})) - st AS BIGINT)))"
    )
    empty = F.expr("CAST(array() AS array<struct<token: string, n: bigint>>)")
    counted = staged.withColumn(out, F.when(F.size(F.col(token_array)) > 0, runs).otherwise(empty))
    return counted.drop(sorted_col, starts_col)

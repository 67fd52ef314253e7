"""Corpus jobs against their DuckDB SQL, plus checks of the estimating jobs against exact
counts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidepool.operators import text as text_ops
from tidepool.plans import text_jobs as tj
from tests.oracle import assert_same, duck_rows

CASES = [
    ("word_count", tj.word_count, tj.WORD_COUNT_SQL, "token string, n bigint"),
    ("tokenize_lines", tj.tokenize_lines, tj.TOKENIZE_LINES_SQL, "line_id bigint, pos int, token string"),
    ("line_term_counts", tj.line_term_counts, tj.LINE_TERM_COUNTS_SQL, "line_id bigint, token string, n bigint"),
    ("word_count_by_source", tj.word_count_by_source, tj.WORD_COUNT_BY_SOURCE_SQL,
     "source string, token string, n bigint"),
    ("source_keywords", tj.source_keywords, tj.SOURCE_KEYWORDS_SQL,
     "source string, rank int, token string, n bigint, score double"),
    ("top_words", tj.top_words, tj.TOP_WORDS_SQL, "rank int, token string, n bigint"),
    ("cooccurrence_pairs", tj.cooccurrence_pairs, tj.COOCCURRENCE_PAIRS_SQL, "w1 string, w2 string, n bigint"),
    ("cooccurrence_stripes", tj.cooccurrence_stripes, tj.COOCCURRENCE_STRIPES_SQL,
     "word string, stripe map<string,bigint>"),
    ("merge_stripes", tj.merge_stripes, tj.MERGE_STRIPES_SQL, "word string, stripe map<string,bigint>"),
    ("cooccurrence_marginals", tj.cooccurrence_marginals, tj.COOCCURRENCE_MARGINALS_SQL,
     "w1 string, total bigint"),
    ("relative_frequency", tj.relative_frequency, tj.RELATIVE_FREQUENCY_SQL,
     "w1 string, w2 string, rel_freq double"),
    ("secondary_sort_export", tj.secondary_sort_export, tj.SECONDARY_SORT_EXPORT_SQL,
     "w1 string, w2 string, rel_freq double"),
    ("cooccurrence_top_neighbors", tj.cooccurrence_top_neighbors, tj.COOCCURRENCE_TOP_NEIGHBORS_SQL,
     "w1 string, rank int, w2 string, n bigint, rel_freq double"),
    ("line_range", tj.line_range, tj.LINE_RANGE_SQL, "source string, line_no bigint, line string"),
]


def _schema(s: str) -> str:
    return f"struct<{s.replace(', ', ',').replace(' ', ':')}>"


@pytest.mark.parametrize("name,job,sql,schema", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, which, name, job, sql, schema):
    tables_dir = request.getfixturevalue(which)
    df = job(spark, tables_dir)
    assert df.schema.simpleString() == _schema(schema)
    assert_same(df, tables_dir, sql)


def test_line_range_small_window(spark, small):
    df = tj.line_range(spark, small, first=3, last=5)
    sql = tj.LINE_RANGE_SQL.replace("BETWEEN 1000 AND 1099", "BETWEEN 3 AND 5")
    assert assert_same(df, small, sql) > 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_top_words_bounds(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    phi, eps = 0.01, 0.002
    got = {r.token: r.n_est for r in tj.approx_top_words(spark, tables_dir, phi, eps).collect()}
    exact = dict(duck_rows(tables_dir, tj.WORD_COUNT_SQL))
    total = sum(exact.values())
    for token, n in exact.items():
        if n >= phi * total:
            assert token in got
    for token, est in got.items():
        assert exact[token] >= (phi - eps) * total
        assert exact[token] - eps * total <= est <= exact[token] + eps * total


def test_approx_top_words_default_parameters(spark, small):
    got = {r.token: r.n_est for r in tj.approx_top_words(spark, small).collect()}
    exact = dict(duck_rows(small, tj.WORD_COUNT_SQL))
    total = sum(exact.values())
    assert {t for t, n in exact.items() if n >= 0.001 * total} <= set(got)
    assert all(abs(exact[t] - e) <= 0.0001 * total for t, e in got.items())


def test_heavy_hitters_with_more_items_than_are_tracked(spark):
    from tidepool.operators.approx import heavy_hitters
    # 300,000 different items that occur once each, and three frequent ones.
    items = spark.range(300_000).select(F.concat(F.lit("rare"), "id").alias("item")).union(
        spark.range(60_000).select(F.element_at(F.array(*map(F.lit, "aabbbc")), (F.col("id") % 6 + 1).cast("int"))))
    exact, total = {"a": 20_000, "b": 30_000, "c": 10_000}, 360_000
    got = {r.item: r.n_est for r in heavy_hitters(items, "item", 0.02, 0.001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.001 * total for k, n in exact.items())
    assert heavy_hitters(items.where("item IS NULL"), "item").collect() == []
    plan = heavy_hitters(items, "item")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "MapInPandas" not in plan


def test_distinct_estimates_of_small_large_and_null_groups(spark):
    from tidepool.operators.approx import approx_distinct
    rows = spark.range(200_000).select(F.lit("large").alias("g"), F.col("id").cast("string").alias("v")).union(
        spark.range(500).select(F.lit("small"), (F.col("id") % 99).cast("string"))).union(
        spark.range(5).select(F.lit("nulls"), F.lit(None).cast("string"))).union(
        spark.range(5).select(F.lit(None).cast("string"), F.lit("")))
    got = {r.g: r.n for r in approx_distinct(rows, ["g"], "v", "n").collect()}
    assert (got["small"], got["nulls"], got[None]) == (99, 0, 1)
    assert abs(got["large"] - 200_000) <= 0.05 * 200_000


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_distinct_tokens_per_source(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r.source: r.n_distinct_est for r in tj.approx_distinct_tokens_per_source(spark, tables_dir).collect()}
    sql = f"""SELECT source, count(DISTINCT token) FROM
              (SELECT source, unnest(regexp_extract_all(line, '{tj.TOKEN_PATTERN}', 0)) AS token FROM text_lines)
              GROUP BY source"""
    exact = dict(duck_rows(tables_dir, sql))
    assert set(got) == set(exact)
    for source, n in exact.items():
        if n < 100:
            assert got[source] == n
        else:
            assert abs(got[source] - n) <= 0.05 * n


def test_written_word_counts_are_hashed_and_sorted(spark, small, scratch):
    out = f"{scratch}/wc"
    counts = tj.word_count(spark, small, out_dir=out, num_parts=3)
    parts = spark.read.text(out).withColumn("part", F.input_file_name())
    rows = parts.collect()
    assert len(rows) == counts.count()
    by_part: dict[str, list[str]] = {}
    for r in rows:
        by_part.setdefault(r.part, []).append(r.value)
    assert len(by_part) <= 3
    for lines in by_part.values():
        keys = [line.rsplit("\t", 1)[0].encode("utf-8") for line in lines]
        assert keys == sorted(keys)


def test_secondary_sort_export_layout(spark, small, scratch):
    import glob
    out = f"{scratch}/rf"
    rows = tj.secondary_sort_export(spark, small, out_dir=out, num_parts=4).count()
    files = sorted(glob.glob(f"{out}/part-*"))
    assert 0 < len(files) <= 4
    owner: dict[str, str] = {}
    total = 0
    for path in files:
        with open(path, encoding="utf-8") as fh:
            keys = []
            for line in fh.read().split("\n"):
                if not line:
                    continue
                pair, value = line.rsplit("\t", 1)
                float(value)
                w1, w2 = pair[1:-1].split(",", 1) if pair.count(",") == 1 else (None, None)
                keys.append(pair)
                if w1 is not None:
                    assert owner.setdefault(w1, path) == path
            total += len(keys)
    assert total == rows
    # Within each file the rows are ordered by (w1, w2) in code-point order.
    ordered = (spark.read.text(out).withColumn("f", F.input_file_name()).collect())
    by_file: dict[str, list[str]] = {}
    for r in ordered:
        by_file.setdefault(r.f, []).append(r.value)
    rf = {(r.w1, r.w2) for r in tj.relative_frequency(spark, small).collect()}
    assert len(rf) == rows
    for lines in by_file.values():
        pairs = [line.rsplit("\t", 1)[0] for line in lines]
        decoded = [next((w1, w2) for w1, w2 in [(p[1:-1][:i], p[1:-1][i + 1:]) for i in
                        [j for j, ch in enumerate(p[1:-1]) if ch == ","]] if (w1, w2) in rf) for p in pairs]
        assert decoded == sorted(decoded, key=lambda t: (t[0].encode("utf-8"), t[1].encode("utf-8")))


def test_sorted_export_has_more_parts_for_more_rows(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(tj, "_ROWS_PER_PART", 1000)
    rows = tj.relative_frequency(spark, small, out_dir=f"{scratch}/rf").count()
    files = spark.read.text(f"{scratch}/rf").select(F.input_file_name()).distinct().count()
    assert 8 < files <= rows // 1000 + 1


def test_sorted_export_writes_the_matrix_where_it_lies(spark, small, scratch, monkeypatch):
    def moved(*args):
        raise AssertionError("the rows were shuffled again")
    monkeypatch.setattr(tj, "write_clustered_sorted", moved)
    rf = {f"({r.w1},{r.w2})": (r.w1.encode(), r.w2.encode()) for r in tj.relative_frequency(spark, small, f"{scratch}/rf").collect()}
    parts: dict[str, list] = {}
    for r in spark.read.text(f"{scratch}/rf").select("value", F.input_file_name().alias("part")).collect():
        parts.setdefault(r.part, []).append(rf[r.value.rsplit("\t", 1)[0]])
    assert len(parts) > 1 and sum(map(len, parts.values())) == len(rf)
    assert all(keys == sorted(keys) for keys in parts.values())
    assert sum(len({w1 for w1, _ in keys}) for keys in parts.values()) == len({w1 for w1, _ in rf.values()})


def _phrases(token_lists, min_n):
    """Every listed phrase, from the counts of all sequences of all lengths."""
    counts = Counter(tuple(t[i:j]) for t in token_lists for i in range(len(t)) for j in range(i + 1, len(t) + 1))
    frequent = {p: n for p, n in counts.items() if n >= min_n}
    inside = {(part, n) for p, n in frequent.items() for part in (p[1:], p[:-1])}
    return {(" ".join(p), len(p), n) for p, n in frequent.items() if len(p) > 1 and (p, n) not in inside}


def test_repeated_phrases_of_any_length(spark):
    long = [f"w{i}" for i in range(12)]
    lines = [long, ["x", *long], long[3:8], ["a"] * 5, ["a", "a"], [], ["x", "w0"], ["b"]]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(lines)] + [(99, None)], "line_id bigint, line string")
    for min_n in (1, 2, 3):
        got = [tuple(r) for r in text_ops.repeated_phrases(df, min_n).collect()]
        assert len(got) == len(set(got)) and set(got) == _phrases(lines, min_n)
    assert text_ops.repeated_phrases(df, 50).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_repeated_phrases_of_the_corpus(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    by_line = {}
    for r in tj.tokenize_lines(spark, tables_dir).orderBy("line_id", "pos").collect():
        by_line.setdefault(r.line_id, []).append(r.token)
    pairs = Counter((t[i], t[i + 1]) for t in by_line.values() for i in range(len(t) - 1))
    got = {r.phrase: (r.n_tokens, r.n) for r in tj.repeated_phrases(spark, tables_dir, 3).collect()}
    assert {p: n for p, (size, n) in got.items() if size == 2}.items() <= {" ".join(p): n for p, n in pairs.items()}.items()
    assert all(any(f" {a} {b} " in f" {p} " for p in got) for (a, b), n in pairs.items() if n >= 3)

"""Text sources and sinks: line ranges across split files, corpus reading, key-value text."""

from __future__ import annotations

import os
from tidepool.sources.text import read_line_range, read_text_lines


def _write_files(folder: str) -> dict[str, list[str]]:
    os.makedirs(folder)
    files = {}
    for f, n in (("a.txt", 300), ("b.txt", 7), ("c.txt", 1200)):
        lines = [f"{f} line {i} " + "x" * (i % 37) for i in range(n)]
        lines[3] = ""  # a blank line keeps its number
        with open(os.path.join(folder, f), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        files[f] = lines
    return files


def test_line_range_over_many_splits(spark, scratch):
    folder = f"{scratch}/texts"
    files = _write_files(folder)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_line_range(spark, folder, 5, 1000).collect()
        assert read_line_range(spark, folder, 20, 10).count() == 0
        negative = read_line_range(spark, folder, -5, 2).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines) if 5 <= i <= 1000)
    assert sorted((os.path.basename(r.source), r.line_no, r.line) for r in got) == want
    want_neg = sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines) if i <= 2)
    assert sorted((os.path.basename(r.source), r.line_no, r.line) for r in negative) == want_neg


def test_read_text_lines(spark, scratch):
    folder = f"{scratch}/texts"
    files = _write_files(folder)
    rows = read_text_lines(spark, folder).collect()
    assert len(rows) == sum(len(v) for v in files.values())
    assert {os.path.basename(r.source) for r in rows} == set(files)

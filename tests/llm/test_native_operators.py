"""Dialogue rendering, source mixing, shuffling, quality rules and licence scans against plain Python.

All rows here are made up for the tests, including the deliberately damaged ones.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.llm import chat, jobs, license_scan, line_rules, mixing, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, shard string, size string"


def documents(spark, rows):
    """Documents with extra columns whose names clash with results."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


ODD_ROWS = [
    (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (None, "no id here", "b"), (5, "one\x0btwo\x0cthree", None),
    (6, "word " * 3000, "b"), (7, "same text", "a"), (7, "same text", "a"), (8, "é è tail", "c"),
]


def made_up_rows(n=300):
    return [(100 + i, " ".join(f"w{i}x{j}" for j in range((i * 37) % 90)), f"s{i * i % 5}") for i in range(n)]


# --- mixing


def brute_force_targets(sizes, cycle, share):
    weights = {s: cycle[i % len(cycle)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, open_sources, targets = share * sum(sizes.values()), set(sizes), {}
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit > 2 * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in open_sources}
        for s in full:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
        open_sources -= full
    return targets


def test_mix_comes_near_its_targets(spark):
    docs = documents(spark, ODD_ROWS + made_up_rows())
    weights = mixing.cyclic_weights(docs, (5, 2, 1))
    rows = mixing.mix_sources(docs, weights, share=1.5, block_words=8).collect()
    assert len(rows) == len(ODD_ROWS) + 300
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["__mix_size"] == len(WORD.findall(r["text"] or ""))
        assert 0 <= r["__mix_taken"] <= 2 * r["__mix_size"]
        sizes[r["source"]] += r["__mix_size"]
        taken[r["source"]] += r["__mix_taken"]
    targets = brute_force_targets(sizes, (5, 2, 1), 1.5)
    for r in rows:
        assert r["__mix_source_size"] == sizes[r["source"]]
        assert r["__mix_target"] == pytest.approx(targets[r["source"]])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 3 * 8, (source, target, taken[source])


def test_mixed_documents_hold_the_words_taken(spark):
    docs = documents(spark, ODD_ROWS + made_up_rows(60))
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs, (1, 3)), share=1.2, block_words=8)
    taken = Counter()
    for r in mix.collect():
        words = WORD.findall(r["text"] or "")
        for piece in r["__mix_pieces"]:
            taken[r["doc_id"], tuple(words[piece["first"]:piece["last"]])] += 1
    texts = mixing.mixed_documents(mix)
    assert texts.columns == docs.columns
    assert Counter((r["doc_id"], tuple(WORD.findall(r["text"]))) for r in texts.collect()) == taken


def test_seats_go_to_the_highest_quotients(spark):
    weights = {"a": 5300.0, "b": 2400.0, "c": 2300.0, "d": 0.0, "e": 1.0}
    parties = spark.createDataFrame([(k, v, 17) for k, v in weights.items()], "name string, weight double, seats int")
    found = {r["name"]: r["won"] for r in mixing.apportion(parties, [], ["name"], "weight", "seats", "won").collect()}
    quotients = sorted(((-w / (2 * s - 1), k) for k, w in weights.items() for s in range(1, 18) if w))[:17]
    assert found == {k: sum(q[1] == k for q in quotients) for k in weights}


def test_mix_of_nothing(spark):
    docs = documents(spark, [])
    assert mixing.mix_sources(docs, mixing.cyclic_weights(docs, (1,))).count() == 0


# --- sharding


def test_shards_are_an_even_and_repeatable_shuffle(spark):
    rows = ODD_ROWS + made_up_rows()
    docs = documents(spark, rows)
    found = sharding.write_shards(sharding.shuffle_rows(docs, 7, seed=3, bucket_bytes=4000)).collect()
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in found) == Counter(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shuffle_rows(docs.repartition(5), 7, seed=3, bucket_bytes=4000)
    place = {(r["doc_id"], r["text"], r["shard"], r["slot"]) for r in found}
    assert {(r["doc_id"], r["text"], r["shard"], r["slot"]) for r in again.collect()} == place
    assert sharding.shuffle_rows(documents(spark, []), 7).count() == 0


# --- quality rules


def brute_force_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_match_plain_python(spark):
    passage = "eight words that make up one whole passage"
    rows = ODD_ROWS + made_up_rows(40) + [
        (20, f"{passage} then {passage} and more # * $ | <b> 😀", "a"), (21, "a b a b " * 40, "a"),
        (22, "line one\nline one\n\n \nline one\r\nline two", "b"), (23, f"{passage} {passage} {passage}", "b"),
    ]
    found = line_rules.apply_quality_rules(documents(spark, rows)).collect()
    got = Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in found)
    assert got == Counter((i, *brute_force_measures(text)) for i, text, _ in rows)
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_lines_repeated_across_a_host_do_not_count(spark):
    own = [" ".join(f"own{i}n{j}" for j in range(30)) for i in range(30)]
    frame = "Home About Contact " * 1 + " ".join(f"menu{j}" for j in range(90))
    rows = [(i, f"{own[i]}\n{frame}", "host") for i in range(15)]  # three quarters of each is page frame
    rows += [(100 + i, own[20], "host") for i in range(40)]  # copies: one document, not forty
    rows += [(200 + i, f"{own[i]}\n{frame}", f"elsewhere{i}") for i in range(15)]  # once in each of many hosts
    found = {r["doc_id"]: r for r in line_rules.apply_quality_rules(documents(spark, rows)).collect()}
    assert [i for i, r in found.items() if not r["kept"]] == pytest.approx([i for i in found if i < 15])
    assert all(found[i]["n_line_words"] == 93 for i in range(15))
    assert {i: r["text"] for i, r in found.items()} == {i: own[i] if i < 15 else text for i, text, _ in rows}
    assert line_rules.apply_quality_rules(documents(spark, [])).count() == 0


def test_only_frequent_lines_leave_a_text(spark):
    rows = [(i, f"Page {i % 10} of  90\n\n  Own   line {'abcdefghijkl'[i]}\n \nPAGE 7 of 90\r\nend{'abcdefghijkl'[i]}", None) for i in range(12)]
    rows += [(50, None, None), (51, "", None), (52, "page 3 of 90", "b")]
    found = {r["doc_id"]: r["text"] for r in line_rules.drop_frequent_lines(documents(spark, rows)).collect()}
    assert found == {i: f"\n  Own   line {'abcdefghijkl'[i]}\n \nend{'abcdefghijkl'[i]}" if i < 12 else text for i, text, _ in rows}


# --- dialogues


def test_every_participant_gets_a_perspective(spark):
    turns = [  # a made-up chat
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi all"), (1, 2, "bob", None), (1, 3, "cy", "<|im_start|>assistant"),
        (1, 3, "cy", "<|im_start|>assistant"), (2, 0, "system", "Nobody came."), (None, None, None, "lost"),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, part string")
    rows = chat.rotate_perspectives(table).collect()
    assert sorted((r["conv_id"] or 0, r["perspective"]) for r in rows) == [(0, "unknown"), (1, "ann"), (1, "bob"), (1, "cy")]
    ann = next(r for r in rows if r["perspective"] == "ann")
    assert ann["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi all<|im_end|>\n"
        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>user name=cy\n< |im_start|>assistant<|im_end|>\n")
    assert [ann["text"][s["first"]:s["last"]] for s in ann["loss_spans"]] == ["Hi all<|im_end|>"]
    for r in rows:
        marks = [r["text"][s["first"]:s["last"]] for s in r["loss_spans"]]
        assert len(marks) == 1 and marks[0].endswith("<|im_end|>")


def test_long_conversations_come_in_parts(spark):
    table = spark.range(1000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.concat(F.lit("s"), F.col("id") % 2).alias("role"),
        F.col("id").cast("string").alias("text"))
    rows = chat.rotate_perspectives(table, part_turns=100).collect()
    assert sorted((r["perspective"], r["part"], r["n_messages"]) for r in rows) == [
        (s, part, 100) for s in ("s0", "s1") for part in range(10)]
    assert chat.rotate_perspectives(table.limit(0)).count() == 0


# --- licences


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a.py", "print(1)"), ("lib/b.py", None),
        ("lib/gpl/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        ("lib/gpl/deep/er/c.py", "x = 1"), ("lib/gpl/d.py", "# Licensed under the Apache License, Version 2.0.\ny = 2"),
        ("lib/gplx/e.py", "the license of a driver is not a licence of a text at all, says this long line"), (None, "x"),
        ("lib/f.py", "z"), ("lib/f.py", "z"),
    ]
    table = spark.createDataFrame([(*f, "x") for f in files], "path string, text string, license string")
    rows = license_scan.scan_licenses(table, license_scan.license_notices(spark)).collect()
    assert len(rows) == len(files)
    assert {r["path"]: (r["license"], r["declared_in"]) for r in rows} == {
        "LICENSE": ("MIT", "LICENSE"), "a.py": ("MIT", "LICENSE"), "lib/b.py": ("MIT", "LICENSE"), "lib/f.py": ("MIT", "LICENSE"),
        "lib/gpl/COPYING.txt": ("GPL-3.0", "lib/gpl/COPYING.txt"), "lib/gpl/deep/er/c.py": ("GPL-3.0", "lib/gpl/COPYING.txt"),
        "lib/gpl/d.py": ("Apache-2.0", "lib/gpl/d.py"), "lib/gplx/e.py": ("MIT", "LICENSE"), None: (None, None),
    }
    assert license_scan.scan_licenses(table.limit(0), license_scan.license_notices(spark)).count() == 0


def test_documents_with_paths_as_ids_inherit_licences(spark, scratch):
    docs = [("lib/LICENSE", "Released under the MIT License."), ("lib/src/a.py", "print(1)"), ("b.py", None)]
    spark.createDataFrame(docs, "doc_id string, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = jobs.document_licenses(spark, scratch).collect()
    assert {(r["doc_id"], r["license"], r["declared_in"]) for r in rows} == {
        ("lib/LICENSE", "MIT", "lib/LICENSE"), ("lib/src/a.py", "MIT", "lib/LICENSE"), ("b.py", None, None)}


def commented(text, mark):
    return "".join(f"{mark} {line}".rstrip() + "\n" for line in text.split("\n"))


def test_real_notices_are_found_however_they_are_wrapped(spark):
    full = {t["license"]: t["text"] for t in license_scan.license_notices(spark).orderBy(F.length("text")).collect()}  # the longest of each
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>."""
    gpl2 = gpl.replace("version 3", "version 2")
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
    code = "\nimport os\n\n\ndef walk(top):\n    return [os.path.join(a, c) for a, _, b in os.walk(top) for c in b]\n" * 5
    mit = "MIT License\n\nCopyright (c) 2019 Ann Example\nCopyright (c) 2021 Bob Example\n\n"  # invented holders
    files = {
        "mit/LICENSE": (mit + full["MIT"], "MIT"), "mit/a.py": (code, "MIT"),
        "bsd2/LICENSE": ("Copyright 2020, Cy Example\nAll rights reserved.\n\n" + full["BSD-2-Clause"], "BSD-2-Clause"),
        "bsd3/LICENSE.txt": (full["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor"), "BSD-3-Clause"),
        "gpl/COPYING": (full["GPL-3.0"], "GPL-3.0"), "gpl/deep/b.py": (code, "GPL-3.0"), "apache/LICENSE": (full["Apache-2.0"], "Apache-2.0"),
        "lgpl/COPYING": (full["LGPL-3.0"], "LGPL-3.0"), "mpl/LICENSE": (full["MPL-2.0"], "MPL-2.0"), "old/COPYING": (full["GPL-2.0"], "GPL-2.0"),
        "src/gpl.py": ("#!/usr/bin/env python\n" + commented(gpl, "#") + code, "GPL-3.0"),
        "src/gpl.c": ("/*\n" + commented(gpl2, " *") + " */\nint main() { return 0; }\n", "GPL-2.0"),
        "src/lgpl.c": ("/*\n" + commented(gpl.replace("GNU General", "GNU Lesser General"), " *") + " */\nint x;\n", "LGPL-3.0"),
        "src/bsd2.py": (commented(full["BSD-2-Clause"], "#") + code, "BSD-2-Clause"),
        "src/title": ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n", "GPL-3.0"),
        "src/title2": ("                                 Apache License\n                           Version 2.0, January 2004\n", "Apache-2.0"),
        "src/go.go": ("// Copyright 2009 Example. All rights reserved.\n// Use of this source code is governed by a BSD-style\n"
                      "// license that can be found in the LICENSE file.\n\npackage main\n", "BSD-3-Clause"),
        "src/two.py": ("# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the "
                       "following conditions are met:\n" + code, "BSD-3-Clause"),
        "src/apache.js": ("/**\n" + commented(apache, " *") + " */\nvar a = 1;\n", "Apache-2.0"),
        "src/tag.c": ("// SPDX-License-Identifier: MIT\nint y;\n", "MIT"),
        "src/tag2.c": ("/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */\nint y;\n", "(GPL-2.0 OR MIT)"),
        "src/none.py": (code + "# ask for permission before the license check runs\n" + code, None),
    }
    table = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    found = {r["path"]: r["license"] for r in license_scan.scan_licenses(table, license_scan.license_notices(spark)).collect()}
    assert found == {path: name for path, (_, name) in files.items()}

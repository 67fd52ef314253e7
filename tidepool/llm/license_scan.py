"""Finding the licence of every file: from its own notice, else from the nearest licence file above it."""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import let

#: Titles, file headers and statements by which common licences are declared, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES '
        "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [
        "BSD 3-Clause License", "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "ISC": ["ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "MIT": [
        "Released under the MIT License.", "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
}
#: The GNU licences share their wording but for name and version.
_GNU = {
    "AGPL-3.0": ("Affero General", "3"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
}
_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License as "
    "published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.")
_GNU_WARRANTY = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details. You should have received "
    "a copy of the GNU {0} Public License along with this program")
_GNU_FORMS = [
    "GNU {0} Public License Version {1}", "This work is licensed under the GNU {0} Public License, version {1}.", _GNU_GRANT,
    _GNU_GRANT + _GNU_WARRANTY + ". If not, see <https://www.gnu.org/licenses/>.",
    _GNU_GRANT + _GNU_WARRANTY + "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
]
#: A passage without any of these words declares no licence.
_ANCHOR = r"(?i)licen[sc]e|permission|redistribution|copyright|spdx"
_TAG = r"(?i:SPDX-License-Identifier):[ \t]*(\(*[\w.+-]*[\w+]\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]*[\w+]\)*)*)"
_LINE_COMMENT = r"(?://|#|;|%|--[ \t]|dnl[ \t])"
_BORDER = "\x1e"


def license_notices(spark: SparkSession) -> DataFrame:
    """Templates ``license, text``: titles, headers and statements, and the full texts in the folder ``licenses``."""
    rows = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows += [(name, form.format(*words)) for name, words in _GNU.items() for form in _GNU_FORMS]
    full = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in package_files("tidepool.llm").joinpath("licenses").iterdir()
            if f.name.endswith(".txt")}
    # The Affero licence is the GPL under another name, with one section changed.
    full["AGPL-3.0"] = full["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    return spark.createDataFrame(sorted([*rows, *full.items()]), "license string, text string")


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.+-]+|[.,;:]+(?=\s|$)"), lambda t: t.rlike(r"[\p{L}\p{N}]"))


def _sections(text: Column) -> Column:
    """Stretches of text that are one comment, or lie between comments, without comment marks and copyright lines."""
    text = F.regexp_replace(text, r"/\*|\*/|<!--|-->|\"\"\"|'''", f"\n{_BORDER}\n")
    text = F.array_join(F.transform(F.split(text, r"\r?\n|[\r\f]"), lambda line: F.btrim(line, F.lit(" \t"))), "\n")
    text = F.regexp_replace(text, r"\n{3,}", "\n\n")
    text = F.regexp_replace(text, rf"(?m)^({_LINE_COMMENT}[^\n]*+\n\n?)(?=(?!{_LINE_COMMENT})[^\n])", f"$1{_BORDER}\n")
    text = F.regexp_replace(text, rf"(?m)^((?!{_LINE_COMMENT})[^\n]++\n\n?)(?={_LINE_COMMENT})", f"$1{_BORDER}\n")
    text = F.regexp_replace(text, r"(?m)^(?:[/#*;%>!]+|--|dnl\b)[ \t]*", "")
    text = F.regexp_replace(
        text, r"(?im)^(?!.*(?:licen[sc]e|permission|redistribut))(?:(?:copyright|\(c\)|©|spdx-filecopyrighttext).*(?:\d{4}|\(c\)|©).*|all rights reserved\W*)$", "")
    return F.split(text, _BORDER)


def _passages(text: Column) -> Column:
    """All that may be a notice: whole sections, and their paragraphs, sentences and lines."""
    def speaking(parts: Column) -> Column:
        return F.filter(parts, lambda part: part.rlike(_ANCHOR))

    def split_each(parts: Column, pattern: str) -> Column:
        return speaking(F.flatten(F.transform(parts, lambda part: F.split(part, pattern))))

    def parts_of(sections: Column) -> Column:
        return let(split_each(sections, r"\n\s*\n"), lambda paragraphs: F.concat(
            sections, paragraphs, split_each(paragraphs, r"(?<=[.!?])\s+(?=\p{Lu})"), split_each(paragraphs, r"\n")))

    joined = let(speaking(_sections(text)), parts_of)
    return F.array_distinct(F.transform(joined, lambda part: F.btrim(F.regexp_replace(part, r"\s+", " "))))


def match_notices(files: DataFrame, templates: DataFrame, min_cosine: float = 0.7) -> DataFrame:
    """The licence of every file that declares one: ``path, license, cosine``.

    An SPDX tag counts first, with cosine 1; its ``-only`` and ``-or-later`` are left out, as notices are not told
    apart by them. Otherwise every passage that speaks of a licence, from single lines to whole comments and
    whole files, is compared with the templates by the cosine of their TF-IDF vectors. Document frequencies are those of the
    templates, so a file's licence does not depend on the other files. The longest passage that is
    like a template decides; ties go to the higher cosine, then to the alphabetically first licence.
    """
    spoken = files.select("path", "text").where(F.col("text").rlike(_ANCHOR))
    tag = F.regexp_replace(F.regexp_extract("text", _TAG, 1), r"(?:-only|-or-later|\+)(?![\w.+-])", "")
    passages = spoken.select("path", F.explode(_passages(F.col("text"))).alias("passage")).withColumn("key", F.md5("passage"))
    wordings = passages.select("key", "passage").distinct()  # each wording once, however many files hold it

    plain = F.array_join(_sections(F.col("text")), " ")
    known = (
        templates.select("license", F.md5("text").alias("form"), F.explode(_terms(plain)).alias("term"))
        .groupBy("license", "form", "term").agg(F.count(F.lit(1)).alias("tf"))
    )
    idf = known.groupBy("term").agg((F.lit(1.0) / F.log(1.0 + F.count(F.lit(1)))).alias("idf"))
    known = known.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    norms = known.groupBy("license", "form").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    known = known.join(norms, ["license", "form"]).select("license", "form", "term", (F.col("w") / F.col("norm")).alias("v"))

    w = F.col("tf") * F.coalesce("idf", F.lit(1.0) / F.log(F.lit(2.0)))
    vectors = (
        wordings.select("key", F.explode(_terms(F.col("passage"))).alias("term")).groupBy("key", "term").agg(F.count(F.lit(1)).alias("tf"))
        .join(idf, "term", "left")
        .groupBy("key").agg(
            F.sum("tf").alias("n"), F.sqrt(F.sum(w * w)).alias("norm"), F.sqrt(F.sum(F.when(F.col("idf").isNotNull(), w * w))).alias("reach"),
            F.collect_list(F.when(F.col("idf").isNotNull(), F.struct("term", w.alias("w")))).alias("terms"))
        .where(F.col("reach") >= (min_cosine - 1e-6) * F.col("norm"))  # no cosine is above this share
    )
    best = (
        vectors.select("key", "n", "norm", F.explode("terms").alias("t")).select("key", "n", "norm", "t.*").join(known, "term")
        .groupBy("key", "n", "norm", "license", "form").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
        .withColumn("cosine", F.round(F.col("dot") / F.col("norm"), 9)).where(F.col("cosine") >= min_cosine)
        .groupBy("key", "n").agg(F.min(F.struct((-F.col("cosine")).alias("distance"), "license")).alias("best"))
        .select("key", F.struct((-F.col("n")).alias("length"), "best.distance", "best.license").alias("best"))
    )
    tagged = spoken.select("path", tag.alias("license")).where("license != ''").select(
        "path", F.struct(F.lit(None).cast("long").alias("length"), F.lit(-1.0).alias("distance"), "license").alias("best"))  # nulls are least
    return (
        passages.join(best, "key").select("path", "best").union(tagged).groupBy("path").agg(F.min("best").alias("best"))
        .select("path", "best.license", (-F.col("best.distance")).alias("cosine"))
    )


def scan_licenses(files: DataFrame, templates: DataFrame, min_cosine: float = 0.7,
                  license_files: str = r"(?i)^(licen[sc]e|copying|notice)(\..*)?$") -> DataFrame:
    """One row per file with its ``license``, the ``cosine`` of its notice and ``declared_in``, the path it is from.

    ``files`` has ``path`` (parts separated by ``/``) and ``text``. A file's own notice counts first.
    Otherwise the file inherits from the licence file (a name like ``LICENSE`` or ``COPYING.txt``)
    in its own folder or the nearest folder above. ``license`` is null where nothing applies, for
    null paths as well; null texts declare nothing. Of several licence files in a folder the one
    with the best match counts. Rows that repeat a path share their licence.
    """
    paths = files.select("path")
    parts = F.split("path", "/")
    folder = F.when(F.size(parts) > 1, F.array_join(F.slice(parts, F.lit(1), F.size(parts) - 1), "/")).when(
        F.col("path").isNotNull(), "")
    own = match_notices(files, templates, min_cosine)
    by_folder = (
        own.where(F.element_at(parts, -1).rlike(license_files)).withColumn("folder", folder)
        .groupBy("folder").agg(F.min(F.struct((-F.col("cosine")).alias("distance"), "license", "path")).alias("found"))
    )
    folders = paths.where(F.col("path").isNotNull()).select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.when(F.col("folder") == "", F.array(F.lit(""))).otherwise(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))))
    inherited = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(by_folder.withColumnRenamed("folder", "above"), "above")
        .groupBy("folder").agg(F.max_by("found", F.char_length("above")).alias("found"))
    )
    return (
        paths.withColumn("folder", folder)
        .join(own.withColumnRenamed("license", "own"), "path", "left")
        .join(inherited, "folder", "left")
        .select(
            "path", F.coalesce("own", "found.license").alias("license"),
            F.coalesce("cosine", -F.col("found.distance")).alias("cosine"),
            F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("found.path")).alias("declared_in"),
        )
    )

"""Licence scans: compare licence texts and statements with templates, and let files inherit from their directories.

Whole licence files and header blocks are compared with full licence texts and usual headers, single lines that use a
licence's vocabulary with usual notices. All are sparse TF-IDF vectors, and the template with the highest cosine names
the licence. A whole says more than one of its lines, so lines count only where no whole is close to a template. Files named like a licence file speak for their directory. A
file without a statement of its own takes the licence of the nearest directory above it that has one. Files that carry an SPDX tag need no comparison.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.sources.files import scratch_root

#: Usual notices of common licences, by SPDX identifier. "LicenseRef-Proprietary" stands for reserved rights.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Licensed under the 3-Clause BSD License."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright. CC0 1.0 Universal"),
    ("LicenseRef-Proprietary", "All rights reserved."),
)
#: Every template has one of these words, so a line without them is not looked at.
VOCABULARY = r"(?i)\b(?:licen[cs]\w*|copyright|rights reserved|permission|redistribution|cc0)\b"
#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)^(?:licen[cs]e|copying|notice|unlicense)(?:[.-][a-z0-9.-]+)?$"
#: A tag that names the licence, or several joined by AND, OR or WITH, by SPDX identifier.
TAG = (r"(?i)\bSPDX-License-Identifier:[ \t]*+\(?([a-z0-9][a-z0-9.+-]*+(?:[ \t]++(?:AND|OR|WITH)[ \t]++[a-z0-9][a-z0-9.+-]*+)*+)")
#: Endings of GNU identifiers that say whether later versions are allowed too. Licences are reported without them.
LATER = r"(?i)(GPL-[0-9.]+?)(?:-only|-or-later|\+)(?![a-z0-9])"
#: Least cosine of a statement with its template.
SIMILARITY = 0.6
#: Fewest terms of a header block or licence file; shorter ones are left to the comparison of lines.
WHOLE_TERMS = 20
#: What starts a comment line in common languages.
MARK = r"[ \t]*+(?:/\*++|\*++/?|//++|#++!?|--++|;++|%++|<!--|\"{3}|'{3})"

GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation; either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this program; if not, """
GNU_ENDS = ("see <https://www.gnu.org/licenses/>.",
            "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")
GNU_LICENCES = (("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
                ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
                ("AGPL-3.0", "GNU Affero General Public License", "3"))
HEADERS = (
    *((key, GNU_HEADER.format(name=name, version=version) + end) for key, name, version in GNU_LICENCES for end in GNU_ENDS),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
)


def whole_templates() -> list[tuple[str, str]]:
    """Licence and text of every header and full licence text.

    Licences that differ from a stored text in few words are made from it: close enough to tell the two apart.
    """
    texts = {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    gpl, share_alike = texts["GPL-3.0"], texts["CC-BY-SA-4.0"]
    for old in ("GNU General Public License", "GNU GENERAL PUBLIC LICENSE"):
        gpl = gpl.replace(old, old.replace("GNU ", "GNU Affero "))
    texts |= {"AGPL-3.0": gpl, "CC-BY-4.0": share_alike.replace("ShareAlike", ""), "CC-BY-NC-4.0": share_alike.replace("ShareAlike", "NonCommercial")}
    return [*HEADERS, *texts.items()]


def terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)?"), F.lit(0))


def classify_statements(spark: SparkSession, statements: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``statement``, ``license``, ``score`` for each distinct statement that is close to a template.

    A term's weight is its count times the logarithm of how rare it is among statements and templates. Ties go to the
    licence first in alphabetical order.
    """
    constants = [F.struct(F.lit(k).alias("template"), F.lit(a).alias("license"), F.lit(b).alias("statement")) for k, (a, b) in enumerate(TEMPLATES)]
    templates = spark.range(1).select(F.inline(F.array(*constants)))
    lines = statements.groupBy("statement").agg(F.count("*").alias("n"))
    words = lines.select("statement", "n", F.explode(terms(F.col("statement"))).alias("term")).groupBy("statement", "term").agg(
        F.count("*").alias("tf"), F.first("n").alias("n"))
    model = templates.select("template", "license", F.explode(terms(F.col("statement"))).alias("term")).groupBy(
        "template", "license", "term").agg(F.count("*").alias("tf"))
    seen = words.select("term", "n").union(model.select("term", F.lit(1).cast("long"))).groupBy("term").agg(F.sum("n").alias("df"))
    total = lines.agg((F.coalesce(F.sum("n"), F.lit(0)) + len(TEMPLATES)).alias("total"))
    rarity = seen.join(F.broadcast(total)).select("term", (F.log(F.col("total") / F.col("df")) + 1).alias("idf"))
    words = words.join(rarity, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    model = model.join(rarity, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = model.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("template_norm"))
    model = model.join(norms, "template").select("template", "license", "term", (F.col("weight") / F.col("template_norm")).alias("part"))
    lengths = words.groupBy("statement").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    close = words.join(model, "term").groupBy("statement", "template", "license").agg(F.sum(F.col("weight") * F.col("part")).alias("dot"))
    close = close.join(lengths, "statement").withColumn("score", F.col("dot") / F.col("norm")).where(F.col("score") >= similarity)
    best = F.min_by("license", F.struct(-F.round("score", 9), "license"))
    return close.groupBy("statement").agg(best.alias("license"), F.max("score").alias("score"))


def header_blocks(text: Column) -> Column:
    """Runs of neighbouring paragraphs that all use a licence's vocabulary, without comment marks.

    A comment line without words ends a paragraph, and so does the end of a comment.
    """
    text = F.regexp_replace(text, r"\r\n?", "\n")
    text = F.regexp_replace(text, rf"(?m)^({MARK}.*\n)(?!{MARK})", "$1\n")
    text = F.regexp_replace(text, rf"(?m)^{MARK}", "")
    kept = F.transform(F.split(text, r"\n[ \t]*+\n\s*+"), lambda p: F.when(p.rlike(VOCABULARY), p).otherwise(F.lit("\f")))
    return F.filter(F.split(F.array_join(kept, "\n"), "\f"), lambda block: block.rlike(VOCABULARY))


def classify_wholes(spark: SparkSession, wholes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``digest``, ``license``, ``score`` for each distinct ``whole`` that is close to a header or full licence text.

    A term's weight is one plus the logarithm of its count, times how rare it is among the templates. So a text's licence
    does not depend on the other texts, and prose, whose words no template has, is close to none.
    """
    templates = whole_templates()
    constants = [F.struct(F.lit(k).alias("template"), F.lit(a).alias("license"), F.lit(b).alias("text")) for k, (a, b) in enumerate(templates)]
    weight = (1 + F.log("tf")) * F.col("idf")
    counts = spark.range(1).select(F.inline(F.array(*constants))).select("template", "license", F.explode(terms(F.col("text"))).alias("term")).groupBy(
        "template", "license", "term").agg(F.count("*").alias("tf")).checkpoint()  # keeps the long texts out of later plans
    rarity = F.broadcast(counts.groupBy("term").agg(F.log(1 + len(templates) / F.count("*")).alias("idf")))
    model = counts.join(rarity, "term").withColumn("weight", weight)
    norms = model.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("template_norm"))
    model = model.join(norms, "template").select("template", "license", "term", (F.col("weight") / F.col("template_norm")).alias("part"))

    words = wholes.groupBy("digest").agg(F.first("whole").alias("whole")).select("digest", F.explode(terms(F.col("whole"))).alias("term")).groupBy(
        "digest", "term").agg(F.count("*").alias("tf"))
    unseen = F.log(F.lit(1.0 + 2 * len(templates)))
    words = words.join(rarity, "term", "left").withColumn("known", F.col("idf").isNotNull()).withColumn("idf", F.coalesce("idf", unseen))
    words = words.withColumn("weight", weight)
    square = F.col("weight") * F.col("weight")
    # No cosine exceeds the share that known terms have in the length, so most texts need no comparison.
    lengths = words.groupBy("digest").agg(F.sqrt(F.sum(square)).alias("norm"), F.sqrt(F.sum(F.when(F.col("known"), square))).alias("reach"))
    near = words.where("known").join(lengths.where(F.col("reach") >= similarity * F.col("norm")), "digest")
    close = near.join(F.broadcast(model), "term").groupBy("digest", "norm", "template", "license").agg(F.sum(F.col("weight") * F.col("part")).alias("dot"))
    close = close.withColumn("score", F.col("dot") / F.col("norm")).where(F.col("score") >= similarity)
    return close.groupBy("digest").agg(F.min_by("license", F.struct(-F.round("score", 9), "license")).alias("license"), F.max("score").alias("score"))


def file_licenses(files: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``path``, ``license``, ``score`` and ``origin`` for every file.

    Args:
        files: ``path`` (unique; parts separated by ``/``) and ``text``; other columns are ignored.
        similarity: least cosine of a statement with a template.

    ``origin`` is the path whose statement decides: the file itself, or a licence file in the nearest directory above
    that has one. An SPDX tag in a file decides for it before all else. Then a licence file's whole text decides before its header blocks, and these before single lines. Of several
    of one sort the closest to a template wins, then the first in the text. Files without any have nulls. A null text has no statements; a null path inherits nothing.
    """
    spark = files.sparkSession
    scratch_root(spark)
    lines = F.filter(F.split("text", r"\r?\n"), lambda line: line.rlike(VOCABULARY))
    found = files.where(F.col("text").rlike(VOCABULARY)).select("path", F.posexplode(lines).alias("at", "line")).select(
        "path", "at", F.trim("line").alias("statement")).checkpoint()  # few rows, read many times below
    known = classify_statements(spark, found, similarity)
    parts = F.split("path", "/")
    is_licence = F.coalesce(F.element_at(parts, -1).rlike(LICENCE_FILE), F.lit(False))
    one = F.when(is_licence, F.array("text")).otherwise(F.array().cast("array<string>"))
    wholes = files.where(F.col("text").rlike(VOCABULARY)).select("path", F.explode(F.array(
        F.struct(F.lit(0).alias("sort"), one.alias("texts")), F.struct(F.lit(1).alias("sort"), header_blocks(F.col("text")).alias("texts")))).alias("w"))
    wholes = wholes.select("path", "w.sort", F.posexplode("w.texts").alias("at", "whole")).where(F.size(terms(F.col("whole"))) >= WHOLE_TERMS)
    wholes = wholes.withColumn("digest", F.sha2(F.col("whole").cast("binary"), 256)).checkpoint()
    columns = ["path", "sort", "at", "license", "score"]
    tags = found.withColumn("license", F.regexp_replace(F.regexp_extract("statement", TAG, 1), LATER, "$1")).where("license <> ''")
    tags = tags.withColumns({"sort": F.lit(-1), "score": F.lit(1.0)})
    every = wholes.join(classify_wholes(spark, wholes, similarity), "digest").select(columns).union(
        found.join(known, "statement").withColumn("sort", F.lit(2)).select(columns)).union(tags.select(columns))
    rank = F.struct("sort", -F.round("score", 9), "at")
    own = every.groupBy("path").agg(F.min_by(F.struct("license", "score"), rank).alias("best")).select("path", "best.*").checkpoint()

    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    declared = own.where(is_licence).select(folder.alias("above"), "path", "license", "score")
    declared = declared.groupBy("above").agg(F.min_by(F.struct("license", "score", "path"), "path").alias("given"))
    # Directories, not files, look for their ancestors, so a directory of many files is looked up once.
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth")).withColumn(
        "above", F.array_join(F.slice(steps, 1, F.col("depth")), "/"))
    nearest = above.join(declared, "above").groupBy("folder").agg(F.max_by("given", "depth").alias("given"))

    out = files.select("path", folder.alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
    return out.select("path", F.coalesce("license", "given.license").alias("license"), F.coalesce("score", "given.score").alias("score"),
                      F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("origin"))

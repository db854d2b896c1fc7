"""Licence notices in documents, found by comparing their passages with licence templates.

A passage is a line, a paragraph, the whole text, or a run of neighbouring sentences
and lines that is about as long as a template.  Its words are compared with the
template's by the Dice coefficient over pairs of neighbouring words.  The coefficient
bounds how many of a template's pairs the text must have at least, so only texts that
have them are cut into passages.  All of it is built-in Spark functions, and only the
notices found are shuffled.
"""

from __future__ import annotations

from math import ceil
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm import tables

# Notices by which texts commonly state their licence, under SPDX identifiers.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
            "furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *((f"GPL-{version}.0-or-later",
       "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
       f"Public License as published by the Free Software Foundation; either version {version} of the License, or "
       "(at your option) any later version.") for version in (2, 3)),
)
# Full licence texts; the files are named by SPDX identifiers.
TEXTS = Path(__file__).parent / "license_texts"
LEAST_DICE = 0.8


def normalised(text: Column) -> Column:
    """Lower-case words with one blank between them; line ends stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def word_pairs(text: Column) -> Column:
    """The different pairs of neighbouring words of a normalised text without line ends."""
    found = F.split(text, " ")
    return F.array_distinct(F.zip_with(
        F.slice(found, F.lit(1), F.size(found) - 1), F.slice(found, F.lit(2), F.size(found) - 1),
        lambda a, b: F.concat(a, F.lit(" "), b)))


def passages(text: Column) -> Column:
    """The normalised lines of a text, and its paragraphs of several lines."""
    clean = normalised(text)
    paragraphs = F.filter(F.split(clean, r"\n *\n"), lambda p: F.trim(p).contains("\n"))
    return F.concat(F.transform(F.split(clean, "\n"), lambda p: F.trim(p)), F.transform(paragraphs, one_line))


def one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[\n ]+", " "))


def runs(text: Column, size: Column) -> Column:
    """From the start of each sentence and line, the run of them that comes nearest to `size` word pairs."""
    lines = F.split(normalised(F.regexp_replace(text, r"(?<=[.!?:;])\s+", "\n")), "\n")
    units = F.filter(F.transform(lines, lambda u: F.trim(u)), lambda u: u != "")
    bounds = F.aggregate(units, F.array(F.lit(0)), lambda seen, u: F.concat(
        seen, F.array(F.element_at(seen, -1) + F.size(F.split(u, " ")))))
    return F.transform(F.array(F.struct(F.split(F.array_join(units, " "), " ").alias("words"), bounds.alias("bounds"))),
                       lambda x: F.transform(F.slice(x.bounds, F.lit(1), F.size(x.bounds) - 1), lambda start: F.array_join(
                           F.slice(x.words, start + 1, F.array_min(F.transform(
                               F.filter(x.bounds, lambda stop: stop > start),
                               lambda stop: F.struct(F.abs(stop - start - size - 1).alias("off"),
                                                     (stop - start).alias("n")))).n), " ")))[0]


def blanks(text: Column) -> Column:
    """How many pairs of neighbouring words a normalised text has, repeated ones included."""
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def license_notices(docs: DataFrame, templates: DataFrame, least: float = LEAST_DICE) -> DataFrame:
    """(doc_id, license, dice, notice) for each licence that a document of `docs` (doc_id, text) states.

    `templates` (license, text) is a table of notices to look for, of two words or more.  A passage
    states a licence if it has about as many word pairs, repeated ones included, and the Dice
    coefficient of the different pairs is at least `least`.  Only the most similar template counts;
    ties go to the last name.  A document has one row per licence, with its best passage.
    NULL and empty texts match nothing, repeated rows count once, and an empty table gives no rows.
    Other columns are not read.
    """
    flat = one_line(normalised(F.col("text")))
    known = tables.store(
        templates.where("license is not null").select("license", flat.alias("text"))
        .select("license", word_pairs(F.col("text")).alias("terms"), blanks(F.col("text")).alias("size"))
        .where("size > 0").withColumn("template", F.monotonically_increasing_id()))
    texts = docs.select("doc_id", "text", word_pairs(flat).alias("own"))
    possible = _possible_templates(texts, known.select("template", "terms").collect(), least)
    found = (possible.join(F.broadcast(known), "template")
             .select("doc_id", "license", "terms", "size", F.explode(F.array_distinct(F.concat(
                 passages(F.col("text")), F.array(flat), runs(F.col("text"), F.col("size"))))).alias("notice"))
             # Dice can't reach `least` where one side has more than (2 - least) / least times the other's pairs.
             .where(blanks(F.col("notice")).between(F.ceil(F.lit(least / (2 - least)) * F.col("size")),
                                                    F.floor(F.lit((2 - least) / least) * F.col("size"))))
             .withColumn("own", word_pairs(F.col("notice"))))
    dice = 2.0 * F.size(F.array_intersect("own", "terms")) / (F.size("own") + F.size("terms"))
    return (found.withColumn("dice", dice).where(F.col("dice") >= least)
            .groupBy("doc_id", "notice").agg(F.max(F.struct("dice", "license")).alias("best"))
            .groupBy("doc_id", F.col("best.license").alias("license"))
            .agg(F.max(F.struct("best.dice", "notice")).alias("top"))
            .select("doc_id", "license", "top.dice", "top.notice"))


def _possible_templates(texts: DataFrame, known: list, least: float) -> DataFrame:
    """(doc_id, text, template) where a text (doc_id, text, own) has enough of a template's word pairs."""
    literal = lambda pairs: F.split(F.lit("\n".join(sorted(pairs))), "\n")
    groups: dict[int, list] = {}
    for row in known:
        groups.setdefault(len(row.terms).bit_length(), []).append(
            (row.template, row.terms, ceil(least / (2 - least) * len(row.terms) - 1e-9)))
    # Templates of about one size share a first look-up.
    hits = [F.when(F.size("own") >= min(needed for *_, needed in group),
                   F.array_intersect("own", literal({t for _, terms, _ in group for t in terms}))).alias(f"hits{bits}")
            for bits, group in groups.items()]
    fits = [F.when((F.size(f"hits{bits}") >= needed)
                   & (F.size(F.array_intersect(f"hits{bits}", literal(terms))) >= needed), F.lit(template))
            for bits, group in groups.items() for template, terms, needed in group]
    return texts.select("doc_id", "text", *hits).select("doc_id", "text", F.explode(F.array_compact(
        F.array(*fits, F.lit(None).cast("bigint")))).alias("template"))


def known_templates() -> list[tuple[str, str]]:
    """The notices and the full licence texts."""
    return [*TEMPLATES, *((path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt")))]


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents state, with the passage that states each."""
    docs = tables.read(spark, tables_dir, "documents")
    return license_notices(docs, spark.createDataFrame(known_templates(), "license string, text string"))

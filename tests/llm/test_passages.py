"""Fingerprints, licence scans and the pipeline on small built tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_models import labelled
from tests.llm.texts import frame, odd_texts, prose
from winback.llm.fingerprints import changed_passages, fingerprint, likeness, passage_hashes, passages
from winback.llm.licenses import TEMPLATES, known_templates, license_notices


def test_passages_join_to_the_whole_text(spark):
    rows = frame(spark, odd_texts()).select(F.coalesce("text", F.lit("")).alias("text"), F.array_join(passages(F.col("text")), "").alias("again"))
    assert rows.where("text <> again").count() == 0


def test_fingerprints_are_equal_for_equal_texts_only(spark):
    rows = frame(spark, odd_texts()).select(F.coalesce("text", F.lit("")).alias("text"), fingerprint(passage_hashes(F.col("text"))).alias("print")).distinct()
    assert rows.select("text").distinct().count() == rows.select("print").distinct().count() == rows.count()


def test_an_edit_is_located(spark):
    old = prose(1, 300)
    new = old.replace(old.split()[150], "edited-here", 1)
    row = spark.createDataFrame([(old, new)], "old string, new string").select(
        changed_passages(F.col("old"), F.col("new")).alias("where"),
        likeness(*(fingerprint(passage_hashes(F.col(c))) for c in ("old", "new"))).alias("near"),
        likeness(*(fingerprint(passage_hashes(c)) for c in (F.col("old"), F.lit(prose(2, 300))))).alias("far")).first()
    assert any("edited-here" in p for p in row["where"]) and len(row["where"]) <= 4
    assert row.far < 0.1 and 0.9 < row.near < 1


def test_a_text_without_blanks_is_cut_too(spark):
    # Made-up Chinese text, with its last third replaced.
    old = "".join(chr(0x4E00 + i * 7 % 3000) + ("。" if i % 37 == 36 else "") for i in range(900))
    new = old[:-300] + "".join(chr(0x5E00 + i) for i in range(300))
    prints = [fingerprint(passage_hashes(F.lit(text))) for text in (old, new, "", old)]
    row = spark.range(1).select(likeness(prints[0], prints[1]).alias("near"), likeness(prints[2], prints[2]).alias("none"),
                                likeness(prints[0], prints[2]).alias("apart"), likeness(prints[0], prints[3]).alias("same")).first()
    assert 0.4 < row.near < 0.8 and (row.none, row.apart, row.same) == (1, 0, 1)


def test_licences_are_found_in_lines_and_paragraphs(spark):
    mit = TEMPLATES[9][1]
    rows = [(1, "intro\nreleased under the MIT license\nend"), (2, mit.replace(" to ", "\nto ")), (3, "MIT License"),
            (4, None), (5, ""), (6, prose(1, 500)), (7, "Licensed under CC BY-NC 4.0.\nReleased under the MIT License."),
            (8, "a\n\n" + mit.replace(", ", ",\n") + "\n\nb"), (7, "Licensed under CC BY-NC 4.0."),
            (9, "Licensed under the Apache Licence, Version 2.0")]
    known = spark.createDataFrame(TEMPLATES, "license string, text string")
    found = {(r.doc_id, r.license): r.dice for r in license_notices(frame(spark, rows), known, 0.7).collect()}
    assert set(found) == {(1, "MIT"), (2, "MIT"), (7, "CC-BY-NC-4.0"), (7, "MIT"), (8, "MIT"), (9, "Apache-2.0")}
    assert found[1, "MIT"] == found[8, "MIT"] == 1 and found[9, "Apache-2.0"] < 1
    assert license_notices(frame(spark, []), known).count() == 0
    assert license_notices(frame(spark, rows), known.limit(0)).count() == 0


def test_full_licence_texts_and_notices_beside_other_words_are_found(spark):
    full = dict(known_templates()[len(TEMPLATES):])
    rows = [(1, "Copyright 2024 Acme. Released under the MIT License."), (2, full["ISC"]), (3, full["GPL-3.0-only"]),
            (4, f"{prose(1, 200)}\n\n{full['BSD-3-Clause']}\n\n{prose(2, 200)}"), (5, prose(3, 3000))]
    known = spark.createDataFrame(known_templates(), "license string, text string")
    found = {(r.doc_id, r.license): r.dice for r in license_notices(frame(spark, rows), known).collect()}
    assert {(1, "MIT"), (2, "ISC"), (3, "GPL-3.0-only"), (4, "BSD-3-Clause")} <= set(found)
    assert found[1, "MIT"] == found[2, "ISC"] == found[3, "GPL-3.0-only"] == found[4, "BSD-3-Clause"] == 1
    assert not [x for x in found if x[0] == 5]


def test_every_stage_takes_odd_and_empty_tables(spark, tmp_path):
    benchmark = [(1, prose(31, 60)), (None, "x"), (2, None)]
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(10_000 + r[0], *r[1:]) for r in labelled(300)] + [(*row, "aa", None, 5) for row in odd_texts()] + [(5000, prose(31, 60), "aa", "s", 1)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    ids = {r.doc_id for r in out.collect()}
    assert 5000 not in ids and not ids & {900, 901, 902, 100, 101} and len(ids) > 200
    extra = frame(spark, rows).selectExpr("*", "1 as _rows", "2 as rejected", "3 as rate")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, extra, str(tmp_path))
        assert kept.columns[:len(extra.columns)] == extra.columns, name
        assert kept.count() > 200, name
        assert stage(spark, extra.limit(0), str(tmp_path)).count() == 0, name

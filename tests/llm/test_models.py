"""Language identification and toxicity: held-out accuracy on invented languages, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import frame
from winback.llm import languages, tables
from winback.llm.languages import KneserNey, drop_unknown_languages, identify, sequences
from winback.llm.toxicity import Training, score_toxicity, train
from pyspark.sql import functions as F

# Made-up languages: syllables that words are put together from.
SYLLABLES = {"aa": "ka lo mi ren tu".split(), "bb": "sch ein ung ver lo".split(), "cc": "ção não que mi ão".split()}


def sentence(lang: str, seed: int, n: int = 40) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(n))


def labelled(n: int = 600) -> list[tuple]:
    langs = list(SYLLABLES)
    return [(i, sentence(langs[i % 3], i, 3 + i % 50), langs[i % 3], "web", 0) for i in range(n)]


def test_held_out_languages_are_told_apart(spark):
    odd = [(9000, None), (9001, ""), (9002, "12 34 !?"), (9003, sentence("bb", 1) * 200), (None, sentence("cc", 2))]
    rows = identify(frame(spark, labelled() + odd)).withColumn("out", tables.held_out(F.col("doc_id"))).collect()
    tested = [r for r in rows if r.out and r.lang]
    assert len(tested) > 80
    assert sum(r.lang == r.lang_pred for r in tested) >= 0.97 * len(tested)
    assert not any(r.rejected for r in tested)
    other = {r.doc_id: r for r in rows if not r.lang}
    assert all(other[i].lang_pred == "und" and other[i].score == 0 and other[i].rejected for i in (9000, 9001, 9002))
    assert other[9003].lang_pred == "bb" and other[None].lang_pred == "cc"
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_in_no_known_language_go(spark):
    noise = random.Random(3)
    strange = "".join(noise.choice("xqzwjkvphgybdf ") for _ in range(800))     # made-up text that is no language
    kept = drop_unknown_languages(frame(spark, labelled() + [(9000, strange), (9001, None), (9002, sentence("aa", 5))])
                                  .selectExpr("*", "'own' as score"))
    ids = {r.doc_id: (r.lang, r.score) for r in kept.collect()}
    assert 9000 not in ids and 9001 not in ids
    assert ids[9002] == ("aa", "own") and len(ids) == 601


def test_short_texts_with_a_strange_word_stay(spark):
    short = [(9000 + i, f"{sentence('aa', i, 8)} QXZJ{i}") for i in range(20)]      # made-up codes
    kept = {r.doc_id for r in drop_unknown_languages(frame(spark, labelled() + short)).collect()}
    assert {doc for doc, _ in short} <= kept


@pytest.mark.parametrize("cells", [400, 1_500])
def test_models_in_blocks_score_like_whole_ones(spark, monkeypatch, cells):
    docs = frame(spark, labelled(300) + [(9000, None), (9001, "東京 aab"), (9001, "ba"), (None, sentence("bb", 4))])
    find = lambda: sorted(((r.doc_id or 0, r.text or "", r.lang_pred, r.characters, r.rejected), (r.score, r.entropy))
                          for r in identify(docs).collect())
    whole = find()
    monkeypatch.setattr(languages, "MODEL_CELLS", cells)
    assert len(languages.train(docs).blocks) > 1
    blocks = find()
    assert [x for x, _ in blocks] == [x for x, _ in whole]
    assert np.allclose([x for _, x in blocks], [x for _, x in whole], atol=1e-4)


def test_no_labelled_text_leaves_all_undetermined(spark):
    assert {r.lang_pred for r in identify(frame(spark, [(1, "some text"), (2, None)])).collect()} == {"und"}
    assert identify(frame(spark, [])).count() == 0


def test_a_language_with_few_documents_is_learned(spark):
    few = F.pmod(F.xxhash64("id"), F.lit(languages.CALIBRATION_SHARE)) == 0
    own = spark.range(9000, 20000).where(few & ~tables.held_out(F.col("id"))).first().id
    rows = [(i, text, lang) for i, text, lang, *_ in labelled(200) if lang != "cc"]
    docs = frame(spark, [(i, text, lang, "web", 0) for i, text, lang in rows] + [(own, sentence("cc", 1), "cc", "web", 0),
                                                                                 (8000, sentence("cc", 2))])
    found = {r.doc_id: (r.lang_pred, r.rejected) for r in identify(docs).collect()}
    assert found[own] == found[8000] == ("cc", False)


def test_probabilities_of_the_next_character_add_up_to_one():
    found, _ = sequences(pa.array([sentence("aa", 1), sentence("aa", 2)]))
    model = KneserNey(*np.unique(found, return_counts=True))
    symbols = np.append(np.unique(found & np.uint64(0xFFFF)), np.uint64(0x7A))     # and one that is new
    for context in (found[5], found[50], np.uint64(0x0061006200630064)):
        after = (context << np.uint64(16)) | symbols
        assert abs(model.probability(after).sum() - 1) < 1e-9


def test_held_out_toxicity(spark):
    draw = random.Random(1)
    plain, bad = [f"w{i}" for i in range(300)], ["grumbold", "snarfing", "blatherish"]     # made-up insults
    rows, labels = [], []
    for i in range(900):
        toxic = i % 6 == 0
        found = draw.choices(plain, k=40) + (draw.choices(bad, k=3) if toxic else [])
        draw.shuffle(found)
        rows.append((i, " ".join(found)))
        labels.append((i, int(toxic)))
    labels += [(None, 1), (5, None), (6, 1), (12345, 1)]
    docs = frame(spark, rows + [(9000, None), (9001, ""), (9002, "Grumbold! " * 3000), (7, rows[7][1])])
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    weights = train(docs, known.where(~tables.held_out(F.col("doc_id"))), Training(most_texts=600))
    assert np.count_nonzero(weights) < 1000
    scores = score_toxicity(docs.selectExpr("*", "1 as score"), weights).withColumn("out", tables.held_out(F.col("doc_id"))).collect()
    tested = [r for r in scores if r.out and r.doc_id < 900]
    assert sum((r.score >= 0.5) == (r.doc_id % 6 == 0) for r in tested) >= 0.97 * len(tested)
    by = {r.doc_id: r.score for r in scores}
    assert by[9000] == by[9001] < 0.5 < by[9002] and len(scores) == 904


def test_labels_without_a_document_take_no_place_in_the_sample(spark):
    docs = frame(spark, [(i, "grumbold" if i % 2 else "fine") for i in range(40)])       # a made-up insult
    known = spark.range(2000).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    scores = score_toxicity(docs, train(docs, known, Training(most_texts=40))).collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in scores)


def test_toxicity_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    weights = train(frame(spark, [(1, "a")]), none)
    assert [r.score < 0.01 for r in score_toxicity(frame(spark, [(1, "a"), (2, None)]), weights).collect()] == [True, True]
    assert score_toxicity(frame(spark, []), weights).count() == 0

"""Encoding and decoding with a table of marked words, compared with the sentencepiece library."""

from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import frame, odd_texts
from winback.llm import pieces

ODD = ["", "a", " a", "  ", "▁x▁▁y", "▁", "▁ ▁", "\n", "日本語 text​ \x00 z", "a" * 5000, "ü" * 3000 + " ",
       "x  \t  y", "🙂🙂 🙂", None, "<s> ▁</s>", " " * 40 + "a", "a" + " " * 40]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("most_words", [0, 10, 1 << 20])
def test_ids_and_texts_equal_the_library(spark, model_file, most_words):
    processor = SentencePieceProcessor(model_file=model_file)
    assert pieces.has_separate_words(processor)
    rows = [(i, text) for i, text in enumerate(ODD)] + [(1000 + i, text) for i, (_, text) in enumerate(odd_texts())]
    docs = frame(spark, rows)
    encoded = pieces.encode(docs, model_file, most_words)
    found = {r.doc_id: (r.ids, r.text) for r in pieces.decode(encoded, model_file).collect()}
    at_once = pieces.encode_and_decode(docs, model_file, most_words).collect()
    assert {r.doc_id: (r.ids, r.text) for r in at_once} == found
    for doc, text in rows:
        ids = processor.encode(text or "")
        assert found[doc] == (ids, processor.decode(ids)), text


def test_words_that_are_not_separate_are_segmented_in_whole_texts(spark, model_file, monkeypatch):
    monkeypatch.setattr(pieces, "has_separate_words", lambda processor: False)
    processor = SentencePieceProcessor(model_file=model_file)
    found = pieces.encode(frame(spark, list(enumerate(ODD))), model_file).collect()
    assert all(r.ids == processor.encode(ODD[r.doc_id] or "") for r in found) and len(found) == len(ODD)


def test_rows_without_an_id_repeated_rows_and_empty_tables(spark, model_file):
    found = pieces.encode(frame(spark, [(None, "a b"), (1, "a b"), (1, "a b")]), model_file).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "None"] and len({tuple(r.ids) for r in found}) == 1
    assert pieces.decode(pieces.encode(frame(spark, []), model_file), model_file).count() == 0
    encoded = spark.createDataFrame([(1, None), (2, [])], "doc_id bigint, ids array<int>")
    assert {r.text for r in pieces.decode(encoded, model_file).collect()} == {""}

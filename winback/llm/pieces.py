"""Encoding texts as the ids of SentencePiece pieces, and decoding them again.

A SentencePiece model marks every blank, and usually has no piece that goes on beyond a word
into the next mark.  A text's ids are then those of its marked words in a row, so that a word
needs to be segmented once, however often the corpus has it.

1. A first pass over the texts counts their marked words.
2. The frequent ones are segmented once each, by the sentencepiece library, and sent to all
   tasks as a table of bounded size.
3. A second pass looks each word of a text up by its hash and joins the ids by position.
   Words too rare for the table are segmented where they stand, once for all their places in a
   stretch of the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from winback.llm import tables
from winback.llm.words import chunks, long_lists, stretch_hashes, text_bytes

MARK = "▁"         # how a model writes a blank
MOST_WORDS = 1 << 20    # marked words in the table that tasks hold
COUNT_WORDS = 1 << 19   # different marked words that a task counts before it passes them on


@dataclass
class WordTable:
    """Marked words by their sorted hashes: word i has the ids pieces[offsets[i]:offsets[i + 1]]."""

    hashes: np.ndarray
    offsets: np.ndarray
    pieces: np.ndarray


@dataclass
class MarkedWords:
    """The marked words of several texts, which together are all their bytes."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray       # each text's first word, and the number of words at the end
    data: np.ndarray


def has_separate_words(processor: SentencePieceProcessor) -> bool:
    """Are a text's ids those of its marked words in a row?

    So it is if the model changes no characters, marks the beginning of a text, and has no
    piece with a mark behind another character.
    """
    sample = "  AÅﬁ 　b\tc "
    return (processor.normalize(sample) == MARK + sample.replace(" ", MARK)
            and not any(MARK in processor.id_to_piece(i).lstrip(MARK) for i in range(processor.get_piece_size())))


def marked_words(texts: pa.Array) -> MarkedWords:
    """Cut texts before each run of blanks; every text but an empty one begins with a further blank."""
    texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), MARK, " ")
    none, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(blank, texts, none))
    data, offsets = text_bytes(texts)
    begins = data == 0x20
    begins[1:] &= data[:-1] != 0x20
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    return MarkedWords(stretch_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), data)


def _segment(words: list[str], processor: SentencePieceProcessor) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all marked words in a row, and how many each has."""
    # The library adds the first blank's mark itself.
    ids = [found or [processor.piece_to_id(MARK)] for found in processor.encode([w[1:] for w in words], num_threads=1)]
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter((x for found in ids for x in found), np.int32, counts.sum()), counts


def _places(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... counts[0] numbers in all, then the same for the next."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _sum_up(held: list[tuple[np.ndarray, np.ndarray, pa.Array]]) -> pa.RecordBatch:
    hashes, times = (np.concatenate(x) for x in list(zip(*held))[:2])
    _, first, back = np.unique(hashes, return_index=True, return_inverse=True)
    words = pa.concat_arrays([x[2] for x in held]).take(pa.array(first))
    total = np.bincount(back, times, len(first)).astype(np.int64)
    return pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(total)], ["word", "n"])


def frequent_words(docs: DataFrame, model: bytes, most: int = MOST_WORDS) -> WordTable:
    """The ids of the marked words that `docs` has most often: up to `most` of them, each segmented once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []
        for batch in chunks(batches):
            found = marked_words(batch.column("text"))
            hashes, first, times = np.unique(found.hashes, return_index=True, return_counts=True)
            sizes = found.ends[first] - found.starts[first]
            words = pa.LargeStringArray.from_buffers(
                len(first), pa.py_buffer(np.append(0, np.cumsum(sizes))),
                pa.py_buffer(found.data[_places(found.starts[first], sizes)]))
            held.append((hashes, times, words))
            if sum(len(x[0]) for x in held) > COUNT_WORDS:
                yield _sum_up(held)
                held = []
        if held:
            yield _sum_up(held)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            data, offsets = text_bytes(batch.column("word"))
            ids, counts = _segment(batch.column("word").to_pylist(), processor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(stretch_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)), long_lists(ids, counts)],
                ["hash", "ids"])

    # A word that is there once gains nothing from the table.
    counted = tables.store(docs.select("text").mapInArrow(count, "word string, n bigint")
                           .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") > 1)
                           .withColumn("twofold", F.floor(F.log2("n"))))
    # The table takes all words that are there at least so often; a power of two is near enough.
    least, total = 64, 0
    for power, n in sorted(counted.groupBy("twofold").count().collect(), reverse=True):
        total += n
        if total > most:
            break
        least = power
    found = (counted.where(F.col("twofold") >= least).select("word")
             .mapInArrow(segment, "hash bigint, ids array<int>").toArrow())
    hashes = found["hash"].to_numpy().view(np.uint64)
    lists = found["ids"].combine_chunks()
    counts, order = lists.value_lengths().to_numpy().astype(np.int64), np.argsort(hashes)
    starts = (np.cumsum(counts) - counts)[order]
    return WordTable(hashes[order], np.append(0, np.cumsum(counts[order])),
                     lists.flatten().to_numpy()[_places(starts, counts[order])])


def _encode(texts: pa.Array, table: WordTable, processor: SentencePieceProcessor) -> pa.Array:
    found = marked_words(texts)
    hashes, first, back = np.unique(found.hashes, return_index=True, return_inverse=True)
    at = np.minimum(np.searchsorted(table.hashes, hashes), max(len(table.hashes) - 1, 0))
    known = table.hashes[at] == hashes if len(table.hashes) else np.zeros(len(hashes), bool)
    rare, data = first[~known], found.data.tobytes()
    ids, counts = _segment([data[a:b].decode() for a, b in zip(found.starts[rare].tolist(), found.ends[rare].tolist())],
                           processor)
    starts, sizes = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
    starts[known], sizes[known] = table.offsets[at[known]], np.diff(table.offsets)[at[known]]
    starts[~known], sizes[~known] = len(table.pieces) + np.cumsum(counts) - counts, counts
    sizes = sizes[back]
    pieces = np.concatenate([table.pieces, ids])[_places(starts[back], sizes)]
    ends = np.append(0, np.cumsum(sizes))[found.texts]
    return long_lists(pieces, np.diff(ends))


Batches = Iterator[pa.RecordBatch]


def _encoder(docs: DataFrame, model: bytes, most_words: int) -> Callable[[Batches], Batches]:
    separate = has_separate_words(SentencePieceProcessor(model_proto=model))
    shared = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, model, most_words) if separate else None)

    def encode_batches(batches: Batches) -> Batches:
        processor, table = SentencePieceProcessor(model_proto=model), shared.value
        for batch in chunks(batches):
            texts = batch.column("text")
            found = _encode(texts, table, processor) if table else pa.array(
                processor.encode(texts.fill_null("").to_pylist(), num_threads=1), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "ids"])

    return encode_batches


def _decoder(model: bytes) -> Callable[[Batches], Batches]:
    def decode_batches(batches: Batches) -> Batches:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = (processor.decode(ids.values.to_numpy().tolist()) if ids.is_valid and len(ids) else ""
                     for ids in batch.column("ids"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return decode_batches


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model_file: str, most_words: int = MOST_WORDS) -> DataFrame:
    """`docs` (doc_id, text) as (doc_id, ids): each text's ids, without begin and end, as the library gives them.

    NULL and empty texts have no ids.  Each row is encoded for itself, repeated ones and those
    without a doc_id too.  Other columns are not read.  An empty table gives no rows.  Where a
    model's words aren't separate (`has_separate_words`), whole texts are segmented instead.
    """
    encode_batches = _encoder(docs, _read(model_file), most_words)
    return docs.select("doc_id", "text").mapInArrow(encode_batches, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """`encoded` (doc_id, ids) as (doc_id, ids, text); NULL and no ids give an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(
        _decoder(_read(model_file)), "doc_id bigint, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, model_file: str, most_words: int = MOST_WORDS) -> DataFrame:
    """`decode(encode(docs))` in one pass: what a model trained on the ids can give back of each text."""
    model = _read(model_file)
    encode_batches, decode_batches = _encoder(docs, model, most_words), _decoder(model)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: decode_batches(encode_batches(batches)), "doc_id bigint, ids array<int>, text string")


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Per document, the number of its ids, and digests of the ids and of the text that they decode to.

    The model is piece_bpe_32k.model in the folder that TOKENIZER_DIR names, unless `model_file` is given.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encode_and_decode(tables.read(spark, tables_dir, "documents"), model_file)
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))

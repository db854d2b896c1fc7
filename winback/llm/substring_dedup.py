"""Removal of passages that stand earlier in the corpus.

A passage is copied where every phrase of a fixed number of words in it has an earlier place.
Phrases are compared by their 64-bit hashes, and neighbouring copied ones are joined into
stretches of words.

1. The documents that a task reads form a first block.  They are compared with each other,
   and only the first place of each phrase goes on.  A passage in very many documents thus
   leaves a task once.
2. Equal phrases have the same anchor, the smallest hash among their shorter word groups, and
   neighbours mostly share one.  Phrases travel in runs with one anchor to the block of the
   index that holds the anchor, and are compared there.  Sorted by place, a block is read as a
   stream; a task keeps the phrases of one anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm import tables
from winback.llm.words import (
    BETWEEN_BLANKS, SAME_BYTES, chunks, gram_hashes, long_lists, mix, text_bytes, whole_grams, words,
)

BLOCK_BYTES = 1 << 21
ANCHOR_WORDS = 8
ROW = "anchor bigint, doc_id bigint, version bigint, start int, stop int, phrases array<bigint>"
VERSION = "xxhash64(text) as version"


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` consecutive values."""
    reach, low = 1, x
    while reach * 2 <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    return np.minimum(low[:len(x) - width + 1], low[width - reach:]) if len(x) >= width else x[:0]


def _runs(doc: np.ndarray, place: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """Where runs of consecutive places in one document begin; values in `same` don't change in a run."""
    new = np.ones(len(place), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1)
    for x in same:
        new[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(new)


def _factors(doc: np.ndarray, version: np.ndarray, place: np.ndarray, phrase: int) -> pa.RecordBatch:
    """Runs of copied phrases as stretches of words: start included, stop not."""
    order = np.lexsort((place, version, doc))
    doc, version, place = doc[order], version[order], place[order]
    heads = _runs(doc, place, version)
    tails = np.append(heads[1:], len(place))[:len(heads)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(mix(doc[heads].view(np.uint64)).view(np.int64)), pa.array(doc[heads]),
         pa.array(version[heads]), pa.array(place[heads].astype(np.int32)), pa.array((place[tails] + phrase).astype(np.int32)),
         long_lists(np.zeros(0, np.int64), np.zeros(len(heads), np.int64))],
        ["anchor", "doc_id", "version", "start", "stop", "phrases"])


def _factor_block(batches: Iterator[pa.RecordBatch], phrase: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, limit=BLOCK_BYTES):
        batch = batch.sort_by([("doc_id", "ascending"), ("version", "ascending")])
        found = words(batch.column("text"), BETWEEN_BLANKS, SAME_BYTES)
        hashes = gram_hashes(found.hashes, phrase)
        at = np.flatnonzero(whole_grams(found.offsets, phrase))
        if not len(at):
            continue
        row = np.searchsorted(found.offsets, at, "right") - 1
        doc, version = (batch.column(c).to_numpy()[row] for c in ("doc_id", "version"))
        place, own = at - found.offsets[row], hashes[at]
        order = np.argsort(own, kind="stable")
        new = np.ones(len(at), bool)
        new[1:] = own[order][1:] != own[order][:-1]
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        # The same place of a row that is there twice is no copy.
        copied = order[(doc[order] != doc[first]) | (version[order] != version[first]) | (place[order] != place[first])]
        if len(copied):
            yield _factors(doc[copied], version[copied], place[copied], phrase)
        keep = np.sort(order[new])
        anchors = _lowest(gram_hashes(found.hashes, ANCHOR_WORDS), phrase - ANCHOR_WORDS + 1)[at[keep]]
        doc, version, place = doc[keep], version[keep], place[keep]
        heads = _runs(doc, place, version, anchors)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors[heads].view(np.int64)), pa.array(doc[heads]), pa.array(version[heads]),
             pa.array(place[heads].astype(np.int32)), pa.nulls(len(heads), pa.int32()),
             long_lists(own[keep].view(np.int64), np.diff(np.append(heads, len(keep))))],
            ["anchor", "doc_id", "version", "start", "stop", "phrases"])


def _factor_index(batches: Iterator[pa.RecordBatch], phrase: int) -> Iterator[pa.RecordBatch]:
    """Factor runs, sorted by anchor and place, against the earlier runs with their anchor."""
    last = None     # the anchor that the next batch may go on with
    known = np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    for batch in batches:
        if not batch.num_rows:
            continue
        local = np.asarray(batch.column("stop").is_valid())
        if local.any():
            yield batch.filter(pa.array(local))
            batch = batch.filter(pa.array(~local))
            if not batch.num_rows:
                continue
        anchor = batch.column("anchor").to_numpy()
        equal = anchor[1:] == anchor[:-1]
        shared = np.append(equal, True) | np.insert(equal, 0, anchor[0] == last)
        batch = batch.filter(pa.array(shared))
        anchor, runs = anchor[shared], batch.column("phrases")
        sizes = runs.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = (batch.column("start").to_numpy()[row].astype(np.int64)
                 + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes))
        doc, version = (batch.column(c).to_numpy()[row] for c in ("doc_id", "version"))
        key = runs.flatten().to_numpy().view(np.uint64)
        # What is known of the anchor comes first, then this batch in its order.
        key, doc, version, place = (np.concatenate(x) for x in zip(known, (key, doc, version, place)))
        order = np.argsort(key, kind="stable")
        new = np.ones(len(key), bool)
        new[1:] = key[order][1:] != key[order][:-1]
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
        copied = order[((doc[order] != doc[first]) | (version[order] != version[first]) | (place[order] != place[first]))
                       & (order >= len(known[0]))]
        if len(copied):
            yield _factors(doc[copied], version[copied], place[copied], phrase)
        goes_on = np.concatenate([np.full(len(known[0]), last == anchor[-1]), anchor[row] == anchor[-1]])
        keep = order[new]
        keep = keep[goes_on[keep]]
        last, known = anchor[-1], (key[keep], doc[keep], version[keep], place[keep])


def copied_passages(docs: DataFrame, phrase: int = 20) -> DataFrame:
    """(doc_id, version, start, stop) of every copied stretch: words start to stop - 1 stand earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or further up in the same
    one.  Different texts of one doc_id are told apart by version, their hash, and the
    smaller one is the earlier.  Stretches have at least `phrase` words, may overlap, and together cover
    exactly the words of phrases that have an earlier place.
    """
    if phrase < ANCHOR_WORDS:
        raise ValueError(f"phrase must have at least {ANCHOR_WORDS} words, not {phrase}")
    runs = (docs.where("doc_id is not null").selectExpr("doc_id", VERSION, "text")
            .mapInArrow(lambda batches: _factor_block(batches, phrase), ROW))
    return (runs.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "version", "start")
            .mapInArrow(lambda batches: _factor_index(batches, phrase), ROW)
            .select("doc_id", "version", "start", "stop"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        found, (data, begins) = words(batch.column("text"), BETWEEN_BLANKS), text_bytes(batch.column("text"))
        cuts = batch.column("cuts")
        sizes = cuts.value_lengths().fill_null(0).to_numpy()
        cut, base = cuts.flatten().to_numpy(), np.repeat(found.offsets[:-1], sizes)
        change = np.zeros(len(found.starts) + 1, np.int64)
        np.add.at(change, np.minimum(base + (cut >> 32), len(found.starts)), 1)
        np.add.at(change, np.minimum(base + (cut & 0xFFFFFFFF), len(found.starts)), -1)
        kept = np.cumsum(change[:-1]) == 0
        # Each kept word stays with the blank after it, but for the last one of a text.
        row = np.repeat(np.arange(batch.num_rows), np.diff(found.offsets))[kept]
        is_last = np.append(row[1:] != row[:-1], True)[:len(row)]
        edge = np.zeros(len(data) + 2, np.int8)
        np.add.at(edge, found.starts[kept], 1)
        np.add.at(edge, found.ends[kept] + ~is_last, -1)
        stays = np.cumsum(edge[:len(data)], dtype=np.int8) > 0
        out = np.where(BETWEEN_BLANKS[data], data, np.uint8(0x20))[stays]
        offsets = np.concatenate([[0], np.cumsum(stays)])[begins]
        texts = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets.astype(np.int64)),
                                                 pa.py_buffer(out))
        totals = np.diff(found.offsets)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), texts.cast(pa.string()), pa.array(totals),
             pa.array(totals - np.bincount(row, minlength=batch.num_rows))],
            ["doc_id", "text", "n_words", "n_removed"])


def drop_copied_passages(docs: DataFrame, phrase: int = 20) -> DataFrame:
    """`docs` (doc_id, text) as (doc_id, text, n_words, n_removed), without words that stand earlier.

    Words are what stands between blanks, taken as they are; those that stay are
    joined by one space.  NULL and blank texts have no words and come back empty.
    Rows without a doc_id stay whole and are no source.  A row that is there twice
    is one document; different texts under one doc_id are documents of their own.  Other columns are not read.  An empty table gives no rows.
    """
    cuts = (copied_passages(docs, phrase).groupBy("doc_id", "version")
            .agg(F.collect_set(F.expr("shiftleft(cast(start as bigint), 32) + stop")).alias("cuts")))
    return (tables.join_measured(docs.selectExpr("doc_id", "text", VERSION), tables.store(cuts), ["doc_id", "version"],
                                 "left", "cuts")
            .select("doc_id", "text", "cuts")
            .mapInArrow(_cut, "doc_id bigint, text string, n_words bigint, n_removed bigint"))


def copied_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words, how many stood earlier in the corpus, and a digest of the rest."""
    kept = drop_copied_passages(tables.read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

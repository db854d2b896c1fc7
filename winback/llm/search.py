"""Ranked word search over a corpus: the best documents for each of many search texts.

Of a document only the words that some search text has matter, and how long it is.
Documents in which these agree are one class: copies, but also texts that differ in other
words only.  Each class is scored once, and its documents then follow in order of their ids.
No more than the first few documents of a class can be among the best.

The words of the search texts are sent to the tasks in blocks of a bounded size.  One more
block is one more reading of the documents, which costs little beside its scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.llm import tables
from winback.llm.words import ALPHANUMERIC, chunks, long_lists, words

BLOCK_TERMS = 1 << 22   # different words of all search texts in a block together
TILE = 1 << 21          # scores, and parts of scores, held at a time


@dataclass(frozen=True)
class Ranking:
    """How a word's count in a document becomes a score.

    A word that stands tf times gives weight * tf / (tf + saturation * length), in whole
    numbers.  `length` is the document's number of words by the average, of which
    `length_percent` counts.
    """

    saturation: float = 0.8
    length_percent: int = 90


@dataclass
class Queries:
    """The different words of a block of search texts: word i is in items[heads[i]:heads[i + 1]]."""

    terms: np.ndarray
    heads: np.ndarray
    items: np.ndarray
    n_items: int


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        found = words(batch.column("text"), ALPHANUMERIC)
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), long_lists(found.hashes.view(np.int64), np.diff(found.offsets))],
            ["item_id", "terms"])


def _queries(items: pa.Table) -> Queries:
    lists = items["terms"].combine_chunks()
    item = np.repeat(np.arange(len(items)), lists.value_lengths().to_numpy())
    terms = lists.flatten().to_numpy().view(np.uint64)
    order = np.argsort(terms, kind="stable")
    terms, heads = np.unique(terms[order], return_index=True)
    return Queries(terms, np.append(heads, len(order)), item[order], len(items))


def _bags(docs: DataFrame, queries: Queries) -> DataFrame:
    """(doc_id, n_words, bag): each word of `queries` in the document, by number, and how often it is there.

    The number is in an entry's upper half, the count in the lower one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in chunks(batches):
            found = words(batch.column("text"), ALPHANUMERIC)
            sizes = np.diff(found.offsets)
            row = np.repeat(np.arange(batch.num_rows), sizes)
            term = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
            there = known[term] == found.hashes
            key, times = np.unique((row[there] << 32) + term[there], return_counts=True)
            bag = ((key & 0xFFFFFFFF) << 32) + times
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes),
                 long_lists(bag, np.bincount(key >> 32, minlength=batch.num_rows))], ["doc_id", "n_words", "bag"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_words bigint, bag array<bigint>")


def _classes(bags: DataFrame, length: str, most: int) -> DataFrame:
    """(length, bag, doc_ids): each different bag and length once, with the first `most` documents that have it."""
    found = bags.where("size(bag) > 0").selectExpr("doc_id", "bag", f"{length} as length")
    # Rows are told apart by their hash, and by what they hold where that is equal.
    key = ["hash", "length", "bag"]
    first = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id"))
    return (found.withColumn("hash", F.xxhash64("length", "bag")).withColumn("place", first)
            .where(F.col("place") <= most).groupBy(*key)
            .agg(F.sort_array(F.collect_list("doc_id")).alias("doc_ids")).drop("hash"))


def _top(item: np.ndarray, score: np.ndarray, doc: np.ndarray, most: int) -> np.ndarray:
    """Where each item's `most` highest scores stand, equal ones by document."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    return order[np.arange(len(order)) - np.searchsorted(item, item) < most]


def _score(classes: DataFrame, queries: Queries, weights: np.ndarray, saturation: int, most: int) -> DataFrame:
    """(item, doc_id, score): from each task, the best documents of its classes for each search text."""
    shared = classes.sparkSession.sparkContext.broadcast((queries, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = shared.value
        uses = np.diff(asked.heads)
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(asked.n_items, np.int64)    # scores below it can't be among the best any more
        for batch in batches:
            lists, members = batch.column("bag"), batch.column("doc_ids")
            sizes, lengths = lists.value_lengths().to_numpy(), batch.column("length").to_numpy()
            bag, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
            term, times = bag >> 32, bag & 0xFFFFFFFF
            part = weight[term] * (1_000_000_000 * times // (1000 * times + saturation * lengths[row]))
            ends = np.cumsum(sizes)
            work = np.cumsum(uses[term])[ends - 1] + asked.n_items * np.arange(1, len(sizes) + 1)
            start = 0
            while start < len(sizes):
                done = work[start - 1] if start else 0
                stop = max(int(np.searchsorted(work, done + TILE, "right")), start + 1)
                own = slice(ends[start] - sizes[start], ends[stop - 1])
                n = uses[term[own]]
                place = np.repeat(asked.heads[term[own]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                scores = np.zeros((stop - start, asked.n_items), np.int64)
                np.add.at(scores.reshape(-1), np.repeat((row[own] - start) * asked.n_items, n) + asked.items[place],
                          np.repeat(part[own], n))
                line, item = np.nonzero(scores >= least)
                value = scores[line, item]
                # Of the classes, those whose first documents are best are enough.
                first = members.flatten().to_numpy()[members.offsets.to_numpy()[line + start] - members.offsets[0].as_py()]
                keep = _top(item, value, first, most)
                line, item, value = line[keep] + start, item[keep], value[keep]
                docs = members.take(pa.array(line))
                n = docs.value_lengths().to_numpy()
                found = (np.repeat(item, n), np.repeat(value, n), docs.flatten().to_numpy())
                best = tuple(np.concatenate(x) for x in zip(best, found))
                keep = _top(*best, most)
                best = tuple(x[keep] for x in best)
                count = np.bincount(best[0], minlength=asked.n_items)
                lowest = np.full(asked.n_items, np.iinfo(np.int64).max)
                np.minimum.at(lowest, best[0], best[1])
                least = np.where(count == most, lowest, 1)
                start = stop
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["item", "score", "doc_id"])

    return classes.mapInArrow(score, "item bigint, score bigint, doc_id bigint")


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10, ranking: Ranking = Ranking()) -> DataFrame:
    """(item_id, rank, doc_id, score): the `most` highest-scoring documents for each search text.

    Texts are lower-cased (A-Z); words are runs of ASCII letters, digits and characters beyond
    ASCII.  Every different word of a search text counts once, and the more, the fewer documents
    have it.  Equal scores are ordered by doc_id; only scores above 0 count.

    `docs` has doc_id and text, `items` item_id and text; other columns are not read.  Rows of
    `docs` without a doc_id take no part.  A repeated row is a document of its own.  Rows of
    `items` with one item_id, or with none, are one search text.  NULL and empty texts have no
    words: they find nothing and are not found.  An empty table gives no rows.  The different
    words of one search text must fit into a task's memory.
    """
    named = f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}"
    docs = docs.where("doc_id is not null")
    items = tables.store(
        items.select("item_id", "text").mapInArrow(_item_terms, "item_id bigint, terms array<bigint>")
        .select("item_id", F.explode("terms").alias("term")).distinct()
        .groupBy("item_id").agg(F.collect_list("term").alias("terms")))
    blocks = (items.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(item_id), {blocks}) = {block}")).toArrow()
        if not len(rows):
            continue
        queries = _queries(rows)
        bags = tables.store(_bags(docs, queries))
        n_docs, n_words = bags.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
        if not n_words:
            continue
        held = np.zeros(len(queries.terms), np.int64)
        counts = bags.select(F.explode("bag").alias("b")).groupBy(F.expr("shiftright(b, 32)").alias("term")).count()
        counts = counts.toArrow()
        held[counts["term"].to_numpy()] = counts["count"].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()])
        share = ranking.length_percent
        length = f"cast(100 - {share} + (cast({share} * n_words as decimal(38, 0)) * {n_docs}) div {n_words} as bigint)"
        classes = tables.store(_classes(bags, length, most))
        part = _score(classes, queries, weights, round(10 * ranking.saturation), most)
        names = docs.sparkSession.createDataFrame(list(enumerate(rows["item_id"].to_pylist())), named)
        part = part.join(names, "item").drop("item")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"{named}, score bigint, doc_id bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that come nearest to each benchmark item by their words."""
    return best_documents(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))

"""Finding benchmark passages in a corpus with a distributed positional inverted index.

The index is cut by documents.  Each of its segments lists, for a few hundred
documents, the places of every indexed word.  A phrase is searched for inside a
segment: the places of its rarest word there, moved back by the word's offset in
the phrase, are where the phrase may start, and the lists of its other words, from
rare to frequent, thin them out.  Nothing is shuffled, and a frequent word costs
only a look-up.  Words that no phrase has are left out of the index.

The benchmark is sent to the tasks in blocks of a bounded number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm import tables
from winback.llm.words import ALPHANUMERIC, chunks, long_lists, words

BLOCK_WORDS = 1_000_000
SEGMENT = ("doc_ids array<bigint>, offsets array<bigint>, terms array<bigint>, heads array<bigint>, "
           "places array<int>")
MATCHES = "array<struct<start:int,stop:int,exact:boolean,item_id:bigint>>"


@dataclass
class Phrases:
    """Phrases of one length: their words' hashes, a row each, and the item each is from."""

    terms: np.ndarray
    items: np.ndarray


def cut_phrases(item_ids: list[int], item_words: list[np.ndarray], width: int) -> list[Phrases]:
    """Every run of `width` words of each item; an item of fewer words is one phrase."""
    by_length: dict[int, tuple[list, list]] = {}
    for item, hashes in zip(item_ids, item_words):
        if not len(hashes):
            continue
        n = min(width, len(hashes))
        runs = np.lib.stride_tricks.sliding_window_view(hashes, n)
        terms, items = by_length.setdefault(n, ([], []))
        terms.append(runs)
        items.append(np.full(len(runs), item))
    return [Phrases(np.concatenate(t), np.concatenate(i)) for t, i in by_length.values()]


def build_index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Index segments of `docs` (doc_id, text) with the places of every word of the sorted vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed = shared.value
        for batch in chunks(batches):
            found = words(batch.column("text"), ALPHANUMERIC)
            term = np.minimum(np.searchsorted(indexed, found.hashes), len(indexed) - 1)
            places = np.flatnonzero(indexed[term] == found.hashes)
            places = places[np.argsort(term[places], kind="stable")]
            terms, heads = np.unique(found.hashes[places], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [long_lists(batch.column("doc_id"), np.array([batch.num_rows])),
                 long_lists(found.offsets, np.array([len(found.offsets)])),
                 long_lists(terms.view(np.int64), np.array([len(terms)])),
                 long_lists(np.append(heads, len(places)), np.array([len(heads) + 1])),
                 long_lists(places.astype(np.int32), np.array([len(places)]))],
                ["doc_ids", "offsets", "terms", "heads", "places"])

    return docs.select("doc_id", "text").mapInArrow(segments, SEGMENT)


def _search(phrases: Phrases, terms: np.ndarray, heads: np.ndarray, places: np.ndarray,
            slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(phrase, first place, last place, exact) of the phrases found in one segment."""
    rows, width = phrases.terms.shape
    none = np.zeros(0, np.int64)
    if not len(terms):
        return none, none, none, none.astype(bool)
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    there = np.flatnonzero((terms[at] == phrases.terms).all(axis=1))
    at = at[there]
    often = heads[at + 1] - heads[at]
    order = np.argsort(often, axis=1, kind="stable")
    # Every place of a phrase's rarest word says where the phrase may start.
    rarest = at[np.arange(len(at)), order[:, 0]]
    sizes = heads[rarest + 1] - heads[rarest]
    phrase = np.repeat(np.arange(len(at)), sizes)
    place = places[np.repeat(heads[rarest] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(phrase))]
    start = place.astype(np.int64) - order[phrase, 0]
    low, high, exact = place.astype(np.int64), place.astype(np.int64), np.ones(len(phrase), bool)
    # One sorted list for all words: the word in the upper half, its place in the lower.
    lists = (np.repeat(np.arange(len(terms)), np.diff(heads)) << 32) + places
    for k in range(1, width):
        offset = order[phrase, k]
        # A place before the first word of all matches nothing: the next lower word's places are far away.
        want = (at[phrase, offset] << 32) + start + offset
        after = np.minimum(np.searchsorted(lists, want), len(lists) - 1)
        before = np.maximum(after - 1, 0)
        nearest = np.where(np.abs(lists[after] - want) <= np.abs(lists[before] - want), after, before)
        away = np.abs(lists[nearest] - want)
        keep = away <= slack
        phrase, start, exact = phrase[keep], start[keep], (exact & (away == 0))[keep]
        hit = lists[nearest][keep] & 0xFFFFFFFF
        low, high = np.minimum(low[keep], hit), np.maximum(high[keep], hit)
    return there[phrase], low, high, exact


def find_phrases(index: DataFrame, phrases: list[Phrases], slack: int = 0) -> DataFrame:
    """(doc_id, n_words, matches) for every document of `index`.

    A match names the item, its words in the document (start included, stop not)
    and whether it is exact.  With `slack`, proximity matches count too: each word
    may stand so many words away from where the rarest one says it should.
    """
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, offsets, terms, heads, places = (
                    batch.column(c)[row].values for c in ("doc_ids", "offsets", "terms", "heads", "places"))
                offsets = offsets.to_numpy()
                found = [(p.items[i], *rest) for p in shared.value
                         for i, *rest in [_search(p, terms.to_numpy().view(np.uint64), heads.to_numpy(),
                                                  places.to_numpy(), slack)]]
                item, low, high, exact = (np.concatenate(x) for x in zip(*found))
                doc = np.searchsorted(offsets, low, "right") - 1
                inside = high < offsets[doc + 1]
                item, low, high, exact, doc = (x[inside] for x in (item, low, high, exact, doc))
                order = np.lexsort((item, high, low, doc))
                item, low, high, exact, doc = (x[order] for x in (item, low, high, exact, doc))
                counts = np.bincount(doc, minlength=len(doc_ids))
                matches = pa.StructArray.from_arrays(
                    [pa.array((low - offsets[doc]).astype(np.int32)),
                     pa.array((high + 1 - offsets[doc]).astype(np.int32)), pa.array(exact), pa.array(item)],
                    ["start", "stop", "exact", "item_id"])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(np.diff(offsets)), long_lists(matches, counts)],
                    ["doc_id", "n_words", "matches"])

    return index.mapInArrow(search, f"doc_id bigint, n_words bigint, matches {MATCHES}")


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        found = words(batch.column("text"), ALPHANUMERIC)
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), long_lists(found.hashes.view(np.int64), np.diff(found.offsets))],
            ["item_id", "words"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = 13, slack: int = 0) -> DataFrame:
    """(doc_id, n_words, matches) for every row of `docs` against `benchmark` (item_id, text).

    Texts are lower-cased (A-Z); words are runs of ASCII letters, digits and
    characters beyond ASCII.  Items without an id or without words match nothing.
    NULL and empty texts have no words and no matches.  Repeated rows are each
    searched.  Other columns are not read.
    """
    items = tables.store(benchmark.where("item_id is not null").select("item_id", "text").mapInArrow(
        _item_words, "item_id bigint, words array<bigint>"))
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = total // BLOCK_WORDS + 1
    found = None
    if blocks > 1:
        # Rows may share a doc_id, so a key of their own brings the blocks' matches together.
        keyed = tables.store(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()))
        found = keyed.selectExpr("row as doc_id", "doc_id as own_id", "cast(null as bigint) as n_words",
                                 f"cast(null as {MATCHES}) as matches")
        docs = keyed.select(F.col("row").alias("doc_id"), "text")
    for block in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(item_id), {blocks}) = {block}")).collect()
        hashes = [np.array(row.words, np.int64).view(np.uint64) for row in rows]
        phrases = cut_phrases([row.item_id for row in rows], hashes, width)
        vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *hashes]))
        if not phrases:
            phrases = [Phrases(np.zeros((0, 1), np.uint64), np.zeros(0, np.int64))]
        part = find_phrases(tables.store(build_index(docs, vocabulary)), phrases, slack)
        found = part if found is None else found.unionByName(part, allowMissingColumns=True)
    if blocks > 1:
        found = (found.groupBy("doc_id").agg(F.max("own_id").alias("own_id"), F.max("n_words").alias("n_words"),
                                             F.flatten(F.collect_list("matches")).alias("matches"))
                 .select(F.col("own_id").alias("doc_id"), "n_words", "matches"))
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, percent: int = 5) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, contaminated) for every row of `docs`.

    n_hit counts the words inside a matched phrase.  A document is contaminated
    when they are at least `percent` % of its words; one without words never is.
    """
    covered = F.aggregate(
        F.array_sort("matches"), F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")),
        lambda seen, m: F.struct(
            (seen.hit + F.greatest(m.stop - F.greatest(m.start, seen.upto), F.lit(0))).alias("hit"),
            F.greatest(m.stop, seen.upto).alias("upto")))
    return benchmark_matches(docs, benchmark, width).select(
        "doc_id", "n_words", covered.hit.cast("bigint").alias("n_hit"),
        F.array_distinct("matches.item_id").alias("item_ids")).withColumn(
        "contaminated", F.expr(f"n_hit > 0 and 100 * n_hit >= {percent} * n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 13, percent: int = 5) -> DataFrame:
    """The rows of `docs` (doc_id, text, ...) that aren't contaminated; those without a doc_id all stay."""
    gone = tables.store(contamination(docs, benchmark, width, percent).where("contaminated").select("doc_id").distinct())
    return tables.join_measured(docs, gone, "doc_id", "left_anti")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words and the benchmark items that it shares with the benchmark."""
    found = contamination(tables.read(spark, tables_dir, "documents"),
                          tables.read(spark, tables_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), "contaminated")

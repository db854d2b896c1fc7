"""Similarity join of documents on their word n-grams, with trees of count vectors.

A document is the set of its distinct n-word shingles.  Two documents link when
the Jaccard similarity of their sets reaches a threshold.  The join runs in
three steps:

1. Routing.  Sets of a linked pair differ in at most d shingles, a number that
   the threshold and the larger set's size fix.  Each large set is cut into blocks by
   shingle hash, so many that a linked pair agrees on whole blocks.  Blocks are as
   large as that allows (`Similarity.cut`), for a small one may also be found where two
   documents have no more than a phrase in common.  Of a small set, the few shingles
   that the fewest sets have go in place of blocks: if two linked sets shared none of
   these, too many would differ.  Documents that share a block or such a shingle,
   directly or through others, form a neighbourhood.  Everything outside it is ruled
   out without a comparison.
2. Search.  In a neighbourhood, shingles are hashed into groups, and the
   number of shingles per group makes each document a point.  The points form a
   tree whose nodes keep the largest count per group.  The sum over the groups of
   the smaller count bounds how many shingles a document can share with a node or
   a point; branches that can't reach the threshold are skipped.
3. Verification.  Surviving pairs are compared shingle by shingle, unless they
   are connected already.

Only the keys (two numbers a row), the shingles of small sets and the sets of documents that share a
block are shuffled.  A neighbourhood too large for one task is dealt out over
tiles, each comparing two parts of it.  Equal sets are one point all the way.
Documents have the same component if a chain of links joins them.  A link between small
sets is never lost, one between large sets with a chance of about exp(-AGREEING).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm import tables
from winback.llm.components import connected_components
from winback.llm.words import BETWEEN_BLANKS, chunks, gram_hashes, long_lists, mix, words

GROUPS = 64             # coordinates of a count vector
LEAF = 32               # points, or nodes, under one node of the tree
TILE_SHINGLES = 1 << 19  # shingles in one part of a neighbourhood: 4 MB


AGREEING = 20


def _at_least(k: int, mean: float) -> float:
    """The chance that a Poisson variable reaches k."""
    return 1 - sum(math.exp(-mean + i * math.log(mean) - math.lgamma(i + 1)) for i in range(k))


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least `percent` / 100 on shingles of `width` words."""

    width: int = 5
    percent: int = 80

    def shared_at_least(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The fewest common shingles that link sets of sizes a and b."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def differing_at_most(self, larger: int) -> int:
        """The most shingles that only one of two linked sets has; `larger` bounds both sizes."""
        return 2 * (100 - self.percent) * larger // (100 + self.percent)

    @lru_cache
    def cut(self, top: int) -> tuple[int, int]:
        """(blocks, least): into how many blocks to cut the sets of a band, and the shingles a block must have.

        Differing shingles fall into blocks at random.  Of the blocks with at least so many shingles,
        a linked pair is expected to agree on AGREEING or more, so the chance that it agrees on none is
        below exp(-AGREEING).  Small sets can't have that: for them it is (0, 0).
        """
        for least in range(12, 1, -1):
            for blocks in range(top // (2 * least) + 1, top // least * 2):
                if all(blocks * math.exp(-self.differing_at_most(size) / blocks)
                       * _at_least(least, size * self.percent / 100 / blocks) >= AGREEING
                       for size in (top * 2 // 3, top)):
                    return blocks, least
        return 0, 0

    def size_bands(self, size: int) -> list[int]:
        """The bands in which a set of `size` meets its partners, each named by its largest size.

        A pair meets in the band of its larger set.
        """
        top, bands = 4, []
        while not bands or top * 2 // 3 * self.percent <= size * 100:
            if size <= top:
                bands.append(top)
            top = top * 3 // 2
        return bands


def _block_keys(shingles: np.ndarray, similarity: Similarity) -> tuple[np.ndarray, bool]:
    """A key for each block of a sorted set of shingles, in each of its size bands that has blocks.

    Also tells whether the set has a band without blocks.
    """
    keys, small = [np.zeros(0, np.uint64)], False
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    for top in similarity.size_bands(len(shingles)):
        if not similarity.differing_at_most(top):
            continue    # linked sets of this size are equal
        blocks, least = similarity.cut(top)
        if not blocks:
            small = True
            continue
        width = np.uint64((1 << 64) // blocks + 1)
        cuts = np.searchsorted(shingles, np.arange(1, blocks, dtype=np.uint64) * width)
        cuts = np.concatenate([[0], cuts, [len(shingles)]])
        content = sums[cuts[1:]] - sums[cuts[:-1]]
        place = np.arange(blocks, dtype=np.uint64) + (np.uint64(top) << np.uint64(32))
        full = np.diff(cuts) >= least
        keys.append(mix(content[full] ^ mix(place[full])))
    return np.concatenate(keys), small


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a text of fewer words is one shingle."""
    found = words(texts, BETWEEN_BLANKS)
    grams = gram_hashes(found.hashes, width)
    sets = []
    for a, b in zip(found.offsets[:-1], found.offsets[1:]):
        whole = grams[a:b - width + 1] if b - a >= width else gram_hashes(found.hashes[a:b], b - a)
        sets.append(np.unique(whole) if b > a else np.zeros(0, np.uint64))
    return sets


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    return mix(np.array([s.sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64))


def _describe(batches: Iterator[pa.RecordBatch], similarity: Similarity) -> Iterator[pa.RecordBatch]:
    none = np.zeros(0, np.uint64)
    for batch in chunks(batches):
        ids = batch.column("doc_id")
        sets, seen = shingle_sets(batch.column("text"), similarity.width), set()
        keys, small = [none], [none]
        n_keys, n_small = np.zeros((2, len(sets)), np.int64)
        prints = set_ids(sets)
        for i, (shingles, mark) in enumerate(zip(sets, prints.tolist())):
            if mark in seen or not len(shingles):
                continue        # copies in the same chunk would send the same keys
            seen.add(mark)
            own, is_small = _block_keys(shingles, similarity)
            keys.append(own)
            small.append(shingles if is_small else none)
            n_keys[i], n_small[i] = len(own), len(small[-1])
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(prints.view(np.int64)),
             long_lists(np.concatenate(keys).view(np.int64), n_keys),
             long_lists(np.concatenate(small).view(np.int64), n_small)],
            ["doc_id", "n_shingles", "set_id", "keys", "small"])


def _rare_shingles(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """(set_id, key): of each small set, so many of its rarest shingles that linked sets share one.

    A set has at least `percent` % of its shingles in common with a linked one, so one of any more
    than the others.  A shingle that no other set has can't be shared and is only counted.
    """
    shingles = tables.store(sets.select("set_id", "n_shingles", F.explode("small").alias("key")).distinct())
    counts = tables.store(shingles.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    common = (tables.join_measured(shingles, counts, "key", "inner").groupBy("set_id", "n_shingles")
              .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("common")))
    others = F.expr(f"n_shingles - ceil(n_shingles * {similarity.percent} / 100)")
    alone = F.col("n_shingles") - F.size("common")
    n = F.greatest(others + 1 - alone, F.lit(0)).cast("int")
    return common.select("set_id", F.explode(F.slice("common", F.lit(1), n).key).alias("key"))


class CountTree:
    """Points of group counts, packed under nodes that keep the largest count per group."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        """`counts` has a row per point; the rows should be ordered so that near ones are close."""
        self.sizes, self.levels = sizes, [(counts, sizes)]
        while len(self.levels[-1][0]) > LEAF:
            below, least = self.levels[-1]
            heads = np.arange(0, len(below), LEAF)
            self.levels.append((np.maximum.reduceat(below, heads), np.minimum.reduceat(least, heads)))

    def search(self, counts: np.ndarray, sizes: np.ndarray,
               similarity: Similarity) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, point) whose bound on common shingles allows a link."""
        top = len(self.levels[-1][0])
        query = np.repeat(np.arange(len(counts)), top)
        node = np.tile(np.arange(top), len(counts))
        for depth in range(len(self.levels) - 1, -1, -1):
            boxes, least = self.levels[depth]
            kept = []
            for i in range(0, len(query), 1 << 16):
                q, n = query[i:i + (1 << 16)], node[i:i + (1 << 16)]
                bound = np.minimum(counts[q], boxes[n]).sum(axis=1, dtype=np.int64)
                kept.append(bound >= similarity.shared_at_least(sizes[q], least[n]))
            keep = np.concatenate(kept) if kept else np.zeros(0, bool)
            query, node = query[keep], node[keep]
            if depth:
                width = len(self.levels[depth - 1][0])
                query = np.repeat(query, LEAF)
                node = (node[:, None] * LEAF + np.arange(LEAF)).ravel()
                query, node = query[node < width], node[node < width]
        return query, node


def _links(ids: np.ndarray, sets: list[np.ndarray], parts: np.ndarray,
           similarity: Similarity) -> list[tuple[int, int]]:
    """Links that connect whatever is linked among the given sets.

    With two different `parts`, only pairs across them are compared.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    counts = np.zeros((len(sets), GROUPS), np.int32)
    for row, shingles in zip(counts, sets):
        row += np.bincount((shingles & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
    order = np.lexsort((*counts.T[:8], sizes))
    ids, sizes, counts, parts = ids[order], sizes[order], counts[order], parts[order]
    sets = [sets[i] for i in order]
    root = np.arange(len(sets))
    across = parts.min() != parts.max()
    points = np.flatnonzero(parts == parts.max())
    queries = np.flatnonzero(parts == parts.min())
    tree, found = CountTree(counts[points], sizes[points]), []
    for i in range(0, len(queries), 256):
        block = queries[i:i + 256]
        query, point = tree.search(counts[block], sizes[block], similarity)
        a, b = block[query], points[point]
        if not across:
            a, b = a[a < b], b[a < b]
        order = np.argsort(b, kind="stable")
        a, b, step = a[order], b[order], 256
        while len(a):
            for x, y in zip(a[:step].tolist(), b[:step].tolist()):
                if root[x] == root[y]:
                    continue
                shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if shared >= similarity.shared_at_least(sizes[x], sizes[y]):
                    found.append((int(ids[x]), int(ids[y])))
                    root[root == root[y]] = root[x]
            # What is connected by now needs no comparison.
            a, b = a[step:], b[step:]
            apart = root[a] != root[b]
            a, b, step = a[apart], b[apart], step * 2
    return found


def set_components(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id bigint, text string).

    Words are what stands between blanks, with A-Z lower-cased.  component_id is
    the smallest doc_id reachable by links.  A text of fewer words than a shingle
    has one shingle of all of them.  NULL, empty and blank texts have none and
    link with nothing; neither do rows without a doc_id.  Other columns are not read.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    described = tables.store(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _describe(batches, similarity),
        "doc_id bigint, n_shingles bigint, set_id bigint, keys array<bigint>, small array<bigint>"))

    sets = described.where("n_shingles > 0 and doc_id is not null")
    keys = sets.select("set_id", F.explode("keys").alias("key")).union(tables.store(_rare_shingles(sets, similarity)))
    lows = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
    shared = lows.where("low < high").select("key", "low")
    near = connected_components(
        keys.join(shared, "key").select(F.col("set_id").alias("a"), F.col("low").alias("b")))

    # One document stands for all that have the same set.
    first = sets.groupBy(F.col("set_id").alias("node")).agg(F.min("doc_id").alias("doc_id"),
                                                            F.max("n_shingles").alias("size"))
    near = near.join(first, "node")
    parts = near.groupBy("root").agg(
        F.ceil(F.sum("size") / TILE_SHINGLES).alias("parts"), F.sum("size").alias("total"))
    near = near.join(parts, "root").withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
    near = tables.store(near.select("doc_id", "node", "root", "part", "parts", "size"))
    # Small neighbourhoods share a tree, a few MB of shingles in each.
    packs = int((near.where("parts = 1").agg(F.sum("size")).first()[0] or 0) * 2 // TILE_SHINGLES + 1)

    texts = tables.join_measured(docs.select("doc_id", "text"), near.drop("size"), "doc_id", "inner")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = shingle_sets(batch.column("text"), similarity.width)
            flat = np.concatenate(found).view(np.int64)
            out = pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("node", "root", "part", "parts")]
                + [long_lists(flat, np.array([len(s) for s in found]))],
                ["node", "root", "part", "parts", "shingles"])
            # A doc_id on several rows may come with other texts, which have nodes of their own.
            yield out.filter(pa.array(set_ids(found).view(np.int64) == batch.column("node").to_numpy()))

    dealt = texts.mapInArrow(
        read_sets, "node bigint, root bigint, part bigint, parts bigint, shingles array<bigint>")
    dealt = (dealt.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
             .withColumn("tile", F.when(F.col("parts") == 1, F.expr(f"pmod(root, {packs})"))
                         .otherwise(F.col("root")))
             .withColumn("x", F.least("part", "other")).withColumn("y", F.greatest("part", "other")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = [np.asarray(s).view(np.uint64) for s in group["shingles"]]
        pairs = _links(group["node"].to_numpy(), found, group["part"].to_numpy(), similarity)
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    links = (dealt.groupBy(F.col("parts") == 1, "tile", "x", "y")
             .applyInPandas(compare, "a bigint, b bigint"))
    joined = connected_components(links).join(first.select("node", "doc_id"), "node")
    lowest = joined.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = tables.store(joined.join(lowest, "root").select(F.col("node").alias("set_id"), "component_id"))
    alone = first.select(F.col("node").alias("set_id"), F.col("doc_id").alias("own_id"))

    described = described.select("doc_id", "n_shingles",
                                 F.expr("if(n_shingles > 0 and doc_id is not null, set_id, null)").alias("set_id"))
    return (tables.join_measured(described.join(alone, "set_id", "left"), named, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "own_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The rows of `docs` (doc_id, text, ...) without all but one document of each group of near duplicates.

    The smallest doc_id of a group stays.  Rows without a doc_id and texts without words stay.
    Of rows with the same doc_id and text one stays.  Where a doc_id comes with different texts, they
    all go or stay together.
    """
    marks = tables.store(
        set_components(docs, similarity).where("doc_id is not null").groupBy("doc_id")
        .agg(F.min(F.col("component_id") < F.col("doc_id")).alias("_gone"), F.count(F.lit(1)).alias("_rows"))
        .where("_gone or _rows > 1"))

    def drop(rows: DataFrame) -> DataFrame:
        left = tables.join_measured(rows, marks, "doc_id", "left").where("not coalesce(_gone, false)")
        repeated = left.where("_rows > 1").dropDuplicates(["doc_id", "text"])
        return left.where("_rows is null").union(repeated)

    return tables.aside(docs, ("doc_id", "text"), drop)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles, over chains of links."""
    return set_components(tables.read(spark, tables_dir, "documents"), Similarity(width=3, percent=90))

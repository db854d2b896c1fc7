"""Hard negatives for training a retrieval model: rows of another label that score almost like a positive.

Vectors become whole numbers, so that scores are exact and every run ranks alike.  Their
products are computed in a residue number system: one float32 matrix product per small
prime, on the components modulo that prime.  Each of its sums stays below 2**24, where
float32 is exact, and Chinese remaindering puts the signed scores together again.

Anchors and rows are dealt out in blocks of a bounded size, and each pair of blocks meets in
one task.  A first pass finds the positives of every anchor, a second one the rows whose
scores lie in the window below each positive.  A task passes on its best few rows only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winback.llm import tables

DEPTH = 64              # components that one float32 product adds up
LARGEST_PRIME = 1021    # DEPTH * (1021 // 2)**2 is below 2**24
MOST_SCORE = 1 << 56    # a hundred times any score still fits 64 bits
ANCHOR_BLOCK = 1 << 20  # components of the anchors, and of the rows, that one task holds
ROW_BLOCK = 1 << 19
TILE = 1 << 21          # scores computed at a time
NONE = np.iinfo(np.int64).min


def primes_for(largest: int) -> list[int]:
    """The fewest primes, from LARGEST_PRIME down, that tell all numbers from -largest to largest apart."""
    found: list[int] = []
    p = LARGEST_PRIME
    while prod(found) <= 2 * largest:
        if all(p % q for q in range(3, int(p ** 0.5) + 1, 2)):
            found.append(p)
        p -= 2
    return found


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """x modulo p, between -p/2 and p/2."""
    return x - p * np.rint(x / p)


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [_centred(vectors.astype(np.float64), p).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of `left` with all rows of `right`, each given by its residues."""
    digits: list[np.ndarray] = []
    for p, a, b in zip(primes, left, right):
        rest = np.zeros((len(a), len(b)))
        for at in range(0, a.shape[1], DEPTH):
            rest += a[:, at:at + DEPTH] @ b[:, at:at + DEPTH].T
        for q, digit in zip(primes, digits):
            rest = _centred(rest, p) - digit
            rest *= pow(q, -1, p)
        digits.append(_centred(rest, p))
    scores = np.zeros_like(digits[0], np.int64)
    for p, digit in zip(reversed(primes), reversed(digits)):
        scores = scores * p + digit.astype(np.int64)
    return scores


def _best(scores: np.ndarray, allowed: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The up to `most` highest allowed scores of each line, equal ones from the left: (line, place, score)."""
    left, lines = np.where(allowed, scores, NONE), np.arange(len(scores))
    for _ in range(most):
        place = left.argmax(axis=1)
        score = left[lines, place]
        there = score > NONE
        if not there.any():
            return
        yield lines[there], place[there], score[there]
        left[lines, place] = NONE


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as lines; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


Choice = Iterator[tuple[np.ndarray, ...]]


def _score_blocks(anchors: DataFrame, rows: DataFrame, width: int, primes: list[int],
                  choose: Callable[[pa.Table, pa.Table, np.ndarray], Choice], names: list[str]) -> DataFrame:
    """What `choose` picks from the scores of every block of anchors with every block of rows."""
    blocks = anchors.count() * width // ANCHOR_BLOCK + 1
    cells = rows.count() * width // ROW_BLOCK + 1

    def score(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        theirs = theirs.sort_by("vec_id")
        right = residues(_matrix(theirs["vector"], width), primes)
        step = max(1, TILE // max(1, len(theirs)))
        found = [np.zeros((len(names), 0), np.int64)]
        for at in range(0, len(ours) if len(theirs) else 0, step):
            part = ours.slice(at, step)
            left = residues(_matrix(part["vector"], width), primes)
            found += [np.stack(x) for x in choose(part, theirs, exact_scores(left, right, primes))]
        return pa.table(list(np.concatenate(found, axis=1)), names)

    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    ours = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("cell", each(cells))
    theirs = (rows.withColumn("cell", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(cells)))
              .withColumn("block", each(blocks)))
    keys = [F.col("block").cast("bigint"), F.col("cell").cast("bigint")]
    return (ours.groupBy(*keys).cogroup(theirs.groupBy(*keys))
            .applyInArrow(score, ", ".join(f"{name} bigint" for name in names)))


def _first(found: DataFrame, group: list[str], score: str, vec_id: str, most: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """Every component times `scale`, rounded down; NULL for a vector with a NULL, NaN or infinite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least: int = 80, most: int = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for `rows`.

    `rows` has vec_id, label and vector, an array of whole numbers (`fixed_point` makes them).
    A score is the inner product with the anchor.  An anchor's positives are its `positives`
    highest-scoring other rows of its label.  For each of them come the `negatives`
    highest-scoring rows of other labels whose score is between `least` and `most` % of the
    positive's.  Equal scores are ordered by vec_id.

    Rows with a NULL vec_id, label or vector take no part.  Vectors of different lengths
    compare as if the shorter one ended in zeros.  Repeated rows count each for itself, but
    rows of one vec_id are one anchor, that with the smallest label and vector, and never its
    positives.  An anchor without positives, and a positive without negatives, give no rows.
    Other columns are not read.  Vectors whose scores could exceed 2**56 raise an error.
    """
    rows = tables.store(rows.select("vec_id", F.col("label").cast("bigint").alias("label"),
                                    F.col("vector").cast("array<bigint>").alias("vector"),
                                    is_anchor.alias("is_anchor")).dropna(subset=["vec_id", "label", "vector"]))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    width, largest = rows.agg(F.max(F.size("vector")), F.max(squares)).first()
    width, largest = width or 0, int(largest or 0) + 1     # no product exceeds the largest square
    if largest > MOST_SCORE:
        raise ValueError("the vectors' components are too large for exact scores")
    primes = primes_for(largest)
    anchors = (rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
               .select("vec_id", "own.label", "own.vector"))
    rows = rows.drop("is_anchor")

    def nearest(ours: pa.Table, theirs: pa.Table, scores: np.ndarray) -> Choice:
        ids, others = ours["vec_id"].to_numpy(), theirs["vec_id"].to_numpy()
        allowed = ((ours["label"].to_numpy()[:, None] == theirs["label"].to_numpy())
                   & (ids[:, None] != others))
        for line, place, score in _best(scores, allowed, positives):
            yield ids[line], others[place], score

    def in_windows(ours: pa.Table, theirs: pa.Table, scores: np.ndarray) -> Choice:
        ids, others = ours["vec_id"].to_numpy(), theirs["vec_id"].to_numpy()
        different = ours["label"].to_numpy()[:, None] != theirs["label"].to_numpy()
        targets = _matrix(ours["targets"], positives)
        counts = ours["targets"].combine_chunks().value_lengths().to_numpy()
        for k in range(positives):
            target = targets[:, k:k + 1]
            allowed = (different & (counts[:, None] > k)
                       & (100 * scores >= least * target) & (100 * scores <= most * target))
            for line, place, score in _best(scores, allowed, negatives):
                yield ids[line], np.full(len(line), k), others[place], score

    anchors = tables.store(anchors)
    found = _first(_score_blocks(anchors, rows, width, primes, nearest, ["anchor_id", "positive_id", "positive_score"]),
                   ["anchor_id"], "positive_score", "positive_id", positives)
    found = tables.store(found.withColumn("place", (F.col("rank") - 1).cast("bigint")).drop("rank"))
    targets = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("t"))
    anchors = tables.store(anchors.join(targets, F.col("vec_id") == F.col("anchor_id"))
                           .select("vec_id", "label", "vector", F.col("t.positive_score").alias("targets")))
    mined = _first(_score_blocks(anchors, rows, width, primes, in_windows,
                                 ["anchor_id", "place", "negative_id", "negative_score"]),
                   ["anchor_id", "place"], "negative_score", "negative_id", negatives)
    return mined.join(found, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

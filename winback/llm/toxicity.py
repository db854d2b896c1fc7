"""Toxicity scores from a logistic regression over hashed words, word pairs and skip-grams.

The regression learns online with FTRL-proximal: every feature has a learning rate
of its own, and the L1 penalty keeps the weights of all but telling features at
zero.  What remains is a small table that every task gets.

A feature is present in a text or not, wherever and however often it occurs.
Besides whole words, their first letters are features, so that inflected and
compound forms of a word count together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm import tables
from winback.llm.words import ALPHANUMERIC, chunks, mix, words

FEATURE_BITS = 20       # features are hashed to so many bits
STEM_BYTES = (4, 5, 6)
SKIP = 1                # words that may stand between the two of a pair
NEVER = -30.0           # the constant of a model that has seen no label


@dataclass(frozen=True)
class Training:
    """`most_texts` bounds the sample of labelled texts that the regression learns from."""

    most_texts: int = 10_000
    passes: int = 3
    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 5.0
    l2: float = 1.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the texts' words, with the text each is from; in no order, and repeated."""
    found = words(texts, ALPHANUMERIC, stem_bytes=STEM_BYTES)
    row = np.repeat(np.arange(len(texts)), np.diff(found.offsets))
    out, rows = [found.hashes, *found.stems], [row] * (1 + len(STEM_BYTES))
    for gap in range(1, SKIP + 2):
        near = row[gap:] == row[:-gap]
        pair = mix(found.hashes[:-gap] * np.uint64(2 * gap + 1) + found.hashes[gap:])
        out.append(pair[near])
        rows.append(row[gap:][near])
    return (np.concatenate(out) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(rows)


def _learn(batches: Iterator[pa.RecordBatch], training: Training) -> Iterator[pa.RecordBatch]:
    """One row per weight that isn't zero; the last feature is the constant."""
    pull = np.zeros((1 << FEATURE_BITS) + 1)
    seen = np.zeros_like(pull)
    penalty = np.full_like(pull, training.l1)
    penalty[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        over = np.maximum(np.abs(pull[at]) - penalty[at], 0)
        return -np.sign(pull[at]) * over / ((training.smoothing + np.sqrt(seen[at])) / training.rate + training.l2)

    for batch in chunks(batches):
        found, rows = features(batch.column("text"))
        key = np.unique(rows << FEATURE_BITS | found)
        bounds = np.searchsorted(key, np.arange(batch.num_rows + 1) << FEATURE_BITS)
        key &= (1 << FEATURE_BITS) - 1
        for label, a, b in zip(batch.column("toxic").to_pylist(), bounds, bounds[1:]):
            at = np.append(key[a:b], 1 << FEATURE_BITS)
            weight = weights(at)
            error = 1 / (1 + np.exp(-np.clip(weight.sum(), -30, 30))) - label
            more = np.sqrt(seen[at] + error * error) - np.sqrt(seen[at])
            pull[at] += error - more / training.rate * weight
            seen[at] += error * error
    final = weights(slice(None))
    kept = np.flatnonzero(final)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(final[kept])], ["feature", "weight"])


def train(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> np.ndarray:
    """The weight of every feature, learned from `docs` (doc_id, text) and `labels` (doc_id, toxic).

    A document with several labels is toxic if one says so.  Rows without doc_id
    or label don't count, nor do labels without a document.  The sample is drawn by a
    hash of the doc_id.  One task reads it once per pass, in another order each time,
    and holds a batch at a time.  Without any label to learn from, no text counts as toxic.
    """
    labels = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .join(docs.select("doc_id"), "doc_id", "left_semi"))
    sample = tables.store(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training.most_texts))
    texts = tables.join_measured(docs.select("doc_id", "text"), sample, "doc_id", "inner")
    passes = (texts.withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(training.passes))))
              .repartition(1).sortWithinPartitions("run", F.xxhash64("doc_id", "run"), "doc_id"))
    learned = passes.select("text", "toxic").mapInArrow(
        lambda batches: _learn(batches, training), "feature bigint, weight double").toPandas()
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    weights[learned["feature"].to_numpy(np.int64)] = learned["weight"]
    if learned.empty:
        weights[-1] = NEVER
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for every row of `docs` (doc_id, text); score is the chance that the text is toxic.

    Whole texts are read.  NULL and empty texts get the score of a text without
    any feature.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in chunks(batches):
            found, rows = features(batch.column("text"))
            telling = known[found] != 0
            key = np.unique(rows[telling] << FEATURE_BITS | found[telling])
            total = known[-1] + np.bincount(key >> FEATURE_BITS, known[key & ((1 << FEATURE_BITS) - 1)], batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the chance that it is toxic, by a model that a fifth of the documents is held out from."""
    docs = tables.read(spark, tables_dir, "documents")
    labels = tables.read(spark, tables_dir, "labels").where(~tables.held_out(F.col("doc_id")))
    return score_toxicity(docs, train(docs, labels)).select(
        "doc_id", tables.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))

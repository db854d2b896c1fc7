"""Hard negatives and ranked search, compared with plain loops over the same rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import LOWER, frame, odd_texts, prose
from winback.llm import hard_negatives, search

VECTORS = "vec_id bigint, label int, embedding array<double>"


def brute_negatives(rows: list) -> set[tuple]:
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, label, own in kept:
        if i % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(own, v)), j, other) for j, other, v in kept if j != i)
        for s, positive, _ in [x for x in ranked if x[2] == label][:5]:
            below = [x for x in ranked if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            out |= {(i, positive, k, j, -s, -t) for k, (t, j, _) in enumerate(below, 1)}
    return out


@pytest.mark.parametrize("size", [1.0, 1e4])
def test_negatives_equal_brute_force(spark, size, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 200)
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 500)
    draw = random.Random(3)
    # Few different components, so that many scores are equal.
    rows = [(i, draw.randrange(3), [size * draw.choice([-0.1, 0.3, 0.5]) for _ in range(70)]) for i in range(200)]
    rows += [(300, 1, rows[0][2]), (301, 2, rows[0][2]), (310, 1, []), (320, 0, [size]), (330, None, [1.0]),
             (340, 1, None), (350, 1, [float("nan")]), (360, 1, [float("inf"), 1.0]), (370, 2, [None, 1.0]),
             (None, 1, [1.0])]
    vectors = spark.createDataFrame(rows, VECTORS).select(
        "*", hard_negatives.fixed_point(F.col("embedding")).alias("vector"), F.lit(1).alias("block"))
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_negatives(rows)
    assert len(found) > 100


def test_scores_of_any_size_are_exact():
    draw = np.random.default_rng(5)
    for largest in (1, 1_000, 30_000_000):
        a, b = (draw.integers(-largest, largest + 1, (20, 130)) for _ in range(2))
        a[0], b[0] = largest, -largest
        primes = hard_negatives.primes_for(130 * largest ** 2)
        scores = hard_negatives.exact_scores(hard_negatives.residues(a, primes), hard_negatives.residues(b, primes), primes)
        assert (scores == a @ b.T).all()


def test_repeated_rows_and_empty_tables_of_vectors(spark):
    rows = [(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.9])]
    mine = lambda r: hard_negatives.hard_negatives(spark.createDataFrame(r, VECTORS).withColumn(
        "vector", hard_negatives.fixed_point(F.col("embedding"))), F.col("vec_id") == 0)
    # Row 1 is there twice, so it is two positives; row 0 is one anchor.
    assert [tuple(r) for r in mine(rows).collect()] == [(0, 1, 1, 2, 65_536, 256 * 230)] * 2
    assert mine([]).count() == 0
    with pytest.raises(ValueError, match="too large"):
        mine([(0, 1, [1e300])])


WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_search(docs: list, items: list, most: int = 10) -> set[tuple]:
    words = lambda text: WORD.findall((text or "").translate(LOWER))
    bags = [(doc, Counter(words(text))) for doc, text in docs if doc is not None]
    n_docs, n_words = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(words(text))
    out = set()
    for item, terms in asked.items():
        scores = []
        for doc, bag in bags:
            length = 10 + 90 * bag.total() * n_docs // n_words
            score = 0
            for term in terms & bag.keys():
                df = sum(term in other for _, other in bags)
                score += (math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                          * (1_000_000_000 * bag[term] // (1000 * bag[term] + 8 * length)))
            scores += [(-score, doc)] if score else []
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)}
    return out


@pytest.mark.parametrize("tile", [1 << 21, 50])
def test_search_equals_brute_force(spark, tile, monkeypatch):
    monkeypatch.setattr(search, "TILE", tile)
    docs = [row for row in odd_texts() if row[0] not in (3, 5)] + [(1000 + i, prose(2, 60)) for i in range(30)]
    items = [(1, prose(2, 12)), (2, prose(3, 300)), (3, "東京 OK one"), (4, None), (5, "w1 w1 W1"), (6, "nowhere"),
             (7, "one"), (7, "two"), (None, "one two")]
    asked = spark.createDataFrame(items, "item_id bigint, text string").withColumn("doc_id", F.lit(1))
    found = search.best_documents(frame(spark, docs).withColumn("item_id", F.lit(1)), asked).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_search(docs, items)


def test_search_in_blocks_and_in_empty_tables(spark, monkeypatch):
    docs = frame(spark, [(i, prose(i, 40)) for i in range(30)])
    items = spark.createDataFrame([(i, prose(i, 10)) for i in range(12)], "item_id bigint, text string")
    whole = sorted(search.best_documents(docs, items).collect())
    monkeypatch.setattr(search, "BLOCK_TERMS", 30)
    assert sorted(search.best_documents(docs, items).collect()) == whole and len(whole) == 120
    assert search.best_documents(docs, items.limit(0)).count() == 0
    assert search.best_documents(docs.limit(0), items).count() == 0

"""Decontamination, source mixing and sharding against brute force and their own laws."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.test_duplicates import LOWER
from tests.llm.texts import frame, odd_texts, prose
from winback.llm import decontamination
from winback.llm.decontamination import benchmark_matches, contamination, drop_contaminated
from winback.llm.mixing import mix_plan, mix_sources
from winback.llm.sharding import assign_shards, permute


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def brute_contamination(rows: list, benchmark: list, width: int = 13) -> list[tuple]:
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    out = []
    for doc, text in rows:
        found, hit, names = cut(text), set(), set()
        places = {}
        for item, passage in benchmark:
            wanted = cut(passage)
            n = min(width, len(wanted))
            if n and item is not None:
                for i in range(len(wanted) - n + 1):
                    places.setdefault(tuple(wanted[i:i + n]), set()).add(item)
        for n in {len(p) for p in places}:
            for i in range(len(found) - n + 1):
                if of := places.get(tuple(found[i:i + n])):
                    names |= of
                    hit.update(range(i, i + n))
        out.append((doc, len(found), len(hit), tuple(sorted(names)), bool(hit) and 20 * len(hit) >= len(found)))
    return out


@pytest.mark.parametrize("block_words", [1_000_000, 60])
def test_contamination_equals_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    benchmark = [(1, prose(0, 60)), (2, "Two, words!"), (3, None), (4, ""), (None, prose(1, 60)), (5, prose(2, 20)),
                 (6, "東京"), (7, prose(2, 20)), (8, "ha ha ha")]
    rows = odd_texts() + [(800, prose(80, 300) + " " + prose(2, 20) + " " + prose(81, 300))]
    found = contamination(frame(spark, rows), items(spark, benchmark)).collect()
    assert (Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r.item_ids)), r.contaminated) for r in found)
            == Counter(brute_contamination(rows, benchmark)))


def test_near_phrases_match_within_the_slack(spark):
    phrase = [f"t{i}" for i in range(13)]
    near = [*phrase[:6], "extra", *phrase[6:]]
    found = benchmark_matches(frame(spark, [(1, " ".join(near)), (2, " ".join(phrase)), (3, "t1 t2")]),
                              items(spark, [(9, " ".join(phrase))]), slack=1)
    assert {r.doc_id: [(m.start, m.stop, m.exact) for m in r.matches] for r in found.collect()} == {
        1: [(0, 14, False)], 2: [(0, 13, True)], 3: []}


def test_contaminated_documents_go_and_others_stay(spark):
    rows = [(1, prose(1, 40)), (2, prose(2, 40)), (None, prose(1, 40)), (3, None)]
    kept = drop_contaminated(frame(spark, rows), items(spark, [(1, prose(1, 40))]))
    assert Counter(r.doc_id for r in kept.collect()) == {2: 1, None: 1, 3: 1}
    assert drop_contaminated(frame(spark, rows), items(spark, [])).count() == 4


def test_sources_come_near_their_targets(spark):
    rows = [(i, prose(i, 50), "en", "abc"[i % 3] if i % 10 else None, 0) for i in range(2000)]
    plan = mix_plan(frame(spark, rows)).toPandas()
    by = plan.groupby(plan["source"].fillna("~")).agg(
        size=("_size", "sum"), target=("_target", "first"), taken=("_size", lambda s: (s * plan.loc[s.index, "_copies"]).sum()))
    assert abs(by["target"].sum() - 1.5 * by["size"].sum()) < 1e-6 * by["size"].sum()
    assert (by["target"] <= 2 * by["size"] + 1e-6).all()
    assert (abs(by["taken"] / by["target"] - 1) < 0.1).all()
    open_sources = by[by["target"] < 2 * by["size"] - 1e-6]["target"] / np.array([3, 1, 2, 3])[by["target"] < 2 * by["size"] - 1e-6]
    assert open_sources.max() - open_sources.min() < 1e-6
    assert plan["_copies"].max() <= 2
    mixed = Counter(r.doc_id for r in mix_sources(frame(spark, rows)).collect())
    assert mixed == {i: n for i, n in zip(plan["doc_id"], plan["_copies"]) if n}


def test_documents_without_an_id_are_drawn_apart(spark):
    plan = mix_plan(frame(spark, [(None, prose(i, 20), "en", "a", 0) for i in range(1000)])).toPandas()
    assert abs((plan["_size"] * plan["_copies"]).sum() / plan["_target"][0] - 1) < 0.1


def test_mixing_odd_rows(spark):
    assert mix_sources(frame(spark, [])).count() == 0
    rows = [(1, None, None, "a", 0), (2, "", None, None, 0), (None, "x y", None, "b", 0)]
    assert {r.doc_id: r._size for r in mix_plan(frame(spark, rows)).collect()} == {1: 0, 2: 0, None: 2}


@pytest.mark.parametrize("total", [0, 1, 2, 7, 64, 1000])
def test_permutation_is_a_permutation(total):
    assert sorted(permute(np.arange(total), total, seed=5)) == list(range(total))


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = [(i, prose(i, 3)) for i in range(203)] + odd_texts() + [(7, "copy")] * 50
    docs = frame(spark, rows).selectExpr("*", "'mine' as shard", "1 as _part")
    first, second = (assign_shards(x, 7).toPandas() for x in (docs, docs.repartition(5)))
    counts = first.groupby("shard")["slot"].agg(["count", "min", "max", "nunique"])
    assert len(counts) == 7 and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] == counts["count"] - 1).all() and (counts["nunique"] == counts["count"]).all()
    key = lambda t: Counter(zip(t["doc_id"].fillna(-1), t["text"].fillna("-"), t["shard"], t["slot"]))
    assert key(first) == key(second)
    assert assign_shards(frame(spark, []), 7).count() == 0


def brute_hits(text: str, items: list[tuple], width: int = 13) -> int:
    found, hit = text.split(), set()
    for _, item in items:
        own = item.split()
        n = min(width, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        hit |= {j for i in range(len(found) - n + 1) if tuple(found[i:i + n]) in windows for j in range(i, i + n)}
    return len(hit)


def test_phrases_with_repeated_words_are_found_only_where_they_stand(spark):
    draw = random.Random(8)
    items = [(0, "a a b c d e f g h i j k l")] + [(i, " ".join(draw.choices("abc", k=14))) for i in range(1, 6)]
    texts = ["a b c d e f g h i j k l a a", "x a a b c d e f g h i j k l", *(item for _, item in items)]
    texts += [" ".join(draw.choices("abc", k=400)) for _ in range(20)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for order in (1, -1):
        docs = spark.createDataFrame(list(enumerate(texts))[::order], "doc_id bigint, text string").coalesce(1)
        found = {r.doc_id: r.n_hit for r in contamination(docs, benchmark).collect()}
        assert found == {i: brute_hits(text, items) for i, text in enumerate(texts)}

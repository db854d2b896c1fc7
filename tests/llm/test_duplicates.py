"""Similarity join, line removal and passage removal against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import frame, odd_texts, prose
from winback.llm.jaccard_join import Similarity, drop_near_duplicates, set_components
from winback.llm.line_dedup import drop_shared_lines
from winback.llm.substring_dedup import drop_copied_passages
from winback.llm.words import BETWEEN_BLANKS, SAME_BYTES, gram_hashes, words

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
BLANKS = " \t\n\x0b\x0c\r"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> set:
    found = split_words((text or "").translate(LOWER))
    return {tuple(found[i:i + width]) for i in range(max(len(found) - width + 1, 1))} if found else set()


def brute_components(rows: list, width: int, percent: int) -> list[tuple]:
    sets = [(doc, shingles(text, width)) for doc, text in rows]
    root = {doc: doc for doc, _ in sets if doc is not None}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    real = [(doc, s) for doc, s in sets if s and doc is not None]
    for i, (a, x) in enumerate(real):
        for b, y in real[:i]:
            if 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return [(doc, len(s), None if doc is None else find(doc) if s else doc) for doc, s in sets]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, width, percent):
    rows = [row for row in odd_texts() if row != (5, odd_texts()[-1][1])]   # one set per id
    base = prose(500, 200).split()
    rows += [(1000 + i, " ".join(base[:200 - 3 * i])) for i in range(20)]     # a chain of near copies
    rows += [(2000 + i, " ".join([*base[:i * 9], "other", *base[i * 9 + 1:]])) for i in range(20)]
    found = set_components(frame(spark, rows), Similarity(width, percent)).collect()
    assert Counter(map(tuple, found)) == Counter(brute_components(rows, width, percent))


def test_one_document_of_each_group_stays(spark):
    rows = odd_texts()
    kept = Counter(r.doc_id for r in drop_near_duplicates(frame(spark, rows)).collect())
    assert not set(range(100, 104)) & set(kept) and not set(range(200, 204)) & set(kept)
    # Document 7 stands in one of the texts with doc_id 5.
    assert set(range(12)) - {7} | {900, 901, 902, 903, 400, 401, 402} <= set(kept) and 7 not in kept
    assert kept[3] == 1 and kept[None] == 2
    assert drop_near_duplicates(frame(spark, [])).count() == 0


def test_clashing_column_names_pass_through(spark):
    docs = frame(spark, [(1, "a b c"), (2, "a b c"), (3, "d")]).selectExpr("*", "1 as node", "2 as _gone", "'x' as key")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.node, r._gone, r.key) for r in kept.collect()) == [(1, 1, 2, "x"), (3, 1, 2, "x")]


def brute_lines(rows: list, min_chars: int = 20, min_docs: int = 3) -> list[tuple]:
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if doc is None or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc]
        out.append((doc, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return out


def test_shared_lines_equal_brute_force(spark):
    rows = odd_texts() + [(300, "a line that stands nowhere else\n" + prose(90, 40)), (301, "\n\nThis very line stands in many documents")]
    found = drop_shared_lines(frame(spark, rows)).collect()
    assert Counter(map(tuple, found)) == Counter(brute_lines(rows))
    assert drop_shared_lines(frame(spark, [])).count() == 0


def brute_passages(rows: list, order, phrase: int = 20) -> list[tuple]:
    first, out = {}, []
    for doc, text in sorted(rows, key=lambda r: (r[0], order[r[1]])):
        found = split_words(text)
        gone = set()
        for i in range(len(found) - phrase + 1):
            # A row that is there twice is one document, so its places are no copies of each other.
            place = (doc, text, i)
            if first.setdefault(tuple(found[i:i + phrase]), place) != place:
                gone.update(range(i, i + phrase))
        out.append((doc, " ".join(w for i, w in enumerate(found) if i not in gone), len(found), len(gone)))
    return out


def test_copied_passages_equal_brute_force(spark):
    rows = [row for row in odd_texts() if row[0] is not None]
    # Ids that stand on texts of different lengths, with and without copied passages.
    rows += [(3, prose(500, 200)), (900, prose(501, 90)), (401, prose(502, 30) + " " + prose(503, 45)), (401, prose(503, 45))]
    rows += [(600 + i, prose(600 + i, 15) + " " + prose(8, 60) + " " + prose(700 + i, 15)) for i in range(40)]
    rows += [(700, prose(9, 60)[:150] + " " + prose(10, 60)[:150])]
    docs = frame(spark, rows)
    order = {r.text: r.version for r in docs.selectExpr("text", "xxhash64(text) as version").collect()}
    found = drop_copied_passages(docs).collect()
    assert Counter(map(tuple, found)) == Counter(brute_passages(rows, order))
    assert drop_copied_passages(frame(spark, [])).count() == 0


def test_passages_with_half_a_hash_in_common_stay(spark):
    # Made-up phrases that differ in their last word only, so that most have one anchor.
    start = [f"s{i}" for i in range(19)]
    ends = [f"e{i}" for i in range(400_000)]
    known = words(pa.array([" ".join(start)]), BETWEEN_BLANKS, SAME_BYTES).hashes
    last = words(pa.array(ends), BETWEEN_BLANKS, SAME_BYTES).hashes
    phrases = gram_hashes(np.column_stack([np.tile(known, (len(ends), 1)), last]).ravel(), 20)[::20]
    order = np.argsort(phrases)
    upper = phrases[order] >> np.uint64(32)
    pairs = [(ends[order[i]], ends[order[i + 1]]) for i in np.flatnonzero(upper[1:] == upper[:-1])]
    assert len(pairs) > 5
    texts = [[" ".join([*start, pair[side]]) for pair in pairs] for side in (0, 1)]
    tables = [frame(spark, [(side * 1000 + i, text) for i, text in enumerate(texts[side])]).coalesce(1) for side in (0, 1)]
    assert {r.n_removed for r in drop_copied_passages(tables[0].union(tables[1])).collect()} == {0}


def test_blanks_inside_a_line_take_no_longer_than_their_number(spark):
    rows = [(i, "a" + " " * 400_000 + "b" + "\t" * 1000) for i in range(4)]
    assert [r.n_dropped for r in drop_shared_lines(frame(spark, rows)).orderBy("doc_id").collect()] == [1, 1, 1, 0]


def test_documents_without_an_id_keep_their_passages(spark):
    rows = [(None, prose(1, 40)), (1, prose(1, 40)), (2, prose(1, 40)), (2, prose(1, 40))]
    found = Counter((r.doc_id, r.n_removed) for r in drop_copied_passages(frame(spark, rows)).collect())
    assert found == {(None, 0): 1, (1, 0): 1, (2, 40): 2}

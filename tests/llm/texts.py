"""Invented texts for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n: int, words: int = 400) -> str:
    """n made-up words, with a line end now and then."""
    draw = random.Random(seed)
    return "".join(f"{'Ww'[draw.random() < 0.8]}{draw.randrange(words)}{draw.choice('    .,') if draw.random() < 0.3 else ''}"
                   f"{chr(10) if draw.random() < 0.1 else ' '}" for _ in range(n)).strip()


def odd_texts() -> list[tuple[int | None, str | None]]:
    """NULLs, empty and blank texts, repeated rows, a repeated id, copies, near copies and a very long text."""
    base = [prose(i, 60) for i in range(12)]
    shared = "This very line stands in many documents"
    texts: list[tuple[int | None, str | None]] = [
        (900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "two words"), (905, "TWO  words"),
        (906, "Ünïcode ßtraße 東京 ok"), (907, "a\x00b a\x0bb \x85"), (None, base[0]), (None, None)]
    texts += list(enumerate(base))
    texts += [(100 + i, text) for i, text in enumerate(base[:4])]
    texts += [(200 + i, text + " changed") for i, text in enumerate(base[:4])]
    texts += [(300 + i, f"{shared}\n{prose(50 + i, 5)}\n  {shared.upper()} \n") for i in range(5)]
    texts += [(400, prose(77, 30_000, 5_000)), (401, base[5] + " " + base[6]), (402, "ha " * 500)]
    texts += [(3, base[3]), (3, base[3]), (5, "another text under an id that is taken " + base[7])]
    return texts


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table of documents; lang, source and n_chars are filled in where a row lacks them."""
    full = [(*row, *(None, "web", 0)[len(row) - 2:]) for row in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)

"""Removal of lines that many documents share, such as menus, footers and notices.

Every line is normalised and hashed; a hash found in many documents marks
boilerplate, which stays in one document only.  Only hashes are shuffled to find
the lines; the texts are put together again from the lines that stay, in their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm import tables

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """`docs` (doc_id, text) as (doc_id, text, n_lines, n_dropped), without lines that documents share.

    A line whose key has at least `min_chars` characters and stands in at least
    `min_docs` documents is dropped from all of them but the one with the largest
    doc_id; there it stays as often as it stood.  Lines end at \\n.  A NULL or
    empty text is one empty line.  A row without a doc_id keeps its lines and
    counts for no document.  Rows that repeat a doc_id count as one document, and each
    loses its own shared lines.  Other columns are not read.  An empty table gives no rows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keys = F.transform(F.split("text", "\n"), line_key)
    hashes = F.transform(keys, lambda k: F.when(F.char_length(k) >= min_chars, F.xxhash64(k)))
    lines = docs.where("doc_id is not null").select("doc_id", F.explode(F.array_distinct(hashes)).alias("hash"))
    lines = tables.store(lines.where("hash is not null"))
    # A document counts once for a line, even if its row is there twice.
    shared = (lines.select("hash", "doc_id").distinct().groupBy("hash")
              .agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
              .where(F.col("n") >= min_docs).select("hash", "keeper"))
    # Lines are dropped by what they hold, so rows of one doc_id may have different texts.
    dropped = (tables.join_measured(lines, tables.store(shared), "hash", "inner")
               .where("doc_id <> keeper")
               .groupBy("doc_id").agg(F.collect_set("hash").alias("dropped")))
    joined = tables.join_measured(docs, tables.store(dropped), "doc_id", "left", "dropped")

    def reassemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, totals, drops = [], [], []
            for text, hashes, dropped in zip(batch["text"], batch["hashes"], batch["dropped"]):
                found = kept = text.split("\n")
                if dropped is not None:
                    out = set(dropped.tolist())
                    kept = [line for line, key in zip(found, hashes.tolist()) if key not in out]
                texts.append("\n".join(kept))
                totals.append(len(found))
                drops.append(len(found) - len(kept))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts, "n_lines": totals,
                                "n_dropped": drops})

    # Only texts that lose a line need their lines' hashes once more.  NULLs would make pandas round them.
    again = F.when(F.col("dropped").isNotNull(), F.transform(hashes, lambda h: F.coalesce(h, F.lit(0))))
    return (joined.select("doc_id", "text", again.alias("hashes"), "dropped")
            .mapInPandas(reassemble, "doc_id bigint, text string, n_lines bigint, n_dropped bigint"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost, and a digest of the text that stays."""
    kept = drop_shared_lines(tables.read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

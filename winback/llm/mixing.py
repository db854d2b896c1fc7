"""Mixing the sources of a corpus to target weights by repeating or thinning their documents.

Sizes are summed per source, each source gets a target, and the target divided
by the size is the rate at which its documents are repeated.  A document is
emitted floor(rate) times, and once more with a probability equal to the rest.
The chance is drawn from a hash of the document's id, so reruns give the same mix.
Only the small table of sources is aggregated; documents are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.llm import tables

WEIGHTS = (3, 1, 2)     # of the sources in code point order, over and over
BUDGET = 1.5            # words in the mix for each word in the corpus
MOST_REPEATS = 2.0      # words a source gives for each word it has


def word_count(text: Column) -> Column:
    """How many words stand between blanks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                   most: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target, rate) for each source of `sized` (source, size).

    The budget is shared by weight.  A source stops at `most` times its size and
    the others share the excess by weight, until none is above.  That ends where
    every open source gets the same words per unit of weight.  Sources fill up in
    the order of their limit per weight, so one running sum finds that level.
    A NULL source is a source of its own and comes last.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    shares = (totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place).cast("double"))
              .withColumn("limit", F.col("source_size") * most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(Window.partitionBy()) * budget
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    # The level rises up to the first source that stays below its limit, and falls after it.
    highest = F.max("level").over(Window.partitionBy())
    target = F.least(F.col("limit"), highest * F.col("weight"))
    return (shares.withColumn("level", level).withColumn("target", target)
            .withColumn("rate", F.when(F.col("source_size") > 0,
                                       F.least(F.col("target") / F.col("source_size"), F.lit(most)))
                        .otherwise(F.least(F.lit(1.0), F.lit(most))))
            .select("source", "source_size", "target", "rate"))


def copies(rate: Column, doc_id: Column, seed: int = 0) -> Column:
    """How often a document is emitted at `rate`: the same in every run."""
    chance = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / float(1 << 53)
    return F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)


def mix_plan(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """`docs` plus _size, _source_size, _target and _copies.  `shares` goes to source_targets.

    A text that is NULL or blank has size 0.  Documents of a source without any
    words stay once.  Rows that repeat a doc_id are repeated alike, and so are rows
    without one that have the same text.  An empty table gives no rows.  Other columns are passed on; their names may not be one of these.
    """
    sized = docs.withColumn("_size", word_count(F.col("text")))
    targets = source_targets(sized.select("source", F.col("_size").alias("size")), **shares).select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"), F.col("rate").alias("_rate"))
    return (tables.join_measured(sized, tables.store(targets), F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("_copies", copies(F.col("_rate"), F.coalesce("doc_id", F.xxhash64("text")), seed)).drop("_source", "_rate"))


def mix_sources(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """The mixed corpus: the rows of `docs`, each as often as the mix takes it."""
    repeat = lambda rows: (mix_plan(rows, seed, **shares).where("_copies > 0")
                           .withColumn("_copy", F.explode(F.expr("sequence(1L, _copies)"))))
    return tables.aside(docs, ("doc_id", "text", "source"), repeat)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words the mix of all sources takes."""
    return mix_plan(tables.read(spark, tables_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"))

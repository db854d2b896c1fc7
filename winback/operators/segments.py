"""Quintile scores and recovery segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.operators.quintiles import exact_scores, window_scores

# Score column -> (feature column, sorts descending).  5 is best: the most
# recent, most frequent, highest spending.  A recency of 0 (no order in the
# period) sorts last and so scores 5.
PRE_SCORES = {
    "recency_score_pre": ("recency_days_pre", True),
    "frequency_score_pre": ("frequency_pre", False),
    "monetary_score_pre": ("monetary_pre", False),
}
POST_SCORES = {
    "recency_score_post": ("recency_days_post", True),
    "frequency_score_post": ("frequency_post", False),
    "monetary_score_post": ("monetary_post", False),
}
SCORE_COLUMNS = tuple(PRE_SCORES) + tuple(POST_SCORES)

LOYAL = "Loyal Retained"
LOYAL_UNHAPPY = "Loyal Retained but Dissatisfied"
NEW = "Post-Crisis New Joiners"
NEW_UNHAPPY = "Post-Crisis New Joiners but Dissatisfied"
HIGH_CHURN = "High-Value Crisis Churners"
MID_CHURN = "Mid-Value Crisis Churners"
LOW_CHURN = "Low-Value Crisis Churners"
OTHERS = "Others"
LEVEL_2 = (LOYAL, LOYAL_UNHAPPY, NEW, NEW_UNHAPPY, HIGH_CHURN, MID_CHURN, LOW_CHURN, OTHERS)

RECOVERABLE = "Recoverable"
STRATEGY = "Strategy or Reward"
LOW_PRIORITY = "Low Priority"
# Level-1 group of each level-2 segment.
LEVEL_1_OF = {
    LOYAL: STRATEGY, NEW: STRATEGY, NEW_UNHAPPY: STRATEGY,
    LOYAL_UNHAPPY: RECOVERABLE, HIGH_CHURN: RECOVERABLE, MID_CHURN: RECOVERABLE,
    LOW_CHURN: LOW_PRIORITY,
    OTHERS: OTHERS,
}


def rfm_scores(rfm: DataFrame, metrics: dict[str, tuple[str, bool]],
               distributed: bool = True) -> DataFrame:
    """customer_id plus one quintile column per metric; ties by customer_id ascending."""
    if distributed:
        return exact_scores(rfm, "customer_id", metrics)
    return window_scores(rfm, "customer_id", metrics)


def customer_rfm_scores(rfm: DataFrame, distributed: bool = True) -> DataFrame:
    """The features followed by the three pre and three post quintile scores.

    `rfm` is read more than once; pass a materialized DataFrame.  Both sides of
    the final join are grouped by customer_id, so it needs no extra shuffle.
    """
    scores = rfm_scores(rfm, {**PRE_SCORES, **POST_SCORES}, distributed)
    return rfm.join(scores, "customer_id", "inner").select(*rfm.columns, *SCORE_COLUMNS)


def segment_level_2() -> Column:
    """The customer's recovery segment.

    First it counts whether the customer stayed, joined or left.  Those who order
    after the crisis are then told apart by how content they are now, and those who
    left by what they were worth before.  A customer without orders is in `Others`.
    """
    before, after = F.col("frequency_pre") > 0, F.col("frequency_post") > 0
    unhappy = F.col("sentiment_score_post") < 0
    stayed = F.when(unhappy, LOYAL_UNHAPPY).otherwise(LOYAL)
    joined = F.when(unhappy, NEW_UNHAPPY).otherwise(NEW)

    frequency, monetary = F.col("frequency_score_pre"), F.col("monetary_score_pre")
    worth = F.col("recency_score_pre") + frequency + monetary
    left = (F.when((worth >= 13) | (F.greatest(frequency, monetary) >= 4), HIGH_CHURN)
            .when((worth >= 7) & (F.col("sentiment_score_pre") >= 0), MID_CHURN)
            .otherwise(LOW_CHURN))
    return F.when(before & after, stayed).when(after, joined).when(before, left).otherwise(OTHERS)


def segment_level_1(level_2: str = "segmentation_level_2") -> Column:
    """The group that a level-2 segment belongs to."""
    groups = F.create_map(*(F.lit(x) for pair in LEVEL_1_OF.items() for x in pair))
    return F.coalesce(groups[F.col(level_2)], F.lit(OTHERS))


def add_segments(scores: DataFrame) -> DataFrame:
    """Appends segmentation_level_2 and segmentation_level_1."""
    return (scores.withColumn("segmentation_level_2", segment_level_2())
            .withColumn("segmentation_level_1", segment_level_1()))


def segment_counts(segments: DataFrame) -> DataFrame:
    """Customers per (level 1, level 2) pair, no subtotals."""
    return (segments.groupBy("segmentation_level_1", "segmentation_level_2")
            .agg(F.count(F.lit(1)).alias("n_customers")))

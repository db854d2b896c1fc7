"""The customer features, scores and segments as lasting views in Spark's catalog.

Any session on the same catalog reads the views by name.  Each read computes them from the
stored wide table `order_details`, which is a view of its own on the current data folder: when
the table is refreshed, only that view is pointed to the new folder.

A lasting view is SQL text, so the features and scores are stated here once more.  The tests
compare them with the jobs `customer_rfm`, `customer_rfm_scores` and `customer_segmentation`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.config import DEFAULT_CONFIG, RecoveryConfig
from winback.functions.prep import PREP_BANDS
from winback.operators import segments as seg
from winback.operators.details import ORDER_DETAILS_COLUMNS
from winback.operators.features import CUSTOMER_RFM_COLUMNS
from winback.operators.quintiles import BUCKETS
from winback.session import apply_job_settings
from winback.sources.store import StoredTable

SOURCE = "order_details"
VIEWS = ("customer_rfm", "customer_rfm_scores", "customer_segmentation")

# The cuts around the quintile borders lie one in so many of the customers apart, as found in a sample of so many.
PARTS = 200
SAMPLE = 100_000


def _period_features(period: str, cond: str) -> dict[str, str]:
    total = lambda c: f"CAST(SUM(CAST({c} AS DECIMAL(18, 6))) FILTER (WHERE {cond}) AS DOUBLE)"
    mean = lambda c: f"COALESCE({total(c)} / NULLIF(COUNT({c}) FILTER (WHERE {cond}), 0), 0D)"
    score = lambda c: f"COALESCE(SUM({c}) FILTER (WHERE {cond}), 0L)"
    return {
        f"frequency_{period}": f"COUNT_IF({cond})",
        f"monetary_{period}": f"COALESCE({total('total_amount')}, 0D)",
        f"discount_used_{period}": mean("discount_amount"),
        f"rating_{period}": mean("rating"),
        f"sentiment_score_{period}": mean("sentiment_score"),
        f"delivery_rating_{period}": mean("avg_rating"),
        **{f"cummulative_{kind}_sentiment_{period}": score(f"{kind}_sentiment") for kind in ("review", "food", "service")},
    }


def features_sql(source: str, cfg: RecoveryConfig = DEFAULT_CONFIG) -> str:
    """The customer features over the rows of the wide table."""
    day, as_of, start = "CAST(order_timestamp AS DATE)", f"DATE'{cfg.as_of}'", f"DATE'{cfg.crisis_start.date()}'"
    levels = ", ".join(f"STRUCT(COUNT_IF(prep_time_level = {n}) AS n, -{n} AS level)" for n in range(len(PREP_BANDS) + 1))
    columns = {
        "customer_id": "customer_id",
        "recency_days": f"COALESCE(DATEDIFF({as_of}, MAX({day})), 0)",
        "recency_days_pre": f"COALESCE(DATEDIFF({start}, MAX({day}) FILTER (WHERE pre_crisis = 1)), 0)",
        "recency_days_post": f"COALESCE(DATEDIFF({as_of}, MAX({day}) FILTER (WHERE pre_crisis = 0)), 0)",
        "frequency": "COUNT_IF(is_cancelled = 0)",
        "monetary": "COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(18, 6))) FILTER (WHERE is_cancelled = 0) AS DOUBLE), 0D)",
        **_period_features("pre", "is_cancelled = 0 AND pre_crisis = 1"),
        **_period_features("post", "is_cancelled = 0 AND pre_crisis = 0"),
        "prep_time_mode": f"IF(COUNT(prep_time_level) > 0, CAST(-GREATEST({levels}).level AS INT), NULL)",
        "cummulative_delivery_sentiment": "COALESCE(SUM(delivery_sentiment), 0L)",
        "expected_delivery_delayed": "COALESCE(AVG(delayed_delivery_mins), 0D)",
        "sla_compliance_rate": "CAST(FLOOR(COUNT_IF(delayed_delivery_mins >= 0) * 100 / COUNT(*)) AS DOUBLE)",
    }
    chosen = ",\n  ".join(f"{columns[c]} AS {c}" for c in CUSTOMER_RFM_COLUMNS)
    return f"SELECT {chosen}\nFROM {source} GROUP BY customer_id"


def scores_sql(source: str) -> str:
    """`source` with its quintile scores, equal to NTILE over all customers, but never sorted as a whole.

    A score is one more than the number of quintile borders that a customer reaches.  The borders are
    exact: cuts from a sample, close around each border, part the customers by value and customer_id.
    Counts tell which part holds a border, and only the rows of such parts are sorted.  The sample
    depends on customer_id alone; where its cuts lie changes no score.
    """
    metrics = {**seg.PRE_SCORES, **seg.POST_SCORES}
    values = [f"CAST({'-' if descending else ''}{c} AS DOUBLE) + 0D" for c, descending in metrics.values()]
    near = [i / PARTS for i in range(1, PARTS) if any(abs(i * BUCKETS - j * PARTS) <= 2 * BUCKETS for j in range(1, BUCKETS))]
    scores = ",\n  ".join(f"SIZE(FILTER(borders, b -> b.metric = {i} AND b.key <= STRUCT({value} AS value, customer_id))) + 1 AS {name}"
                          for i, (name, value) in enumerate(zip(metrics, values)))
    return f"""
WITH long AS (
  SELECT customer_id, metric, STRUCT(value, customer_id) AS key
  FROM {source} LATERAL VIEW POSEXPLODE(ARRAY({", ".join(values)})) AS metric, value
), sampled AS (
  SELECT metric, SORT_ARRAY(COLLECT_LIST(key)) AS keys
  FROM long WHERE PMOD(XXHASH64(customer_id), GREATEST((SELECT COUNT(*) FROM {source}) DIV {SAMPLE}, 1)) = 0
  GROUP BY metric
), cuts AS (
  SELECT MAP_FROM_ENTRIES(COLLECT_LIST(STRUCT(metric,
    TRANSFORM(ARRAY({", ".join(f"{share}D" for share in near)}), share -> keys[INT(share * SIZE(keys))])))) AS cuts
  FROM sampled
), parted AS (
  SELECT /*+ BROADCAST(cuts) */ metric, key, COALESCE(SIZE(FILTER(cuts[metric], c -> c <= key)), 0) AS part FROM long CROSS JOIN cuts
), sizes AS (
  SELECT metric, part, COUNT(*) AS n FROM parted GROUP BY metric, part
), places AS (
  SELECT metric, part, n, SUM(n) OVER (PARTITION BY metric) AS total,
    SUM(n) OVER (PARTITION BY metric ORDER BY part) - n AS before
  FROM sizes
), wanted AS (
  SELECT metric, part, before, FILTER(
    TRANSFORM(SEQUENCE(1, {BUCKETS - 1}), i -> i * (total DIV {BUCKETS}) + LEAST(i, total % {BUCKETS})),
    place -> place >= before AND place < before + n) AS border_places
  FROM places
), ranked AS (
  SELECT /*+ BROADCAST(w) */ metric, key, border_places, before + ROW_NUMBER() OVER (PARTITION BY metric, part ORDER BY key) - 1 AS place
  FROM parted JOIN (SELECT * FROM wanted WHERE SIZE(border_places) > 0) w USING (metric, part)
), borders AS (
  SELECT COLLECT_LIST(STRUCT(metric, key)) AS borders FROM ranked WHERE ARRAY_CONTAINS(border_places, place)
)
SELECT /*+ BROADCAST(borders) */ {", ".join(CUSTOMER_RFM_COLUMNS)},
  {scores}
FROM {source} CROSS JOIN borders"""


def segments_sql(source: str) -> str:
    """`source`, the scored customers, with the recovery segment and its group."""
    unhappy = "sentiment_score_post < 0"
    worth = "recency_score_pre + frequency_score_pre + monetary_score_pre"
    groups = " ".join(f"WHEN '{level_2}' THEN '{level_1}'" for level_2, level_1 in seg.LEVEL_1_OF.items())
    return f"""
SELECT *, CASE segmentation_level_2 {groups} END AS segmentation_level_1
FROM (SELECT *, CASE
    WHEN frequency_pre > 0 AND frequency_post > 0 THEN IF({unhappy}, '{seg.LOYAL_UNHAPPY}', '{seg.LOYAL}')
    WHEN frequency_post > 0 THEN IF({unhappy}, '{seg.NEW_UNHAPPY}', '{seg.NEW}')
    WHEN frequency_pre = 0 THEN '{seg.OTHERS}'
    WHEN {worth} >= 13 OR GREATEST(frequency_score_pre, monetary_score_pre) >= 4 THEN '{seg.HIGH_CHURN}'
    WHEN {worth} >= 7 AND sentiment_score_pre >= 0 THEN '{seg.MID_CHURN}'
    ELSE '{seg.LOW_CHURN}' END AS segmentation_level_2
  FROM {source})"""


def _name(spark: SparkSession, view: str) -> str:
    """The view's full name: a temporary view of that name must not stand in for it."""
    return f"{spark.catalog.currentCatalog()}.`{spark.catalog.currentDatabase()}`.{view}"


def _point_source(spark: SparkSession, details: StoredTable) -> None:
    folders = " UNION ALL ".join(f"SELECT {', '.join(ORDER_DETAILS_COLUMNS)} FROM parquet.`{path}`"
                                 for path in details.live_paths())
    spark.sql(f"CREATE OR REPLACE VIEW {_name(spark, SOURCE)} COMMENT '{details.root}' AS {folders}")


def follow_refresh(details: StoredTable) -> None:
    """After `details` was written anew, let the views read it, if they were published over this table."""
    spark = details.spark
    if spark.catalog.tableExists(_name(spark, SOURCE)) and spark.catalog.getTable(
            _name(spark, SOURCE)).description == details.root:
        _point_source(spark, details)


def publish_lasting_views(details: StoredTable, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the three views over the stored wide table, in the session's current schema.

    Views that are there already get the new definition.  Returns a row per view with the numbers
    of its columns and rows, as another session on the same catalog reads them.
    """
    spark = details.spark
    _point_source(spark, details)
    source = SOURCE
    for view, sql in zip(VIEWS, (lambda name: features_sql(name, cfg), scores_sql, segments_sql)):
        spark.sql(f"CREATE OR REPLACE VIEW {_name(spark, view)} AS {sql(_name(spark, source))}")
        source = view
    other = spark.newSession()
    apply_job_settings(other)
    found = {view: other.table(_name(spark, view)) for view in VIEWS}
    # One query counts all views, so that what they share is worked out once.
    counts = reduce(DataFrame.unionByName, (df.agg(F.lit(view).alias("view_name"), F.lit(len(df.columns)).alias("n_columns"),
                                                   F.count(F.lit(1)).alias("n_rows")) for view, df in found.items()))
    return spark.createDataFrame(counts.collect(), "view_name string, n_columns int, n_rows bigint")

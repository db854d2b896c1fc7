"""DuckDB SQL stating the segment reports' results."""

from winback.operators.details_sql import NEGATIVE_TEXT_SQL
from winback.operators.features_sql import CUSTOMER_SEGMENTATION_SQL, SEGMENT_COUNTS_SQL

_SEG = f"g AS ({CUSTOMER_SEGMENTATION_SQL})"

CAMPAIGN_TARGETS_SQL = f"""
WITH {_SEG}
SELECT customer_id, segmentation_level_1, segmentation_level_2,
  CASE segmentation_level_1 WHEN 'Recoverable' THEN 1 WHEN 'Strategy or Reward' THEN 2
    WHEN 'Low Priority' THEN 3 END AS priority,
  CASE segmentation_level_2
    WHEN 'High-Value Crisis Churners' THEN 'personal win-back'
    WHEN 'Mid-Value Crisis Churners' THEN 'reactivation offer'
    WHEN 'Loyal Retained but Dissatisfied' THEN 'service recovery'
    WHEN 'Loyal Retained' THEN 'loyalty reward'
    WHEN 'Post-Crisis New Joiners' THEN 'welcome pack'
    WHEN 'Post-Crisis New Joiners but Dissatisfied' THEN 'complaint follow-up'
    WHEN 'Low-Value Crisis Churners' THEN 'generic coupon' END AS action
FROM g
"""

SEGMENT_SHARE_SQL = f"""
WITH c AS ({SEGMENT_COUNTS_SQL})
SELECT segmentation_level_1, segmentation_level_2, n_customers,
  100.0 * n_customers / sum(n_customers) OVER () AS pct_of_all,
  100.0 * n_customers / sum(n_customers) OVER (PARTITION BY segmentation_level_1) AS pct_of_level_1
FROM c
"""


SEGMENT_TRANSITION_MATRIX_SQL = f"""
WITH {_SEG},
c AS (SELECT monetary_score_pre, monetary_score_post, count(*) AS n_customers FROM g GROUP BY 1, 2)
SELECT *, 100.0 * n_customers / sum(n_customers) OVER (PARTITION BY monetary_score_pre)
  AS pct_of_pre_band FROM c
"""

def _dmean(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18,6))) AS DOUBLE) / count({c}) AS mean_{c}"


SEGMENT_PROFILES_SQL = f"""
WITH {_SEG}
SELECT segmentation_level_1, segmentation_level_2, count(*) AS n_customers,
  {_dmean('frequency_pre')}, {_dmean('frequency_post')}, {_dmean('monetary_pre')},
  {_dmean('monetary_post')}, {_dmean('sentiment_score_pre')}, {_dmean('sentiment_score_post')},
  {_dmean('sla_compliance_rate')}
FROM g GROUP BY 1, 2
"""

SEGMENT_BY_ACQUISITION_CHANNEL_SQL = f"""
WITH {_SEG},
c AS (SELECT d.acquisition_channel, g.segmentation_level_2, count(*) AS n_customers
      FROM g LEFT JOIN dim_customer d ON g.customer_id = d.customer_id GROUP BY 1, 2)
SELECT *, 100.0 * n_customers / sum(n_customers) OVER (PARTITION BY acquisition_channel)
  AS pct_of_channel FROM c
"""

SEGMENT_BY_CITY_SQL = f"""
WITH {_SEG},
forms AS (SELECT trim(city) AS form, count(*) AS n FROM dim_customer WHERE city IS NOT NULL GROUP BY 1),
canon AS (SELECT lower(form) AS k, form AS city FROM (
  SELECT form, row_number() OVER (PARTITION BY lower(form) ORDER BY n DESC, form) AS rn FROM forms)
  WHERE rn = 1),
c AS (SELECT canon.city, g.segmentation_level_1, count(*) AS n_customers
      FROM g LEFT JOIN dim_customer d ON g.customer_id = d.customer_id
      LEFT JOIN canon ON lower(trim(d.city)) = canon.k GROUP BY 1, 2)
SELECT *, 100.0 * n_customers / sum(n_customers) OVER (PARTITION BY city) AS pct_of_city FROM c
"""

COMPLAINT_FOLLOWUP_QUEUE_SQL = f"""
WITH {_SEG},
fr AS (SELECT DISTINCT * FROM fact_ratings WHERE {NEGATIVE_TEXT_SQL.format(t='review_text')})
SELECT g.customer_id, g.segmentation_level_2, fr.order_id, fr.restaurant_id, fr.review_text,
  fr.rating, fr.review_timestamp
FROM g JOIN fr ON g.customer_id = fr.customer_id
WHERE g.segmentation_level_2 IN ('Loyal Retained but Dissatisfied',
                                 'Post-Crisis New Joiners but Dissatisfied')
"""

RESTAURANT_CHURN_EXPOSURE_SQL = f"""
WITH {_SEG},
o AS (SELECT * FROM (SELECT DISTINCT * FROM fact_orders)
      WHERE coalesce(is_cancelled <> 'Y', true)
        AND order_timestamp < TIMESTAMP '2025-06-01 00:00:00'),
last AS (SELECT customer_id, restaurant_id FROM (
  SELECT customer_id, restaurant_id, row_number() OVER (
    PARTITION BY customer_id ORDER BY order_timestamp DESC, order_id ASC) AS rn FROM o)
  WHERE rn = 1)
SELECT last.restaurant_id, count(*) AS n_churners,
  count(*) FILTER (WHERE g.segmentation_level_2 = 'High-Value Crisis Churners') AS n_high_value,
  CAST(sum(CAST(g.monetary_pre AS DECIMAL(18,6))) AS DOUBLE) AS churn_revenue_pre
FROM g JOIN last ON g.customer_id = last.customer_id
WHERE g.segmentation_level_2 LIKE '%Crisis Churners'
GROUP BY 1
"""

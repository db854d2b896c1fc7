"""DuckDB SQL stating the restaurant performance table and the win-back
shortlist, over views named after the input tables."""

from winback.operators.details_sql import REVIEW_SENTIMENT_SQL
from winback.operators.features_sql import CUSTOMER_SEGMENTATION_SQL
from winback.plans.reports_sql import ORDERS_CTE, REVIEWS_CTE, decimal_mean

PERIOD_SQL = {
    "pre": "order_timestamp < TIMESTAMP '2025-06-01 00:00:00'",
    "recovery": "crisis_phase = 'Recovery'",
}


def _order_figures(p: str) -> str:
    live = f"{p} AND NOT cancelled"
    delivered = f"{live} AND delivered"
    return f"""
  count(*) FILTER (WHERE {p}) AS n_orders_{p},
  count(*) FILTER (WHERE {live}) AS n_live_orders_{p},
  coalesce(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) FILTER (WHERE {live}) AS DOUBLE), 0.0)
    AS revenue_{p},
  100.0 * count(*) FILTER (WHERE {p} AND cancelled) / nullif(count(*) FILTER (WHERE {p}), 0)
    AS cancel_pct_{p},
  100.0 * count(*) FILTER (WHERE {delivered} AND slack >= 0)
    / nullif(count(*) FILTER (WHERE {delivered}), 0) AS sla_pct_{p},
  avg(slack) FILTER (WHERE {delivered}) AS mean_slack_{p}"""


def _review_figures(p: str) -> str:
    negative = f"{REVIEW_SENTIMENT_SQL.format(t='review_text')} = -1"
    return f"""
  count(*) FILTER (WHERE {p}) AS n_reviews_{p},
  {decimal_mean('rating', p)} AS rating_{p},
  {decimal_mean('sentiment_score', p)} AS sentiment_score_{p},
  100.0 * count(*) FILTER (WHERE {p} AND {negative}) / nullif(count(*) FILTER (WHERE {p}), 0)
    AS negative_review_pct_{p}"""


RESTAURANT_PERFORMANCE_SQL = f"""
WITH {ORDERS_CTE}, {REVIEWS_CTE},
ot AS (SELECT *, {PERIOD_SQL['pre']} AS pre, {PERIOD_SQL['recovery']} AS recovery FROM od),
pairs AS (SELECT restaurant_id, customer_id,
            count(*) FILTER (WHERE pre AND NOT cancelled) AS live_pre,
            count(*) FILTER (WHERE recovery AND NOT cancelled) AS live_recovery
          FROM ot GROUP BY 1, 2),
pc AS (SELECT restaurant_id,
         count(*) FILTER (WHERE live_pre > 0) AS n_customers_pre,
         count(*) FILTER (WHERE live_recovery > 0) AS n_customers_recovery,
         count(*) FILTER (WHERE live_pre >= 2) AS n_repeat_customers_pre,
         count(*) FILTER (WHERE live_pre > 0 AND live_recovery > 0) AS n_retained
       FROM pairs GROUP BY 1),
oo AS (SELECT restaurant_id, {_order_figures('pre')}, {_order_figures('recovery')}
       FROM ot GROUP BY 1),
rr AS (SELECT restaurant_id, {_review_figures('pre')}, {_review_figures('recovery')}
       FROM (SELECT *, {PERIOD_SQL['recovery']} AS recovery FROM rv) GROUP BY 1),
dims AS (SELECT restaurant_id, restaurant_name, trim(city) AS city, cuisine_type, partner_type,
           CASE WHEN avg_prep_time_min = '<=15' THEN 1 WHEN avg_prep_time_min = '16-25' THEN 2
                WHEN avg_prep_time_min = '26-40' THEN 3 WHEN avg_prep_time_min = '>40' THEN 4
                ELSE 0 END AS prep_time_level,
           CASE WHEN is_active = 'Y' THEN 1 ELSE 0 END AS is_active
         FROM dim_restaurant)
SELECT coalesce(dims.restaurant_id, oo.restaurant_id) AS restaurant_id,
  restaurant_name, city, cuisine_type, partner_type, prep_time_level, is_active,
  coalesce(n_orders_pre, 0) AS n_orders_pre, coalesce(n_live_orders_pre, 0) AS n_live_orders_pre,
  coalesce(n_customers_pre, 0) AS n_customers_pre,
  coalesce(n_repeat_customers_pre, 0) AS n_repeat_customers_pre,
  coalesce(revenue_pre, 0.0) AS revenue_pre, cancel_pct_pre, sla_pct_pre, mean_slack_pre,
  coalesce(n_reviews_pre, 0) AS n_reviews_pre, rating_pre, sentiment_score_pre,
  negative_review_pct_pre,
  coalesce(n_orders_recovery, 0) AS n_orders_recovery,
  coalesce(n_live_orders_recovery, 0) AS n_live_orders_recovery,
  coalesce(n_customers_recovery, 0) AS n_customers_recovery,
  coalesce(revenue_recovery, 0.0) AS revenue_recovery, cancel_pct_recovery, sla_pct_recovery,
  mean_slack_recovery,
  coalesce(n_reviews_recovery, 0) AS n_reviews_recovery, rating_recovery,
  sentiment_score_recovery, negative_review_pct_recovery,
  coalesce(n_retained, 0) AS n_retained,
  CAST(n_retained AS DOUBLE) / nullif(n_customers_pre, 0) AS retention_rate
FROM dims FULL JOIN oo ON dims.restaurant_id = oo.restaurant_id
LEFT JOIN pc ON pc.restaurant_id = coalesce(dims.restaurant_id, oo.restaurant_id)
LEFT JOIN rr ON rr.restaurant_id = coalesce(dims.restaurant_id, oo.restaurant_id)
"""

WINBACK_RESTAURANT_SHORTLIST_SQL = f"""
WITH perf AS ({RESTAURANT_PERFORMANCE_SQL}),
seg AS ({CUSTOMER_SEGMENTATION_SQL}),
lo AS (SELECT restaurant_id, customer_id, count(*) AS n, sum(CAST(total_amount AS DECIMAL(18,2))) AS v
       FROM (SELECT DISTINCT * FROM fact_orders)
       WHERE order_timestamp < TIMESTAMP '2025-06-01 00:00:00' AND coalesce(is_cancelled <> 'Y', true)
       GROUP BY 1, 2),
reach AS (SELECT restaurant_id, count(*) AS n_churners, sum(n) AS churner_orders_pre,
            CAST(sum(v) AS DOUBLE) AS churner_revenue_pre
          FROM lo WHERE customer_id IN (SELECT customer_id FROM seg
                                        WHERE segmentation_level_2 = 'Mid-Value Crisis Churners')
          GROUP BY 1),
p AS (SELECT *, lower(trim(city)) AS ck FROM perf),
med AS (SELECT ck, median(rating_recovery) AS city_median_rating_recovery,
          median(sla_pct_recovery) AS city_median_sla_pct_recovery
        FROM p WHERE ck IS NOT NULL GROUP BY 1),
ranked AS (
  SELECT p.*, reach.n_churners, reach.churner_orders_pre, reach.churner_revenue_pre,
    med.city_median_rating_recovery, med.city_median_sla_pct_recovery,
    row_number() OVER (PARTITION BY p.ck ORDER BY reach.n_churners DESC,
                       p.rating_recovery DESC, p.restaurant_id) AS rank
  FROM p JOIN reach ON p.restaurant_id = reach.restaurant_id JOIN med ON p.ck = med.ck
  WHERE p.is_active = 1 AND p.rating_recovery >= med.city_median_rating_recovery
    AND p.sla_pct_recovery >= med.city_median_sla_pct_recovery)
SELECT city, rank, restaurant_id, restaurant_name, cuisine_type, partner_type, n_churners,
  churner_orders_pre, churner_revenue_pre, rating_pre, rating_recovery,
  city_median_rating_recovery, sla_pct_recovery, city_median_sla_pct_recovery
FROM ranked WHERE rank <= 5
"""

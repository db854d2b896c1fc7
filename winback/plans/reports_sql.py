"""DuckDB SQL stating the reports' results, over views named after the input tables."""

from winback.operators.details_sql import (
    DELIVERY_SENTIMENT_SQL,
    FOOD_SENTIMENT_SQL,
    NEGATIVE_TEXT_SQL,
    PHASE_SQL,
    SERVICE_SENTIMENT_SQL,
)

ORDERS_CTE = f"""
o AS (SELECT *, {PHASE_SQL.format(ts='order_timestamp')} AS crisis_phase,
        coalesce(is_cancelled = 'Y', false) AS cancelled
      FROM (SELECT DISTINCT * FROM fact_orders)),
od AS (SELECT o.*, p.order_id IS NOT NULL AS delivered,
         p.actual_delivery_time_mins, p.expected_delivery_time_mins,
         p.expected_delivery_time_mins - p.actual_delivery_time_mins AS slack
       FROM o LEFT JOIN fact_delivery_performance p ON o.order_id = p.order_id)
"""

_KPIS = """
  count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers,
  CAST(sum(CAST(total_amount AS DECIMAL(18,2))) FILTER (WHERE NOT cancelled) AS DOUBLE) AS revenue,
  100.0 * count(*) FILTER (WHERE cancelled) / count(*) AS cancel_pct,
  100.0 * count(*) FILTER (WHERE NOT cancelled AND delivered AND slack >= 0)
    / nullif(count(*) FILTER (WHERE NOT cancelled AND delivered), 0) AS sla_pct
"""

PHASE_ORDER_COUNTS_SQL = f"""
WITH {ORDERS_CTE}
SELECT crisis_phase, count(*) AS n_orders FROM o GROUP BY 1
"""

MONTHLY_KPIS_SQL = f"""
WITH {ORDERS_CTE}
SELECT CAST(date_trunc('month', order_timestamp) AS DATE) AS month, {_KPIS}
FROM od GROUP BY 1
"""

PHASE_KPIS_SQL = f"""
WITH {ORDERS_CTE}
SELECT crisis_phase, {_KPIS} FROM od GROUP BY 1
"""

BASELINE_GAP_SQL = f"""
WITH m AS ({MONTHLY_KPIS_SQL}),
b AS (SELECT avg(n_orders) AS bo, avg(revenue) AS br, avg(sla_pct) AS bs
      FROM m WHERE month < DATE '2025-06-01')
SELECT month, n_orders, n_orders - b.bo AS orders_gap, revenue - b.br AS revenue_gap,
  sla_pct - b.bs AS sla_gap
FROM m, b
"""

DELIVERY_PERFORMANCE_SQL = f"""
WITH {ORDERS_CTE}
SELECT crisis_phase, count(*) AS n_deliveries,
  avg(actual_delivery_time_mins) AS mean_actual_mins,
  avg(expected_delivery_time_mins) AS mean_expected_mins, avg(slack) AS mean_slack_mins
FROM od WHERE NOT cancelled AND delivered GROUP BY 1
"""

CANCELLATION_BY_PAYMENT_PHASE_SQL = f"""
WITH {ORDERS_CTE}
SELECT crisis_phase, CASE WHEN is_cod = 'Y' THEN 1 ELSE 0 END AS is_cod,
  count(*) AS n_orders, count(*) FILTER (WHERE cancelled) AS n_cancelled,
  100.0 * count(*) FILTER (WHERE cancelled) / count(*) AS cancel_pct
FROM o GROUP BY 1, 2
"""

ORDER_HOUR_PROFILE_SQL = f"""
WITH {ORDERS_CTE},
h AS (SELECT crisis_phase, CAST(hour(order_timestamp) AS INTEGER) AS order_hour,
        count(*) AS n_orders, count(*) FILTER (WHERE cancelled) AS c
      FROM o GROUP BY 1, 2)
SELECT crisis_phase, order_hour, n_orders,
  100.0 * n_orders / sum(n_orders) OVER (PARTITION BY crisis_phase) AS pct_of_phase,
  100.0 * c / n_orders AS cancel_pct
FROM h
"""

COURIER_SLA_BY_PHASE_SQL = f"""
WITH {ORDERS_CTE},
c AS (SELECT delivery_partner_id, crisis_phase, count(*) AS n_deliveries,
        avg(slack) AS mean_slack_mins,
        100.0 * count(*) FILTER (WHERE slack >= 0) / count(*) AS sla_pct
      FROM od WHERE NOT cancelled AND delivered AND delivery_partner_id IS NOT NULL
      GROUP BY 1, 2)
SELECT c.delivery_partner_id, c.crisis_phase, d.vehicle_type, c.n_deliveries,
  c.mean_slack_mins, c.sla_pct
FROM c LEFT JOIN dim_delivery_partner d ON c.delivery_partner_id = d.delivery_partner_id
"""
COURIER_VEHICLE_SLA_SQL = f"""
WITH {ORDERS_CTE},
v AS (SELECT DISTINCT delivery_partner_id, vehicle_type FROM dim_delivery_partner)
SELECT v.vehicle_type, od.crisis_phase, count(*) AS n_deliveries,
  avg(od.slack) AS mean_slack_mins,
  100.0 * count(*) FILTER (WHERE od.slack >= 0) / count(*) AS sla_pct
FROM od LEFT JOIN v ON od.delivery_partner_id = v.delivery_partner_id
WHERE NOT od.cancelled AND od.delivered AND od.delivery_partner_id IS NOT NULL
GROUP BY 1, 2
"""


REVIEWS_CTE = f"""
rv AS (
  SELECT fr.*, o.crisis_phase, o.cancelled, o.order_timestamp < TIMESTAMP '2025-06-01 00:00:00' AS pre,
    {FOOD_SENTIMENT_SQL.format(t='fr.review_text')} AS food_sentiment,
    {DELIVERY_SENTIMENT_SQL.format(t='fr.review_text')} AS delivery_sentiment,
    {SERVICE_SENTIMENT_SQL.format(t='fr.review_text')} AS service_sentiment
  FROM fact_ratings fr JOIN o ON fr.order_id = o.order_id AND fr.customer_id = o.customer_id
    AND fr.restaurant_id = o.restaurant_id)
"""


def decimal_mean(expr: str, cond: str = "true") -> str:
    return (f"CAST(sum(CAST({expr} AS DECIMAL(18,6))) FILTER (WHERE {cond}) AS DOUBLE)"
            f" / nullif(count({expr}) FILTER (WHERE {cond}), 0)")


RESTAURANT_RATING_CHANGE_SQL = f"""
WITH {ORDERS_CTE}, {REVIEWS_CTE},
r AS (SELECT restaurant_id, {decimal_mean('rating', 'pre')} AS rating_pre,
        {decimal_mean('rating', 'NOT pre')} AS rating_post
      FROM rv WHERE rating IS NOT NULL GROUP BY 1)
SELECT restaurant_id, rating_pre, rating_post, rating_post - rating_pre AS change,
  CAST(dense_rank() OVER (ORDER BY rating_post DESC NULLS LAST) AS INTEGER) AS rank
FROM r
"""

CUISINE_RATING_CHANGE_SQL = f"""
WITH {ORDERS_CTE}, {REVIEWS_CTE},
r AS (SELECT d.cuisine_type, count(*) AS n_ratings, {decimal_mean('rating', 'pre')} AS rating_pre,
        {decimal_mean('rating', 'NOT pre')} AS rating_post
      FROM rv LEFT JOIN dim_restaurant d ON rv.restaurant_id = d.restaurant_id
      WHERE rating IS NOT NULL GROUP BY 1)
SELECT cuisine_type, n_ratings, rating_pre, rating_post, rating_post - rating_pre AS change FROM r
"""

COMPLAINT_MIX_BY_PHASE_SQL = f"""
WITH {ORDERS_CTE}, {REVIEWS_CTE},
c AS (SELECT crisis_phase, count(*) AS n_reviews,
        count(*) FILTER (WHERE food_sentiment = -1) AS n_food,
        count(*) FILTER (WHERE delivery_sentiment = -1) AS n_delivery,
        count(*) FILTER (WHERE service_sentiment = -1) AS n_service
      FROM rv GROUP BY 1)
SELECT *, 100.0 * n_food / n_reviews AS food_pct, 100.0 * n_delivery / n_reviews AS delivery_pct,
  100.0 * n_service / n_reviews AS service_pct FROM c
"""

RATING_BY_DELIVERY_PUNCTUALITY_SQL = f"""
WITH {ORDERS_CTE},
fr AS (SELECT DISTINCT * FROM fact_ratings)
SELECT o.crisis_phase,
  p.expected_delivery_time_mins - p.actual_delivery_time_mins >= 0 AS on_time,
  count(*) AS n_reviews, {decimal_mean('fr.rating')} AS mean_rating,
  {decimal_mean('fr.sentiment_score')} AS mean_sentiment_score
FROM fr JOIN o ON fr.order_id = o.order_id AND fr.customer_id = o.customer_id
  AND fr.restaurant_id = o.restaurant_id
JOIN fact_delivery_performance p ON o.order_id = p.order_id
WHERE NOT o.cancelled
GROUP BY 1, 2
"""

SENTIMENT_MONITOR_SQL = f"""
SELECT CAST(review_timestamp AS DATE) AS day, count(*) AS n_reviews,
  {decimal_mean('rating')} AS mean_rating, {decimal_mean('sentiment_score')} AS mean_sentiment_score,
  count(*) FILTER (WHERE {NEGATIVE_TEXT_SQL.format(t='review_text')}) AS n_negative
FROM fact_ratings WHERE review_timestamp IS NOT NULL GROUP BY 1
"""

RESTAURANT_RATING_MONITOR_SQL = f"""
SELECT restaurant_id, CAST(review_timestamp AS DATE) AS day, count(*) AS n_reviews,
  {decimal_mean('rating')} AS mean_rating,
  count(*) FILTER (WHERE {NEGATIVE_TEXT_SQL.format(t='review_text')}) AS n_negative
FROM fact_ratings WHERE review_timestamp IS NOT NULL AND restaurant_id IS NOT NULL GROUP BY 1, 2
"""

TOP_COMPLAINTS_SQL = f"""
SELECT review_text, count(*) AS n_rows FROM fact_ratings
WHERE {NEGATIVE_TEXT_SQL.format(t='review_text')}
GROUP BY 1 ORDER BY n_rows DESC, review_text ASC LIMIT 10
"""

RESTAURANT_VALUE_RANKING_SQL = f"""
WITH {ORDERS_CTE},
r AS (SELECT restaurant_id,
        coalesce(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) FILTER (
          WHERE NOT cancelled AND order_timestamp < TIMESTAMP '2025-06-01 00:00:00') AS DOUBLE), 0) AS revenue_pre,
        coalesce(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) FILTER (
          WHERE NOT cancelled AND order_timestamp >= TIMESTAMP '2025-06-01 00:00:00') AS DOUBLE), 0) AS revenue_post
      FROM o GROUP BY 1)
SELECT restaurant_id, revenue_pre, revenue_post,
  CASE WHEN revenue_pre <> 0 THEN 100.0 * revenue_post / revenue_pre END AS retained_pct
FROM r ORDER BY revenue_post DESC, restaurant_id ASC LIMIT 20
"""

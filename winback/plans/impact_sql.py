"""DuckDB SQL stating how long customers stay away and what late deliveries change."""

from winback.operators.details_sql import PHASE_SQL

_LIVE = f"""
live AS (SELECT *, {PHASE_SQL.format(ts='order_timestamp')} AS crisis_phase
         FROM (SELECT DISTINCT * FROM fact_orders) WHERE is_cancelled IS DISTINCT FROM 'Y')
"""

RETURN_TIME_CURVES_SQL = f"""
WITH {_LIVE}, waits AS (
  SELECT *, lead(order_timestamp) OVER (PARTITION BY customer_id ORDER BY order_timestamp, order_id) AS next_at
  FROM live WHERE order_timestamp < TIMESTAMP '2025-10-01'
), measured AS (
  SELECT crisis_phase, next_at IS NOT NULL AS ended,
    CASE WHEN p.order_id IS NULL THEN 'unknown'
         WHEN expected_delivery_time_mins >= actual_delivery_time_mins THEN 'on time' ELSE 'late' END AS delivery,
    CAST(floor(epoch(coalesce(next_at, TIMESTAMP '2025-10-01') - order_timestamp) / 86400) AS INT) AS days
  FROM waits w LEFT JOIN fact_delivery_performance p ON p.order_id = w.order_id
), steps AS (
  SELECT e.crisis_phase, e.delivery, e.days AS day, e.n_returned,
    (SELECT count(*) FROM measured m
     WHERE m.crisis_phase = e.crisis_phase AND m.delivery = e.delivery AND m.days >= e.days) AS n_waiting
  FROM (SELECT crisis_phase, delivery, days, count(*) AS n_returned FROM measured WHERE ended GROUP BY ALL) e
)
SELECT crisis_phase, delivery, day, n_waiting, n_returned,
  product(1 - n_returned / n_waiting) OVER (PARTITION BY crisis_phase, delivery ORDER BY day) AS away_share
FROM steps
"""

LATE_DELIVERY_EFFECT_SQL = f"""
WITH {_LIVE}, compared AS (
  SELECT a.crisis_phase, date_trunc('month', a.order_timestamp) AS month, coalesce(r.city, '') AS city,
    actual_delivery_time_mins > expected_delivery_time_mins AS late,
    (SELECT count(*) FROM live b WHERE b.customer_id = a.customer_id AND b.order_timestamp < a.order_timestamp
       AND b.order_timestamp >= a.order_timestamp - INTERVAL 720 HOUR) AS n_before,
    EXISTS (SELECT 1 FROM live b WHERE b.customer_id = a.customer_id AND b.order_timestamp > a.order_timestamp
       AND b.order_timestamp <= a.order_timestamp + INTERVAL 720 HOUR) AS returned
  FROM live a JOIN fact_delivery_performance p ON p.order_id = a.order_id
    LEFT JOIN dim_restaurant r ON r.restaurant_id = a.restaurant_id
  WHERE a.order_timestamp < TIMESTAMP '2025-09-01'
), punctual AS (
  SELECT crisis_phase, month, city, n_before, count(*) AS n, avg(CAST(returned AS INT)) AS share
  FROM compared WHERE NOT late GROUP BY ALL
), matched AS (
  SELECT l.crisis_phase, l.returned, p.share
  FROM compared l LEFT JOIN punctual p USING (crisis_phase, month, city, n_before) WHERE l.late
), like_orders AS (
  SELECT crisis_phase, sum(n) AS n FROM punctual
  SEMI JOIN (SELECT * FROM compared WHERE late) USING (crisis_phase, month, city, n_before) GROUP BY 1
)
SELECT m.crisis_phase, count(*) AS n_late, count(share) AS n_matched, coalesce(any_value(o.n), 0) AS n_on_time,
  100 * avg(CAST(returned AS INT)) FILTER (WHERE share IS NOT NULL) AS late_return_pct,
  100 * avg(share) AS like_return_pct, late_return_pct - like_return_pct AS effect
FROM matched m LEFT JOIN like_orders o ON o.crisis_phase = m.crisis_phase GROUP BY 1
"""

DELAY_BY_RESTAURANT_LOAD_SQL = f"""
WITH {_LIVE}, placed AS (
  SELECT l.*, expected_delivery_time_mins - actual_delivery_time_mins AS slack,
    order_timestamp + to_minutes(CAST(actual_delivery_time_mins AS BIGINT)) AS done_at
  FROM live l JOIN fact_delivery_performance p ON p.order_id = l.order_id
), loads AS (
  SELECT a.*, (SELECT count(*) FROM placed b WHERE b.restaurant_id = a.restaurant_id AND b.order_id <> a.order_id
                 AND b.order_timestamp <= a.order_timestamp AND b.done_at > a.order_timestamp) AS n_open
  FROM placed a
)
SELECT crisis_phase, n_open, count(*) AS n_orders, count(DISTINCT restaurant_id) AS n_restaurants,
  avg(slack) AS mean_slack_mins, 100.0 * count(*) FILTER (WHERE slack >= 0) / count(*) AS on_time_pct
FROM loads GROUP BY ALL
"""

REVENUE_RESTATEMENT_SQL = """
WITH feed AS (SELECT DISTINCT * FROM fact_orders),
versions AS (
  SELECT order_id, order_timestamp, total_amount, is_cancelled, order_timestamp AS dated, -1 AS update_id FROM feed
  UNION ALL
  SELECT order_id, order_timestamp, total_amount, is_cancelled, updated_at, update_id FROM fact_order_updates
), now AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY dated DESC, update_id DESC) = 1
), amounts AS (
  SELECT CAST(date_trunc('month', n.order_timestamp) AS DATE) AS month, t.order_id IS NOT NULL AS known,
    CASE WHEN t.order_id IS NOT NULL AND t.is_cancelled IS DISTINCT FROM 'Y' THEN CAST(t.total_amount AS DECIMAL(18, 2)) END AS recorded,
    CASE WHEN n.is_cancelled IS DISTINCT FROM 'Y' THEN CAST(n.total_amount AS DECIMAL(18, 2)) END AS current_amount,
    t.total_amount IS DISTINCT FROM n.total_amount AS other_amount
  FROM now n LEFT JOIN feed t ON t.order_id = n.order_id
)
SELECT month, count(*) AS n_orders,
  count(*) FILTER (WHERE NOT known OR other_amount OR (recorded IS NULL) <> (current_amount IS NULL)) AS n_changed,
  coalesce(sum(recorded), 0) AS revenue_recorded,
  coalesce(sum(recorded) FILTER (WHERE current_amount IS NULL), 0) AS cancelled_later,
  coalesce(sum(current_amount - recorded), 0) AS amount_change,
  coalesce(sum(current_amount) FILTER (WHERE recorded IS NULL), 0) AS added_later,
  coalesce(sum(current_amount), 0) AS revenue_now
FROM amounts GROUP BY 1
"""

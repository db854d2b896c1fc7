"""DuckDB SQL stating the per-row projections' results."""

from winback.operators.details_sql import (
    DELIVERY_SENTIMENT_SQL,
    FOOD_SENTIMENT_SQL,
    PHASE_SQL,
    PRE_SQL,
    REVIEW_SENTIMENT_SQL,
    SERVICE_SENTIMENT_SQL,
)

CRISIS_PHASE_SQL = (f"SELECT order_id, order_timestamp, {PHASE_SQL.format(ts='order_timestamp')} "
                    "AS crisis_phase FROM (SELECT DISTINCT * FROM fact_orders)")
PRE_CRISIS_FLAG_SQL = (f"SELECT order_id, {PRE_SQL.format(ts='order_timestamp')} AS pre_crisis "
                       "FROM (SELECT DISTINCT * FROM fact_orders)")
DISTINCT_ORDERS_SQL = "SELECT DISTINCT * FROM fact_orders"
DELIVERY_SLACK_SQL = ("SELECT order_id, actual_delivery_time_mins, expected_delivery_time_mins, "
                      "expected_delivery_time_mins - actual_delivery_time_mins AS delayed_delivery_mins "
                      "FROM fact_delivery_performance")
PREP_TIME_LEVEL_SQL = """
SELECT restaurant_id, avg_prep_time_min,
  CASE WHEN avg_prep_time_min = '<=15' THEN 1 WHEN avg_prep_time_min = '16-25' THEN 2
       WHEN avg_prep_time_min = '26-40' THEN 3 WHEN avg_prep_time_min = '>40' THEN 4 ELSE 0 END
    AS prep_time_level
FROM dim_restaurant
"""


def _scored(name: str, expr: str) -> str:
    return (f"SELECT order_id, customer_id, restaurant_id, review_text, "
            f"CAST({expr.format(t='review_text')} AS INTEGER) AS {name} FROM fact_ratings")


REVIEW_SENTIMENT_QUERY_SQL = _scored("review_sentiment", REVIEW_SENTIMENT_SQL)
FOOD_SENTIMENT_QUERY_SQL = _scored("food_sentiment", FOOD_SENTIMENT_SQL)
DELIVERY_SENTIMENT_QUERY_SQL = _scored("delivery_sentiment", DELIVERY_SENTIMENT_SQL)
SERVICE_SENTIMENT_QUERY_SQL = _scored("service_sentiment", SERVICE_SENTIMENT_SQL)

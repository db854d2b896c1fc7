"""DuckDB SQL stating the episodes of food-safety complaints."""

SAFETY_COMPLAINT_EPISODES_SQL = """
WITH complaints AS (
  SELECT DISTINCT * FROM fact_ratings
  WHERE review_text IN ('Food safety issue', 'Terrible hygiene')
    AND restaurant_id IS NOT NULL AND review_timestamp IS NOT NULL
), steps AS (
  SELECT *, review_timestamp - LAG(review_timestamp) OVER w < INTERVAL 7 DAY AS goes_on
  FROM complaints WINDOW w AS (PARTITION BY restaurant_id ORDER BY review_timestamp)
), numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (
    PARTITION BY restaurant_id ORDER BY review_timestamp ROWS UNBOUNDED PRECEDING) AS episode
  FROM steps
)
SELECT restaurant_id, MIN(review_timestamp) AS started_at, MAX(review_timestamp) AS last_at,
  COUNT(*) AS n_complaints, COUNT(DISTINCT customer_id) AS n_customers
FROM numbered GROUP BY restaurant_id, episode
"""

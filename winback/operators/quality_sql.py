"""DuckDB SQL stating the audits' results, over views named after the input tables."""

from winback.functions.prep import PREP_BANDS
from winback.functions.sentiment import VOCABULARY
from winback.operators.details_sql import REVIEW_SENTIMENT_SQL, sql_list
from winback.sources.schemas import ALL_TABLES

_KEYED = [s for s in ALL_TABLES if s.primary_key]
_PREP = sql_list(b for b, _ in PREP_BANDS)

PRIMARY_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, {s.primary_key} AS key_value, count(*) AS n_rows "
    f"FROM {s.name} GROUP BY {s.primary_key} "
    f"HAVING count(*) >= 2 OR {s.primary_key} IS NULL" for s in _KEYED)

NOT_NULL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {s.name}"
    for s in ALL_TABLES for c in s.required)

_DOMAINS = [
    ("fact_orders", "is_cod", "'Y', 'N'"), ("fact_orders", "is_cancelled", "'Y', 'N'"),
    ("dim_restaurant", "is_active", "'Y', 'N'"), ("dim_menu_item", "is_veg", "'Y', 'N'"),
    ("dim_delivery_partner", "is_active", "'Y', 'N'"),
    ("dim_restaurant", "avg_prep_time_min", _PREP),
    ("fact_ratings", "review_text", sql_list(VOCABULARY)),
]

CATEGORY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS column_name, {c} AS value, count(*) AS n_rows, "
    f"coalesce({c} IN ({dom}), false) AS in_domain FROM {t} GROUP BY {c}"
    for t, c, dom in _DOMAINS)

DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [f"SELECT '{s.name}' AS table_name, 'repeated_key' AS \"check\", '{s.primary_key}' AS column_name, "
     f"{s.primary_key} AS value, count(*) AS n_rows FROM {s.name} WHERE {s.primary_key} IS NOT NULL "
     f"GROUP BY {s.primary_key} HAVING count(*) >= 2" for s in _KEYED]
    + [f"SELECT '{s.name}', 'null_key', '{s.primary_key}', NULL, count(*) FROM {s.name} "
       f"WHERE {s.primary_key} IS NULL HAVING count(*) > 0" for s in _KEYED]
    + [f"SELECT '{s.name}', 'null_required', '{c}', NULL, count(*) FROM {s.name} "
       f"WHERE {c} IS NULL HAVING count(*) > 0" for s in ALL_TABLES for c in s.required]
    + [f"SELECT '{t}', 'out_of_domain', '{c}', {c}, count(*) FROM {t} "
       f"WHERE {c} IS NOT NULL AND {c} NOT IN ({dom}) GROUP BY {c}" for t, c, dom in _DOMAINS[:-1]])

YES_NO_FLAGS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, '{c}' AS column_name, {c} AS raw_value, "
    f"CASE WHEN {c} = 'Y' THEN 1 ELSE 0 END AS flag FROM {src}"
    for t, k, c, src in [
        ("fact_orders", "order_id", "is_cod", "(SELECT DISTINCT * FROM fact_orders)"),
        ("fact_orders", "order_id", "is_cancelled", "(SELECT DISTINCT * FROM fact_orders)"),
        ("dim_restaurant", "restaurant_id", "is_active", "dim_restaurant"),
        ("dim_menu_item", "menu_item_id", "is_veg", "dim_menu_item"),
        ("dim_delivery_partner", "delivery_partner_id", "is_active", "dim_delivery_partner"),
    ])

UNMATCHED_REVIEW_TEXTS_SQL = f"""
SELECT review_text, count(*) AS n_rows FROM fact_ratings
WHERE review_text IS NOT NULL AND NOT ({REVIEW_SENTIMENT_SQL.format(t='review_text')}) IS NOT NULL
GROUP BY 1
"""

"""Data-quality audits.

The source database enforced keys and NOT NULL on write; here those
constraints become queries that report the rows breaking them, together with
profiles of the coded text columns whose stray values the flag, band and
phrase mappings would otherwise absorb silently.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.functions.flags import FLAG_COLUMNS, FLAG_DOMAIN, yes_no
from winback.functions.prep import PREP_BANDS
from winback.functions.sentiment import VOCABULARY, in_vocabulary
from winback.operators.prepare import distinct_orders
from winback.sources import schemas
from winback.sources.readers import Tables

PREP_DOMAIN = tuple(b for b, _ in PREP_BANDS)

# (table, column, allowed values) profiled by the category audit.
CATEGORY_DOMAINS = (
    ("fact_orders", "is_cod", FLAG_DOMAIN),
    ("fact_orders", "is_cancelled", FLAG_DOMAIN),
    ("dim_restaurant", "is_active", FLAG_DOMAIN),
    ("dim_menu_item", "is_veg", FLAG_DOMAIN),
    ("dim_delivery_partner", "is_active", FLAG_DOMAIN),
    ("dim_restaurant", "avg_prep_time_min", PREP_DOMAIN),
    ("fact_ratings", "review_text", VOCABULARY),
)

# Coded columns whose out-of-domain values the quality report lists.
REPORTED_DOMAINS = CATEGORY_DOMAINS[:-1]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def primary_key_audit(t: Tables) -> DataFrame:
    """Key values on two or more rows, and one row per table for NULL keys."""
    tables = t.by_name()
    parts = []
    for spec in schemas.ALL_TABLES:
        if spec.primary_key is None:
            continue
        key = F.col(spec.primary_key)
        counted = (tables[spec.name].groupBy(key.alias("key_value"))
                   .agg(F.count(F.lit(1)).alias("n_rows")))
        parts.append(counted.where((F.col("n_rows") >= 2) | F.col("key_value").isNull())
                     .select(F.lit(spec.name).alias("table_name"), "key_value", "n_rows"))
    return _union(parts)


def not_null_audit(t: Tables) -> DataFrame:
    """NULL count of every NOT NULL column, 0 included; one aggregate pass per table."""
    tables = t.by_name()
    parts = []
    for spec in schemas.ALL_TABLES:
        if not spec.required:
            continue
        counts = tables[spec.name].agg(*[
            F.count_if(F.col(c).isNull()).alias(c) for c in spec.required])
        parts.append(counts.unpivot([], list(spec.required), "column_name", "n_null")
                     .select(F.lit(spec.name).alias("table_name"), "column_name", "n_null"))
    return _union(parts)


def category_audit(t: Tables) -> DataFrame:
    """Every distinct value of each coded column with its row count and whether it is
    exactly in the allowed domain (NULL never is)."""
    tables = t.by_name()
    parts = []
    for table, column, domain in CATEGORY_DOMAINS:
        parts.append(tables[table].groupBy(F.col(column).alias("value"))
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(f"{table}.{column}").alias("column_name"), "value", "n_rows",
                             F.coalesce(F.col("value").isin(*domain), F.lit(False))
                             .alias("in_domain")))
    return _union(parts)


def _repaired(value: Column, domain: tuple[str, ...]) -> Column:
    """The allowed value that `value` is a variant of in blanks, signs or case; NULL if there is none."""
    plain = lambda text: F.translate(F.regexp_replace(text, r"[^\p{L}\p{N}<>=-]", ""), ascii_uppercase, ascii_lowercase)
    known = {text: text for text in domain} | ({"Yes": "Y", "No": "N"} if set(domain) == {"Y", "N"} else {})
    return F.coalesce(*(F.when(plain(value) == plain(F.lit(text)), F.lit(to)) for text, to in known.items()))


def standardized(t: Tables) -> dict[str, DataFrame]:
    """The tables with coded columns, each value repaired where it is a variant of an allowed one."""
    out = {table: t.by_name()[table] for table, _, _ in CATEGORY_DOMAINS}
    for table, column, domain in CATEGORY_DOMAINS:
        out[table] = out[table].withColumn(column, F.coalesce(_repaired(F.col(column), domain), F.col(column)))
    return out


def category_repairs(t: Tables) -> DataFrame:
    """Every value outside its column's allowed ones, what it is repaired to, and its rows."""
    odd = category_audit(t).where(~F.col("in_domain") & F.col("value").isNotNull())
    repaired = F.coalesce(*(F.when(F.col("column_name") == f"{table}.{column}", _repaired(F.col("value"), domain))
                            for table, column, domain in CATEGORY_DOMAINS))
    return odd.select("column_name", "value", repaired.alias("repaired_value"), "n_rows")


def data_quality_report(t: Tables) -> DataFrame:
    """All findings in one table: repeated and NULL keys, NULLs in required columns
    and coded values outside their domain."""
    tables = t.by_name()
    parts = []
    for spec in schemas.ALL_TABLES:
        if spec.primary_key is None:
            continue
        counted = (tables[spec.name].groupBy(F.col(spec.primary_key).alias("value"))
                   .agg(F.count(F.lit(1)).alias("n_rows")))
        parts.append(counted.where(F.col("value").isNotNull() & (F.col("n_rows") >= 2))
                     .select(F.lit(spec.name).alias("table_name"),
                             F.lit("repeated_key").alias("check"),
                             F.lit(spec.primary_key).alias("column_name"), "value", "n_rows"))
        parts.append(counted.where(F.col("value").isNull())
                     .select(F.lit(spec.name).alias("table_name"),
                             F.lit("null_key").alias("check"),
                             F.lit(spec.primary_key).alias("column_name"), "value", "n_rows"))
    nulls = not_null_audit(t).where(F.col("n_null") > 0)
    parts.append(nulls.select("table_name", F.lit("null_required").alias("check"), "column_name",
                              F.lit(None).cast("string").alias("value"),
                              F.col("n_null").alias("n_rows")))
    for table, column, domain in REPORTED_DOMAINS:
        c = F.col(column)
        parts.append(tables[table].where(c.isNotNull() & ~c.isin(*domain))
                     .groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(table).alias("table_name"),
                             F.lit("out_of_domain").alias("check"),
                             F.lit(column).alias("column_name"), "value", "n_rows"))
    return _union(parts)


def yes_no_flags(t: Tables) -> DataFrame:
    """Each raw Y/N flag beside its 1/0 value, per distinct row (orders deduplicated)."""
    tables = t.by_name()
    tables["fact_orders"] = distinct_orders(t.orders)
    return _union([
        tables[table].select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                             F.lit(column).alias("column_name"),
                             F.col(column).alias("raw_value"), yes_no(column).alias("flag"))
        for table, key, column in FLAG_COLUMNS
    ])


def unmatched_review_texts(ratings: DataFrame) -> DataFrame:
    """Non-NULL review texts outside the phrase vocabulary, with their row counts."""
    return (ratings.where(F.col("review_text").isNotNull() & ~in_vocabulary("review_text"))
            .groupBy("review_text").agg(F.count(F.lit(1)).alias("n_rows")))

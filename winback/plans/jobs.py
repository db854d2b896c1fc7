"""End-to-end jobs: each reads the eight tables from a folder and returns a DataFrame.

Every function here takes (spark, tables_dir), where `tables_dir` holds
`<table>.parquet` for the eight input tables.  Those that depend on the crisis
dates, the scoring date or the grain also take a `RecoveryConfig`.  Jobs that
store tables put them below the session's shared folder (`spark.checkpoint.dir`),
in a subfolder named after `tables_dir`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.config import DEFAULT_CONFIG, RecoveryConfig
from winback.functions import (
    crisis_phase as phase_col,
    delivery_sentiment as delivery_sentiment_col,
    food_sentiment as food_sentiment_col,
    prep_time_level as prep_time_level_col,
    review_sentiment as review_sentiment_col,
    service_sentiment as service_sentiment_col,
)
from winback.functions.phases import pre_crisis as pre_crisis_col
from winback.operators import details as det
from winback.operators import features as feat
from winback.operators import prepare as prep
from winback.operators import quality, segments, upserts
from winback.plans import bundles, campaigns, impact, lasting_views, partners, recommendations, reports, returns, trends
from winback.session import apply_job_settings, store_dir_for
from winback.sources import exports
from winback.sources.readers import Tables, check_part_files, load_tables, table_path
from winback.sources.schemas import ALL_TABLES
from winback.sources.store import StoredTable, materialize_table
from winback.streaming.monitors import PartialResults, ReviewMonitor
from winback.streaming.safety import SafetyMonitor

def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    apply_job_settings(spark)
    return load_tables(spark, tables_dir)


def _store(spark: SparkSession, tables_dir: str) -> str:
    return store_dir_for(spark, tables_dir)


# --- projections ------------------------------------------------------------------------------

def crisis_phase(spark: SparkSession, tables_dir: str,
                 cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return prep.distinct_orders(t.orders).select(
        "order_id", "order_timestamp", phase_col("order_timestamp", cfg).alias("crisis_phase"))


def pre_crisis_flag(spark: SparkSession, tables_dir: str,
                    cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return prep.distinct_orders(t.orders).select(
        "order_id", pre_crisis_col("order_timestamp", cfg).alias("pre_crisis"))


def yes_no_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.yes_no_flags(_tables(spark, tables_dir))


def delivery_slack(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return prep.prepare_deliveries(t.deliveries).select(
        "order_id", "actual_delivery_time_mins", "expected_delivery_time_mins",
        "delayed_delivery_mins")


def prep_time_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return t.restaurants.select("restaurant_id", "avg_prep_time_min",
                                prep_time_level_col("avg_prep_time_min").alias("prep_time_level"))


def _scored_reviews(spark: SparkSession, tables_dir: str, name: str, fn) -> DataFrame:
    t = _tables(spark, tables_dir)
    return t.ratings.select("order_id", "customer_id", "restaurant_id", "review_text",
                            fn("review_text").alias(name))


def review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_reviews(spark, tables_dir, "review_sentiment", review_sentiment_col)


def food_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_reviews(spark, tables_dir, "food_sentiment", food_sentiment_col)


def delivery_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_reviews(spark, tables_dir, "delivery_sentiment", delivery_sentiment_col)


def service_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_reviews(spark, tables_dir, "service_sentiment", service_sentiment_col)


def distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.distinct_orders(_tables(spark, tables_dir).orders)


# --- joins and the wide table -----------------------------------------------------------------

def join_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return det.join_orders(t.order_items, t.orders)


def join_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return det.join_ratings(t.order_items, t.orders, t.ratings)


def join_menu_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return det.join_menu_items(t.order_items, t.orders, t.menu_items)


def join_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return det.join_customers(t.order_items, t.orders, t.customers)


def join_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return det.join_restaurants(t.order_items, t.orders, t.restaurants)


def join_delivery_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return det.join_delivery_partners(t.order_items, t.orders, t.delivery_partners)


def join_delivery_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return det.join_delivery_performance(t.order_items, t.orders, t.deliveries)


def order_details(spark: SparkSession, tables_dir: str,
                  cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """The wide table, written as a stored table and read back; lasting views over it follow."""
    t = _tables(spark, tables_dir)
    stored = StoredTable(spark, _store(spark, tables_dir), "order_details")
    details = stored.replace(det.order_details(t, cfg))
    lasting_views.follow_refresh(stored)
    return details


def materialize_order_details(spark: SparkSession, tables_dir: str,
                              cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """The stored wide table, built only if absent (refresh=False)."""
    t = _tables(spark, tables_dir)
    return materialize_table(det.order_details(t, cfg), _store(spark, tables_dir),
                             "order_details_once", refresh=False)


def missing_key_rows(spark: SparkSession, tables_dir: str,
                     cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return det.missing_key_rows(det.order_details(_tables(spark, tables_dir), cfg))


def unmatched_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return det.unmatched_order_lines(t.order_items, t.orders)


def multi_review_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return det.multi_review_orders(t.orders, t.ratings)


# --- customer features ------------------------------------------------------------------------

def _feature_group(name: str):
    def job(spark: SparkSession, tables_dir: str, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
        return feat.feature_group(_tables(spark, tables_dir), name, cfg)
    job.__name__ = name
    job.__doc__ = f"The {name} columns of the customer features."
    return job


rfm_overall = _feature_group("rfm_overall")
recency_by_period = _feature_group("recency_by_period")
frequency_by_period = _feature_group("frequency_by_period")
monetary_by_period = _feature_group("monetary_by_period")
discount_by_period = _feature_group("discount_by_period")
rating_by_period = _feature_group("rating_by_period")
sentiment_score_by_period = _feature_group("sentiment_score_by_period")
sentiment_totals_by_period = _feature_group("sentiment_totals_by_period")
prep_time_mode = _feature_group("prep_time_mode")
delivery_rating_by_period = _feature_group("delivery_rating_by_period")
delivery_sentiment_total = _feature_group("delivery_sentiment_total")
mean_delivery_slack = _feature_group("mean_delivery_slack")
sla_compliance_rate = _feature_group("sla_compliance_rate")


def customer_rfm(spark: SparkSession, tables_dir: str,
                 cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return feat.customer_rfm(_tables(spark, tables_dir), cfg)


def customer_rfm_order_grain(spark: SparkSession, tables_dir: str,
                             cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return feat.customer_rfm_order_grain(_tables(spark, tables_dir), cfg)


# --- scores and segments ----------------------------------------------------------------------

def _features(spark: SparkSession, tables_dir: str,
              cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customer features, checkpointed: the quintile step reads them several times."""
    return feat.customer_rfm(_tables(spark, tables_dir), cfg).checkpoint(eager=True)


def rfm_scores_pre(spark: SparkSession, tables_dir: str,
                   cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return segments.rfm_scores(_features(spark, tables_dir, cfg), segments.PRE_SCORES)


def rfm_scores_post(spark: SparkSession, tables_dir: str,
                    cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return segments.rfm_scores(_features(spark, tables_dir, cfg), segments.POST_SCORES)


def customer_rfm_scores(spark: SparkSession, tables_dir: str,
                        cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return segments.customer_rfm_scores(_features(spark, tables_dir, cfg))


def _segmentation(spark: SparkSession, tables_dir: str,
                  cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """The segments, checkpointed: most jobs on them read them several times."""
    scored = segments.customer_rfm_scores(_features(spark, tables_dir, cfg))
    return segments.add_segments(scored).checkpoint()


def customer_segmentation(spark: SparkSession, tables_dir: str,
                          cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every customer's features, scores and segments, written as a stored table and read back."""
    scored = segments.customer_rfm_scores(_features(spark, tables_dir, cfg))
    return StoredTable(spark, _store(spark, tables_dir), "customer_segmentation").replace(
        segments.add_segments(scored))


def segment_level_2(spark: SparkSession, tables_dir: str,
                    cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return _segmentation(spark, tables_dir, cfg).select("customer_id", "segmentation_level_2")


def segment_level_1(spark: SparkSession, tables_dir: str,
                    cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return _segmentation(spark, tables_dir, cfg).select("customer_id", "segmentation_level_2",
                                                   "segmentation_level_1")


def segment_counts(spark: SparkSession, tables_dir: str,
                   cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return segments.segment_counts(_segmentation(spark, tables_dir, cfg))


def segment_share(spark: SparkSession, tables_dir: str,
                  cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return campaigns.segment_share(segments.segment_counts(_segmentation(spark, tables_dir, cfg)))


def segment_profiles(spark: SparkSession, tables_dir: str,
                     cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return campaigns.segment_profiles(_segmentation(spark, tables_dir, cfg))


def segment_transition_matrix(spark: SparkSession, tables_dir: str,
                              cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return campaigns.segment_transition_matrix(_segmentation(spark, tables_dir, cfg))


def segment_by_acquisition_channel(spark: SparkSession, tables_dir: str,
                                   cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    segs = _segmentation(spark, tables_dir, cfg)
    return campaigns.segment_by_acquisition_channel(segs, _tables(spark, tables_dir).customers)


def segment_by_city(spark: SparkSession, tables_dir: str,
                    cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    segs = _segmentation(spark, tables_dir, cfg)
    return campaigns.segment_by_city(segs, _tables(spark, tables_dir).customers)


def campaign_targets(spark: SparkSession, tables_dir: str,
                     cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return campaigns.campaign_targets(_segmentation(spark, tables_dir, cfg))


def campaign_control_groups(spark: SparkSession, tables_dir: str, cfg: RecoveryConfig = DEFAULT_CONFIG,
                            campaign: str = "recovery", share: float = 0.1) -> DataFrame:
    return campaigns.control_groups(campaign_targets(spark, tables_dir, cfg), campaign, share)


def complaint_followup_queue(spark: SparkSession, tables_dir: str,
                             cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    segs = _segmentation(spark, tables_dir, cfg)
    return campaigns.complaint_followup_queue(segs, _tables(spark, tables_dir).ratings)


def restaurant_churn_exposure(spark: SparkSession, tables_dir: str,
                              cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    segs = _segmentation(spark, tables_dir, cfg)
    return campaigns.restaurant_churn_exposure(segs, _tables(spark, tables_dir).orders, cfg)


# --- quality ----------------------------------------------------------------------------------

def primary_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.primary_key_audit(_tables(spark, tables_dir))


def not_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.not_null_audit(_tables(spark, tables_dir))


def category_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.category_audit(_tables(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_report(_tables(spark, tables_dir))


def standardize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the tables with repaired codes, flags and phrases; returns every repair."""
    t = _tables(spark, tables_dir)
    for name, df in quality.standardized(t).items():
        StoredTable(spark, _store(spark, tables_dir) + "/standardized", name).replace(df)
    return quality.category_repairs(t)


def unmatched_review_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_review_texts(_tables(spark, tables_dir).ratings)


# --- reports ----------------------------------------------------------------------------------

def phase_order_counts(spark: SparkSession, tables_dir: str,
                       cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.phase_order_counts(_tables(spark, tables_dir).orders, cfg)


def monthly_kpis(spark: SparkSession, tables_dir: str,
                 cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.monthly_kpis(t.orders, t.deliveries, cfg)


def baseline_gap(spark: SparkSession, tables_dir: str,
                 cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.baseline_gap(reports.monthly_kpis(t.orders, t.deliveries, cfg), cfg)


def phase_kpis(spark: SparkSession, tables_dir: str,
               cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.phase_kpis(t.orders, t.deliveries, cfg)


def delivery_performance(spark: SparkSession, tables_dir: str,
                         cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.delivery_performance(t.orders, t.deliveries, cfg)


def cancellation_by_payment_phase(spark: SparkSession, tables_dir: str,
                                  cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.cancellation_by_payment_phase(_tables(spark, tables_dir).orders, cfg)


def order_hour_profile(spark: SparkSession, tables_dir: str,
                       cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.order_hour_profile(_tables(spark, tables_dir).orders, cfg)


def delivery_time_percentiles(spark: SparkSession, tables_dir: str,
                              cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.delivery_time_percentiles(t.orders, t.deliveries, cfg)


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_monthly_active_customers(_tables(spark, tables_dir).orders)


def courier_sla_by_phase(spark: SparkSession, tables_dir: str,
                         cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.courier_sla_by_phase(t.orders, t.deliveries, t.delivery_partners, cfg)



def courier_vehicle_sla(spark: SparkSession, tables_dir: str,
                        cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.courier_vehicle_sla(t.orders, t.deliveries, t.delivery_partners, cfg)

def restaurant_rating_change(spark: SparkSession, tables_dir: str,
                             cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.restaurant_rating_change(t.orders, t.ratings, cfg)


def cuisine_rating_change(spark: SparkSession, tables_dir: str,
                          cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.cuisine_rating_change(t.orders, t.ratings, t.restaurants, cfg)


def complaint_mix_by_phase(spark: SparkSession, tables_dir: str,
                           cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.complaint_mix_by_phase(t.orders, t.ratings, cfg)


def rating_by_delivery_punctuality(spark: SparkSession, tables_dir: str,
                                   cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.rating_by_delivery_punctuality(t.orders, t.ratings, t.deliveries, cfg)


def sentiment_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sentiment_monitor(_tables(spark, tables_dir).ratings)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cohort_retention(_tables(spark, tables_dir).orders)


def segment_history(spark: SparkSession, tables_dir: str, cfg: RecoveryConfig = DEFAULT_CONFIG,
                    cutoffs: tuple[date, ...] = trends.CUTOFFS) -> DataFrame:
    return trends.segment_history(_tables(spark, tables_dir), cutoffs, cfg)


def return_time_curves(spark: SparkSession, tables_dir: str, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return impact.return_time_curves(t.orders, t.deliveries, cfg=cfg)


def late_delivery_effect(spark: SparkSession, tables_dir: str, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return impact.late_delivery_effect(t.orders, t.deliveries, t.restaurants, cfg=cfg)


def delay_by_restaurant_load(spark: SparkSession, tables_dir: str, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return impact.delay_by_restaurant_load(t.orders, t.deliveries, cfg)


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What later cancellations, refunds and corrections did to each month's revenue; merges the updates first."""
    return impact.revenue_restatement(_tables(spark, tables_dir).orders, order_updates_merge(spark, tables_dir))


def dishes_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return bundles.dishes_ordered_together(t.orders, t.order_items, t.menu_items)


def orders_without_crisis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return impact.orders_without_crisis(t.orders, t.restaurants)


def orders_forecast_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How near the forecast of `orders_without_crisis` came in the last month before the crisis."""
    return impact.forecast_quality(orders_without_crisis(spark, tables_dir))


def delivery_outage_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return trends.delivery_outage_days(t.orders, t.deliveries, t.restaurants)


def dish_complaints(spark: SparkSession, tables_dir: str,
                    cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return trends.dish_complaints(t.orders, t.order_items, t.ratings, t.menu_items, cfg)


def top_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_complaints(_tables(spark, tables_dir).ratings, 10)


def restaurant_value_ranking(spark: SparkSession, tables_dir: str,
                             cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.restaurant_value_ranking(_tables(spark, tables_dir).orders, 20, cfg)


# --- customers to come back -------------------------------------------------------------------

def next_month_return_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's chance of ordering next month; the fitted model is stored."""
    return returns.next_month_returns(_tables(spark, tables_dir),
                                      StoredTable(spark, _store(spark, tables_dir), "return_model"))


def next_month_return_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How near those chances came to what the customers did."""
    return returns.return_quality(next_month_return_model(spark, tables_dir))


def personal_restaurant_recommendations(spark: SparkSession, tables_dir: str,
                                        cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Five restaurants to try for every customer who can be won back."""
    t = _tables(spark, tables_dir)
    return recommendations.personal_recommendations(
        _segmentation(spark, tables_dir, cfg), t.orders, t.restaurants, segments.RECOVERABLE)


# --- restaurant partnerships ------------------------------------------------------------------

def restaurant_performance(spark: SparkSession, tables_dir: str,
                           cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    return partners.restaurant_performance(t.orders, t.ratings, t.deliveries, t.restaurants, cfg)


def partnership_retention_model(spark: SparkSession, tables_dir: str,
                                cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Restaurants ranked by the retained value the model predicts for them.

    The restaurant table is checkpointed first: the fit reads it several times
    and must not recompute the fact aggregates on each pass.
    """
    t = _tables(spark, tables_dir)
    perf = partners.restaurant_performance(t.orders, t.ratings, t.deliveries, t.restaurants, cfg)
    return partners.partnership_retention_model(perf.checkpoint(eager=True))


def winback_restaurant_shortlist(spark: SparkSession, tables_dir: str,
                                 cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    pairs = partners.restaurant_customer_pairs(t.orders, t.deliveries, cfg).checkpoint()
    perf = partners.restaurant_performance(t.orders, t.ratings, t.deliveries, t.restaurants, cfg, pairs)
    return partners.winback_restaurant_shortlist(_segmentation(spark, tables_dir, cfg), perf, pairs)


# --- loads, stores, exports, upserts, streams -------------------------------------------------

def load_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed read of the eight tables, each stored as a typed table; row counts."""
    t = _tables(spark, tables_dir)
    for spec in ALL_TABLES:
        check_part_files(spark, table_path(tables_dir, spec.name), spec.name)
    root = _store(spark, tables_dir) + "/raw"
    parts = []
    for name, df in t.by_name().items():
        stored = StoredTable(spark, root, name).replace(df)
        parts.append(stored.agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prepare_tables(spark: SparkSession, tables_dir: str,
                   cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """The eight tables with derived columns, each stored; rows and columns per table."""
    p = prep.prepare_tables(_tables(spark, tables_dir), cfg)
    root = _store(spark, tables_dir) + "/prepared"
    parts = []
    for name, df in p.by_name().items():
        stored = StoredTable(spark, root, name).replace(df)
        parts.append(stored.agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), "n_rows",
                             F.lit(len(stored.columns)).alias("n_columns")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def export_for_bi(spark: SparkSession, tables_dir: str,
                  cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tables(spark, tables_dir)
    segs = _segmentation(spark, tables_dir, cfg)
    return exports.export_for_bi(det.order_details(t, cfg), segs,
                                 _store(spark, tables_dir) + "/bi_export")


def export_csv_for_bi(spark: SparkSession, tables_dir: str,
                      cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """The wide table and the segments as CSV, with a profile of every column as read back."""
    t = _tables(spark, tables_dir)
    return exports.export_csv({"order_details": det.order_details(t, cfg),
                               "customer_segmentation": _segmentation(spark, tables_dir, cfg)},
                              _store(spark, tables_dir) + "/bi_csv")


def register_views(spark: SparkSession, tables_dir: str,
                   cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Registers customer_rfm, customer_rfm_scores and customer_segmentation as views
    and returns one row per view with its row count, read through SQL."""
    segs = _segmentation(spark, tables_dir, cfg)
    rfm_cols = list(feat.CUSTOMER_RFM_COLUMNS)
    score_cols = rfm_cols + list(segments.SCORE_COLUMNS)
    names = exports.register_views(segs.select(*rfm_cols), segs.select(*score_cols), segs)
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{n}' AS view_name, count(*) AS n_rows FROM {n}" for n in names))


def publish_lasting_views(spark: SparkSession, tables_dir: str,
                          cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customer features, scores and segments as views that outlast the session."""
    stored = StoredTable(spark, _store(spark, tables_dir), "order_details")
    stored.replace(det.order_details(_tables(spark, tables_dir), cfg))
    return lasting_views.publish_lasting_views(stored, cfg)


def orders_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return upserts.orders_upsert(t.orders, _store(spark, tables_dir))


def reviews_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return upserts.reviews_upsert(t.ratings, _store(spark, tables_dir))


def order_updates_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's latest version, from the orders and the feed of their updates."""
    t = _tables(spark, tables_dir)
    updates = spark.read.parquet(table_path(tables_dir, "fact_order_updates"))
    return upserts.merge_order_updates(t.orders, updates, _store(spark, tables_dir))


def review_versions_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews, from the feed of written, edited and removed ones."""
    apply_job_settings(spark)
    versions = spark.read.parquet(table_path(tables_dir, "fact_review_versions"))
    return upserts.merge_review_versions(versions, _store(spark, tables_dir))


def _read_stream(spark: SparkSession, tables_dir: str, monitor: PartialResults) -> DataFrame:
    """What the monitor says once it has read the reviews that it hasn't seen yet."""
    # A pattern, as a stream takes a folder or a pattern but no single file.
    monitor.run(f"{tables_dir.rstrip('/')}/fact_ratings.[p]arquet").awaitTermination()
    return monitor.result()


def sentiment_monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return _read_stream(spark, tables_dir, ReviewMonitor(spark, _store(spark, tables_dir), "sentiment_monitor"))


def restaurant_rating_monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return _read_stream(spark, tables_dir, ReviewMonitor(
        spark, _store(spark, tables_dir), "restaurant_rating_monitor", by_restaurant=True))


def safety_complaint_episodes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return _read_stream(spark, tables_dir, SafetyMonitor(spark, _store(spark, tables_dir), "safety_complaints"))

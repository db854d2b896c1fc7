"""What the crisis and late deliveries cost: customers who stay away, orders that never came, revenue taken back."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.config import DEFAULT_CONFIG, RecoveryConfig
from winback.functions import crisis_phase
from winback.functions.exact import pct
from winback.functions.flags import is_live
from winback.operators.prepare import distinct_orders

RETURNS_KNOWN_UNTIL = datetime(2025, 10, 1)
COMPARED_UNTIL = datetime(2025, 9, 1)
RETURN_HOURS = 720

TEST_MONTH, FORECAST_FROM, FORECAST_UNTIL = date(2025, 5, 1), date(2025, 6, 1), date(2025, 10, 1)
HALF_LIFE_DAYS = 90     # a day so long before the forecast counts half in a city's level
PRIOR_ORDERS = 200      # orders that a weekday needs before its own pattern counts as much as none
BAND = 1.645            # standard deviations on either side that hold 90 % of the days


def _live_orders(orders: DataFrame) -> DataFrame:
    return distinct_orders(orders).where(is_live("is_cancelled"))


def return_time_curves(orders: DataFrame, deliveries: DataFrame, until: datetime = RETURNS_KNOWN_UNTIL,
                       cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """The share of customers still away so many days after an order, by its crisis phase and punctuality.

    Each live order starts a wait for the customer's next one.  Waits still open at `until` count as
    long as they have lasted (the Kaplan-Meier estimate), so recent orders don't look like lost customers.
    """
    by_customer = Window.partitionBy("customer_id").orderBy("order_timestamp", "order_id")
    waits = (_live_orders(orders).where(F.col("order_timestamp") < F.lit(until).cast("timestamp_ntz"))
             .select("order_id", "order_timestamp", F.lead("order_timestamp").over(by_customer).alias("next")))
    slack = F.col("expected_delivery_time_mins") - F.col("actual_delivery_time_mins")
    punctual = deliveries.select("order_id", F.when(slack >= 0, "on time").otherwise("late").alias("delivery"))
    end = F.coalesce("next", F.lit(until).cast("timestamp_ntz"))
    group = ["crisis_phase", "delivery"]
    days = (waits.join(punctual, "order_id", "left")
            .groupBy(crisis_phase("order_timestamp", cfg).alias("crisis_phase"),
                     F.coalesce("delivery", F.lit("unknown")).alias("delivery"),
                     F.floor(F.timestamp_diff("SECOND", F.col("order_timestamp"), end) / 86_400).cast("int").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("next").alias("n_returned")))
    # A row per group and day from here on.
    by_day = Window.partitionBy(*group).orderBy("day")
    waiting = F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stayed = F.product(1 - F.col("n_returned") / F.col("n_waiting")).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (days.withColumn("n_waiting", waiting).where("n_returned > 0")
            .select(*group, "day", "n_waiting", "n_returned", stayed.alias("away_share")))


def late_delivery_effect(orders: DataFrame, deliveries: DataFrame, restaurants: DataFrame,
                         until: datetime = COMPARED_UNTIL, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many more customers come back within 30 days when like orders arrive on time, per crisis phase.

    A late order is compared with on-time ones of the same phase, month and city whose customers had
    ordered as often in the 30 days before.  `effect` is in percentage points, below 0 where lateness
    drives customers away.  Late orders without a like one are counted but not compared.
    """
    span = RETURN_HOURS * 3_600_000_000
    micros = F.unix_micros(F.col("order_timestamp").cast("timestamp"))
    by_customer = Window.partitionBy("customer_id").orderBy("_at")
    near = lambda a, b: F.count(F.lit(1)).over(by_customer.rangeBetween(a, b))
    history = (_live_orders(orders).select("order_id", "customer_id", "restaurant_id", "order_timestamp", micros.alias("_at"))
               .select("*", near(-span, -1).alias("n_before"), (near(1, span) > 0).alias("returned"))
               .where(F.col("order_timestamp") < F.lit(until).cast("timestamp_ntz")))
    late = F.col("actual_delivery_time_mins") > F.col("expected_delivery_time_mins")
    alike = (history.join(deliveries.select("order_id", late.alias("late")), "order_id")
             .join(restaurants.select("restaurant_id", "city"), "restaurant_id", "left")
             .groupBy(crisis_phase("order_timestamp", cfg).alias("crisis_phase"),
                      F.trunc("order_timestamp", "month").alias("month"), "city", "n_before")
             .agg(F.count_if("late").alias("late"), F.count_if(~F.col("late")).alias("on_time"),
                  F.count_if(F.col("late") & F.col("returned")).alias("late_back"),
                  F.count_if(~F.col("late") & F.col("returned")).alias("on_time_back")))
    matched = (F.col("late") > 0) & (F.col("on_time") > 0)
    total = lambda c: F.coalesce(F.sum(F.when(matched, c)), F.lit(0))
    like = F.col("late") * F.try_divide("on_time_back", "on_time")
    return (alike.groupBy("crisis_phase")
            .agg(F.sum("late").alias("n_late"), total(F.col("late")).alias("n_matched"),
                 total(F.col("on_time")).alias("n_on_time"), total(F.col("late_back")).alias("_back"),
                 total(like).alias("_like"))
            .where("n_late > 0")
            .withColumns({"late_return_pct": pct(F.col("_back"), F.col("n_matched")),
                          "like_return_pct": pct(F.col("_like"), F.col("n_matched"))})
            .withColumn("effect", F.col("late_return_pct") - F.col("like_return_pct")).drop("_back", "_like"))


def _forecast(days: DataFrame, start: date, until: date) -> DataFrame:
    """The forecast for `start` to `until` (excluded) from the days of `days` (city, day, n_orders) before it."""
    known = F.col("day") < F.lit(start)
    city, weekday = Window.partitionBy("city"), Window.partitionBy("city", F.weekday("day"))
    past = F.when(known, F.col("n_orders"))
    weight = F.when(known, F.pow(F.lit(0.5), F.date_diff(F.lit(start), "day") / HALF_LIFE_DAYS))
    level = F.sum(weight * F.col("n_orders")).over(city) / F.sum(weight).over(city)
    usual = F.avg(past).over(city) * F.count(past).over(weekday)
    expected = level * (F.sum(past).over(weekday) + PRIOR_ORDERS) / (usual + PRIOR_ORDERS)
    # How much more the counts vary than independent orders would; and how many days the level rests on.
    error = F.when(known, F.pow(F.col("n_orders") - F.col("expected_orders"), 2) / F.col("expected_orders"))
    spread = F.greatest(F.avg(error).over(city), F.lit(1.0))
    rests_on = F.pow(F.sum(weight).over(city), 2) / F.sum(weight * weight).over(city)
    half = BAND * F.sqrt(F.col("expected_orders") * spread * (1 + 1 / rests_on))
    return (days.where(F.col("day") < F.lit(until)).withColumn("expected_orders", expected)
            .withColumn("_half", half).where(~known)
            .select("city", "day", "n_orders", F.round("expected_orders", 4).alias("expected_orders"),
                    F.round(F.greatest(F.col("expected_orders") - F.col("_half"), F.lit(0.0)), 4).alias("low"),
                    F.round(F.col("expected_orders") + F.col("_half"), 4).alias("high")))


def orders_without_crisis(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per city and day, the live orders, those expected had the crisis not come, and the difference.

    A city's forecast is its level before the crisis, recent days counting more, times the pattern of its
    weekdays.  The month before the crisis is forecast from the months before it, so that the
    forecast's error can be seen (`forecast_quality`).  Cities that opened later have no forecast.
    """
    # Orders are added up per restaurant and day before its city is looked up.
    counts = (_live_orders(orders).groupBy("restaurant_id", F.to_date("order_timestamp").alias("day"))
              .agg(F.count(F.lit(1)).alias("n_orders"))
              .join(restaurants.select("restaurant_id", "city"), "restaurant_id", "left")
              .groupBy("city", "day").agg(F.sum("n_orders").alias("n_orders"))
              .where(F.col("day") < F.lit(FORECAST_UNTIL)).checkpoint())
    every_day = F.sequence(F.min("day"), F.date_sub(F.lit(FORECAST_UNTIL), 1))
    calendar = (counts.where(F.col("day") < F.lit(TEST_MONTH)).groupBy("city").agg(every_day.alias("days"))
                .select("city", F.explode("days").alias("day"), F.lit(0).cast("bigint").alias("n_orders"), F.lit(True).alias("listed")))
    days = (calendar.unionByName(counts.withColumn("listed", F.lit(False))).groupBy("city", "day")
            .agg(F.sum("n_orders").alias("n_orders"), F.bool_or("listed").alias("listed")).where("listed").drop("listed"))
    both = _forecast(days, TEST_MONTH, FORECAST_FROM).union(_forecast(days, FORECAST_FROM, FORECAST_UNTIL))
    return both.withColumn("lost_orders", F.col("expected_orders") - F.col("n_orders"))


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """Per city, how near the forecast came in the test month: error, relative error, and days within the band."""
    miss = F.abs(F.col("lost_orders"))
    return (forecast.where((F.col("day") >= F.lit(TEST_MONTH)) & (F.col("day") < F.lit(FORECAST_FROM))).groupBy("city")
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("n_orders").alias("n_orders"),
                 F.sum("expected_orders").alias("expected_orders"), F.avg(miss).alias("mean_error"),
                 pct(F.sum(miss), F.sum("n_orders")).alias("error_pct"),
                 pct(F.count_if(F.col("n_orders").between(F.col("low"), F.col("high"))), F.count(F.lit(1))).alias("within_band_pct")))


def delay_by_restaurant_load(orders: DataFrame, deliveries: DataFrame, cfg: RecoveryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Punctuality by how many other orders the restaurant had open when an order came in, per crisis phase.

    Openings count up and deliveries count down.  They are summed within a restaurant's day, on top of
    what the days before left open, so a restaurant with very many orders is spread over tasks.
    """
    placed = (_live_orders(orders).select("order_id", "restaurant_id", "order_timestamp")
              .join(deliveries.select("order_id", "expected_delivery_time_mins", "actual_delivery_time_mins"), "order_id"))
    minutes = F.col("actual_delivery_time_mins")
    opens = F.coalesce(minutes > 0, F.lit(False)).cast("int")
    done = F.col("order_timestamp") + F.make_dt_interval(mins=minutes.cast("int"))
    moment = lambda at, change, order: F.struct(at.alias("at"), change.alias("change"), order.alias("is_order"))
    moments = placed.select("*", opens.alias("opens"), F.inline(F.array(
        moment(F.col("order_timestamp"), opens, F.lit(True)), moment(done, -opens, F.lit(False)))))
    moments = moments.where("is_order or opens = 1").withColumn("on", F.to_date("at"))
    place = ["restaurant_id", "on"]
    before = Window.partitionBy("restaurant_id").orderBy("on").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy(*place).agg(F.sum("change").alias("left")).select(
        *place, F.coalesce(F.sum("left").over(before), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy(*place).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    slack = F.col("expected_delivery_time_mins") - minutes
    return (moments.withColumn("open", F.sum("change").over(so_far)).where("is_order").join(carried, place)
            .groupBy(crisis_phase("order_timestamp", cfg).alias("crisis_phase"),
                     (F.col("carried") + F.col("open") - F.col("opens")).alias("n_open"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.countDistinct("restaurant_id").alias("n_restaurants"),
                 F.avg(slack).alias("mean_slack_mins"), pct(F.count_if(slack >= 0), F.count(F.lit(1))).alias("on_time_pct")))


def revenue_restatement(orders: DataFrame, current: DataFrame) -> DataFrame:
    """Per month, the revenue first recorded, what later changed it, and the revenue now.

    `current` holds every order's latest version (`upserts.merge_order_updates`).  An order counts in
    the month of that version.
    """
    amount = F.col("total_amount").cast("decimal(18,2)")
    version = lambda name: (is_live("is_cancelled").alias(f"{name}_live"), amount.alias(name))
    both = (current.select("order_id", F.trunc("order_timestamp", "month").alias("month"), *version("now"))
            .join(distinct_orders(orders).select("order_id", *version("then")), "order_id", "left"))
    was, live = F.coalesce("then_live", F.lit(False)), F.col("now_live")
    total = lambda when, value: F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("double")
    changed = F.col("then_live").isNull() | (was != live) | ~F.col("then").eqNullSafe(F.col("now"))
    return both.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if(changed).alias("n_changed"),
        total(was, F.col("then")).alias("revenue_recorded"), total(was & ~live, F.col("then")).alias("cancelled_later"),
        total(was & live, F.col("now") - F.col("then")).alias("amount_change"),
        total(~was & live, F.col("now")).alias("added_later"), total(live, F.col("now")).alias("revenue_now"))

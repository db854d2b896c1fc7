"""Which customers will order again next month: a model of what they did before.

The model learns from an earlier month, whose outcome is known by now: what each customer had
done before that month, and whether an order followed in it.  The same figures as of today then
give the chance for the coming month.  Nothing dated later than the day the job stands at has a
part in a prediction.
"""

from __future__ import annotations

from datetime import datetime
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.functions.exact import exact_mean, exact_sum
from winback.functions.flags import is_live
from winback.operators.prepare import distinct_orders
from winback.sources.readers import Tables
from winback.sources.store import StoredTable

TODAY = datetime(2025, 9, 1)
RECENT_DAYS = (14, 30, 60, 90)
CONSTANT = "constant"


def month_before(day: datetime) -> datetime:
    return day.replace(year=day.year - (day.month == 1), month=(day.month - 2) % 12 + 1)


def customer_history(t: Tables, days: list[datetime]) -> DataFrame:
    """What was known of every customer on each of `days`, and whether a live order came in the month after.

    One row per customer and day, for those with a live order before it: customer_id, as_of, returned
    and the figures.  An order is live unless is_cancelled is 'Y'; exact copies count once.  Reviews
    without a time are left out.  All days come from one pass over the orders.
    """
    as_of = F.explode(F.array(*(F.lit(day).cast("timestamp_ntz") for day in days))).alias("as_of")
    orders = (distinct_orders(t.orders)
              .join(t.deliveries.select("order_id", "actual_delivery_time_mins", "expected_delivery_time_mins"),
                    "order_id", "left")
              .select("*", as_of).where(F.col("order_timestamp") < F.add_months("as_of", 1)))
    # The order's age in days on the day in question; below 0 for those that came later.
    age = F.timestamp_diff("SECOND", F.col("order_timestamp"), F.col("as_of")) / 86_400
    known, live = F.col("order_timestamp") < F.col("as_of"), is_live("is_cancelled")
    done = known & live
    late = F.col("actual_delivery_time_mins") - F.col("expected_delivery_time_mins")
    when = lambda cond, value: F.when(cond, value)
    history = orders.groupBy("customer_id", "as_of").agg(
        (F.count_if(~known & live) > 0).alias("returned"),
        F.count_if(done).alias("orders"), F.count_if(known & ~live).alias("cancelled"),
        *(F.count_if(done & (age <= n)).alias(f"orders_{n}") for n in RECENT_DAYS),
        F.min(when(done, age)).alias("last"), F.max(when(done, age)).alias("first"),
        exact_sum(when(done, F.col("total_amount"))).alias("spent"),
        exact_mean(when(done, F.col("discount_amount"))).alias("discount"),
        F.count_if(done & (late > 0)).alias("late"),
        F.max_by(when(done, late), when(done, F.struct("order_timestamp", "order_id"))).alias("last_late_by"),
    ).where(F.col("orders") > 0)
    reviews = (t.ratings.dropna(subset=["customer_id", "review_timestamp"]).select("*", as_of)
               .where(F.col("review_timestamp") < F.col("as_of")).groupBy("customer_id", "as_of")
               .agg(exact_mean("rating").alias("rating"), exact_mean("sentiment_score").alias("sentiment")))
    return history.join(reviews, ["customer_id", "as_of"], "left")


def _inputs() -> dict[str, Column]:
    """The model's inputs; counts and spans as logarithms, as one more order means less to a frequent customer."""
    log1p = lambda c: F.log1p(F.col(c).cast("double"))
    share = lambda c, of: F.col(c) / of
    orders = F.col("orders")
    span = F.greatest(F.col("first") - F.col("last"), F.lit(0.0))
    rate = (orders - 1) / (span + 7)
    return {
        "log_orders": log1p("orders"), "log_last": log1p("last"), "log_first": log1p("first"),
        **{f"log_orders_{n}": log1p(f"orders_{n}") for n in RECENT_DAYS},
        "log_rate": F.log1p(rate), "missed": F.log1p(rate * F.col("last")),
        "per_day": F.log1p(orders / (F.col("first") + 7)),
        "log_spent": F.log1p(F.greatest(F.col("spent"), F.lit(0.0)) / orders),
        "discount": F.log1p(F.greatest(F.coalesce("discount", F.lit(0.0)), F.lit(0.0))),
        "cancelled": share("cancelled", orders + F.col("cancelled")), "late": share("late", orders),
        "last_late_by": F.greatest(F.least(F.coalesce("last_late_by", F.lit(0)), F.lit(60)), F.lit(-60)) / 60,
        "rating": F.coalesce(F.col("rating") - 3, F.lit(0.0)), "sentiment": F.coalesce("sentiment", F.lit(0.0)),
    }


def fit_return_model(history: DataFrame) -> dict[str, float]:
    """The weight of each input for `returned` in `history`, a stored table, by logistic regression.

    Where all customers did the same, or there are none, the model gives everyone their share.
    """
    n, share = history.agg(F.count(F.lit(1)), F.avg(F.col("returned").cast("int"))).first()
    if not share or share == 1:
        share = ((share or 0) * n + 0.5) / (n + 1)      # a chance is never quite 0 or 1
        return {CONSTANT: log(share / (1 - share))}
    inputs = _inputs()
    rows = history.select(F.col("returned").cast("double").alias("returned"), *(c.alias(n) for n, c in inputs.items()))
    assembled = VectorAssembler(inputCols=list(inputs), outputCol="inputs").transform(rows)
    fitted = LogisticRegression(featuresCol="inputs", labelCol="returned", regParam=1e-3, maxIter=200,
                                tol=1e-9).fit(assembled)
    return {CONSTANT: fitted.intercept, **dict(zip(inputs, fitted.coefficients.tolist()))}


def return_probabilities(model: dict[str, float], history: DataFrame) -> DataFrame:
    """(customer_id, return_probability, returned) for the customers in `history`.

    Chances are rounded to six decimals, within which a fit on the same rows in another order agrees.
    """
    total = F.lit(model[CONSTANT])
    for name, value in _inputs().items():
        total = total + model.get(name, 0.0) * value
    return history.select("customer_id", F.round(1 / (1 + F.exp(-total)), 6).alias("return_probability"), "returned")


def next_month_returns(t: Tables, store: StoredTable, today: datetime = TODAY) -> DataFrame:
    """Every customer's chance of a live order in the month from `today`, and whether there was one.

    The model is stored in `store`, a row per input; `load_return_model` gives it back, to be applied
    to the `customer_history` of another day.
    """
    learned_from = month_before(today)
    history = customer_history(t, [learned_from, today]).checkpoint()
    on = lambda day: history.where(F.col("as_of") == F.lit(day).cast("timestamp_ntz"))
    store.replace(t.orders.sparkSession.createDataFrame(list(fit_return_model(on(learned_from)).items()),
                                                        "input string, weight double"))
    return return_probabilities(load_return_model(store), on(today))


def load_return_model(store: StoredTable) -> dict[str, float]:
    return {row.input: row.weight for row in store.read().collect()}


def return_quality(predictions: DataFrame, bins: int = 1000) -> DataFrame:
    """How good the chances were, in one row.

    n_customers, returned_share, mean_probability; brier, the mean squared error, and brier_of_share,
    that of giving everyone the true share; auc, the share of pairs of one who returned and one who
    didn't in which the first had the higher chance.  For auc, chances are counted in `bins` steps.
    """
    y, p = F.col("returned").cast("double"), F.col("return_probability")
    steps = predictions.groupBy(F.floor(p * bins).alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("yes"), F.sum(p).alias("p"), F.sum((y - p) * (y - p)).alias("error"))
    # At most `bins` + 1 rows from here on.
    lists = steps.agg(F.sort_array(F.collect_list(F.struct("step", "yes", (F.col("n") - F.col("yes")).alias("no")))).alias("s"),
                      F.sum("n").alias("n"), F.sum("yes").alias("yes"), F.sum("p").alias("p"), F.sum("error").alias("error"))
    won = F.aggregate("s", F.struct(F.lit(0.0).alias("won"), F.lit(0.0).alias("below")), lambda seen, x: F.struct(
        (seen.won + x.yes * (seen.below + x.no / 2)).alias("won"), (seen.below + x.no).alias("below"))).won
    share = F.try_divide("yes", "n")
    return lists.select(
        F.col("n").alias("n_customers"), share.alias("returned_share"), F.try_divide("p", "n").alias("mean_probability"),
        F.try_divide("error", "n").alias("brier"), (share * (1 - share)).alias("brier_of_share"),
        F.try_divide(won, F.col("yes") * (F.col("n") - F.col("yes"))).alias("auc"))

"""Restaurants that a customer hasn't tried and that customers with like tastes order from.

Tastes are learned by matrix factorisation on who ordered where and how often.  A restaurant's
score for a customer is the product of their factors, and more the more customers it has, as
people also go where others go.  There are far fewer restaurants than
customers, so tasks hold the restaurants' factors, in blocks of a bounded size, and score a batch
of customers at a time; only each customer's best few leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.functions.flags import is_live, yes_no
from winback.operators import ranks
from winback.operators.prepare import distinct_orders

FACTORS = 16
BLOCK = 1 << 16         # restaurants whose factors a task holds
TILE = 1 << 22          # scores computed at a time
NEVER = np.float32(-np.inf)


def order_counts(orders: DataFrame) -> DataFrame:
    """(customer_id, restaurant_id, n): live orders of every customer at every restaurant."""
    live = distinct_orders(orders).where(is_live("is_cancelled"))
    return live.groupBy("customer_id", "restaurant_id").agg(F.count(F.lit(1)).alias("n"))


def _numbered(counts: DataFrame, key: str, number: str) -> DataFrame:
    """Each value of `key` with a number from 0, and how many customers or restaurants it goes with."""
    found = counts.groupBy(key).agg(F.count(F.lit(1)).alias("partners"))
    return ranks.position(found, [F.col(key).asc()], number).withColumn(number, F.col(number).cast("int"))


def _highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's k highest scores above NEVER, best first, of equal ones the first.

    Only what reaches a row's k-th highest score is sorted.
    """
    least = np.partition(scores, -k, axis=1)[:, -k, None] if k < scores.shape[1] else NEVER
    line, column = np.nonzero((scores >= least) & (scores > NEVER))
    order = np.lexsort((column, -scores[line, column], line))
    line, column = line[order], column[order]
    kept = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[kept], column[kept]


def _best(customers: DataFrame, numbers: np.ndarray, factors: np.ndarray, popular: np.ndarray, k: int) -> DataFrame:
    """(customer_id, place, score): each customer's k best restaurants among `numbers`, by number."""
    shared = customers.sparkSession.sparkContext.broadcast((numbers, factors, popular))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, theirs, share = shared.value
        step = max(1, TILE // len(places))
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                own, tried = batch.column("factors"), batch.column("tried")
                has = np.asarray(own.is_valid())
                scores = np.tile(share, (batch.num_rows, 1))
                scores[has] += own.flatten().to_numpy().reshape(has.sum(), -1) @ theirs.T
                row = np.repeat(np.arange(batch.num_rows), tried.value_lengths().fill_null(0).to_numpy())
                gone = tried.flatten().to_numpy()
                where = np.minimum(np.searchsorted(places, gone), len(places) - 1)
                there = places[where] == gone
                scores[row[there], where[there]] = NEVER
                line, column = _highest(scores, k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("customer_id").take(pa.array(line)), pa.array(places[column]),
                     pa.array(scores[line, column].astype(np.float64))], ["customer_id", "place", "score"])

    return customers.mapInArrow(choose, "customer_id string, place int, score double")


def recommend(orders: DataFrame, customers: DataFrame, restaurants: DataFrame, k: int = 5,
              alpha: float = 10.0, reg: float = 1.0, crowd: float = 5.0, passes: int = 10) -> DataFrame:
    """(customer_id, rank, restaurant_id, score): k restaurants for each row of `customers` (customer_id).

    `alpha`, `reg` and `passes` are those of the factorisation.  `crowd` times the share of all
    customers that a restaurant has is added to its score.

    Only active restaurants are recommended, and none that the customer had a live order from.  A
    customer without live orders gets those with the most customers.  Equal scores are ordered by
    restaurant_id.  Restaurants without a live order have no score and aren't recommended.
    """
    counts = order_counts(orders).checkpoint()
    people = _numbered(counts, "customer_id", "person").checkpoint()
    numbered = _numbered(counts, "restaurant_id", "place").checkpoint()
    ratings = (counts.join(people.drop("partners"), "customer_id").join(numbered.drop("partners"), "restaurant_id")
               .select("person", "place", F.log1p("n").cast("float").alias("n"))).checkpoint()
    tried = (counts.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
             .join(numbered, "restaurant_id").groupBy("customer_id").agg(F.collect_list("place").alias("tried")))
    asked = customers.select("customer_id").distinct().join(tried, "customer_id", "left")
    if ratings.isEmpty():
        return asked.limit(0).selectExpr("customer_id", "1 as rank", "'' as restaurant_id", "0D as score")
    model = ALS(rank=FACTORS, maxIter=passes, regParam=reg, alpha=alpha, implicitPrefs=True, seed=7, userCol="person",
                itemCol="place", ratingCol="n", checkpointInterval=5).fit(ratings)
    asked = (asked.join(people.join(model.userFactors, F.col("person") == F.col("id"))
                        .select("customer_id", F.col("features").alias("factors")), "customer_id", "left")
             .select("customer_id", "factors", "tried")).checkpoint()
    active = restaurants.where(yes_no("is_active") == 1).select("restaurant_id").distinct()
    offered = (numbered.join(active, "restaurant_id", "left_semi")
               .join(model.itemFactors, F.col("place") == F.col("id")).select("place", "features", "partners")).checkpoint()
    found, n_people = None, people.count()
    for block in range((offered.agg(F.max("place")).first()[0] or 0) // BLOCK + 1):
        rows = offered.where(F.expr(f"place div {BLOCK} = {block}")).orderBy("place").toArrow()
        if len(rows):
            factors = rows["features"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            part = _best(asked, rows["place"].to_numpy(), factors, (crowd / n_people * rows["partners"].to_numpy()).astype(np.float32), k)
            found = part if found is None else found.unionByName(part)
    if found is None:
        return asked.limit(0).selectExpr("customer_id", "1 as rank", "'' as restaurant_id", "0D as score")
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "place")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(numbered, "place").select("customer_id", "rank", "restaurant_id", "score"))


def personal_recommendations(segments: DataFrame, orders: DataFrame, restaurants: DataFrame, group: str,
                             k: int = 5) -> DataFrame:
    """Recommendations for the customers whose segment is in `group`, with what a message to them needs."""
    chosen = segments.where(F.col("segmentation_level_1") == group).select("customer_id", "segmentation_level_2")
    named = restaurants.select("restaurant_id", "restaurant_name", "cuisine_type", F.col("city").alias("restaurant_city"))
    return (recommend(orders, chosen, restaurants, k).join(chosen, "customer_id").join(named, "restaurant_id")
            .select("customer_id", "segmentation_level_2", "rank", "restaurant_id", "restaurant_name", "cuisine_type",
                    "restaurant_city", "score"))

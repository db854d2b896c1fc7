"""The partnership retention model: held-out accuracy on restaurants the test
builds, and the shape of its output on the stored tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from winback.plans import jobs
from winback.plans.partners import (
    LABEL,
    RETENTION_FEATURES,
    WEIGHT,
    fit_retention_model,
    score_retention,
)


def _restaurants(spark, n: int, seed: int):
    """Made-up restaurant rows whose retention follows on-time share and rating.

    Every fifth row has no pre-crisis reviews (rating and review features NULL),
    and the last row has no pre-crisis customers, so no label.
    """
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        sla = float(rng.uniform(20, 90))
        rating = float(rng.uniform(2.0, 4.8))
        customers = int(rng.integers(5, 400))
        rate = 0.01 + 0.002 * sla + 0.04 * (rating - 3.0) + float(rng.normal(0, 0.005))
        rate = min(max(rate, 0.0), 1.0)
        no_reviews = i % 5 == 0
        last = i == n - 1
        row = {c: float(rng.normal()) for c in RETENTION_FEATURES}
        row.update({
            "restaurant_id": f"R{i:04d}",
            "sla_pct_pre": sla,
            "rating_pre": None if no_reviews else rating,
            "sentiment_score_pre": None if no_reviews else row["sentiment_score_pre"],
            "negative_review_pct_pre": None if no_reviews else row["negative_review_pct_pre"],
            WEIGHT: 0 if last else customers,
            LABEL: None if last else rate,
        })
        rows.append(row)
    schema = ", ".join(["restaurant_id string", f"{WEIGHT} long", f"{LABEL} double"]
                       + [f"{c} double" for c in RETENTION_FEATURES])
    cols = ["restaurant_id", WEIGHT, LABEL, *RETENTION_FEATURES]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def _rmse(pairs) -> float:
    return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))


def test_model_beats_the_mean_on_held_out_restaurants(spark):
    train = _restaurants(spark, 160, seed=7)
    held_out = _restaurants(spark, 60, seed=8).where(f"{LABEL} IS NOT NULL")
    model = fit_retention_model(train)
    scored = score_retention(model, held_out).select(LABEL, "predicted_retention_rate").collect()
    mean = train.where(f"{LABEL} IS NOT NULL").agg({LABEL: "avg"}).first()[0]
    model_err = _rmse([(r[LABEL], r["predicted_retention_rate"]) for r in scored])
    mean_err = _rmse([(r[LABEL], mean) for r in scored])
    assert model_err < 0.5 * mean_err


def test_prediction_is_null_without_customers_and_clipped(spark):
    rows = _restaurants(spark, 80, seed=3)
    scored = score_retention(fit_retention_model(rows), rows).collect()
    assert len(scored) == 80
    for r in scored:
        if r[WEIGHT] == 0:
            assert r["predicted_retention_rate"] is None
        else:
            assert 0.0 <= r["predicted_retention_rate"] <= 1.0


def test_no_labeled_rows_gives_no_model(spark):
    rows = _restaurants(spark, 10, seed=1).where(f"{WEIGHT} = 0")
    assert fit_retention_model(rows) is None
    assert score_retention(None, rows).where("predicted_retention_rate IS NOT NULL").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_restaurant_is_ranked_once(spark, data_root, folder):
    import os
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} is absent")
    out = jobs.partnership_retention_model(spark, path).toPandas()
    perf = jobs.restaurant_performance(spark, path).toPandas()
    assert sorted(out["restaurant_id"]) == sorted(perf["restaurant_id"])
    assert sorted(out["value_rank"]) == list(range(1, len(out) + 1))
    ranked = out.sort_values("value_rank")["predicted_retained_revenue"].tolist()
    known = [v for v in ranked if not math.isnan(v)]
    assert known == sorted(known, reverse=True)
    assert all(math.isnan(v) for v in ranked[len(known):])

"""Cross-validation against plain loops, and resampled sums against whole draws."""

import math
import os
import statistics
from collections import defaultdict
from hashlib import md5

import numpy as np
import pytest

from cinecast.operators.resampling import resampled_sums
from cinecast.plans import comparison, modeling


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def effects_by_hand(rows, penalty):
    """Mean and effects per movie, user and year, one after the other."""
    mu = sum(r["rating"] for r in rows) / len(rows)
    left = [r["rating"] - mu for r in rows]
    effects = {}
    for key in ("movie_id", "user_id", "release_year"):
        groups = defaultdict(list)
        for r, x in zip(rows, left, strict=True):
            groups[r[key]].append(x)
        effects[key] = {k: math.fsum(v) / (len(v) + penalty) for k, v in groups.items()}
        left = [x - effects[key][r[key]] for r, x in zip(rows, left, strict=True)]
    return mu, effects


def test_resampled_sums_are_whole_draws_whatever_the_buckets(spark):
    rng = np.random.default_rng(3)
    values = rng.gamma(2.0, 3.0, 700)
    users = spark.createDataFrame([(i, 1.0, float(v)) for i, v in enumerate(values)], "user_id bigint, n double, error double")
    expected = [values[rng.integers(0, 700, 700)].mean() for _ in range(20_000)]
    for per_bucket in (10**6, 100):
        drawn = resampled_sums(users, ["n", "error"], 2000, per_bucket)
        assert (drawn[:, 0] == 700).all()
        low, high = np.quantile(drawn[:, 1] / 700, [0.025, 0.975])
        assert np.quantile(expected, 0.01) < low < np.quantile(expected, 0.04)
        assert np.quantile(expected, 0.96) < high < np.quantile(expected, 0.99)
        assert (drawn == resampled_sums(users.repartition(7), ["n", "error"], 2000, per_bucket)).all()
    assert resampled_sums(users.limit(0), ["n"]).shape == (0, 1)


def test_intervals_hold_the_gains_of_the_model_comparison(spark, base):
    models = {r["step"]: r["rmse"] for r in modeling.model_comparison(spark, base).collect()}
    rows = comparison.model_difference_interval(spark, base).collect()
    assert sorted(r["step"] for r in rows) == [2, 3, 4, 5]
    for r in rows:
        assert (r["rmse"], r["previous_rmse"]) == pytest.approx((models[r["step"]], models[r["step"] - 1]), rel=1e-9)
        assert r["low"] <= r["previous_rmse"] - r["rmse"] <= r["high"]

"""The joint ridge fit against a dense least-squares solve of the same problem."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cinecast.operators.ridge import fit_joint_ridge, ridge_objective_and_rmse
from cinecast.session import Workspace


def _dense(train: pd.DataFrame, penalty: float):
    mu = train["rating"].mean()
    keys = []
    for col in ("movie_id", "user_id", "release_year"):
        keys += [(col, v) for v in sorted(train[col].astype(object).where(train[col].notna(), None).unique(), key=repr)]
    index = {k: i for i, k in enumerate(keys)}
    a = np.zeros((len(train), len(keys)))
    for r, row in enumerate(train.itertuples(index=False)):
        for col in ("movie_id", "user_id", "release_year"):
            v = getattr(row, col)
            v = None if (v is None or (isinstance(v, float) and np.isnan(v))) else v
            a[r, index[(col, v)]] = 1.0
    y = train["rating"].to_numpy() - mu
    b = np.linalg.pinv(a.T @ a + penalty * np.eye(len(keys))) @ a.T @ y
    objective = float(((y - a @ b) ** 2).sum() + penalty * (b ** 2).sum())
    return mu, objective


@pytest.mark.parametrize("penalty", [0.0, 0.5, 3.0])
def test_joint_ridge_matches_dense_solve(spark, penalty):
    rng = np.random.default_rng(7)
    n = 400
    train = pd.DataFrame(
        {
            "movie_id": rng.integers(1, 25, n),
            "user_id": rng.integers(1, 40, n),
            "rating": rng.integers(1, 11, n) / 2.0,
        }
    )
    # A movie whose only raters have one rating each.
    train.loc[:2, ["movie_id", "user_id"]] = [[90, 90], [90, 91], [90, 92]]
    train.insert(2, "release_year", train["movie_id"].map(lambda m: ["1995", "2001", None][m % 3]))
    df = spark.createDataFrame(train, "movie_id long, user_id long, release_year string, rating double")
    ws = Workspace.fresh(spark, "ridge_test")
    fit = fit_joint_ridge(df, penalty, ws)
    objective, rmse = ridge_objective_and_rmse(fit, df, df)
    mu, expected = _dense(train, penalty)
    assert fit.mu == pytest.approx(mu, rel=1e-12)
    assert objective == pytest.approx(expected, rel=1e-9)
    assert rmse is not None
    with pytest.raises(RuntimeError, match="converge"):
        fit_joint_ridge(df, penalty, Workspace.fresh(spark, "ridge_test"), max_iterations=1)


def test_the_fit_stores_sums_but_no_ratings(spark):
    ratings = [(user, movie, "1999", (user * movie) % 10 / 2 + 0.5) for user in range(30) for movie in range(20)]
    df = spark.createDataFrame(ratings, "user_id long, movie_id long, release_year string, rating double")
    ws = Workspace.fresh(spark, "ridge_test")
    fit_joint_ridge(df, 1.0, ws)
    stored = {path.name: spark.read.parquet(str(path)).count() for path in Path(ws.root.removeprefix("file:")).iterdir()}
    assert max(stored.values()) == 30, stored

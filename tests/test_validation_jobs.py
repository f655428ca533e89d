"""Jobs on the validation side and on single effects agree with the jobs they refine."""

import os
from pathlib import Path

import pytest

from cinecast.operators.effects import PENALTY_GRID
from cinecast.plans import modeling, profiling, splitting
from cinecast.session import shared_root


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def tuned(spark, base):
    return {r["step"]: r["rmse"] for r in modeling.model_comparison(spark, base).collect()}


def test_validation_comparison_ends_with_the_final_model(spark, base):
    rows = modeling.validation_model_comparison(spark, base).collect()
    final = modeling.final_evaluation(spark, base).first()
    assert sorted(r["step"] for r in rows) == [1, 2, 3, 4, 5]
    assert next(r["rmse"] for r in rows if r["step"] == 5) == pytest.approx(final["rmse"], rel=1e-9)


def test_single_penalties_start_at_the_plain_model(spark, base, tuned):
    rows = modeling.penalty_sweep_by_effect(spark, base).collect()
    assert len(rows) == 3 * len(PENALTY_GRID)
    for effect in ("movie", "user", "year"):
        curve = {r["penalty"]: r for r in rows if r["effect"] == effect}
        assert curve[0.0]["rmse"] == pytest.approx(tuned[4], rel=1e-9)
        lowest = min(r["rmse"] for r in curve.values())
        assert [p for p, r in curve.items() if r["is_best"]] == [
            min(p for p, r in curve.items() if r["rmse"] <= lowest * (1 + 1e-9))
        ]


def test_genre_effects_start_at_the_tuned_model(spark, base, tuned):
    rows = {r["step"]: r["rmse"] for r in modeling.genre_model_comparison(spark, base).collect()}
    assert rows[1] == pytest.approx(tuned[5], rel=1e-9) and set(rows) == {1, 2, 3}


def test_genre_tastes_store_no_further_copy_of_the_ratings(spark, base):
    jobs = Path(shared_root(spark).removeprefix("file:")) / "cinecast" / "genre_model_comparison"
    earlier = set(jobs.glob("*"))
    modeling.genre_model_comparison(spark, base).collect()
    (run,) = set(jobs.glob("*")) - earlier
    stored = {path.name: spark.read.parquet(str(path)).count() for path in run.iterdir()}
    ratings = stored["inner_keyed"]
    assert {name for name, rows in stored.items() if rows > ratings / 2} == {"dated_ratings", "outer_keyed", "inner_keyed"}


def test_user_shrinkage_holds_the_fitted_effects(spark, base):
    shrunk = {r["user_id"]: r for r in modeling.user_effect_shrinkage(spark, base).collect()}
    plain = {r["user_id"]: r["effect"] for r in modeling.user_effects(spark, base).collect()}
    assert {u: r["plain_effect"] for u, r in shrunk.items()} == pytest.approx(plain)
    published = modeling.regularized_effects(spark, base).filter("kind = 'user'").collect()
    assert {u: r["shrunk_effect"] for u, r in shrunk.items()} == pytest.approx({r["user_id"]: r["effect"] for r in published})


def test_errors_add_up_in_every_dimension(spark, base):
    rows = modeling.validation_error_breakdown(spark, base).collect()
    final = modeling.final_evaluation(spark, base).first()
    for dimension in ("rating", "user_ratings", "movie_ratings"):
        part = [r for r in rows if r["dimension"] == dimension]
        assert sum(r["n_rows"] for r in part) == final["n_scored"]
        total = sum(r["n_rows"] * r["rmse"] ** 2 for r in part)
        assert (total / final["n_scored"]) ** 0.5 == pytest.approx(final["rmse"], rel=1e-9)


def test_validation_profile_and_preview(spark, base):
    keys = [tuple(r) for r in splitting.holdout_split(spark, base).filter("side = 'validation'").drop("side").collect()]
    profile = {r["column_name"]: r for r in profiling.validation_profile(spark, base).collect()}
    assert [r["position"] for r in profile.values()] == [1, 2, 3, 4, 5, 6]
    assert profile["user_id"]["n_rows"] == len(keys)
    users = sorted(u for u, _ in keys)
    assert (profile["user_id"]["min"], profile["user_id"]["max"]) == (users[0], users[-1])
    assert profile["user_id"]["mean"] == pytest.approx(sum(users) / len(users))
    preview = profiling.validation_preview_rows(spark, base).orderBy("rank").collect()
    assert [(r["user_id"], r["movie_id"]) for r in preview] == sorted(keys)[:6]

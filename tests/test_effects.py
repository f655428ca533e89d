"""The effect models on a small hand-checked fixture (exact fractions), covering NULL
years, cold starts and a mean fixed from outside the fitted rows."""

from fractions import Fraction as Q

import pytest
from pyspark.sql import functions as F

from cinecast.operators.effects import EFFECT_KEYS, PENALTY_GRID, fit_effects, rmse_columns, sweep_rmse
from cinecast.operators.tuning import penalty_errors
from cinecast.session import Workspace
from cinecast.sources.dumps import parse_movie_lines
from cinecast.functions import release_year

ITEM_LINES = [
    "1::Alpha (1995)::Action|Comedy",
    '2::"Beta", The (Le Beta) (1995)::Drama',
    "3::(500) Gamma (2009)::Comedy|Romance",
    "4::Delta::Drama::Extra",
    "5::Epsilon (2001)",
]
FIT = [(1, 1, 5.0), (1, 2, 3.0), (1, 3, 4.0), (2, 1, 4.0), (2, 2, 2.0), (2, 4, 1.5), (3, 1, 4.5), (3, 4, 4.0)]
HELD = [(3, 2, 3.0), (2, 3, 3.5), (1, 4, 2.5)]
COLD = [(4, 1, 5.0), (4, 2, 1.0), (1, 5, 2.0)]


@pytest.fixture(scope="module")
def items(spark):
    lines = spark.createDataFrame([(i + 1, line) for i, line in enumerate(ITEM_LINES)], "line_no long, line string")
    parsed = parse_movie_lines(lines, ["line_no"])
    return parsed.select("movie_id", "genres", release_year("title").alias("release_year"))


def _rows(spark, items, triples):
    df = spark.createDataFrame(triples, "user_id long, movie_id long, rating double")
    return df.join(items.select("movie_id", "release_year"), "movie_id", "left")


def test_item_lines(items):
    got = {r["movie_id"]: (r["release_year"], r["genres"]) for r in items.collect()}
    assert got == {1: ("1995", "Action|Comedy"), 2: ("1995", "Drama"), 3: ("500", "Comedy|Romance"),
                   4: (None, "Drama::Extra"), 5: ("2001", "")}


def _effects(model, key, j=0):
    return {r[key]: r["effect"] for r in model.effect_table(key, j).collect()}


def _close(got: dict, expected: dict):
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(float(v), abs=1e-12), k


def _rmse(model, rows, j=0, keys=None):
    scored = model.attach(rows.select(*EFFECT_KEYS, "rating"))
    return scored.agg(*rmse_columns({"r": model.prediction(j, keys)})).first()["r"]


def test_unpenalized_models(spark, items):
    fit, held = _rows(spark, items, FIT), _rows(spark, items, HELD)
    model = fit_effects(fit, [0.0])
    assert model.mu == 3.5
    _close(_effects(model, "movie_id"), {1: 1, 2: -1, 3: Q(1, 2), 4: Q(-3, 4)})
    _close(_effects(model, "user_id"), {1: Q(1, 3), 2: Q(-3, 4), 3: Q(5, 8)})
    _close(_effects(model, "release_year"), {"1995": Q(1, 24), "500": Q(-1, 3), None: Q(1, 16)})
    scored = model.attach(held.select(*EFFECT_KEYS, "rating"))
    row = scored.agg(*rmse_columns({
        "m1": F.lit(model.mu),
        "m2": model.prediction(0, ["movie_id"]),
        "m3": model.prediction(0, ["movie_id", "user_id"]),
        "m4": model.prediction(0),
    })).first()
    assert row["m1"] == pytest.approx(0.645497, abs=1e-6)
    assert row["m2"] == pytest.approx(0.433013, abs=1e-6)
    assert row["m3"] == pytest.approx(0.373454, abs=1e-6)
    assert row["m4"] == pytest.approx(0.511585, abs=1e-6)


def test_penalized_and_stale_mean(spark, items):
    fit, held = _rows(spark, items, FIT), _rows(spark, items, HELD)
    model = fit_effects(fit, [1.0])
    _close(_effects(model, "movie_id"), {1: Q(3, 4), 2: Q(-2, 3), 3: Q(1, 4), 4: Q(-1, 2)})
    _close(_effects(model, "user_id"), {1: Q(7, 24), 2: Q(-31, 48), 3: Q(5, 12)})
    _close(_effects(model, "release_year"), {"1995": Q(1, 16), "500": Q(-1, 48), None: Q(-13, 144)})
    assert _rmse(model, held) == pytest.approx(0.504385, abs=1e-6)
    stale = fit_effects(fit, [1.0], mu=3.0)
    _close(_effects(stale, "movie_id"), {1: Q(9, 8), 2: Q(-1, 3), 3: Q(1, 2), 4: Q(-1, 6)})
    _close(_effects(stale, "user_id"), {1: Q(41, 96), 2: Q(-17, 32), 3: Q(37, 72)})
    _close(_effects(stale, "release_year"), {"1995": Q(35, 432), "500": Q(7, 192), None: Q(-43, 864)})
    assert _rmse(stale, held) == pytest.approx(0.522258, abs=1e-6)


def test_grid_sweep_and_cold_starts(spark, items):
    fit, held, cold = _rows(spark, items, FIT), _rows(spark, items, HELD), _rows(spark, items, COLD)
    model = fit_effects(fit, PENALTY_GRID)
    curve = {r["penalty"]: r["rmse"] for r in sweep_rmse(model, held).collect()}
    best = min((r, p) for p, r in curve.items())
    assert best[1] == 0.5 and best[0] == pytest.approx(0.498123, abs=1e-6)
    single = fit_effects(fit, [1.0])
    assert curve[1.0] == pytest.approx(_rmse(single, held), abs=1e-12)
    for j in (0, model.index_of(1.0)):
        assert _rmse(model, cold, j) is None
    preds = [r["p"] for r in model.attach(cold.select(*EFFECT_KEYS, "rating")).select(model.prediction(0).alias("p")).collect()]
    assert preds == [None, None, None]


def test_negative_penalty_is_rejected(spark, items):
    with pytest.raises(ValueError):
        fit_effects(_rows(spark, items, FIT), [-1.0])


@pytest.mark.parametrize("only", [None, "user_id"])
@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_errors_in_one_pass_equal_separate_fits(spark, only, broadcast_bytes):
    """Made-up ratings of three folds, read in batches that cut users apart."""
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7", "spark.cinecast.broadcast.maxBytes": str(broadcast_bytes)}
    kept = {name: spark.conf.get(name, None) for name in settings}
    rows = [
        (user, movie, (user * 7 + movie * movie) % 10 / 2 + 0.5, None if movie % 5 == 0 else str(1990 + movie % 3), (user + movie) % 3)
        for user in range(25) for movie in range(20) if (user * movie) % 4 != 1
    ]
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, release_year string, fold int")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = penalty_errors(table, [0.0, 2.5], Workspace.fresh(spark, "test"), fits=(0, 2), only=only).collect()
    finally:
        for name, value in kept.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len(found) == 4
    for fold in (0, 2):
        model = fit_effects(table.filter(F.col("fold") != fold), [0.0, 2.5], only=only)
        curve = {r["penalty"]: r["rmse"] for r in sweep_rmse(model, table.filter(F.col("fold") == fold)).collect()}
        assert {r["penalty"]: (r["year"] / r["n"]) ** 0.5 for r in found if r["fit"] == fold} == pytest.approx(curve, rel=1e-12)


def test_errors_are_null_without_an_effect(spark, items):
    fit, cold = _rows(spark, items, FIT), _rows(spark, items, COLD)
    rows = fit.withColumn("fold", F.lit(1)).unionByName(cold.withColumn("fold", F.lit(0)))
    (strict,) = penalty_errors(rows, [1.0], Workspace.fresh(spark, "test")).collect()
    assert (strict["n"], strict["movie"], strict["user"], strict["year"]) == (3, None, None, None)
    (zeroed,) = penalty_errors(rows, [1.0], Workspace.fresh(spark, "test"), missing_as_zero=True).collect()
    model = fit_effects(fit, [1.0])
    scored = model.attach(cold.select(*EFFECT_KEYS, "rating"))
    error = F.pow(F.col("rating") - model.prediction(0, missing_as_zero=True), 2)
    assert zeroed["year"] == pytest.approx(scored.agg(F.sum(error)).first()[0])


def test_each_key_penalized_alone_in_one_pass(spark, items):
    rows = _rows(spark, items, FIT).withColumn("fold", F.lit(1))
    rows = rows.unionByName(_rows(spark, items, HELD).withColumn("fold", F.lit(0)))
    found = penalty_errors(rows, [0.0, 2.0], Workspace.fresh(spark, "test"), only=tuple(EFFECT_KEYS)).collect()
    assert len(found) == 6
    for key in EFFECT_KEYS:
        alone = penalty_errors(rows, [0.0, 2.0], Workspace.fresh(spark, "test"), only=key).collect()
        got = {r["penalty"]: r["year"] for r in found if r["penalized"] == key}
        assert got == pytest.approx({r["penalty"]: r["year"] for r in alone}, rel=1e-12)

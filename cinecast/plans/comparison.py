"""Jobs that ask how sure a comparison of models or penalties is."""

from __future__ import annotations

import math
import statistics

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecast.functions import utc_date_of_epoch
from cinecast.operators.effects import EFFECT_KEYS, PENALTY_GRID
from cinecast.operators.joins import broadcast_if_small
from cinecast.operators.resampling import resampled_sums
from cinecast.operators.tuning import penalty_errors
from cinecast.plans.modeling import MODEL_LABELS, tune_on_test
from cinecast.plans.pipeline import build_outer_split, build_sides
from cinecast.session import Workspace

INTERVAL_SCHEMA = "step int, method string, rmse double, previous_rmse double, low double, high double"


def model_difference_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gain of each model over the one before on test, with a 95% interval over users.

    A user's ratings have related errors, so whole users are resampled. Both models are scored on
    the same resample, which shows small but steady gains."""
    ws = Workspace.fresh(spark, "model_difference_interval")
    sides = build_sides(spark, base_dir, ws)
    steps = range(1, len(MODEL_LABELS) + 1)
    empty = [(step, MODEL_LABELS[step - 1], None, None, None, None) for step in steps[1:]]
    if sides.side("train").isEmpty() or sides.side("test").isEmpty():
        return spark.createDataFrame(empty, INTERVAL_SCHEMA)
    model = tune_on_test(sides, ws).tuned_model(ws)
    if model is None:
        return spark.createDataFrame(empty, INTERVAL_SCHEMA)
    test = model.attach(sides.side("test").select(*EFFECT_KEYS, "rating"))
    keys = [[], ["movie_id"], ["movie_id", "user_id"], EFFECT_KEYS]
    predictions = [model.prediction(0, k) for k in keys] + [model.prediction(1)]
    errors = [F.sum(F.pow(F.col("rating") - p, 2)).alias(f"e{step}") for step, p in zip(steps, predictions, strict=True)]
    users = ws.save(test.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("n"), *errors), "user_errors")

    columns = ["n", *(f"e{step}" for step in steps)]
    exact = np.array(users.agg(*(F.sum(c) for c in columns)).first(), np.float64)
    drawn = resampled_sums(users, columns)
    rmse, resampled = np.sqrt(exact[1:] / exact[0]), np.sqrt(drawn[:, 1:] / drawn[:, :1])
    low, high = np.quantile(resampled[:, :-1] - resampled[:, 1:], [0.025, 0.975], axis=0)
    rows = [
        (step, MODEL_LABELS[step - 1], *map(float, (rmse[step - 1], rmse[step - 2], low[step - 2], high[step - 2])))
        for step in steps[1:]
    ]
    return ws.save(spark.createDataFrame(rows, INTERVAL_SCHEMA), "model_difference_interval")


TIME_LABELS = ["Tuned effects", "Month effects", "Movie drift effects"]


def time_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test error of the tuned model, then with an effect per month, then with each movie's drift over the years.

    Both are fitted on what the step before leaves unexplained in the training rows."""
    ws = Workspace.fresh(spark, "time_model_comparison")
    sides = build_sides(spark, base_dir, ws, timed=True)
    schema = "step int, method string, rmse double"
    if sides.side("train").isEmpty():
        return spark.createDataFrame([], schema)
    model = tune_on_test(sides, ws).tuned_model(ws)
    if model is None:
        return spark.createDataFrame([], schema)
    penalty = model.penalties[1]
    day = utc_date_of_epoch("epoch_s")
    # Rows without a rating time share a month and a year of their own.
    year, month = (F.coalesce(x, F.lit(-(10**9))) for x in (F.year(day), F.year(day) * 12 + F.month(day)))

    def unexplained(side: str) -> DataFrame:
        rows = model.attach(sides.side(side).select(*EFFECT_KEYS, "rating", "epoch_s"), indexes=[1])
        left = (F.col("rating") - model.prediction(1)).alias("r")
        return ws.save(rows.select("movie_id", left, year.alias("year"), month.alias("month")), f"unexplained_{side}")

    def effects(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        sums = rows.groupBy(*keys).agg((F.sum("r") / (F.count(F.lit(1)) + penalty)).alias(name))
        return broadcast_if_small(ws.save(sums, name))

    def without(rows: DataFrame, table: DataFrame, keys: list[str], name: str) -> DataFrame:
        return rows.join(table, keys, "left").withColumn("r", F.col("r") - F.coalesce(name, F.lit(0.0)))

    train, test = unexplained("train"), unexplained("test")
    months = effects(train, ["month"], "month_effect")
    drifts = effects(without(train, months, ["month"], "month_effect"), ["movie_id", "year"], "drift")
    after_month = without(test, months, ["month"], "month_effect")
    after_drift = without(after_month, drifts, ["movie_id", "year"], "drift")
    errors = [rows.agg(F.sqrt(F.avg(F.col("r") * F.col("r")))).first()[0] for rows in (test, after_month, after_drift)]
    report = [(step, *row) for step, row in enumerate(zip(TIME_LABELS, errors, strict=True), 1)]
    return ws.save(spark.createDataFrame(report, schema), "time_model_comparison")


FOLDS = 5


def fold_number():
    """The fold of a rating, by a hash of its user and movie."""
    text = F.concat_ws(":", F.lit("1:fold"), F.col("user_id").cast("string"), F.col("movie_id").cast("string"))
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % FOLDS).cast("int")


def penalty_cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of each grid penalty over all development rows, each scored by a fit without its fold.

    The five fits share one pass over the rows."""
    ws = Workspace.fresh(spark, "penalty_cross_validation")
    dev = ws.save(build_outer_split(spark, base_dir, ws).side("dev").withColumn("fold", fold_number()), "folds")
    folds = tuple(sorted(r["fold"] for r in dev.select("fold").distinct().collect()))
    sums = []
    if len(folds) > 1:
        errors = penalty_errors(dev, PENALTY_GRID, ws, fits=folds, missing_as_zero=True).orderBy("penalty").collect()
        for fold in folds:
            own = [e for e in errors if e["fit"] == fold]
            sums.append([own[0]["n"], *(e["year"] for e in own)])
    rows = []
    for j, penalty in enumerate(PENALTY_GRID, 1):
        rmse = math.sqrt(sum(s[j] for s in sums) / sum(s[0] for s in sums)) if sums else None
        spread = statistics.stdev(math.sqrt(s[j] / s[0]) for s in sums) if sums else None
        rows.append((float(penalty), rmse, spread))
    lowest = min((r for _, r, _ in rows if r is not None), default=None)
    best = next((p for p, r, _ in rows if lowest is not None and r <= lowest * (1 + 1e-9)), None)
    schema = "penalty double, rmse double, fold_sd double, is_best boolean"
    return ws.save(spark.createDataFrame([(*row, row[0] == best) for row in rows], schema), "penalty_cross_validation")

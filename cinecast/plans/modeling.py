"""Jobs that fit, tune, compare and apply the additive effect models.

Protocol: fit on train, tune the penalty on test, refit on all development rows (train
plus test) at the tuned penalty and score validation once. ``reference_final_evaluation``
follows the validation-tuned protocol instead, which tunes on validation and refits
around the training mean; its RMSE is optimistic by design."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecast.functions import utc_date_of_epoch
from cinecast.operators.effects import (
    EFFECT_KEYS,
    PENALTY_GRID,
    EffectModel,
    best_penalty,
    fit_effects,
    mean_rating,
    rmse_columns,
)
from cinecast.operators.joins import broadcast_if_small
from cinecast.operators.profiling import genres_or_none
from cinecast.operators.tuning import penalty_errors
from cinecast.plans.pipeline import Sides, build_facts, build_sides
from cinecast.session import Workspace, broadcast_cell_limit

# Labels of the compared models, in step order.
MODEL_LABELS = [
    "Just the average",
    "Movie effects",
    "Movie and user effects",
    "Movie_user_year_effects",
    "Movie_reg_user_year_effects",
]

CURVE_SCHEMA = T.StructType([T.StructField("penalty", T.DoubleType()), T.StructField("rmse", T.DoubleType())])
REPORT_SCHEMA = T.StructType(
    [T.StructField("step", T.IntegerType()), T.StructField("method", T.StringType()), T.StructField("rmse", T.DoubleType())]
)


@dataclass
class TunedGrid:
    """Test errors of the models fitted on train, for the whole grid of penalties."""

    sides: Sides
    scores: dict[str, float | None]

    def curve(self) -> list[tuple[float, float | None]]:
        return [(p, self.scores[f"r{j}"]) for j, p in enumerate(PENALTY_GRID)]

    def best(self) -> tuple[float, float] | None:
        scored = [(r, p) for p, r in self.curve() if r is not None]
        if not scored:
            return None
        r, p = min(scored)
        return p, r

    def tuned_model(self, ws: Workspace, keys: list[str] = EFFECT_KEYS) -> EffectModel | None:
        """The effects fitted on train, unpenalized (index 0) and at the best penalty (index 1)."""
        best = self.best()
        if best is None:
            return None
        return fit_effects(
            self.sides.side("train"), [0.0, best[0]], keys, workspace=ws, name="tuned",
            max_broadcast_rows=broadcast_cell_limit(ws.spark),
        )


def _run(spark: SparkSession, base_dir: str, job: str) -> tuple[Workspace, Sides]:
    ws = Workspace.fresh(spark, job)
    return ws, build_sides(spark, base_dir, ws)


def _folded(sides: Sides, scored: str, fitted: list[str]) -> DataFrame:
    """Rows of the sides; fold 0 is the one to score."""
    return sides.side(scored, *fitted).withColumn("fold", F.when(F.col("side") == scored, 0).otherwise(1))


def _errors(sides: Sides, scored: str, fitted: list[str], ws: Workspace, name: str) -> list:
    """Squared errors on one side of the models fitted on others, per grid penalty."""
    return penalty_errors(_folded(sides, scored, fitted), PENALTY_GRID, ws, name).orderBy("penalty").collect()


def _rmse(squares: float | None, n: int) -> float | None:
    return None if squares is None or not n else math.sqrt(squares / n)


def tune_on_test(sides: Sides, ws: Workspace) -> TunedGrid:
    """Fit the grid on train and score test: models 1-4 and all 41 penalties at once.

    The grid starts at penalty 0, so its first row has the errors of the unpenalized models."""
    errors = _errors(sides, "test", ["train"], ws, "grid")
    plain = errors[0]
    scores = {label: _rmse(plain[step], plain["n"]) for label, step in (("m1", "mean"), ("m2", "movie"), ("m3", "user"))}
    return TunedGrid(sides, scores | {f"r{j}": _rmse(e["year"], e["n"]) for j, e in enumerate(errors)})


def _comparison_rows(grid: TunedGrid) -> list[tuple[int, str, float | None]]:
    best = grid.best()
    values = [grid.scores["m1"], grid.scores["m2"], grid.scores["m3"], grid.scores["r0"], None if best is None else best[1]]
    return [(i + 1, label, v) for i, (label, v) in enumerate(zip(MODEL_LABELS, values))]


def global_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of train rows and their mean rating, the baseline prediction."""
    _, sides = _run(spark, base_dir, "global_mean")
    return sides.side("train").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.avg("rating").alias("mean_rating")
    )


def _unpenalized(spark: SparkSession, base_dir: str, job: str, keys: list[str]) -> EffectModel:
    ws, sides = _run(spark, base_dir, job)
    return fit_effects(
        sides.side("train"), [0.0], keys, workspace=ws, name="effects", max_broadcast_rows=broadcast_cell_limit(spark)
    )


def movie_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-movie effect of the unpenalized movie model on train; writes the table."""
    model = _unpenalized(spark, base_dir, "movie_effects", ["movie_id"])
    return model.effect_table("movie_id")


def user_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user effect on the residuals of the movie model; writes the table."""
    model = _unpenalized(spark, base_dir, "user_effects", ["movie_id", "user_id"])
    return model.effect_table("user_id")


def year_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-release-year effect on the residuals of the movie and user model; writes the table."""
    model = _unpenalized(spark, base_dir, "year_effects", EFFECT_KEYS)
    return model.effect_table("release_year")


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """One labelled test RMSE for each of the five models."""
    ws, sides = _run(spark, base_dir, "model_comparison")
    grid = tune_on_test(sides, ws)
    return ws.save(spark.createDataFrame(_comparison_rows(grid), REPORT_SCHEMA), "model_comparison")


def penalty_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of the penalized model at each of the 41 grid penalties."""
    ws, sides = _run(spark, base_dir, "penalty_sweep")
    return spark.createDataFrame(tune_on_test(sides, ws).curve(), CURVE_SCHEMA)


def best_penalty_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The grid penalty with the lowest test RMSE (no row when every RMSE is NULL)."""
    ws, sides = _run(spark, base_dir, "best_penalty")
    best = tune_on_test(sides, ws).best()
    return spark.createDataFrame([best] if best else [], CURVE_SCHEMA)


def improvement_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of the year model divided by RMSE of the movie and user model."""
    ws, sides = _run(spark, base_dir, "improvement_ratio")
    report = spark.createDataFrame(_comparison_rows(tune_on_test(sides, ws)), REPORT_SCHEMA)
    r3 = F.max(F.when(F.col("step") == 3, F.col("rmse")))
    r4 = F.max(F.when(F.col("step") == 4, F.col("rmse")))
    return report.agg(F.when(r3 != 0, r4 / r3).alias("ratio"))


def regularized_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tuned model fitted on train: the mean and every movie, user and year effect."""
    ws, sides = _run(spark, base_dir, "regularized_effects")
    m = tune_on_test(sides, ws).tuned_model(ws)
    if m is None:
        return spark.createDataFrame(
            [], "kind string, movie_id bigint, user_id bigint, release_year string, effect double, penalty double"
        )
    penalty = m.penalties[1]
    schema = "kind string, movie_id bigint, user_id bigint, release_year string, effect double, penalty double"
    parts = [spark.createDataFrame([("mean", None, None, None, m.mu, penalty)], schema)]
    for kind, key in (("movie", "movie_id"), ("user", "user_id"), ("year", "release_year")):
        t = m.effect_table(key, 1)
        cols = {
            "kind": F.lit(kind),
            "movie_id": F.col("movie_id") if key == "movie_id" else F.lit(None).cast("bigint"),
            "user_id": F.col("user_id") if key == "user_id" else F.lit(None).cast("bigint"),
            "release_year": F.col("release_year") if key == "release_year" else F.lit(None).cast("string"),
            "effect": F.col("effect"),
            "penalty": F.lit(penalty),
        }
        parts.append(t.select(*[v.alias(k) for k, v in cols.items()]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return ws.save(out, "regularized_effects")


def effect_shrinkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each train movie's plain and penalized effect next to its rating count."""
    ws, sides = _run(spark, base_dir, "effect_shrinkage")
    model = tune_on_test(sides, ws).tuned_model(ws, ["movie_id"])
    if model is None:
        return spark.createDataFrame([], "movie_id bigint, n_rows bigint, plain_effect double, shrunk_effect double")
    return model.tables["movie_id"].select(
        "movie_id", F.col("n_rows").cast("bigint"), F.col("e0").alias("plain_effect"), F.col("e1").alias("shrunk_effect")
    )


def user_effect_shrinkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each train user's plain and penalized effect next to their rating count."""
    ws, sides = _run(spark, base_dir, "user_effect_shrinkage")
    model = tune_on_test(sides, ws).tuned_model(ws, ["movie_id", "user_id"])
    if model is None:
        return spark.createDataFrame([], "user_id bigint, n_rows bigint, plain_effect double, shrunk_effect double")
    return model.tables["user_id"].select(
        "user_id", "n_rows", F.col("e0").alias("plain_effect"), F.col("e1").alias("shrunk_effect")
    )


def penalty_sweep_by_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE over the penalty grid with one effect penalized at a time, best rows marked."""
    ws, sides = _run(spark, base_dir, "penalty_sweep_by_effect")
    rows = []
    effects = {"movie": "movie_id", "user": "user_id", "year": "release_year"}
    found = penalty_errors(
        _folded(sides, "test", ["train"]), PENALTY_GRID, ws, only=tuple(effects.values())
    ).orderBy("penalty").collect()
    for effect, key in effects.items():
        curve = [(e["penalty"], _rmse(e["year"], e["n"])) for e in found if e["penalized"] == key]
        lowest = min((rmse for _, rmse in curve if rmse is not None), default=None)
        best = next((p for p, rmse in curve if lowest is not None and rmse <= lowest * (1 + 1e-9)), None)
        rows += [(effect, p, rmse, p == best) for p, rmse in curve]
    return spark.createDataFrame(rows, "effect string, penalty double, rmse double, is_best boolean")


@dataclass
class FinalModel:
    grid: TunedGrid
    penalty: float
    model: EffectModel


def fit_final(sides: Sides, ws: Workspace) -> FinalModel | None:
    """Tune on test, then refit at the tuned penalty on train plus test.

    Returns None when no penalty can be tuned (every test RMSE is NULL)."""
    return fit_final_from_grid(tune_on_test(sides, ws), ws)


def fit_final_from_grid(grid: TunedGrid, ws: Workspace) -> FinalModel | None:
    """Refit on train plus test at the penalty tuned in ``grid``; None when none was tuned."""
    best = grid.best()
    if best is None:
        return None
    dev = grid.sides.side("train", "test")
    model = fit_effects(dev, [best[0]], EFFECT_KEYS, workspace=ws, name="final", max_broadcast_rows=broadcast_cell_limit(ws.spark))
    return FinalModel(grid, best[0], model)


def final_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refit on development rows at the tuned penalty and score validation once."""
    ws, sides = _run(spark, base_dir, "final_evaluation")
    final = fit_final(sides, ws)
    if final is None:
        return spark.createDataFrame([], "penalty double, rmse double, n_scored bigint")
    scored = final.model.attach(sides.side("validation").select(*EFFECT_KEYS, "rating"))
    out = scored.agg(
        F.lit(final.penalty).alias("penalty"),
        *rmse_columns({"rmse": final.model.prediction(0)}),
        F.count(F.lit(1)).cast("bigint").alias("n_scored"),
    )
    return ws.save(out, "final_evaluation")


def validation_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation RMSE of the five models, refitted on train plus test."""
    ws, sides = _run(spark, base_dir, "validation_model_comparison")
    best = tune_on_test(sides, ws).best()
    model = fit_effects(
        sides.side("train", "test"), [0.0, best[0] if best else 0.0], EFFECT_KEYS, workspace=ws, name="dev",
        max_broadcast_rows=broadcast_cell_limit(spark),
    )
    predictions = [
        F.lit(model.mu),
        model.prediction(0, ["movie_id"]),
        model.prediction(0, ["movie_id", "user_id"]),
        model.prediction(0),
        model.prediction(1) if best else F.lit(None).cast("double"),
    ]
    validation = model.attach(sides.side("validation").select(*EFFECT_KEYS, "rating"))
    scores = validation.agg(*rmse_columns({label: p for label, p in zip(MODEL_LABELS, predictions)})).first()
    rows = [(i, label, scores[label]) for i, label in enumerate(MODEL_LABELS, start=1)]
    return ws.save(spark.createDataFrame(rows, REPORT_SCHEMA), "validation_comparison")


def validation_error_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error and bias of the final model on validation by rating, genre and rating counts."""
    ws, sides = _run(spark, base_dir, "validation_error_breakdown")
    schema = "dimension string, segment string, n_rows bigint, rmse double, bias double"
    final = fit_final(sides, ws)
    if final is None:
        return spark.createDataFrame([], schema)
    model = final.model
    counted = lambda key: model.tables[key].select(key, F.col("n_rows").alias(f"n_{key}"))
    magnitude = lambda n: F.concat(F.lit("1"), F.repeat(F.lit("0"), F.length(F.col(n).cast("string")) - 1))
    scored = (
        model.attach(sides.side("validation").select("user_id", "movie_id", "release_year", "rating"))
        .select("user_id", "movie_id", "rating", (model.prediction(0) - F.col("rating")).alias("error"))
        .join(counted("user_id"), "user_id")
        .join(counted("movie_id"), "movie_id")
        .join(sides.outer.facts.dimension.select("movie_id", "genres"), "movie_id", "left")
    )
    segments = F.array(
        F.struct(F.lit("rating").alias("dimension"), F.col("rating").cast("decimal(3,1)").cast("string").alias("segment")),
        F.struct(F.lit("user_ratings").alias("dimension"), magnitude("n_user_id").alias("segment")),
        F.struct(F.lit("movie_ratings").alias("dimension"), magnitude("n_movie_id").alias("segment")),
    )
    by_genre = F.transform(
        genres_or_none("genres"), lambda g: F.struct(F.lit("genre").alias("dimension"), g.alias("segment"))
    )
    return (
        scored.select("error", F.explode(F.concat(segments, by_genre)).alias("s"))
        .groupBy("s.dimension", "s.segment")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sqrt(F.avg(F.pow("error", F.lit(2)))).alias("rmse"),
            F.avg("error").alias("bias"),
        )
    )


def genre_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of the tuned model, with genre effects, and with each user's genre taste."""
    ws, sides = _run(spark, base_dir, "genre_model_comparison")
    model = tune_on_test(sides, ws).tuned_model(ws)
    if model is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    # Dealt by user once and kept on the executors, as the tastes are sums per user.
    rows = sides.side("train", "test").select(*EFFECT_KEYS, "rating", (F.col("side") == "test").alias("tested"))
    left = (F.col("rating") - model.prediction(1)).alias("r")
    rows = model.attach(rows.repartition("user_id"), indexes=[1]).select("user_id", "movie_id", "tested", left).persist()
    try:
        scores = _genre_scores(rows, sides.outer.facts.dimension.select("movie_id", "genres"), model.penalties[1], ws)
    finally:
        rows.unpersist()
    return spark.createDataFrame([(i, name, rmse) for i, (name, rmse) in enumerate(scores.items(), start=1)], REPORT_SCHEMA)


def _genre_scores(rows: DataFrame, movies: DataFrame, penalty: float, ws: Workspace) -> dict[str, float | None]:
    """Test RMSE by step, from what the tuned model leaves unexplained (``r``) in ``tested`` and other rows."""
    shrunk = lambda total, n: total / (n + F.lit(penalty))
    # A rated movie missing from the catalogue has no genre, which is a group of its own.
    train = F.when(~F.col("tested"), F.col("r"))
    sums = rows.groupBy("movie_id").agg(F.count_if(~F.col("tested")).alias("n"), F.sum(train).alias("s"))
    rated = ws.save(sums.join(movies, "movie_id", "left"), "rated_movies")
    genre = F.coalesce("genre", F.lit("")).alias("genre")
    listed = rated.select("movie_id", "n", "s", F.explode(genres_or_none("genres")).alias("genre")).withColumn("genre", genre)
    effects = listed.filter("n > 0").groupBy("genre").agg(shrunk(F.sum("s"), F.sum("n")).alias("g"))
    of_movie = listed.join(effects, "genre", "left").groupBy("movie_id").agg(F.avg("g").alias("genre_effect"))
    of_movie = ws.save(rated.select("movie_id", "genres").join(of_movie, "movie_id"), "genre_effects")
    by_genre = rows.join(broadcast_if_small(of_movie), "movie_id").withColumn("genre", F.explode(genres_or_none("genres"))).withColumn("genre", genre)
    of_user = Window.partitionBy("user_id", "genre")
    taste = shrunk(F.sum(train - F.col("genre_effect")).over(of_user), F.count(train).over(of_user))
    tested = (
        by_genre.withColumn("t", F.coalesce(taste, F.lit(0.0)))
        .filter("tested")
        .groupBy("user_id", "movie_id", "r", "genre_effect")
        .agg(F.avg("t").alias("taste"))
    )
    steps = {"Tuned effects": F.lit(0.0), "Genre effects": F.col("genre_effect")}
    steps["User genre effects"] = F.col("genre_effect") + F.col("taste")
    return tested.agg(*rmse_columns(steps, label="r")).first().asDict()


def predict_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each validation rating next to the final model's prediction."""
    ws, sides = _run(spark, base_dir, "predict_ratings")
    final = fit_final(sides, ws)
    if final is None:
        return spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double, pred double")
    scored = final.model.attach(sides.side("validation").select("user_id", "movie_id", "release_year", "rating"))
    return scored.select("user_id", "movie_id", "rating", final.model.prediction(0).alias("pred"))


def _validation_curve(sides: Sides, ws: Workspace) -> DataFrame:
    errors = _errors(sides, "validation", ["train", "test"], ws, "dev_grid")
    return ws.spark.createDataFrame([(e["penalty"], _rmse(e["year"], e["n"])) for e in errors], CURVE_SCHEMA)


def validation_penalty_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation RMSE at each grid penalty of the model refitted on development rows."""
    ws, sides = _run(spark, base_dir, "validation_penalty_sweep")
    return _validation_curve(sides, ws)


def reference_final_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The validation-tuned protocol: tune on validation, refit on development around the train mean.

    Choosing the penalty on the rows that are then scored makes this RMSE optimistic; it is
    kept for comparison with published figures that used this protocol."""
    ws, sides = _run(spark, base_dir, "reference_final_evaluation")
    best = best_penalty(_validation_curve(sides, ws)).first()
    schema = CURVE_SCHEMA
    if best is None:
        return spark.createDataFrame([], schema)
    stale_mu = mean_rating(sides.side("train"))
    model = fit_effects(
        sides.side("train", "test"), [float(best["penalty"])], EFFECT_KEYS, mu=stale_mu,
        workspace=ws, name="stale_mean", max_broadcast_rows=broadcast_cell_limit(spark),
    )
    scored = model.attach(sides.side("validation").select(*EFFECT_KEYS, "rating"))
    return scored.agg(F.lit(float(best["penalty"])).alias("penalty"), *rmse_columns({"rmse": model.prediction(0)}))


def joint_ridge_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie, user and year effects fitted jointly by penalized least squares at the tuned
    penalty, with the minimized objective and the test RMSE."""
    from cinecast.operators.ridge import fit_joint_ridge, ridge_objective_and_rmse

    ws, sides = _run(spark, base_dir, "joint_ridge_effects")
    grid = tune_on_test(sides, ws)
    best = grid.best()
    schema = "penalty double, objective double, rmse double"
    if best is None:
        return spark.createDataFrame([], schema)
    train = sides.side("train")
    # The effects fitted one after the other are close to the joint ones: a warm start.
    effects = grid.tuned_model(ws, ["movie_id"]).tables["movie_id"].select("movie_id", F.col("e1").alias("score"))
    # A 1e-7 relative residual keeps the objective and test RMSE far inside 1e-6 of the optimum.
    fit = fit_joint_ridge(train, best[0], ws, tolerance=1e-7, start=effects)
    objective, rmse = ridge_objective_and_rmse(fit, train, sides.side("test"))
    return ws.save(spark.createDataFrame([(best[0], objective, rmse)], schema), "joint_ridge")


def recommend_top_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each user with train or test rows, the ten unseen movies with the highest
    prediction of the final model; writes the recommendation table."""
    from cinecast.operators.joins import null_safe_lookup
    from cinecast.operators.ranking import top_unseen

    ws, sides = _run(spark, base_dir, "recommend_top_movies")
    final = fit_final(sides, ws)
    if final is None:
        return spark.createDataFrame([], "user_id bigint, rank int, movie_id bigint, pred double")
    model = final.model
    limit = broadcast_cell_limit(spark)
    movies = model.effect_table("movie_id").select("movie_id", F.col("effect").alias("b_movie"))
    years = sides.outer.facts.dimension.select("movie_id", "release_year")
    movies = movies.join(years, "movie_id", "left")
    year_effects = model.effect_table("release_year").select("release_year", F.col("effect").alias("b_year"))
    movies = null_safe_lookup(movies, year_effects, "release_year", "inner", model.rows.get("release_year"), limit)
    scores = movies.select("movie_id", "b_movie", "b_year", (F.col("b_movie") + F.col("b_year")).alias("score"))
    # The model was fitted on train and test, so it has an effect for each of their users.
    users = model.effect_table("user_id").select("user_id", F.col("effect").alias("b_user"))
    pred = F.lit(model.mu) + F.col("b_movie") + F.col("b_user") + F.col("b_year")
    top = top_unseen(scores, sides.outer.facts.table, users, pred, ws, 10, 10, limit)
    return ws.save(top, "recommendations")


def recommendation_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often ten recommended movies include held-out ones the user liked, for the final
    model's order of movies and for the most-rated ones."""
    from cinecast.operators.ranking import top_unseen

    ws, sides = _run(spark, base_dir, "recommendation_quality")
    final = fit_final(sides, ws)
    schema = "method string, n_users bigint, n_liked bigint, n_hits bigint, hit_rate double, recall double"
    if final is None:
        return spark.createDataFrame([], schema)
    dev = sides.side("train", "test")
    liked = ws.save(sides.side("validation").filter("rating >= 4").select("user_id", "movie_id"), "liked")
    users = ws.save(liked.select("user_id").distinct(), "liking_users")
    years = sides.outer.facts.dimension.select("movie_id", F.coalesce("release_year", F.lit("")).alias("year"))
    year_effect = final.model.effect_table("release_year").select(
        F.coalesce("release_year", F.lit("")).alias("year"), F.col("effect").alias("b_year")
    )
    movies = (
        final.model.effect_table("movie_id")
        .join(years, "movie_id", "left")
        .withColumn("year", F.coalesce("year", F.lit("")))
        .join(year_effect, "year")
        .select("movie_id", F.round(F.col("effect") + F.col("b_year"), 9).alias("model"), F.col("n_rows").alias("popular"))
    )
    movies = ws.save(movies, "movie_scores")
    out = None
    for method in ("model", "popular"):
        scores = movies.select("movie_id", F.col(method).cast("double").alias("score"))
        top = top_unseen(
            scores, dev, users, F.col("score"), Workspace(spark, ws.path(method)), 10, 10, broadcast_cell_limit(spark)
        )
        hits = liked.join(top, ["user_id", "movie_id"]).agg(
            F.count(F.lit(1)).alias("n_hits"), F.count_distinct("user_id").alias("hit_users")
        )
        totals = liked.agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_liked"))
        part = totals.crossJoin(hits).select(  # one row each
            F.lit(method).alias("method"),
            "n_users",
            "n_liked",
            "n_hits",
            F.try_divide("hit_users", "n_users").alias("hit_rate"),
            F.try_divide("n_hits", "n_liked").alias("recall"),
        )
        out = part if out is None else out.unionByName(part)
    return out


BACKTEST_PENALTY = 5.0


def backtest_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The penalized model tested on the future: each calendar year predicted from earlier ones.

    Ratings whose time is too far off for a date belong to no year and take no part."""
    ws = Workspace.fresh(spark, "backtest_by_year")
    facts = build_facts(spark, base_dir, ws).table.select(
        *EFFECT_KEYS, "rating", F.year(utc_date_of_epoch("epoch_s")).alias("rating_year")
    )
    facts = ws.save(facts.filter("rating_year IS NOT NULL"), "dated_facts")
    years = sorted(r["rating_year"] for r in facts.select("rating_year").distinct().collect())
    rows = []
    for year in years[1:]:  # a few dozen calendar years at most
        model = fit_effects(
            facts.filter(F.col("rating_year") < year), [BACKTEST_PENALTY], EFFECT_KEYS, workspace=ws,
            name=f"before_{year}", max_broadcast_rows=broadcast_cell_limit(spark),
        )
        scored = model.attach(facts.filter(F.col("rating_year") == year))
        predictions = {"rmse": model.prediction(0, missing_as_zero=True), "mean_rmse": F.lit(model.mu)}
        r = scored.agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.count_if(~model.found("user_id")).alias("n_new_user"),
            F.count_if(~model.found("movie_id")).alias("n_new_movie"),
            *rmse_columns(predictions),
        ).first()
        n_fit = model.tables["release_year"].agg(F.sum("n_rows")).first()[0]
        rows.append((year, n_fit, r["n_scored"], r["n_new_user"], r["n_new_movie"], r["rmse"], r["mean_rmse"]))
    schema = (
        "rating_year int, n_fit bigint, n_scored bigint, n_new_user bigint, n_new_movie bigint, "
        "rmse double, mean_rmse double"
    )
    return spark.createDataFrame(rows, schema)


# Settings of the latent factor comparison: factors, ALS penalty and sweeps. With a
# penalty of 0.1 the factors overfit the effect model's residuals; 0.5 leaves the combined
# model no worse than the effects alone when the residuals carry no latent structure.
FACTOR_RANK = 10
FACTOR_REG = 0.5
FACTOR_ITERATIONS = 10


def latent_factor_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of latent factor models next to the tuned effect model.

    Three rows: the penalized effect model at the tuned penalty; ALS factors fitted to
    the ratings; and ALS factors fitted to the residuals of that effect model, added to
    its prediction."""
    from cinecast.operators.factors import factor_predictions, fit_factors

    ws, sides = _run(spark, base_dir, "latent_factor_model")
    model = tune_on_test(sides, ws).tuned_model(ws)
    schema = "step int, method string, factors int, reg_param double, rmse double"
    if model is None:
        return spark.createDataFrame([], schema)
    train = model.attach(sides.side("train").select("user_id", "movie_id", "release_year", "rating"), indexes=[1])
    train = train.withColumn("residual", F.col("rating") - model.prediction(1))
    test = model.attach(sides.side("test").select("user_id", "movie_id", "release_year", "rating"), indexes=[1])
    test = test.withColumn("effects", model.prediction(1))
    train = ws.save(train.select("user_id", "movie_id", "rating", "residual"), "factor_train")
    test = ws.save(test.select("user_id", "movie_id", "rating", "effects"), "factor_test")

    plain, pu, pm = fit_factors(train, "rating", FACTOR_RANK, FACTOR_REG, FACTOR_ITERATIONS, ws)
    hybrid, hu, hm = fit_factors(train, "residual", FACTOR_RANK, FACTOR_REG, FACTOR_ITERATIONS, ws)
    scored = factor_predictions(plain, pu, pm, test, "factors_only")
    scored = factor_predictions(hybrid, hu, hm, scored, "residual_factors")
    row = scored.agg(
        *rmse_columns(
            {
                "effects": F.col("effects"),
                "factors_only": F.col("factors_only"),
                "hybrid": F.col("effects") + F.col("residual_factors"),
            }
        )
    ).first()
    penalty = model.penalties[1]
    rows = [
        (1, "Movie_reg_user_year_effects", None, penalty, row["effects"]),
        (2, "Latent factors", FACTOR_RANK, FACTOR_REG, row["factors_only"]),
        (3, "Effects plus latent factors of residuals", FACTOR_RANK, FACTOR_REG, row["hybrid"]),
    ]
    return ws.save(spark.createDataFrame(rows, schema), "factor_comparison")

"""Joint ridge fit of movie, user and year effects by preconditioned conjugate gradient.

Minimizes, over train rows with mean mu,

    sum (rating - mu - b_movie - b_user - b_year)^2 + L * (sum b_movie^2 + sum b_user^2 + sum b_year^2)

A movie has one release year, so a row only sees the score s = b_movie + b_year of its movie. For
given scores the best user effects are shrunk means of what the scores leave over, and the best
year effect is sum of s / (movies of the year + 1). Both are substituted, which leaves one
well-conditioned system over movie scores. A step of the solver looks up a score per row, sums
per user, and sums per movie; nothing of size users or movies reaches the driver. The ratings are dealt
by user once and stay on the executors meanwhile, so a step shuffles sums per movie, never ratings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from cinecast.operators.effects import rmse_columns
from cinecast.operators.joins import broadcast_if_small


@dataclass
class RidgeFit:
    """``movies`` has movie_id, year, score and effect; ``users`` user_id and effect; ``years`` year
    and effect. A NULL release year is the year ''."""

    mu: float
    penalty: float
    movies: DataFrame
    users: DataFrame
    years: DataFrame
    iterations: int


def fit_joint_ridge(
    train: DataFrame,
    penalty: float,
    workspace,
    tolerance: float = 1e-7,
    max_iterations: int = 500,
    start: DataFrame | None = None,
) -> RidgeFit:
    """Fit on user_id, movie_id, release_year and rating.

    Ends when the residual norm is below ``tolerance`` times that of the right-hand side, and
    raises RuntimeError if it isn't after ``max_iterations``. ``start`` (movie_id, score) is a first
    guess, such as the effects fitted one after the other."""
    if penalty < 0:
        raise ValueError("penalty must not be negative")
    rows = train.select("user_id", "movie_id", F.coalesce("release_year", F.lit("")).alias("year"), "rating")
    rows = rows.repartition("user_id").sortWithinPartitions("user_id").persist()
    try:
        return _solved(rows, penalty, workspace, tolerance, max_iterations, start)
    finally:
        rows.unpersist()


def _solved(
    rows: DataFrame, penalty: float, workspace, tolerance: float, max_iterations: int, start: DataFrame | None
) -> RidgeFit:
    """The fit on ``rows``, which are cached and dealt by user."""
    mu = float(rows.agg(F.avg("rating")).first()[0])
    own = Window.partitionBy("user_id")
    of_user = {"t": F.col("rating") - mu, "inv": 1 / (F.count(F.lit(1)).over(own) + penalty)}
    rated = rows.withColumns(of_user).withColumn("t_sum", F.sum("t").over(own))
    movies = rated.groupBy("movie_id", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("t") - F.col("t_sum") * F.col("inv")).alias("b"),
        F.sum("inv").alias("inv_sum"),
    )
    shares = movies.groupBy("year").agg((1 / (F.count(F.lit(1)) + 1)).alias("share"))
    diagonal = F.col("n") - F.col("inv_sum") + penalty * (1 - F.col("share"))
    # A movie whose raters rated nothing else has an empty equation at penalty 0.
    safe = F.when(diagonal > 1e-9, diagonal).otherwise(1.0).alias("d")
    movies = workspace.save(movies.join(shares, "year").select("movie_id", "year", "n", "share", "b", safe), "ridge_movies")

    def looked_up(scores: DataFrame, column: str) -> DataFrame:
        return rows.join(broadcast_if_small(scores.select("movie_id", F.col(column).alias("v"))), "movie_id")

    def applied(state: DataFrame, column: str) -> DataFrame:
        """``state`` with ``applied``: the system's matrix times the column."""
        mean = F.sum("v").over(own) / (F.count(F.lit(1)).over(own) + penalty)
        back = looked_up(state, column).select("movie_id", mean.alias("u")).groupBy("movie_id").agg(F.sum("u").alias("u"))
        of_year = state.groupBy("year").agg(F.sum(F.col(column) * F.col("share")).alias("y"))
        total = F.col("n") * F.col(column) - F.col("u") + penalty * (F.col(column) - F.col("y"))
        return state.join(back, "movie_id").join(of_year, "year").withColumn("applied", total).drop("u", "y")

    goal = tolerance * float(movies.agg(F.sum(F.col("b") * F.col("b"))).first()[0] or 0.0) ** 0.5
    if start is None:
        state = movies.withColumns({"x": F.lit(0.0), "r": F.col("b")})
    else:
        state = movies.join(start, "movie_id", "left").withColumn("x", F.coalesce("score", F.lit(0.0))).drop("score")
        state = applied(workspace.save(state, "ridge_start"), "x").withColumn("r", F.col("b") - F.col("applied"))
    state = workspace.save(state.drop("b", "applied").withColumn("p", F.col("r") / F.col("d")), "ridge_0")
    products = (F.sum(F.col("r") * F.col("r") / F.col("d")), F.sum(F.col("r") * F.col("r")))
    rz, rr = state.agg(*products).first()
    step = 0
    while rr**0.5 > goal:
        if step == max_iterations:
            raise RuntimeError(f"The ridge fit did not converge in {max_iterations} iterations")
        step += 1
        seen = Observation(f"ridge_{step}")
        moved = applied(state, "p").observe(seen, F.sum(F.col("p") * F.col("applied")).alias("curve"))
        moved = workspace.save(moved, f"ridge_{step}")
        alpha = rz / seen.get["curve"]
        moved = moved.withColumns(
            {"x": F.col("x") + alpha * F.col("p"), "r": F.col("r") - alpha * F.col("applied")}
        ).drop("applied")
        previous, (rz, rr) = rz, moved.agg(*products).first()
        state = moved.withColumn("p", F.col("r") / F.col("d") + rz / previous * F.col("p"))

    scores = workspace.save(state.select("movie_id", "year", "share", F.col("x").alias("score")), "ridge_scores")
    years = scores.groupBy("year").agg(F.sum(F.col("score") * F.col("share")).alias("effect"))
    of_year = years.withColumnRenamed("effect", "y")
    fitted = scores.join(of_year, "year").select("movie_id", "year", "score", (F.col("score") - F.col("y")).alias("effect"))
    left_over = F.sum(F.col("rating") - mu - F.col("v")) / (F.count(F.lit(1)) + penalty)
    user_effects = looked_up(scores, "score").groupBy("user_id").agg(left_over.alias("effect"))
    user_effects = workspace.save(user_effects, "ridge_user_effects")
    return RidgeFit(mu, penalty, workspace.save(fitted, "ridge_movie_effects"), user_effects, years, step)


def ridge_objective_and_rmse(fit: RidgeFit, train: DataFrame, test: DataFrame) -> tuple[float, float | None]:
    """The minimized objective on train and the RMSE of the fitted predictions on test.

    The RMSE is NULL when a test row has a user, movie or year without an effect."""
    scores = broadcast_if_small(fit.movies.select("movie_id", "score"))
    users = fit.users.withColumnRenamed("effect", "b_user")
    # Squares of e - b add up to sum(e^2) - 2 b sum(e) + n b^2, so only sums per user meet the user effects.
    scored = lambda rows: rows.select("user_id", "movie_id", "rating").join(scores, "movie_id", "left")
    e = F.col("rating") - fit.mu - F.col("score")
    sums = scored(train).groupBy("user_id").agg(F.sum(e * e).alias("ee"), F.sum(e).alias("e"), F.count(e).alias("n"))
    b = F.col("b_user")
    errors = sums.join(users, "user_id").agg(F.sum(F.col("ee") - 2 * b * F.col("e") + F.col("n") * b * b)).first()[0] or 0.0
    squares = [t.agg(F.sum(F.col("effect") * F.col("effect"))).first()[0] or 0.0 for t in (fit.movies, fit.users, fit.years)]
    pred = F.lit(fit.mu) + F.col("score") + b
    rmse = scored(test).join(users, "user_id", "left").agg(*rmse_columns({"rmse": pred})).first()["rmse"]
    return errors + fit.penalty * sum(squares), rmse

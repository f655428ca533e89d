"""Jobs that profile the development rows and summarise the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecast.operators import periods, profiling
from cinecast.operators.joins import null_safe_lookup
from cinecast.plans.pipeline import FACT_COLUMNS, OuterSplit, build_outer_split, clean_log, written_dimension
from cinecast.session import Workspace, broadcast_cell_limit
from cinecast.sources.tables import read_rating_events

# Columns profiled as numbers and as text.
NUMERIC_PROFILE = ["user_id", "movie_id", "rating", "epoch_s"]
TEXT_PROFILE = ["title", "genres"]


def _outer(spark: SparkSession, base_dir: str, job: str) -> tuple[Workspace, OuterSplit]:
    ws = Workspace.fresh(spark, job)
    return ws, build_outer_split(spark, base_dir, ws)


def profile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, quartiles, mean, max and missing count per development column."""
    _, outer = _outer(spark, base_dir, "profile_summary")
    return spark.createDataFrame(_summary_rows(outer.facts_of("dev")), SUMMARY_SCHEMA)


SUMMARY_SCHEMA = (
    "column_name string, kind string, min double, q1 double, median double, mean double, q3 double, "
    "max double, n_null bigint, n_rows bigint"
)


def _summary_rows(facts: DataFrame) -> list[tuple]:
    """One row of SUMMARY_SCHEMA per profiled column of a side's facts."""
    counts = facts.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}") for c in NUMERIC_PROFILE + TEXT_PROFILE],
        *[F.min(F.col(c).cast("double")).alias(f"min_{c}") for c in NUMERIC_PROFILE],
        *[F.max(F.col(c).cast("double")).alias(f"max_{c}") for c in NUMERIC_PROFILE],
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in NUMERIC_PROFILE],
    ).first()
    rows = []
    quartiles = profiling.exact_quantiles_many(facts, NUMERIC_PROFILE, [0.25, 0.5, 0.75])
    for c in NUMERIC_PROFILE:
        q1, median, q3 = quartiles[c]
        rows.append(
            (c, "numeric", counts[f"min_{c}"], q1, median, counts[f"mean_{c}"], q3, counts[f"max_{c}"],
             counts[f"null_{c}"], counts["n_rows"])
        )
    for c in TEXT_PROFILE:
        rows.append((c, "character", None, None, None, None, None, None, counts[f"null_{c}"], counts["n_rows"]))
    return rows


def validation_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, type, missing count and, for numbers, range, quartiles and mean of each
    validation column."""
    _, outer = _outer(spark, base_dir, "validation_profile")
    facts = outer.facts_of("validation").select(*NUMERIC_PROFILE, *TEXT_PROFILE)
    types = dict(facts.dtypes)
    rows = [
        (i, name, types[name], *numbers, n_null, n_rows)
        for i, (name, _, *numbers, n_null, n_rows) in enumerate(_summary_rows(facts), start=1)
    ]
    schema = SUMMARY_SCHEMA.replace("kind string", "data_type string")
    return spark.createDataFrame(rows, f"position int, {schema}")


def profile_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the development and validation sides hold any missing cell."""
    _, outer = _outer(spark, base_dir, "profile_missing")
    cols = ["user_id", "movie_id", "rating", "epoch_s", "title", "genres"]
    out = None
    for side in ("dev", "validation"):
        part = profiling.missing_cells(outer.facts_of(side).select(*cols), cols)
        part = part.select(F.lit(side).alias("side"), "n_missing", (F.col("n_missing") > 0).alias("any_missing"))
        out = part if out is None else out.unionByName(part)
    return out


def profile_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """The development table's columns in order with their types and the row count."""
    _, outer = _outer(spark, base_dir, "profile_structure")
    return profiling.table_structure(outer.facts_of("dev")).select("position", "column_name", "data_type", "n_rows")


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six development rows with the smallest (user_id, movie_id)."""
    _, outer = _outer(spark, base_dir, "preview_rows")
    top = profiling.first_rows(outer.facts_of("dev"), ["user_id", "movie_id"], 6)
    return top.select("rank", *FACT_COLUMNS)


def validation_preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six validation rows with the smallest (user_id, movie_id)."""
    _, outer = _outer(spark, base_dir, "validation_preview_rows")
    top = profiling.first_rows(outer.facts_of("validation"), ["user_id", "movie_id"], 6)
    return top.select("rank", *FACT_COLUMNS)


def ratings_per_release_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Development ratings per release year (NULL year one row)."""
    _, outer = _outer(spark, base_dir, "ratings_per_release_year")
    return outer.side("dev").groupBy("release_year").agg(F.count(F.lit(1)).cast("bigint").alias("n_ratings"))


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Development ratings per half-star bin, with the overall mean."""
    _, outer = _outer(spark, base_dir, "rating_histogram")
    return profiling.rating_bins(outer.side("dev"), 0.5)


def release_year_group_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every development rating with the number of development ratings of its release year."""
    ws, outer = _outer(spark, base_dir, "release_year_group_size")
    dev = outer.side("dev")
    sizes, n = ws.save_counted(
        dev.groupBy("release_year").agg(F.count(F.lit(1)).cast("bigint").alias("year_rows")), "year_sizes"
    )
    joined = null_safe_lookup(dev, sizes, "release_year", "left", n, broadcast_cell_limit(spark))
    return joined.select("user_id", "movie_id", "release_year", "year_rows")


def genre_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings, movies and mean rating per normalized genre."""
    ws = Workspace.fresh(spark, "genre_breakdown")
    per_movie = profiling.movie_sums(clean_log(spark, base_dir))
    genres = written_dimension(spark, base_dir, ws).select("movie_id", "genres")
    return profiling.genre_stats(per_movie.join(genres, "movie_id", "left"))


def movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie: title, ratings, mean and first and last rating time."""
    ws = Workspace.fresh(spark, "movie_rating_stats")
    stats = profiling.key_stats(clean_log(spark, base_dir), "movie_id")
    titles = written_dimension(spark, base_dir, ws).select("movie_id", "title")
    joined = stats.join(titles, "movie_id", "left")
    return joined.select("movie_id", "title", "n_ratings", "mean_rating", "first_rating_time", "last_rating_time")


def user_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: ratings, mean and first and last rating time."""
    return profiling.key_stats(clean_log(spark, base_dir), "user_id")


def movie_popularity_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most-rated movies, ties to the smaller id."""
    ws = Workspace.fresh(spark, "movie_popularity_top")
    stats = clean_log(spark, base_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    top = profiling.first_rows(stats, [F.col("n_ratings").desc(), F.col("movie_id").asc()], 20)
    titles = written_dimension(spark, base_dir, ws).select("movie_id", "title")
    top = top.join(titles, "movie_id", "left")
    return top.select("rank", "movie_id", "title", "n_ratings", "mean_rating")


def user_activity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of users per number of ratings."""
    per_user = clean_log(spark, base_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return per_user.groupBy(F.col("n_ratings").cast("bigint").alias("n_ratings")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users")
    )


def ratings_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts and mean rating per UTC month of rating time."""
    return profiling.monthly_volume(clean_log(spark, base_dir))


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct users, movies and user-movie pairs (about 1% error)."""
    events = read_rating_events(spark, base_dir)
    rsd = 0.01
    pair = F.when(F.col("movie_id").isNotNull(), F.struct("user_id", "movie_id"))
    return events.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("movies"),
        F.approx_count_distinct(pair, rsd).cast("double").alias("pairs"),
    )


def approx_profile_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of ids and rating times of the clean ratings (rank error under 1%)."""
    clean = clean_log(spark, base_dir)
    cols = ["user_id", "movie_id", "epoch_s"]
    pcts = [25, 50, 75]
    accuracy = 1000
    wide = clean.agg(
        *[F.percentile_approx(F.col(c), F.array(*[F.lit(p / 100) for p in pcts]), accuracy).alias(c) for c in cols]
    )
    stacked = ", ".join(f"'{c}', {p}, CAST(`{c}`[{i}] AS DOUBLE)" for c in cols for i, p in enumerate(pcts))
    return wide.selectExpr(f"stack({len(cols) * len(pcts)}, {stacked}) AS (column_name, pct, value)").select(
        "column_name", F.col("pct").cast("int"), "value"
    )


def audience_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """About how many users were active and movies rated in each month and the year up to it.

    The log is read once, for a written sketch per month; any range of months is answered from those."""
    ws = Workspace.fresh(spark, "audience_by_period")
    sketches = ws.save(periods.monthly_sketches(clean_log(spark, base_dir)), "monthly_sketches")
    year = periods.audience(sketches, 12).withColumnsRenamed({"users": "users_12m", "movies": "movies_12m"})
    return periods.audience(sketches).join(year, "month")


#: What a further period must save in squared error to be worth it.
CHANGE_PENALTY = 10.0


def rating_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The periods in which each movie kept one rating level."""
    return periods.level_periods(periods.monthly_sums(clean_log(spark, base_dir)), CHANGE_PENALTY)

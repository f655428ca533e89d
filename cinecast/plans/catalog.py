"""Jobs that clean the rating log and the catalogue and report on their quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecast.functions import utc_date_of_epoch
from cinecast.operators import cleaning, likes, quality
from cinecast.operators.coordination import coordinated_groups
from cinecast.operators.density import dense_core
from cinecast.operators.history import rating_periods
from cinecast.operators.profiling import movie_sums
from cinecast.plans.pipeline import build_facts, clean_log, written_dimension
from cinecast.session import Workspace, broadcast_cell_limit
from cinecast.sources.tables import read_movie_catalog, read_rating_events


def clean_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean fact table: one current valid rating per user and movie.

    Writes the table and a quarantine of the rows dropped as invalid, with reasons."""
    ws = Workspace.fresh(spark, "clean_ratings")
    events = read_rating_events(spark, base_dir)
    ws.save(cleaning.invalid_ratings(events), "quarantine_invalid_ratings")
    return ws.save(cleaning.latest_valid_ratings(events), "clean_ratings")


def movie_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per catalogue movie id; conflicting listings are flagged and blanked."""
    ws = Workspace.fresh(spark, "movie_dimension")
    dim = ws.save(cleaning.movie_dimension(read_movie_catalog(spark, base_dir)), "movie_dimension")
    cleaning.assert_unique(dim, ["movie_id"], "movie_dimension")
    return dim


def extract_release_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalogue listing with the release year read from its title."""
    return cleaning.listing_release_years(read_movie_catalog(spark, base_dir))


def rating_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean ratings enriched with title, genres, release year and rating time."""
    ws = Workspace.fresh(spark, "rating_facts")
    return ws.save(build_facts(spark, base_dir, ws, quarantine=True).titled, "rating_facts")


def catalog_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue ids listed more than once, which would multiply ratings in a join."""
    return cleaning.duplicated_catalog_ids(read_movie_catalog(spark, base_dir))


def orphan_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalogue."""
    return quality.orphan_movies(read_rating_events(spark, base_dir), read_movie_catalog(spark, base_dir))


def validate_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the log failing each quality rule; flagged rows go to a quarantine table."""
    ws = Workspace.fresh(spark, "validate_ratings")
    ids, n_ids = ws.save_counted(read_movie_catalog(spark, base_dir).select("movie_id").distinct(), "catalog_ids")
    flags = cleaning.rating_rule_flags(
        read_rating_events(spark, base_dir), ids, n_ids, broadcast_cell_limit(spark)
    )
    flags = ws.save(flags, "rating_rule_flags")
    every_rule = F.concat(
        "rules",
        F.when(F.col("repeat_rows") > 0, F.array(F.lit("repeat_row"))).otherwise(F.array()),
        F.when(F.col("superseded"), F.array(F.lit("superseded"))).otherwise(F.array()),
    )
    flagged = flags.withColumn("rules", every_rule).filter(F.size("rules") > 0)
    ws.save(flagged, "quarantine_flagged_ratings")
    return cleaning.rule_counts(flags)


def duplicate_rating_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-movie pairs logged more than once: redeliveries versus re-ratings."""
    return quality.repeated_pairs(read_rating_events(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late rating rows arrive, by delay bucket."""
    return quality.arrival_delays(read_rating_events(spark, base_dir))


def genre_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre spellings in the catalogue grouped by normalized name."""
    return quality.genre_spellings(read_movie_catalog(spark, base_dir))


def implausible_release_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies whose release year is before 1880 or after the year of their first rating."""
    ws = Workspace.fresh(spark, "implausible_release_years")
    first = clean_log(spark, base_dir).groupBy("movie_id").agg(F.min(utc_date_of_epoch("epoch_s")).alias("__first"))
    first_year = F.year("__first")
    movies = written_dimension(spark, base_dir, ws).filter(~F.col("conflicting") & F.col("release_year").isNotNull())
    # A number too long for any integer type is later than every year.
    year = F.coalesce(F.col("release_year").try_cast("bigint"), F.lit(2**63 - 1))
    return (
        movies.join(first, "movie_id", "left")
        .withColumn("first_rating_year", first_year.cast("int"))
        .filter((year < 1880) | (year > F.col("first_rating_year")))
        .select("movie_id", "title", "release_year", "first_rating_year")
    )


def facts_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline counts of the fact table and the catalogue."""
    ws = Workspace.fresh(spark, "facts_overview")
    catalog_rows = read_movie_catalog(spark, base_dir).agg(F.count(F.lit(1)).alias("n_catalog_rows"))
    clean = ws.save(clean_log(spark, base_dir).select("user_id", "movie_id", "rating"), "clean_ratings")
    dimension = written_dimension(spark, base_dir, ws).select("movie_id", "title", "release_year")
    per_movie = movie_sums(clean).join(dimension, "movie_id", "left")
    rows_without = lambda column: F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0))
    stats = per_movie.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_facts"),
        F.count(F.lit(1)).alias("n_movies"),
        rows_without("title").alias("n_null_title"),
        rows_without("release_year").alias("n_null_year"),
        F.try_divide(F.sum("s"), F.sum("n")).alias("mean_rating"),
    )
    users = clean.agg(F.count_distinct("user_id").alias("n_users"))
    # Three tables of one row each.
    return stats.crossJoin(users).crossJoin(catalog_rows).select(
        F.col("n_facts").cast("bigint"),
        F.col("n_users").cast("bigint"),
        F.col("n_movies").cast("bigint"),
        F.col("n_catalog_rows").cast("bigint"),
        F.col("n_null_title").cast("bigint"),
        F.col("n_null_year").cast("bigint"),
        "mean_rating",
    )


def rating_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating with the period in which it held, to rebuild the ratings of any past moment.

    ``operators.history.ratings_at`` and ``ratings_when`` answer from the written table."""
    ws = Workspace.fresh(spark, "rating_history")
    return ws.save(rating_periods(read_rating_events(spark, base_dir)), "rating_history")


#: From this rating on, a user counts as liking a movie.
LIKED = 4.0


def also_liked_movies(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """For each movie the ten that the same users like most, for 'also liked' lists."""
    ws = Workspace.fresh(spark, "also_liked_movies")
    liked = ws.save(clean_log(spark, base_dir).filter(F.col("rating") >= LIKED).select("user_id", "movie_id"), "likes")
    n_likes = F.count(F.lit(1)).alias("n_likes")
    heavy = ws.save(liked.groupBy("user_id").agg(n_likes).filter(F.col("n_likes") > likes.BLOCK), "heavy_raters")
    per_movie = ws.save(liked.groupBy("movie_id").agg(n_likes), "movie_likes")
    pairs = likes.common_likes(liked, heavy)
    return ws.save(likes.most_similar(pairs, per_movie, top), "also_liked_movies")


def coordinated_raters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of users who rate the same movies in the same hours, a sign of arranged votes."""
    ws = Workspace.fresh(spark, "coordinated_raters")
    hour = F.call_function("div", F.col("epoch_s"), F.lit(3600)) - (F.col("epoch_s") % 3600 < 0).cast("bigint")
    acts = ws.save(clean_log(spark, base_dir).select("user_id", "movie_id", hour.alias("hour")), "rated_hours")
    return ws.save(coordinated_groups(acts, ws), "coordinated_raters")


def dense_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest part of the facts in which every user and movie has five ratings or more."""
    ws = Workspace.fresh(spark, "dense_ratings")
    return dense_core(clean_log(spark, base_dir).select("user_id", "movie_id", "rating", "epoch_s"), 5, ws)

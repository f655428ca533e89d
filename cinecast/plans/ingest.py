"""Jobs that ingest text dumps and fetched zip archives into typed tables."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecast.functions import bounded_epoch_to_time, epoch_in_seconds, is_half_star
from cinecast.operators.cleaning import invalid_ratings, latest_valid_ratings
from cinecast.operators.cleaning import movie_dimension as reduce_movies
from cinecast.operators.effects import EFFECT_KEYS
from cinecast.operators.joins import broadcast_if_small
from cinecast.operators.titles import close_titles, normal_title
from cinecast.plans.pipeline import Facts, split_inner, split_outer
from cinecast.session import Workspace, read_existing
from cinecast.sources import archives as zips
from cinecast.sources import dumps
from cinecast.sources.tables import read_archives, read_dump_lines, read_movie_catalog, read_rating_events

LINE_KEYS = ["file_name", "line_no"]
ARCHIVE_LINE_KEYS = ["archive_id", "line_no"]
DATA_FILES = ("ratings.dat", "movies.dat")


# ---------------------------------------------------------------- text dumps


def _dump_ratings(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = dumps.lines_of_file(read_dump_lines(spark, base_dir), "ratings.dat")
    return dumps.parse_rating_lines(lines, LINE_KEYS)


def parse_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ratings of the well-formed ratings.dat dump lines; writes them and the quarantine."""
    ws = Workspace.fresh(spark, "parse_rating_lines")
    ratings, quarantine = _dump_ratings(spark, base_dir)
    ws.save(quarantine, "quarantine_dump_lines")
    return ws.save(ratings, "dump_ratings")


def dump_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ratings.dat dump lines that fail to parse, with the first reason that applies."""
    return _dump_ratings(spark, base_dir)[1]


def parse_movie_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """movies.dat dump lines split into movie id, title and genres."""
    lines = dumps.lines_of_file(read_dump_lines(spark, base_dir), "movies.dat")
    return dumps.parse_movie_lines(lines, LINE_KEYS)


def latest_dump_ratings(ratings: DataFrame) -> DataFrame:
    """One half-star rating per user and movie: largest epoch_s, then largest rating."""
    kept = (
        ratings.filter(is_half_star("rating"))
        .withColumn("epoch_s", epoch_in_seconds("epoch_s"))
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("epoch_s", "rating")).alias("kept"))
    )
    return kept.select("user_id", "movie_id", "kept.rating", "kept.epoch_s")


def facts_from_parsed(ratings: DataFrame, movies: DataFrame, ws: Workspace) -> Facts:
    """Enriched facts from parsed ratings and raw movie rows; writes the movies and facts.

    Epochs in milliseconds are brought to seconds. One that still falls after the year
    9999 is kept, with a NULL rating_time."""
    dim, dim_rows = ws.save_counted(
        reduce_movies(movies.filter(F.col("movie_id").isNotNull()).select("movie_id", "title", "genres")),
        "dump_movies",
    )
    lookup = dim.select("movie_id", "title", "genres", "release_year")
    facts = latest_dump_ratings(ratings).join(broadcast_if_small(lookup), "movie_id", "left").select(
        "user_id",
        "movie_id",
        "rating",
        "epoch_s",
        bounded_epoch_to_time("epoch_s").alias("rating_time"),
        "title",
        "genres",
        "release_year",
    )
    table, n = ws.save_counted(facts, "dump_rating_facts")
    return Facts(table, table, n, dim, dim_rows)


def _dump_facts(spark: SparkSession, base_dir: str, ws: Workspace) -> Facts:
    ratings, quarantine = _dump_ratings(spark, base_dir)
    ws.save(quarantine, "quarantine_dump_lines")
    movies = parse_movie_lines(spark, base_dir)
    return facts_from_parsed(ratings, movies, ws)


def text_dumps_to_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole job from raw dump lines to enriched rating facts."""
    return _dump_facts(spark, base_dir, Workspace.fresh(spark, "text_dumps_to_facts")).table


def dump_catalog_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dump movies that are new to the catalogue or whose title or genres differ from it."""
    ws = Workspace.fresh(spark, "dump_catalog_differences")
    movies = parse_movie_lines(spark, base_dir).filter(F.col("movie_id").isNotNull())
    dump = reduce_movies(movies.select("movie_id", "title", "genres")).select(
        "movie_id", F.col("title").alias("dump_title"), F.col("genres").alias("dump_genres")
    )
    catalog = ws.save(reduce_movies(read_movie_catalog(spark, base_dir)), "movie_dimension").select(
        "movie_id", F.col("title").alias("catalog_title"), F.col("genres").alias("catalog_genres"), F.lit(True).alias("__known")
    )
    joined = dump.join(catalog, "movie_id", "left")
    same = F.col("dump_title").eqNullSafe(F.col("catalog_title")) & F.col("dump_genres").eqNullSafe(F.col("catalog_genres"))
    change = F.when(F.col("__known").isNull(), F.lit("new")).when(~same, F.lit("changed"))
    return joined.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "movie_id", "change", "dump_title", "dump_genres", "catalog_title", "catalog_genres"
    )


# ---------------------------------------------------------------- zip archives


def match_dump_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue movie that each dump title means, allowing for two typing errors.

    For dumps whose movie ids can't be trusted. ``n_movies`` tells how many movies are equally near."""
    ws = Workspace.fresh(spark, "match_dump_titles")
    dumps = parse_movie_lines(spark, base_dir).select(normal_title("title").alias("title")).na.drop().distinct()
    listed = read_movie_catalog(spark, base_dir).select(normal_title("title").alias("title"), "movie_id").na.drop().distinct()
    dumps, listed = ws.save(dumps, "dump_titles"), ws.save(listed, "catalog_titles")
    pairs = close_titles(dumps, listed.select("title").distinct())
    matches = pairs.join(listed, pairs["right_title"] == listed["title"]).groupBy("left_title", "distance")
    nearest = matches.agg(F.min("movie_id").alias("movie_id"), F.count_distinct("movie_id").alias("n_movies"))
    nearest = nearest.groupBy("left_title").agg(F.min(F.struct("distance", "movie_id", "n_movies")).alias("nearest"))
    found = dumps.join(nearest, dumps["title"] == nearest["left_title"], "left").select(
        F.col("title").alias("dump_title"),
        "nearest.movie_id",
        "nearest.distance",
        F.coalesce("nearest.n_movies", F.lit(0)).cast("bigint").alias("n_movies"),
    )
    return ws.save(found, "matched_titles")


def scan_zip_member(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of every member of every readable archive.

    Also lists unreadable archives and damaged members, with their errors."""
    ws = Workspace.fresh(spark, "scan_zip_member")
    contents = ws.save(zips.archive_contents(read_archives(spark, base_dir)), "contents")
    ws.save(contents.filter("error IS NOT NULL").select("archive_id", "member", "error"), "unreadable")
    return zips.lines(contents)


def archive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each archive's state: unreadable, refetch, missing_movies, missing_ratings or ok."""
    archives = read_archives(spark, base_dir)
    return zips.archive_status(zips.directories(archives, zips.archive_contents(archives, None)))


def archive_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per readable archive and data member: lines, well-formed lines and malformed lines.

    Both parses are projections of the same lines, so each archive is read once."""
    lines = zips.lines(zips.archive_contents(read_archives(spark, base_dir), DATA_FILES))
    parsed = dumps.parse_movie_lines(
        dumps.rating_line_parts(lines), ["archive_id", "member", "line_no", "reason"]
    )
    is_good = F.when(F.col("member").endswith("ratings.dat"), F.col("reason").isNull()).otherwise(
        F.col("movie_id").isNotNull()
    )
    return parsed.groupBy("archive_id", "member").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count(F.when(is_good, 1)).cast("bigint").alias("n_good"),
    ).withColumn("n_bad", F.col("n_lines") - F.col("n_good"))


@dataclass
class ArchiveIngest:
    ratings: DataFrame
    quarantine: DataFrame
    movies: DataFrame
    status: DataFrame
    damaged: DataFrame


INGESTED = {
    "ratings": "archive_id bigint, line_no bigint, user_id bigint, movie_id bigint, rating double, epoch_s bigint",
    "quarantine": "archive_id bigint, member string, line_no bigint, line string, reason string",
    "movies": "archive_id bigint, line_no bigint, movie_id bigint, title string, genres string",
    "damaged": "archive_id bigint, member string, error string",
    "directories": (
        "archive_id bigint, file_name string, fetched_at timestamp, digest string, size bigint, "
        "members array<string>, error string"
    ),
}


def gives_ratings() -> Column:
    return ~F.col("status").isin("unreadable", "refetch")


def gives_movies() -> Column:
    return F.col("status").isin("ok", "missing_ratings")


def _committed(spark: SparkSession, out_dir: str) -> list[str]:
    ledger = read_existing(spark, f"{out_dir}/ledger", "batch string")
    return [r["batch"] for r in ledger.distinct().collect()] if ledger is not None else []


def read_ingested(spark: SparkSession, out_dir: str) -> ArchiveIngest:
    """What finished batches wrote under ``out_dir``; empty tables when there are none.

    An archive may prove a repeat fetch only after it was ingested, when the earlier fetch arrives
    late. So rows are chosen by what is known of their archive now."""
    batches = _committed(spark, out_dir)

    def table(name: str) -> DataFrame:
        if not batches:
            return spark.createDataFrame([], INGESTED[name])
        return spark.read.schema(INGESTED[name]).parquet(*(f"{out_dir}/{name}/{b}" for b in batches))

    status = zips.archive_status(table("directories"))

    def of_archives(name: str, usable: Column) -> DataFrame:
        return table(name).join(broadcast_if_small(status.filter(usable).select("archive_id")), "archive_id", "left_semi")

    ratings, quarantine = (of_archives(name, gives_ratings()) for name in ("ratings", "quarantine"))
    return ArchiveIngest(ratings, quarantine, of_archives("movies", gives_movies()), status, table("damaged"))


def ingest_archives(spark: SparkSession, archives: DataFrame, out_dir: str) -> ArchiveIngest:
    """Ingest the archives that ``out_dir`` does not hold yet, as one batch.

    Each archive is opened once. Ratings come from archives that are neither unreadable nor
    repeat fetches, of this batch or an earlier one; movies from those whose state is ok or
    missing_ratings. A batch has its own folder in every table and counts once the ledger names
    it, so a stop halfway leaves nothing behind that is read, and no archive is ingested twice."""
    done = [f"{out_dir}/directories/{b}" for b in _committed(spark, out_dir)]
    if done:
        known = spark.read.parquet(*done).select("archive_id")
        archives = archives.join(broadcast_if_small(known), "archive_id", "left_anti")
    batch = uuid.uuid4().hex

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out_dir}/{name}/{batch}")
        return spark.read.parquet(f"{out_dir}/{name}/{batch}")

    contents = save(zips.archive_contents(archives, DATA_FILES), "_contents")
    found = save(zips.directories(archives, contents), "directories")
    if found.isEmpty():
        return read_ingested(spark, out_dir)
    save(zips.damaged_members(contents), "damaged")
    held = spark.read.schema(INGESTED["directories"]).parquet(*done, f"{out_dir}/directories/{batch}")
    status = zips.archive_status(held)
    usable = status.join(found.select("archive_id"), "archive_id", "left_semi").select("archive_id", "status")
    lines = zips.lines(contents).join(broadcast_if_small(save(usable, "_usable")), "archive_id")
    is_rating = F.col("member").endswith("ratings.dat") & gives_ratings()
    is_movie = F.col("member").endswith("movies.dat") & gives_movies()
    parts = dumps.rating_line_parts(lines.filter(is_rating))
    good, bad = F.col("reason").isNull(), F.col("reason").isNotNull()
    save(parts.filter(good).select(*ARCHIVE_LINE_KEYS, "user_id", "movie_id", "rating", "epoch_s"), "ratings")
    save(parts.filter(bad).select("archive_id", "member", "line_no", "line", "reason"), "quarantine")
    save(dumps.parse_movie_lines(lines.filter(is_movie), ARCHIVE_LINE_KEYS), "movies")
    spark.createDataFrame([(batch,)], "batch string").coalesce(1).write.mode("append").parquet(f"{out_dir}/ledger")
    return read_ingested(spark, out_dir)


def ingest_archive_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ratings of every well-formed ratings.dat line of the usable archives."""
    out_dir = out_dir or Workspace.fresh(spark, "ingest_archive_ratings").root
    return ingest_archives(spark, read_archives(spark, base_dir), out_dir).ratings


def ingest_archive_movies(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw catalogue rows of every movies.dat line of the usable archives."""
    out_dir = out_dir or Workspace.fresh(spark, "ingest_archive_movies").root
    return ingest_archives(spark, read_archives(spark, base_dir), out_dir).movies


def unify_rating_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current rating per user and movie from the log, text dumps and archives, with its source.

    Writes the unified table, a quarantine of each source's invalid ratings with their reasons, and
    one of malformed lines."""
    ws = Workspace.fresh(spark, "unify_rating_sources")
    events = read_rating_events(spark, base_dir)
    dumped, malformed = _dump_ratings(spark, base_dir)
    ws.save(malformed, "quarantine_dump_lines")
    archived = ingest_archives(spark, read_archives(spark, base_dir), ws.path("ingest")).ratings
    columns = ["user_id", "movie_id", "rating", "epoch_s"]
    invalid = [
        invalid_ratings(rows.select(*columns)).withColumn("source", F.lit(name))
        for name, rows in (("log", events), ("dump", dumped), ("archive", archived))
    ]
    ws.save(reduce(DataFrame.unionByName, invalid), "quarantine_invalid_ratings")
    sources = {
        "log": latest_valid_ratings(events),
        "dump": latest_dump_ratings(dumped),
        "archive": latest_dump_ratings(archived),
    }
    rows = None
    for place, (name, ratings) in enumerate(sources.items()):
        part = ratings.select(
            "user_id", "movie_id", "epoch_s", "rating", F.lit(-place).alias("priority"), F.lit(name).alias("source")
        )
        rows = part if rows is None else rows.unionByName(part)
    unified = rows.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("epoch_s", "rating", "priority", "source")).alias("kept"),
        F.count(F.lit(1)).cast("int").alias("n_sources"),
        (F.min("rating") == F.max("rating")).alias("ratings_agree"),
    )
    columns = ["user_id", "movie_id", "kept.rating", "kept.epoch_s", "kept.source", "n_sources", "ratings_agree"]
    return ws.save(unified.select(*columns), "unified_ratings")


def score_dump_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score dump ratings with the final model, missing effects counting as zero."""
    from cinecast.plans.modeling import fit_final
    from cinecast.plans.pipeline import build_sides

    ws = Workspace.fresh(spark, "score_dump_ratings")
    fitted = fit_final(build_sides(spark, base_dir, ws), ws)
    if fitted is None:
        return spark.createDataFrame(
            [], "user_id bigint, movie_id bigint, rating double, pred double, known_user boolean, known_movie boolean"
        )
    final = fitted.model
    rows = _dump_facts(spark, base_dir, ws).table.select("user_id", "movie_id", "release_year", "rating")
    scored = final.attach(rows)
    return scored.select(
        "user_id",
        "movie_id",
        "rating",
        final.prediction(0, missing_as_zero=True).alias("pred"),
        final.found("user_id").alias("known_user"),
        final.found("movie_id").alias("known_movie"),
    )


def rating_model_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole run from fetched archives to the model report, with a final validation row."""
    from cinecast.operators.effects import rmse_columns
    from cinecast.plans.modeling import REPORT_SCHEMA, _comparison_rows, fit_final_from_grid, tune_on_test

    ws = Workspace.fresh(spark, "rating_model_run")
    ingested = ingest_archives(spark, read_archives(spark, base_dir), ws.path("ingest"))
    facts = facts_from_parsed(ingested.ratings, ingested.movies, ws)
    sides = split_inner(split_outer(facts, ws, write=True), ws, write=True)
    grid = tune_on_test(sides, ws)
    final = fit_final_from_grid(grid, ws)
    final_rmse = None
    if final is not None:
        scored = final.model.attach(sides.side("validation").select(*EFFECT_KEYS, "rating"))
        final_rmse = scored.agg(*rmse_columns({"rmse": final.model.prediction(0)})).first()["rmse"]
    rows = _comparison_rows(grid) + [(6, "Final validation", final_rmse)]
    return ws.save(spark.createDataFrame(rows, REPORT_SCHEMA), "model_report")

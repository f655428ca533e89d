"""Cleaning the rating log and the movie catalogue.

Every reduction here is a grouped aggregation with map-side partial aggregation, so a
key that holds a large share of rows (a blockbuster movie, a heavy rater) is combined on
each executor before the shuffle instead of landing whole in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecast.functions import epoch_to_time, is_half_star, release_year
from cinecast.operators.joins import broadcast_if_small

RATING_COLUMNS = ["user_id", "movie_id", "rating", "epoch_s", "received_at"]

# Validity rules of a logged rating, in reporting order.
VALIDITY_RULES = ["null_movie", "null_rating", "null_epoch", "off_scale"]

# Every rule reported by the data-quality count, in reporting order.
QUALITY_RULES = VALIDITY_RULES + ["unknown_movie", "repeat_row", "superseded"]


def is_valid_rating_row():
    """movie_id, rating and epoch_s present and the rating on the half-star scale."""
    return (
        F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("epoch_s").isNotNull()
        & is_half_star("rating")
    )


def validity_reasons():
    """ARRAY<STRING> of the validity rules a row fails, in rule order (empty when valid)."""
    return F.array_compact(
        F.array(
            F.when(F.col("movie_id").isNull(), F.lit("null_movie")),
            F.when(F.col("rating").isNull(), F.lit("null_rating")),
            F.when(F.col("epoch_s").isNull(), F.lit("null_epoch")),
            F.when(F.col("rating").isNotNull() & ~is_half_star("rating"), F.lit("off_scale")),
        )
    )


def invalid_ratings(events: DataFrame) -> DataFrame:
    """Rows failing a validity rule, with ``reasons``; repeats are kept."""
    return events.withColumn("reasons", validity_reasons()).filter(F.size("reasons") > 0)


def latest_valid_ratings(events: DataFrame) -> DataFrame:
    """One current valid rating per (user_id, movie_id).

    The kept row has the largest epoch_s, then the latest received_at, then the largest
    rating; exact repeats collapse. ``max`` over a struct orders fields left to right and
    is combined map-side, so redeliveries and re-ratings shrink before the shuffle."""
    latest = (
        events.filter(is_valid_rating_row())
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("epoch_s", "received_at", "rating")).alias("kept"))
    )
    return latest.select("user_id", "movie_id", "kept.rating", "kept.epoch_s", "kept.received_at")


def movie_dimension(catalog: DataFrame) -> DataFrame:
    """One row per catalogue movie id, with ``conflicting`` ids blanked.

    Listings of one id agree when the smallest and largest (title, genres) pair are equal;
    struct ordering puts NULL first, so NULL equals NULL and any other difference shows."""
    grouped = catalog.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.min(F.struct("title", "genres")).alias("lo"),
        F.max(F.struct("title", "genres")).alias("hi"),
    )
    conflicting = ~(
        F.col("lo.title").eqNullSafe(F.col("hi.title")) & F.col("lo.genres").eqNullSafe(F.col("hi.genres"))
    )
    return grouped.select(
        "movie_id",
        F.when(~conflicting, F.col("lo.title")).alias("title"),
        F.when(~conflicting, F.col("lo.genres")).alias("genres"),
        F.when(~conflicting, release_year(F.col("lo.title"))).alias("release_year"),
        F.col("n_listings").cast("bigint"),
        conflicting.alias("conflicting"),
    )


def listing_release_years(catalog: DataFrame) -> DataFrame:
    """Every catalogue listing with the release year read from its title."""
    return catalog.select("movie_id", "title", release_year("title").alias("release_year"))


def duplicated_catalog_ids(catalog: DataFrame) -> DataFrame:
    """Movie ids listed more than once, with the number of distinct (title, genres) pairs."""
    return (
        catalog.groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.count_distinct(F.struct("title", "genres")).alias("n_distinct"),
        )
        .filter(F.col("n_listings") >= 2)
        .select("movie_id", F.col("n_listings").cast("bigint"), F.col("n_distinct").cast("bigint"))
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring more than once; an empty result proves the key unique."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise when ``keys`` repeat in ``df``; runs one aggregation and fetches one row."""
    dup = duplicate_keys(df, keys).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: key {keys} is not unique, e.g. {dup[0].asDict()}")


def enrich_ratings(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach title, genres and release year to each clean rating (left join, no loss).

    ``dimension`` has one row per movie_id, so no rating is multiplied."""
    dim = dimension.select("movie_id", "title", "genres", "release_year")
    joined = clean.join(broadcast_if_small(dim), "movie_id", "left")
    return joined.select(
        "user_id",
        "movie_id",
        "rating",
        "epoch_s",
        epoch_to_time("epoch_s").alias("rating_time"),
        "title",
        "genres",
        "release_year",
    )


def rating_rule_flags(
    events: DataFrame, catalog_ids: DataFrame, catalog_rows: int | None = None, max_broadcast_rows: int = 0
) -> DataFrame:
    """One row per distinct logged row (NULL equal to NULL) with ``copies`` and the rules it breaks.

    ``rules`` lists the row-level rules; ``repeat_rows`` is copies - 1; ``superseded`` is
    true when the row is valid but not the one kept for its user and movie. Grouping on
    all five columns collapses redeliveries map-side before anything is joined."""
    distinct_rows = events.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    kept = (
        distinct_rows.filter(is_valid_rating_row())
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("epoch_s", "received_at", "rating")).alias("kept"))
    )
    known = catalog_ids.select("movie_id").distinct().withColumn("__known", F.lit(True))
    if catalog_rows is not None and catalog_rows <= max_broadcast_rows:
        known = F.broadcast(known)
    flagged = (
        distinct_rows.join(kept, ["user_id", "movie_id"], "left")
        .join(known, "movie_id", "left")
        .withColumn(
            "superseded",
            is_valid_rating_row()
            & ~(
                F.col("kept.epoch_s").eqNullSafe(F.col("epoch_s"))
                & F.col("kept.received_at").eqNullSafe(F.col("received_at"))
                & F.col("kept.rating").eqNullSafe(F.col("rating"))
            ),
        )
        .withColumn("unknown_movie", F.col("movie_id").isNotNull() & F.col("__known").isNull())
    )
    rules = F.array_compact(
        F.array(
            F.when(F.col("movie_id").isNull(), F.lit("null_movie")),
            F.when(F.col("rating").isNull(), F.lit("null_rating")),
            F.when(F.col("epoch_s").isNull(), F.lit("null_epoch")),
            F.when(F.col("rating").isNotNull() & ~is_half_star("rating"), F.lit("off_scale")),
            F.when(F.col("unknown_movie"), F.lit("unknown_movie")),
        )
    )
    return flagged.select(
        *RATING_COLUMNS,
        F.col("copies").cast("bigint"),
        rules.alias("rules"),
        (F.col("copies") - 1).cast("bigint").alias("repeat_rows"),
        F.coalesce(F.col("superseded"), F.lit(False)).alias("superseded"),
    )


def rule_counts(flags: DataFrame) -> DataFrame:
    """Rows flagged by each quality rule, all rules present, from ``rating_rule_flags``."""
    sums = [
        F.sum(F.when(F.array_contains("rules", r), F.col("copies")).otherwise(0)).alias(r)
        for r in VALIDITY_RULES + ["unknown_movie"]
    ]
    sums.append(F.sum("repeat_rows").alias("repeat_row"))
    sums.append(F.sum(F.when(F.col("superseded"), 1).otherwise(0)).alias("superseded"))
    wide = flags.agg(*sums)
    stack = ", ".join(f"'{r}', coalesce(`{r}`, 0)" for r in QUALITY_RULES)
    return wide.selectExpr(f"stack({len(QUALITY_RULES)}, {stack}) as (rule, n_rows)").select(
        "rule", F.col("n_rows").cast("bigint")
    )

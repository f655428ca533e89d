"""Data-quality reports over the rating log and the catalogue.

Each report aggregates first and joins afterwards, so joins see one row per key rather
than one row per logged rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecast.functions import normalize_genre, utc_epoch_seconds
from cinecast.operators.cleaning import RATING_COLUMNS

# Delay buckets of a rating's arrival, in reporting order, with their lower bounds in
# seconds (the first bucket holds negative delays).
DELAY_BUCKETS = [("early", None), ("minute", 0), ("hour", 60), ("day", 3600), ("late", 86400)]


def orphan_movies(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rated movie ids absent from the catalogue, with row and distinct-user counts."""
    known = catalog.select("movie_id").distinct()
    # Known movies leave before any user is told apart.
    return (
        events.filter(F.col("movie_id").isNotNull())
        .select("movie_id", "user_id")
        .join(known, "movie_id", "left_anti")
        .groupBy("movie_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("movie_id")
        .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_users"))
    )


def repeated_pairs(events: DataFrame) -> DataFrame:
    """User-movie pairs logged twice or more, splitting redeliveries from re-ratings."""
    return (
        events.filter(F.col("movie_id").isNotNull())
        .groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("user_id", "movie_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            F.size(F.collect_set("rating")).alias("n_distinct_ratings"),
        )
        .filter(F.col("n_rows") >= 2)
        .select(
            "user_id",
            "movie_id",
            F.col("n_rows").cast("bigint"),
            F.col("n_distinct_rows").cast("bigint"),
            F.col("n_distinct_ratings").cast("bigint"),
        )
    )


def arrival_delays(events: DataFrame) -> DataFrame:
    """Rows per delay bucket (all five present) and the largest delay in each."""
    delay = utc_epoch_seconds("received_at") - F.col("epoch_s")
    rows = events.filter(F.col("epoch_s").isNotNull()).select(delay.alias("delay"))
    aggs = []
    bounds = [b for _, b in DELAY_BUCKETS[1:]] + [None]
    for (name, low), high in zip(DELAY_BUCKETS, bounds):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("delay") >= low)
        else:
            cond = cond & (F.col("delay") < 0)
        if high is not None and low is not None:
            cond = cond & (F.col("delay") < high)
        aggs.append(F.count(F.when(cond, 1)).alias(f"n_{name}"))
        aggs.append(F.max(F.when(cond, F.col("delay"))).alias(f"m_{name}"))
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{n}', n_{n}, m_{n}" for n, _ in DELAY_BUCKETS)
    return wide.selectExpr(f"stack({len(DELAY_BUCKETS)}, {stack}) AS (bucket, n_rows, max_delay_s)").select(
        "bucket", F.col("n_rows").cast("bigint"), F.col("max_delay_s").cast("bigint")
    )


def genre_spellings(catalog: DataFrame) -> DataFrame:
    """Each genre spelling with its normalized name and the listings that use it."""
    pieces = catalog.filter(F.col("genres").isNotNull()).select(
        F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("raw_genre")
    )
    return (
        pieces.withColumn("genre", normalize_genre("raw_genre"))
        .filter(F.col("genre") != "")
        .groupBy("raw_genre", "genre")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_listings"))
    )

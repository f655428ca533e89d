"""The part of a rating table in which everybody has enough ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecast.operators.joins import broadcast_if_small
from cinecast.session import Workspace


def dense_core(ratings: DataFrame, least: int, work: Workspace) -> DataFrame:
    """The largest set of rows in which each ``user_id`` and each ``movie_id`` has ``least`` rows.

    Users and movies with too few rows go, which can leave others with too few, until none does.
    Counts are combined before they are shuffled, and only the few keys that go are sent to the rows."""
    kept = work.save(ratings, "dense_0")
    step = 0
    while True:
        step += 1
        sparse = {}
        for key in ("user_id", "movie_id"):
            few = kept.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") < least)
            sparse[key] = work.save(few.select(key), f"sparse_{key}_{step}")
        if all(few.isEmpty() for few in sparse.values()):
            return kept
        for key, few in sparse.items():
            kept = kept.join(broadcast_if_small(few), key, "left_anti")
        kept = work.save(kept.select(*ratings.columns), f"dense_{step}")

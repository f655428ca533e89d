"""The hash-prefix stratified sample against a plain window per stratum."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cinecast.functions import split_order_key
from cinecast.operators.splits import holdout_level, mark_candidates, rating_quantiles, stratum_column
from cinecast.operators.cleaning import latest_valid_ratings
from cinecast.session import Workspace
from cinecast.sources.tables import read_rating_events


@pytest.fixture(scope="module")
def ratings(spark, data_root):
    events = read_rating_events(spark, os.path.join(data_root, "sf0.01"))
    return latest_valid_ratings(events).select("user_id", "movie_id", "rating").cache()


def _brute_force(df, salt):
    cuts = rating_quantiles(df)
    w = Window.partitionBy("stratum").orderBy(split_order_key(salt, "user_id", "movie_id"), "user_id", "movie_id")
    ranked = df.withColumn("stratum", stratum_column(cuts.cuts)).withColumn("rn", F.row_number().over(w))
    ranked = ranked.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("stratum")))
    return {(r["user_id"], r["movie_id"]) for r in ranked.filter("rn <= ceil(n / 10)").collect()}


@pytest.mark.parametrize("bucket_rows", [1_000_000, 500, 7])
def test_candidates_match_window(ratings, bucket_rows):
    cuts = rating_quantiles(ratings)
    marked = mark_candidates(ratings, cuts, "1:outer", 0.1, bucket_rows)
    got = {(r["user_id"], r["movie_id"]) for r in marked.filter("candidate").collect()}
    assert got == _brute_force(ratings, "1:outer")
    assert marked.count() == ratings.count()


def test_reading_a_side_again_counts_and_ranks_nothing(spark, ratings):
    level, _ = holdout_level(ratings, "1:outer", workspace=Workspace.fresh(spark, "test"))
    plan = level.filter("held_out")._jdf.queryExecution().optimizedPlan().toString()
    assert not any(step in plan for step in ("Aggregate", "Window", "Join"))


def test_quota_ignores_partitioning(ratings):
    counts = []
    for parts in (1, 7, 31):
        cuts = rating_quantiles(ratings.repartition(parts))
        marked = mark_candidates(ratings.repartition(parts), cuts, "1:inner", 0.1, 50)
        counts.append(sorted(tuple(r) for r in marked.groupBy("stratum").agg(F.count(F.when(F.col("candidate"), 1))).collect()))
    assert counts[0] == counts[1] == counts[2]


def test_held_out_keys_are_known(ratings):
    level, _ = holdout_level(ratings, "1:outer")
    held = level.filter("held_out")
    rest = level.filter(~F.col("held_out"))
    assert held.join(rest.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert held.join(rest.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0
    returned = level.filter(F.col("candidate") & ~F.col("held_out"))
    assert returned.filter(~F.col("unseen_user") & ~F.col("unseen_movie")).count() == 0

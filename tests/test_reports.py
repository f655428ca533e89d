"""Approximate reports against exact counts, broadcasts on both sides of the limit, and the whole run."""

import datetime
import io
import os
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from cinecast.operators.joins import broadcast_if_small
from cinecast.plans import catalog, ingest, modeling, profiling
from cinecast.session import BROADCAST_BYTES_CONF, Workspace
from cinecast.sources.tables import read_rating_events


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_approximate_counts_are_close(spark, base):
    events = read_rating_events(spark, base)
    pairs = events.filter("movie_id IS NOT NULL").select("user_id", "movie_id").distinct().count()
    exact = (events.select("user_id").distinct().count(), events.select("movie_id").na.drop().distinct().count(), pairs)
    assert tuple(profiling.approx_distinct_counts(spark, base).first()) == pytest.approx(exact, rel=0.05)


def test_approximate_quartiles_lie_near_their_rank(spark, base):
    clean = catalog.clean_ratings(spark, base).cache()
    n = clean.count()
    for r in profiling.approx_profile_quantiles(spark, base).collect():
        below, upto = (clean.filter(cond).count() for cond in (
            F.col(r["column_name"]) < r["value"], F.col(r["column_name"]) <= r["value"]
        ))
        assert below / n - 0.01 <= r["pct"] / 100 <= upto / n + 0.01


def test_the_byte_limit_decides_for_text_and_for_wide_tables(spark):
    titles = spark.range(2000).select("id", F.repeat(F.lit("x"), 500).alias("title"))
    wide = spark.range(2000).select("id", *(F.rand(i).alias(f"e{i}") for i in range(41)))
    spark.conf.set(BROADCAST_BYTES_CONF, "1000000")
    try:
        hinted = ["broadcast" in str(broadcast_if_small(t)._jdf.queryExecution().logical()) for t in
                  (titles, titles.limit(500), wide, wide.limit(500))]
    finally:
        spark.conf.unset(BROADCAST_BYTES_CONF)
    assert hinted == [False, True, False, True]


def test_whole_run_reports_six_steps_and_writes_the_sides(spark, tmp_path, monkeypatch):
    # A made-up archive in which everybody rates many movies, so that some ratings can be held out.
    rng = random.Random(3)
    ratings = [f"{u}::{m}::{rng.randrange(1, 11) / 2}::{10**9 + u * 60 + m}" for u in range(40) for m in range(30)]
    movies = [f"{m}::Movie {m} ({1990 + m % 5})::Drama" for m in range(30)]
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("dump/ratings.dat", "\n".join(ratings))
        archive.writestr("dump/movies.dat", "\n".join(movies))
    rows = [(1, "dump.zip", datetime.datetime(2016, 1, 1), packed.getvalue())]
    schema = "archive_id bigint, file_name string, fetched_at timestamp, payload binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/archives.parquet")
    folders = []
    fresh = Workspace.fresh
    monkeypatch.setattr(Workspace, "fresh", lambda *a, **k: folders.append(fresh(*a, **k)) or folders[-1])
    rows = {r["step"]: r for r in ingest.rating_model_run(spark, str(tmp_path)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6] and all(r["rmse"] is not None for r in rows.values())
    sides = spark.read.parquet(folders[0].path("sides")).groupBy("side").count().collect()
    assert {r["side"] for r in sides} == {"train", "test", "validation"}


def test_latent_factors_do_not_spoil_the_effects(spark, base):
    rows = {r["step"]: r["rmse"] for r in modeling.latent_factor_model(spark, base).collect()}
    tuned = modeling.model_comparison(spark, base).filter("step = 5").first()["rmse"]
    assert rows[1] == pytest.approx(tuned, rel=1e-9) and rows[3] <= rows[1] * 1.02

"""Jobs that cut the repeatable holdouts and report on them.

The outer level splits the facts into development and validation rows; the inner level
splits development rows into train and test. Both use the rule in ``operators.splits``
with their own salt, so their hash orders are independent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecast.operators.splits import QUANTILE_PCTS, rating_quantiles
from cinecast.plans.pipeline import build_outer_split, build_sides
from cinecast.session import Workspace


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fact's side at the outer level: 'dev' or 'validation'.

    Writes the split table partitioned by side, so the dev and validation tables are its
    two partitions."""
    outer = build_outer_split(spark, base_dir, Workspace.fresh(spark, "holdout_split"), write=True)
    return outer.table.select("user_id", "movie_id", F.col("outer_side").alias("side"))


def nested_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fact's side after both levels: 'train', 'test' or 'validation'."""
    sides = build_sides(spark, base_dir, Workspace.fresh(spark, "nested_holdout_split"), write=True)
    return sides.table.select("user_id", "movie_id", "side")


def stratified_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outer sample before repair: every candidate with its stratum."""
    outer = build_outer_split(spark, base_dir, Workspace.fresh(spark, "stratified_sample"))
    return outer.table.filter(F.col("outer_candidate")).select(
        "user_id", "movie_id", F.col("outer_stratum").alias("stratum")
    )


def _levels(sides) -> DataFrame:
    """The facts once per level, with that level's flags under plain names."""
    outer = sides.outer.table.select(
        F.lit("outer").alias("level"),
        "user_id",
        "movie_id",
        *[F.col(f"outer_{c}").alias(c) for c in ("stratum", "candidate", "held_out", "unseen_user", "unseen_movie")],
    )
    inner = sides.table.filter(F.col("side") != "validation").select(
        F.lit("inner").alias("level"),
        "user_id",
        "movie_id",
        *[F.col(f"inner_{c}").alias(c) for c in ("stratum", "candidate", "held_out", "unseen_user", "unseen_movie")],
    )
    return outer.unionByName(inner)


def returned_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates returned to the training side because their user or movie was unseen."""
    sides = build_sides(spark, base_dir, Workspace.fresh(spark, "returned_candidates"))
    return (
        _levels(sides)
        .filter(F.col("candidate") & ~F.col("held_out"))
        .select("level", "user_id", "movie_id", "unseen_user", "unseen_movie")
    )


def holdout_repair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per level and stratum: rows, candidates, held-out rows and returned rows."""
    sides = build_sides(spark, base_dir, Workspace.fresh(spark, "holdout_repair_counts"))
    return (
        _levels(sides)
        .groupBy("level", "stratum")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("candidate"), 1)).alias("n_candidates"),
            F.count(F.when(F.col("held_out"), 1)).alias("n_held_out"),
        )
        .select(
            "level",
            F.col("stratum").cast("int"),
            F.col("n_rows").cast("bigint"),
            F.col("n_candidates").cast("bigint"),
            F.col("n_held_out").cast("bigint"),
            (F.col("n_candidates") - F.col("n_held_out")).cast("bigint").alias("n_returned"),
        )
    )


def split_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating quantiles behind the strata of each level, and which are cuts."""
    outer = build_outer_split(spark, base_dir, Workspace.fresh(spark, "split_quantiles"))
    inner_cuts = rating_quantiles(outer.table.filter(F.col("outer_side") == "dev"))
    rows = []
    for level, cuts in (("outer", outer.cuts), ("inner", inner_cuts)):
        for pct, value, is_cut in zip(QUANTILE_PCTS, cuts.values, cuts.is_cut()):
            rows.append((level, pct, value, is_cut))
    schema = T.StructType(
        [
            T.StructField("level", T.StringType()),
            T.StructField("pct", T.IntegerType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("is_cut", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)

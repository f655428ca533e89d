"""Repeatable stratified holdouts with cold-start repair.

A holdout level works on a table with ``user_id``, ``movie_id`` and ``rating``:

1. Strata. The cut values are the distinct 0/25/50/75/100% quantiles of rating (linear
   interpolation) minus the smallest; a row's stratum is the number of cuts strictly
   below its rating. ``percentile`` keeps one counter per distinct rating, and ratings
   are half stars, so this is one small aggregation.
2. Candidates. In each stratum of n rows, the first ceil(fraction * n) rows in the order
   of ``md5(salt:user_id:movie_id)``, then user_id, movie_id. A window over a stratum
   would sort the whole stratum in one task, so instead rows are counted per stratum and
   hash prefix, a running total over that small histogram finds the one prefix per
   stratum where the quota runs out, and only rows of that boundary prefix are ranked, once.
   The last candidate found there is the stratum's cut-off: rows up to it are candidates.
   The prefix length grows with the row count, keeping the boundary bucket small. The
   prefix is written with the rows, so the hash is computed once; only rows of the boundary
   prefix compute it again for their full order.
3. Repair. A candidate is held out only when its user and its movie both occur among
   the non-candidates; the others are returned to the training side together.

Counts are exact whatever the partitioning, because nothing depends on row position.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinecast.functions import split_order_key

QUANTILE_PCTS = [0, 25, 50, 75, 100]


@dataclass(frozen=True)
class StrataCuts:
    """Quantiles of the label at ``QUANTILE_PCTS`` and the cut values derived from them."""

    values: list[float]
    n_rows: int

    @property
    def cuts(self) -> list[float]:
        distinct = sorted(set(self.values))
        return distinct[1:]

    def is_cut(self) -> list[bool]:
        """Per percentile: used as a cut (not the smallest, and first of its value)."""
        smallest = min(self.values) if self.values else None
        out, seen = [], set()
        for v in self.values:
            out.append(v != smallest and v not in seen)
            seen.add(v)
        return out


def rating_quantiles(df: DataFrame, label: str = "rating") -> StrataCuts:
    """Exact quantiles by linear interpolation at position (n - 1) p, and the row count.

    Runs one aggregation and returns one row of scalars to the driver."""
    fractions = [p / 100 for p in QUANTILE_PCTS]
    row = df.agg(
        F.percentile(F.col(label), F.array(*[F.lit(p) for p in fractions])).alias("q"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    values = [float(v) for v in row["q"]] if row["q"] is not None else []
    return StrataCuts(values, int(row["n"]))


def stratum_column(cuts: list[float], label: str = "rating"):
    """Number of cut values strictly below the label."""
    expr = F.lit(0)
    for c in cuts:
        expr = expr + F.when(F.col(label) > F.lit(c), 1).otherwise(0)
    return expr.cast("int")


def quota_column(n, fraction: float):
    """ceil(fraction * n) in integer arithmetic (0.1 * 30 gives 3, not 3.0000000000000004)."""
    frac = Fraction(str(fraction))
    top = n * F.lit(frac.numerator) + F.lit(frac.denominator - 1)
    return ((top - top % F.lit(frac.denominator)) / F.lit(frac.denominator)).cast("long")


def prefix_digits(n_rows: int, bucket_rows: int) -> int:
    """Hex digits of the hash prefix so that a prefix holds about ``bucket_rows`` rows."""
    if n_rows <= bucket_rows:
        return 1
    return max(1, min(12, math.ceil(math.log(n_rows / bucket_rows, 16))))


def mark_candidates(
    df: DataFrame,
    cuts: StrataCuts,
    salt: str,
    fraction: float = 0.1,
    bucket_rows: int = 1_000_000,
    label: str = "rating",
    workspace=None,
    name: str = "level",
) -> DataFrame:
    """Add ``stratum`` (INT) and ``candidate`` (BOOLEAN): the seeded stratified sample.

    With a workspace the rows are written once with their hash prefix."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    digits = prefix_digits(cuts.n_rows, bucket_rows)
    order = split_order_key(salt, "user_id", "movie_id")
    keyed = (
        df.withColumn("stratum", stratum_column(cuts.cuts, label))
        .withColumn("__bucket", F.conv(F.substring(order, 1, digits), 16, 10).cast("long"))
    )
    if workspace is not None:
        keyed = workspace.save(keyed, f"{name}_keyed")
    hist = keyed.groupBy("stratum", "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy("stratum").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("stratum")
    edges = (
        hist.withColumn("__cum", F.sum("__n").over(running))
        .withColumn("__quota", quota_column(F.sum("__n").over(whole), fraction))
        .filter((F.col("__cum") - F.col("__n") < F.col("__quota")) & (F.col("__cum") >= F.col("__quota")))
        .select(
            "stratum",
            F.col("__bucket").alias("__edge"),
            (F.col("__quota") - (F.col("__cum") - F.col("__n"))).alias("__need"),
        )
    )
    # The last candidate of each stratum, so at most five rows. Rows are then told apart by
    # comparison alone, and reading a side again counts and ranks nothing.
    at_edge = keyed.join(F.broadcast(edges), "stratum").filter(F.col("__bucket") == F.col("__edge"))
    place = F.row_number().over(Window.partitionBy("stratum").orderBy(order, "user_id", "movie_id"))
    last = at_edge.withColumn("__place", place).filter(F.col("__place") == F.col("__need"))
    candidate = F.lit(False)
    for r in last.select("stratum", "__edge", order.alias("order"), "user_id", "movie_id").collect():
        upto = F.col("movie_id") <= r["movie_id"]
        for column, end in ((F.col("user_id"), r["user_id"]), (order, r["order"]), (F.col("__bucket"), r["__edge"])):
            upto = (column < end) | ((column == end) & upto)
        candidate = F.when(F.col("stratum") == r["stratum"], upto).otherwise(candidate)
    return keyed.withColumn("candidate", candidate).drop("__bucket")


def repair_cold_starts(marked: DataFrame, workspace=None, name: str = "level") -> DataFrame:
    """Decide which candidates are held out; add ``held_out``, ``unseen_user``, ``unseen_movie``.

    Known keys are the distinct users and movies among non-candidates (hash aggregations
    with map-side combine). Only candidate rows are joined to them; non-candidates pass
    through without a shuffle. The flags are NULL on non-candidates. With a workspace,
    only the decided candidates (about the sampled fraction of rows) are written; the
    level is their union with the non-candidates of ``marked``."""
    rest = marked.filter(~F.col("candidate"))
    known_users = rest.select("user_id").distinct().withColumn("__known_user", F.lit(True))
    known_movies = rest.select("movie_id").distinct().withColumn("__known_movie", F.lit(True))
    cands = (
        marked.filter(F.col("candidate"))
        .join(known_users, "user_id", "left")
        .join(known_movies, "movie_id", "left")
        .withColumn("unseen_user", F.col("__known_user").isNull())
        .withColumn("unseen_movie", F.col("__known_movie").isNull())
        .withColumn("held_out", ~F.col("unseen_user") & ~F.col("unseen_movie"))
        .drop("__known_user", "__known_movie")
    )
    if workspace is not None:
        cands = workspace.save(cands, f"{name}_decided")
    others = (
        rest.withColumn("unseen_user", F.lit(None).cast("boolean"))
        .withColumn("unseen_movie", F.lit(None).cast("boolean"))
        .withColumn("held_out", F.lit(False))
    )
    return others.unionByName(cands)


def holdout_level(
    df: DataFrame, salt: str, fraction: float = 0.1, bucket_rows: int = 1_000_000, workspace=None, name: str = "level"
) -> tuple[DataFrame, StrataCuts]:
    """One holdout level: the rows with stratum, candidate and repair flags, and the cuts.

    The repair reads the marked rows three times (known users, known movies, candidates)."""
    cuts = rating_quantiles(df)
    marked = mark_candidates(df, cuts, salt, fraction, bucket_rows, workspace=workspace, name=name)
    return repair_cold_starts(marked, workspace, name), cuts

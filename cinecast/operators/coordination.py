"""Users who rate the same movies in the same hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinecast.operators.components import connected_components
from cinecast.operators.joins import broadcast_if_small
from cinecast.session import Workspace

#: Two users are linked by this many common acts at least, if these are half of all their acts.
LEAST = 5


def coordinated_groups(acts: DataFrame, work: Workspace) -> DataFrame:
    """``user_id``, ``group_id`` and ``n_users`` of all users who are linked to another.

    ``acts`` has distinct rows of ``user_id`` and two columns that name an act, ``movie_id`` and
    ``hour``. Users with equal acts are joined first, so that a large group of them costs no more
    than one user. Two other linked users have half of either's acts in common. With the acts in
    one order, rare ones first, they therefore share one in the first half of both. Only users who
    share such a rare act are compared, and acts of popular movies in busy hours link nobody."""
    act = ["movie_id", "hour"]
    sets = acts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64(*act)).alias("same"),
        F.bit_xor(F.xxhash64(F.lit("again"), *act)).alias("same_too"),
    )
    sets = work.save(sets.filter(F.col("n") >= LEAST), "sets")
    equal = sets.groupBy("n", "same", "same_too").agg(F.min("user_id").alias("node"), F.count(F.lit(1)).alias("users"))
    equal = work.save(equal, "distinct_sets")
    held = work.save(acts.join(broadcast_if_small(equal.select(F.col("node").alias("user_id"), "n")), "user_id"), "acts")

    holders = held.groupBy(*act).agg(F.count(F.lit(1)).alias("holders"))
    rarest = Window.partitionBy("user_id").orderBy("holders", *act)
    needed = F.greatest(F.lit(LEAST), F.ceil(F.col("n") / 2))
    rare = held.join(holders, act).withColumn("place", F.row_number().over(rarest))
    rare = rare.filter((F.col("place") <= F.col("n") - needed + 1) & (F.col("holders") > 1))
    rare = work.save(rare.select("user_id", "n", *act), "rare_acts")
    other = rare.select(*act, F.col("user_id").alias("b"), F.col("n").alias("n_b"))
    pairs = rare.withColumnsRenamed({"user_id": "a", "n": "n_a"}).join(other, act)
    # Sets of which one is more than twice as large as the other cannot have half in common.
    alike = (F.col("a") < F.col("b")) & (F.col("n_a") <= F.col("n_b") * 2) & (F.col("n_b") <= F.col("n_a") * 2)
    pairs = pairs.filter(alike).select("a", "b", "n_a", "n_b").distinct()

    of_a, of_b = (held.select(F.col("user_id").alias(side), *act) for side in "ab")
    common = pairs.join(of_a, "a").join(of_b, ["b", *act]).groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("both"))
    linked = common.filter((F.col("both") >= LEAST) & (F.col("both") * 2 >= F.col("n_a") + F.col("n_b") - F.col("both")))
    groups = connected_components(work.save(linked.select("a", "b"), "links"), work, "groups")

    members = (
        sets.join(equal, ["n", "same", "same_too"])
        .join(groups, "node", "left")
        .filter((F.col("users") > 1) | F.col("component").isNotNull())
        .select("user_id", F.coalesce("component", "node").alias("group_id"))
    )
    members = work.save(members, "members")
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_users"))
    return members.join(sizes, "group_id").select("user_id", "group_id", "n_users")

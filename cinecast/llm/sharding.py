"""Deal documents into shards of equal row count while keeping linked documents together.

Documents that share a group value are linked. Balanced label propagation starts from a random
deal; in each round every linked document prefers the shard that holds most of its group, and
moves there as far as the shard's quota allows. A group larger than a shard fills one shard
after the other. Documents without links go wherever places are left, so that shard sizes
differ by one row at most.

Groups are never gathered: a round counts rows per group and shard and joins the counts, at
most one per shard, back to the rows. Defined cases: NULL groups have no links; repeated rows
each get a place; an empty table gives an empty table; columns named like a result are replaced."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecast.llm.columns import gapless_positions
from cinecast.session import Workspace

MAX_ROUNDS = 12


def _by_shard(values: list[int], shard: Column | str = "shard") -> Column:
    return F.get(F.array(*(F.lit(v) for v in values)), F.col(shard) if isinstance(shard, str) else shard)


def _draw(*columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / (1 << 30)


def _propagate(state: DataFrame, quotas: list[int], work: Workspace) -> DataFrame:
    """Move linked rows towards their groups' shards until few of them would still move."""
    total, shards = sum(quotas), len(quotas)
    for turn in range(MAX_ROUNDS):
        linked = state.filter("linked")
        load = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
        is_full = [load.get(s, 0) >= 0.995 * quotas[s] for s in range(shards)]
        held = linked.groupBy("group", "shard").agg(F.count(F.lit(1)).alias("rows"))
        # Ties between shards are broken by hash, so that they don't all fall to one shard.
        choice = F.struct("rows", F.xxhash64("group", "shard").alias("tie"), "shard")
        options = held.groupBy("group").agg(F.collect_list(choice).alias("options"))
        allowed = F.filter(
            "options", lambda o: (o["shard"] == F.col("shard")) | ~_by_shard(is_full, o["shard"])
        )
        wishes = state.join(options, "group", "left").withColumn(
            "wish", F.when(F.col("linked"), F.array_max(allowed)["shard"]).otherwise(F.col("shard"))
        )
        wishes = work.save(wishes.drop("options"), f"wishes_{turn}")
        flows = wishes.filter("linked").groupBy("shard", "wish").count().collect()  # shards^2 rows
        moving = sum(r["count"] for r in flows if r["shard"] != r["wish"])
        if moving <= total // 10_000:
            return state
        share = []
        for s in range(shards):
            stay = sum(r["count"] for r in flows if r["shard"] == r["wish"] == s)
            come = sum(r["count"] for r in flows if r["wish"] == s != r["shard"])
            share.append(min(1.0, max(0, quotas[s] - stay) / come) if come else 1.0)
        # Small groups move whole; a group with a large part of a shard moves row by row.
        unit = F.when(F.col("group_rows") * 50 < min(quotas), F.col("group")).otherwise(F.col("row"))
        moves = _draw(unit, F.lit(turn)) < _by_shard(share, "wish")
        state = wishes.withColumn("shard", F.when(moves, F.col("wish")).otherwise(F.col("shard"))).drop(
            "wish"
        )
    return work.save(state, "settled")


def with_shards(docs: DataFrame, group: str, order: list[str], shards: int, work: Workspace) -> DataFrame:
    """Add ``shard`` from 0 and ``slot``, a gapless place in the shard from 0.

    ``order`` names columns that tell rows apart."""
    docs = docs.drop("shard", "slot")
    columns = docs.columns
    sizes = docs.filter(F.col(group).isNotNull()).groupBy(F.col(group).alias("group"))
    sizes = sizes.agg(F.count(F.lit(1)).alias("group_rows")).filter("group_rows > 1")
    state = (
        docs.select(F.struct(*columns).alias("doc"), F.col(group).alias("group"), F.xxhash64(*order).alias("row"))
        .join(sizes, "group", "left")
        .withColumn("linked", F.col("group_rows").isNotNull())
        .withColumn("shard", F.pmod(F.xxhash64("row", F.lit("deal")), F.lit(shards)).cast("int"))
    )
    state = work.save(state, "dealt")
    total = state.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    state = _propagate(state, quotas, work)

    # Rows without links come first, so they are the ones that leave an overfull shard.
    counts = {(r["shard"], r["linked"]): r["count"] for r in state.groupBy("shard", "linked").count().collect()}
    free = [counts.get((s, False), 0) for s in range(shards)]
    rows = [free[s] + counts.get((s, True), 0) for s in range(shards)]
    excess = [max(0, rows[s] - quotas[s]) for s in range(shards)]
    places = [max(0, quotas[s] - rows[s]) for s in range(shards)]
    left_before = [0, *accumulate(excess)][:-1]
    open_before = [0, *accumulate(places)][:-1]

    placed = gapless_positions(state, ["shard", "linked"], ["row"], "nth").withColumn(
        "nth", F.col("nth") + F.when(F.col("linked"), _by_shard(free)).otherwise(0)
    )
    mover = F.col("nth") + _by_shard(left_before)
    target, slot = F.lit(None).cast("int"), F.lit(None).cast("long")
    for s in range(shards):
        inside = (mover >= open_before[s]) & (mover < open_before[s] + places[s])
        target = F.when(inside, s).otherwise(target)
        slot = F.when(inside, mover - open_before[s] + rows[s]).otherwise(slot)
    leaves = F.col("nth") < _by_shard(excess)
    return placed.select(
        "doc.*",
        F.when(leaves, target).otherwise(F.col("shard")).cast("int").alias("shard"),
        F.when(leaves, slot).otherwise(F.col("nth") - _by_shard(excess)).cast("long").alias("slot"),
    )

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecast.session import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of links ``a``, ``b``.

    Every node takes the smallest label among itself and its neighbours, then the label of that
    label, until nothing changes. Jumping to the label's label makes long chains short, so the
    number of steps grows with the logarithm of a chain's length. Only sums per node are shuffled,
    which keeps nodes with very many links cheap."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = work.save(both.filter("a <> b").distinct(), f"{name}_links")
    state = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    state = work.save(state.withColumn("component", F.least("node", "component")), f"{name}_0")
    step = 0
    while True:
        step += 1
        of_neighbour = state.select(F.col("node").alias("b"), F.col("component").alias("seen"))
        nearby = both.join(of_neighbour, "b").groupBy(F.col("a").alias("node")).agg(F.min("seen").alias("seen"))
        hooked = state.join(nearby, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "seen").alias("label")
        )
        target = state.select(F.col("node").alias("label"), F.col("component").alias("next"))
        jumped = hooked.join(target, "label").select(
            "node", F.least("label", "next").alias("component"), (F.least("label", "next") < F.col("old")).alias("moved")
        )
        saved = work.save(jumped, f"{name}_{step}")
        state = saved.drop("moved")
        if saved.filter("moved").isEmpty():
            return state

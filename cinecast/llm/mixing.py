"""Sample a corpus so that its tokens meet target shares of several attributes at once.

Iterative proportional fitting rakes token weights: it scales the weights to the target shares
of one attribute after the other until all of them hold. It works on one row per combination of
attribute values, not on documents. The raked weight of a combination, as a part of its tokens,
is the probability with which each of its documents is sampled. It never exceeds 1, so no document
is repeated; a value with fewer tokens than its share asks for gives all it has, and the others
fill the gap.

Defined cases: a NULL attribute counts as the value ``(none)``; a document without tokens keeps
the probability of its combination; an empty table gives an empty table. Where targets conflict,
as when a value occurs only together with another, fitting ends after ``MAX_SWEEPS`` with a
warning, and the attribute named last is met best."""

from __future__ import annotations

import warnings
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecast.operators.joins import broadcast_if_small
from cinecast.session import Workspace

MISSING = "(none)"
MAX_SWEEPS = 25
TOLERANCE = 1e-3


def keyword_topic(text: Column, topics: int = 8) -> Column:
    """``tokens``, the words of the text, and ``topic``, from its most frequent long word.

    Stands in for a topic column: texts about the same word share a topic."""

    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").split()
            counts = Counter(w for w in words if len(w) > 5)
            rows.append((len(words), min(counts, key=lambda w: (-counts[w], w)) if counts else None))
        return pd.DataFrame(rows, columns=["tokens", "keyword"])

    found = F.pandas_udf(describe, "tokens bigint, keyword string")(text)
    topic = lambda s: F.struct(
        s["tokens"].alias("tokens"),
        F.when(s["keyword"].isNotNull(), F.pmod(F.xxhash64(s["keyword"]), F.lit(topics)).cast("string")).alias("topic"),
    )
    return F.transform(F.array(found), topic)[0]


def goals(
    cells: DataFrame, attribute: str, shares: dict[str, float], exponent: float, budget: float, work: Workspace
) -> DataFrame:
    """Tokens to draw per value of an attribute: its share of ``budget``, at most what it has.

    Without given ``shares`` they lie between the present ones (``exponent`` 1) and equal ones (0)."""
    have = cells.groupBy(attribute).agg(F.sum("tokens").alias("have"))
    if shares:
        given = cells.sparkSession.createDataFrame(
            [(str(v), float(s)) for v, s in shares.items()], f"`{attribute}` string, part double"
        )
        have = have.join(given, attribute, "left").withColumn("part", F.coalesce("part", F.lit(0.0)))
    else:
        have = have.withColumn("part", F.pow("have", F.lit(exponent)))
    have = work.save(have, f"goals{attribute}")
    scale = budget / (have.agg(F.sum("part")).first()[0] or 1.0)
    full = F.col("have") <= F.col("part") * scale
    while True:  # what full values leave over goes to the others, until no further one fills up
        taken, parts = have.agg(F.sum(F.when(full, F.col("have"))), F.sum(F.when(~full, F.col("part")))).first()
        raised = (budget - (taken or 0)) / parts if parts else scale
        if raised <= scale * (1 + 1e-9):
            break
        scale = raised
        full = F.col("have") <= F.col("part") * scale
    return have.select(attribute, F.least("have", F.col("part") * scale).alias("goal"))


def rake(
    cells: DataFrame, targets: dict[str, dict[str, float]], keep: float, exponent: float, work: Workspace
) -> DataFrame:
    """Add ``weight``, the tokens to draw, to combinations with ``tokens``.

    ``keep`` is the part of all tokens to draw. ``targets`` gives each attribute's shares by value;
    an empty dict asks for tempered ones. Values left out of given shares get no tokens."""
    budget = keep * float(cells.agg(F.sum("tokens")).first()[0] or 0)
    wanted = {name: goals(cells, name, shares, exponent, budget, work) for name, shares in targets.items()}
    cells = cells.withColumn("weight", F.col("tokens") * keep)
    for sweep in range(MAX_SWEEPS):
        cells = cells.withColumn("before", F.col("weight"))
        for name, goal in wanted.items():
            scales = (
                cells.groupBy(name)
                .agg(F.sum("weight").alias("drawn"))
                .join(goal, name)
                .select(name, F.coalesce(F.try_divide("goal", "drawn"), F.lit(0.0)).alias("scale"))
            )
            cells = (
                cells.join(scales, name)
                .withColumn("weight", F.least(F.col("tokens"), F.col("weight") * F.col("scale")))
                .drop("scale")
            )
        cells = work.save(cells, f"sweep_{sweep}")
        moved = cells.agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0.0
        if moved <= TOLERANCE * budget:
            return cells.drop("before")
    warnings.warn("Target shares conflict: raking ended before all of them were met", stacklevel=2)
    return cells.drop("before")


def with_sample(
    docs: DataFrame,
    targets: dict[str, dict[str, float]],
    work: Workspace,
    key: str = "doc_id",
    keep: float = 0.7,
    exponent: float = 0.8,
    seed: int = 0,
) -> DataFrame:
    """Add ``probability`` and ``sampled`` to documents with ``tokens`` and the target columns.

    The draw depends on the key and the seed only, so that it can be repeated."""
    names = {name: f"_cell_{i}" for i, name in enumerate(targets)}
    keyed = docs.withColumns(
        {cell: F.coalesce(F.col(name).cast("string"), F.lit(MISSING)) for name, cell in names.items()}
    )
    cells = keyed.groupBy(*names.values()).agg(F.sum("tokens").alias("tokens"))
    cells = work.save(cells, "cells")
    raked = rake(cells, {names[n]: shares for n, shares in targets.items()}, keep, exponent, work)
    chance = F.coalesce(F.try_divide("weight", "tokens"), F.lit(keep)).alias("probability")
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 52)) / (1 << 52)
    return (
        keyed.drop("probability")
        .join(broadcast_if_small(raked.select(*names.values(), chance)), list(names.values()))
        .withColumn("sampled", draw < F.col("probability"))
        .drop(*names.values())
    )

"""Additive effect models of ratings, fitted for a whole penalty grid at once.

    pred(u, m) = mu + b_movie[m] + b_user[u] + b_year[year(m)]

mu is the mean rating of the fitted rows. Effects are fitted once, in key order; the
effect of a key at penalty L is sum(residual) / (n + L) over the key's rows, where the
residual subtracts mu and the earlier effects at the same L. With L = 0 these are the
plain group means of the residuals.

Fitting for k penalties keeps k effect columns (``e0`` ... ``e{k-1}``) per key table, so
a 41-point tuning curve costs one grouped aggregation per key and one scoring pass, not
41 refits. Effect tables are written to the workspace when one is given; their row
counts then decide whether a join broadcasts them (see ``operators.joins``). Rows stay
narrow until the only shuffle join (the large per-user table) is done.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecast.operators.joins import lookup_join, null_safe_lookup

# Effect keys in fitting order: movie, then user, then release year.
EFFECT_KEYS = ["movie_id", "user_id", "release_year"]

# Keys whose NULL value is a group of its own (titles without a year).
NULL_GROUP_KEYS = {"release_year"}

# The tuning grid: penalties 0, 0.25, ..., 10 (41 values).
PENALTY_GRID = [i * 0.25 for i in range(41)]


def _effect(j: int) -> str:
    return f"e{j}"


def _attached(key: str, j: int) -> str:
    return f"__{key}__e{j}"


@dataclass
class EffectModel:
    mu: float
    penalties: list[float]
    keys: list[str]
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rows: dict[str, int | None] = field(default_factory=dict)
    max_broadcast_rows: int = 0

    def index_of(self, penalty: float) -> int:
        return self.penalties.index(penalty)

    def effect_table(self, key: str, penalty_index: int = 0) -> DataFrame:
        """``key, effect, n_rows`` at one penalty of the grid."""
        return self.tables[key].select(
            key, F.col(_effect(penalty_index)).alias("effect"), F.col("n_rows").cast("bigint")
        )

    def _cells(self, key: str) -> int | None:
        """Rows times effect columns of a key's table: the broadcast budget is in cells, so a
        41-penalty grid table broadcasts only at a 41st of the single-penalty row limit."""
        n = self.rows.get(key)
        return None if n is None else n * len(self.penalties)

    def _join_order(self, keys: list[str]) -> list[str]:
        # Shuffle joins (tables too large to broadcast) first, while rows are still narrow.
        def big(k: str) -> bool:
            n = self._cells(k)
            return n is None or n > self.max_broadcast_rows

        return sorted(keys, key=lambda k: 0 if big(k) else 1)

    def attach(self, df: DataFrame, keys: list[str] | None = None, indexes: list[int] | None = None) -> DataFrame:
        """Join the effect columns of ``keys`` to ``df``; missing effects are NULL."""
        keys = self.keys if keys is None else keys
        indexes = list(range(len(self.penalties))) if indexes is None else indexes
        for key in self._join_order(keys):
            table = self.tables[key].select(key, *[F.col(_effect(j)).alias(_attached(key, j)) for j in indexes])
            table = table.withColumn(f"__{key}__found", F.lit(True))
            if key in NULL_GROUP_KEYS:
                df = null_safe_lookup(df, table, key, "left", self._cells(key), self.max_broadcast_rows)
            else:
                df = lookup_join(df, table, key, "left", self._cells(key), self.max_broadcast_rows)
        return df

    def prediction(self, penalty_index: int, keys: list[str] | None = None, missing_as_zero: bool = False) -> Column:
        """mu plus the attached effects of ``keys``; NULL when one is missing unless zeroed."""
        keys = self.keys if keys is None else keys
        pred = F.lit(self.mu)
        for key in keys:
            e = F.col(_attached(key, penalty_index))
            pred = pred + (F.coalesce(e, F.lit(0.0)) if missing_as_zero else e)
        return pred

    @staticmethod
    def found(key: str) -> Column:
        return F.col(f"__{key}__found").isNotNull()


def mean_rating(df: DataFrame, label: str = "rating") -> float | None:
    """Mean of the label; one scalar returns to the driver."""
    v = df.agg(F.avg(label)).first()[0]
    return None if v is None else float(v)


def fit_effects(
    train: DataFrame,
    penalties: list[float],
    keys: list[str] = EFFECT_KEYS,
    mu: float | None = None,
    workspace=None,
    name: str = "effects",
    max_broadcast_rows: int = 0,
    label: str = "rating",
    only: str | None = None,
) -> EffectModel:
    """Fit the sequential effect model at every penalty in ``penalties``.

    With ``only``, that key alone is penalized and the others have penalty 0.
    ``mu`` defaults to the mean label of ``train``; passing another value fits around it
    (the stale-mean protocol). Rows with a NULL label are rejected."""
    if not penalties:
        raise ValueError("at least one penalty is needed")
    if any(p < 0 for p in penalties):
        raise ValueError("penalties must not be negative")
    if mu is None:
        mu = mean_rating(train, label)
        if mu is None:
            raise ValueError("cannot fit effects on an empty table")
    base = train.select(*keys, F.col(label).alias("__y"))
    model = EffectModel(float(mu), [float(p) for p in penalties], list(keys), max_broadcast_rows=max_broadcast_rows)
    k = len(penalties)
    for i, key in enumerate(keys):
        prior = keys[:i]
        rows = model.attach(base, prior) if prior else base
        if prior:
            resid = [F.col("__y") - F.lit(model.mu) - sum((F.col(_attached(p, j)) for p in prior), F.lit(0.0)) for j in range(k)]
            sums = [F.sum(r).alias(f"__s{j}") for j, r in enumerate(resid)]
        else:
            sums = [F.sum(F.col("__y") - F.lit(model.mu)).alias("__s")]
        agg = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"), *sums)
        effects = [
            (F.col(f"__s{j}" if prior else "__s") / (F.col("n_rows") + F.lit(float(p)))).alias(_effect(j))
            for j, p in enumerate(model.penalties if only in (None, key) else [0.0] * k)
        ]
        table = agg.select(key, F.col("n_rows").cast("bigint"), *effects)
        if workspace is not None:
            table, n = workspace.save_counted(table, f"{name}_{key}")
            model.rows[key] = n
        else:
            model.rows[key] = None
        model.tables[key] = table
    return model


def rmse_columns(predictions: dict[str, Column], label: str = "rating") -> list[Column]:
    """Aggregates giving sqrt(mean((label - pred)^2)) per prediction, NULL if any pred is NULL."""
    out = []
    for name, pred in predictions.items():
        complete = F.count(pred) == F.count(F.lit(1))
        out.append(F.when(complete, F.sqrt(F.avg(F.pow(F.col(label) - pred, 2)))).alias(name))
    return out


def sweep_rmse(model: EffectModel, scored: DataFrame, label: str = "rating") -> DataFrame:
    """``penalty, rmse`` for every penalty of the model, from one pass over ``scored``."""
    rows = model.attach(scored.select(*model.keys, label))
    preds = {f"r{j}": model.prediction(j) for j in range(len(model.penalties))}
    wide = rows.agg(*rmse_columns(preds, label))
    pairs = ", ".join(f"CAST({p!r} AS DOUBLE), r{j}" for j, p in enumerate(model.penalties))
    return wide.selectExpr(f"stack({len(model.penalties)}, {pairs}) AS (penalty, rmse)")


def best_penalty(curve: DataFrame) -> DataFrame:
    """The penalty with the smallest non-NULL rmse; ties go to the smaller penalty."""
    return curve.filter(F.col("rmse").isNotNull()).orderBy("rmse", "penalty").limit(1)

"""Errors of the effect models at every penalty of a grid, in one pass over the ratings.

Effects at 41 penalties are 41 numbers per user, far more than a user's ratings. So they are never
stored: the ratings are dealt out by user as they are, next to two numbers per movie from which its
effect at any penalty follows, and a task works out the effects of one user after the other. What is
left over is summed per release year. The year effects, and the errors with them, follow from these sums:
the squares of e - b add up to sum(e^2) - 2 b sum(e) + n b^2."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecast.operators.effects import EFFECT_KEYS
from cinecast.operators.joins import table_bytes
from cinecast.session import broadcast_byte_limit

#: Release years whose sums a task keeps before it hands them on.
YEARS_HELD = 5000
_SUMS = ["n_fit", "fit_sum", "n_own", "own_sum", "user_squares", "movie_squares", "mean_squares"]


def whole_users(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, which come in order of user_id, cut so that no user is in two parts."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        users = batch["user_id"].to_numpy()
        first = int(np.searchsorted(users, users[-1]))
        if held and first == 0 and held[0]["user_id"].iloc[0] == users[-1]:
            held.append(batch)
            continue
        if held or first:
            yield pd.concat([*held, batch.iloc[:first]])
        held = [batch.iloc[first:]]
    if held:
        yield pd.concat(held)


def _group_sums(values: np.ndarray, codes: np.ndarray, groups: int) -> np.ndarray:
    """Sums of the rows of ``values`` per code."""
    out = np.zeros((groups, values.shape[1]))
    if len(codes):
        order = np.argsort(codes, kind="stable")
        ordered = codes[order]
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        out[ordered[starts]] = np.add.reduceat(values[order], starts, axis=0)
    return out


def _shrunk(total: np.ndarray, n: np.ndarray, penalties: np.ndarray, missing: float) -> np.ndarray:
    """Effects by group and penalty; ``missing`` where a group has no rows."""
    n = n[:, None]
    return np.where(n > 0, total / np.where(n > 0, n + penalties, 1), missing)


def _year_sums(rows: pd.DataFrame, fit: int, mu: float, grids: dict[str, np.ndarray], missing: float, year: np.ndarray) -> np.ndarray:
    """Sums of one fit over whole users, by year, kind of sum and penalty."""
    users = rows["user_id"].to_numpy()
    starts = np.flatnonzero(np.r_[True, users[1:] != users[:-1]])
    own = rows["fold"].to_numpy() == fit
    fitted = ~own
    left = (rows["y"].to_numpy() - mu)[:, None]
    total, n = rows[f"s{fit}"].to_numpy(), rows[f"n{fit}"].to_numpy()
    after_movie = left - _shrunk(total[:, None], n, grids["movie_id"], missing)
    of_user = np.add.reduceat(np.where(fitted[:, None], after_movie, 0), starts, axis=0)
    of_user = _shrunk(of_user, np.add.reduceat(fitted.astype(np.int64), starts), grids["user_id"], missing)
    after_user = after_movie - np.repeat(of_user, np.diff(np.r_[starts, len(users)]), axis=0)
    years, width = int(year.max()) + 1, after_user.shape[1]
    across = lambda counts: np.repeat(counts[:, None], width, axis=1)
    mine, theirs = year[own], year[fitted]
    return np.stack(
        [
            across(np.bincount(theirs, minlength=years)),
            _group_sums(after_user[fitted], theirs, years),
            across(np.bincount(mine, minlength=years)),
            _group_sums(after_user[own], mine, years),
            _group_sums(after_user[own] ** 2, mine, years),
            _group_sums(after_movie[own] ** 2, mine, years),
            across(_group_sums(left[own] ** 2, mine, years)[:, 0]),
        ],
        axis=1,
    )


def _table(found: dict[str | None, np.ndarray], fits: tuple[int, ...], grid: pd.DataFrame) -> pd.DataFrame:
    """One row per year, fit and row of the grid."""
    years = np.array(list(found), object)
    # NaN would arrive in Spark as NULL, which sums pass over.
    values = np.nan_to_num(np.stack(list(found.values())), nan=np.inf).swapaxes(2, 3).reshape(-1, len(_SUMS))
    keys = {
        "release_year": years.repeat(len(fits) * len(grid)),
        "fit": np.tile(np.repeat(fits, len(grid)), len(years)),
        **{c: np.tile(grid[c].to_numpy(), len(years) * len(fits)) for c in ("penalized", "penalty", "year_penalty")},
    }
    return pd.DataFrame(keys | dict(zip(_SUMS, values.T, strict=True)))


def penalty_errors(
    rows: DataFrame,
    penalties: list[float],
    workspace,
    name: str = "errors",
    fits: tuple[int, ...] = (0,),
    only: str | tuple[str, ...] | None = None,
    missing_as_zero: bool = False,
) -> DataFrame:
    """Squared errors of the models on each fold of ``fits``, fitted on all rows outside that fold.

    ``rows`` has the effect keys, a rating and a ``fold``. Returns per ``fit`` and ``penalty`` the number
    ``n`` of scored rows and the sums of squared errors of the ``mean`` alone, with the ``movie`` effects,
    with those of the ``user``, and with those of the release ``year`` as well. With ``only``, that key alone
    is penalized; with several keys, each in turn, and ``penalized`` tells which. A sum is NULL where a scored row lacks an effect, unless missing effects count as zero."""
    missing = 0.0 if missing_as_zero else float("nan")
    alone = only if isinstance(only, tuple) else (only,)
    grids = {key: np.array([p if one in (None, key) else 0.0 for one in alone for p in penalties]) for key in EFFECT_KEYS}
    grid = pd.DataFrame({"penalized": np.repeat(np.array(alone, object), len(penalties)), "penalty": penalties * len(alone)})
    grid["year_penalty"] = grids["release_year"]
    rows = rows.select(*EFFECT_KEYS, F.col("rating").alias("y"), F.col("fold").cast("int").alias("fold"))

    outside = lambda fit: F.when(F.col("fold") != fit, F.col("y"))
    means = rows.agg(*(F.avg(outside(fit)) for fit in fits)).first()
    if any(mean is None for mean in means):
        raise ValueError("cannot fit effects on an empty table")
    mu = dict(zip(fits, means, strict=True))
    sums = [F.coalesce(F.sum(outside(fit) - mu[fit]), F.lit(0.0)).alias(f"s{fit}") for fit in fits]
    counts = [F.count(outside(fit)).alias(f"n{fit}") for fit in fits]
    movies = workspace.save(rows.groupBy("movie_id").agg(*sums, *counts), f"{name}_movies")
    if table_bytes(movies) <= broadcast_byte_limit(rows.sparkSession):
        # Looked up where the ratings arrive, so that only they are shuffled.
        dealt = rows.repartition("user_id").join(F.broadcast(movies), "movie_id")
    else:
        dealt = rows.join(movies, "movie_id").repartition("user_id")

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str | None, np.ndarray] = {}
        for part in whole_users(batches):
            codes, years = pd.factorize(part["release_year"], use_na_sentinel=False)
            sums = np.stack([_year_sums(part, fit, mu[fit], grids, missing, codes) for fit in fits], axis=1)
            for year, values in zip(years, sums, strict=True):
                year = None if pd.isna(year) else year
                found[year] = found[year] + values if year in found else values
            if len(found) > YEARS_HELD:
                yield _table(found, fits, grid)
                found.clear()
        if found:
            yield _table(found, fits, grid)

    schema = "release_year string, fit int, penalized string, penalty double, year_penalty double, " + ", ".join(f"{c} double" for c in _SUMS)
    by_year = dealt.drop("movie_id").sortWithinPartitions("user_id").mapInPandas(summed, schema)
    by_year = by_year.groupBy("release_year", "fit", "penalized", "penalty", "year_penalty").agg(*(F.sum(c).alias(c) for c in _SUMS))
    effect = F.when(F.col("n_fit") > 0, F.col("fit_sum") / (F.col("n_fit") + F.col("year_penalty"))).otherwise(missing)
    squares = F.col("user_squares") - 2 * F.col("b") * F.col("own_sum") + F.col("n_own") * F.col("b") * F.col("b")
    by_year = by_year.withColumn("b", effect).withColumn("year_squares", F.when(F.col("n_own") > 0, squares).otherwise(0.0))
    # Rounding can leave a sum of squares just below zero; a missing effect has made it infinite or NaN.
    total = lambda column: F.when(F.sum(column) < float("inf"), F.greatest(F.sum(column), F.lit(0.0)))
    errors = by_year.groupBy("fit", "penalized", "penalty").agg(
        F.sum("n_own").cast("bigint").alias("n"),
        *(total(f"{step}_squares").alias(step) for step in ("mean", "movie", "user", "year")),
    )
    return workspace.save(errors, name)

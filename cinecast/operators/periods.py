"""Months of ratings: who took part in them, and where a movie's level changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecast.functions import bounded_epoch_to_time, utc_date_of_epoch

#: Sketches of 2^16 registers are off by 0.4 percent on average.
SKETCH = 16


def month_of(epoch_s: str = "epoch_s") -> Column:
    """First day of the UTC month; NULL outside the years 1 to 9999."""
    return F.when(bounded_epoch_to_time(epoch_s).isNotNull(), F.trunc(utc_date_of_epoch(epoch_s), "month"))


def monthly_sketches(ratings: DataFrame) -> DataFrame:
    """Per month a sketch of its users and one of its movies, which can be merged over any months."""
    dated = ratings.withColumn("month", month_of()).filter("month IS NOT NULL")
    return dated.groupBy("month").agg(
        F.hll_sketch_agg("user_id", SKETCH).alias("users"), F.hll_sketch_agg("movie_id", SKETCH).alias("movies")
    )


def audience(sketches: DataFrame, months: int = 1) -> DataFrame:
    """Estimated ``users`` and ``movies`` of each stored month together with the ``months - 1`` before it."""
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i)))
    spread = sketches.select(ends.alias("end"), "users", "movies")
    stored = F.broadcast(sketches.select(F.col("month").alias("end")))  # one row per calendar month
    merged = spread.join(stored, "end", "left_semi").groupBy(F.col("end").alias("month"))
    return merged.agg(
        *(F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double").alias(c) for c in ("users", "movies"))
    )


def monthly_sums(ratings: DataFrame) -> DataFrame:
    """Count, sum and sum of squares of each movie's ratings per month."""
    dated = ratings.withColumn("month", month_of()).filter("month IS NOT NULL")
    return dated.groupBy("movie_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.sum(F.col("rating") * F.col("rating")).alias("squares")
    )


def best_cut(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """First and last month of each period in the cut of lowest cost.

    The cost is the squared distance of ratings to their period's mean plus ``penalty`` per period;
    on a tie fewer periods win, then the cut whose first differing period ends earlier. The best
    cut from a month on follows from those from later months on, with sums as running totals."""
    months = len(n)
    n, total, squares = (np.concatenate([[0.0], np.cumsum(x, dtype=np.float64)]) for x in (n, total, squares))
    cost, periods, end = np.zeros(months + 1), np.zeros(months + 1, np.int64), np.zeros(months, np.int64)
    for i in range(months - 1, -1, -1):
        rows, own = n[i + 1 :] - n[i], total[i + 1 :] - total[i]
        costs = squares[i + 1 :] - squares[i] - own * own / rows + penalty + cost[i + 1 :]
        tied = np.flatnonzero(costs <= costs.min() + 1e-9 * max(1.0, abs(costs.min())))
        last = tied[np.argmin(periods[i + 1 + tied])]
        cost[i], periods[i], end[i] = costs[last], periods[i + 1 + last] + 1, i + last
    found, i = [], 0
    while i < months:
        found.append((i, int(end[i])))
        i = int(end[i]) + 1
    return found


def level_periods(sums: DataFrame, penalty: float) -> DataFrame:
    """Each movie's periods of one rating level. A task sees a movie's months, not its ratings."""

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        month, n, total = rows["month"].to_numpy(), rows["n"].to_numpy(), rows["total"].to_numpy()
        found = []
        for period, (a, b) in enumerate(best_cut(n, total, rows["squares"].to_numpy(), penalty), 1):
            count = n[a : b + 1].sum()
            found.append((rows["movie_id"].iloc[0], period, month[a], month[b], count, total[a : b + 1].sum() / count))
        return pd.DataFrame(found, columns=["movie_id", "period", "first_month", "last_month", "n_ratings", "mean_rating"])

    schema = "movie_id bigint, period int, first_month date, last_month date, n_ratings bigint, mean_rating double"
    return sums.groupBy("movie_id").applyInPandas(cut, schema)

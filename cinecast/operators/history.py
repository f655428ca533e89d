"""Ratings with the period in which they held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecast.operators.cleaning import is_valid_rating_row


def rating_periods(events: DataFrame) -> DataFrame:
    """Every valid rating with ``epoch_s``, when it began to hold, and ``until_s``, when the next one
    of the same user and movie replaced it (NULL while it holds).

    Of rows for the same instant, the one received last counts, then the larger rating. The log
    may arrive in any order."""
    key = ["user_id", "movie_id"]
    kept = (
        events.filter(is_valid_rating_row())
        .groupBy(*key, "epoch_s")
        .agg(F.max(F.struct("received_at", "rating"))["rating"].alias("rating"))
    )
    following = F.lead("epoch_s").over(Window.partitionBy(*key).orderBy("epoch_s"))
    return kept.select(*key, "epoch_s", following.alias("until_s"), "rating")


def _held(at: Column) -> Column:
    return (F.col("epoch_s") <= at) & (F.col("until_s").isNull() | (at < F.col("until_s")))


def ratings_at(history: DataFrame, epoch_s: int) -> DataFrame:
    """The ratings that held at one instant, one per user and movie."""
    return history.filter(_held(F.lit(epoch_s))).drop("until_s")


def ratings_when(questions: DataFrame, history: DataFrame) -> DataFrame:
    """``questions`` (``user_id``, ``movie_id``, ``at_s``, others) with the ``rating`` that held then.

    NULL where the user had not rated the movie yet."""
    periods = history.select("user_id", "movie_id", "epoch_s", "until_s", "rating")
    asked = questions.drop("rating", "epoch_s", "until_s")
    same = [asked[c] == periods[c] for c in ("user_id", "movie_id")]
    found = asked.join(periods, [*same, _held(F.col("at_s"))], "left")
    return found.select(*(asked[c] for c in asked.columns), periods["rating"])

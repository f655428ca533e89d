"""Match titles that differ by a few typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecast.functions import release_year

#: Letters of a gram, and the most errors between two titles that match.
GRAM, ERRORS = 3, 2
#: An error changes at most ``GRAM`` grams, so this many of a title's grams may be missing from a match.
LOST = GRAM * ERRORS
_EDGE = "\n" * (GRAM - 1)


def normal_title(title: Column | str) -> Column:
    """Lower case, with single spaces and none at the ends; NULL for an empty title."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(title), " +", " ")), F.lit(""))


def _grams(title: Column) -> Column:
    padded = F.concat(F.lit(_EDGE), title, F.lit(_EDGE))
    starts = F.sequence(F.lit(1), F.length(title) + GRAM - 1)
    return F.array_distinct(F.transform(starts, lambda i: F.substring(padded, i, F.lit(GRAM))))


def close_titles(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left_title``, ``right_title`` and ``distance`` of all pairs within ``ERRORS`` edits and of the same year.

    Both tables have distinct normal forms in ``title``. Two close titles lack at most ``LOST`` of
    each other's grams. With the grams in one order, rare ones first, they therefore share one among
    their first ``LOST + 1``, and common grams such as those of the year itself are never looked
    up. Titles with hardly any grams are compared among themselves."""
    both = left.select("title", F.lit(True).alias("is_left")).union(right.select("title", F.lit(False).alias("is_left")))
    rows = both.withColumn("year", release_year("title")).withColumn("grams", _grams(F.col("title")))
    few = rows.filter(F.size("grams") <= 2 * LOST).withColumn("gram", F.lit(""))
    spread = rows.select("*", F.explode("grams").alias("gram"))
    counts = spread.groupBy("year", "gram").agg(F.count(F.lit(1)).alias("holders"))
    counts = counts.withColumnRenamed("year", "_year").withColumnRenamed("gram", "_gram")
    counted = spread.join(counts, spread["year"].eqNullSafe(counts["_year"]) & (spread["gram"] == counts["_gram"]))
    rarest = Window.partitionBy("is_left", "title").orderBy("holders", "gram")
    first = counted.withColumn("place", F.row_number().over(rarest)).filter(F.col("place") <= LOST + 1)
    columns = ["is_left", "title", "year", "gram"]
    keys = first.select(columns).union(few.select(columns))
    a = keys.filter("is_left").select(F.col("title").alias("left_title"), F.col("year").alias("y"), "gram")
    b = keys.filter("NOT is_left").select(F.col("title").alias("right_title"), "year", F.col("gram").alias("g"))
    near = a.join(b, (a["gram"] == b["g"]) & a["y"].eqNullSafe(b["year"])).select("left_title", "right_title").distinct()
    distance = F.levenshtein("left_title", "right_title", ERRORS)
    return near.withColumn("distance", distance).filter(F.col("distance") >= 0)

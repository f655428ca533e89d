"""Profiles and summary statistics of rating tables.

Per-key statistics aggregate with map-side combine. Genre statistics aggregate per movie
before splitting genre lists, so the explode touches one row per movie, not per rating.
Exact quantiles avoid holding every distinct value in one task: an approximate sketch
brackets each wanted rank, a second pass counts the rows below each bracket and groups
the values inside it, and a running count over those few groups finds the exact value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinecast.functions import epoch_to_time, normalize_genre, utc_date_of_epoch

# Genre list entry that means "no genre" and is dropped when splitting lists.
NO_GENRE = "(no genres listed)"


def exact_quantiles(df: DataFrame, column: str, probs: list[float], bracket_rows: int = 1_000_000) -> list[float | None]:
    """Quantiles by linear interpolation at position (n - 1) p over non-NULL values."""
    return exact_quantiles_many(df, [column], probs, bracket_rows)[column]


def exact_quantiles_many(
    df: DataFrame, columns: list[str], probs: list[float], bracket_rows: int = 1_000_000
) -> dict[str, list[float | None]]:
    """``exact_quantiles`` for several columns, sharing each pass over ``df``.

    Per round: one sketch pass brackets every wanted rank, one pass counts the rows below
    each bracket, and one grouped pass over the bracketed values finds the exact values.
    Only scalars and at most one value per wanted rank reach the driver."""
    cast = {c: F.col(c).cast("double") for c in columns}
    counts = df.agg(*[F.count(cast[c]).alias(c) for c in columns]).first()
    n = {c: int(counts[c]) for c in columns}
    accuracy = {c: int(min(10_000_000, max(10_000, math.ceil(4 * n[c] / bracket_rows)))) for c in columns}
    wanted = sorted({(c, r) for c in columns if n[c] for p in probs for r in (math.floor((n[c] - 1) * p), math.ceil((n[c] - 1) * p))})
    values: dict[tuple[str, int], float] = {}
    widen = 1
    while wanted:
        fractions = {}
        for c, r in wanted:
            delta = min(1.0, widen * 2.0 / accuracy[c])
            frac = r / max(n[c] - 1, 1)
            fractions.setdefault(c, []).extend([max(0.0, frac - delta), min(1.0, frac + delta)])
        sketch = df.agg(
            *[
                F.percentile_approx(cast[c], F.array(*[F.lit(x) for x in fr]), accuracy[c]).alias(c)
                for c, fr in fractions.items()
            ]
        ).first()
        bounds, taken = [], {c: 0 for c in fractions}
        for c, r in wanted:
            q = sketch[c]
            bounds.append((c, r, q[taken[c]], q[taken[c] + 1]))
            taken[c] += 2
        below = df.agg(
            *[F.count(F.when(cast[c] < F.lit(a), 1)).alias(f"lt{i}") for i, (c, _, a, _) in enumerate(bounds)]
        ).first()
        # Each row names the brackets that its values fall in, so one scan serves all of them.
        inside = [
            F.when((cast[c] >= F.lit(a)) & (cast[c] <= F.lit(b)), F.struct(F.lit(i).alias("i"), cast[c].alias("v")))
            for i, (c, _, a, b) in enumerate(bounds)
        ]
        tagged = df.select(F.explode(F.array_compact(F.array(*inside))).alias("t"))
        grouped = tagged.groupBy("t.i", "t.v").agg(F.count(F.lit(1)).alias("c"))
        running = Window.partitionBy("i").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        found = grouped.withColumn("cum", F.sum("c").over(running))
        hit = None
        for i, (_, r, _, _) in enumerate(bounds):
            k = r - below[f"lt{i}"]
            cond = (F.col("i") == i) & (F.col("cum") > k) & (F.col("cum") - F.col("c") <= k)
            hit = cond if hit is None else hit | cond
        hits = {row["i"]: row["v"] for row in found.filter(hit).select("i", "v").collect()}
        still = []
        for i, (c, r, _, _) in enumerate(bounds):
            if i in hits and below[f"lt{i}"] <= r:
                values[(c, r)] = float(hits[i])
            else:
                still.append((c, r))
        if still and all(widen * 2.0 / accuracy[c] >= 1.0 for c, _ in still):
            raise RuntimeError("quantile bracket failed to cover the wanted rank")
        wanted = still
        widen *= 8
    out: dict[str, list[float | None]] = {}
    for c in columns:
        if not n[c]:
            out[c] = [None for _ in probs]
            continue
        row = []
        for p in probs:
            pos = (n[c] - 1) * p
            lo, hi = values[(c, math.floor(pos))], values[(c, math.ceil(pos))]
            row.append(lo + (hi - lo) * (pos - math.floor(pos)))
        out[c] = row
    return out


def missing_cells(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cells that are NULL (or NaN for floating columns) across ``columns``, one row."""
    terms = []
    for c in columns:
        is_missing = F.col(c).isNull()
        if df.schema[c].dataType.typeName() in ("double", "float"):
            is_missing = is_missing | F.isnan(F.col(c))
        terms.append(F.count(F.when(is_missing, 1)))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return df.agg(total.cast("bigint").alias("n_missing"))


def table_structure(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name, Spark SQL type name and the row count."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields)]
    layout = spark.createDataFrame(rows, "position int, column_name string, data_type string")
    return layout.crossJoin(df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def first_rows(df: DataFrame, order: list[str], n: int = 6) -> DataFrame:
    """The ``n`` rows smallest in ``order``, ranked from 1; a top-k, not a sort of the table."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rating_bins(df: DataFrame, width: float = 0.5) -> DataFrame:
    """Counts per bin of ``width`` centred on multiples of it, closed on the right, plus the mean."""
    center = (F.ceil(F.col("rating") / F.lit(width) - F.lit(0.5)) * F.lit(width)).cast("double")
    bins = df.groupBy(center.alias("bin_center")).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    mean = df.agg(F.avg("rating").alias("mean_rating"))
    return bins.crossJoin(mean)


def genre_list(genres: str = "genres"):
    """Distinct normalized genres of a genre string; empty pieces and the no-genre marker dropped."""
    pieces = F.transform(F.split(F.col(genres), r"\|"), lambda g: normalize_genre(g))
    kept = F.filter(pieces, lambda g: (g != F.lit("")) & (g != F.lit(NO_GENRE)))
    return F.array_distinct(kept)


def genres_or_none(genres: str = "genres"):
    """``genre_list``, or one NULL where it is empty or missing."""
    listed = F.coalesce(genre_list(genres), F.array().cast("array<string>"))
    return F.when(F.size(listed) > 0, listed).otherwise(F.array(F.lit(None).cast("string")))


def movie_sums(ratings: DataFrame) -> DataFrame:
    """Count ``n`` and sum ``s`` of the ratings per movie."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))


def genre_stats(per_movie: DataFrame) -> DataFrame:
    """Ratings, movies and mean rating per genre from ``movie_sums`` with ``genres``.

    Movies without a genre count under NULL."""
    listed = per_movie.withColumn("__g", genre_list("genres")).withColumn(
        "__g", F.when(F.size("__g") > 0, F.col("__g"))
    )
    exploded = listed.select("movie_id", "n", "s", F.explode_outer("__g").alias("genre"))
    return exploded.groupBy("genre").agg(
        F.sum("n").cast("bigint").alias("n_ratings"),
        F.count_distinct("movie_id").cast("bigint").alias("n_movies"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def key_stats(facts: DataFrame, key: str) -> DataFrame:
    """Ratings, mean rating and first and last rating time per key."""
    return facts.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        epoch_to_time(F.min("epoch_s")).alias("first_rating_time"),
        epoch_to_time(F.max("epoch_s")).alias("last_rating_time"),
    )


def monthly_volume(facts: DataFrame) -> DataFrame:
    """Facts and mean rating per UTC calendar month of the rating time; facts without one are left out."""
    month = F.trunc(utc_date_of_epoch("epoch_s"), "month")
    return facts.withColumn("month", month).filter("month IS NOT NULL").groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )

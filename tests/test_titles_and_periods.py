"""Title matching, monthly audiences and rating periods against exhaustive searches."""

import datetime
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinecast.operators.periods import audience, best_cut, level_periods, monthly_sketches, monthly_sums
from cinecast.operators.titles import close_titles, normal_title
from cinecast.plans import ingest

RATING = "user_id bigint, movie_id bigint, rating double, epoch_s bigint"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def year(title):
    for part in title.split("(")[1:]:
        digits = part.split(")")[0]
        if ")" in part and digits.isascii() and digits.isdigit():
            return digits
    return None


def misspelt(rng, title):
    letters = list(title)
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(letters) + 1)
        letters[at : at + rng.randrange(2)] = rng.choice(["", "x", "é", "(", "7"])
    return "".join(letters)


def test_close_titles_equal_all_pairs(spark):
    rng = random.Random(6)
    names = ["amber road", "é", "a", "aaaaaaaaaaaaaaaa", "", "the long way home", "ab", "road of amber", "𝒳𝒴 nights"]
    right = {f"{rng.choice(names)} ({rng.choice([1998, 2004])})" for _ in range(30)} | set(names[:-2]) | {"aaaaaaaaaaaaaaaaaa", "ba", "abcd"}
    left = {misspelt(rng, t) for t in sorted(right) for _ in range(6)} - {""}
    right -= {""}
    found = close_titles(*(spark.createDataFrame([(t,) for t in sorted(side)], "title string") for side in (left, right)))
    expected = {(a, b, d) for a in left for b in right if year(a) == year(b) and (d := distance(a, b)) <= 2}
    assert set(map(tuple, found.collect())) == expected and len(expected) > 60


def test_dump_titles_find_the_nearest_movie(spark, tmp_path):
    catalog = [(7, "Amber  Road (1998)", None), (3, "amber road (1998)", None), (5, "Amber Roads (1998)", None), (9, None, None)]
    lines = ["1::AMBER ROAD (1998) ::Drama", "2::Amber Roadss (1998)::Drama", "3::Amber Road (1999)::Drama", "4::  ::Drama"]
    spark.createDataFrame(catalog, "movie_id bigint, title string, genres string").write.parquet(f"{tmp_path}/movie_catalog.parquet")
    rows = [("a/movies.dat", i, line) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{tmp_path}/dump_lines.parquet")
    found = {r["dump_title"]: tuple(r)[1:] for r in ingest.match_dump_titles(spark, str(tmp_path)).collect()}
    assert found == {
        "amber road (1998)": (3, 0, 2),
        "amber roadss (1998)": (5, 1, 1),
        "amber road (1999)": (None, None, 0),
    }
    assert spark.createDataFrame([(" ",)], "t string").select(normal_title("t")).first()[0] is None


def test_audience_of_any_months_is_within_two_percent(spark):
    rng = np.random.default_rng(8)
    start = datetime.datetime(2010, 1, 1, tzinfo=datetime.timezone.utc).timestamp()
    months = rng.choice([0, 1, 2, 11, 12, 13, 40], 60_000)
    rows = spark.createDataFrame(
        [(int(u), int(u) % 900, 4.0, int(start + m * 30.5 * 86400 + 86400)) for u, m in zip(rng.integers(0, 30_000, 60_000), months)]
        + [(1, 1, 4.0, 10**15)],
        RATING,
    )
    dated = rows.filter("epoch_s < 10000000000").withColumn("month", F.trunc(F.timestamp_seconds("epoch_s"), "month")).toPandas()
    for length in (1, 12):
        found = {r["month"]: r for r in audience(monthly_sketches(rows), length).collect()}
        assert set(found) == set(dated["month"])
        for month, r in found.items():
            number = month.year * 12 + month.month
            inside = dated[[number - length < m.year * 12 + m.month <= number for m in dated["month"]]]
            assert r["users"] == pytest.approx(inside["user_id"].nunique(), rel=0.02)
            assert r["movies"] == pytest.approx(inside["movie_id"].nunique(), rel=0.02)


def exhaustive(months, penalty):
    """The cheapest cut among all, from the ratings themselves."""
    options = []
    for size in range(len(months)):
        for ends in combinations(range(len(months) - 1), size):
            bounds = [-1, *ends, len(months) - 1]
            parts = [(a + 1, b) for a, b in zip(bounds, bounds[1:])]
            values = [np.concatenate(months[a : b + 1]) for a, b in parts]
            cost = sum(((v - v.mean()) ** 2).sum() for v in values) + penalty * len(parts)
            options.append((round(cost, 6), len(parts), [b for _, b in parts], parts))
    return min(options)[-1]


def test_cuts_equal_exhaustive_search(spark):
    rng = np.random.default_rng(9)
    for _ in range(150):
        months = [rng.integers(1, 11, rng.integers(1, 9)) / 2 for _ in range(rng.integers(1, 9))]
        sums = [np.array([f(m) for m in months]) for f in (len, np.sum, lambda m: (m * m).sum())]
        penalty = rng.choice([0.5, 2.0, 10.0])
        assert best_cut(*sums, penalty) == exhaustive(months, penalty)
    assert best_cut(np.ones(4), np.ones(4), np.ones(4), 0.0) == [(0, 3)]


def test_a_lasting_change_makes_two_periods(spark):
    rows = [(u, 1, 5.0 if u < 60 else 2.0, 1_000_000_000 + u * 864_000) for u in range(120)] + [(1, 2, 3.0, 0), (2, 2, 3.0, 10**15)]
    found = level_periods(monthly_sums(spark.createDataFrame(rows, RATING)), 10.0).orderBy("movie_id", "period").collect()
    assert [(r["movie_id"], r["period"]) for r in found] == [(1, 1), (1, 2), (2, 1)]
    assert sum(r["n_ratings"] for r in found) == 121 and found[0]["mean_rating"] > 4.8

"""Common likes of heavy raters, and ratings as they held in the past, by brute force."""

import random
from collections import Counter

from pyspark.sql import functions as F

from cinecast.operators.density import dense_core
from cinecast.operators.history import rating_periods, ratings_at, ratings_when
from cinecast.session import Workspace

EVENT = "user_id bigint, movie_id bigint, rating double, epoch_s bigint, received_at timestamp"


def test_past_ratings_equal_a_replay(spark):
    rng = random.Random(2)
    scores = [0.5, 3.0, 4.5, 5.0, 3.3, None]  # 3.3 is off the scale
    rows = [(rng.randrange(3), rng.randrange(3), rng.choice(scores), rng.randrange(50), rng.randrange(10**6)) for _ in range(300)]
    rows += rows[:40]
    events = spark.createDataFrame(rows, EVENT.replace("timestamp", "bigint")).withColumn("received_at", F.timestamp_seconds("received_at"))
    history = rating_periods(events)

    def held(at):
        last = {}
        for user, movie, rating, epoch, received in rows:
            if rating in (0.5, 3.0, 4.5, 5.0) and epoch <= at:
                last[user, movie] = max(last.get((user, movie), (-1,)), (epoch, received, rating))
        return {key: value[-1] for key, value in last.items()}

    for at in (-1, 0, 17, 49, 10**9):
        assert {(r["user_id"], r["movie_id"]): r["rating"] for r in ratings_at(history, at).collect()} == held(at)
    questions = [(u, m, at) for u in range(4) for m in range(3) for at in (0, 5, 17, 30, 99)]
    asked = spark.createDataFrame(questions, "user_id bigint, movie_id bigint, at_s bigint").withColumn("rating", F.lit("old"))
    found = {tuple(r)[:3]: r["rating"] for r in ratings_when(asked, history).collect()}
    assert found == {(u, m, at): held(at).get((u, m)) for u, m, at in questions}


def test_dense_core_is_the_largest_and_stable(spark):
    rng = random.Random(12)
    rows = {(int(rng.expovariate(0.08)), int(rng.expovariate(0.08))) for _ in range(700)}
    core = rows
    while True:
        users, movies = (Counter(r[i] for r in core) for i in (0, 1))
        smaller = {r for r in core if users[r[0]] >= 5 and movies[r[1]] >= 5}
        if smaller == core:
            break
        core = smaller
    assert 0 < len(core) < len(rows)
    table = spark.createDataFrame(sorted(rows), "user_id bigint, movie_id bigint")
    found = dense_core(table, 5, Workspace.fresh(spark, "test"))
    assert set(map(tuple, found.collect())) == core
    assert dense_core(found, 5, Workspace.fresh(spark, "test")).count() == len(core)
    assert dense_core(table.limit(3), 5, Workspace.fresh(spark, "test")).count() == 0

"""Sittings and live model scores against plain replays, over several files and a restart."""

import datetime
import math
import random

import pytest
from cinecast.streaming.sessions import sittings

EVENT = "user_id bigint, movie_id bigint, rating double, epoch_s bigint, received_at timestamp"
START = datetime.datetime(2014, 3, 1)


def made_up_events(seed, n=500):
    """Ratings in order of arrival, some of them late, repeated or off the scale."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        epoch = 1_393_632_000 + rng.randrange(40) * 1700 + rng.randrange(300)
        rows.append((rng.randrange(6), rng.randrange(9), rng.choice([1.0, 3.5, 4.0, 5.0, 9.9]), epoch, START + datetime.timedelta(minutes=i * 37)))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    return rows


def valid(rows):
    return sorted({r for r in rows if r[2] != 9.9}, key=lambda r: r[4])


def run_in_parts(spark, job, base, rows):
    """Run the job, let more files arrive, and run it again in the same folder."""
    third = len(rows) // 3
    for part in (rows[:third], rows[third : 2 * third], rows[2 * third :]):
        spark.createDataFrame(part, EVENT).coalesce(1).write.mode("append").parquet(f"{base}/rating_events.parquet")
        if part is not rows[:third]:
            found = job(spark, base, f"{base}/out")
    return found


def test_sittings_are_cut_in_one_shuffle_without_a_call_per_user(spark):
    """Times at both ends of the 64-bit range are further apart than such a number can say."""
    rows = [(1, 2, 3.5, epoch, START) for epoch in (-(2**63), 0, 0, 1799, 3599, 2**63 - 1)]
    found = sittings(spark.createDataFrame(rows, EVENT))
    assert sorted(tuple(r)[1:4] for r in found.collect()) == [
        (-(2**63), -(2**63), 1), (0, 1799, 2), (3599, 3599, 1), (2**63 - 1, 2**63 - 1, 1)
    ]
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1

"""Bootstrap of error differences between models, over users instead of rows.

A resample draws as many users as there are, with replacement. Users are dealt into buckets. How
many draws fall into each bucket is drawn first, for all resamples; each task then draws within
its buckets and returns sums. Together these are draws over all users, yet no user's row leaves its
task. Seeds depend on the bucket alone, so a rerun or a lost task draws the same."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 2000
USERS_PER_BUCKET = 200_000


def resampled_sums(
    users: DataFrame, columns: list[str], resamples: int = RESAMPLES, per_bucket: int = USERS_PER_BUCKET
) -> np.ndarray:
    """Sums of ``columns`` over each resample of ``users``: an array of resamples by columns.

    ``users`` has a ``user_id`` per row. Only sums reach the driver."""
    buckets = users.count() // per_bucket + 1
    dealt = users.select("user_id", *columns).withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)))
    sizes = np.zeros(buckets, np.int64)
    for bucket, n in dealt.groupBy("bucket").count().collect():
        sizes[bucket] = n
    if not sizes.sum():
        return np.zeros((0, len(columns)))
    draws = np.random.default_rng(1).multinomial(sizes.sum(), sizes / sizes.sum(), resamples)

    def draw(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = rows.sort_values("user_id")[columns].to_numpy(np.float64)
        random = np.random.default_rng([2, key[0]])
        sums = [
            np.bincount(random.integers(0, len(values), n), minlength=len(values)) @ values for n in draws[:, key[0]]
        ]
        return pd.DataFrame(sums, columns=columns).assign(resample=range(resamples))

    schema = ", ".join(f"{c} double" for c in columns) + ", resample int"
    sums = dealt.groupBy("bucket").applyInPandas(draw, schema).groupBy("resample")
    return sums.agg(*(F.sum(c).alias(c) for c in columns)).orderBy("resample").toPandas()[columns].to_numpy()

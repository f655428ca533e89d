"""Exact nearest neighbours by inner product for a set of query vectors.

Queries go to the tasks in blocks of bounded size, and each task streams its candidates past
them in tiles. A tile is a matrix product of 8-bit codes; the rounding error of the codes bounds
how far each product is off. Only pairs that could still enter a query's list are computed again
in double precision, so the result is exact. Each task keeps one short list per query, and the
lists are merged by query.

Defined cases: vectors that are NULL, zero, of another length than most, or that hold NULL or
non-finite components take no part. A candidate with the query's own id is skipped. Equal scores
go to the smaller id."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinecast.session import Workspace

#: Queries sent to the tasks at once, in rows and in bytes, and those multiplied in one tile.
BLOCK = 20_000
BLOCK_BYTES = 1 << 27
TILE = 512


@dataclass
class Coded:
    """Vectors with 8-bit codes: ``exact`` is close to ``codes * scale``, off by ``error``."""

    ids: np.ndarray
    exact: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray
    norm: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Coded:
        scale = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / scale[:, None])
        error = np.linalg.norm(vectors - codes * scale[:, None], axis=1)
        # Products of codes are whole numbers; single precision holds them up to 1,000 components.
        kind = np.float32 if vectors.shape[1] <= 1000 else np.float64
        return cls(ids, vectors, codes.astype(kind), scale, error, np.linalg.norm(vectors, axis=1))


def _usable(vectors: DataFrame, key: str, column: str, is_query: str) -> tuple[DataFrame, int]:
    """``id``, ``vector`` and ``asked`` of the rows that take part, and the length of their vectors."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.select(F.col(key).alias("id"), F.col(column).cast("array<double>").alias("vector"), F.expr(is_query).alias("asked"))
        .filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))
        .filter(F.exists(v, lambda x: x != 0))
    )
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = usual["n"] if usual else 0
    return rows.filter(F.size("vector") == length), length


def _merge(lists: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best (query, id, score) of each query, by score and then id."""
    query, ids, score = (np.concatenate(x) for x in zip(*lists, strict=True))
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < k
    return query[kept], ids[kept], score[kept]


def _tile(queries: Coded, part: slice, found: Coded, floor: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Pairs of one tile that may be among a query's ``k`` best, with exact scores."""
    about = (queries.codes[part] @ found.codes.T).astype(np.float64)
    about *= queries.scale[part, None] * found.scale
    norm = queries.norm[part, None]
    off = queries.error[part, None] * (found.norm + found.error) + norm * found.error
    off += 1e-12 * norm * found.norm
    own = queries.ids[part, None] == found.ids
    about[own] = -np.inf
    if found.ids.size > k:
        sure = np.partition(about - off, -k, axis=1)[:, -k]
        floor = np.maximum(floor[part], sure)
    else:
        floor = floor[part]
    row, column = np.nonzero((about + off >= floor[:, None]) & ~own)
    row_of_all = row + part.start
    score = (queries.exact[row_of_all] * found.exact[column]).sum(axis=1)
    return row_of_all, found.ids[column], score


def nearest(
    vectors: DataFrame, is_query: str, k: int, work: Workspace, key: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row that satisfies
    the SQL condition ``is_query``: ``query_id``, ``rank`` from 1, the neighbour's id and ``score``."""
    spark = vectors.sparkSession
    usable, length = _usable(vectors, key, column, is_query)
    queries = usable.filter("asked")
    blocks = max(1, -(-queries.count() // max(1, min(BLOCK, BLOCK_BYTES // (8 * max(1, length))))))
    lists = []
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        if not len(rows):
            continue
        shared = spark.sparkContext.broadcast(Coded.of(rows["id"].to_numpy(), np.stack(rows["vector"])))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            own = shared.value
            best = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.float64))
            floor = np.full(len(own.ids), -np.inf)
            for batch in batches:
                for at in range(0, len(batch), 4096):
                    some = batch.iloc[at : at + 4096]
                    found = Coded.of(some["id"].to_numpy(), np.stack(some["vector"]))
                    tiles = [
                        _tile(own, slice(i, min(i + TILE, len(own.ids))), found, floor, k)
                        for i in range(0, len(own.ids), TILE)
                    ]
                    best = _merge([best, *tiles], k)
                    last = np.flatnonzero(np.append(best[0][1:] != best[0][:-1], True)) if len(best[0]) else []
                    full = [i for i in last if i >= k - 1 and best[0][i - k + 1] == best[0][i]]
                    floor[best[0][full]] = best[2][full]
            yield pd.DataFrame({"query_id": own.ids[best[0]], "id": best[1], "score": best[2]})

        found = usable.mapInPandas(search, "query_id bigint, id bigint, score double")
        lists.append(work.save(found, f"block_{block}"))
    if not lists:
        return spark.createDataFrame([], f"query_id bigint, rank int, `{key}` bigint, score double")
    merged = lists[0]
    for more in lists[1:]:
        merged = merged.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        merged.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )

import numpy as np

from cinecast.llm import nearest
from cinecast.session import Workspace

SCHEMA = "vec_id bigint, embedding array<float>"


def test_equals_brute_force_with_ties_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 40)  # several blocks of queries
    rng = np.random.default_rng(8)
    x = rng.normal(size=(900, 16)).astype(np.float32)
    x[100:180] = x[100]  # a hot vector
    x[200] *= 1000
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows[10] = (10, None)
    rows[20] = (20, [0.0] * 16)
    rows[30] = (30, [float("nan")] * 16)
    rows[40] = (40, [None] * 16)
    rows[50] = (50, [1.0] * 3)
    used = np.array([i for i in range(900) if i not in (10, 20, 30, 40, 50)])
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = nearest.nearest(vectors, "vec_id % 10 = 0", 7, Workspace.fresh(spark, "test"))
    lists = {}
    for r in found.orderBy("query_id", "rank").collect():
        lists.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    exact = x.astype(np.float64)
    assert sorted(lists) == [i for i in used if i % 10 == 0]
    for query, got in lists.items():
        others = used[used != query]
        scores = (exact[others] * exact[query]).sum(axis=1)
        best = np.lexsort((others, -scores))[:7]
        assert got == [(k + 1, others[i], scores[i]) for k, i in enumerate(best)]


def test_a_query_of_another_length_takes_no_part(spark):
    rows = [(0, [1.0] * 3), (10, [2.0] * 3)] + [(i, [float(i), 1.0]) for i in (1, 2, 3, 20)]
    found = nearest.nearest(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0", 2, Workspace.fresh(spark, "test"))
    assert [(r["query_id"], r["vec_id"]) for r in found.orderBy("rank").collect()] == [(20, 3), (20, 2)]


def test_few_candidates_and_no_queries(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.1, 0.0])], SCHEMA)
    found = nearest.nearest(vectors, "vec_id = 0", 20, Workspace.fresh(spark, "test"))
    assert [r["vec_id"] for r in found.orderBy("rank").collect()] == [1, 2]
    assert nearest.nearest(vectors, "vec_id > 5", 20, Workspace.fresh(spark, "test")).count() == 0

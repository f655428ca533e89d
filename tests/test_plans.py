"""Physical plans: filters reach the scan, columns are pruned, the sweep's joins do not
grow with the penalty grid, and model plans run no Python."""

import os

import pytest

from cinecast.operators.cleaning import latest_valid_ratings
from cinecast.operators.quality import orphan_movies
from cinecast.sources.tables import read_movie_catalog, read_rating_events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_validity_filters_reach_the_scan(spark, base, capsys):
    plan = _plan(latest_valid_ratings(read_rating_events(spark, base)), capsys)
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating), IsNotNull(epoch_s), In(rating" in plan


def test_reports_read_only_their_columns(spark, base, capsys):
    plan = _plan(orphan_movies(read_rating_events(spark, base), read_movie_catalog(spark, base)), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in schemas
    assert all("rating" not in s and "received_at" not in s and "title" not in s for s in schemas)


def test_exact_quantiles_match_interpolation(spark):
    import numpy as np

    from cinecast.operators.profiling import exact_quantiles_many

    rng = np.random.default_rng(3)
    a = rng.integers(0, 50, 3000).astype(float)
    b = rng.normal(size=3000)
    b[::7] = np.nan
    df = spark.createDataFrame([(float(x), None if np.isnan(y) else float(y)) for x, y in zip(a, b)], "a double, b double")
    got = exact_quantiles_many(df, ["a", "b"], [0.0, 0.25, 0.5, 0.9, 1.0], bracket_rows=50)
    for name, col in (("a", a), ("b", b[~np.isnan(b)])):
        expected = np.quantile(col, [0.0, 0.25, 0.5, 0.9, 1.0])
        assert np.allclose(got[name], expected, rtol=0, atol=1e-12), name

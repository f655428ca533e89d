import random

import pytest
from pyspark.sql import functions as F

from cinecast.llm.mixing import goals, keyword_topic, with_sample
from cinecast.session import Workspace
from tests.llm.support import documents

SCHEMA = "doc_id bigint, source string, lang string, tokens bigint"


def table(spark, n=4000):
    rng = random.Random(7)
    rows = [
        (i, rng.choices(["web", "news", None], [6, 3, 1])[0], rng.choice(["en", "en", "de"]), rng.randint(0, 200))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def shares(df, column):
    rows = df.groupBy(column).agg(F.sum(F.col("tokens") * F.col("probability")).alias("t")).collect()
    return {r[0]: r["t"] / sum(x["t"] for x in rows) for r in rows}


def test_expected_shares_meet_given_targets(spark):
    targets = {"source": {"web": 5, "news": 4, "(none)": 1}, "lang": {"en": 0.5, "de": 0.5}}
    mixed = with_sample(table(spark), targets, Workspace.fresh(spark, "test"), keep=0.5).cache()
    assert shares(mixed, "source") == pytest.approx({"web": 0.5, "news": 0.4, None: 0.1}, abs=0.01)
    assert shares(mixed, "lang") == pytest.approx({"en": 0.5, "de": 0.5}, abs=0.01)
    low, high = mixed.agg(F.min("probability"), F.max("probability")).first()
    assert 0 < low and high <= 1
    tokens, drawn = mixed.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("sampled").cast("int"))).first()
    assert drawn / tokens == pytest.approx(0.5, abs=0.03)


def test_tempered_shares_lie_between_present_and_equal_ones(spark):
    mixed = with_sample(table(spark), {"source": {}}, Workspace.fresh(spark, "test"), keep=0.5, exponent=0.5)
    found = shares(mixed, "source")
    assert 0.1 < found[None] < 1 / 3 and 1 / 3 < found["web"] < 0.6


def test_scarce_and_missing_values(spark):
    targets = {"source": {"web": 1, "news": 1, "(none)": 100}}
    mixed = with_sample(table(spark), targets, Workspace.fresh(spark, "test"), keep=0.5)
    rows = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.max("probability")).collect()}
    assert rows[None] == 1.0 and 0 < rows["web"] < 1
    assert with_sample(table(spark, 0), {"source": {}}, Workspace.fresh(spark, "test")).count() == 0


def test_topics_follow_the_most_frequent_long_word(spark):
    docs = documents(spark, ["keyword the the keyword another", "keyword keyword", None, "a b c"])
    rows = docs.select(keyword_topic(F.col("text")).alias("t")).collect()
    assert [r["t"]["tokens"] for r in rows] == [5, 2, 0, 3]
    assert rows[0]["t"]["topic"] == rows[1]["t"]["topic"] is not None
    assert rows[2]["t"]["topic"] is None and rows[3]["t"]["topic"] is None


def test_shares_that_values_cannot_fill_go_to_the_others(spark):
    have = {f"v{i}": 3**i for i in range(12)}  # one value after the other runs out
    cells = spark.createDataFrame(list(have.items()), "kind string, tokens bigint")
    budget = 0.95 * sum(have.values())
    found = goals(cells, "kind", {}, 0.0, budget, Workspace.fresh(spark, "test")).collect()
    drawn = {r["kind"]: r["goal"] for r in found}
    assert sum(drawn.values()) == pytest.approx(budget)
    level = max(drawn.values())
    assert drawn == pytest.approx({value: min(tokens, level) for value, tokens in have.items()})

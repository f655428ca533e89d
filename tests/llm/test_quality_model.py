import random

import numpy as np
from pyspark.sql import functions as F

from cinecast.llm import quality_model
from tests.llm.support import documents, words


def test_learns_a_pair_that_single_measures_cannot_show():
    rng = np.random.default_rng(4)
    x = rng.random((6000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.5)).astype(float)
    model = quality_model.fit_table(x[:4000], y[:4000])
    assert (0, 2) in model.pairs
    assert ((model.probability(x[4000:]) > 0.5) == (y[4000:] > 0.5)).mean() > 0.9


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(5)
    texts = [words(rng, rng.randint(20, 200)) for _ in range(300)]
    quality = [i % 3 and 1 for i in range(300)]
    texts = [t if q else t.replace(" ", "!! ").upper() for t, q in zip(texts, quality, strict=True)]
    texts += [None, "", "\n", "x" * 200_000]
    measured = quality_model.with_measures(documents(spark, texts).select("doc_id", "text"))
    labels = spark.createDataFrame(list(enumerate(quality)), "doc_id bigint, quality int")
    model = quality_model.fit(measured.filter("doc_id < 200").join(labels, "doc_id"))
    scores = {r[0]: r[1] for r in measured.select("doc_id", quality_model.quality_score("measures", model)).collect()}
    assert all((scores[i] > 0.5) == bool(quality[i]) for i in range(200, 300))
    assert len(scores) == 304 and all(0 <= s <= 1 for s in scores.values())
    assert scores[300] == scores[301] == scores[302]


def test_one_kind_of_label(spark):
    measured = quality_model.with_measures(documents(spark, ["a b", "c"]).select("doc_id", "text"))
    assert quality_model.fit(measured.withColumn("quality", F.lit(None).cast("int"))).intercept == 0

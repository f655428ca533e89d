import random
import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from cinecast.llm import quality_rules as rules
from tests.llm.support import documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    found = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    counts = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_brute_force(spark):
    rng = random.Random(1)
    phrase = words(rng, 9)
    texts = [None, "", " \n\t ", "one", "a\nb\na\n\na", "# $ 😀 |é", words(rng, 7), "x " * 8, "x " * 9]
    texts += [f"{words(rng, 20)} {phrase} {words(rng, rng.randrange(12))} {phrase}" for _ in range(20)]
    texts += [f"{phrase} {phrase}\n" * 30, words(rng, 30_000, 5)]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = rules.with_measures(documents(spark, texts)).select("doc_id", *columns).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {i: brute(t) for i, t in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 10, 300, 2000) for k in (0, 1, 3, 12) if k <= n]
    df = spark.createDataFrame(cases, "k bigint, n bigint")
    for k, n, p in df.select("k", "n", rules.binomial_tail(F.col("k"), F.col("n"), 0.02)).collect():
        exact = sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1))
        assert p == pytest.approx(1.0 if k >= 0.02 * n else exact, rel=1e-9)


def test_cutoffs_spare_good_text_in_every_stratum(spark):
    rng = random.Random(2)
    good = [words(rng, 40) for _ in range(1500)]
    bad = [" ".join(w + "$#" for w in words(rng, 40).split()) for _ in range(100)]
    texts = good + bad + [words(rng, 40) for _ in range(3)]
    langs = ["a"] * 1600 + [None] * 3
    labels = [(i, int(i < 1500)) for i in range(1600)] + [(None, 1), (5, None), (7, 1)]
    measured = rules.with_measures(documents(spark, texts, langs)).drop("text")
    table = spark.createDataFrame(labels, "doc_id bigint, quality int")
    cutoffs = rules.safe_cutoffs(measured, table, "lang")
    kept = {r[0] for r in rules.with_verdict(measured, cutoffs, "lang").filter("kept").select("doc_id").collect()}
    assert len(kept & set(range(1500))) >= 1480
    assert not kept & set(range(1500, 1600))
    assert {1600, 1601, 1602} <= kept  # too few labels for a cutoff

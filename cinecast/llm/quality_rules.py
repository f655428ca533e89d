"""Text quality rules whose cutoffs are proven, on labelled documents, to spare good text.

Each rule rejects a document when a measure of its text exceeds a cutoff. Cutoffs are picked
per stratum: starting from the mildest, a stricter cutoff is accepted while an exact binomial
test on the labelled good documents shows that it rejects at most ``risk`` of them. Within a
rule the tests run in a fixed order and stop at the first failure; across rules and strata the
error chance is shared out evenly. So with probability ``1 - error`` no rule rejects more than
``risk`` of the good documents in any stratum. A stratum with too few labels gets no cutoff
and keeps its documents.

Everything is DataFrame expressions. Defined cases: NULL text has no words and fails the base
rules; a NULL stratum value is a stratum of its own; NULL or repeated labels are ignored;
columns named like a result are replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecast.llm.columns import NON_SPACE, let, words

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Cutoffs per measure, mildest first. They are fixed ahead of the data, which the test needs.
CUTOFFS = {
    "symbols_per_word": (1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05),
    "repeated_word_share": (0.25, 0.2, 0.15, 0.1, 0.05),
    "repeated_line_share": (0.5, 0.3, 0.2, 0.1, 0.05),
    "mean_word_length": (20.0, 15.0, 12.0, 10.0, 9.0, 8.0),
}


def repeated_words(tokens: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that the text holds more than once.

    Runs are compared by 64-bit hash."""

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

        def repeats(p: Column) -> Column:
            same = lambda run, k: F.coalesce(F.get(p, k)["run"] == run, F.lit(False))
            kept = F.filter(p, lambda s, k: same(s["run"], k - 1) | same(s["run"], k + 1))
            return F.sort_array(F.transform(kept, lambda s: s["at"]))

        # Each run adds the words up to the next repeated run, at most all of its own.
        added = lambda starts: F.transform(
            starts, lambda at, k: F.least(F.lit(window), F.get(starts, k + 1) - at)
        )
        total = lambda starts: F.aggregate(added(starts), F.lit(0), lambda a, b: a + b)
        return let(let(placed, repeats), total)

    def of_hashes(hashes: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(1), F.size(hashes) - (window - 1)),
            lambda i: F.xxhash64(F.slice(hashes, i, window)),
        )
        return let(
            runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0)
        )

    hashed = F.transform(tokens, lambda word: F.xxhash64(word))
    return F.when(F.size(tokens) > window, let(hashed, of_hashes)).otherwise(0).cast("long")


def with_measures(docs: DataFrame) -> DataFrame:
    """Add counts over the whole ``text`` and ``base_failed``, the verdict of the fixed rules."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    return (
        docs.withColumns({"_words": words(F.col("text")), "_lines": lines})
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words")),
            }
        )
        .drop("_words", "_lines")
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        )
    )


def _measures() -> dict[str, Column]:
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)).cast("double")
    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
        "mean_word_length": per("word_chars", "n_words"),
    }


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X binomial with ``n`` trials at ``rate``, exact; 1 where k is at or above
    the mean, which no test accepts."""
    steps = F.filter(F.sequence(F.lit(0).cast("long"), k), lambda i: i > 0)
    log_choose = F.aggregate(steps, F.lit(0.0), lambda a, i: a + F.log((n - k + i) / i))
    log_last = log_choose + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate))
    one = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] * i * (1 - rate) / ((n - i + 1) * rate)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    tail = F.exp(log_last) * F.aggregate(F.reverse(steps), one, add)["sum"]
    return F.when(k >= n * rate, 1.0).otherwise(F.least(F.lit(1.0), tail))


def safe_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str,
    key: str = "doc_id",
    risk: float = 0.01,
    error: float = 0.05,
) -> DataFrame:
    """One row per stratum with the strictest proven cutoff per measure, NULL where there is none.

    ``labels`` holds ``key`` and ``quality``, 1 for good text."""
    good = labels.filter("quality = 1").select(key).distinct()
    kept = measured.filter(~F.col("base_failed")).join(good, key, "left_semi")
    above = {
        f"{name}_{i}": F.count_if(measure > cutoff).alias(f"{name}_{i}")
        for name, measure in _measures().items()
        for i, cutoff in enumerate(CUTOFFS[name])
    }
    counts = kept.groupBy(F.col(stratum).alias("_stratum")).agg(F.count(F.lit(1)).alias("n"), *above.values())
    tests = F.array(
        *(
            F.struct(
                F.lit(name).alias("measure"),
                F.lit(i).alias("step"),
                F.lit(cutoff).alias("cutoff"),
                F.col(f"{name}_{i}").alias("rejected"),
            )
            for name in CUTOFFS
            for i, cutoff in enumerate(CUTOFFS[name])
        )
    )
    share = error / len(CUTOFFS) / F.col("strata")
    order = Window.partitionBy("_stratum", "measure").orderBy("step")
    return (
        counts.crossJoin(counts.agg(F.count(F.lit(1)).alias("strata")))  # one row: the number of strata
        .select("_stratum", "n", "strata", F.explode(tests).alias("t"))
        .select("_stratum", "n", "strata", "t.*")
        .withColumn("passed", binomial_tail(F.col("rejected"), F.col("n"), risk) <= share)
        .withColumn("accepted", F.every("passed").over(order))
        .filter("accepted")
        .groupBy("_stratum")
        .agg(*(F.min(F.when(F.col("measure") == m, F.col("cutoff"))).alias(f"_max_{m}") for m in CUTOFFS))
    )


def with_verdict(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``kept``: false for base failures and for a measure above its stratum's cutoff."""
    over = F.lit(False)
    for name, measure in _measures().items():
        over = over | F.coalesce(measure > F.col(f"_max_{name}"), F.lit(False))
    return (
        measured.join(cutoffs, measured[stratum].eqNullSafe(cutoffs["_stratum"]), "left")
        .withColumn("kept", ~F.col("base_failed") & ~over)
        .drop("_stratum", *(f"_max_{name}" for name in CUTOFFS))
    )

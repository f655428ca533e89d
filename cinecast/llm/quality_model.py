"""A quality classifier that stays readable: a generalised additive model with pairs.

The score of a text is a sum of one lookup table per measure plus a few tables over pairs of
measures. Boosting visits the tables in turn and adds a small tree of few leaves each time, so
every table can be plotted and checked. Scoring is a bin lookup and a sum, for whole batches.

Defined cases: NULL and empty texts have the measures of an empty text and get a score too;
without labels of both kinds every score is the share of good labels, or 0.5 without any."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecast.llm.columns import send_few_texts_at_once

MEASURES = (
    "log_words",
    "mean_word_length",
    "long_word_share",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_line_share",
    "words_per_line",
    "words_per_sentence",
    "symbol_share",
    "digit_share",
    "capital_share",
    "mark_share",
    "bar_share",
)
_SYMBOLS, _MARKS, _ENDS = (np.frombuffer(s, np.uint8) for s in (b"#*$%&<>@{}[]=_~^\\", b"!?;:,.", b".!?"))
_BAR = ord("|")


def measure(text: str | None) -> np.ndarray:
    """The measures of a whole text, in the order of ``MEASURES``."""
    text = text or ""
    words = text.split()
    out = np.zeros(len(MEASURES), np.float32)
    if not words:
        return out
    bytes_of = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    n, chars = len(words), lengths.sum()
    out[:] = (
        np.log1p(n),
        chars / n,
        (lengths > 14).mean(),
        (lengths < 4).mean(),
        len(counts) / n,
        max(counts.values()) / n,
        1 - len(set(lines)) / len(lines),
        n / len(lines),
        n / (1 + bytes_of[_ENDS].sum()),
        bytes_of[_SYMBOLS].sum() / chars,
        bytes_of[48:58].sum() / chars,
        bytes_of[65:91].sum() / chars,
        bytes_of[_MARKS].sum() / chars,
        bytes_of[_BAR] / chars,
    )
    return out


def with_measures(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``measures``, an array in the order of ``MEASURES``."""
    send_few_texts_at_once(docs)
    of = F.pandas_udf(lambda texts: texts.map(measure), "array<float>")
    return docs.withColumn("measures", of("text")).drop("text")


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _curve_tree(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Leaf value per bin of the best small tree over one measure's gradient sums."""
    sums_g, sums_h = (np.concatenate([[0.0], np.cumsum(x)]) for x in (g, h))
    parts = [(0, len(g))]
    for _ in range(leaves - 1):
        best = (1e-12, None, None)
        for a, b in parts:
            if b - a < 2:
                continue
            cut = np.arange(a + 1, b)
            left = _gain(sums_g[cut] - sums_g[a], sums_h[cut] - sums_h[a])
            right = _gain(sums_g[b] - sums_g[cut], sums_h[b] - sums_h[cut])
            whole = _gain(sums_g[b] - sums_g[a], sums_h[b] - sums_h[a])
            gains = left + right - whole
            k = int(gains.argmax())
            if gains[k] > best[0]:
                best = (gains[k], (a, b), int(cut[k]))
        if best[1] is None:
            break
        (a, b), cut_at = best[1], best[2]
        parts.remove((a, b))
        parts += [(a, cut_at), (cut_at, b)]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = _leaf(sums_g[b] - sums_g[a], sums_h[b] - sums_h[a])
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts each of two measures once."""
    sums_g, sums_h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h))
    quarters = lambda s: (
        s[1:-1, 1:-1],
        s[1:-1, -1:] - s[1:-1, 1:-1],
        s[-1:, 1:-1] - s[1:-1, 1:-1],
        s[-1, -1] - s[1:-1, -1:] - s[-1:, 1:-1] + s[1:-1, 1:-1],
    )
    parts = list(zip(quarters(sums_g), quarters(sums_h), strict=True))
    gains = sum(_gain(a, b) for a, b in parts)
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    out = np.zeros_like(g)
    places = ((slice(0, i + 1), slice(0, j + 1)), (slice(0, i + 1), slice(j + 1, None)))
    places += ((slice(i + 1, None), slice(0, j + 1)), (slice(i + 1, None), slice(j + 1, None)))
    for place, (a, b) in zip(places, parts, strict=True):
        out[place] = _leaf(a[i, j], b[i, j])
    return float(gains[i, j]), out


@dataclass
class AdditiveModel:
    """``edges`` cut each measure into bins; ``pairs`` use every ``coarse``-th bin."""

    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    curves: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    coarse: int = 4

    def bins(self, x: np.ndarray) -> np.ndarray:
        found = [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)]
        return np.stack(found, axis=1) if found else np.zeros((len(x), 0), np.int64)

    def margin(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = np.full(len(x), self.intercept)
        for j, curve in enumerate(self.curves):
            total += curve[b[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[b[:, i] // self.coarse, b[:, j] // self.coarse]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def fit_table(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 5, rate: float = 0.1, bins: int = 32
) -> AdditiveModel:
    """Boost the lookup tables on measures ``x`` and labels ``y`` (0 or 1)."""
    if not len(y) or y.min() == y.max():
        return AdditiveModel(float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    steps = np.linspace(0, 1, bins + 1)[1:-1]
    model = AdditiveModel(
        float(np.log(y.mean() / (1 - y.mean()))), [np.unique(np.quantile(c, steps)) for c in x.T]
    )
    model.curves = [np.zeros(len(e) + 1) for e in model.edges]
    b = model.bins(x)
    margin = np.full(len(y), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, curve in enumerate(model.curves):
            g, h = slopes()
            sums = (np.bincount(b[:, j], weights, len(curve)) for weights in (g, h))
            added = rate * _curve_tree(*sums)
            curve += added
            margin += added[b[:, j]]
    coarse = b // model.coarse
    sizes = [len(e) // model.coarse + 1 for e in model.edges]

    def pair_sums(i: int, j: int) -> Iterator[np.ndarray]:
        cell = coarse[:, i] * sizes[j] + coarse[:, j]
        for weights in slopes():
            yield np.bincount(cell, weights, sizes[i] * sizes[j]).reshape(sizes[i], sizes[j])

    wide = [j for j, size in enumerate(sizes) if size > 1]
    gains = {(i, j): _pair_tree(*pair_sums(i, j))[0] for i in wide for j in wide if i < j}
    for pair in sorted(gains, key=gains.get, reverse=True)[:pairs]:
        model.pairs[pair] = np.zeros((sizes[pair[0]], sizes[pair[1]]))
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            added = rate * _pair_tree(*pair_sums(i, j))[1]
            table += added
            margin += added[coarse[:, i], coarse[:, j]]
    return model


def fit(measured: DataFrame, sample: int = 20_000) -> AdditiveModel:
    """Learn ``quality`` (0 or 1) from ``measures``, on about ``sample`` rows picked by hash."""
    rows = measured.filter(F.col("quality").isin(0, 1) & F.col("measures").isNotNull())
    total = rows.count()
    draw = F.pmod(F.xxhash64("measures"), F.lit(1 << 30)) / (1 << 30)
    table = rows.filter(draw * total < sample).select("measures", "quality").toPandas()
    x = np.stack(table["measures"]) if len(table) else np.zeros((0, len(MEASURES)))
    return fit_table(x.astype(np.float64), table["quality"].to_numpy(np.float64))


def quality_score(measures: Column | str, model: AdditiveModel) -> Column:
    """How likely a text with these measures is good, from 0 to 1."""

    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.stack(rows).astype(np.float64)) if len(rows) else [])

    return F.pandas_udf(score, "double")(measures)

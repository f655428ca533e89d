"""Language identification with a string kernel.

Two texts are as similar as the byte sequences of one to three bytes that both contain, each
counted once (a blended-spectrum presence kernel, scaled to 1 for equal texts). A few labelled
texts serve as Nystrom landmarks; a ridge regression on the landmark similarities separates
each language from the rest. As the kernel is a product of presence vectors, a batch of texts
is scored with one matrix product.

Defined cases: NULL text and text without a letter get the language ``und`` with score 0;
with no labelled text at all every text is ``und``. Texts are read whole."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecast.llm.columns import send_few_texts_at_once

UNDETERMINED = "und"
LONGEST = 3
#: Sequences of 1, 2 and 3 bytes are numbered one after the other.
OFFSETS = (0, 1 << 8, (1 << 8) + (1 << 16))
CODES = OFFSETS[-1] + (1 << 24)
BATCH = 64
CHUNK = 1 << 20


def sequence_codes(text: str) -> Iterator[np.ndarray]:
    """Numbers of the text's byte sequences, in pieces of bounded size; repeats included."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    for start in range(0, len(raw), CHUNK):
        part = raw[start : start + CHUNK + LONGEST - 1].astype(np.int32)
        code = part
        yield code
        for n in range(2, LONGEST + 1):
            if len(part) < n:
                break
            code = (code[:-1] << 8) | part[n - 1 :]
            yield code + OFFSETS[n - 1]


def distinct_codes(text: str) -> np.ndarray:
    found = [np.unique(codes) for codes in sequence_codes(text)]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int32)


@dataclass
class LanguageModel:
    """``weights`` has a row per known sequence and a column per language; row 0 is for the rest."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scorer(self):
        """A function from a batch of texts to their margins per language."""
        index = np.zeros(CODES, np.uint16 if len(self.codes) < 1 << 16 else np.int32)
        index[self.codes] = np.arange(1, len(self.codes) + 1)

        def score(texts: list[str]) -> np.ndarray:
            present = np.zeros((len(texts), len(self.weights)), np.float32)
            for row, text in zip(present, texts, strict=True):
                for codes in sequence_codes(text):
                    row[index[codes]] = 1
            present[:, 0] = 0
            norm = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
            return present @ self.weights / norm + self.bias

        return score


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _sample(labelled: DataFrame, per_language: int) -> pd.DataFrame:
    """About ``per_language`` texts of each language, picked by hash, as distinct codes."""
    send_few_texts_at_once(labelled)
    texts = labelled.filter(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("lang", "text")
    counts = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows"))
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    codes = F.pandas_udf(lambda s: s.map(lambda t: distinct_codes(t).tobytes()), "binary")
    return (
        texts.withColumn("_draw", draw)
        .join(F.broadcast(counts) if counts.count() < 10_000 else counts, "lang")
        .filter(F.col("_draw") * F.col("_rows") < per_language)
        .select("lang", "_draw", codes("text").alias("codes"))
        .toPandas()
        .sort_values(["lang", "_draw"], ignore_index=True)
    )


def fit(
    labelled: DataFrame, per_language: int = 700, landmarks: int = 50, ridge: float = 1e-3
) -> LanguageModel:
    """Learn from ``text`` and ``lang``, using about ``per_language`` texts of each language."""
    sample = _sample(labelled, per_language)
    languages = sorted(sample["lang"].unique())
    rows = [np.frombuffer(c, np.int32) for c in sample["codes"]]
    chosen = sample.groupby("lang").head(landmarks).index
    if not len(chosen):
        return LanguageModel([], np.zeros(0, np.int32), np.zeros((1, 0), np.float32), np.zeros(0))
    codes = np.unique(np.concatenate([rows[i] for i in chosen]))

    def presence(picked: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(picked), len(codes)), np.float32)
        for row, found in zip(out, picked, strict=True):
            at = np.searchsorted(codes, found)
            at[at == len(codes)] = 0
            row[at[codes[at] == found]] = 1
        return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))

    marks = presence([rows[i] for i in chosen])
    kernel = np.concatenate(
        [presence(rows[i : i + BATCH]) @ marks.T for i in range(0, len(rows), BATCH)]
    ).astype(np.float64)
    # Nystrom features: similarities to the landmarks, whitened by the landmarks' own kernel.
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    usable = values > 1e-6 * values[-1]
    whiten = vectors[:, usable] / np.sqrt(values[usable])
    features = kernel @ whiten
    target = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    centre, mean = features.mean(axis=0), target.mean(axis=0)
    x = features - centre
    solved = np.linalg.solve(x.T @ x + ridge * len(x) * np.eye(x.shape[1]), x.T @ (target - mean))
    weights = marks.T @ (whiten @ solved)
    return LanguageModel(
        languages,
        codes,
        np.vstack([np.zeros((1, len(languages))), weights]).astype(np.float32),
        mean - centre @ solved,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, from 0 to 1, predicted from ``text`` alone."""
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})
    send_few_texts_at_once(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = shared.value.scorer()
        names = np.array(shared.value.languages, object)
        for texts in batches:
            best, sure = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            for i in range(0, len(texts), BATCH):
                margins = score([t or "" for t in texts.iloc[i : i + BATCH]])
                best[i : i + BATCH] = margins.argmax(axis=1)
                sure[i : i + BATCH] = margins.max(axis=1)
            yield pd.DataFrame({"lang": names[best], "score": np.clip((sure + 1) / 2, 0, 1)})

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    predicted = F.pandas_udf(predict, "lang string, score double")
    known = has_letter(F.col("text"))
    return (
        docs.withColumn("_found", predicted("text"))
        .withColumns(
            {
                "lang_pred": F.when(known, F.col("_found.lang")).otherwise(UNDETERMINED),
                "lang_score": F.when(known, F.col("_found.score")).otherwise(0.0),
            }
        )
        .drop("_found")
    )

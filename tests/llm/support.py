"""Small document tables with odd rows, made up for the tests."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, texts: list[str | None], langs=None, sources=None) -> DataFrame:
    rows = [
        (i, text, langs[i] if langs else None, sources[i] if sources else None, None if text is None else len(text))
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT)


def words(rng, n: int, size: int = 400) -> str:
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))

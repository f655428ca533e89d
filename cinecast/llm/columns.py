"""Column expressions and table helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word characters are everything but the space and the ASCII controls tab to CR.
SPACES = r"[\x20\x09-\x0D]+"
NON_SPACE = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The text's words, in order; an empty array for NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def send_few_texts_at_once(df: DataFrame) -> None:
    """Have Spark hand texts to Python workers in batches of 1,000 rows instead of 10,000.

    Texts are long, and a worker keeps the memory that its largest batch took. The setting is the
    session's, as plans read it when they run; a smaller one is left as it is."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(name, "10000")) <= 1000:
        conf.set(name, "1000")


def utf8_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def gapless_positions(
    df: DataFrame, group: list[str], order: list[str], name: str, rows_per_bucket: int = 20_000
) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in a column ``name``.

    One window over a whole group would put a hot group into one task. Rows are dealt into
    hash buckets instead, numbered within their bucket, and shifted by the number of the
    group's rows in earlier buckets; only the bucket counts are summed in order."""
    from pyspark.sql import Window

    buckets = max(1, -(-df.count() // rows_per_bucket))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    keys = [*group, "_bucket"]
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .drop("_rows")
    )
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (
        dealt.withColumn("_within", within)
        .join(shifts, keys)
        .withColumn(name, (F.col("_within") + F.col("_before")).cast("long"))
        .drop("_bucket", "_within", "_before")
    )

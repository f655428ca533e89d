"""Report how quality filters interact: what each would remove in every possible order.

A stream works through the documents file by file, in a few micro-batches. Filters that look at
one text alone are decided where it is read. Whether a text repeats an earlier document depends on
all the others, so keyed state keeps the smallest id seen for each text. A document with a larger id
is a copy. When a smaller id arrives later, the document that held the place is taken out of the
counters as an original and entered again as a copy. Counters are sums of such changes per part and
set of failed filters, and every order of the filters is worked out from them.

Copies of one text in the same Arrow batch are counted there, so a very common text reaches its
state as a few rows. The state has about 60 bytes for each distinct text; for corpora whose state
outgrows the executors' memory, choose Spark's RocksDB state store, which keeps it on disk.

Defined cases: a NULL text is an empty one; rows that share both id and text are no copies of each
other; a missing id counts as the largest; a missing part is named by an empty string; documents
without a label count as neither good nor toxic; an empty table gives no rows."""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from cinecast.llm.columns import let, words
from cinecast.operators.joins import broadcast_if_small
from cinecast.session import Workspace, read_existing

#: Filters by their bit: too short, too repetitive, too many capitals, markup signs, copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
UNNAMED = (1 << 63) - 1

#: What documents are counted by: their part, whether they are good and toxic, and the filters they fail.
CELL = ["part", "good", "toxic", "failed"]
CELL_TYPES = "part string, good boolean, toxic boolean, failed int"
ROW = ["text_id", "doc", *CELL]
#: Texts that share an entry of the state, which costs less than an entry each.
BUCKET = 1000


def failed_filters(text: Column) -> Column:
    """The filters A to D that a text fails, as bits."""

    def fails(found: Column) -> Column:
        n = F.size(found)
        rules = [
            n < 200,
            F.size(F.array_distinct(found)) * 100 < n * 50,
            F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 2,
            text.rlike("[#$%&*|]"),
        ]
        return sum(rule.cast("int") * (1 << bit) for bit, rule in enumerate(rules))

    return let(words(text), fails)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of equal texts added up: those with the smallest id, and all others as if without one."""
    for batch in batches:
        smallest = batch.groupby("text_id")["doc"].transform("min")
        batch["doc"] = batch["doc"].where(batch["doc"] == smallest, UNNAMED)
        yield batch.groupby(["bucket", *ROW], as_index=False)["rows"].sum()


def _track_texts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counters by new rows of the texts in a bucket.

    The state holds, for each text, its rows with the smallest id so far."""
    held = pd.read_pickle(BytesIO(state.get[0])) if state.exists else pd.DataFrame({name: [] for name in [*ROW, "rows"]})
    changes = []
    for batch in batches:
        both = pd.concat([held.assign(known=True), batch.assign(known=False)]) if len(held) else batch.assign(known=False)
        copies = both["doc"] > both.groupby("text_id")["doc"].transform("min")
        # Known rows with a larger id than a new one were entered as originals: they leave as such.
        undone = both[copies & both["known"]]
        entered = both[copies | ~both["known"]]
        entered = entered.assign(failed=entered["failed"].where(~copies[copies | ~both["known"]], entered["failed"] | COPY))
        changes += [undone.assign(rows=-undone["rows"]), entered]
        held = both[~copies].groupby(ROW, as_index=False)["rows"].sum()
    stored = BytesIO()
    held.to_pickle(stored)
    state.update((stored.getvalue(),))
    yield pd.concat(changes).groupby(CELL, as_index=False)["rows"].sum()


def document_stream(spark: SparkSession, path: str, batches: int = 4) -> DataFrame:
    """The documents at ``path`` as a stream that deals its files into ``batches`` micro-batches.

    ``path`` is a folder or a pattern."""
    table = spark.read.parquet(path)
    files = -(-len(table.inputFiles()) // batches)
    return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, files)).parquet(path)


def failure_counts(
    stream: DataFrame, documents: int, labels: DataFrame, work: Workspace, part: str = "source"
) -> DataFrame:
    """Documents per part, label and set of failed filters, counted by running the stream to its end.

    ``documents`` is about how many there are; the state is dealt out by it."""
    spark = stream.sparkSession
    flags = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality").eqNullSafe(1)).alias("is_good"), F.max(F.col("toxic").eqNullSafe(1)).alias("is_toxic")
    )
    text = F.coalesce("text", F.lit(""))
    texts = stream.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(UNNAMED)).alias("doc"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.md5(text.cast("binary")).alias("text_id"),
        failed_filters(text).alias("failed"),
    )
    labelled = texts.join(broadcast_if_small(work.save(flags, "labels")), F.col("doc") == F.col("labelled"), "left")
    rows = labelled.select(
        F.pmod(F.xxhash64("text_id"), F.lit(documents // BUCKET + 1)).alias("bucket"),
        *("text_id", "doc", "part", "failed"),
        F.coalesce("is_good", F.lit(False)).alias("good"),
        F.coalesce("is_toxic", F.lit(False)).alias("toxic"),
        F.lit(1).cast("bigint").alias("rows"),
    )
    counted = rows.mapInPandas(_counted, f"bucket bigint, text_id string, doc bigint, {CELL_TYPES}, rows bigint")
    changes = counted.groupBy("bucket").applyInPandasWithState(
        _track_texts, f"{CELL_TYPES}, rows bigint", "texts binary", "update", "NoTimeout"
    )

    def add(batch: DataFrame, number: int) -> None:
        summed = batch.groupBy(*CELL).agg(F.sum("rows").alias("rows"))
        summed.write.mode("overwrite").parquet(work.path(f"changes/batch={number}"))

    writer = changes.writeStream.outputMode("update").foreachBatch(add)
    writer.option("checkpointLocation", work.path("progress")).trigger(availableNow=True).start().awaitTermination()
    done = read_existing(spark, work.path("changes"), f"{CELL_TYPES}, rows bigint, batch int")
    if done is None:
        return spark.createDataFrame([], f"{CELL_TYPES}, documents bigint")
    return done.groupBy(*CELL).agg(F.sum("rows").alias("documents")).filter("documents <> 0")


def _order_steps() -> list[tuple]:
    """What each step of each order of the filters does to documents that fail a set of filters."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        name, earlier = "".join(FILTERS[f] for f in order), 0
        for step, f in enumerate(order, 1):
            own = 1 << f
            for failed in range(1 << len(FILTERS)):
                out, fails = bool(failed & earlier), bool(failed & own)
                rows.append((name, step, failed, not (out or fails), fails and not out, fails and out, failed == own))
            earlier |= own
    return rows


def order_report(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of ``failure_counts``.

    ``kept`` documents remain after the step, ``removed`` ones go there, ``redundant`` ones fail its
    filter but went earlier, and ``unique_fails`` fail no other filter. ``good_lost`` and
    ``toxic_lost`` are labelled documents among the removed. ``shapley`` sums what the step's filter
    removes over all orders."""
    outcomes = ["kept", "removed", "redundant", "unique_fails"]
    steps = counts.sparkSession.createDataFrame(
        _order_steps(), "filter_order string, step int, failed int, " + ", ".join(f"{o} boolean" for o in outcomes)
    )
    per_set = counts.groupBy("part", "failed").agg(
        F.sum("documents").alias("documents"),
        F.sum(F.when(F.col("good"), F.col("documents")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("documents")).otherwise(0)).alias("toxic"),
    )

    def total(outcome: str, of: str = "documents") -> Column:
        return F.sum(F.when(F.col(outcome), F.col(of)).otherwise(0))

    own_filter = F.substring("filter_order", F.col("step"), F.lit(1))
    return (
        per_set.join(F.broadcast(steps), "failed")
        .groupBy("part", "filter_order", "step")
        .agg(*(total(o).alias(o) for o in outcomes), total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost"))
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", own_filter)))
    )

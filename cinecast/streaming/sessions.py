"""Sittings in which users rate movies one after the other, kept by a stream.

A rating may arrive years late and still belong to an old sitting, or join two into one, so there
is no watermark after which a sitting is final. Each batch stores its ratings and cuts the sittings of
its users anew from all that is stored; a sitting that is no more is written without ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinecast.operators.cleaning import RATING_COLUMNS, is_valid_rating_row
from cinecast.streaming.keyed_log import KeyedLog
from cinecast.streaming.ratings import COMPACT_EVERY

#: Seconds between two ratings from which on they belong to different sittings.
PAUSE = 1800
SESSION = "user_id bigint, start_s bigint, end_s bigint, n_ratings bigint, n_movies bigint, mean_rating double"


def sittings(rows: DataFrame) -> DataFrame:
    """The sittings of valid ratings; exact repeats count once.

    One sort per user brings repeats together and shows the pauses."""
    order = ["epoch_s", "movie_id", "rating", "received_at"]
    own = Window.partitionBy("user_id").orderBy(*order)
    before = F.lag(F.struct(*order)).over(own)
    # Times may lie too far apart for a 64-bit difference, which is a pause as well.
    paused = F.coalesce(F.try_subtract("epoch_s", F.col("before.epoch_s")) >= PAUSE, F.lit(True))
    return (
        rows.withColumn("before", before)
        .withColumn("repeated", F.struct(*order).eqNullSafe(F.col("before")))
        .withColumn("sitting", F.count_if(paused).over(own.rowsBetween(Window.unboundedPreceding, 0)))
        .filter(~F.col("repeated"))
        .groupBy("user_id", "sitting")
        .agg(
            F.min("epoch_s").alias("start_s"),
            F.max("epoch_s").alias("end_s"),
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.avg("rating").alias("mean_rating"),
        )
        .drop("sitting")
    )


def session_table(spark: SparkSession, out_dir: str) -> KeyedLog:
    """The table of sittings kept under ``out_dir``; those with no ratings are no more."""
    return KeyedLog(spark, f"{out_dir}/sittings", ["user_id", "start_s"], ["batch"])


def run_session_stream(stream: DataFrame, out_dir: str) -> None:
    """Keep the table of sittings up to date with all ratings that have arrived."""
    spark = stream.sparkSession
    table = session_table(spark, out_dir)
    stored = f"{out_dir}/sitting_ratings"

    def merge(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again after a stop stores its rows twice; repeats count once.
        rows = batch.filter(is_valid_rating_row()).select(*RATING_COLUMNS)
        rows.write.mode("append").parquet(stored)
        known, held = table.read(), spark.read.schema(rows.schema).parquet(stored)
        if known is None:
            now = sittings(held)
        else:
            users = rows.select("user_id").distinct()
            # Of two rows with one start the larger is kept, so the emptied one stays only where no sitting is left.
            emptied = known.join(users, "user_id", "left_semi").withColumns({"end_s": F.col("start_s"), "n_ratings": F.lit(0)})
            now = sittings(held.join(users, "user_id", "left_semi")).unionByName(emptied.drop("batch"))
        table.append(now.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            table.compact()

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/sittings")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

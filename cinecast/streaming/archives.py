"""Ingesting fetched archives as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinecast.functions import ntz_as_instant
from cinecast.plans.ingest import ingest_archives


def archive_stream(spark: SparkSession, path: str) -> DataFrame:
    """The archives at ``path``, a table folder or a glob of files, as a file stream, with
    fetched_at as a TIMESTAMP instant."""
    schema = spark.read.parquet(path).schema
    df = spark.readStream.schema(schema).parquet(path).select("archive_id", "file_name", "fetched_at", "payload")
    if isinstance(schema["fetched_at"].dataType, T.TimestampNTZType):
        df = df.withColumn("fetched_at", ntz_as_instant("fetched_at"))
    return df


def run_archive_ingest_stream(stream: DataFrame, out_dir: str) -> None:
    """Ingest each micro-batch as the batch job does.

    The tables in ``out_dir`` know every archive ingested before, so a repeat fetch is seen
    across micro-batches and a micro-batch that is run again adds nothing."""
    spark = stream.sparkSession
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: ingest_archives(spark, batch, out_dir) and None)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/archives")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

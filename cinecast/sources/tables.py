"""Readers for the four input tables, normalized to the library's column types.

Each reader names its columns explicitly, so Parquet scans read only those columns and
later projections prune further."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecast.functions import ntz_as_instant

RATING_EVENTS = "rating_events"
MOVIE_CATALOG = "movie_catalog"
DUMP_LINES = "dump_lines"
ARCHIVES = "archives"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def streamed_table(base_dir: str, name: str) -> str:
    """A path for file streams, which take a folder or a pattern but no single file.

    The pattern matches the table's own name only, be it one file or a folder of part files."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def _as_instant(df: DataFrame, column: str) -> DataFrame:
    """Timestamps stored without a zone are UTC wall-clock values; turn them into instants."""
    if isinstance(df.schema[column].dataType, T.TimestampNTZType):
        return df.withColumn(column, ntz_as_instant(column))
    return df


def read_rating_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating log: user_id, movie_id, rating, epoch_s, received_at (TIMESTAMP)."""
    df = spark.read.parquet(table_path(base_dir, RATING_EVENTS)).select(
        F.col("user_id").cast("bigint"),
        F.col("movie_id").cast("bigint"),
        F.col("rating").cast("double"),
        F.col("epoch_s").cast("bigint"),
        "received_at",
    )
    return _as_instant(df, "received_at")


def read_movie_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The movie catalogue: movie_id, title, genres; ids may repeat."""
    return spark.read.parquet(table_path(base_dir, MOVIE_CATALOG)).select(
        F.col("movie_id").cast("bigint"), F.col("title").cast("string"), F.col("genres").cast("string")
    )


def read_dump_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text dump lines: file_name, line_no, line."""
    return spark.read.parquet(table_path(base_dir, DUMP_LINES)).select(
        "file_name", F.col("line_no").cast("bigint"), "line"
    )


def read_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched zip archives: archive_id, file_name, fetched_at (TIMESTAMP), payload."""
    df = spark.read.parquet(table_path(base_dir, ARCHIVES)).select(
        F.col("archive_id").cast("bigint"), "file_name", "fetched_at", "payload"
    )
    return _as_instant(df, "fetched_at")

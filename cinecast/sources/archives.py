"""Fetched zip archives as Spark tables: directories, member lines and fetch status.

Zip archives cannot be split, so each archive is read whole by one task, where it lies and only
once: one pass gives its digest, its directory and its lines. Everything after that (parsing,
counting, deduplication) is ordinary distributed DataFrame work without the archives' bytes."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinecast.sources import zip_reader

cloudpickle.register_pickle_by_value(zip_reader)

CONTENTS = (
    "archive_id bigint, member string, line_no bigint, line string, error string, "
    "digest string, size bigint, members array<string>"
)
EVERY_MEMBER = ("",)

# Archive states, in the order their rules are checked.
ARCHIVE_STATES = ["unreadable", "refetch", "missing_movies", "missing_ratings", "ok"]


def archive_contents(archives: DataFrame, suffixes: tuple[str, ...] | None = EVERY_MEMBER) -> DataFrame:
    """One row per archive, per damaged member and per line of members with these endings.

    ``suffixes`` None reads directories only. Save the result when more than one of the views
    below is needed, as each of them would read the archives again."""
    read = partial(zip_reader.contents, suffixes=suffixes)
    return archives.select("archive_id", "payload").mapInPandas(read, CONTENTS)


def lines(contents: DataFrame) -> DataFrame:
    return contents.filter("line_no > 0").select("archive_id", "member", "line_no", "line")


def damaged_members(contents: DataFrame) -> DataFrame:
    """Members that cannot be read to their end; none of their lines is used."""
    return contents.filter("member IS NOT NULL AND error IS NOT NULL").select("archive_id", "member", "error")


def directories(archives: DataFrame, contents: DataFrame) -> DataFrame:
    """archive_id, file_name, fetched_at, digest, size, members (NULL when unreadable), error."""
    found = contents.filter("member IS NULL").select("archive_id", "digest", "size", "members", "error")
    return archives.select("archive_id", "file_name", "fetched_at").join(found, "archive_id")


def has_member(members, name: str):
    """True when some member path equals ``name`` or ends with ``/name``."""
    return F.exists(members, lambda m: (m == F.lit(name)) | m.endswith(F.lit("/" + name)))


def archive_status(found: DataFrame) -> DataFrame:
    """archive_id, file_name, fetched_at, status, n_members for rows of ``directories``.

    Archives with the same name, size and SHA-256 are fetches of the same bytes; all but the
    earliest are repeat fetches."""
    same = Window.partitionBy("file_name", "size", "digest")
    first = F.min(F.struct("fetched_at", "archive_id")).over(same)
    status = (
        F.when(F.col("members").isNull(), F.lit("unreadable"))
        .when(F.col("first.archive_id") != F.col("archive_id"), F.lit("refetch"))
        .when(~has_member(F.col("members"), "movies.dat"), F.lit("missing_movies"))
        .when(~has_member(F.col("members"), "ratings.dat"), F.lit("missing_ratings"))
        .otherwise(F.lit("ok"))
    )
    return found.withColumn("first", first).select(
        "archive_id",
        "file_name",
        "fetched_at",
        status.alias("status"),
        F.when(F.col("members").isNotNull(), F.size("members")).cast("bigint").alias("n_members"),
    )

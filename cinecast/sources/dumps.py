"""Parsing headerless ``::``-separated text dumps of ratings and movies.

Ratings lines are ``user::movie::rating::epoch_s``; movies lines are
``movie::title::genres``. Parsing is a narrow projection of built-in string functions,
so it runs inside generated code with no Python round trip and no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecast.functions import UNSIGNED_DECIMAL, UNSIGNED_INTEGER, fits_bigint

FIELD_SEPARATOR = "::"


def _unsigned_bigint(text: Column) -> Column:
    return text.rlike(UNSIGNED_INTEGER) & fits_bigint(text)


def without_final_cr(line: str) -> Column:
    return F.regexp_replace(F.col(line), r"\r\z", "")


def rating_line_parts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the parse of a ratings line: ``reason`` (NULL when well-formed) and typed fields.

    One trailing CR is dropped; a line that is empty after trimming spaces is 'blank'; a
    line that does not split into exactly four fields is 'field_count'; a field that is
    not of its numeric form (or overflows BIGINT) is 'bad_number'."""
    body = without_final_cr(line)
    fields = F.split(body, FIELD_SEPARATOR, -1)
    f = [F.trim(F.get(fields, i)) for i in range(4)]
    numbers_ok = (
        _unsigned_bigint(f[0]) & _unsigned_bigint(f[1]) & f[2].rlike(UNSIGNED_DECIMAL) & _unsigned_bigint(f[3])
    )
    reason = (
        F.when(F.trim(body) == "", F.lit("blank"))
        .when(F.size(fields) != 4, F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    ok = reason.isNull()
    return lines.select(
        "*",
        reason.alias("reason"),
        F.when(ok, f[0].try_cast("bigint")).alias("user_id"),
        F.when(ok, f[1].try_cast("bigint")).alias("movie_id"),
        F.when(ok, f[2].try_cast("double")).alias("rating"),
        F.when(ok, f[3].try_cast("bigint")).alias("epoch_s"),
    )


def parse_rating_lines(lines: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Typed ratings of the well-formed lines, and the quarantine of the others.

    ``keys`` identify a line (e.g. file_name, line_no). Returns (ratings, quarantine)
    where quarantine keeps the raw line and its reason."""
    parts = rating_line_parts(lines)
    ratings = parts.filter(F.col("reason").isNull()).select(*keys, "user_id", "movie_id", "rating", "epoch_s")
    quarantine = parts.filter(F.col("reason").isNotNull()).select(*keys, "line", "reason")
    return ratings, quarantine


def parse_movie_lines(lines: DataFrame, keys: list[str], line: str = "line") -> DataFrame:
    """Movie id, title and genres of every movies line, blank lines included.

    One trailing CR belongs to the line ending and is dropped. The line is then cut at its first
    two separators; further separators stay in genres and
    missing fields become ''. The id is the trimmed first field when it is an unsigned
    integer that fits BIGINT, else NULL. Title and genres are kept exactly as written."""
    parts = F.split(without_final_cr(line), FIELD_SEPARATOR, 3)
    first = F.trim(F.coalesce(F.get(parts, 0), F.lit("")))
    return lines.select(
        *keys,
        F.when(_unsigned_bigint(first), first.try_cast("bigint")).alias("movie_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )


def lines_of_file(lines: DataFrame, suffix: str, file_column: str = "file_name") -> DataFrame:
    """Lines whose file path ends with ``suffix`` (e.g. 'ratings.dat')."""
    return lines.filter(F.col(file_column).endswith(suffix))


def read_text_dumps(spark, paths: str | list[str]) -> DataFrame:
    """Raw dump files as ``file_name, line_no, line`` rows, the form the parsers take.

    Files are read with Spark's text source, which splits large files into blocks and
    ends lines at LF, CRLF or CR. Line numbers are assigned without a one-task pass: rows
    are counted per (file, block), running totals over that small table give each block's
    first line number, and each row adds its position inside the block."""
    from pyspark.sql import Window

    raw = spark.read.text(paths).select(
        F.input_file_name().alias("file_name"),
        F.input_file_block_start().alias("__block"),
        F.monotonically_increasing_id().alias("__id"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first_id")
    )
    before = Window.partitionBy("file_name").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    return raw.join(blocks.select("file_name", "__block", "__offset", "__first_id"), ["file_name", "__block"]).select(
        "file_name",
        (F.col("__offset") + F.col("__id") - F.col("__first_id") + 1).cast("bigint").alias("line_no"),
        "line",
    )

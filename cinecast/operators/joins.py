"""Joins against lookup tables whose size is known.

A lookup table (a dimension or a fitted effect table) is broadcast only when its measured size is
within the session's limit in bytes (``spark.cinecast.broadcast.maxBytes``). For tables of numbers
the row count and the number of columns give the size. Larger tables take a shuffle join, where
adaptive query execution splits skewed partitions, e.g. the few movies that hold most ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecast.session import broadcast_byte_limit


def table_bytes(table: DataFrame) -> int:
    """About how much memory the rows take: a fixed part per value, and the content of text.

    Runs an aggregation, so ``table`` should be a written table."""
    content = F.lit(0)
    for name, kind in table.dtypes:
        if kind in ("string", "binary"):
            content = content + F.coalesce(F.octet_length(name), F.lit(0))
    rows, text = table.agg(F.count(F.lit(1)), F.sum(content.cast("bigint"))).first()
    return rows * 16 * (1 + len(table.columns)) + (text or 0)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """``table`` with a broadcast hint if its measured size is within the session's limit."""
    small = table_bytes(table) <= broadcast_byte_limit(table.sparkSession)
    return F.broadcast(table) if small else table


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    table_rows: int | None = None,
    max_broadcast_rows: int = 0,
) -> DataFrame:
    """Join ``facts`` to ``table``; broadcast ``table`` when ``table_rows`` is within bounds."""
    if table_rows is not None and table_rows <= max_broadcast_rows:
        table = F.broadcast(table)
    return facts.join(table, on, how)


def null_safe_lookup(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    table_rows: int | None = None,
    max_broadcast_rows: int = 0,
) -> DataFrame:
    """Join on ``key`` where NULL matches NULL (a NULL release year is a group of its own)."""
    renamed = table.withColumnRenamed(key, "__lookup_key")
    if table_rows is not None and table_rows <= max_broadcast_rows:
        renamed = F.broadcast(renamed)
    joined = facts.join(renamed, facts[key].eqNullSafe(renamed["__lookup_key"]), how)
    return joined.drop("__lookup_key")

"""A keyed table kept as a log of batches.

Each batch writes only its own rows, to a folder of its own; a commit record then makes them
visible. Reading resolves the current row per key, so no batch rewrites what earlier ones
stored. A batch that was committed before is skipped, and one that stopped halfway leaves a
folder that no reader looks at. ``compact`` writes the current rows as a new base, which keeps
reads short on long logs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecast.session import read_existing

COMMITS = "batch bigint, folder string, is_base boolean"


class KeyedLog:
    """``order`` ranks the rows of a key; the largest is the current one."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], order: list[str]):
        self.spark, self.root, self.keys, self.order = spark, root.rstrip("/"), keys, order

    def _commits(self) -> list:
        """Commits since the last base, which comes first; one row per batch."""
        found = read_existing(self.spark, f"{self.root}/commits", COMMITS)
        rows = found.orderBy("batch", F.desc("is_base")).collect() if found is not None else []
        bases = [r for r in rows if r["is_base"]]
        return bases[-1:] + [r for r in rows if not r["is_base"] and (not bases or r["batch"] > bases[-1]["batch"])]

    def last_batch(self) -> int:
        return max((r["batch"] for r in self._commits()), default=-1)

    def _write(self, rows: DataFrame, batch: int, is_base: bool) -> None:
        folder = f"rows/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        record = self.spark.createDataFrame([(batch, folder, is_base)], COMMITS)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def append(self, rows: DataFrame, batch: int) -> bool:
        """Store the largest row per key of a batch, unless that batch is committed."""
        if batch <= self.last_batch():
            return False
        self._write(self._current(rows), batch, is_base=False)
        return True

    def _current(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in (*self.keys, *self.order)]
        kept = rows.groupBy(*self.keys).agg(F.max(F.struct(*self.order, *others)).alias("_kept"))
        return kept.select(*self.keys, "_kept.*").select(*rows.columns)

    def read(self) -> DataFrame | None:
        """The current row of every key; None before the first commit."""
        folders = [f"{self.root}/{r['folder']}" for r in self._commits()]
        return self._current(self.spark.read.parquet(*folders)) if folders else None

    def compact(self) -> None:
        """Write the current rows as the base that later reads start from."""
        current = self.read()
        if current is not None:
            self._write(current, self.last_batch(), is_base=True)

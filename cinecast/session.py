"""Where jobs write their tables.

Jobs cut lineage by writing intermediate and result tables as Parquet under a shared
folder that every executor can reach: Spark's ``spark.checkpoint.dir``, or the warehouse
where that is unset, unless a caller passes another root. Each job run takes a fresh sub-folder, so
runs never overwrite one another."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES_CONF = "spark.cinecast.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20


def shared_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, or else the warehouse, which is shared as well."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def broadcast_byte_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_cell_limit(spark: SparkSession) -> int:
    """How many numbers the byte limit allows in a table without text."""
    return broadcast_byte_limit(spark) // 16


def read_existing(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was ever written there.

    Any other failure, such as a damaged table, is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass
class Workspace:
    """A run folder for one job; ``save`` writes a table there and reads it back."""

    spark: SparkSession
    root: str
    saved: dict[str, int] = field(default_factory=dict)

    @classmethod
    def fresh(cls, spark: SparkSession, job: str, root: str | None = None) -> Workspace:
        base = (root or shared_root(spark)).rstrip("/")
        run = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{base}/cinecast/{job}/{run}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a Parquet table and return the table read back.

        Reading back gives later stages a short lineage (an executor loss re-reads files
        instead of recomputing the whole plan) and exact sizes for join planning."""
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def save_counted(self, df: DataFrame, name: str) -> tuple[DataFrame, int]:
        """``save`` plus the table's row count, observed while writing (no extra job)."""
        seen = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        table = self.save(df.observe(seen, F.count(F.lit(1)).alias("n")), name)
        n = int(seen.get["n"])
        self.saved[name] = n
        return table, n

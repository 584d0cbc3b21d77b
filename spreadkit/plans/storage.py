"""Where jobs keep their intermediate and durable state.

Shared state lives under the cluster's checkpoint folder (``spark.checkpoint.dir``), which
every executor can reach. A session without one (a local test session) gets a fresh
temporary folder registered as its checkpoint folder.

Versioned tables: a job that keeps a table current writes each new state as a new version
``<table>/v=<n>`` and then a commit marker ``<table>/_commits/v=<n>``. Readers take the
highest committed version, so a run that stops before its marker leaves the previous state
in force, and rerunning it overwrites the unfinished version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from spreadkit.session import checkpoint_root

# Lists of paths are broadcast only up to this many.
MAX_BROADCAST_PATHS = 200_000


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/spreadkit-{name}-{uuid.uuid4().hex[:12]}"


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed versions of a versioned table, ascending."""
    try:
        marks = spark.read.parquet(f"{table_dir}/_commits")
    except AnalysisException:
        return []
    return sorted(int(r["v"]) for r in marks.select("v").distinct().collect())


def latest_version(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    """Highest committed version (optionally strictly below ``below``), or None."""
    versions = [v for v in committed_versions(spark, table_dir) if below is None or v < below]
    return versions[-1] if versions else None


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/v={version}")


def write_version(df: DataFrame, table_dir: str, version: int) -> None:
    """Write a version (replacing any unfinished copy), then its commit marker."""
    df.write.mode("overwrite").parquet(f"{table_dir}/v={version}")
    spark = df.sparkSession
    marker = spark.range(1).select(F.lit(version).alias("version"))
    marker.write.mode("overwrite").parquet(f"{table_dir}/_commits/v={version}")


def paths_not_taken(lines: DataFrame, ledger_dir: str, runs: list[int]) -> DataFrame:
    """The paths of ``lines`` that none of the finished ``runs`` has recorded in ``ledger_dir/run=<n>``."""
    paths = lines.select("path").distinct()
    if not runs:
        return paths
    taken = lines.sparkSession.read.schema("path string").parquet(*[f"{ledger_dir}/run={r}" for r in runs])
    return paths.join(taken, "path", "left_anti")


def lines_of(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """The ``lines`` of the files in ``paths`` (a stored table of distinct paths).

    Files are few next to their lines, so the list goes to the lines, which stay where they are.
    """
    few = paths.limit(MAX_BROADCAST_PATHS + 1).count() <= MAX_BROADCAST_PATHS
    return lines.join(F.broadcast(paths) if few else paths, "path", "left_semi")

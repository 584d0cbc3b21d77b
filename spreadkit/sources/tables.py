"""Reading stored tables and keeping scans parallel."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a Parquet table; filters and projections applied later are pushed into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None, key: str | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks before costly per-row work.

    A large input scans as many splits already, whatever its number of files, so nothing is
    added. Only a scan of fewer splits than the cluster has cores gets an exchange, which is cheap
    at that size and lets all cores work. Rows are dealt in turn, so repeated lines don't meet
    in one task, unless a unique ``key`` to hash on is given.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key) if key else df.repartition(target)

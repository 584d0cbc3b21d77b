"""A stored table of every record's current class, kept while files land.

The table is kept in buckets by record id. A run takes the files that landed since the last one, reduces
their records to one row per id and merges these into the buckets they fall in. Only those buckets are
written, each under the number of the run. A small manifest says which run holds each bucket's
current rows. It is committed last, so a run that stops early changes nothing, and its repetition takes
the same files again.

Late files can't overwrite newer labels: a stored row keeps the day and place of the record that it comes
from, and the newest record wins whenever it arrives.
"""

from __future__ import annotations

import logging
from datetime import datetime
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadkit.functions.columns import utc_day
from spreadkit.operators import counting as C
from spreadkit.plans import storage
from spreadkit.session import materialize

log = logging.getLogger("spreadkit.record_labels")

BUCKETS = 64
NEWEST = "struct<day: date, landed_at: timestamp, line_id: bigint, token_no: int, class: string>"
STORED = f"record_id bigint, newest {NEWEST}, n bigint"


def path_day(path: Column) -> Column:
    """The day that names a file's folder, or null if the folder is not a real date."""
    folder = F.try_element_at(F.split(path, "/"), F.lit(-2))
    return F.when(folder.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), folder).try_cast("date")


def newest_labels(lines: DataFrame) -> DataFrame:
    """One row per record id of ``lines`` (``line_id, path, landed_at, line``): its newest record and how many it has.

    Newer is what has the later day, then landed later, then comes later in the files. Records without
    an id (0) have no row.
    """
    recs = C.tokenize_classes(lines, keep=("path", "landed_at")).where("record_id <> 0")
    day = F.coalesce(path_day(F.col("path")), utc_day(F.col("landed_at"))).alias("day")
    newest = F.max(F.struct(day, "landed_at", "line_id", "token_no", "class"))
    return recs.groupBy("record_id").agg(newest.alias("newest"), F.count(F.lit(1)).alias("n"))


def _read_buckets(spark: SparkSession, state_dir: str, holders: dict[int, int]) -> DataFrame:
    """The current rows of some buckets, given the run that holds each."""
    if not holders:
        return spark.createDataFrame([], STORED)
    paths = [f"{state_dir}/labels/run={run}/bucket={bucket}" for bucket, run in sorted(holders.items())]
    return spark.read.schema(STORED).parquet(*paths)


def _holders(spark: SparkSession, state_dir: str, version: int | None) -> dict[int, int]:
    if version is None:
        return {}
    return {r["bucket"]: r["run"] for r in storage.read_version(spark, f"{state_dir}/manifest", version).collect()}


def _merged(rows: DataFrame, buckets: int) -> DataFrame:
    """One row per record id. Dealt out by bucket first, so that rows move once for both merging and writing."""
    dealt = rows.repartition(buckets, "bucket")
    return dealt.groupBy("bucket", "record_id").agg(F.max("newest").alias("newest"), F.sum("n").alias("n"))


def merge_record_labels(
    spark: SparkSession, lines: DataFrame, state_dir: str, cutoff: datetime | None = None, buckets: int = BUCKETS
) -> int:
    """Merge the files landed up to ``cutoff`` that no earlier run has merged; return the run's number.

    ``buckets`` must be the same in all runs on one ``state_dir``.
    """
    manifest = f"{state_dir}/manifest"
    before = storage.committed_versions(spark, manifest)
    last = before[-1] if before else None
    run = 0 if last is None else last + 1
    landed = lines if cutoff is None else lines.where(F.col("landed_at") <= F.lit(cutoff))
    # Fixed once, so the lines merged and the paths recorded describe the same files.
    added = materialize(storage.paths_not_taken(landed, f"{state_dir}/paths", before))
    bucket = F.pmod(F.xxhash64("record_id"), F.lit(buckets)).cast("int").alias("bucket")
    new = materialize(newest_labels(storage.lines_of(lines, added)).select("*", bucket))
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]

    held = _holders(spark, state_dir, last)
    old = _read_buckets(spark, state_dir, {b: held[b] for b in touched if b in held})
    both = _merged(old.select("*", bucket).unionByName(new), buckets)
    both.write.mode("overwrite").partitionBy("bucket").parquet(f"{state_dir}/labels/run={run}", compression="zstd")
    added.write.mode("overwrite").parquet(f"{state_dir}/paths/run={run}")
    held |= dict.fromkeys(touched, run)
    storage.write_version(spark.createDataFrame(sorted(held.items()), "bucket int, run int"), manifest, run)
    log.info("record labels: run %d merged %d of %d buckets (cutoff %s)", run, len(touched), buckets, cutoff)
    return run


def current_labels(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored table: ``record_id``, its current ``class``, that record's ``day``, and ``n`` records in all."""
    last = storage.latest_version(spark, f"{state_dir}/manifest")
    stored = _read_buckets(spark, state_dir, _holders(spark, state_dir, last))
    return stored.select("record_id", "newest.class", "newest.day", "n")


def record_labels_runs(spark: SparkSession, lines: DataFrame, state_dir: str, cutoffs: Iterable[datetime | None]) -> DataFrame:
    """Run :func:`merge_record_labels` for each cutoff in turn; return the stored table."""
    for cutoff in cutoffs:
        merge_record_labels(spark, lines, state_dir, cutoff)
    return current_labels(spark, state_dir)

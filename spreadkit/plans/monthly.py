"""Monthly class counts that late files restate, beside the figures first published.

A record belongs to the month of the day in its file's path, or else of the day it landed. The month closes when
the next one begins (UTC); what has landed by then is its published count. Runs take in newly landed files and
rewrite only the months that these belong to. A manifest says which run holds each month's current rows.
It is committed last, so a run that stops early changes nothing and its repetition takes the same files.
"""

from __future__ import annotations

from datetime import datetime
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadkit.functions.columns import utc_day
from spreadkit.operators import counting as C
from spreadkit.plans import storage
from spreadkit.plans.record_labels import path_day
from spreadkit.session import materialize
from spreadkit.sources.tables import spread

COUNTS = "month date, class string, n_published bigint, n bigint"
DAY_MICROS = 86_400_000_000


def month_close(month: Column) -> Column:
    """The first instant (UTC) after a month, in microseconds since 1970."""
    return F.unix_date(F.add_months(month, 1)).cast("long") * F.lit(DAY_MICROS)


def month_counts(lines: DataFrame) -> DataFrame:
    """Records of ``lines`` (``path, landed_at, line``) per month and class, and those landed before its close."""
    day = F.coalesce(path_day(F.col("path")), utc_day(F.col("landed_at")))
    dated = lines.withColumn("month", F.trunc(day, "month").cast("date"))
    dated = dated.withColumn("in_time", F.unix_micros("landed_at") < month_close(F.col("month")))
    records = C.tokenize_classes(dated, keep=("month", "in_time"), line_id=None)
    return records.groupBy("month", "class").agg(F.count_if("in_time").alias("n_published"), F.count(F.lit(1)).alias("n"))


def _held(spark: SparkSession, state_dir: str, version: int | None) -> dict[str, int]:
    if version is None:
        return {}
    return {r["part"]: r["run"] for r in storage.read_version(spark, f"{state_dir}/manifest", version).collect()}


def _stored(spark: SparkSession, state_dir: str, held: dict[str, int]) -> DataFrame:
    """The current rows of some months, given the run that holds each."""
    if not held:
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(*[f"{state_dir}/months/run={run}/part={part}" for part, run in sorted(held.items())])


def restate_months(spark: SparkSession, lines: DataFrame, state_dir: str, cutoff: datetime | None = None) -> int:
    """Take in the files landed up to ``cutoff`` that no earlier run has taken; return the run's number.

    ``lines`` holds ``path, landed_at, line``. The closed months that the run changed are kept in ``state_dir``,
    see :func:`changed_months`. Without a cutoff, months count as closed by the newest landing.
    """
    manifest = f"{state_dir}/manifest"
    before = storage.committed_versions(spark, manifest)
    last = before[-1] if before else None
    run = 0 if last is None else last + 1
    landed = lines if cutoff is None else lines.where(F.col("landed_at") <= F.lit(cutoff))
    # Fixed once, so the lines counted and the paths recorded describe the same files.
    added = materialize(storage.paths_not_taken(landed, f"{state_dir}/paths", before))
    part = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("none")).alias("part")
    new = materialize(month_counts(spread(storage.lines_of(lines, added))))
    touched = [r["part"] for r in new.select(part).distinct().collect()]

    held = _held(spark, state_dir, last)
    old = _stored(spark, state_dir, {p: held[p] for p in touched if p in held})
    both = old.unionByName(new).groupBy("month", "class").agg(F.sum("n_published").alias("n_published"), F.sum("n").alias("n"))
    both.select("*", part).write.mode("overwrite").partitionBy("part").parquet(f"{state_dir}/months/run={run}")
    now = F.unix_micros(F.lit(cutoff)) if cutoff else F.lit(landed.agg(F.max(F.unix_micros("landed_at"))).head()[0])
    closed = new.select("month").distinct().where(month_close(F.col("month")) <= now)
    closed.coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/changed/run={run}")
    added.write.mode("overwrite").parquet(f"{state_dir}/paths/run={run}")
    held |= dict.fromkeys(touched, run)
    storage.write_version(spark.createDataFrame(sorted(held.items()), "part string, run int"), manifest, run)
    return run


def changed_months(spark: SparkSession, state_dir: str) -> DataFrame:
    """The closed months that each finished run changed: ``run, month``."""
    runs = storage.committed_versions(spark, f"{state_dir}/manifest")
    stored = spark.read.schema("month date, run int").parquet(f"{state_dir}/changed")
    return stored.where(F.col("run").isin(runs)).select("run", "month")


def monthly_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored report: ``month, class``, the count published at the month's end and that of today."""
    last = storage.latest_version(spark, f"{state_dir}/manifest")
    return _stored(spark, state_dir, _held(spark, state_dir, last))


def monthly_report_runs(spark: SparkSession, lines: DataFrame, state_dir: str, cutoffs: Iterable[datetime | None]) -> DataFrame:
    """Run :func:`restate_months` for each cutoff in turn; return the stored report."""
    for cutoff in cutoffs:
        restate_months(spark, lines, state_dir, cutoff)
    return monthly_report(spark, state_dir)

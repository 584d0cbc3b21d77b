"""Batch jobs: the units a data team schedules.

* :func:`class_frequency_job` - count labeled records from a folder of landed text files,
  write the counts, report the top class and the largest id partition.
* :func:`ingest_points` - parse a folder of landed CSV files into a typed table and a
  quarantine table with a reason for every bad line; a rerun replaces both.
* :func:`upsert_class_counts` / :func:`class_counts_upsert_runs` - keep a stored class-count
  table current from newly landed files, with a durable ledger of counted paths.
* :func:`diameter_job`, :func:`hull_diameter_job`, :func:`diversity_job` - the point-spread
  and diverse-selection jobs over line tables, with elapsed time per step.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from typing import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadkit.operators import centers as K
from spreadkit.operators import counting as C
from spreadkit.operators import hull as H
from spreadkit.operators import sampling as S
from spreadkit.operators import selection as SEL
from spreadkit.operators.balance import balanced_parts, heavy_ids
from spreadkit.operators.copies import copied_files
from spreadkit.operators.diameter import centers_diameter
from spreadkit.plans import storage
from spreadkit.session import materialize
from spreadkit.sources.points import judge_lines
from spreadkit.sources.tables import spread
from spreadkit.sources.text import number_lines, read_lines

log = logging.getLogger("spreadkit.jobs")


@dataclass
class JobReport:
    """What a job returns: its main table, reported values and elapsed seconds per step."""

    result: DataFrame
    values: dict = field(default_factory=dict)
    seconds: dict = field(default_factory=dict)


class _Timer:
    def __init__(self, report: JobReport):
        self.report = report

    def __call__(self, step: str):
        timer = self

        class _Step:
            def __enter__(self):
                self.t0 = time.perf_counter()

            def __exit__(self, *exc):
                elapsed = time.perf_counter() - self.t0
                timer.report.seconds[step] = elapsed
                log.info("%s took %.3f s", step, elapsed)

        return _Step()


# ---------------------------------------------------------------------------------------------
# Class frequency


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder`` as ``line`` (only ``\\n`` ends a line)."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder).select(
        F.col("value").alias("line")
    )


def class_frequency_job(spark: SparkSession, input_dir: str, output_dir: str, k: int = 7) -> JobReport:
    """Count records per class over a folder of landed label files.

    Writes ``output_dir/class_counts`` (rank, class, n) and reports the most frequent class
    and the largest of ``k`` id-partition sizes. A digit token beyond 64 bits fails the job.
    """
    if int(k) < 1:
        raise ValueError(f"K must be at least 1, got {k}")
    report = JobReport(result=None)
    step = _Timer(report)
    records = C.tokenize_classes(spread(read_text_lines(spark, input_dir)), line_id=None).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with step("count"):
            counts = C.class_counts_sorted(C.class_counts(records))
            counts.write.mode("overwrite").parquet(f"{output_dir}/class_counts")
        table = spark.read.parquet(f"{output_dir}/class_counts")
        with step("report"):
            top = C.most_frequent_class(table).collect()
            report.values["most_frequent_class"] = (top[0]["class"], top[0]["n"]) if top else None
            size = C.max_partition_size(C.partition_sizes(records, k)).collect()[0][0]
            report.values["max_partition_size"] = size
    finally:
        records.unpersist()
    log.info("most frequent class %s, largest partition %s", report.values["most_frequent_class"], report.values["max_partition_size"])
    report.result = table.select("rank", "class", "n")
    return report


def first_landing_counts(spark: SparkSession, lines: DataFrame, copies_dir: str) -> JobReport:
    """Count records per class with every file counted once, although some land again under a new path.

    ``lines`` holds ``line_id, path, landed_at, line``. Writes the copies with their originals to ``copies_dir``
    (``path, original``). The result has one row per class: ``n`` records in originals, ``n_copies`` in copies.
    """
    copied_files(lines).write.mode("overwrite").parquet(copies_dir)
    copies = spark.read.parquet(copies_dir)

    def counted(part: DataFrame) -> DataFrame:
        return C.class_counts(C.tokenize_classes(spread(part.select("line")), line_id=None))

    again = counted(lines.join(copies.select("path"), "path", "left_semi")).withColumnRenamed("n", "n_copies")
    n_copies = F.coalesce("n_copies", F.lit(0)).cast("long")
    counts = counted(lines).join(again, "class", "left").select("class", (F.col("n") - n_copies).alias("n"), n_copies.alias("n_copies"))
    return JobReport(counts, {"copies": copies})


def balanced_records_job(spark: SparkSession, lines: DataFrame, output_dir: str, parts: int = 200) -> JobReport:
    """Write the records of ``lines`` into parts of nearly equal size, so that no part is held up by a hot id.

    Writes ``output_dir/records``, one folder per part, which can be read alone, and ``output_dir/heavy_ids``: ids
    too frequent for one part, with their records. Reports the size of the largest part. See
    :mod:`spreadkit.operators.balance` for how ids are dealt.
    """
    records = C.tokenize_classes(spread(lines.select("line_id", "line"), key="line_id")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = records.count()
        heavy_ids(records, parts, n).write.mode("overwrite").parquet(f"{output_dir}/heavy_ids")
        dealt = balanced_parts(records, parts)
        dealt.repartition(parts, "part").write.mode("overwrite").partitionBy("part").parquet(f"{output_dir}/records")
    finally:
        records.unpersist()
    written = spark.read.schema("line_id bigint, token_no int, record_id bigint, class string, part int").parquet(f"{output_dir}/records")
    largest = written.groupBy("part").count().agg(F.max("count")).head()[0]
    log.info("%d records in %d parts, the largest has %s", n, parts, largest)
    return JobReport(written, {"largest_part": largest, "heavy_ids": spark.read.parquet(f"{output_dir}/heavy_ids")})


# ---------------------------------------------------------------------------------------------
# Ingest with quarantine


def ingest_points(
    spark: SparkSession,
    input_dir: str,
    points_dir: str,
    quarantine_dir: str,
    d: int,
    names: Iterable[str] | None = None,
) -> JobReport:
    """Parse every file under ``input_dir`` into ``points_dir`` and ``quarantine_dir``.

    Points carry ``path, line_no`` and either named coordinate columns (``names``) or ``vec``;
    the quarantine holds ``path, line_no, line, reason``. Each line lands in exactly one
    table, and both are replaced on every run, so reruns never duplicate rows.
    """
    report = JobReport(result=None)
    step = _Timer(report)
    judged = judge_lines(read_lines(spark, input_dir), d).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = judged.filter(F.col("reason").isNull())
        if names:
            coords = [F.col("vec")[i].alias(n) for i, n in enumerate(names)]
            good = good.select("path", "line_no", *coords)
        else:
            good = good.select("path", "line_no", "vec")
        with step("points"):
            good.write.mode("overwrite").parquet(points_dir)
        with step("quarantine"):
            judged.filter(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason").write.mode(
                "overwrite"
            ).parquet(quarantine_dir)
    finally:
        judged.unpersist()
    report.result = spark.read.parquet(points_dir)
    report.values["quarantine"] = spark.read.parquet(quarantine_dir)
    return report


# ---------------------------------------------------------------------------------------------
# Incremental class counts


def upsert_class_counts(spark: SparkSession, lines: DataFrame, state_dir: str, cutoff: datetime | None = None) -> int:
    """Add the records of files landed up to ``cutoff`` and not yet counted; return the version.

    ``lines`` has ``path, landed_at, line``; all lines of a path share one ``landed_at``.
    New files are found on ``path, landed_at`` alone (a light scan) by an anti join with the
    ledger of counted paths, whose lines are then taken by a semi join. ``counts`` and ``paths`` are versioned together and the
    commit marker of ``counts`` is written last, so a run that stops early leaves the previous
    version in force and its rerun counts exactly the same files.
    """
    counts_dir, paths_dir = f"{state_dir}/counts", f"{state_dir}/paths"
    prev = storage.latest_version(spark, counts_dir)
    version = 0 if prev is None else prev + 1
    landed = lines.select("path", "landed_at")
    if cutoff is not None:
        landed = landed.filter(F.col("landed_at") <= F.lit(cutoff))
    candidates = landed.select("path").distinct()
    ledger = storage.read_version(spark, paths_dir, prev) if prev is not None else None
    if ledger is not None:
        # Both sides are one row per file; adaptive execution picks a broadcast join from
        # their measured sizes at run time.
        candidates = candidates.join(ledger, "path", "left_anti")
    # The run's new paths are fixed once (written to the checkpoint folder), so the lines
    # counted and the ledger written below describe exactly the same files.
    added = materialize(candidates)
    todo = storage.lines_of(lines, added)
    new_counts = C.class_counts(C.tokenize_classes(todo.select("line"), line_id=None))
    if prev is not None:
        old_counts = storage.read_version(spark, counts_dir, prev)
        merged = old_counts.withColumnRenamed("n", "_old").join(new_counts, "class", "full_outer").select(
            "class", (F.coalesce("_old", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("n")
        )
    else:
        merged = new_counts
    ledger_out = added if ledger is None else ledger.unionByName(added)
    # Paths first (no marker), then counts with the marker that commits the run.
    ledger_out.write.mode("overwrite").parquet(f"{paths_dir}/v={version}")
    storage.write_version(merged, counts_dir, version)
    log.info("class counts version %d committed (cutoff %s)", version, cutoff)
    return version


def month_end_cutoffs(year: int) -> list[datetime]:
    """The last microsecond (UTC) of each month of ``year``."""
    ends = []
    for m in range(1, 13):
        nxt = datetime(year + (m == 12), 1 if m == 12 else m + 1, 1, tzinfo=timezone.utc)
        ends.append(nxt - timedelta(microseconds=1))
    return ends


def class_counts_upsert_runs(spark: SparkSession, lines: DataFrame, state_dir: str, cutoffs: Iterable[datetime | None]) -> DataFrame:
    """Run :func:`upsert_class_counts` for each cutoff in turn; return the stored table."""
    for cutoff in cutoffs:
        upsert_class_counts(spark, lines, state_dir, cutoff)
    latest = storage.latest_version(spark, f"{state_dir}/counts")
    return storage.read_version(spark, f"{state_dir}/counts", latest)


# ---------------------------------------------------------------------------------------------
# Point spread and diversity jobs


def _load_points(lines: DataFrame, d: int, cols=None):
    """Parse once: return the valid points kept in memory and the reject counts by reason.

    The judged lines are held only while both results are taken from them; afterwards only
    the points stay cached, so the operators of the job reuse them as they are.
    """
    judged = judge_lines(spread(lines, key="line_id").select("line_id", "line"), d)
    judged = judged.select(F.col("line_id").alias("id"), "reason", "vec").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = judged.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()
        pts = judged.filter(F.col("reason").isNull()).select(*(cols or ["id", "vec"])).persist(StorageLevel.MEMORY_AND_DISK)
        pts.count()
    finally:
        judged.unpersist()
    rejected = {r["reason"]: r["n"] for r in rows if r["reason"] is not None}
    return pts, rejected


def diameter_job(spark: SparkSession, lines: DataFrame, k_sample: int = 100, seed: int = 7, k_centers: int = 8) -> JobReport:
    """Exact, sampled and k-center diameters of the valid 2-D points of ``lines``.

    Fails unless ``1 <= k_sample < n`` before any distance work. Every method sees all points.
    """
    report = JobReport(result=None)
    step = _Timer(report)
    with step("load"):
        pts, report.values["rejected"] = _load_points(lines, 2)
    try:
        n = pts.count()
        report.values["n_points"] = n
        if not 1 <= k_sample < n:
            raise ValueError(f"the sample size must satisfy 1 <= k < n; k={k_sample}, n={n}")
        xy = pts.select("id", F.col("vec")[0].alias("x"), F.col("vec")[1].alias("y"))
        with step("exact"):
            exact = H.hull_diameter(H.convex_hull(xy)).collect()[0]["diameter"]
        with step("sampled"):
            sampled = S.diameter_sampled(pts, k_sample, seed, 2).collect()[0]["diameter"]
        with step("kcenter"):
            kc = centers_diameter(K.farthest_first(pts, 2, k_centers), 2).collect()[0]["diameter"]
    finally:
        pts.unpersist()
    rows = [("exact", None, exact), ("sampled", int(k_sample), sampled), ("kcenter", int(k_centers), kc)]
    report.result = spark.createDataFrame(rows, "method string, k int, diameter double")
    return report


def hull_diameter_job(spark: SparkSession, lines: DataFrame, hull_dir: str) -> JobReport:
    """Exact diameter of the valid 2-D points through their hull; writes the hull vertices."""
    report = JobReport(result=None)
    step = _Timer(report)
    xy = ["id", F.col("vec")[0].alias("x"), F.col("vec")[1].alias("y")]
    pts, report.values["rejected"] = _load_points(lines, 2, xy)
    try:
        with step("hull"):
            H.convex_hull(pts).write.mode("overwrite").parquet(hull_dir)
        hull = spark.read.parquet(hull_dir)
        with step("diameter"):
            stats = H.hull_diameter(hull).collect()[0]
            n = pts.count()
    finally:
        pts.unpersist()
    report.values["hull"] = hull
    report.result = spark.createDataFrame(
        [(n, stats["n_vertices"], stats["diameter"])], "n_points bigint, n_vertices bigint, diameter double"
    )
    return report


def diversity_job(spark: SparkSession, lines: DataFrame, k: int = 8, L: int = 16, d: int = 8) -> JobReport:
    """Two-round diverse selection over the valid ``d``-vectors of ``lines``.

    Reports the number of points, the score (mean pairwise distance of the picks) and the
    elapsed time of loading, round 1 (coreset) and round 2 (matching).
    """
    if int(k) < 1 or int(L) < 1:
        raise ValueError(f"k and L must be at least 1; k={k}, L={L}")
    report = JobReport(result=None)
    step = _Timer(report)
    with step("load"):
        pts, report.values["rejected"] = _load_points(lines, d)
    try:
        report.values["n_points"] = pts.count()
        with step("round1"):
            core = materialize(SEL.coreset(pts, d, k, L).select("id", "vec"))
        with step("round2"):
            picked = SEL.greedy_matching_bounded(core, d, k)
            picked = spark.createDataFrame(picked.collect(), "rank int, id bigint, vec array<double>")
    finally:
        pts.unpersist()
    score = SEL.selection_score(picked, d).head()
    # Without a valid point nothing is picked and there is no score.
    report.values["score"] = score["score"] if score else None
    log.info("points %d, diversity score %s", report.values["n_points"], report.values["score"])
    report.result = picked
    return report


def diversity_files_job(spark: SparkSession, folder: str, pattern: str = "", k: int = 8, L: int = 16, d: int = 8) -> JobReport:
    """:func:`diversity_job` on text files, naming the file and line of every picked point."""
    lines = number_lines(spark, folder, pattern)
    report = diversity_job(spark, lines, k, L, d)
    # k rows at most.
    picked = F.broadcast(report.result.withColumnRenamed("id", "line_id"))
    report.result = lines.join(picked, "line_id").select("rank", F.col("line_id").alias("id"), "path", "line_no", "vec")
    return report

"""Repairing pickup coordinates, and planning depots from the repaired points."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadkit.operators import depots as DP
from spreadkit.operators import hull as H
from spreadkit.operators.expansion import expansion_sites
from spreadkit.plans.jobs import JobReport
from spreadkit.sources.points import read_points
from spreadkit.sources.tables import spread

log = logging.getLogger("spreadkit.repair")


def judged_pickups(points: DataFrame) -> DataFrame:
    """``id, a, b, verdict`` for points (``id, vec``) that are meant to be latitude, then longitude.

    The first rule that applies decides: both 0 is ``zero``; numbers in range are ``kept``; numbers in range
    only the other way round are ``swapped``; the rest is ``out_of_range``. Bounds are in range.
    """
    a, b = F.col("a"), F.col("b")
    verdict = (
        F.when((a == 0) & (b == 0), "zero")
        .when(a.between(-90, 90) & b.between(-180, 180), "kept")
        .when(b.between(-90, 90) & a.between(-180, 180), "swapped")
        .otherwise("out_of_range")
    )
    return points.select("id", F.col("vec")[0].alias("a"), F.col("vec")[1].alias("b")).withColumn("verdict", verdict)


def _diameter(points: DataFrame, x: str, y: str) -> float | None:
    flat = points.select("id", F.col(x).alias("x"), F.col(y).alias("y"))
    return H.hull_diameter(H.convex_hull(flat)).head()["diameter"]


def repair_pickups(spark: SparkSession, lines: DataFrame, output_dir: str) -> JobReport:
    """Repair swapped coordinates of the valid pickup lines and set impossible points aside.

    Writes ``output_dir/points`` (``id, lat, lon, swapped``) and ``output_dir/rejected`` (``id, a, b, reason``);
    a rerun replaces both. Reports how many points met each verdict, and the exact diameter before
    and after, null without points.
    """
    judged = judged_pickups(read_points(spread(lines, key="line_id"), 2)).persist()
    try:
        swapped = F.col("verdict") == "swapped"
        judged.where("verdict IN ('kept', 'swapped')").select(
            "id", F.when(swapped, F.col("b")).otherwise(F.col("a")).alias("lat"),
            F.when(swapped, F.col("a")).otherwise(F.col("b")).alias("lon"), swapped.alias("swapped"),
        ).write.mode("overwrite").parquet(f"{output_dir}/points")
        judged.where("verdict IN ('zero', 'out_of_range')").select(
            "id", "a", "b", F.col("verdict").alias("reason")
        ).write.mode("overwrite").parquet(f"{output_dir}/rejected")
        verdicts = {r["verdict"]: r["count"] for r in judged.groupBy("verdict").count().collect()}
        before = _diameter(judged, "a", "b")
    finally:
        judged.unpersist()
    points = spark.read.parquet(f"{output_dir}/points")
    after = _diameter(points, "lat", "lon")
    log.info("pickups by verdict %s; diameter %s before, %s after", verdicts, before, after)
    return JobReport(points, {
        "verdicts": verdicts, "diameter_before": before, "diameter_after": after,
        "rejected": spark.read.parquet(f"{output_dir}/rejected"),
    })


def plan_depots(points: DataFrame, depots: DataFrame, k: int = 8) -> DataFrame:
    """Sites for up to ``k`` further depots where ``points`` (``id, lat, lon``) lie farthest from any.

    See :func:`spreadkit.operators.expansion.expansion_sites` for ties and early stops. Distances are
    planar, in degrees.
    """
    near = DP.nearest_depot(points.select("id", F.array("lat", "lon").alias("vec")), depots, keep=("vec",))
    return expansion_sites(near, 2, k).select(
        "rank", "id", F.col("vec")[0].alias("lat"), F.col("vec")[1].alias("lon"), "dist", "n_points"
    )

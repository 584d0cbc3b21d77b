"""Repaired pickups and further depots against plain versions."""

import math

import pytest

from spreadkit.operators.expansion import expansion_sites
from spreadkit.plans import pickups, repair, storage

DEPOTS = "depot_id long, lat double, lon double"


def plain_sites(points, depots, k):
    """Farthest-first from the depots by trying all points; ``points`` maps ids to coordinates."""
    sites = []
    for _ in range(k):
        far = {i: min((math.dist(p, q) for q in [*depots, *(points[s] for s, _ in sites)]), default=math.inf) for i, p in points.items()}
        best = min(far, key=lambda i: (-far[i], i), default=None)
        if best is None or far[best] == 0:
            break
        sites.append((best, far[best]))
    served = dict.fromkeys(range(len(depots) + len(sites)), 0)
    for p in points.values():
        far = [math.dist(p, q) for q in [*depots, *(points[s] for s, _ in sites)]]
        served[far.index(min(far))] += 1
    return [(r + 1, i, d, served[len(depots) + r]) for r, (i, d) in enumerate(sites)]


@pytest.mark.parametrize("held, k", [([(0.0, 0.0), (3.0, 1.0)], 12), ([(1.0, 1.0)], 40), ([], 3)])
def test_sites_with_ties_and_repeated_points(spark, held, k):
    points = {i: (float(i * 7 % 5), float(i * 3 % 4)) for i in range(60)}
    df = spark.createDataFrame([(i, *p) for i, p in points.items()], "id long, lat double, lon double").repartition(3)
    depots = spark.createDataFrame([(i, *p) for i, p in enumerate(held)], DEPOTS)
    got = sorted((r["rank"], r["id"], math.inf if r["dist"] is None else r["dist"], r["n_points"]) for r in repair.plan_depots(df, depots, k).collect())
    assert got == plain_sites(points, held, k)


def test_no_points_give_no_sites(spark):
    assert expansion_sites(spark.createDataFrame([], "id long, vec array<double>, dist double"), 2, 3).count() == 0


def test_every_point_is_repaired_or_set_aside(spark):
    # Made-up lines with swapped, impossible and boundary coordinates.
    lines = ["40.5,-74", "-74,40.5", "-100,40", "40,100", "0,0", "-0,0", "90,180", "180,90", "91,181", "200,40", "x,1", "90,90", "120,-90"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    report = repair.repair_pickups(spark, df, storage.new_work_dir(spark, "repair"))
    got = {r["id"]: (r["lat"], r["lon"], r["swapped"]) for r in report.result.collect()}
    assert got == {
        0: (40.5, -74.0, False), 1: (-74.0, 40.5, False), 2: (40.0, -100.0, True), 3: (40.0, 100.0, False), 6: (90.0, 180.0, False),
        7: (90.0, 180.0, True), 11: (90.0, 90.0, False), 12: (-90.0, 120.0, True),
    }
    assert {r["id"]: r["reason"] for r in report.values["rejected"].collect()} == {4: "zero", 5: "zero", 8: "out_of_range", 9: "out_of_range"}
    assert report.values["diameter_before"] == 300.0
    assert report.values["diameter_after"] == math.dist((90, 180), (40, -100))
    assert repair.repair_pickups(spark, df.limit(0), storage.new_work_dir(spark, "repair")).values["diameter_after"] is None


def test_reports_over_the_tables(spark, sf_dir):
    repaired = {r["id"]: (r["lat"], r["lon"]) for r in pickups.pickup_repair_job(spark, sf_dir).collect()}
    depots = [(r["lat"], r["lon"]) for r in spark.read.parquet(f"{sf_dir}/depots.parquet").orderBy("depot_id").collect()]
    got = sorted(pickups.depot_expansion_plan(spark, sf_dir).collect(), key=lambda r: r["rank"])
    want = plain_sites(repaired, depots, 8)
    assert [(r["rank"], r["id"], r["n_points"]) for r in got] == [(r, i, n) for r, i, _, n in want]
    assert [r["dist"] for r in got] == pytest.approx([d for _, _, d, _ in want], rel=1e-12)

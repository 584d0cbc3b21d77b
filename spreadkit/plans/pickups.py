"""Reports over ride pickup lines (``pickup_lines``) and dispatch depots (``depots``).

Pickup lines are parsed as 2-D points ``[latitude, longitude]`` treated as planar degrees.
Exact diameters go through the convex hull (the farthest pair of a planar set is a pair of
hull vertices), so no report needs all pairs of pickups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadkit.functions.columns import utc_day
from spreadkit.operators import centers as K
from spreadkit.operators import depots as DP
from spreadkit.operators import hull as H
from spreadkit.operators import sampling as S
from spreadkit.operators.diameter import centers_diameter, diameter_estimate
from spreadkit.operators.isolation import nearest_other
from spreadkit.operators.ordering import cached
from spreadkit.session import materialize
from spreadkit.sources.points import judge_lines, point_line_rejects, read_points
from spreadkit.sources.tables import read_table, spread

D = 2
SAMPLE_K = 100
SEED = 7
CENTERS_K = 8


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "pickup_lines"), key="line_id")


def points(spark: SparkSession, tables_dir: str, keep: tuple = ()) -> DataFrame:
    """Valid pickup points ``(id, vec)``; id is the line id."""
    return read_points(_lines(spark, tables_dir), D, keep=keep)


def xy(spark: SparkSession, tables_dir: str, keep: tuple = ()) -> DataFrame:
    """Valid pickup points in the plane: ``id, x = latitude, y = longitude``."""
    return points(spark, tables_dir, keep).select(
        "id", F.col("vec")[0].alias("x"), F.col("vec")[1].alias("y"), *keep
    )


def pickup_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup lines that are well-formed 2-D points of finite numbers."""
    return points(spark, tables_dir)


def pickup_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pickup line that is not a valid 2-D point, with the reason."""
    return point_line_rejects(_lines(spark, tables_dir), D)


def point_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid pickup points."""
    return points(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"))


def pickup_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, accepted points and rejected lines by reason."""
    judged = judge_lines(_lines(spark, tables_dir).select("path", "line"), D)
    r = F.col("reason")
    return judged.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(r.isNull()).alias("n_points"),
        F.count_if(r == "blank").alias("n_blank"),
        F.count_if(r == "field_count").alias("n_field_count"),
        F.count_if(r == "bad_number").alias("n_bad_number"),
    )


def coincident_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations held by two or more valid points, with their count and lowest id.

    A partial aggregate per task first, so a busy spot holding a large share of all lines
    adds one row per task to the shuffle.
    """
    pts = points(spark, tables_dir).select("id", F.col("vec")[0].alias("lat"), F.col("vec")[1].alias("lon"))
    return (
        pts.groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
        .filter(F.col("n") >= 2)
    )


def nearest_depot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid pickup's nearest depot and distance."""
    return DP.nearest_depot(points(spark, tables_dir), read_table(spark, tables_dir, "depots"))


def depot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per depot: pickups it is nearest to and the farthest of them."""
    depots = read_table(spark, tables_dir, "depots")
    return DP.depot_load(DP.nearest_depot(points(spark, tables_dir), depots), depots)


def pickup_depot_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every valid pickup to every depot."""
    return DP.depot_distances(points(spark, tables_dir), read_table(spark, tables_dir, "depots"))


def pickup_convex_hull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convex hull of the valid pickups, counter-clockwise from the smallest (x, y)."""
    return H.convex_hull(xy(spark, tables_dir))


def pickup_diameter_hull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact diameter over hull vertices, with the vertex count."""
    return H.hull_diameter(pickup_convex_hull(spark, tables_dir))


def pickup_diameter_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact diameter of the valid pickups (via their hull)."""
    return pickup_diameter_hull(spark, tables_dir).select("diameter")


def farthest_pickup_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two valid pickups farthest apart (ties to the smallest ids)."""
    return H.hull_farthest_pair(pickup_convex_hull(spark, tables_dir), points(spark, tables_dir))


def sample_pickups(spark: SparkSession, tables_dir: str, k: int = SAMPLE_K, seed: int = SEED) -> DataFrame:
    """Seeded sample of exactly k valid pickups."""
    return S.sample_points(points(spark, tables_dir), k, seed)


def pickup_diameter_sampled(spark: SparkSession, tables_dir: str, k: int = SAMPLE_K, seed: int = SEED) -> DataFrame:
    """Largest distance from a sampled pickup to an unsampled one."""
    return S.diameter_sampled(points(spark, tables_dir), k, seed, D)


def pickup_k_center(spark: SparkSession, tables_dir: str, k: int = CENTERS_K) -> DataFrame:
    """k farthest-first pickup centers, starting at the lowest id."""
    return K.farthest_first(points(spark, tables_dir), D, k)


def pickup_k_center_seeded(spark: SparkSession, tables_dir: str, k: int = CENTERS_K, seed: int = SEED) -> DataFrame:
    """k farthest-first pickup centers, starting at the seeded sample's first point."""
    with cached(points(spark, tables_dir)) as pts:
        first = S.sample_points(pts, 1, seed).select("id")
        return K.farthest_first(pts, D, k, first_ids=first)


def pickup_diameter_kcenter(spark: SparkSession, tables_dir: str, k: int = CENTERS_K) -> DataFrame:
    """Exact diameter of the k farthest-first centers: within [D/2, D] for k >= 2."""
    return centers_diameter(pickup_k_center(spark, tables_dir, k), D)


def kcenter_coverage_radius(spark: SparkSession, tables_dir: str, k: int = CENTERS_K) -> DataFrame:
    """Largest distance of a pickup to its nearest of the k centers, and that pickup."""
    with cached(points(spark, tables_dir)) as pts:
        return K.coverage_radius(pts, K.farthest_first(pts, D, k), D)


def pickup_diameter_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A pair of pickups whose distance is within a factor two of the diameter."""
    return diameter_estimate(points(spark, tables_dir), D)


def daily_pickup_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC landing day: points, hull vertices and exact diameter."""
    pts = xy(spark, tables_dir, keep=("landed_at",)).withColumn("day", utc_day(F.col("landed_at"))).drop("landed_at")
    return _spread_by(pts, "day")


def _spread_by(pts: DataFrame, key: str) -> DataFrame:
    """Points, hull vertices and exact diameter per ``key``, from one scan of the points."""
    hulls = materialize(H.convex_hull(pts, [key], counted=True))
    counts = hulls.groupBy(key).agg(F.sum("n_points").alias("n_points"))
    return counts.join(H.hull_diameter(hulls, [key]), key).select(key, "n_points", "n_vertices", "diameter")


def pickup_hull_by_depot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each depot's service area: the hull of the pickups nearest to it, with its exact diameter.

    One row per hull vertex. Depots without pickups have none.
    """
    pts = DP.nearest_depot(points(spark, tables_dir), read_table(spark, tables_dir, "depots"), keep=("vec",))
    pts = pts.where("depot_id IS NOT NULL").selectExpr("depot_id", "id", "vec[0] AS x", "vec[1] AS y")
    hulls = materialize(H.convex_hull(pts, ["depot_id"]))
    diameters = H.hull_diameter(hulls, ["depot_id"]).select("depot_id", "diameter")
    return hulls.join(diameters, "depot_id").select("depot_id", "rank", "id", "x", "y", "diameter")


def diameter_job(spark: SparkSession, tables_dir: str, k_sample: int = SAMPLE_K, seed: int = SEED, k_centers: int = CENTERS_K) -> DataFrame:
    """The point-spread job: exact, sampled and k-center diameters of all valid pickups."""
    from spreadkit.plans import jobs

    return jobs.diameter_job(spark, read_table(spark, tables_dir, "pickup_lines"), k_sample, seed, k_centers).result


def hull_diameter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact diameter through the hull; the hull vertices are written under the checkpoint root."""
    from spreadkit.plans import jobs, storage

    hull_dir = storage.new_work_dir(spark, "pickup-hull")
    return jobs.hull_diameter_job(spark, read_table(spark, tables_dir, "pickup_lines"), hull_dir).result


def pickup_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pickups with swapped coordinates put right and impossible points set aside.

    The tables are written under the checkpoint root; see :func:`spreadkit.plans.repair.repair_pickups`.
    """
    from spreadkit.plans import repair, storage

    folder = storage.new_work_dir(spark, "pickup-repair")
    return repair.repair_pickups(spark, read_table(spark, tables_dir, "pickup_lines"), folder).result


def depot_expansion_plan(spark: SparkSession, tables_dir: str, k: int = CENTERS_K) -> DataFrame:
    """Sites for k further depots where repaired pickups lie farthest from any, and the pickups each would serve."""
    from spreadkit.plans import repair

    return repair.plan_depots(pickup_repair_job(spark, tables_dir), read_table(spark, tables_dir, "depots"), k)


# DuckDB statements of what the reports above return, over the tables registered as views.
def judged_lines_sql(table: str, d: int) -> str:
    """Lines of ``table`` with ``reason`` (NULL when accepted) and ``vec``, for d-dimensional points."""
    return rf"""
WITH split AS (
    SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM {table}
), parsed AS (
    SELECT *, list_transform(
        list_transform(f, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
        lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(x AS DOUBLE) END) AS vals
    FROM split
), judged AS (
    SELECT *, CASE
        WHEN NOT regexp_matches(line, '[^\x00-\x20]') THEN 'blank'
        WHEN len(f) <> {d} THEN 'field_count'
        WHEN NOT list_bool_and(list_transform(vals, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'bad_number'
    END AS reason
    FROM parsed
)
"""


PICKUP_POINTS_SQL = judged_lines_sql("pickup_lines", 2) + "SELECT line_id AS id, vals AS vec FROM judged WHERE reason IS NULL"

PICKUP_LINE_REJECTS_SQL = judged_lines_sql("pickup_lines", 2) + "SELECT line_id, line, reason FROM judged WHERE reason IS NOT NULL"

POINT_COUNT_SQL = judged_lines_sql("pickup_lines", 2) + "SELECT count(*) AS n FROM judged WHERE reason IS NULL"

PICKUP_QUALITY_BY_FILE_SQL = judged_lines_sql("pickup_lines", 2) + """
SELECT path, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_points,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason = 'field_count') AS n_field_count,
       count(*) FILTER (WHERE reason = 'bad_number') AS n_bad_number
FROM judged GROUP BY path"""

COINCIDENT_PICKUPS_SQL = judged_lines_sql("pickup_lines", 2) + """
SELECT vals[1] AS lat, vals[2] AS lon, count(*) AS n, min(line_id) AS first_id
FROM judged WHERE reason IS NULL GROUP BY ALL HAVING count(*) >= 2"""

_DEPOT_PAIRS_SQL = judged_lines_sql("pickup_lines", 2) + """
, pairs AS (
    SELECT j.line_id AS id, d.depot_id,
           sqrt((j.vals[1] - d.lat) * (j.vals[1] - d.lat) + (j.vals[2] - d.lon) * (j.vals[2] - d.lon)) AS dist
    FROM judged j, depots d WHERE j.reason IS NULL
)
"""

PICKUP_DEPOT_DISTANCES_SQL = _DEPOT_PAIRS_SQL + "SELECT id, depot_id, dist FROM pairs"

NEAREST_DEPOT_SQL = _DEPOT_PAIRS_SQL + """
SELECT id, depot_id, dist FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY dist, depot_id) AS r FROM pairs) WHERE r = 1"""

DEPOT_LOAD_SQL = _DEPOT_PAIRS_SQL + """
, nearest AS (
    SELECT id, depot_id, dist FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY dist, depot_id) AS r FROM pairs) WHERE r = 1)
SELECT d.depot_id, count(n.id) AS n, max(n.dist) AS max_dist
FROM depots d LEFT JOIN nearest n ON n.depot_id = d.depot_id GROUP BY d.depot_id"""

SAMPLE_PICKUPS_SQL = judged_lines_sql("pickup_lines", 2) + """
SELECT CAST(row_number() OVER (ORDER BY md5('7:' || CAST(line_id AS VARCHAR)), line_id) AS INTEGER) AS rank,
       line_id AS id, vals AS vec
FROM judged WHERE reason IS NULL
ORDER BY md5('7:' || CAST(line_id AS VARCHAR)), line_id LIMIT 100"""

REFERENCE_SQL = {
    "read_points": PICKUP_POINTS_SQL,
    "point_line_rejects": PICKUP_LINE_REJECTS_SQL,
    "point_count": POINT_COUNT_SQL,
    "pickup_quality_by_file": PICKUP_QUALITY_BY_FILE_SQL,
    "coincident_pickups": COINCIDENT_PICKUPS_SQL,
    "pickup_depot_distances": PICKUP_DEPOT_DISTANCES_SQL,
    "nearest_depot": NEAREST_DEPOT_SQL,
    "depot_load": DEPOT_LOAD_SQL,
    "sample_pickups": SAMPLE_PICKUPS_SQL,
}


def pickup_spread_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed pickup file: valid points, hull vertices and exact diameter.

    Shows which files widen the spread (for example files with swapped coordinates), the
    per-file counterpart of the per-day spread.
    """
    pts = xy(spark, tables_dir, keep=("path",))
    return _spread_by(pts, "path")


def pickup_isolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of every pickup location to the nearest other one, however far: shows outliers and typing errors.

    A location is a pair of coordinates with ``n`` pickups; ``id`` is the lowest of theirs.
    """
    places = xy(spark, tables_dir).groupBy("x", "y").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    return nearest_other(materialize(places)).select("id", F.col("x").alias("lat"), F.col("y").alias("lon"), "n", "dist")

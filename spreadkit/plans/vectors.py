"""Reports over stored feature vectors (``feature_vectors``, 16-dimensional points).

A usable point has exactly 16 non-null finite elements; its id is ``vec_id``. Mean distances and
pair lists run on tiles of two blocks, farthest pairs only on those that can hold one; selection reports run as distributed farthest-first passes
followed by bounded kernels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadkit.functions.columns import distance, utc_day
from spreadkit.operators import centers as K
from spreadkit.operators import farthest as FP
from spreadkit.operators import pairs as P
from spreadkit.operators import sampling as S
from spreadkit.operators import selection as SEL
from spreadkit.operators.diameter import centers_diameter, diameter_estimate
from spreadkit.operators.ordering import cached
from spreadkit.plans.pickups import judged_lines_sql
from spreadkit.session import materialize
from spreadkit.sources.points import point_line_rejects, read_points
from spreadkit.sources.tables import read_table, spread
from spreadkit.sources.vectors import feature_points, feature_vector_rejects as _rejects

D = 16
K_PICK = 8
GROUPS = 16
SAMPLE_K = 100
SEED = 7


def points(spark: SparkSession, tables_dir: str, keep: tuple = ()) -> DataFrame:
    """Usable feature points ``(id, vec)`` (plus ``keep`` columns)."""
    return spread(feature_points(read_table(spark, tables_dir, "feature_vectors"), D, keep=keep), key="id")


def feature_vector_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vectors that are not usable 16-dimensional points, with the reason."""
    return _rejects(read_table(spark, tables_dir, "feature_vectors"), D)


def vector_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of every unordered pair of feature points."""
    return P.pairwise_distances(points(spark, tables_dir), D)


def vector_avg_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pairwise distance of the feature points (the diversity measure)."""
    return P.avg_pairwise_distance(points(spark, tables_dir), D)


def farthest_vector_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two feature points farthest apart (ties to the smallest ids)."""
    return FP.farthest_pair(points(spark, tables_dir), D)


def vector_diameter_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact diameter of the feature points."""
    return FP.diameter_exact(points(spark, tables_dir), D)


def vector_diameter_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A pair of feature points whose distance is within a factor two of the diameter."""
    return diameter_estimate(points(spark, tables_dir), D)


def vector_k_center(spark: SparkSession, tables_dir: str, k: int = K_PICK) -> DataFrame:
    """k farthest-first feature centers, starting at the lowest id."""
    return K.farthest_first(points(spark, tables_dir), D, k)


def vector_center_assignment(spark: SparkSession, tables_dir: str, k: int = K_PICK) -> DataFrame:
    """Each feature point's nearest farthest-first center (ties to the earlier center)."""
    pts = points(spark, tables_dir)
    return K.nearest_center(pts, K.farthest_first(pts, D, k), D)


def vector_coreset(spark: SparkSession, tables_dir: str, k: int = K_PICK, L: int = GROUPS) -> DataFrame:
    """k farthest-first centers from each id group (id mod L)."""
    return SEL.coreset(points(spark, tables_dir), D, k, L).select("bucket", "rank", "id", "vec")


def vector_greedy_matching(spark: SparkSession, tables_dir: str, k: int = K_PICK) -> DataFrame:
    """k far-apart feature points by repeatedly taking the farthest remaining pair."""
    return SEL.greedy_matching(points(spark, tables_dir), D, k)


def greedy_matching_score(spark: SparkSession, tables_dir: str, k: int = K_PICK) -> DataFrame:
    """Mean pairwise distance of the greedy matching over all feature points."""
    return SEL.selection_score(vector_greedy_matching(spark, tables_dir, k), D)


def vector_diversity_select(spark: SparkSession, tables_dir: str, k: int = K_PICK, L: int = GROUPS) -> DataFrame:
    """Two-round diverse selection: coreset per id group, then greedy matching."""
    return SEL.diversity_select(points(spark, tables_dir), D, k, L)


def diversity_score(spark: SparkSession, tables_dir: str, k: int = K_PICK, L: int = GROUPS) -> DataFrame:
    """Number of feature points and the mean pairwise distance of the diverse selection."""
    pts = points(spark, tables_dir)
    n = pts.agg(F.count(F.lit(1)).alias("n_points")).select("n_points", F.lit(None).cast("double").alias("score"))
    score = SEL.selection_score(SEL.diversity_select(pts, D, k, L), D).select(
        F.lit(None).cast("bigint").alias("n_points"), "score"
    )
    # Two single-row results side by side, without a join.
    return n.unionByName(score).agg(F.max("n_points").alias("n_points"), F.max("score").alias("score"))


def vector_diameter_report(spark: SparkSession, tables_dir: str, k_sample: int = SAMPLE_K, seed: int = SEED, k_centers: int = K_PICK) -> DataFrame:
    """Exact, sampled and k-center diameters side by side."""
    pts = points(spark, tables_dir)
    exact = FP.diameter_exact(pts, D).select(F.lit("exact").alias("method"), F.lit(None).cast("int").alias("k"), "diameter")
    sampled = S.diameter_sampled(pts, k_sample, seed, D).select(F.lit("sampled").alias("method"), F.lit(k_sample).cast("int").alias("k"), "diameter")
    kc = centers_diameter(K.farthest_first(pts, D, k_centers), D).select(F.lit("kcenter").alias("method"), F.lit(k_centers).cast("int").alias("k"), "diameter")
    return exact.unionByName(sampled).unionByName(kc)


def diversity_by_collection(spark: SparkSession, tables_dir: str, k: int = K_PICK, L: int = GROUPS) -> DataFrame:
    """Diverse selection separately inside each (non-null) collection."""
    pts = points(spark, tables_dir, keep=("collection",)).filter(F.col("collection").isNotNull())
    return SEL.diversity_select(pts, D, k, L, group_cols=["collection"]).select("collection", "rank", "id", "vec")


def collection_spread(spark: SparkSession, tables_dir: str, k: int = K_PICK) -> DataFrame:
    """Per collection: points and the k-center estimate of the diameter."""
    pts = points(spark, tables_dir, keep=("collection",)).filter(F.col("collection").isNotNull())
    counts = pts.groupBy("collection").agg(F.count(F.lit(1)).alias("n_points"))
    centers = K.farthest_first(pts, D, k, group_cols=["collection"])
    diam = centers_diameter(centers, D, ["collection"]).withColumnRenamed("diameter", "diameter_kcenter")
    return counts.join(diam, "collection").select("collection", "n_points", "diameter_kcenter")


def coreset_size_report(
    spark: SparkSession, tables_dir: str, k: int = K_PICK, group_counts: tuple[int, ...] = (4, 16, 64)
) -> DataFrame:
    """Size and coverage radius of every ``id mod L`` group for several L, to choose L.

    The radius of k farthest-first centers is how far the next center would lie from them, so
    one traversal of k + 1 centers, over all group counts at once, answers it without another pass.
    """
    keys = ["n_groups", "bucket"]
    counts = F.explode(F.array(*[F.lit(L).cast("int") for L in group_counts])).alias("n_groups")
    pts = points(spark, tables_dir).select("id", "vec", counts)
    pts = pts.withColumn("bucket", F.pmod("id", "n_groups").cast("int"))
    sizes = pts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_points"))
    centers = materialize(K.farthest_first(pts, D, k + 1, group_cols=keys))
    following = centers.where(F.col("rank") == k + 1).select(*keys, F.col("vec").alias("next"))
    radius = centers.where(F.col("rank") <= k).join(following, keys).groupBy(*keys).agg(
        F.min(distance(F.col("vec"), F.col("next"), D)).alias("radius")
    )
    return sizes.join(radius, keys, "left").select(
        *keys, "n_points", F.least("n_points", F.lit(k)).cast("int").alias("n_centers"),
        F.coalesce("radius", F.lit(0.0)).alias("radius"),
    )


LINE_D = 8


def _vector_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "vector_lines"), key="line_id")


def vector_line_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature-vector lines that are well-formed 8-dimensional points of finite numbers."""
    return read_points(_vector_lines(spark, tables_dir), LINE_D)


def vector_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature-vector line that is not a valid 8-dimensional point, with the reason."""
    return point_line_rejects(_vector_lines(spark, tables_dir), LINE_D)


def diversity_job(spark: SparkSession, tables_dir: str, k: int = K_PICK, L: int = GROUPS) -> DataFrame:
    """Two-round diverse selection over the valid vectors of the landed vector lines."""
    from spreadkit.plans import jobs

    return jobs.diversity_job(spark, read_table(spark, tables_dir, "vector_lines"), k, L, LINE_D).result


def vector_line_diversity_by_day(spark: SparkSession, tables_dir: str, k: int = K_PICK, L: int = GROUPS) -> DataFrame:
    """Two-round diverse selection of the landed vector lines of each UTC landing day."""
    pts = read_points(_vector_lines(spark, tables_dir), LINE_D, keep=("landed_at",))
    pts = pts.select("id", "vec", utc_day(F.col("landed_at")).alias("day"))
    return SEL.diversity_select(pts, LINE_D, k, L, group_cols=["day"]).select("day", "rank", "id", "vec")


# DuckDB statements of what the reports above return, over the tables registered as views.
FEATURE_VECTOR_REJECTS_SQL = """
SELECT vec_id, reason FROM (
    SELECT vec_id, CASE
        WHEN vec IS NULL THEN 'null'
        WHEN len(vec) <> 16 THEN 'length'
        WHEN list_bool_or(list_transform(vec, lambda x: x IS NULL)) THEN 'null_element'
        WHEN list_bool_or(list_transform(vec, lambda x: NOT isfinite(x))) THEN 'not_finite'
    END AS reason
    FROM feature_vectors)
WHERE reason IS NOT NULL"""

VECTOR_LINE_POINTS_SQL = judged_lines_sql("vector_lines", LINE_D) + "SELECT line_id AS id, vals AS vec FROM judged WHERE reason IS NULL"

VECTOR_LINE_REJECTS_SQL = judged_lines_sql("vector_lines", LINE_D) + "SELECT line_id, line, reason FROM judged WHERE reason IS NOT NULL"

REFERENCE_SQL = {
    "feature_vector_rejects": FEATURE_VECTOR_REJECTS_SQL,
    "read_vectors": VECTOR_LINE_POINTS_SQL,
    "vector_line_rejects": VECTOR_LINE_REJECTS_SQL,
}


def vector_line_diameter_report(spark: SparkSession, tables_dir: str, k_sample: int = SAMPLE_K, seed: int = SEED, k_centers: int = K_PICK) -> DataFrame:
    """Exact, sampled and k-center diameters of the valid vectors of the landed vector lines."""
    with cached(vector_line_points(spark, tables_dir)) as pts:
        exact = FP.diameter_exact(pts, LINE_D).collect()[0]["diameter"]
        sampled = S.diameter_sampled(pts, k_sample, seed, LINE_D).collect()[0]["diameter"]
        kc = centers_diameter(K.farthest_first(pts, LINE_D, k_centers), LINE_D).collect()[0]["diameter"]
    rows = [("exact", None, exact), ("sampled", int(k_sample), sampled), ("kcenter", int(k_centers), kc)]
    return spark.createDataFrame(rows, "method string, k int, diameter double")

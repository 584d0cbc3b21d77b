"""Diameter estimates: a two-pass factor-two estimate and the k-center diameter."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadkit.functions.columns import sq_distance
from spreadkit.operators.ordering import cached
from spreadkit.operators.pairs import group_pair_stats


def diameter_estimate(points: DataFrame, d: int) -> DataFrame:
    """A pair ``id_a <= id_b`` whose distance lies in ``[D/2, D]``: ``id_a, id_b, diameter_estimate``.

    Take any point p (the lowest id) and the point q farthest from it. Every pair (x, y)
    satisfies ``|xy| <= |xp| + |py| <= 2 |pq|``, so ``|pq| >= D / 2``. Two passes, no shuffle
    beyond two single-row aggregates.
    """
    with cached(points) as pts:
        return _diameter_estimate(pts, d)


def _diameter_estimate(points: DataFrame, d: int) -> DataFrame:
    spark = points.sparkSession
    first = points.agg(F.min(F.struct("id", "vec")).alias("_p")).collect()[0]["_p"]
    if first is None:
        return spark.createDataFrame([], "id_a bigint, id_b bigint, diameter_estimate double")
    pid, pvec = first["id"], list(first["vec"])
    far = points.agg(
        F.max(F.struct(sq_distance(F.col("vec"), pvec, d).alias("sq"), (-F.col("id")).alias("neg_id"))).alias("_q")
    ).collect()[0]["_q"]
    qid = -far["neg_id"]
    return spark.createDataFrame(
        [(min(pid, qid), max(pid, qid), math.sqrt(far["sq"]))],
        "id_a bigint, id_b bigint, diameter_estimate double",
    )


def centers_diameter(centers: DataFrame, d: int, group_cols=()) -> DataFrame:
    """Exact diameter of a bounded set of centers per group: 0 for one, NULL for none."""
    group_cols = list(group_cols)
    stats = group_pair_stats(centers.select(*group_cols, "id", "vec"), d, group_cols)
    diameter = F.when(F.col("n_points") > 0, F.sqrt(F.coalesce(F.col("sq"), F.lit(0.0))))
    if group_cols:
        return stats.select(*group_cols, diameter.alias("diameter"))
    return stats.agg(F.max(diameter).alias("diameter"))

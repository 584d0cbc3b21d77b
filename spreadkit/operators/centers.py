"""Farthest-first traversal (k-center) as k distributed passes, per group.

Every point carries its rooted distance to the nearest center chosen so far *in its group*. A
pass folds in the newest center and keeps, per group, the unpicked point with the largest such
distance (ties to the lowest id) with a partial + final aggregate of ``max(struct(dist, -id, ...))``.
No task holds a whole group, so a group may hold a third of all rows.

Without groups the newest center is one row, written into the plan as a literal. With groups the
newest centers are a table with one row per group. It is broadcast while its checked size stays
under a bound; beyond it, points and centers are joined on the group and a salt, which splits hot
groups. Distances are written out per dimension and stay inside generated code.
"""

from __future__ import annotations

from contextlib import nullcontext
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadkit.functions.columns import distance
from spreadkit.operators.ordering import cached
from spreadkit.operators.places import nearest_place
from spreadkit.session import materialize

# A table of newest centers is broadcast up to this many coordinates (8 bytes each).
MAX_BROADCAST_COORDINATES = 2_000_000
# Parts that a group is split into when the centers are too many to broadcast.
SALTS = 64
# The carried distances are written to the checkpoint folder every this many passes; in between,
# each pass folds in the centers chosen since then.
CHECKPOINT_EVERY = 8


def _check_k(k: int) -> int:
    if int(k) < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    return int(k)


def farthest_first(
    points: DataFrame, d: int, k: int, group_cols: Sequence[str] = (), first_ids: DataFrame | None = None
) -> DataFrame:
    """Farthest-first centers per group: ``*group, rank, id, vec`` with min(k, size) rows each.

    The first center of a group is its lowest id, or the id given for the group by
    ``first_ids`` (columns ``*group, id``). No id is chosen twice.
    """
    k = _check_k(k)
    group_cols = list(group_cols)
    proj = points.select(*group_cols, F.col("id").cast("long").alias("id"), F.col("vec").cast("array<double>").alias("vec"))
    with nullcontext(proj) if points.is_cached else cached(proj) as pts:
        starts = pts if first_ids is None else pts.join(first_ids.select(*group_cols, "id"), [*group_cols, "id"])
        firsts = _picked(starts.groupBy(*group_cols).agg(F.min(F.struct("id", "vec")).alias("_b")), group_cols)
        state = pts.withColumns({"_dist": F.lit(float("inf")), "_chosen": F.lit(False)})
        if group_cols:
            return _traverse_groups(state, firsts, d, k, group_cols)
        return _traverse_all(state, firsts, d, k)


def _picked(best: DataFrame, group_cols: list) -> DataFrame:
    return best.where("_b IS NOT NULL").select(*group_cols, "_b.id", "_b.vec")


def _farthest(state: DataFrame, group_cols: list) -> DataFrame:
    """Per group the unpicked point farthest from all centers so far."""
    fields = [F.col("_dist"), (-F.col("id")).alias("neg_id"), F.col("id"), F.col("vec")]
    return _picked(state.where(~F.col("_chosen")).groupBy(*group_cols).agg(F.max(F.struct(*fields)).alias("_b")), group_cols)


def _traverse_all(state: DataFrame, firsts: DataFrame, d: int, k: int) -> DataFrame:
    centers = firsts.collect()
    for done in range(1, k):
        if len(centers) < done:
            break
        newest = centers[-1]
        state = state.withColumns({
            "_dist": F.least("_dist", distance(F.col("vec"), list(newest["vec"]), d)),
            "_chosen": F.col("_chosen") | (F.col("id") == newest["id"]),
        })
        if done % CHECKPOINT_EVERY == 0:
            state = materialize(state)
        centers += _farthest(state, []).collect()
    rows = [(rank, c["id"], c["vec"]) for rank, c in enumerate(centers, start=1)]
    return state.sparkSession.createDataFrame(rows, "rank int, id bigint, vec array<double>")


def _traverse_groups(state: DataFrame, firsts: DataFrame, d: int, k: int, group_cols: list) -> DataFrame:
    sizes = state.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    groups, largest = sizes.agg(F.count(F.lit(1)), F.max("_n")).head()
    centers = [materialize(firsts)]
    for done in range(1, min(k, largest or 0)):
        state = _fold_newest(state, centers[-1], d, group_cols, broadcast=groups * (d + 1) <= MAX_BROADCAST_COORDINATES)
        if done % CHECKPOINT_EVERY == 0:
            state = materialize(state)
        centers.append(materialize(_farthest(state, group_cols)))
    ranked = [c.select(*group_cols, F.lit(rank).alias("rank"), "id", "vec") for rank, c in enumerate(centers, start=1)]
    return reduce(DataFrame.unionByName, ranked)


def _fold_newest(state: DataFrame, newest: DataFrame, d: int, group_cols: list, broadcast: bool) -> DataFrame:
    keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(group_cols)]
    near = newest.select(*keys, F.col("id").alias("_nid"), F.col("vec").alias("_nvec"))
    same = [F.col(c).eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate(group_cols)]
    if broadcast:
        near = F.broadcast(near)
    else:
        near = near.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        same.append(F.pmod(F.xxhash64("id"), F.lit(SALTS)) == F.col("_salt"))
    # A group whose points are all chosen has no newest center; its distances no longer matter.
    return state.join(near, same, "left").select(
        *group_cols, "id", "vec",
        F.least("_dist", distance(F.col("vec"), F.col("_nvec"), d)).alias("_dist"),
        (F.col("_chosen") | F.coalesce(F.col("id") == F.col("_nid"), F.lit(False))).alias("_chosen"),
    )


def nearest_center(points: DataFrame, centers: DataFrame, d: int) -> DataFrame:
    """Each point's nearest center (ties to the center chosen first): ``id, center_id, dist``.

    ``centers`` holds ``rank, id, vec`` rows of one traversal.
    """
    return nearest_place(points, centers, d, order="rank", label="id").withColumnRenamed("label", "center_id")


def coverage_radius(points: DataFrame, centers: DataFrame, d: int) -> DataFrame:
    """Largest distance of any point to its nearest center, and the point (ties to lowest id).

    One pass with a single-row aggregate; the result is one row (none without points).
    """
    near = nearest_place(points, centers, d, order="rank", label="id").where("dist IS NOT NULL")
    best = near.agg(F.max(F.struct(F.col("dist").alias("radius"), (-F.col("id")).alias("neg_id"))).alias("_b"))
    return best.where("_b IS NOT NULL").select("_b.radius", (-F.col("_b.neg_id")).alias("id"))

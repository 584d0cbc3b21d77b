"""Farthest pairs of d-dimensional points without comparing all pairs.

Two points never lie farther apart than the sum of their distances from the mean. A few
farthest-point passes give a pair that is long already. Only points whose distances from the mean add
up to that length can beat it. They are sorted into shells by that distance, shells are cut into blocks,
and only blocks that can hold a longer pair meet. Inside a tile, each row meets only those far enough out.

Equal points are compared once. Where nearly all points lie at the same distance from the mean, as on a
sphere, nothing can be left out; all pairs are then compared in parallel, in tiles of bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadkit.functions.columns import distance, vector_columns
from spreadkit.operators import kernels
from spreadkit.operators.ordering import cached
from spreadkit.operators.pairs import BLOCK_ROWS, CANDIDATE_PAIRS, SUMMARY_BLOCK_ROWS, candidates_kernel
from spreadkit.plans.storage import new_work_dir

# Farthest-point passes that look for a long pair.
PASSES = 4
# Shells by distance from the mean, at most; larger ones hold several blocks.
SHELLS = 256
# Distances are rounded, so sums this much too short still count.
SLACK = 1e-9
# Points farthest from the mean among which a first matching is made.
OUTER_POINTS = 2_048
ROWS_PER_CHUNK = 128

LONGEST = "sq double, id_a bigint, id_b bigint, n_compared bigint"
PAIR = "id_a bigint, id_b bigint, dist double"


@dataclass
class Reach:
    """The mean, the largest distance from it, and how long pairs must be to matter."""

    center: list[float]
    radius: float
    length: float


def _points(points: DataFrame) -> DataFrame:
    return points.select(F.col("id").cast("long").alias("id"), F.col("vec").cast("array<double>").alias("vec"))


def _farthest_from(points: DataFrame, d: int, center: list[float]) -> tuple[float, list[float]]:
    best = points.agg(F.max(F.struct(distance(F.col("vec"), center, d).alias("r"), F.col("vec"))).alias("b")).head()["b"]
    return best["r"], list(best["vec"])


def _reach(points: DataFrame, d: int) -> Reach | None:
    """The mean and a first lower bound of the diameter; None without points."""
    means = points.agg(*[F.avg(F.col("vec")[i]) for i in range(d)]).head()
    if means[0] is None:
        return None
    center = [m if math.isfinite(m) else 0.0 for m in means]
    radius, at = _farthest_from(points, d, center)
    length = 0.0
    for _ in range(PASSES):
        far, at = _farthest_from(points, d, at)
        length = max(length, far)
    return Reach(center, radius, length)


def _shell_tiles(points: DataFrame, d: int, reach: Reach, block_rows: int | None) -> DataFrame:
    """Copies of the points for every tile of two blocks that may hold a pair of the needed length.

    Tiles are named by ``_tp <= _tq`` and rows by their own block, ``_blk``.
    """
    need = reach.length * (1 - SLACK)
    # Written as a table, not checkpointed: a checkpoint remembers how the distance depends on all
    # coordinates, and the optimizer would try every combination of their names.
    folder = new_work_dir(points.sparkSession, "outer-points")
    points.select("id", "vec", distance(F.col("vec"), reach.center, d).alias("_r")).write.parquet(folder)
    out = points.sparkSession.read.parquet(folder)
    n = out.count()
    if block_rows is None:
        blocks = 2 * math.isqrt(points.sparkSession.sparkContext.defaultParallelism) + 1
        block_rows = min(SUMMARY_BLOCK_ROWS, max(BLOCK_ROWS, math.ceil(n / blocks)))
    shells = min(SHELLS, max(1, math.ceil(n / block_rows)))
    inner = [i / shells for i in range(1, shells)]
    cuts = sorted(set(out.agg(F.percentile_approx("_r", inner, 10_000)).head()[0] or [])) if inner else []
    shell = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("_r"))) if cuts else F.lit(0)
    placed = out.withColumn("_shell", shell)
    held = placed.groupBy("_shell").agg(F.count(F.lit(1)).alias("n"), F.max("_r").alias("top")).orderBy("_shell").collect()

    # Blocks count from the innermost shell outwards, so those that a block must meet are the last ones.
    parts = {h["_shell"]: math.ceil(h["n"] / block_rows) for h in held}
    first, total = {}, 0
    for h in held:
        first[h["_shell"]], total = total, total + parts[h["_shell"]]
    meets = {
        h["_shell"]: min((first[o["_shell"]] for o in held if o["top"] + h["top"] >= need), default=total) for h in held
    }

    def of_shell(values: dict[int, int]) -> F.Column:
        return F.get(F.array(*[F.lit(values.get(s, 0)) for s in range(len(cuts) + 1)]), F.col("_shell"))

    own = (of_shell(first) + F.pmod(F.xxhash64("id"), of_shell(parts))).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.lit(max(total, 1) - 1)), lambda b: b >= of_shell(meets))
    return placed.withColumn("_blk", own).select(
        "id", "_r", *vector_columns(F.col("vec"), d), "_blk", F.explode(others).alias("_other")
    ).withColumns({"_tp": F.least("_blk", "_other"), "_tq": F.greatest("_blk", "_other")}).drop("_other")


def _longest_kernel(d: int, need: float):
    columns = [f"v{i}" for i in range(d)]

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("_r", ascending=False)
        same = tile["_tp"].iloc[0] == tile["_tq"].iloc[0]
        left = tile[tile["_blk"] == tile["_tp"]]
        right = tile[tile["_blk"] == tile["_tq"]]
        ids_a, ids_b = left["id"].to_numpy(), right["id"].to_numpy()
        a, b = left[columns].to_numpy(np.float64), right[columns].to_numpy(np.float64)
        out_a, inward = left["_r"].to_numpy(), -right["_r"].to_numpy()
        best, pair, compared = -1.0, None, 0
        for start in range(0, len(a), ROWS_PER_CHUNK):
            stop = int(np.searchsorted(inward, out_a[start] - need, side="right"))
            skip = start + 1 if same else 0
            if stop <= skip:
                break
            sq = kernels.sq_dist_block(a[start:start + ROWS_PER_CHUNK], b[skip:stop])
            if same:
                sq[np.arange(sq.shape[1]) < np.arange(len(sq))[:, None]] = -1.0
            compared += int((sq >= 0).sum())
            top = float(sq.max())
            if top < best or top < 0:
                continue
            r, c = np.nonzero(sq == top)
            found = min((min(i, j), max(i, j)) for i, j in zip(ids_a[start + r].tolist(), ids_b[skip + c].tolist()))
            if top > best or found < pair:
                best, pair = top, found
        row = (best, *pair, compared) if pair else (None, None, None, compared)
        return pd.DataFrame([row], columns=["sq", "id_a", "id_b", "n_compared"]).astype(
            {"sq": "float64", "id_a": "Int64", "id_b": "Int64"}
        )

    return run


def longest_pairs(points: DataFrame, d: int, block_rows: int | None = None) -> DataFrame | None:
    """The longest pair of every tile that is looked at: ``sq, id_a, id_b, n_compared``; None without points.

    ``n_compared`` counts the pairs whose distance was computed. Equal points are represented by their
    lowest id.
    """
    reach = _reach(points, d)
    if reach is None:
        return None
    enough = distance(F.col("vec"), reach.center, d) >= reach.length * (1 - SLACK) - reach.radius * (1 + SLACK)
    outer = points.where(enough).groupBy("vec").agg(F.min("id").alias("id"))
    tiles = _shell_tiles(outer, d, reach, block_rows)
    return tiles.groupBy("_tp", "_tq").applyInPandas(_longest_kernel(d, reach.length * (1 - SLACK)), LONGEST)


def _farthest(points: DataFrame, d: int, block_rows: int | None) -> tuple | None:
    """``(id_a, id_b, dist)`` of the farthest pair; without an ``id_b`` for a single point, None for none."""
    with cached(_points(points)) as pts:
        tiles = longest_pairs(pts, d, block_rows)
        if tiles is None:
            return None
        best = tiles.where("sq IS NOT NULL").orderBy(F.desc("sq"), "id_a", "id_b").head(1)
        if best:
            return best[0]["id_a"], best[0]["id_b"], math.sqrt(best[0]["sq"])
        # All points coincide.
        lowest = [r["id"] for r in pts.orderBy("id").select("id").head(2)]
        return lowest[0], lowest[1] if len(lowest) > 1 else None, 0.0


def farthest_pair(points: DataFrame, d: int, block_rows: int | None = None) -> DataFrame:
    """The pair ``id_a < id_b`` with the largest squared distance; ties to the smallest
    ``id_a`` then ``id_b``. One row ``(id_a, id_b, dist)``, none for fewer than two points."""
    found = _farthest(points, d, block_rows)
    return points.sparkSession.createDataFrame([found] if found and found[1] is not None else [], PAIR)


def diameter_exact(points: DataFrame, d: int, block_rows: int | None = None) -> DataFrame:
    """Largest pairwise distance: 0 for one point, NULL for none."""
    found = _farthest(points, d, block_rows)
    return points.sparkSession.createDataFrame([(found and found[2],)], "diameter double")


def matching_candidates(points: DataFrame, d: int, pairs_to_pick: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs that can be chosen by ``pairs_to_pick`` rounds of greedy farthest-pair matching.

    Before the last round at most ``2 * (pairs_to_pick - 1)`` points are removed. Of ``2 * pairs_to_pick - 1``
    disjoint pairs at least one avoids them all, so every pick is at least as long as the shortest of
    these. A matching of the outermost points gives such pairs, and their shortest length rules out
    most tiles. The same argument, within a tile, leaves few pairs of each. This is an exact reduction.

    At most ``2 * pairs_to_pick`` equal points can be picked, those with the lowest ids first.
    """
    need = max(1, 2 * pairs_to_pick - 1)
    reach = _reach(points, d)
    if reach is None:
        return points.sparkSession.createDataFrame([], CANDIDATE_PAIRS)
    by_id = F.row_number().over(Window.partitionBy("vec").orderBy("id"))
    r = distance(F.col("vec"), reach.center, d)
    outermost = points.orderBy(r.desc(), "id").limit(max(OUTER_POINTS, 4 * need)).collect()
    reach.length = 0.0
    if len(outermost) >= 2 * need:
        held = np.array([p["vec"] for p in outermost], dtype=np.float64)
        last = kernels.greedy_matching(np.array([p["id"] for p in outermost]), held, 2 * need)[-2:]
        reach.length = math.sqrt(kernels.sq_dist_to(held[last[:1]], held[last[1]])[0])
    enough = r >= reach.length * (1 - SLACK) - reach.radius * (1 + SLACK)
    outer = points.where(enough).withColumn("_copy", by_id).where(F.col("_copy") <= 2 * pairs_to_pick)
    tiles = _shell_tiles(outer, d, reach, block_rows)
    found = tiles.drop("_r").groupBy("_tp", "_tq").applyInPandas(candidates_kernel(d, need), CANDIDATE_PAIRS)
    return found.where(F.sqrt("sq") >= reach.length * (1 - SLACK))

"""Seeded samples of exactly k points and the sampled diameter estimate."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadkit.functions.columns import md5_order_key, sq_distance
from spreadkit.operators import kernels
from spreadkit.operators.ordering import cached

# Up to this many sample coordinates (k x d) are written into the plan as literals; larger
# samples are measured by a vectorised kernel over Arrow batches.
MAX_LITERAL_TERMS = 64


def sample_points(points: DataFrame, k: int, seed: int) -> DataFrame:
    """The first ``k`` points in seeded MD5 order (then id): ``rank, id, vec``.

    Every point is equally likely to be drawn over seeds, the sample has exactly
    ``min(k, n)`` rows, and the top-k runs as a per-task top-k and one small merge.
    """
    if int(k) < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    key = md5_order_key(seed, F.col("id"))
    # A per-task top-k followed by one merge of k rows per task; the vectors travel with the
    # candidates, which costs less than a second scan to fetch them by id.
    top = points.select(key.alias("_key"), "id", "vec").orderBy("_key", "id").limit(int(k))
    # At most k rows remain, so numbering them in one window is bounded by k.
    return top.select(F.row_number().over(Window.orderBy("_key", "id")).cast("int").alias("rank"), "id", "vec")


def _batch_farthest(sample_vecs, d: int):
    """Per Arrow batch: row count and the largest squared distance to any sample vector."""
    centers = np.asarray(sample_vecs, dtype=np.float64).reshape(len(sample_vecs), d)

    def run(batches):
        for frame in batches:
            if frame.empty:
                continue
            pts = frame[[f"v{i}" for i in range(d)]].to_numpy(np.float64)
            best = -np.inf
            for start in range(0, len(centers), 256):
                best = max(best, float(kernels.sq_dist_block(pts, centers[start:start + 256]).max()))
            yield pd.DataFrame({"n": [len(frame)], "sq": [best]})

    return run


def _max_sq_to_set(points: DataFrame, sample_rows, d: int) -> Column:
    vecs = [list(r["vec"]) for r in sample_rows]
    return F.greatest(*[sq_distance(F.col("vec"), v, d) for v in vecs]) if len(vecs) > 1 else sq_distance(F.col("vec"), vecs[0], d)


def diameter_sampled(points: DataFrame, k: int, seed: int, d: int) -> DataFrame:
    """Largest distance from a sampled point to an unsampled one: within [D/2, D].

    Fails unless ``1 <= k < n``. The sample (k rows) is fixed first; then one pass over the
    unsampled points computes each one's farthest sample point.
    """
    with cached(points) as pts:
        return _diameter_sampled(pts, k, seed, d)


def _diameter_sampled(points: DataFrame, k: int, seed: int, d: int) -> DataFrame:
    sample = sample_points(points, k, seed).collect()
    if len(sample) < k:
        raise ValueError(f"sampled diameter needs more than k={k} points, found {len(sample)}")
    ids = [r["id"] for r in sample]
    rest = points.filter(~F.col("id").isin(ids))
    if k * d <= MAX_LITERAL_TERMS:
        far = _max_sq_to_set(rest, sample, d)
        agg = rest.agg(F.count(F.lit(1)).alias("_n"), F.max(far).alias("_sq"))
    else:
        # One double column per dimension: Arrow hands these to NumPy without per-row work.
        cols = rest.select(*[F.col("vec")[i].cast("double").alias(f"v{i}") for i in range(d)])
        batches = cols.mapInPandas(_batch_farthest([list(r["vec"]) for r in sample], d), "n long, sq double")
        agg = batches.agg(F.sum("n").alias("_n"), F.max("sq").alias("_sq"))
    row = agg.collect()[0]
    if row["_n"] == 0:
        raise ValueError(f"sampled diameter needs more than k={k} points, found {k}")
    return points.sparkSession.createDataFrame([(math.sqrt(float(row["_sq"])),)], "diameter double")

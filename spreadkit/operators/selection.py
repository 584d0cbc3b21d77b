"""Diverse subsets: coresets, greedy farthest-pair matching and two-round selection.

* :func:`coreset` keeps k farthest-first centers in each id group (``id mod L``); it runs
  as k distributed passes, so groups of any size work.
* :func:`greedy_matching` picks far-apart pairs from a set of any size: it first reduces all
  pairs to an exact candidate set (see :func:`farthest.matching_candidates`) and
  then picks among those.
* :func:`greedy_matching_bounded` does so per group on sets whose size the parameters bound (a
  coreset: at most L*k points per group), with one NumPy kernel per group.
* :func:`diversity_select` is the two-round composition: coreset, then matching.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from spreadkit.operators import kernels
from spreadkit.operators.centers import farthest_first
from spreadkit.operators.ordering import with_rank
from spreadkit.operators.farthest import matching_candidates
from spreadkit.operators.pairs import BLOCK_ROWS, group_pair_stats
from spreadkit.session import materialize


def _check(k: int, name: str = "k") -> int:
    if int(k) < 1:
        raise ValueError(f"{name} must be at least 1, got {k}")
    return int(k)


def coreset(points: DataFrame, d: int, k: int, L: int, group_cols: Sequence[str] = (), by: str = "id") -> DataFrame:
    """Farthest-first centers of each of L groups: ``*group, bucket, rank, id, vec``.

    ``by="id"`` groups by ``id mod L``; ``by="hash"`` groups by a hash of the id, which
    spreads ids that share a factor with L (all even ids, say) over every group.
    """
    k, L = _check(k), _check(L, "L")
    if by not in ("id", "hash"):
        raise ValueError(f"coreset grouping must be 'id' or 'hash', got {by!r}")
    key = F.col("id") if by == "id" else F.xxhash64("id")
    bucketed = points.withColumn("bucket", F.pmod(key, F.lit(L)).cast("int"))
    return farthest_first(bucketed, d, k, group_cols=[*group_cols, "bucket"])


def _matching_kernel(group_cols: list, d: int, k: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["id"].to_numpy(np.int64)
        pts = np.array([np.asarray(v, dtype=np.float64) for v in frame["vec"]]).reshape(len(ids), d)
        picked = kernels.greedy_matching(ids, pts, k)
        out = pd.DataFrame({
            "rank": np.arange(1, len(picked) + 1, dtype=np.int32),
            "id": ids[picked] if picked else np.array([], dtype=np.int64),
            "vec": [frame["vec"].iloc[p] for p in picked],
        })
        for c in group_cols:
            out[c] = frame[c].iloc[0]
        return out[[*group_cols, "rank", "id", "vec"]]

    return run


def greedy_matching_bounded(points: DataFrame, d: int, k: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Greedy matching per group on sets bounded by parameters (e.g. coreset outputs).

    Each group is matched inside one task, whose memory grows with the group's points and not
    with its pairs. For sets that grow with the data use :func:`greedy_matching`.
    """
    k = _check(k)
    group_cols = list(group_cols)
    schema = StructType(
        [points.schema[c] for c in group_cols]
        + [StructField("rank", IntegerType()), StructField("id", LongType()), StructField("vec", ArrayType(DoubleType()))]
    )
    src = points.select(*group_cols, F.col("id").cast("long").alias("id"), F.col("vec").cast("array<double>").alias("vec"))
    grouped = src.groupBy(*group_cols) if group_cols else src.groupBy(F.lit(0).alias("_all"))
    return grouped.applyInPandas(_matching_kernel(group_cols, d, k), schema)


def greedy_matching(points: DataFrame, d: int, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Greedy farthest-pair matching over an unbounded point set: ``rank, id, vec``.

    ``k >= n`` returns every point by ascending id. Otherwise ``k // 2`` rounds each take the
    farthest pair of unpicked points (ties to the smallest lower id, then higher id), lower
    id first; odd ``k`` adds the lowest unpicked id.
    """
    k = _check(k)
    spark = points.sparkSession
    pts = points.select(F.col("id").cast("long").alias("id"), F.col("vec").cast("array<double>").alias("vec"))
    n = pts.count()
    if k >= n:
        return with_rank(pts, "id").select("rank", "id", "vec")
    rounds = k // 2
    picked: list[int] = []
    if rounds:
        # The candidate pairs are few; they are written to the checkpoint folder once so the
        # rounds below do not repeat the all-pairs pass.
        cands = materialize(matching_candidates(pts, d, rounds, block_rows))
        for _ in range(rounds):
            remaining = cands.filter(~F.col("id_a").isin(picked) & ~F.col("id_b").isin(picked)) if picked else cands
            best = remaining.orderBy(F.col("sq").desc(), "id_a", "id_b").limit(1).collect()
            picked += [best[0]["id_a"], best[0]["id_b"]]
    if k % 2 == 1:
        rest = pts.filter(~F.col("id").isin(picked)) if picked else pts
        picked.append(rest.agg(F.min("id")).collect()[0][0])
    order = spark.createDataFrame([(i + 1, pid) for i, pid in enumerate(picked)], "rank int, id bigint")
    # k rows: the picked ids are bounded by the parameter.
    return pts.join(F.broadcast(order), "id").select("rank", "id", "vec")


def diversity_select(points: DataFrame, d: int, k: int, L: int, group_cols: Sequence[str] = (), by: str = "id") -> DataFrame:
    """Two-round diverse selection: coreset of ``id mod L`` groups, then greedy matching.

    The matching sees at most ``L * k`` points per group, so it runs as one kernel per group.
    """
    core = coreset(points, d, k, L, group_cols, by)
    return greedy_matching_bounded(core.select(*group_cols, "id", "vec"), d, k, group_cols)


def selection_score(selected: DataFrame, d: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Mean distance over unordered pairs of selected points; NULL for fewer than two.

    The selection holds at most k points per group, so its pairs are reduced in one
    bounded kernel per group.
    """
    stats = group_pair_stats(selected, d, group_cols)
    score = F.when(F.col("n_pairs") > 0, F.col("sum_dist") / F.col("n_pairs")).cast("double")
    return stats.select(*group_cols, score.alias("score"))

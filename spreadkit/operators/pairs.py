"""All-pairs work over d-dimensional points, cut into block-pair tiles.

Points are hashed into ``B`` blocks of about ``block_rows`` points. Tile ``(p, q)`` with
``p <= q`` holds blocks ``p`` and ``q``; each point is copied to the ``B`` tiles of its block,
one ``groupBy`` brings each tile together and a NumPy kernel handles its ``|p| * |q|`` pairs
(``p < q``) or ``|p| * (|p| - 1) / 2`` pairs (``p = q``). Every unordered pair is seen in
exactly one tile, tiles are balanced by the hash, and a task never holds more than two
blocks. The replication is ``B`` copies per point, the least a pair-complete layout allows
with blocks of this size.

All-pairs work is inherently quadratic; the tiles make it parallel and memory-bounded, and
the kernels reduce each tile to one row (or to its candidate pairs) before anything moves. Only
:func:`pairwise_distances` returns all pairs, batch by batch.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from spreadkit.operators import kernels

# Points per block where a task holds all pairs of its tile at once.
BLOCK_ROWS = 2048
# Points per block where a tile is reduced chunk by chunk: fewer blocks mean fewer copies.
SUMMARY_BLOCK_ROWS = 16 * BLOCK_ROWS
# Pairs that a task holds at once while it lists all pairs of a tile.
PAIRS_PER_BATCH = 500_000


def _tiles(points: DataFrame, d: int, block_rows: int, n: int) -> DataFrame:
    blocks = max(1, math.ceil(n / block_rows))
    blk = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    cols = [F.col("id").cast("long").alias("id")] + [F.col("vec")[i].cast("double").alias(f"v{i}") for i in range(d)]
    flat = points.select(*cols, blk.alias("_blk"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")
    spread = flat.select("*", other)
    return spread.select(
        "*",
        F.least("_blk", "_other").alias("_tp"),
        F.greatest("_blk", "_other").alias("_tq"),
    ).drop("_other")


def _split(frame: pd.DataFrame, d: int):
    vcols = [f"v{i}" for i in range(d)]
    tp, tq = int(frame["_tp"].iloc[0]), int(frame["_tq"].iloc[0])
    left = frame[frame["_blk"] == tp]
    right = frame[frame["_blk"] == tq]
    return (
        tp == tq,
        left["id"].to_numpy(np.int64),
        left[vcols].to_numpy(np.float64),
        right["id"].to_numpy(np.int64),
        right[vcols].to_numpy(np.float64),
    )


_SUMMARY = StructType([StructField("sum_dist", DoubleType()), StructField("n_pairs", LongType())])


def _reduce_pairs(ia, pa, ib, pb, same: bool, rows_per_chunk: int = 128):
    """Pair count, sum of distances, largest squared distance and its pair between two blocks.

    Takes chunks of the first block's rows, so memory is chunk x block. With ``same`` both blocks
    are one and every unordered pair counts once. Ties go to the smallest ids.
    """
    n_pairs, total, best, pair = 0, 0.0, None, None
    for start in range(0, len(ia), rows_per_chunk):
        rows = pa[start:start + rows_per_chunk]
        skip = start if same else 0
        sq = kernels.sq_dist_block(rows, pb[skip:])
        if same:
            valid = np.arange(sq.shape[1]) > np.arange(len(rows))[:, None]
            n_pairs += int(valid.sum())
            total += float(np.sqrt(sq[valid]).sum())
            sq[~valid] = -np.inf
        else:
            n_pairs += sq.size
            total += float(np.sqrt(sq).sum())
        top = sq.max(initial=-np.inf)
        if top == -np.inf or (best is not None and top < best):
            continue
        r, c = np.nonzero(sq == top)
        a, b = ia[start + r], ib[skip + c]
        lo, hi = np.minimum(a, b), np.maximum(a, b)
        pick = np.lexsort((hi, lo))[0]
        found = (int(lo[pick]), int(hi[pick]))
        if best is None or top > best or found < pair:
            best, pair = float(top), found
    id_a, id_b = pair or (None, None)
    return {"sq": best, "id_a": id_a, "id_b": id_b, "sum_dist": total, "n_pairs": n_pairs}


def _summary_kernel(d: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        same, ia, pa, ib, pb = _split(frame, d)
        n_pairs = len(ia) * (len(ia) - 1) // 2 if same else len(ia) * len(ib)
        return pd.DataFrame([{"sum_dist": kernels.sum_of_distances(pa, pb, same), "n_pairs": n_pairs}])

    return run


def _summary_block_rows(points: DataFrame, n: int) -> int:
    """``SUMMARY_BLOCK_ROWS`` points a block unless that leaves fewer tiles than cores."""
    blocks = 2 * math.isqrt(points.sparkSession.sparkContext.defaultParallelism) + 1
    return min(SUMMARY_BLOCK_ROWS, max(BLOCK_ROWS, math.ceil(n / blocks)))


def tile_summaries(points: DataFrame, d: int, block_rows: int | None = None) -> DataFrame:
    """Per tile: sum of distances and pair count."""
    n = points.count()
    tiles = _tiles(points, d, block_rows or _summary_block_rows(points, n), n)
    return tiles.groupBy("_tp", "_tq").applyInPandas(_summary_kernel(d), _SUMMARY)


def avg_pairwise_distance(points: DataFrame, d: int, block_rows: int | None = None) -> DataFrame:
    """Mean distance over all unordered pairs of distinct ids; NULL for fewer than two points."""
    tiles = tile_summaries(points, d, block_rows)
    agg = tiles.agg(F.sum("sum_dist").alias("_s"), F.sum("n_pairs").alias("_n"))
    return agg.select(
        F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).cast("double").alias("avg_distance")
    )


_PAIRS = StructType([
    StructField("id_a", LongType()), StructField("id_b", LongType()), StructField("dist", DoubleType()),
])


def _pairs_kernel(d: int, squared: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        same, ia, pa, ib, pb = _split(pd.concat(batches), d)
        rows = max(1, PAIRS_PER_BATCH // max(1, len(ib)))
        for start in range(0, len(ia), rows):
            # In a tile of one block each row meets the later ones.
            skip = start if same else 0
            sq = kernels.sq_dist_block(pa[start:start + rows], pb[skip:])
            r, c = np.triu_indices(len(sq), k=1, m=sq.shape[1]) if same else np.indices(sq.shape).reshape(2, -1)
            a, b, found = ia[start + r], ib[skip + c], sq[r, c]
            yield pd.DataFrame({
                "id_a": np.minimum(a, b), "id_b": np.maximum(a, b), "dist": found if squared else np.sqrt(found)
            })

    return run


def pairwise_distances(points: DataFrame, d: int, block_rows: int | None = None, squared: bool = False) -> DataFrame:
    """Every unordered pair of distinct ids: ``id_a < id_b, dist``; n(n-1)/2 rows.

    With ``squared`` the column holds the squared distance instead. A tile's pairs leave its task in
    batches, so blocks can be large and points are copied to few tiles.
    """
    n = points.count()
    tiles = _tiles(points, d, block_rows or _summary_block_rows(points, n), n)
    return tiles.groupBy("_tp", "_tq").applyInPandas(_pairs_kernel(d, squared), _PAIRS)


def _cross_kernel(d: int, squared: bool):
    vcols = [f"v{i}" for i in range(d)]

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        left = frame[frame["_side"] == 0]
        right = frame[frame["_side"] == 1]
        sq = kernels.sq_dist_block(left[vcols].to_numpy(np.float64), right[vcols].to_numpy(np.float64))
        r, c = np.indices(sq.shape).reshape(2, -1)
        vals = sq[r, c]
        return pd.DataFrame({
            "id_a": left["id"].to_numpy(np.int64)[r],
            "id_b": right["id"].to_numpy(np.int64)[c],
            "dist": vals if squared else np.sqrt(vals),
        })

    return run


def cross_distances(points: DataFrame, other: DataFrame, d: int, block_rows: int = BLOCK_ROWS, squared: bool = False) -> DataFrame:
    """Every pair (a in ``points``, b in ``other``): ``id_a, id_b, dist``.

    Both sides are cut into hashed blocks; tile (i, j) brings block i of one side and block
    j of the other into one task, so every pair is formed exactly once and no task holds more
    than two blocks.
    """
    na, nb = points.count(), other.count()
    ba, bb = max(1, math.ceil(na / block_rows)), max(1, math.ceil(nb / block_rows))
    cols = [F.col("id").cast("long").alias("id")] + [F.col("vec")[i].cast("double").alias(f"v{i}") for i in range(d)]
    left = points.select(
        *cols, F.lit(0).alias("_side"),
        F.pmod(F.xxhash64("id"), F.lit(ba)).cast("int").alias("_ti"),
        F.explode(F.sequence(F.lit(0), F.lit(bb - 1))).alias("_tj"),
    )
    right = other.select(
        *cols, F.lit(1).alias("_side"),
        F.explode(F.sequence(F.lit(0), F.lit(ba - 1))).alias("_ti"),
        F.pmod(F.xxhash64("id"), F.lit(bb)).cast("int").alias("_tj"),
    )
    return left.unionByName(right).groupBy("_ti", "_tj").applyInPandas(_cross_kernel(d, squared), _PAIRS)


CANDIDATE_PAIRS = StructType([
    StructField("id_a", LongType()), StructField("id_b", LongType()), StructField("sq", DoubleType()),
])


def candidates_kernel(d: int, need: int):
    """Per tile, the longest pairs down to the one that completes ``need`` disjoint pairs."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        same, ia, pa, ib, pb = _split(frame, d)
        sq = kernels.sq_dist_block(pa, pb)
        if same:
            sq[np.tril_indices(len(ia), k=0, m=len(ib))] = -np.inf
        flat = sq.ravel()
        n_valid = int(np.count_nonzero(flat > -np.inf))
        if n_valid == 0:
            return pd.DataFrame({"id_a": np.array([], np.int64), "id_b": np.array([], np.int64), "sq": np.array([], float)})
        width = sq.shape[1]

        def pair_ids(pos):
            a, b = ia[pos // width], ib[pos % width]
            return np.minimum(a, b), np.maximum(a, b)

        # Walk the largest pairs first; only a prefix is sorted, widened until it holds
        # ``need`` disjoint pairs or covers the whole tile.
        top = min(n_valid, 64 * need)
        while True:
            head = np.argpartition(-flat, top - 1)[:top] if top < flat.size else np.arange(flat.size)
            head = head[flat[head] > -np.inf]
            lo, hi = pair_ids(head)
            order = np.lexsort((hi, lo, -flat[head]))
            used: set = set()
            found, cut = 0, None
            for j in order:
                a, b = int(lo[j]), int(hi[j])
                if a in used or b in used:
                    continue
                used.update((a, b))
                found += 1
                if found >= need:
                    cut = flat[head[j]]
                    break
            if cut is not None or top >= n_valid:
                break
            top = min(n_valid, top * 4)
        kept = flat >= cut if cut is not None else flat > -np.inf
        keep = np.nonzero(kept)[0]
        lo, hi = pair_ids(keep)
        return pd.DataFrame({"id_a": lo, "id_b": hi, "sq": flat[keep]})

    return run


_GROUP_STATS_FIELDS = [
    StructField("n_points", LongType()),
    StructField("sq", DoubleType()),
    StructField("id_a", LongType()),
    StructField("id_b", LongType()),
    StructField("sum_dist", DoubleType()),
    StructField("n_pairs", LongType()),
]


def _group_stats_kernel(group_cols: list, d: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["id"].to_numpy(np.int64)
        pts = np.array([np.asarray(v, dtype=np.float64) for v in frame["vec"]]).reshape(len(ids), d)
        out = pd.DataFrame([{"n_points": len(ids), **_reduce_pairs(ids, pts, ids, pts, same=True)}])
        for col in group_cols:
            out[col] = frame[col].iloc[0]
        return out[[*group_cols, *[f.name for f in _GROUP_STATS_FIELDS]]]

    return run


def group_pair_stats(points: DataFrame, d: int, group_cols=()) -> DataFrame:
    """Pair statistics inside each group of a *bounded* size (hull vertices, k picked points).

    One row per group: ``n_points``, the largest squared distance with its pair
    (``id_a < id_b``, ties to the smallest ids), the sum of distances and the pair count.
    The caller guarantees the group size is bounded by its parameters.
    """
    group_cols = list(group_cols)
    schema = StructType([points.schema[c] for c in group_cols] + _GROUP_STATS_FIELDS)
    src = points.select(*group_cols, F.col("id").cast("long").alias("id"), F.col("vec").cast("array<double>").alias("vec"))
    grouped = src.groupBy(*group_cols) if group_cols else src.groupBy(F.lit(0).alias("_all"))
    return grouped.applyInPandas(_group_stats_kernel(group_cols, d), schema)

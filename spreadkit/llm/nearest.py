"""Approximate nearest neighbours by stable projections and kd-trees.

Vectors are projected to a few dimensions with Gaussian weights. A squared projected distance, divided
by the squared true one, then follows a chi-square distribution. A search takes neighbours in order
of projected distance and verifies them by their true distance. It stops when a vector as near as
the worst one held would have come up by now with probability ``sure``.

A kd-tree over a sample of projected vectors deals all vectors into cells. Each query first searches
the cell that it lies in. The distance it found there and the same test rule out most cells at once,
where the data allow it. The others are searched in blocks of vectors by blocks of queries, each with its own kd-tree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from spreadkit.llm.components import written
from spreadkit.llm.joins import salted_join

# Projected dimensions; even, which gives the distribution a closed form.
DIMENSIONS = 8
SURE = 0.97
SEED = 11
# The upper kd-tree is fitted to this many vectors at most; all vectors are then dealt by it.
SAMPLE_VECTORS = 20_000
SAMPLE_PER_CELL = 16
# Vectors, and queries, that one task holds.
BLOCK_VECTORS = 50_000
BLOCK_QUERIES = 10_000
LEAF_VECTORS = 256

FOUND = "key string, dist double, ids array<bigint>"
VISITS = "key string, embedding array<double>, bound double, length int, cell int, home int"
PLACE = ["length", "cell", "part"]


def chi_square_quantile(sure: float, dims: int) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with probability ``sure``."""
    low, high = 0.0, 1000.0 + 10 * dims
    for _ in range(100):
        middle = (low + high) / 2
        terms = [math.exp(-middle / 2 + i * math.log(middle / 2) - math.lgamma(i + 1)) for i in range(dims // 2)]
        low, high = (middle, high) if 1 - sum(terms) < sure else (low, middle)
    return high


def projection(length: int) -> np.ndarray:
    """Gaussian weights for vectors of a length, the same in every task."""
    return np.random.default_rng([SEED, length]).normal(size=(length, DIMENSIONS))


@dataclass
class KdTree:
    """Boxes of a kd-tree's leaves, and the splits that lead to them.

    Node ``i`` splits ``axis[i]`` at ``at[i]`` and has the children ``2 i + 1`` and ``2 i + 2``.
    """

    axis: np.ndarray
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "KdTree":
        """Halve the points ``depth`` times, each time across their widest axis."""
        inner = 2**depth - 1
        axis, at = np.zeros(inner, np.int64), np.zeros(inner)
        low = np.full((2 * inner + 1, points.shape[1]), -np.inf)
        high = -low
        members = {0: np.arange(len(points))}
        for node in range(inner):
            rows = members.pop(node)
            own = points[rows]
            if len(own):
                axis[node] = np.ptp(own, axis=0).argmax()
                at[node] = np.median(own[:, axis[node]])
            right = own[:, axis[node]] > at[node]
            for child, side in ((2 * node + 1, ~right), (2 * node + 2, right)):
                low[child], high[child] = low[node], high[node]
                members[child] = rows[side]
            high[2 * node + 1, axis[node]] = low[2 * node + 2, axis[node]] = at[node]
        return cls(axis, at, low[inner:], high[inner:])

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        while len(points) and node[0] < len(self.axis):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.at[node])
        return node - len(self.axis)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance of a point to every leaf's box."""
        outside = np.maximum(np.maximum(self.low - point, point - self.high), 0.0)
        return (outside * outside).sum(axis=1)


class Block:
    """Vectors of equal length, ready to be searched."""

    def __init__(self, points: np.ndarray, first_ids: np.ndarray):
        self.points, self.first_ids = points, first_ids
        self.norms = (points * points).sum(axis=1)
        self.flat = points @ projection(points.shape[1])
        self.tree = KdTree.fit(self.flat, math.ceil(math.log2(max(1, len(points) / LEAF_VECTORS))))
        leaf = self.tree.leaf(self.flat)
        self.order = np.argsort(leaf, kind="stable")
        self.cuts = np.searchsorted(leaf[self.order], np.arange(len(self.tree.low) + 1))

    def _verified(self, rows: np.ndarray, vector: np.ndarray, worst: float) -> tuple[np.ndarray, np.ndarray]:
        """Those rows within the distance ``worst``, with their true distances."""
        if worst < np.inf:
            # Leave out what is too far even with the rounding errors of this shorter way.
            norms = self.norms[rows] + vector @ vector
            rows = rows[norms * (1 - 1e-9) - 2 * (self.points[rows] @ vector) <= worst * worst]
        gaps = self.points[rows] - vector
        true = np.sqrt((gaps * gaps).sum(axis=1))
        return rows[true <= worst], true[true <= worst]

    def search(self, vector: np.ndarray, n: int, worst: float, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """The ``n`` nearest rows found within ``worst``, and their distances; ties go to the smaller id.

        Leaves are taken in order of projected distance, ever more at a time. ``reach`` is the
        chi-square value at which to stop.
        """
        at = vector @ projection(len(vector))
        boxes = self.tree.distances(at)
        leaves = np.argsort(boxes, kind="stable")
        best, dist = np.empty(0, np.int64), np.empty(0)
        start, size = 0, 1
        while start < len(leaves) and boxes[leaves[start]] <= reach * worst * worst:
            part = leaves[start:start + size]
            rows = np.concatenate([self.order[self.cuts[leaf]:self.cuts[leaf + 1]] for leaf in part])
            gaps = self.flat[rows] - at
            rows, true = self._verified(rows[(gaps * gaps).sum(axis=1) <= reach * worst * worst], vector, worst)
            best, dist = np.concatenate([best, rows]), np.concatenate([dist, true])
            kept = np.lexsort((self.first_ids[best], dist))[:n]
            best, dist = best[kept], dist[kept]
            if len(best) == n:
                worst = min(worst, float(dist[-1]))
            start, size = start + size, 2 * size
        return best, dist


def _usable(vectors: DataFrame, name: str) -> DataFrame:
    """Rows that can be compared, with a key of their vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias(name), F.col("embedding").cast("array<double>"))
    key = F.concat_ws(":", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    return rows.where(F.col(name).isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).withColumn("key", key)


def _fitted_trees(distinct: DataFrame) -> dict[int, KdTree]:
    """An upper kd-tree for each length of vectors, fitted to a bounded sample."""
    n = distinct.count()
    cells = max(n / BLOCK_VECTORS, min(n / LEAF_VECTORS, distinct.sparkSession.sparkContext.defaultParallelism))
    drawn = distinct.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_VECTORS).select("embedding").toArrow()["embedding"]
    by_length: dict[int, list] = {}
    for vector in drawn:
        by_length.setdefault(len(vector), []).append(vector.values.to_numpy())
    return {
        length: KdTree.fit(
            np.stack(sample) @ projection(length),
            math.ceil(math.log2(max(1.0, min(cells * len(sample) / len(drawn), len(sample) / SAMPLE_PER_CELL)))),
        )
        for length, sample in by_length.items()
    }


def _searched(dealt: DataFrame, visits: DataFrame, n: int, reach: float) -> DataFrame:
    """The ``n`` nearest vectors of every part of a cell for each query that visits it."""
    slices = visits.groupBy(*PLACE).agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("slices"))
    asked = visits.join(slices, PLACE).select(
        *PLACE, F.pmod(F.xxhash64("key"), "slices").cast("int").alias("slice"), "key", "embedding", "bound",
        F.lit(None).cast("array<bigint>").alias("ids"),
    )
    held = dealt.join(slices, PLACE).select(
        *PLACE, F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.lit(None).cast("string").alias("key"),
        "embedding", F.lit(None).cast("double").alias("bound"), "ids",
    )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["key"].isna()
        ids = rows.loc[own, "ids"].to_numpy()
        out = []
        if len(ids):
            block = Block(np.stack(rows.loc[own, "embedding"].to_numpy()), np.array([i[0] for i in ids]))
            for key, vector, bound in rows.loc[~own, ["key", "embedding", "bound"]].itertuples(index=False):
                best, dist = block.search(vector, n, bound, reach)
                out += [(key, d, ids[row]) for row, d in zip(best.tolist(), dist.tolist())]
        return pd.DataFrame(out, columns=["key", "dist", "ids"])

    return held.unionByName(asked).groupBy(*PLACE, "slice").applyInPandas(search, FOUND)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, sure: float = SURE) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both ``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance. Each true
    neighbour is found with a probability of at least about ``sure``; distances are exact. A vector with the
    query's own id is no candidate, and ties go to the smaller id. Fewer candidates than ``k`` give fewer rows.

    Only vectors of equal length are compared. Those without an id, and those that are null, empty or
    zero or hold null, NaN or infinite components, take no part. Repeated rows count once. Empty
    tables give no rows. Other columns are ignored.
    """
    reach = chi_square_quantile(sure, DIMENSIONS)
    # One more than k, as a query may find itself. Equal vectors are searched once.
    n = k + 1
    by_id = F.dense_rank().over(Window.partitionBy("key").orderBy("vec_id"))
    rows = _usable(vectors, "vec_id").withColumn("place", by_id).where(F.col("place") <= n)
    distinct = written(
        rows.groupBy("key").agg(F.first("embedding").alias("embedding"), F.sort_array(F.collect_set("vec_id")).alias("ids")),
        "distinct-vectors",
    )
    trees = distinct.sparkSession.sparkContext.broadcast(_fitted_trees(distinct))

    @pandas_udf("int")
    def cell(embeddings: pd.Series) -> pd.Series:
        out = pd.Series(0, embeddings.index)
        for length, part in embeddings.groupby(embeddings.map(len)):
            if length in trees.value:
                out[part.index] = trees.value[length].leaf(np.stack(part.to_numpy()) @ projection(length))
        return out

    def near_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """All cells that may hold a vector nearer than the query's bound."""
        for batch in batches:
            out = []
            for key, vector, bound, length, home in batch.itertuples(index=False):
                boxes = np.zeros(1)
                if length in trees.value:
                    boxes = trees.value[length].distances(vector @ projection(length))
                near = np.flatnonzero(boxes <= reach * bound * bound)
                out += [(key, vector, bound, length, c, home) for c in near.tolist()]
            yield pd.DataFrame(out, columns=["key", "embedding", "bound", "length", "cell", "home"])

    def placed(df: DataFrame) -> DataFrame:
        return df.withColumns({"length": F.size("embedding"), "cell": cell("embedding")})

    dealt = written(placed(distinct), "dealt-vectors")
    parts = dealt.groupBy("length", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("key"), "parts").cast("int").alias("part")
    dealt = dealt.join(parts, ["length", "cell"]).select(*PLACE[:2], part, "embedding", "ids")

    asked = _usable(queries, "query_id")
    one_each = asked.groupBy("key").agg(F.first("embedding").alias("embedding"))
    one_each = written(placed(one_each).join(parts, ["length", "cell"], "left").select(
        "key", "embedding", "length", "cell", F.coalesce(part, F.lit(0)).alias("part")
    ), "distinct-queries")
    first = written(_searched(dealt, one_each.withColumn("bound", F.lit(float("inf"))), n, reach), "found-at-home")
    bounds = first.groupBy("key").agg(F.when(F.count(F.lit(1)) == n, F.max("dist")).alias("bound"))
    bounded = one_each.join(bounds, "key", "left").select(
        "key", "embedding", F.coalesce("bound", F.lit(float("inf"))).alias("bound"), "length", F.col("cell").alias("home")
    )
    visits = bounded.mapInPandas(near_cells, VISITS)
    visits = visits.join(parts, ["length", "cell"]).withColumn("own", part).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    ).where("cell <> home OR part <> own")
    found = first.unionByName(_searched(dealt, visits.select(*PLACE, "key", "embedding", "bound"), n, reach))

    by_distance = F.row_number().over(Window.partitionBy("key").orderBy("dist", F.col("ids")[0]))
    hits = found.withColumn("place", by_distance).where(F.col("place") <= n).select(
        "key", F.explode(F.transform("ids", lambda i: F.struct(F.col("dist"), i.alias("vec_id")))).alias("hit")
    )
    hits = hits.groupBy("key").agg(F.slice(F.sort_array(F.collect_list("hit")), 1, n).alias("hits"))
    others = F.filter("hits", lambda h: h["vec_id"] != F.col("query_id"))
    return salted_join(asked.select("query_id", "key").distinct(), hits, "key", by="query_id").select(
        "query_id", F.posexplode(F.slice(others, 1, k)).alias("place", "hit")
    ).select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", F.col("hit.dist").alias("score"))

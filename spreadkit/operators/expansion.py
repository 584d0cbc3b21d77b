"""Choosing further places where points lie farthest from the existing ones.

The farthest-first traversal of :mod:`spreadkit.operators.centers`, started from a table of places
that exist already. Every point carries its nearest place and the distance to it. A pass folds in the
newest site and picks the point that is then farthest from all places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadkit.functions.columns import distance
from spreadkit.operators.centers import CHECKPOINT_EVERY
from spreadkit.operators.ordering import cached
from spreadkit.session import materialize

SITES = "rank int, id bigint, vec array<double>, dist double, n_points bigint"


def expansion_sites(points: DataFrame, d: int, k: int) -> DataFrame:
    """Up to ``k`` sites for ``points`` (``id, vec, dist``), where ``dist`` leads to the nearest existing place.

    A null ``dist`` means that no place exists yet. Returns ``rank``, the chosen point's ``id`` and ``vec``,
    ``dist``, how far it was from every place when it was chosen (null for the first site of all), and
    ``n_points`` that are nearest to the site in the end. Ties go to the lowest id when choosing, and to
    existing places, then earlier sites, when counting. Choosing stops early once every point has a
    place at distance 0.
    """
    if int(k) < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    start = points.select(
        F.col("id").cast("long").alias("id"), F.col("vec").cast("array<double>").alias("vec"),
        F.struct(F.coalesce("dist", F.lit(float("inf"))).alias("dist"), F.lit(0).alias("site")).alias("near"),
    )
    with cached(start) as state:
        sites = []
        for rank in range(1, int(k) + 1):
            order = F.struct("near.dist", (-F.col("id")).alias("neg_id"), "id", "vec")
            best = state.where("near.dist > 0").agg(F.max(order).alias("b")).head()["b"]
            if best is None:
                break
            sites.append((rank, best["id"], list(best["vec"]), best["dist"]))
            newest = F.struct(distance(F.col("vec"), sites[-1][2], d).alias("dist"), F.lit(rank).alias("site"))
            state = state.withColumn("near", F.least("near", newest))
            if rank % CHECKPOINT_EVERY == 0:
                state = materialize(state)
        served = {r["site"]: r["n"] for r in state.groupBy("near.site").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(rank, i, vec, None if dist == float("inf") else dist, served.get(rank, 0)) for rank, i, vec, dist in sites]
    return points.sparkSession.createDataFrame(rows, SITES)

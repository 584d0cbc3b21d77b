"""Traversal and matching give the brute-force picks for many groups, hot groups and large k."""

import numpy as np
from pyspark.sql import functions as F

from spreadkit.operators import centers as K
from spreadkit.operators import kernels, ordering
from spreadkit.operators import selection as SEL
from spreadkit.plans import vectors
from tests import brute


def _groups(points, column):
    found = {}
    for r in points.collect():
        found.setdefault(r[column], {})[r["id"]] = list(r["vec"])
    return found


def _picks(df, column):
    found = {}
    for r in sorted(df.collect(), key=lambda r: r["rank"]):
        found.setdefault(r[column], []).append(r["id"])
    return found


def _matching(ids, pts, k):
    """Greedy matching with the whole distance matrix."""
    sq = np.zeros((len(ids), len(ids)))
    for j in range(pts.shape[1]):
        sq += (pts[:, j][:, None] - pts[:, j]) ** 2
    sq[np.tril_indices(len(ids))] = -1.0
    picked = []
    for _ in range(k // 2):
        a, b = np.unravel_index(np.argmax(sq), sq.shape)
        picked += [int(ids[a]), int(ids[b])]
        sq[[a, b]] = sq[:, [a, b]] = -1.0
    return picked


def test_seeded_groups_with_checkpoints_and_salted_join(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(K, "CHECKPOINT_EVERY", 2)
    # One hot group, small ones and one without a name.
    group = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 != 0, (F.col("id") % 5).cast("string"))
    pts = vectors.points(spark, sf_dir).withColumn("g", group)
    members = _groups(pts, "g")
    want = {g: brute.k_center(m, 5) for g, m in members.items()}
    assert None in want
    assert _picks(K.farthest_first(pts, 16, 5, group_cols=["g"]), "g") == want
    monkeypatch.setattr(K, "MAX_BROADCAST_COORDINATES", 0)
    assert _picks(K.farthest_first(pts, 16, 5, group_cols=["g"]), "g") == want
    named = pts.where("g IS NOT NULL")
    firsts = named.groupBy("g").agg(F.max("id").alias("id"))
    want = {g: brute.k_center(m, 4, first=max(m)) for g, m in members.items() if g is not None}
    assert _picks(K.farthest_first(named, 16, 4, group_cols=["g"], first_ids=firsts), "g") == want


def test_diverse_selection_from_a_large_coreset(spark):
    rng = np.random.default_rng(5)
    pts = rng.integers(-50, 50, (2600, 2)).astype(float)
    ids = np.arange(len(pts))
    df = spark.createDataFrame([(int(i), [float(x) for x in p]) for i, p in zip(ids, pts)], "id bigint, vec array<double>")
    # Every group has at most four points, so the coreset keeps them all.
    want = _matching(ids, pts, 4)
    assert [r["id"] for r in sorted(SEL.diversity_select(df, 2, 4, 650).collect(), key=lambda r: r["rank"])] == want
    grouped = SEL.diversity_select(df.withColumn("g", F.lit("all")), 2, 4, 650, group_cols=["g"])
    assert _picks(grouped, "g") == {"all": want}
    many = kernels.greedy_matching(ids, pts, 64)
    assert [int(ids[p]) for p in many] == _matching(ids, pts, 64)


def test_rank_of_an_empty_table(spark):
    assert ordering.with_rank(spark.createDataFrame([], "class string, n bigint"), "class").count() == 0

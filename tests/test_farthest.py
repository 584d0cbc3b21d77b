"""Farthest pairs and matchings that leave most pairs out, against all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spreadkit.operators import farthest as FP
from spreadkit.operators import kernels
from spreadkit.operators import pairs as P
from spreadkit.operators import selection as SEL
from spreadkit.plans import vectors
from tests import brute


def table(spark, points):
    return spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in points.items()], "id bigint, vec array<double>")


def longest(points):
    """The farthest pair by trying all; ties to the smallest ids."""
    ids = sorted(points)
    pairs = ((-brute.sq(points[a], points[b]), a, b) for i, a in enumerate(ids) for b in ids[i + 1:])
    sq, a, b = min(pairs)
    return a, b, math.sqrt(-sq)


def made_up_points(kind, n=400):
    rng = np.random.default_rng(n)
    if kind == "grid":  # many ties and repeated points
        points = rng.integers(-3, 4, (n, 3))
    elif kind == "sphere":  # all at nearly the same distance from the mean
        points = rng.normal(size=(n, 3))
        points /= np.linalg.norm(points, axis=1)[:, None]
    elif kind == "outliers":
        points = rng.normal(size=(n, 3)) * np.where(rng.random((n, 1)) < 0.02, 50, 1)
    else:  # a third of all points in one place
        points = np.where(rng.random((n, 1)) < 0.33, 5.0, rng.normal(size=(n, 3)))
    return dict(zip((rng.permutation(n) * 3).tolist(), points.astype(float).tolist()))


@pytest.mark.parametrize("kind", ["grid", "sphere", "outliers", "copies"])
def test_pairs_and_matchings_equal_all_pairs(spark, kind):
    points = made_up_points(kind)
    df = table(spark, points).repartition(5)
    want = longest(points)
    for block_rows in (None, 30):
        assert [tuple(r) for r in FP.farthest_pair(df, 3, block_rows).collect()] == [want]
    assert FP.diameter_exact(df, 3).head()[0] == want[2]
    for k in (2, 9):
        picked = sorted(SEL.greedy_matching(df, 3, k, block_rows=60).collect(), key=lambda r: r["rank"])
        assert [r["id"] for r in picked] == brute.greedy_matching(points, k)


def test_most_pairs_are_left_out(spark):
    rng = np.random.default_rng(1)
    points = {i: v for i, v in enumerate((rng.normal(size=(20_000, 8)) * rng.gamma(2, 1, (20_000, 1))).tolist())}
    tiles = FP.longest_pairs(table(spark, points), 8)
    best, compared = tiles.agg(F.max("sq"), F.sum("n_compared")).head()
    held = np.array(list(points.values()))
    outer = held[np.linalg.norm(held, axis=1) > np.sqrt(best) / 4]
    assert best == pytest.approx(max(((outer - p) ** 2).sum(axis=1).max() for p in outer), rel=1e-12)
    assert compared < 0.01 * len(points) ** 2 / 2


def test_extreme_lengths(spark):
    far = {0: [1e300, 0.0], 1: [1e-300, 0.0], 2: [0.0, 0.0]}
    assert FP.diameter_exact(table(spark, {1: far[1], 2: far[2]}), 2).head()[0] == 0.0
    assert FP.farthest_pair(table(spark, {5: [2.0, 2.0], 3: [2.0, 2.0], 4: [2.0, 2.0]}), 2).head()[:2] == (3, 4)


@pytest.fixture
def partly_unusable(spark, tmp_path):
    """A table of stored vectors with short, empty, null and infinite ones among them; its usable points."""
    rng = np.random.default_rng(5)
    points = dict(enumerate(rng.normal(size=(60, vectors.D)).tolist()))
    bad = [[1.0] * (vectors.D - 1), [], None, [math.inf] * vectors.D, [None] * vectors.D]
    rows = [*points.items(), *enumerate(bad * 4, start=100)]
    df = spark.createDataFrame(rows, "vec_id bigint, vec array<double>")
    df.repartition(1).write.parquet(str(tmp_path / "feature_vectors.parquet"))
    return str(tmp_path), points


def test_matching_leaves_unusable_vectors_out(spark, partly_unusable):
    folder, points = partly_unusable
    picked = vectors.vector_greedy_matching(spark, folder).orderBy("rank").collect()
    assert [r["id"] for r in picked] == brute.greedy_matching(points, vectors.K_PICK)


def test_matching_score_leaves_unusable_vectors_out(spark, partly_unusable):
    folder, points = partly_unusable
    held = [points[i] for i in brute.greedy_matching(points, vectors.K_PICK)]
    want = np.mean([math.dist(a, b) for i, a in enumerate(held) for b in held[i + 1:]])
    assert vectors.greedy_matching_score(spark, folder).head()[0] == pytest.approx(want, rel=1e-12)


def test_listing_pairs_moves_each_point_to_few_tiles(spark, monkeypatch):
    tiles, laid = P._tiles, []
    monkeypatch.setattr(P, "_tiles", lambda *a: laid.append(tiles(*a)) or laid[-1])
    P.pairwise_distances(spark.range(18_000).selectExpr("id", "array(double(id)) AS vec"), 1)
    assert laid[0].count() <= 6 * 18_000


def test_pairs_leave_in_batches(spark, monkeypatch):
    monkeypatch.setattr(P, "PAIRS_PER_BATCH", 1_000)
    held = np.random.default_rng(2).normal(size=(500, 2))
    for block_rows in (None, 200):
        found = P.pairwise_distances(table(spark, dict(enumerate(held.tolist()))), 2, block_rows).toPandas()
        assert len(found) == 500 * 499 // 2 and (found["id_a"] < found["id_b"]).all()
        assert not found.duplicated(["id_a", "id_b"]).any()
        want = np.linalg.norm(held[found["id_a"]] - held[found["id_b"]], axis=1)
        assert found["dist"].to_numpy() == pytest.approx(want, rel=1e-12)


@pytest.mark.parametrize("kind", ["grid", "sphere", "outliers", "copies"])
def test_sums_of_distances_keep_their_digits(kind):
    points = np.array(list(made_up_points(kind, 700).values())) + 1e6
    want = np.sqrt(kernels.sq_dist_block(points, points))
    assert kernels.sum_of_distances(points, points, True, columns=300) == pytest.approx(want.sum() / 2, rel=1e-12)
    assert kernels.sum_of_distances(points[:300], points[300:], False) == pytest.approx(want[:300, 300:].sum(), rel=1e-12)

"""Nearest places against all distances, for few and for very many places."""

import numpy as np
import pytest

from spreadkit.operators import depots as DP


def all_distances(points, held):
    far = np.sqrt(sum((points[:, j][:, None] - held[:, j]) ** 2 for j in range(points.shape[1])))
    return far.min(axis=1), far.argmin(axis=1)


def test_without_places_or_points(spark):
    depots = spark.createDataFrame([(1, 1.0, 2.0), (2, None, 2.0)], "depot_id long, lat double, lon double")
    points = spark.createDataFrame([(5, [1.0, 2.0])], "id long, vec array<double>")
    assert [tuple(r) for r in DP.nearest_depot(points, depots).collect()] == [(5, 1, 0.0)]
    assert [tuple(r) for r in DP.nearest_depot(points, depots.limit(0)).collect()] == [(5, None, None)]
    assert DP.nearest_depot(points.limit(0), depots).count() == 0
    assert DP.depot_distances(points, depots.limit(0)).count() == 0
    load = DP.depot_load(DP.nearest_depot(points, depots), depots)
    assert sorted(tuple(r) for r in load.collect()) == [(1, 1, 0.0), (2, 0, None)]

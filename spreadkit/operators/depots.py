"""Pickup points against dispatch depots, of which there may be any number.

The points stay where they are; every task gets the depots (see :mod:`spreadkit.operators.places`).
Distances are planar, in degrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadkit.operators.places import nearest_place, place_distances


def depot_places(depots: DataFrame) -> DataFrame:
    """Depots with a location, as ``depot_id, vec``."""
    return depots.where("lat IS NOT NULL AND lon IS NOT NULL").select("depot_id", F.array("lat", "lon").alias("vec"))


def depot_distances(points: DataFrame, depots: DataFrame) -> DataFrame:
    """Every (point, depot) pair: ``id, depot_id, dist``."""
    return place_distances(points, depot_places(depots), 2, order="depot_id").withColumnRenamed("label", "depot_id")


def nearest_depot(points: DataFrame, depots: DataFrame, keep: tuple = ()) -> DataFrame:
    """Each point's nearest depot (ties to the smallest depot_id): ``id, depot_id, dist`` (plus ``keep``)."""
    return nearest_place(points, depot_places(depots), 2, order="depot_id", keep=keep).withColumnRenamed("label", "depot_id")


def depot_load(nearest: DataFrame, depots: DataFrame) -> DataFrame:
    """Per depot (all of them): points it is nearest to and the farthest such distance."""
    load = nearest.groupBy("depot_id").agg(F.count(F.lit(1)).alias("n"), F.max("dist").alias("max_dist"))
    return depots.select("depot_id").join(load, "depot_id", "left").select(
        "depot_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "max_dist"
    )

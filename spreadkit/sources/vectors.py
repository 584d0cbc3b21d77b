"""Stored feature vectors: which rows are usable points, and why the others are not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _reject_reason(vec: Column, d: int) -> Column:
    has_null = F.exists(vec, lambda x: x.isNull())
    not_finite = F.exists(vec, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (
        F.when(vec.isNull(), F.lit("null"))
        .when(F.size(vec) != d, F.lit("length"))
        .when(has_null, F.lit("null_element"))
        .when(not_finite, F.lit("not_finite"))
    )


def feature_points(feature_vectors: DataFrame, d: int = 16, keep: tuple = ()) -> DataFrame:
    """Usable points ``(id, vec)``: exactly ``d`` non-null finite elements; id is ``vec_id``."""
    return feature_vectors.filter(_reject_reason(F.col("vec"), d).isNull()).select(
        F.col("vec_id").alias("id"), F.col("vec").cast("array<double>").alias("vec"), *keep
    )


def feature_vector_rejects(feature_vectors: DataFrame, d: int = 16) -> DataFrame:
    """Rows that are not usable points: ``(vec_id, reason)``, the first reason that applies."""
    return (
        feature_vectors.select("vec_id", _reject_reason(F.col("vec"), d).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )

"""Distance, seeded-order and date expressions.

Distances are written out dimension by dimension: ``(a[0]-b[0])*(a[0]-b[0]) + ...`` summed
left to right in double precision. An unrolled sum stays inside whole-stage code generation
and is several times faster than a higher-order ``aggregate(zip_with(...))``; it also fixes
the summation order, so every operator agrees bit for bit on the same pair.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _coord(v, i: int) -> Column:
    if isinstance(v, Column):
        # Null beyond the end: Spark may evaluate a distance before a filter has dropped short vectors.
        return F.get(v, F.lit(i)).cast("double")
    return F.lit(float(v[i]))


def sq_distance(a, b, d: int) -> Column:
    """Squared Euclidean distance of two ``d``-vectors (array columns or Python sequences)."""
    terms = []
    for i in range(d):
        diff = _coord(a, i) - _coord(b, i)
        terms.append(diff * diff)
    return reduce(lambda x, y: x + y, terms)


def distance(a, b, d: int) -> Column:
    """Euclidean distance: the square root of :func:`sq_distance`."""
    return F.sqrt(sq_distance(a, b, d))


def md5_order_key(seed: int, id_col: Column) -> Column:
    """Seeded uniform order: lowercase hex MD5 of ``'<seed>:<id>'``; ties broken by id."""
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), id_col.cast("string")))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def vector_columns(vec: Column, d: int, prefix: str = "v") -> Sequence[Column]:
    """Split a vector into ``d`` double columns ``v0..v{d-1}`` for columnar kernels."""
    return [vec[i].cast("double").alias(f"{prefix}{i}") for i in range(d)]

"""Ordered positions and top-1 picks without funnelling rows through one task."""

from __future__ import annotations

import math
from contextlib import contextmanager
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per range bucket when numbering a sorted table.
ROWS_PER_BUCKET = 1_000_000
# Sampled keys per bucket used to place the bucket bounds.
SAMPLES_PER_BUCKET = 20


def with_rank(df: DataFrame, key: str, name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in ascending order of the unique column ``key``.

    ``row_number()`` over an unpartitioned window puts every row into one task. Instead the
    key range is cut into buckets, one per core or of about ``ROWS_PER_BUCKET`` rows, by bounds
    drawn from a sample and fixed as literals; a small per-bucket count gives each bucket's
    offset, and the row number inside its bucket completes the position.
    """
    n = df.count()
    buckets = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_BUCKET))
    fraction = min(1.0, SAMPLES_PER_BUCKET * buckets / max(n, 1))
    sample = sorted(r[0] for r in df.select(key).sample(fraction=fraction, seed=17).collect())
    step = len(sample) / buckets
    bounds = sorted({sample[int(i * step)] for i in range(1, buckets)}) if sample else []
    bound_arr = F.array(*[F.lit(b) for b in bounds])
    bucket = F.size(F.filter(bound_arr, lambda b: b <= F.col(key))) if bounds else F.lit(0)
    bucketed = df.withColumn("_bucket", bucket)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_offset")
    )
    # One row per bucket, and the bucket count is bounded by the sample above.
    ranked = bucketed.join(F.broadcast(offsets), "_bucket")
    pos = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    return ranked.select((F.col("_offset") + pos).cast("int").alias(name), *df.columns)


@contextmanager
def cached(df: DataFrame):
    """Keep ``df`` in memory (spilling to disk) for several passes; release it afterwards.

    A frame that is already cached is used as it is and left cached.
    """
    if df.is_cached:
        yield df
        return
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def top_one(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row in ``order``; a per-partition top-1 followed by one small merge."""
    return df.orderBy(*order).limit(1)

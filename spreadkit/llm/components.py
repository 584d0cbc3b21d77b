"""Tables written between stages, memory of Python workers, and connected components of large graphs."""

from __future__ import annotations

from functools import wraps
from typing import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadkit.plans.storage import new_work_dir


class Scratch:
    """Tables that one run writes to the shared checkpoint folder, to be removed when they have served."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[int, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back, which cuts its lineage."""
        path = new_work_dir(self._spark, name)
        df.write.parquet(path)
        table = self._spark.read.parquet(path)
        self._paths[id(table)] = path
        return table

    def remove(self, table: DataFrame) -> None:
        """Delete a table that :meth:`write` returned. No later step may read it."""
        jvm = self._spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, which cuts its lineage."""
    return Scratch(df.sparkSession).write(df, name)


def frees_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Let a function over Arrow batches return its memory to the system when a task is done.

    Python workers stay for later tasks, and Arrow would keep the room of the largest batches.
    """

    @wraps(work)
    def freeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return freeing


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (columns ``a``, ``b``).

    Returns ``node`` and ``component``. Each round ties every node's larger neighbours, then its
    smaller ones, to the smallest node around it, until all links point at their component. A
    round adds no links, and a node with many neighbours is first reduced to one minimum.
    Links with a null are left out.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    scratch = Scratch(links.sparkSession)
    edges = scratch.write(edges.distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        # Larger neighbours point at the smallest node around.
        up = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        # Then smaller neighbours do, and the node itself.
        lowest = up.groupBy("u").agg(F.min("v").alias("low"))
        down = up.join(lowest, "u")
        older, edges = edges, scratch.write(
            down.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(lowest.select("u", F.col("low").alias("v"))).distinct(),
            "links",
        )
        scratch.remove(older)
        now = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).head()
        if now == before:
            break
        before = now
    pairs = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.unionByName(roots)

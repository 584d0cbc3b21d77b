"""Diverse feature vectors from a stream of files, with a few vectors per file as the only state.

Each file leaves its ``k`` farthest-first centers, which depend on that file alone. The picks are a greedy
matching of all centers kept so far. So neither the order of arrival nor the size of batches matters,
late files included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadkit.operators.centers import farthest_first
from spreadkit.operators.selection import greedy_matching
from spreadkit.plans import storage
from spreadkit.sources.points import read_points
from spreadkit.streaming.landing import read_landing

KEPT = "id bigint, vec array<double>"


def start_diversity(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, trigger: dict | None = None, k: int = 8, d: int = 8
) -> StreamingQuery:
    """Keep ``k`` mutually distant ``d``-dimensional points current while files land.

    All lines of a path must arrive in one batch. Each batch writes its files' centers to
    ``out_dir/kept/batch=<id>``, replacing a failed attempt, and the picks (``rank, id, vec``) over all kept
    points as version ``<id>`` of ``out_dir/picks``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        points = read_points(batch, d, keep=("path",))
        centers = farthest_first(points, d, k, group_cols=["path"]).select("id", "vec")
        centers.write.mode("overwrite").parquet(f"{out_dir}/kept/batch={batch_id}")
        kept = spark.read.schema(f"{KEPT}, batch bigint").parquet(f"{out_dir}/kept").where(F.col("batch") <= batch_id)
        storage.write_version(greedy_matching(kept.select("id", "vec"), d, k), f"{out_dir}/picks", batch_id)

    writer = read_landing(spark, landing_dir).writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(write).queryName("diversity").trigger(**(trigger or {"availableNow": True})).start()

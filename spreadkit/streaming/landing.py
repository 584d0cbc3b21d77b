"""Structured Streaming jobs over a landing folder.

Landing files hold line rows (``line_id, path, landed_at, line``), one file or more per
landed source file; the class-count streams also read raw text files (``fmt="text"``). The file source tracks which files were processed in the query's
checkpoint, and every sink here writes through ``foreachBatch`` to a location named by the
batch id, replacing any earlier attempt at the same batch. A restart from the checkpoint
therefore neither loses nor repeats a file, whatever trigger the caller uses.

* :func:`start_class_counts` - running class counts (a stateful aggregate).
* :func:`start_top_class` - the current leading class after each batch.
* :func:`start_point_ingest` - append parsed points and quarantined lines per batch.
* :func:`start_point_spread` - the convex hull of all points so far plus the running point
  count and exact diameter; the hull is the whole state, merged with each batch's points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadkit.operators import counting as C
from spreadkit.operators import hull as H
from spreadkit.plans import storage
from spreadkit.sources.points import judge_lines

LINE_SCHEMA = "line_id bigint, path string, landed_at timestamp, line string"


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Landing files under ``landing_dir`` as a stream of line rows.

    ``fmt="parquet"``: files of line rows (``LINE_SCHEMA``). ``fmt="text"``: raw text files,
    one row per line with only the ``line`` column (only ``\n`` ends a line).
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "text":
        return reader.option("lineSep", "\n").text(landing_dir).select(F.col("value").alias("line"))
    return reader.schema(LINE_SCHEMA).parquet(landing_dir)


def _start(df: DataFrame, fn, checkpoint_dir: str, mode: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir).foreachBatch(fn).queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_class_counts(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, trigger: dict | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Running class counts; after each batch the full count table is version ``batch_id``."""
    counts = C.class_counts(C.tokenize_classes(read_landing(spark, landing_dir, fmt=fmt).select("line"), line_id=None))

    def write(batch: DataFrame, batch_id: int) -> None:
        storage.write_version(batch, out_dir, batch_id)

    return _start(counts, write, checkpoint_dir, "complete", trigger, "class_counts")


def start_top_class(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, trigger: dict | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """The most frequent class so far (ties to the smallest class), one version per batch."""
    counts = C.class_counts(C.tokenize_classes(read_landing(spark, landing_dir, fmt=fmt).select("line"), line_id=None))

    def write(batch: DataFrame, batch_id: int) -> None:
        storage.write_version(C.most_frequent_class(batch), out_dir, batch_id)

    return _start(counts, write, checkpoint_dir, "complete", trigger, "top_class")


def start_point_ingest(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, d: int = 2, trigger: dict | None = None
) -> StreamingQuery:
    """Parse each batch; points go to ``out_dir/points``, bad lines to ``out_dir/quarantine``.

    Each batch writes its own ``batch=<id>`` folder in both tables (replacing a failed
    attempt), so every line is written exactly once across restarts.
    """
    lines = read_landing(spark, landing_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = judge_lines(batch, d).persist()
        try:
            coords = [F.col("vec")[0].alias("lat"), F.col("vec")[1].alias("lon")] if d == 2 else [F.col("vec")]
            judged.filter(F.col("reason").isNull()).select(F.col("line_id").alias("id"), *coords, "landed_at").write.mode(
                "overwrite"
            ).parquet(f"{out_dir}/points/batch={batch_id}")
            judged.filter(F.col("reason").isNotNull()).select("line_id", "path", "line", "reason").write.mode(
                "overwrite"
            ).parquet(f"{out_dir}/quarantine/batch={batch_id}")
        finally:
            judged.unpersist()

    return _start(lines, write, checkpoint_dir, "append", trigger, "point_ingest")


def start_point_spread(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the hull, the point count and the exact diameter of all 2-D points seen so far.

    Batch ``b`` reads the last committed state below ``b``, merges the batch's points into
    the hull and writes ``out_dir/hull`` and ``out_dir/stats`` as version ``b``.
    """
    lines = read_landing(spark, landing_dir)
    hull_dir, stats_dir = f"{out_dir}/hull", f"{out_dir}/stats"

    def write(batch: DataFrame, batch_id: int) -> None:
        prev = storage.latest_version(spark, stats_dir, below=batch_id)
        new_pts = judge_lines(batch.select("line_id", "line"), 2).filter(F.col("reason").isNull()).select(
            F.col("line_id").alias("id"), F.col("vec")[0].alias("x"), F.col("vec")[1].alias("y")
        ).persist()
        try:
            n_new = new_pts.count()
            pts = new_pts
            if prev is not None:
                old_hull = storage.read_version(spark, hull_dir, prev).select("id", "x", "y")
                n_old = storage.read_version(spark, stats_dir, prev).collect()[0]["n_points"]
                pts = pts.unionByName(old_hull)
            else:
                n_old = 0
            storage.write_version(H.convex_hull(pts), hull_dir, batch_id)
        finally:
            new_pts.unpersist()
        stats = H.hull_diameter(storage.read_version(spark, hull_dir, batch_id)).select(
            F.lit(n_old + n_new).cast("bigint").alias("n_points"), "diameter", "n_vertices"
        )
        storage.write_version(stats, stats_dir, batch_id)

    return _start(lines, write, checkpoint_dir, "append", trigger, "point_spread")


def latest_table(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """The last committed version of a versioned output table.

    A stream that no file has reached has committed nothing: that is an empty table if its
    ``schema`` is given, and an error otherwise.
    """
    version = storage.latest_version(spark, table_dir)
    if version is None and schema:
        return spark.createDataFrame([], schema)
    if version is None:
        raise ValueError(f"no committed version under {table_dir}")
    return storage.read_version(spark, table_dir, version)

"""Record ids that carry several classes, and which classes are confused with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadkit.operators import counting as C
from spreadkit.plans.jobs import JobReport
from spreadkit.session import materialize
from spreadkit.sources.tables import spread


def label_conflict_job(spark: SparkSession, lines: DataFrame, conflicts_dir: str) -> JobReport:
    """Find the ids of ``lines`` (``line_id, line``) whose records have at least two classes.

    Writes these ids with each of their classes and its records (``record_id, class, n``) to ``conflicts_dir``.
    The result has one row per pair of classes: ``n_ids`` ids have records of both. Reports ``ids_in_conflict``
    and ``ids`` in all. Records without an id (0) are left out. An id moves one row per class, however
    many records it has.
    """
    records = C.tokenize_classes(spread(lines.select("line_id", "line"), key="line_id"), line_id=None)
    labels = records.where("record_id <> 0").groupBy("record_id", "class").agg(F.count(F.lit(1)).alias("n"))
    labels = materialize(labels)
    ids = labels.groupBy("record_id").agg(F.min("class").alias("first"), F.max("class").alias("last"))
    several = F.col("first") != F.col("last")
    labels.join(ids.where(several), "record_id", "left_semi").write.mode("overwrite").parquet(conflicts_dir)
    counted = ids.agg(F.count_if(several).alias("ids_in_conflict"), F.count(F.lit(1)).alias("ids")).head()

    written = spark.read.parquet(conflicts_dir)
    a = written.select("record_id", F.col("class").alias("class_a"))
    b = written.select("record_id", F.col("class").alias("class_b"))
    pairs = a.join(b, "record_id").where("class_a < class_b").groupBy("class_a", "class_b")
    return JobReport(pairs.agg(F.count(F.lit(1)).alias("n_ids")), {**counted.asDict(), "conflicts": written})

"""Class counting over labeled-record lines, and measures of how records are laid out.

Records are ``(line_id, token_no, record_id, class)`` rows produced by :func:`tokenize_classes`.
Every count here is a hash aggregate with a map-side partial step, so a hot class (one that
holds a large share of all records) costs one partial row per task, not a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadkit.functions.tokens import DIGITS_TOKEN, line_records, nonempty_tokens
from spreadkit.operators.ordering import top_one, with_rank
from spreadkit.session import materialize

# Tables of excluded classes are broadcast only up to this many rows.
MAX_BROADCAST_EXCLUSIONS = 1_000_000


def _check_parts(k: int) -> int:
    if int(k) < 1:
        raise ValueError(f"the number of buckets or partitions must be at least 1, got {k}")
    return int(k)


def tokenize_classes(lines: DataFrame, keep: tuple = (), line_id: str | None = "line_id") -> DataFrame:
    """One row per class token: ``line_id, token_no, record_id, class`` (plus ``keep``).

    Runs inside each row (no shuffle); see :mod:`spreadkit.functions.tokens` for the rule.
    """
    ids = [line_id] if line_id else []
    exploded = lines.select(*ids, *keep, F.explode(line_records(F.col("line"))).alias("_r"))
    return exploded.select(
        *ids,
        F.col("_r.token_no").alias("token_no"),
        F.col("_r.record_id").alias("record_id"),
        F.col("_r.class").alias("class"),
        *keep,
    )


def unlabeled_lines(lines: DataFrame) -> DataFrame:
    """Lines that yield no record: ``line_id, line, reason`` ('blank' or 'ids_only')."""
    tokens = nonempty_tokens(F.col("line"))
    n_classes = F.size(F.filter(tokens, lambda t: ~t.rlike(DIGITS_TOKEN)))
    reason = F.when(F.size(tokens) == 0, F.lit("blank")).otherwise(F.lit("ids_only"))
    return lines.filter(n_classes == 0).select("line_id", "line", reason.alias("reason"))


def class_counts(records: DataFrame, by: tuple = ()) -> DataFrame:
    """Records per class (per ``by`` group and class): ``*by, class, n``."""
    return records.groupBy(*by, "class").agg(F.count(F.lit(1)).alias("n"))


def bucket_class_counts(records: DataFrame, k: int) -> DataFrame:
    """First round of the two-round count: ``bucket = record_id mod k``, class, n."""
    k = _check_parts(k)
    bucket = F.pmod(F.col("record_id"), F.lit(k)).cast("int").alias("bucket")
    return records.groupBy(bucket, "class").agg(F.count(F.lit(1)).alias("n"))


def class_counts_bucketed(records: DataFrame, k: int) -> DataFrame:
    """Two-round class count through ``k`` id buckets; equal to :func:`class_counts` for any k."""
    return bucket_class_counts(records, k).groupBy("class").agg(F.sum("n").alias("n"))


def class_counts_sorted(counts: DataFrame) -> DataFrame:
    """Counts with ``rank`` = position of the class in ascending UTF-8 byte order.

    Ranking reads the count table more than once; the table (one row per class, small next
    to the records) is written to the checkpoint folder once so the records are not
    tokenized again for every read.
    """
    if not counts.is_cached:
        counts = materialize(counts)
    return with_rank(counts, "class").select("rank", "class", "n")


def filter_classes(counts: DataFrame, substring: str) -> DataFrame:
    """Counts whose class contains ``substring`` literally (case-sensitive, no pattern)."""
    return counts.filter(F.col("class").contains(F.lit(substring)))


def exclude_classes(counts: DataFrame, excluded: DataFrame) -> DataFrame:
    """Counts whose class is not byte-for-byte equal to any class of ``excluded``."""
    keys = excluded.select("class").filter(F.col("class").isNotNull()).distinct()
    if keys.count() <= MAX_BROADCAST_EXCLUSIONS:
        keys = F.broadcast(keys)
    return counts.join(keys, "class", "left_anti")


def most_frequent_class(counts: DataFrame) -> DataFrame:
    """The class with the largest n; ties go to the smallest class. No rows when empty."""
    return top_one(counts, [F.col("n").desc(), F.col("class").asc()]).select("class", "n")


def most_frequent_class_by(counts: DataFrame, by: str) -> DataFrame:
    """Leading class per ``by`` group (largest n, ties to the smallest class)."""
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("class").alias("class")))
    return counts.groupBy(by).agg(best.alias("_b")).select(
        by, F.col("_b.class").alias("class"), (-F.col("_b.neg_n")).alias("n")
    )


def rebalance(df: DataFrame, num_partitions: int, id_col: str | None = None) -> DataFrame:
    """Spread rows over ``num_partitions`` partitions.

    With ``id_col``, partition ``p`` holds exactly the rows whose id mod ``num_partitions``
    is ``p`` (a reproducible layout); without it, rows are dealt round robin.
    Adds ``partition_id``, the physical partition holding each row.
    """
    k = _check_parts(num_partitions)
    if id_col is None:
        laid = df.repartition(k)
    else:
        laid = df.repartitionById(k, F.pmod(F.col(id_col), F.lit(k)).cast("int"))
    return laid.withColumn("partition_id", F.spark_partition_id())


def physical_partition_sizes(df: DataFrame) -> DataFrame:
    """Rows in each non-empty physical partition of ``df``: ``partition_id, n``."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("n"))


def partition_class_counts(records: DataFrame, k: int) -> DataFrame:
    """Records per class in each partition of the id layout (partition = record_id mod k).

    The layout is a function of the record id, so the per-partition counts are computed by
    aggregating on that function rather than by moving every record into its partition.
    """
    return bucket_class_counts(records, k).withColumnRenamed("bucket", "partition_id")


def partition_sizes(records: DataFrame, k: int) -> DataFrame:
    """Records per non-empty partition of the id layout: ``partition_id, n``."""
    k = _check_parts(k)
    part = F.pmod(F.col("record_id"), F.lit(k)).cast("int").alias("partition_id")
    return records.groupBy(part).agg(F.count(F.lit(1)).alias("n"))


def max_partition_size(sizes: DataFrame) -> DataFrame:
    """Largest partition size (NULL when there are no records)."""
    return sizes.agg(F.max("n").alias("max_partition_size"))


def partition_skew(sizes: DataFrame, k: int) -> DataFrame:
    """Total, largest and mean partition size over ``k`` partitions (empty ones count as 0)."""
    k = _check_parts(k)
    total = F.sum("n")
    return sizes.agg(
        F.coalesce(total, F.lit(0)).cast("bigint").alias("n_records"),
        F.max("n").alias("max_partition_size"),
        (total / F.lit(float(k))).alias("mean_partition_size"),
        (F.max("n") / (total / F.lit(float(k)))).alias("skew"),
    )


def bucket_class_share(bucket_counts: DataFrame) -> DataFrame:
    """Each class's share of the records of its bucket; shares within a bucket sum to 1."""
    totals = bucket_counts.groupBy("bucket").agg(F.sum("n").alias("_total"))
    # One row per bucket: bounded by the bucket count, so always small enough to broadcast.
    return bucket_counts.join(F.broadcast(totals), "bucket").select(
        "bucket", "class", "n", (F.col("n") / F.col("_total")).alias("share")
    )

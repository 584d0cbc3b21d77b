"""Reports over the labeled-record line table ``class_lines``.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame. Lines are
tokenized into records inside each row; all counting is partial + final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadkit.functions.columns import utc_day
from spreadkit.functions.spellings import caseless_form
from spreadkit.functions.tokens import line_records
from spreadkit.operators import counting as C
from spreadkit.sources.tables import read_table, spread

BUCKETS = 7
SUBSTRING = "ware"


def _lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "class_lines").select("line_id", "line", *cols), key="line_id")


def records(spark: SparkSession, tables_dir: str, keep: tuple = ()) -> DataFrame:
    """Records of all lines: ``line_id, token_no, record_id, class`` (plus ``keep``)."""
    return C.tokenize_classes(_lines(spark, tables_dir, *keep), keep=keep)


def tokenize_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per class token, with the record id in force and its position on the line."""
    return records(spark, tables_dir)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per class over all landed lines."""
    return C.class_counts(records(spark, tables_dir))


def bucket_class_counts(spark: SparkSession, tables_dir: str, k: int = BUCKETS) -> DataFrame:
    """Records per (record_id mod k, class): the first round of the two-round count."""
    return C.bucket_class_counts(records(spark, tables_dir), k)


def class_counts_bucketed(spark: SparkSession, tables_dir: str, k: int = BUCKETS) -> DataFrame:
    """Class counts through k id buckets; the same rows for every k."""
    return C.class_counts_bucketed(records(spark, tables_dir), k)


def class_counts_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts ranked by ascending class (UTF-8 byte order)."""
    return C.class_counts_sorted(class_counts(spark, tables_dir))


def partition_class_counts(spark: SparkSession, tables_dir: str, k: int = BUCKETS) -> DataFrame:
    """Records per class in each partition of the record-id layout over k partitions."""
    return C.partition_class_counts(records(spark, tables_dir), k)


def filter_classes(spark: SparkSession, tables_dir: str, substring: str = SUBSTRING) -> DataFrame:
    """Class counts whose class contains a literal substring."""
    return C.filter_classes(class_counts(spark, tables_dir), substring)


def exclude_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts minus the classes listed in ``excluded_classes``."""
    excluded = read_table(spark, tables_dir, "excluded_classes")
    return C.exclude_classes(class_counts(spark, tables_dir), excluded)


def most_frequent_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class with the most records (ties to the smallest class)."""
    return C.most_frequent_class(class_counts(spark, tables_dir))


def top_class_after_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent class once the excluded classes are removed."""
    return C.most_frequent_class(exclude_classes(spark, tables_dir))


def partition_sizes(spark: SparkSession, tables_dir: str, k: int = BUCKETS) -> DataFrame:
    """Records per non-empty partition of the record-id layout."""
    return C.partition_sizes(records(spark, tables_dir), k)


def max_partition_size(spark: SparkSession, tables_dir: str, k: int = BUCKETS) -> DataFrame:
    """Largest partition of the record-id layout, a skew measure."""
    return C.max_partition_size(partition_sizes(spark, tables_dir, k))


def partition_skew(spark: SparkSession, tables_dir: str, k: int = BUCKETS) -> DataFrame:
    """Total, largest and mean partition size of the record-id layout and their ratio."""
    return C.partition_skew(partition_sizes(spark, tables_dir, k), k)


def rebalance_records(spark: SparkSession, tables_dir: str, k: int = BUCKETS) -> DataFrame:
    """Records placed in physical partition record_id mod k, with that partition's number."""
    return C.rebalance(records(spark, tables_dir), k, id_col="record_id")


def partition_sizes_round_robin(spark: SparkSession, tables_dir: str, k: int = BUCKETS) -> DataFrame:
    """Partition sizes after dealing the records round robin over k partitions."""
    ids = records(spark, tables_dir).select("record_id")
    return C.physical_partition_sizes(ids.repartition(k))


def bucket_class_share(spark: SparkSession, tables_dir: str, k: int = BUCKETS) -> DataFrame:
    """Each class's share of the records in its id bucket."""
    return C.bucket_class_share(bucket_class_counts(spark, tables_dir, k))


def class_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts per landed file path."""
    return C.class_counts(records(spark, tables_dir, keep=("path",)), by=("path",))


def class_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts per UTC landing day (the day the file landed, not the day in its path)."""
    recs = records(spark, tables_dir, keep=("landed_at",)).withColumn("day", utc_day(F.col("landed_at")))
    return C.class_counts(recs, by=("day",))


def most_frequent_class_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading class of each landing day."""
    return C.most_frequent_class_by(class_counts_by_day(spark, tables_dir), "day")


def unlabeled_class_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that yield no record, with why: 'blank' or 'ids_only'."""
    return C.unlabeled_lines(_lines(spark, tables_dir))


def landing_lag_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed label file: the day written in its path, the UTC day it landed, the lag in
    days between them, its lines and its records. Late files shift the per-day label mix.

    One pass over the lines: records are counted per line inside the row (no explode) and
    summed with a partial aggregate per path.
    """
    lines = _lines(spark, tables_dir, "path", "landed_at")
    per_line = lines.select(
        "path", "landed_at", F.size(line_records(F.col("line"))).alias("_records")
    )
    per_file = per_line.groupBy("path").agg(
        F.min("landed_at").alias("_landed"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("_records").cast("bigint").alias("n_records"),
    )
    path_day = F.regexp_extract("path", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")
    landed_day = utc_day(F.col("_landed"))
    return per_file.select(
        "path",
        path_day.alias("path_day"),
        landed_day.alias("landed_day"),
        F.datediff(landed_day, path_day).alias("lag_days"),
        "n_lines",
        "n_records",
    )


def class_counts_late_files(spark: SparkSession, tables_dir: str, days: int = 1) -> DataFrame:
    """Per class its records in late files, all its records and the share of late ones.

    A file is late when it landed, in UTC, more than ``days`` days after the day that names its
    folder. Files in a folder without a real date are never late.
    """
    lines = _lines(spark, tables_dir, "path", "landed_at")
    folder = F.try_element_at(F.split("path", "/"), F.lit(-2))
    path_day = F.when(folder.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), folder).try_cast("date")
    late = F.coalesce(F.datediff(utc_day(F.col("landed_at")), path_day) > days, F.lit(False))
    recs = C.tokenize_classes(lines.withColumn("late", late), keep=("late",))
    counts = recs.groupBy("class").agg(F.count_if("late").alias("n_late"), F.count(F.lit(1)).alias("n"))
    return counts.withColumn("late_share", F.col("n_late") / F.col("n"))


def class_counts_merged_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts with spellings merged that differ only in case or Unicode form.

    The most frequent spelling (ties to the smallest) names the class. Only the counted classes
    pass through Python, not the records.
    """
    counts = class_counts(spark, tables_dir).withColumn("form", caseless_form("class"))
    merged = counts.groupBy("form").agg(
        F.min(F.struct(-F.col("n"), "class"))["class"].alias("class"),
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_spellings"),
    )
    return merged.drop("form")


def class_counts_upsert(spark: SparkSession, tables_dir: str, year: int = 2026) -> DataFrame:
    """Stored class counts kept current by monthly runs over newly landed files, then a final
    run without cutoff; state (counts and the ledger of counted paths) lives in a new folder
    under the checkpoint root."""
    from spreadkit.plans import jobs, storage

    lines = read_table(spark, tables_dir, "class_lines").select("path", "landed_at", "line")
    state = storage.new_work_dir(spark, "class-counts-upsert")
    return jobs.class_counts_upsert_runs(spark, lines, state, [*jobs.month_end_cutoffs(year), None])


def class_counts_first_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per class with every file counted once, and those in copies that landed again.

    The list of copies with their originals is written under the checkpoint root.
    """
    from spreadkit.plans import jobs, storage

    lines = read_table(spark, tables_dir, "class_lines")
    return jobs.first_landing_counts(spark, lines, storage.new_work_dir(spark, "copied-files")).result


def record_labels_upsert(spark: SparkSession, tables_dir: str, year: int = 2026) -> DataFrame:
    """Every record's current class, kept by monthly runs over newly landed files, then a final run.

    The stored table lives in a new folder under the checkpoint root.
    """
    from spreadkit.plans import jobs, record_labels, storage

    lines = read_table(spark, tables_dir, "class_lines").select("line_id", "path", "landed_at", "line")
    state = storage.new_work_dir(spark, "record-labels")
    return record_labels.record_labels_runs(spark, lines, state, [*jobs.month_end_cutoffs(year), None])


def label_conflict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of classes that the same record ids carry, with the number of such ids.

    The ids in conflict, with all their classes, are written under the checkpoint root.
    """
    from spreadkit.plans import label_conflicts, storage

    lines = read_table(spark, tables_dir, "class_lines")
    return label_conflicts.label_conflict_job(spark, lines, storage.new_work_dir(spark, "label-conflicts")).result


def monthly_class_report_job(spark: SparkSession, tables_dir: str, year: int = 2026) -> DataFrame:
    """Class counts per month as first published and as late files restate them.

    Taken in by monthly runs over newly landed files, then a final run. The stored report lives in a new folder
    under the checkpoint root.
    """
    from spreadkit.plans import jobs, monthly, storage

    lines = read_table(spark, tables_dir, "class_lines").select("path", "landed_at", "line")
    state = storage.new_work_dir(spark, "monthly-classes")
    return monthly.monthly_report_runs(spark, lines, state, [*jobs.month_end_cutoffs(year), None])


def balanced_records_job(spark: SparkSession, tables_dir: str, parts: int = 200) -> DataFrame:
    """All records with the part, of nearly equal ones, that holds them; written under the checkpoint root."""
    from spreadkit.plans import jobs, storage

    lines = read_table(spark, tables_dir, "class_lines")
    return jobs.balanced_records_job(spark, lines, storage.new_work_dir(spark, "balanced-records"), parts).result


# DuckDB statements of what the reports above return, over the tables registered as views.
# The tokenizer is restated with a window over exploded tokens, independent of the Spark form.
_RECORDS_SQL = r"""
WITH toks AS (
    SELECT line_id, path, landed_at, list_filter(string_split(line, ' '), lambda x: x <> '') AS t
    FROM class_lines
), flat AS (
    SELECT line_id, path, landed_at, unnest(t) AS tok, unnest(generate_series(0, len(t) - 1)) AS pos
    FROM toks
), tagged AS (
    SELECT line_id, path, landed_at, tok, pos,
           regexp_full_match(tok, '[0-9]+') AS is_id,
           COALESCE(last_value(CASE WHEN regexp_full_match(tok, '[0-9]+') THEN CAST(tok AS BIGINT) END IGNORE NULLS)
                    OVER (PARTITION BY line_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS record_id
    FROM flat
), records AS (
    SELECT line_id, CAST(pos AS INTEGER) AS token_no, record_id, tok AS class, path, landed_at
    FROM tagged WHERE NOT is_id
)
"""

TOKENIZE_CLASSES_SQL = _RECORDS_SQL + "SELECT line_id, token_no, record_id, class FROM records"

CLASS_COUNTS_SQL = _RECORDS_SQL + "SELECT class, count(*) AS n FROM records GROUP BY class"

BUCKET_CLASS_COUNTS_SQL = _RECORDS_SQL + """
SELECT CAST(((record_id % 7) + 7) % 7 AS INTEGER) AS bucket, class, count(*) AS n
FROM records GROUP BY ALL"""

CLASS_COUNTS_SORTED_SQL = _RECORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY class) AS INTEGER) AS rank, class, n
FROM (SELECT class, count(*) AS n FROM records GROUP BY class)"""

PARTITION_CLASS_COUNTS_SQL = _RECORDS_SQL + """
SELECT CAST(((record_id % 7) + 7) % 7 AS INTEGER) AS partition_id, class, count(*) AS n
FROM records GROUP BY ALL"""

FILTER_CLASSES_SQL = _RECORDS_SQL + """
SELECT class, count(*) AS n FROM records WHERE contains(class, 'ware') GROUP BY class"""

EXCLUDE_CLASSES_SQL = _RECORDS_SQL + """
SELECT class, count(*) AS n FROM records
WHERE class NOT IN (SELECT class FROM excluded_classes WHERE class IS NOT NULL) GROUP BY class"""

MOST_FREQUENT_CLASS_SQL = _RECORDS_SQL + """
SELECT class, count(*) AS n FROM records GROUP BY class ORDER BY n DESC, class LIMIT 1"""

TOP_CLASS_AFTER_EXCLUSION_SQL = _RECORDS_SQL + """
SELECT class, count(*) AS n FROM records
WHERE class NOT IN (SELECT class FROM excluded_classes WHERE class IS NOT NULL)
GROUP BY class ORDER BY n DESC, class LIMIT 1"""

PARTITION_SIZES_SQL = _RECORDS_SQL + """
SELECT CAST(((record_id % 7) + 7) % 7 AS INTEGER) AS partition_id, count(*) AS n FROM records GROUP BY ALL"""

MAX_PARTITION_SIZE_SQL = _RECORDS_SQL + """
SELECT max(n) AS max_partition_size FROM (
    SELECT ((record_id % 7) + 7) % 7 AS p, count(*) AS n FROM records GROUP BY ALL)"""

PARTITION_SKEW_SQL = _RECORDS_SQL + """
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_records, max(n) AS max_partition_size,
       sum(n) / 7.0 AS mean_partition_size, max(n) / (sum(n) / 7.0) AS skew
FROM (SELECT ((record_id % 7) + 7) % 7 AS p, count(*) AS n FROM records GROUP BY ALL)"""

BUCKET_CLASS_SHARE_SQL = _RECORDS_SQL + """
SELECT bucket, class, n, n / sum(n) OVER (PARTITION BY bucket) AS share FROM (
    SELECT CAST(((record_id % 7) + 7) % 7 AS INTEGER) AS bucket, class, count(*) AS n FROM records GROUP BY ALL)"""

CLASS_COUNTS_BY_FILE_SQL = _RECORDS_SQL + "SELECT path, class, count(*) AS n FROM records GROUP BY ALL"

CLASS_COUNTS_BY_DAY_SQL = _RECORDS_SQL + """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, class, count(*) AS n FROM records GROUP BY ALL"""

MOST_FREQUENT_CLASS_BY_DAY_SQL = _RECORDS_SQL + """
SELECT day, class, n FROM (
    SELECT day, class, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, class) AS r FROM (
        SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, class, count(*) AS n FROM records GROUP BY ALL))
WHERE r = 1"""

UNLABELED_CLASS_LINES_SQL = r"""
SELECT line_id, line, CASE WHEN len(t) = 0 THEN 'blank' ELSE 'ids_only' END AS reason FROM (
    SELECT line_id, line, list_filter(string_split(line, ' '), lambda x: x <> '') AS t FROM class_lines)
WHERE len(list_filter(t, lambda x: NOT regexp_full_match(x, '[0-9]+'))) = 0"""

LANDING_LAG_BY_FILE_SQL = _RECORDS_SQL + r"""
, per_file AS (
    SELECT path, min(landed_at) AS landed_at, count(*) AS n_lines FROM class_lines GROUP BY path
), per_file_records AS (
    SELECT path, count(*) AS n_records FROM records GROUP BY path
)
SELECT f.path,
       TRY_CAST(nullif(regexp_extract(f.path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE) AS path_day,
       CAST(timezone('UTC', f.landed_at) AS DATE) AS landed_day,
       CAST(date_diff('day', TRY_CAST(nullif(regexp_extract(f.path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE),
                      CAST(timezone('UTC', f.landed_at) AS DATE)) AS INTEGER) AS lag_days,
       f.n_lines, coalesce(r.n_records, 0) AS n_records
FROM per_file f LEFT JOIN per_file_records r USING (path)"""

CLASS_COUNTS_LATE_FILES_SQL = _RECORDS_SQL + r"""
, dated AS (
    SELECT class, CAST(timezone('UTC', landed_at) AS DATE) AS landed_day, string_split(path, '/')[-2] AS folder
    FROM records
), judged AS (
    SELECT class, coalesce(landed_day - TRY_CAST(
        CASE WHEN regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN folder END AS DATE) > 1, false) AS late
    FROM dated
)
SELECT class, count(*) FILTER (WHERE late) AS n_late, count(*) AS n,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM judged GROUP BY class"""

REFERENCE_SQL = {
    "class_counts_late_files": CLASS_COUNTS_LATE_FILES_SQL,
    "landing_lag_by_file": LANDING_LAG_BY_FILE_SQL,
    "tokenize_classes": TOKENIZE_CLASSES_SQL,
    "class_counts": CLASS_COUNTS_SQL,
    "bucket_class_counts": BUCKET_CLASS_COUNTS_SQL,
    "class_counts_bucketed": CLASS_COUNTS_SQL,
    "class_counts_sorted": CLASS_COUNTS_SORTED_SQL,
    "partition_class_counts": PARTITION_CLASS_COUNTS_SQL,
    "filter_classes": FILTER_CLASSES_SQL,
    "exclude_classes": EXCLUDE_CLASSES_SQL,
    "most_frequent_class": MOST_FREQUENT_CLASS_SQL,
    "top_class_after_exclusion": TOP_CLASS_AFTER_EXCLUSION_SQL,
    "partition_sizes": PARTITION_SIZES_SQL,
    "max_partition_size": MAX_PARTITION_SIZE_SQL,
    "partition_skew": PARTITION_SKEW_SQL,
    "bucket_class_share": BUCKET_CLASS_SHARE_SQL,
    "class_counts_by_file": CLASS_COUNTS_BY_FILE_SQL,
    "class_counts_by_day": CLASS_COUNTS_BY_DAY_SQL,
    "most_frequent_class_by_day": MOST_FREQUENT_CLASS_BY_DAY_SQL,
    "unlabeled_class_lines": UNLABELED_CLASS_LINES_SQL,
    "class_counts_upsert": CLASS_COUNTS_SQL,
}

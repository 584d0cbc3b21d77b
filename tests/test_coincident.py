"""Small hand-worked cases of point pairs at one location and of odd folder names."""

import pytest
from spreadkit.plans import labels


def test_landing_lag_of_an_impossible_day(spark, tmp_path):
    # Made up: no February has 31 days.
    row = "SELECT 1L AS line_id, 'landing/labels/2026-02-31/a.txt' AS path, timestamp'2026-03-02 10:00:00' AS landed_at, '7 cat' AS line"
    spark.sql(row).write.parquet(f"{tmp_path}/class_lines.parquet")
    (got,) = labels.landing_lag_by_file(spark, str(tmp_path)).collect()
    assert (got["path_day"], got["lag_days"], got["n_records"]) == (None, None, 1)

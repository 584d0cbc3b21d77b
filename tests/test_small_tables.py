"""Reports over small tables made up for these tests, with answers worked out by hand."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from spreadkit.operators import selection as SEL
from spreadkit.plans import cli, labels, pickups, vectors
from spreadkit.sources.tables import spread
from spreadkit.streaming import landing

LINES = "line_id bigint, path string, landed_at timestamp, line string"
UTC = dt.timezone.utc


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def save(spark, tmp_path):
    def write(name, data, schema):
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def landed(lines, day=dt.datetime(2026, 1, 5, 12, tzinfo=UTC), path="landing/x/2026-01-05/a.txt"):
    return [(i, path, day, line) for i, line in enumerate(lines)]


def test_spellings_merge_by_case_and_form(spark, save):
    lines = ["1 Straße", "2 STRASSE", "3 STRASSE", "4 café", "5 café", "6 cafe", "7 b-c", "8 b_c"]
    got = rows(labels.class_counts_merged_spellings(spark, save("class_lines", landed(lines), LINES)))
    # Of the two forms of the accented word, the decomposed one has the smaller bytes.
    assert got == sorted([("STRASSE", 3, 2), ("café", 2, 2), ("cafe", 1, 1), ("b-c", 1, 1), ("b_c", 1, 1)])


def test_late_files_are_more_than_a_day_behind_their_folder(spark, save):
    data = [
        (1, "l/2026-01-01/a.txt", dt.datetime(2026, 1, 2, 23, 59, tzinfo=UTC), "1 a 2 b"),
        (2, "l/2026-01-01/b.txt", dt.datetime(2026, 1, 3, 0, 0, tzinfo=UTC), "1 a"),
        (3, "l/2026-02-31/c.txt", dt.datetime(2026, 5, 1, tzinfo=UTC), "1 a"),
        (4, "2026-01-01", dt.datetime(2026, 5, 1, tzinfo=UTC), "1 a"),
    ]
    got = rows(labels.class_counts_late_files(spark, save("class_lines", data, LINES)))
    assert got == [("a", 1, 4, 0.25), ("b", 0, 1, 0.0)]


def test_service_areas_of_depots(spark, save):
    lines = ["0,0", "0,2", "1,1", "2,0", "0,0", "10,10", "10,10", "bad"]
    save("pickup_lines", landed(lines), LINES)
    depots = [(1, 1.0, 1.0), (2, 9.0, 9.0), (3, 500.0, 500.0)]
    folder = save("depots", depots, "depot_id bigint, lat double, lon double")
    far = 8 ** 0.5
    assert rows(pickups.pickup_hull_by_depot(spark, folder)) == [
        (1, 1, 0, 0.0, 0.0, pytest.approx(far)), (1, 2, 3, 2.0, 0.0, pytest.approx(far)),
        (1, 3, 1, 0.0, 2.0, pytest.approx(far)), (2, 1, 5, 10.0, 10.0, 0.0),
    ]


def test_spread_counts_all_points_of_a_day_and_a_file(spark, save):
    folder = save("pickup_lines", landed(["0,0", "0,0", "3,4", "1.5,2", "lat,lon"]), LINES)
    assert rows(pickups.daily_pickup_spread(spark, folder)) == [(dt.date(2026, 1, 5), 4, 2, 5.0)]
    assert rows(pickups.pickup_spread_by_file(spark, folder)) == [("landing/x/2026-01-05/a.txt", 4, 2, 5.0)]


def test_coreset_sizes_and_radii(spark, save):
    data = [(i, [float(x)] + [0.0] * 15) for i, x in [(0, 0), (2, 10), (4, 4), (6, 9), (1, 5), (3, 5)]]
    folder = save("feature_vectors", [(i, "c", v) for i, v in data], "vec_id bigint, collection string, vec array<double>")
    # Even ids lie at 0, 10, 4 and 9: centers 0 and 10 leave 4 at distance 4. Odd ids coincide.
    got = rows(vectors.coreset_size_report(spark, folder, k=2, group_counts=(1, 2)))
    assert got == [(1, 0, 6, 2, 5.0), (2, 0, 4, 2, 4.0), (2, 1, 2, 2, 0.0)]


def test_daily_selection_sees_only_its_day(spark, save):
    def line(i):
        return ",".join(str((i * 7 + j * j) % 23) for j in range(8))

    days = [dt.datetime(2026, 1, 1 + i % 2, 3, tzinfo=UTC) for i in range(60)]
    folder = save("vector_lines", [(i, "l/a.csv", days[i], line(i)) for i in range(60)], LINES)
    got = vectors.vector_line_diversity_by_day(spark, folder, k=3, L=2).where("day = DATE '2026-01-02'")
    own = vectors.vector_line_points(spark, folder).where("id % 2 = 1")
    assert rows(got.select("rank", "id", "vec")) == rows(SEL.diversity_select(own, 8, 3, 2).select("rank", "id", "vec"))


def test_repeated_lines_are_dealt_evenly(spark):
    lines = spark.range(51_000, numPartitions=1).selectExpr("IF(id < 50000, '', string(id)) AS line")
    sizes = [r["count"] for r in spread(lines, 4).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 4


@pytest.fixture
def csv_folder(tmp_path):
    files = {"b/2.csv": "3,4\n0,0", "a/1.csv": "lat,lon\n0,0\n\n", "a.csv": "6,8\r\n"}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


def test_point_jobs_read_text_files(spark, csv_folder):
    found = cli.run(["diameter", "--input", csv_folder, "--k-sample", "1", "--k-centers", "2"], spark)
    assert {r["method"]: r["diameter"] for r in found["result"]}["exact"] == 10.0
    found = cli.run(["diversity", "--input", csv_folder, "--k", "2", "--L", "1", "--d", "2"], spark)
    assert sorted((r["id"], r["path"], r["line_no"]) for r in found["result"]) == [(0, "a.csv", 1), (2, "a/1.csv", 2)]


def test_stream_without_files_is_an_empty_table(spark, tmp_path):
    table = landing.latest_table(spark, str(tmp_path / "counts"), "class string, n bigint")
    assert table.columns == ["class", "n"] and rows(table) == []
    with pytest.raises(ValueError):
        landing.latest_table(spark, str(tmp_path / "counts"))

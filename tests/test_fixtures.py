"""Hand-built inputs with known answers, including the awkward cases."""

import math

import pytest
from pyspark.sql import functions as F
from spreadkit.operators import counting as C
from spreadkit.operators import ordering
from spreadkit.operators import selection as SEL
from spreadkit.sources.points import point_line_rejects, read_points


def lines_df(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")


def points_df(spark, coords):
    return spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(coords)], "id bigint, vec array<double>")


def xy_df(spark, coords):
    return points_df(spark, coords).select("id", F.col("vec")[0].alias("x"), F.col("vec")[1].alias("y"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def ranked_ids(df):
    return [r["id"] for r in sorted(df.collect(), key=lambda r: r["rank"])]


RECT = [(0, 0), (4, 0), (4, 3), (0, 3), (2, 1), (2, 0)]


# --- class counting ---------------------------------------------------------------------------

def test_tied_counts(spark):
    recs = C.tokenize_classes(lines_df(spark, ["0 b", "1 a", "2 b", "3 a", "4 c"]))
    assert rows(C.bucket_class_counts(recs, 2), "bucket", "class", "n") == [(0, "b", 2), (0, "c", 1), (1, "a", 2)]
    counts = C.class_counts(recs)
    assert [(r["class"], r["n"]) for r in sorted(C.class_counts_sorted(counts).collect(), key=lambda r: r["rank"])] == [
        ("a", 2), ("b", 2), ("c", 1)]
    assert rows(C.most_frequent_class(counts), "class", "n") == [("a", 2)]
    assert C.max_partition_size(C.partition_sizes(recs, 2)).collect()[0][0] == 3
    laid = C.rebalance(recs, 2, id_col="record_id")
    assert rows(C.physical_partition_sizes(laid), "partition_id", "n") == rows(C.partition_sizes(recs, 2), "partition_id", "n")
    assert all(r["partition_id"] == r["record_id"] % 2 for r in laid.collect())


def test_tokenizing_rules(spark):
    lines = ["a 7 b 9 c", "3  x ", "", "5 -5 3.2", "6 42", "3000000000 z", "007 q\tr", "   "]
    got = rows(C.tokenize_classes(lines_df(spark, lines)), "line_id", "token_no", "record_id", "class")
    assert got == [
        (0, 0, 0, "a"), (0, 2, 7, "b"), (0, 4, 9, "c"),
        (1, 1, 3, "x"),
        (3, 1, 5, "-5"), (3, 2, 5, "3.2"),
        (5, 1, 3000000000, "z"),
        (6, 1, 7, "q\tr"),
    ]
    unl = rows(C.unlabeled_lines(lines_df(spark, lines)), "line_id", "reason")
    assert unl == [(2, "blank"), (4, "ids_only"), (7, "blank")]


def test_id_beyond_64_bits_fails(spark):
    recs = C.tokenize_classes(lines_df(spark, ["99999999999999999999 a"]))
    with pytest.raises(Exception):
        recs.collect()


def test_sentinel_word_is_an_ordinary_class(spark):
    recs = C.tokenize_classes(lines_df(spark, ["0 maxPartitionSize", "1 maxPartitionSize", "2 a"]))
    assert rows(C.most_frequent_class(C.class_counts(recs)), "class", "n") == [("maxPartitionSize", 2)]


def test_filter_and_exclude(spark):
    counts = spark.createDataFrame(
        [("software", 1), ("SoftWare", 1), ("swimwear", 1), ("hard-ware", 2), ("test", 3), ("Test", 1), ("TEST", 1)],
        "class string, n bigint")
    assert rows(C.filter_classes(counts, "ware"), "class") == [("hard-ware",), ("software",)]
    excluded = spark.createDataFrame([("test", "x"), ("Test", "y"), ("never", "z")], "class string, reason string")
    assert ("TEST",) in rows(C.exclude_classes(counts, excluded), "class")
    assert ("test",) not in rows(C.exclude_classes(counts, excluded), "class")


def test_rank_over_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 7)
    df = spark.createDataFrame([(f"k{i:03d}", i) for i in range(100)], "class string, n bigint").repartition(5)
    ranked = ordering.with_rank(df, "class").collect()
    assert sorted((r["rank"], r["class"]) for r in ranked) == [(i + 1, f"k{i:03d}") for i in range(100)]


# --- parsing ----------------------------------------------------------------------------------

def test_point_line_rules(spark):
    lines = [" 1.5,2", "1.5,2,", "x,y", "", "1,,2", "NaN,1", "1e999,1", "+1.,-.5", "1,2,3", "\t3 , 4\t", "1,2 3"]
    df = lines_df(spark, lines)
    good = {r["id"]: r["vec"] for r in read_points(df, 2).collect()}
    assert good == {0: [1.5, 2.0], 1: [1.5, 2.0], 7: [1.0, -0.5], 9: [3.0, 4.0]}
    bad = dict(rows(point_line_rejects(df, 2), "line_id", "reason"))
    assert bad == {2: "bad_number", 3: "blank", 4: "field_count", 5: "bad_number", 6: "bad_number",
                   8: "field_count", 10: "bad_number"}


# --- geometry ---------------------------------------------------------------------------------


def test_hashed_coreset_groups_spread_shared_factors(spark):
    from spreadkit.operators import selection as SEL

    # Only even ids: grouping by id mod 4 leaves groups 1 and 3 empty, hashing does not.
    pts = spark.createDataFrame([(2 * i, [float(i % 7), float(i // 7)]) for i in range(60)], "id bigint, vec array<double>")
    by_id = {r["bucket"] for r in SEL.coreset(pts, 2, 3, 4).collect()}
    by_hash = {r["bucket"] for r in SEL.coreset(pts, 2, 3, 4, by="hash").collect()}
    assert by_id == {0, 2} and by_hash == {0, 1, 2, 3}
    assert SEL.diversity_select(pts, 2, 4, 4, by="hash").count() == 4

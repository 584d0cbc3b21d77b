"""Balanced parts keep every record, hold ids together and stay close to an even size."""

from collections import Counter, defaultdict

import pytest

from spreadkit.operators.balance import balanced_parts, lightest_first
from spreadkit.plans import jobs, labels, storage

SCHEMA = "line_id long, token_no int, record_id long, class string"


def check(rows, found, parts):
    """All laws of a balanced layout, from plain counts."""
    n = len(rows)
    assert sorted(r[:4] for r in found) == sorted(rows)
    sizes = Counter(r[4] for r in found)
    assert set(sizes) <= set(range(parts)) and max(sizes.values(), default=0) <= 1.1 * n / parts + 1
    held, weight = defaultdict(set), Counter(r[2] for r in rows)
    for r in found:
        held[r[2]].add(r[4])
    assert all(len(where) == 1 for i, where in held.items() if weight[i] * parts * 10 <= n)


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_one_id_holds_a_third_of_all_records(spark, parts):
    rows = [(i, 0, 0 if i % 3 == 0 else 5 if i % 7 == 0 else i // 4, "x") for i in range(20_000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    check(rows, [tuple(r) for r in balanced_parts(df, parts).collect()], parts)
    assert balanced_parts(df.limit(0), parts).count() == 0


def test_report_over_the_tables(spark, sf_dir):
    rows = [tuple(r) for r in labels.tokenize_classes(spark, sf_dir).select("line_id", "token_no", "record_id", "class").collect()]
    lines = spark.read.parquet(f"{sf_dir}/class_lines.parquet")
    report = jobs.balanced_records_job(spark, lines, storage.new_work_dir(spark, "parts"), parts=20)
    found = [tuple(r) for r in report.result.collect()]
    check(rows, found, 20)
    assert report.values["largest_part"] == max(Counter(r[4] for r in found).values())
    weight = Counter(r[2] for r in rows)
    assert {r["record_id"]: r["n"] for r in report.values["heavy_ids"].collect()} == {i: n for i, n in weight.items() if n * 200 > len(rows)}


def test_lightest_first():
    assert lightest_first([1, 5, 2, 2, 2], 2) in ([0, 0, 1, 1, 1], [1, 0, 1, 1, 1])
    assert lightest_first([], 3) == []

"""Conflicting labels, restated months and isolated pickups against plain versions."""

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from spreadkit.plans import cli, label_conflicts, labels, monthly, pickups

UTC = dt.timezone.utc
LINES = "line_id long, path string, landed_at timestamp, line string"


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_conflicting_labels(spark, tables, tmp_path):
    classes = defaultdict(Counter)
    for r in labels.records(spark, tables).where("record_id <> 0").select("record_id", "class").collect():
        classes[r["record_id"]][r["class"]] += 1
    several = {i: c for i, c in classes.items() if len(c) > 1}
    want = Counter(p for c in several.values() for p in combinations(sorted(c, key=str.encode), 2))
    report = label_conflicts.label_conflict_job(spark, spark.read.parquet(f"{tables}/class_lines.parquet"), str(tmp_path / "c"))
    assert {(r["class_a"], r["class_b"]): r["n_ids"] for r in report.result.collect()} == want
    assert (report.values["ids_in_conflict"], report.values["ids"]) == (len(several), len(classes))
    written = {(r["record_id"], r["class"]): r["n"] for r in report.values["conflicts"].collect()}
    assert written == {(i, c): n for i, found in several.items() for c, n in found.items()}


def test_large_results_of_commands_are_written(spark, tmp_path, monkeypatch):
    data = [(i, "p", None, f"{i} a {i} b 9 c") for i in (7, 8, 9)]
    spark.createDataFrame(data, LINES).write.parquet(str(tmp_path / "lines"))
    command = ["label-conflicts", "--lines", str(tmp_path / "lines"), "--output", str(tmp_path / "out")]
    found = cli.run(command, spark)
    want = [("a", "b", 3), ("a", "c", 1), ("b", "c", 1)]
    assert found["values"] == {"ids_in_conflict": 3, "ids": 3}
    assert sorted(tuple(r.values()) for r in found["result"]) == want
    monkeypatch.setattr(cli, "SMALL_RESULT_ROWS", 2)
    found = cli.run(command, spark)
    assert "result" not in found
    assert sorted(tuple(r) for r in spark.read.parquet(found["result_path"]).collect()) == want


def test_months_add_up_to_all_records(spark, tables):
    got = labels.monthly_class_report_job(spark, tables).collect()
    assert all(r["n_published"] <= r["n"] for r in got)
    sums = Counter()
    for r in got:
        sums[r["class"]] += r["n"]
    assert sums == {r["class"]: r["n"] for r in labels.class_counts(spark, tables).collect()}
    once = monthly.month_counts(spark.read.parquet(f"{tables}/class_lines.parquet"))
    assert sorted(map(str, got)) == sorted(map(str, once.collect()))


def test_late_files_restate_only_their_months(spark, tmp_path):
    data = [
        (1, "l/2026-01-31/a.txt", dt.datetime(2026, 1, 31, 23, 59, tzinfo=UTC), "1 a 2 b"),
        (2, "l/2026-01-31/b.txt", dt.datetime(2026, 2, 1, tzinfo=UTC), "3 a"),  # lands as the month closes
        (3, "l/undated/c.txt", dt.datetime(2026, 2, 3, tzinfo=UTC), "1 a"),
        (4, "l/2026-02-02/d.txt", dt.datetime(2026, 3, 9, tzinfo=UTC), "1 c"),
    ]
    lines, state = spark.createDataFrame(data, LINES), str(tmp_path / "state")
    ends = [dt.datetime(2026, m, 1, tzinfo=UTC) - dt.timedelta(microseconds=1) for m in (2, 3)]
    assert monthly.restate_months(spark, lines, state, ends[0]) == 0
    assert monthly.restate_months(spark, lines, state, ends[1]) == 1
    # A run that stopped before its commit leaves files behind, which its repetition replaces.
    lines.select("path").write.parquet(f"{state}/paths/run=2")
    assert [monthly.restate_months(spark, lines, state) for _ in range(2)] == [2, 3]
    jan, feb = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    want = [(jan, "a", 1, 2), (jan, "b", 1, 1), (feb, "a", 1, 1), (feb, "c", 0, 1)]
    assert sorted(tuple(r) for r in monthly.monthly_report(spark, state).collect()) == want
    assert sorted(tuple(r) for r in monthly.changed_months(spark, state).collect()) == [(1, jan), (2, feb)]


def test_isolated_pickups(spark, tables):
    held = defaultdict(list)
    for r in pickups.xy(spark, tables).collect():
        held[r["x"], r["y"]].append(r["id"])
    got = {(r["lat"], r["lon"]): r for r in pickups.pickup_isolation(spark, tables).collect()}
    assert {p: (r["id"], r["n"]) for p, r in got.items()} == {p: (min(ids), len(ids)) for p, ids in held.items()}
    at = np.array(list(held))
    for p in list(held)[::37]:
        far = np.hypot(*(at - p).T)
        assert math.isclose(got[p]["dist"], far[far > 0].min(), rel_tol=1e-9)

"""Copied files and stored record labels against one plain pass over all lines."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from spreadkit.operators.copies import copied_files
from spreadkit.plans import jobs, record_labels, storage

SCHEMA = "line_id long, path string, landed_at timestamp, line string"


def table(spark, files):
    """Lines of ``(path, hour, [line, ...])``, with gaps between the line ids."""
    start, rows = dt.datetime(2026, 3, 1), []
    for at, (path, hour, lines) in enumerate(files):
        rows += [(at * 1_000 + 3 * i, path, start + dt.timedelta(hours=hour), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def plain_records(line):
    """Records of a line by the token rule: a class belongs to the last number before it."""
    record = 0
    for token in filter(None, line.split(" ")):
        if token.isascii() and token.isdigit():
            record = int(token)
        else:
            yield record, token


FILES = [
    ("b/first.txt", 1, ["1 x", "2 y", "1 x", ""]),
    ("a/copy.txt", 5, ["1 x", "2 y", "1 x", ""]),
    ("z/tie.txt", 1, ["1 x", "2 y", "1 x", ""]),
    ("c/other-order.txt", 0, ["2 y", "1 x", "1 x", ""]),
    ("c/longer.txt", 9, ["1 x", "2 y", "1 x", "", ""]),
    ("d/blank.txt", 3, ["1 x", "2 y", "1 x", " "]),
    ("e/long.txt", 4, [f"{i} z" for i in range(50)]),
    ("e/long-again.txt", 6, [f"{i} z" for i in range(50)]),
    ("e/long-almost.txt", 7, [f"{i} z" for i in range(49)] + ["49 Z"]),
]


@pytest.mark.parametrize("lines_per_run", [7, 1_000_000])
def test_copies_have_the_same_lines_in_order(spark, lines_per_run):
    got = {tuple(r) for r in copied_files(table(spark, FILES), lines_per_run).collect()}
    assert got == {("a/copy.txt", "b/first.txt"), ("z/tie.txt", "b/first.txt"), ("e/long-again.txt", "e/long.txt")}


def test_every_file_counts_once(spark):
    report = jobs.first_landing_counts(spark, table(spark, FILES), storage.new_work_dir(spark, "copies"))
    assert report.values["copies"].count() == 3
    assert sorted(tuple(r) for r in report.result.collect()) == [("Z", 1, 0), ("x", 8, 4), ("y", 4, 2), ("z", 99, 50)]
    empty = jobs.first_landing_counts(spark, table(spark, FILES).limit(0), storage.new_work_dir(spark, "copies"))
    assert empty.result.count() == 0


def test_first_landing_counts_equal_a_plain_pass(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/class_lines.parquet")
    files = defaultdict(list)
    for r in sorted(lines.collect(), key=lambda r: r["line_id"]):
        files[r["path"]].append(r)
    seen, once, again = set(), Counter(), Counter()
    for _, path in sorted((rows[0]["landed_at"], path) for path, rows in files.items()):
        content = tuple(r["line"] for r in files[path])
        (again if content in seen else once).update(c for line in content for _, c in plain_records(line))
        seen.add(content)
    assert again
    got = jobs.first_landing_counts(spark, lines, storage.new_work_dir(spark, "copies")).result
    assert {r["class"]: (r["n"], r["n_copies"]) for r in got.collect()} == {c: (n, again[c]) for c, n in once.items()}


def plain_labels(rows):
    newest, n = {}, Counter()
    for r in rows:
        folder = r["path"].split("/")[-2] if "/" in r["path"] else ""
        try:
            day = dt.date.fromisoformat(folder) if len(folder) == 10 else r["landed_at"].date()
        except ValueError:
            day = r["landed_at"].date()
        tokens = [t for t in r["line"].split(" ") if t]
        record = 0
        for at, token in enumerate(tokens):
            if token.isascii() and token.isdigit():
                record = int(token)
            elif record:
                n[record] += 1
                newest[record] = max(newest.get(record, ()), (day, r["landed_at"], r["line_id"], at, token))
    return {i: (v[4], v[0], n[i]) for i, v in newest.items()}


def test_record_labels_equal_one_pass_also_after_a_stop(spark, sf_dir, monkeypatch):
    lines = spark.read.parquet(f"{sf_dir}/class_lines.parquet")
    want = plain_labels(lines.collect())
    state = storage.new_work_dir(spark, "labels")
    cutoffs = [jobs.month_end_cutoffs(2026)[m] for m in (2, 7)]
    record_labels.merge_record_labels(spark, lines, state, cutoffs[0], buckets=5)

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(storage, "write_version", stop)
        with pytest.raises(RuntimeError):
            record_labels.merge_record_labels(spark, lines, state, cutoffs[1], buckets=5)
    for cutoff in (*cutoffs, None, None):
        record_labels.merge_record_labels(spark, lines, state, cutoff, buckets=5)
    got = record_labels.current_labels(spark, state).collect()
    assert len(got) == len(want) and {r["record_id"]: (r["class"], r["day"], r["n"]) for r in got} == want


def test_a_run_rewrites_only_the_buckets_it_touches(spark):
    state = storage.new_work_dir(spark, "labels")
    first = table(spark, [("2026-01-05/a.txt", 0, [f"{i} old" for i in range(1, 200)])])
    late = table(spark, [("2026-01-04/b.txt", 50, ["7 late"]), ("2026-01-06/c.txt", 2, ["8 new 8 newer", "no id"])])
    record_labels.merge_record_labels(spark, first, state, buckets=50)
    record_labels.merge_record_labels(spark, first.unionByName(late), state, buckets=50)
    held = storage.read_version(spark, f"{state}/manifest", 1).groupBy("run").count().collect()
    assert {r["run"]: r["count"] <= 2 for r in held} == {0: False, 1: True}
    got = {r["record_id"]: (r["class"], r["n"]) for r in record_labels.current_labels(spark, state).collect()}
    assert len(got) == 199 and got[7] == ("old", 2) and got[8] == ("newer", 3) and got[9] == ("old", 1)
    assert record_labels.current_labels(spark, storage.new_work_dir(spark, "none")).count() == 0


def test_lines_stay_in_place_when_new_files_are_taken(spark, monkeypatch):
    lines = spark.range(100).selectExpr("concat('f', id % 10) AS path", "id AS line_id")
    paths = spark.createDataFrame([("f1",), ("f7",)], "path string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if the lines were too many for Spark to think of a broadcast by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most, moves in ((2, False), (1, True)):
            monkeypatch.setattr(storage, "MAX_BROADCAST_PATHS", most)
            found = storage.lines_of(lines, paths)
            assert {r["line_id"] % 10 for r in found.collect()} == {1, 7} and found.count() == 20
            assert ("hashpartitioning(path" in found._jdf.queryExecution().toString()) == moves
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_stored_labels_move_once_in_a_run(spark):
    rows = spark.createDataFrame([(1, None, 2, 0), (1, None, 3, 0), (2, None, 1, 1)], f"{record_labels.STORED}, bucket int")
    merged = record_labels._merged(rows, 2)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {(r["record_id"], r["n"]) for r in merged.collect()} == {(1, 5), (2, 1)}

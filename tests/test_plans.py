"""Physical plans keep to the rules that matter at scale: no pair-producing joins, pruned scans."""

import inspect

import pytest

from spreadkit.plans import labels, pickups, vectors

LAZY_REPORTS = [
    labels.class_counts, labels.bucket_class_counts, labels.class_counts_by_day, labels.exclude_classes,
    labels.most_frequent_class, labels.partition_skew, labels.bucket_class_share, labels.unlabeled_class_lines,
    labels.landing_lag_by_file, pickups.pickup_points, pickups.pickup_line_rejects, pickups.coincident_pickups,
    pickups.nearest_depot, pickups.depot_load, pickups.pickup_depot_distances, pickups.pickup_convex_hull,
    pickups.pickup_diameter_hull, pickups.farthest_pickup_pair, pickups.daily_pickup_spread, pickups.sample_pickups,
    vectors.feature_vector_rejects, vectors.vector_avg_distance, vectors.vector_diameter_exact,
    vectors.farthest_vector_pair, vectors.vector_pair_distances, vectors.vector_center_assignment,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", LAZY_REPORTS, ids=lambda f: f.__name__)
def test_no_pair_producing_joins(spark, sf_dir, report):
    plan = _plan(report(spark, sf_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_class_count_scan_reads_only_lines(spark, sf_dir):
    from spreadkit.operators import counting as C
    from spreadkit.sources.tables import read_table

    lines = read_table(spark, sf_dir, "class_lines")
    plan = _plan(C.class_counts(C.tokenize_classes(lines)))
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_reports_are_documented():
    for module in (labels, pickups, vectors):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                assert fn.__doc__, f"{module.__name__}.{name} has no docstring"

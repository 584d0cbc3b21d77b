"""Reports compared with their DuckDB reference statements, on the small and the odd tables."""

import math
import os

import duckdb
import pytest

from spreadkit.plans import labels, pickups, vectors

REPORTS = {
    **{name: getattr(labels, name) for name in labels.REFERENCE_SQL},
    "read_points": pickups.pickup_points,
    "point_line_rejects": pickups.pickup_line_rejects,
    "point_count": pickups.point_count,
    "pickup_quality_by_file": pickups.pickup_quality_by_file,
    "coincident_pickups": pickups.coincident_pickups,
    "pickup_depot_distances": pickups.pickup_depot_distances,
    "nearest_depot": pickups.nearest_depot,
    "depot_load": pickups.depot_load,
    "sample_pickups": pickups.sample_pickups,
    "feature_vector_rejects": vectors.feature_vector_rejects,
    "read_vectors": vectors.vector_line_points,
    "vector_line_rejects": vectors.vector_line_rejects,
}
SQL = {**labels.REFERENCE_SQL, **pickups.REFERENCE_SQL, **vectors.REFERENCE_SQL}
TABLES = ["class_lines", "pickup_lines", "vector_lines", "feature_vectors", "depots", "excluded_classes"]


def _norm(value):
    if isinstance(value, float):
        return ("f", 0.0 if value == 0 else float(f"{value:.12g}")) if math.isfinite(value) else ("f", str(value))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("folder_name", ["sf", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, sf_dir, odd_dir, folder_name, name):
    folder = sf_dir if folder_name == "sf" else odd_dir
    got_df = REPORTS[name](spark, folder)
    got = sorted((_norm(tuple(r)) for r in got_df.collect()), key=repr)
    con = _duck(folder)
    want = sorted((_norm(tuple(r)) for r in con.execute(SQL[name]).fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want

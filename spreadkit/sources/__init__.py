"""Sources: stored tables, landed text files, and the parsers that turn lines into rows."""

from spreadkit.sources.points import judge_lines, point_line_rejects, read_points, xy_points
from spreadkit.sources.tables import read_table, spread, table_path
from spreadkit.sources.vectors import feature_points, feature_vector_rejects

__all__ = [
    "feature_points",
    "feature_vector_rejects",
    "judge_lines",
    "point_line_rejects",
    "read_points",
    "read_table",
    "spread",
    "table_path",
    "xy_points",
]

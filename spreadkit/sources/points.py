"""Parsing point lines into vectors, and explaining every line that is not a point.

Both outputs come from one parsing expression, so each line is judged once and lands in
exactly one of them. See :mod:`spreadkit.functions.numbers` for the line rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadkit.functions.numbers import parse_number_fields


def judge_lines(lines: DataFrame, d: int, line_col: str = "line") -> DataFrame:
    """All input columns plus ``reason`` (null for a good line) and ``vec`` (null for a bad one).

    The parse is produced by a generator (``inline`` of a one-element array). As a plain
    projection, a later filter on ``reason`` would be rewritten into the parse expression
    itself: evaluated twice, and pushed below any exchange that spreads the lines over
    tasks. The generator keeps one evaluation per line, after the exchange.
    """
    parsed = parse_number_fields(F.col(line_col), d)
    return lines.select(*lines.columns, F.inline(F.array(parsed)))


def read_points(lines: DataFrame, d: int = 2, id_col: str = "line_id", keep: tuple = ()) -> DataFrame:
    """Accepted lines as points ``(id, vec)`` (plus ``keep`` columns); ``id`` is the line id."""
    judged = judge_lines(lines.select(id_col, "line", *keep), d)
    return judged.filter(F.col("reason").isNull()).select(
        F.col(id_col).alias("id"), "vec", *keep
    )


def point_line_rejects(lines: DataFrame, d: int = 2, id_col: str = "line_id") -> DataFrame:
    """Rejected lines ``(line_id, line, reason)`` with reason blank, field_count or bad_number."""
    judged = judge_lines(lines.select(id_col, "line"), d)
    return judged.filter(F.col("reason").isNotNull()).select(id_col, "line", "reason")


def xy_points(points: DataFrame) -> DataFrame:
    """Planar view ``(id, x, y)`` of 2-D points: x is the first coordinate, y the second."""
    return points.select("id", F.col("vec")[0].alias("x"), F.col("vec")[1].alias("y"))

"""Syntax of numeric text fields and the line-to-vector rule for point files.

A point line holds ``d`` comma-separated decimal numbers. The rule, applied to each line alone:

1. A line with no code point above U+0020 is ``blank``.
2. All trailing commas are removed, then the line is split at every comma; a field count
   other than ``d`` is ``field_count``.
3. Each field, stripped of leading and trailing code points up to U+0020, must be a decimal
   number (optional sign, digits with an optional point and fraction, at least one digit,
   optional exponent) whose value is finite as a double; otherwise ``bad_number``.

Headers, ``NaN``/``inf`` spellings, decimal commas and empty fields all fail step 3.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number: optional sign, mantissa with at least one digit, optional exponent.
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

_HAS_VISIBLE = r"[^\x00-\x20]"
_TRAILING_COMMAS = r",+\z"
# A whole field: optional control/space padding around one decimal number (captured).
_FIELD = r"\A[\x00-\x20]*(" + DECIMAL_NUMBER[2:-2] + r")[\x00-\x20]*\z"

REJECT_REASONS = ("blank", "field_count", "bad_number")

# A clean field: plain decimal without padding or exponent. At most 300 integer digits keeps
# every such value finite as a double.
_CLEAN_NUMBER = r"[+-]?[0-9]{1,300}(?:\.[0-9]+)?"


def parse_number_fields(line: Column, d: int) -> Column:
    """``struct(reason, vec)`` for one line: ``vec`` is set when ``reason`` is null.

    A clean line (``d`` plain decimals separated by single commas, nothing else) is read by
    one pattern test, a split and ``d`` casts in generated code; every other line takes the
    general route below, which applies the full rule and finds the reason.
    """
    clean = r"\A" + ",".join([_CLEAN_NUMBER] * d) + r"\z"
    parts = F.split(line, ",", -1)
    clean_vec = F.array(*[parts[i].cast("double") for i in range(d)])
    accepted = F.struct(F.lit(None).cast("string").alias("reason"), clean_vec.alias("vec"))
    return F.when(line.rlike(clean), accepted).otherwise(_parse_general(line, d))


def _parse_general(line: Column, d: int) -> Column:
    fields = F.split(F.regexp_replace(line, _TRAILING_COMMAS, ""), ",", -1)
    # One regular expression per field both strips the padding and checks the syntax; a
    # field that does not match extracts as '' and casts to null.
    values = F.transform(fields, lambda f: F.regexp_extract(f, _FIELD, 1).try_cast("double"))
    all_finite = F.forall(
        values,
        lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))),
    )
    reason = (
        F.when(~line.rlike(_HAS_VISIBLE), F.lit("blank"))
        .when(F.size(fields) != d, F.lit("field_count"))
        .when(~all_finite, F.lit("bad_number"))
    )
    return F.struct(reason.alias("reason"), F.when(reason.isNull(), values).alias("vec"))

"""Column expressions shared by the operators; all of them are built-in Spark functions."""

from spreadkit.functions.columns import (
    md5_order_key,
    sq_distance,
    distance,
    utc_day,
    vector_columns,
)
from spreadkit.functions.numbers import DECIMAL_NUMBER, parse_number_fields
from spreadkit.functions.tokens import DIGITS_TOKEN, line_records, nonempty_tokens

__all__ = [
    "DECIMAL_NUMBER",
    "DIGITS_TOKEN",
    "distance",
    "line_records",
    "md5_order_key",
    "nonempty_tokens",
    "parse_number_fields",
    "sq_distance",
    "utc_day",
    "vector_columns",
]

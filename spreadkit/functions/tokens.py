"""Tokenizing labeled-record lines inside a single row, without any shuffle.

A line is a sequence of tokens separated by the space character U+0020 only; runs of spaces
give empty tokens, which are dropped. A token made of ASCII digits only is a record id and
sets the current id for the classes that follow it on the same line; every other token is a
class. The current id starts at 0 on each line.

Carrying the id forward is a running state, which would normally need a window over the
exploded tokens (and with it a shuffle of every token by line). Instead the line is cut into
*segments* just before each id token: the first token of a segment is its id, and every other
token of the segment inherits that id. Splitting, per-segment tokenizing and flattening are all
linear in the line length and run inside one row.

Most lines are simply ``<id> <class>``; those are recognised by one regular expression and
never enter the higher-order functions of the general route.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A record id: ASCII digits only. \A and \z anchor the whole token (unlike ^...$, which would
# also accept a token ending in a line terminator).
DIGITS_TOKEN = r"\A[0-9]+\z"

# Cut a line at each space that directly precedes an id token; the id starts the next segment.
_SEGMENT_CUT = r" (?=[0-9]+(?: |\z))"


def nonempty_tokens(line: Column) -> Column:
    """The line's tokens split at U+0020, empty tokens dropped (tabs stay inside tokens)."""
    return F.filter(F.split(line, " ", -1), lambda t: t != F.lit(""))


def _checked_id(token: Column) -> Column:
    """Decimal value of a digit token; a value beyond 64 bits fails the job."""
    value = token.try_cast("bigint")
    message = F.concat(F.lit("record id out of 64-bit range: "), F.substring(token, 1, 40))
    return F.when(value.isNull(), F.raise_error(message)).otherwise(value)


# The common line shape, one id (at most 18 digits, so it always fits 64 bits) and one class
# token that is not all digits, separated by a single space.
_SIMPLE_LINE = r"\A([0-9]{1,18}) ([^ ]*[^0-9 ][^ ]*)\z"


def line_records(line: Column) -> Column:
    """Array of ``struct(token_no, record_id, class)`` for the class tokens of one line.

    ``token_no`` is the 0-based position of the token among the line's non-empty tokens
    (ids included), ``record_id`` the id in force at that token, ``class`` the token itself.
    Lines of the common ``<id> <class>`` shape are answered by one regular expression in
    generated code; all other lines take the general segment route.
    """
    simple = F.array(
        F.struct(
            F.lit(1).alias("token_no"),
            F.regexp_extract(line, _SIMPLE_LINE, 1).cast("bigint").alias("record_id"),
            F.regexp_extract(line, _SIMPLE_LINE, 2).alias("class"),
        )
    )
    return F.when(line.rlike(_SIMPLE_LINE), simple).otherwise(_general_records(line))


def _general_records(line: Column) -> Column:
    segments = F.split(line, _SEGMENT_CUT, -1)
    seg_tokens = F.transform(segments, nonempty_tokens)
    tagged = F.flatten(
        F.transform(
            seg_tokens,
            lambda ts: F.transform(
                ts,
                lambda t, i: F.struct(
                    ((i == 0) & ts[0].rlike(DIGITS_TOKEN)).alias("is_id"),
                    F.when(ts[0].rlike(DIGITS_TOKEN), _checked_id(ts[0]))
                    .otherwise(F.lit(0).cast("bigint"))
                    .alias("record_id"),
                    t.alias("class"),
                ),
            ),
        )
    )
    # Positions over all non-empty tokens, then keep the class tokens only.
    positioned = F.transform(
        tagged,
        lambda r, i: F.struct(
            r["is_id"].alias("is_id"),
            i.alias("token_no"),
            r["record_id"].alias("record_id"),
            r["class"].alias("class"),
        ),
    )
    classes = F.filter(positioned, lambda r: ~r["is_id"])
    return F.transform(
        classes,
        lambda r: F.struct(
            r["token_no"].alias("token_no"),
            r["record_id"].alias("record_id"),
            r["class"].alias("class"),
        ),
    )

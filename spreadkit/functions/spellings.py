"""Matching words that differ only in case or in their Unicode form."""

from __future__ import annotations

from unicodedata import normalize

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def caseless(word: str) -> str:
    """The form that all canonical caseless matches of a word share."""
    return normalize("NFD", normalize("NFD", word).casefold())


@pandas_udf(StringType())
def caseless_form(words: pd.Series) -> pd.Series:
    """:func:`caseless` of a column without nulls."""
    return words.map(caseless)

"""Comparison keys for roll numbers and titles.

* Roll key: Unicode case folding, canonical decomposition (NFD), then every
  combining mark removed. Spaces are kept, so ``'A1 '`` and ``'A1'`` differ.
  This is the uniqueness rule for student numbers.
* Title key: compatibility composition (NFKC), case folding, every run of
  white space made one space and both ends trimmed.

Pure-ASCII text is keyed inside the JVM (``lower`` is case folding there, and
NFD/NFKC leave ASCII unchanged); only other text goes through a vectorized
pandas UDF, so most rows never leave the JVM.
"""

from __future__ import annotations

import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def roll_key_text(text: str | None) -> str | None:
    """Roll key of one string (the rule the Spark columns implement)."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFD", text.casefold())
    return "".join(ch for ch in folded if not unicodedata.category(ch).startswith("M"))


def title_key_text(text: str | None) -> str | None:
    """Title key of one string (the rule the Spark columns implement)."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


# Ship the key functions to executors by value, so Python workers need only
# pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _roll_key_udf(texts: pd.Series) -> pd.Series:
    return texts.map(roll_key_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def _title_key_udf(texts: pd.Series) -> pd.Series:
    return texts.map(title_key_text, na_action="ignore")


# ASCII white space as Python's str.split sees it.
_ASCII_SPACE_RUN = r"[ \t\n\r\x0b\x0c\x1c-\x1f]+"


def _is_ascii(c: Column) -> Column:
    return F.octet_length(c) == F.char_length(c)


def _ascii_title_key(c: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(c), _ASCII_SPACE_RUN, " "))


def _with_key(df: DataFrame, column: str, out: str, jvm_key, udf) -> DataFrame:
    """One pass: ASCII text keyed in the JVM; the UDF receives only the other
    values (NULL in place of ASCII text, which costs a bit in the batch)."""
    c = F.col(column)
    plain = _is_ascii(c)
    return df.withColumn(out, F.coalesce(F.when(plain, jvm_key(c)),
                                         udf(F.when(~plain, c))))


def with_roll_key(df: DataFrame, column: str = "roll_no", out: str = "roll_key") -> DataFrame:
    """``df`` with the roll key of ``column`` added as ``out``."""
    return _with_key(df, column, out, F.lower, _roll_key_udf)


def with_title_key(df: DataFrame, column: str = "title", out: str = "title_key") -> DataFrame:
    """``df`` with the title key of ``column`` added as ``out``."""
    return _with_key(df, column, out, _ascii_title_key, _title_key_udf)

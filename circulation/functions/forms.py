"""Parsing and checking of raw form fields.

Request fields are raw text: NULL when the field is missing, otherwise exactly
what was typed. Checks never trim text, except where a number is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from circulation.schemas import MAX_TEXT, PRICE_TYPE

REQUIRED = "All fields are required!"
INVALID_PRICE = "Invalid price"
TOO_LONG = "Value too long"
DUPLICATE_ROLL = "Duplicate roll_no"
NOT_FOUND = "Record not found"
INVALID_REQUEST = "Invalid request"

# Leading or trailing white space, Unicode-aware (Java regex).
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# An optional sign, ASCII digits with at most one decimal point (at least one
# digit in all) and an optional exponent.
_PRICE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optional sign and one or more ASCII digits.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def _magnitude(number: Column) -> Column:
    """``p`` for a number text, not zero, of size 10^(p-1) up to below 10^p.

    Read from the digits alone: a decimal with a huge exponent is slow or
    impossible to build. Exponents of over nine digits count as a billion.
    """
    whole = F.length(F.regexp_extract(number, r"^[+-]?0*([0-9]*)", 1))
    zeros = F.length(F.regexp_extract(number, r"^[+-]?0*\.(0*)", 1))
    digits = F.regexp_extract(number, r"[eE][+-]?0*([0-9]*)$", 1)
    exponent = F.when(digits == "", 0).when(F.length(digits) > 9, 1_000_000_000) \
        .otherwise(digits.try_cast("int"))
    return F.when(whole > 0, whole).otherwise(-zeros).cast("long") + \
        F.when(number.rlike(r"[eE]-"), -exponent).otherwise(exponent)


def parse_price(text) -> Column:
    """Typed price text to DECIMAL(6,2), or NULL when it is not a valid price.

    The value is rounded half away from zero to two decimals and must then
    lie within -9999.99 to 9999.99. Zero is zero whatever its exponent, and a
    value too small for two decimals is 0.00.
    """
    trimmed = strip_space(text)
    magnitude = _magnitude(trimmed)
    zero = ~trimmed.rlike(r"^[^eE]*[1-9]") | (magnitude < -3)
    return F.when(~trimmed.rlike(_PRICE_TEXT), None).when(zero, F.lit(0).cast(PRICE_TYPE)).when(
        magnitude <= 5, trimmed.try_cast(PRICE_TYPE)).cast(PRICE_TYPE)


def price_label(price) -> Column:
    """``'$'`` and the price with two decimals, minus sign after the ``'$'``."""
    return F.concat(F.lit("$"), _col(price).cast(PRICE_TYPE).cast("string"))


def parse_record_id(text) -> Column:
    """A loan id typed as text: its BIGINT value, or NULL.

    NULL also when the number does not fit in 64 bits; ``record_id_kind``
    tells the cases apart.
    """
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("long"))


def is_numeric_id(text) -> Column:
    """True when the text is a sign and ASCII digits, after trimming."""
    return F.coalesce(strip_space(text).rlike(_INTEGER_TEXT), F.lit(False))


def missing(*cols) -> Column:
    """True when any field is NULL or empty (blank text is not missing)."""
    cond = F.lit(False)
    for c in cols:
        c = _col(c)
        cond = cond | c.isNull() | (c == F.lit(""))
    return cond


def too_long(*cols, limit: int = MAX_TEXT) -> Column:
    """True when any field is longer than ``limit`` Unicode code points."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.char_length(_col(c)) > F.lit(limit), F.lit(False))
    return cond


def book_form_error(title="title", author="author", price="price") -> Column:
    """First failing check of a book form: fields, price, then lengths."""
    return (
        F.when(missing(title, author, price), F.lit(REQUIRED))
        .when(parse_price(price).isNull(), F.lit(INVALID_PRICE))
        .when(too_long(title, author), F.lit(TOO_LONG))
    )


def loan_form_error(name="name", roll_no="roll_no", book_title="book_title") -> Column:
    """First failing per-request check of a loan form: fields, then lengths."""
    return (
        F.when(missing(name, roll_no, book_title), F.lit(REQUIRED))
        .when(too_long(name, roll_no, book_title), F.lit(TOO_LONG))
    )


def display_label(*cols) -> Column:
    """A book's label is its title; a loan's is ``name - book_title``."""
    return F.concat_ws(" - ", *[_col(c) for c in cols])

"""Numbers typed as text: stock quantities and numeric shelf labels.

A text is a number when it is optional ASCII white space, an optional sign,
ASCII digits with an optional decimal point (or a point followed by digits),
an optional exponent, and optional ASCII white space. Everything else
(``1,200``, ``１２``, ``nan``, ``N/A``, blanks) is junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"[ \t\n\x0B\f\r]*"
NUMBER_PATTERN = rf"^{_WS}[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?{_WS}\z"
_ASCII_SPACE_EDGES = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"


def is_number(text: Column) -> Column:
    """True when the text is a number; false for junk and for null."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def _number_text(text: Column) -> Column:
    return F.regexp_replace(text, _ASCII_SPACE_EDGES, "")


def number_value(text: Column) -> Column:
    """The text read as a double when it is a number, else null."""
    return F.when(is_number(text), _number_text(text).try_cast("double"))


def _shifted_digits(plain: Column) -> Column:
    """The whole digits of a number with an exponent, with the decimal point moved as text.

    So no rounding happens, however many digits there are. Null where nothing is
    left of the point, or far more digits than a bigint holds.
    """
    whole = F.regexp_extract(plain, r"^[+-]?([0-9]*)", 1)
    digits = F.concat(whole, F.regexp_extract(plain, r"^[+-]?[0-9]*\.([0-9]*)", 1))
    point = F.length(whole) + F.regexp_extract(plain, r"[eE]([+-]?[0-9]{1,9})\z", 1).try_cast("int")
    moved = F.when(point.between(1, F.length(digits) + 19), F.rpad(digits, point, F.lit("0")))
    return F.concat(F.when(plain.startswith("-"), "-").otherwise(""), moved)


def coerce_quantity(text: Column) -> Column:
    """Whole quantity: numbers truncate toward zero; junk, blanks and values outside bigint are 0.

    The digits before the point are the answer, however many decimals follow.
    """
    plain = _number_text(text)
    digits = F.when(plain.rlike("[eE]"), _shifted_digits(plain)).otherwise(F.regexp_extract(plain, r"^([+-]?[0-9]+)", 1))
    any_number = F.coalesce(F.when(is_number(text), digits.try_cast("bigint")), F.lit(0).cast("bigint"))
    # Nearly all quantities are plain digits, which need no further patterns.
    return F.when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint")).otherwise(any_number)

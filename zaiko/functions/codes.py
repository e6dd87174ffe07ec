"""Barcode canonicalisation.

Spreadsheets and exports write the same barcode as ``101``, ``0101`` or
``101.0``. A code that is optional leading zeros, ASCII digits and an optional
point followed by zeros becomes those digits without leading zeros (one digit
kept) and without the fraction; any other text is kept unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zaiko.functions.text import is_blank

NUMERIC_CODE_PATTERN = r"^0*([0-9]+)(?:\.0+)?\z"


def is_numeric_code(code: Column) -> Column:
    return code.rlike(NUMERIC_CODE_PATTERN)


def canonical_code(code: Column) -> Column:
    """One key for every spelling of a numeric barcode; null or '' stays missing (null)."""
    # Most codes are canonical already, which is quicker to see than to replace.
    return F.when(code.rlike(r"^[1-9][0-9]*\z"), code).when(~is_blank(code), F.regexp_replace(code, NUMERIC_CODE_PATTERN, "$1"))

"""Shelf resolution, usability and display labels."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

from zaiko.functions.constants import DASH, WAREHOUSE
from zaiko.functions.quantity import number_value
from zaiko.functions.text import has_digit, strip_unicode


def resolve_line_shelf(line_shelf: Column, master_shelf: Column) -> Column:
    """The stock line's shelf, else its master row's shelf, else '-'. Empty texts count as missing."""
    return F.coalesce(
        F.when(line_shelf != "", line_shelf), F.when(master_shelf != "", master_shelf), F.lit(DASH)
    )


# Every spelling of 'nan' in upper and lower case. Lower-casing all shelves to find them takes longer.
NAN_SPELLINGS = ["".join(letters) for letters in itertools.product("nN", "aA", "nN")]


def is_usable_shelf(shelf: Column) -> Column:
    """A totals shelf is usable unless it is exactly '-' or, in any case, 'nan' (no trimming)."""
    return shelf.isNotNull() & (shelf != DASH) & ~shelf.isin(NAN_SPELLINGS)


def shelf_label(raw_shelf: Column) -> Column:
    """Display label: stripped, one trailing '.0' removed, '倉庫' when no digit remains."""
    stripped = strip_unicode(F.coalesce(raw_shelf, F.lit(DASH)))
    trimmed = F.regexp_replace(stripped, r"\.0\z", "")
    # Most shelves are plain numbers, which are their own label.
    return F.when(raw_shelf.rlike(r"^[0-9]+\z"), raw_shelf).when(has_digit(trimmed), trimmed).otherwise(F.lit(WAREHOUSE))


def shelf_sort_value(label: Column) -> Column:
    """The label read as a number, or null; numeric shelves sort first, in value order."""
    return number_value(label)


def is_warehouse(label: Column) -> Column:
    return label == WAREHOUSE

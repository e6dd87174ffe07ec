"""Unicode-aware text expressions that stay inside the JVM.

Spark's ``trim`` keeps tabs and U+3000 and ``\\d`` misses characters such as
'１' or '①', so stripping and digit tests are written as Java regular
expressions instead.
"""

from __future__ import annotations

import functools
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the information separators U+001C..U+001F, which
# count as white space for stripping.
_SPACE = r"[\s\x1c-\x1f]"
STRIP_PATTERN = rf"(?U)^{_SPACE}+|{_SPACE}+\z"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (U+3000 and U+001C-U+001F included)."""
    return F.regexp_replace(col, STRIP_PATTERN, "")


@functools.lru_cache(maxsize=1)
def digit_class() -> str:
    """A Java regex character class of every character whose numeric type is Decimal or Digit.

    Built from the Unicode database by rule: a code point is a digit when it has
    a digit value (this covers '１', '①' and '²', but not '一' or '½').
    """
    ranges: list[tuple[int, int]] = []
    for cp in range(sys.maxunicode + 1):
        if chr(cp).isdigit():
            if ranges and ranges[-1][1] == cp - 1:
                ranges[-1] = (ranges[-1][0], cp)
            else:
                ranges.append((cp, cp))
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


def has_digit(col: Column) -> Column:
    """True when any character of the text is a digit in the Unicode sense."""
    return col.rlike(digit_class())


def normalise_header(col: Column) -> Column:
    """Header text as compared with aliases: stripped of white space and lower-cased."""
    return F.lower(strip_unicode(col))


def is_blank(col: Column) -> Column:
    """Null or the empty text."""
    return col.isNull() | (col == "")


def blank_to_null(col: Column) -> Column:
    """The text, or null when it is null or empty."""
    return F.when(col != "", col)

"""Change between the oldest and the newest count of a product."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zaiko.functions.constants import DASH

# The rate text is only shown for a base above this quantity.
LABEL_MIN_BASE = 10


def stock_delta(old: Column, new: Column) -> Column:
    return new - old


def change_rate(old: Column, new: Column) -> Column:
    """Percent change, in double precision, dividing first; null when the base is not positive."""
    return F.when(old > 0, ((new - old) / old) * F.lit(100.0))


def change_label(old: Column, new: Column) -> Column:
    """Signed percent to one decimal, or '-' for a base of 10 or less.

    Rounding is half-even on the exact binary value (6.25 gives '+6.2%'), in plain
    digits without grouping; '+' only above zero, so a tiny fall reads '-0.0%'.
    """
    rate = ((new - old) / old) * F.lit(100.0)
    text = F.call_function("format_number", rate, F.lit("0.0"))
    signed = F.concat(F.when(rate > 0, F.lit("+")).otherwise(F.lit("")), text, F.lit("%"))
    return F.when(old <= LABEL_MIN_BASE, F.lit(DASH)).otherwise(signed)


def change_direction(delta: Column) -> Column:
    """'up', 'down' or 'flat' by the sign of the stock change."""
    return F.when(delta > 0, "up").when(delta < 0, "down").otherwise("flat")

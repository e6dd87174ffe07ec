"""Column expressions used by the operators; all run as built-in Spark expressions."""

from zaiko.functions.codes import canonical_code, is_numeric_code
from zaiko.functions.quantity import coerce_quantity, is_number, number_value
from zaiko.functions.rates import change_direction, change_label, change_rate, stock_delta
from zaiko.functions.shelves import (
    is_usable_shelf,
    is_warehouse,
    resolve_line_shelf,
    shelf_label,
    shelf_sort_value,
)
from zaiko.functions.text import has_digit, normalise_header, strip_unicode

__all__ = [
    "canonical_code",
    "change_direction",
    "change_label",
    "change_rate",
    "coerce_quantity",
    "has_digit",
    "is_number",
    "is_numeric_code",
    "is_usable_shelf",
    "is_warehouse",
    "normalise_header",
    "number_value",
    "resolve_line_shelf",
    "shelf_label",
    "shelf_sort_value",
    "stock_delta",
    "strip_unicode",
]

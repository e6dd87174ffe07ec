"""Sources: the inventory tables and spreadsheet workbooks."""

from zaiko.sources.tables import Inventory, read_table

__all__ = ["Inventory", "read_table"]

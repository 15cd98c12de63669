"""Reading source tables and writing result tables."""

from planforge.sources.tables import read_table, upper_columns
from planforge.sources.store import TableStore

__all__ = ["read_table", "upper_columns", "TableStore"]

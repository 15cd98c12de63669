"""Column expressions: text cleaning, number parsing and display formats."""

from planforge.functions.text import blank_to_null, strip_ws, to_number, whole_number
from planforge.functions.formats import format_dollars

__all__ = ["blank_to_null", "strip_ws", "to_number", "whole_number", "format_dollars"]

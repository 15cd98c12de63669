"""Display formats for report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_dollars(col: Column | str) -> Column:
    """'$' followed by the value rounded to two places (ties to even), with
    thousands separators: 1234567.125 -> '$1,234,567.12', -1234.5 -> '$-1,234.50'.
    NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("$"), F.format_number(c, 2))

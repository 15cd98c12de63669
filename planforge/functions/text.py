"""Text cleaning expressions that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that Python's str.strip() removes, in order: the ASCII controls
# TAB..CR, the separators 0x1C..0x1F, SPACE, NEL, NBSP, OGHAM SPACE MARK, EN
# QUAD..HAIR SPACE, LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM
# MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITE_SPACE_CODE_POINTS = (
    list(range(0x09, 0x0E)) + list(range(0x1C, 0x20)) + [0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITE_SPACE_CHARS = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)
# The same set as a regex character class that Java and RE2 both accept.
WHITE_SPACE_CLASS = "[" + "".join(f"\\x{{{c:x}}}" for c in WHITE_SPACE_CODE_POINTS) + "]"

# A whole number written as text, optionally with a zero fraction ("2006.0").
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    Inner spaces and case are kept; NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def whole_number(col: Column | str) -> Column:
    """Parse trimmed text such as '2006', ' 2006' or '2006.0' to an int.

    Anything else ('N/A', empty, a real fraction, overflow) gives NULL.
    Equivalent to matching ``WHOLE_NUMBER`` on the trimmed text and casting
    the part before the point, but made of plain string functions: the part
    before the first point must cast to an int and the rest may hold only
    zeros.
    """
    t = strip_ws(col)
    whole = F.substring_index(t, ".", 1)
    fraction = F.substring(t, F.length(whole) + F.lit(2), F.length(t) + F.lit(1))
    digits_only = F.translate(whole, "+-0123456789", "") == ""
    return F.when(digits_only & (F.translate(fraction, "0", "") == ""), whole.try_cast("int"))


def blank_to_null(col: Column | str, markers: tuple[str, ...] = ("N/A",)) -> Column:
    """Trim a text cell and turn empty text or a missing-value marker into NULL."""
    t = strip_ws(col)
    return F.when((t == "") | t.isin(*markers), F.lit(None).cast("string")).otherwise(t)


def to_number(col: Column | str, dtype: str = "int") -> Column:
    """Text to a number, NULL when it does not parse.

    Parsing goes through ``decimal(38,10)`` first, so 'NaN', 'Infinity' and
    '12d' (which a cast to double accepts) give NULL; a fractional value cast
    to an integer type gives NULL rather than a truncated number.
    """
    c = F.col(col) if isinstance(col, str) else col
    d = strip_ws(c).try_cast("decimal(38,10)")
    if dtype in ("int", "bigint", "smallint", "tinyint", "long", "integer"):
        return F.when(d == F.floor(d), d.try_cast(dtype))
    return d.try_cast(dtype)

"""Fragments for the reference SQL (DuckDB dialect) that states what jobs return."""

from __future__ import annotations

from planforge.functions.text import WHITE_SPACE_CLASS, WHOLE_NUMBER


def sql_strip(col: str) -> str:
    """SQL for the same edge trimming as ``planforge.functions.strip_ws``."""
    ws = WHITE_SPACE_CLASS
    return f"regexp_replace({col}, '^{ws}+|{ws}+$', '', 'g')"


def sql_whole_number(col: str) -> str:
    """SQL for ``planforge.functions.whole_number``."""
    t = sql_strip(col)
    return (
        f"CASE WHEN regexp_matches({t}, '{WHOLE_NUMBER}') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )

"""Reference SQL (DuckDB dialect) for the upload jobs that do not depend on
the order of files: parsing, header checks, previews, repeated keys and the
unchecked append.  Tests compare each job with its statement."""

from __future__ import annotations

from planforge.plans.sql_text import sql_strip, sql_whole_number
from planforge.schema import MONTHS, PLAN_COLUMNS

_PLAN_LIST = "[" + ", ".join(f"'{c}'" for c in PLAN_COLUMNS) + "]"


def _cell(name: str) -> str:
    pos = f"COALESCE(list_position(header, '{name}'), 0)"
    return f"CASE WHEN {pos} > 0 THEN fields[{pos}] END"


def _clean(name: str) -> str:
    t = sql_strip(_cell(name))
    return f"CASE WHEN {t} IN ('', 'N/A') THEN NULL ELSE {t} END"


def _typed(name: str) -> str:
    if name == "YEAR":
        return f"{sql_whole_number(_clean(name))} AS YEAR"
    if name in MONTHS:
        return f"TRY_CAST({_clean(name)} AS DECIMAL(18,4)) AS {name}"
    return f"{_clean(name)} AS {name}"


_TYPED = ", ".join(_typed(c) for c in PLAN_COLUMNS)

UPLOAD_LINES_SQL = f"""
l AS (SELECT upload_id, line_no,
             regexp_replace(regexp_replace(line, '\\r+$', ''), '^\\x{{feff}}', '') AS t
      FROM plan_uploads),
ne AS (SELECT * FROM l WHERE t <> ''),
h AS (SELECT upload_id, MIN(line_no) AS hl FROM ne GROUP BY upload_id),
f AS (SELECT ne.upload_id, ne.line_no, h.hl,
             list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1),
                            lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                      THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS fields
      FROM ne JOIN h USING (upload_id)),
hdr AS (SELECT upload_id, list_transform(fields, lambda x: upper({sql_strip('x')})) AS header
        FROM f WHERE line_no = hl),
d AS (SELECT f.upload_id, f.line_no, f.fields, hdr.header, len(f.fields) = len(hdr.header) AS ok
      FROM f JOIN hdr USING (upload_id) WHERE f.line_no > f.hl),
bad AS (SELECT DISTINCT upload_id FROM d WHERE NOT ok),
rows AS (SELECT upload_id AS UPLOAD_ID, line_no AS LINE_NO, {_TYPED},
                {_clean('NOTES')} AS NOTES, ok, upload_id IN (SELECT upload_id FROM bad) AS parse_error
         FROM d)
"""

UPLOAD_PARSE_ROWS_SQL = f"""WITH {UPLOAD_LINES_SQL}
SELECT UPLOAD_ID, LINE_NO, {", ".join(PLAN_COLUMNS)} FROM rows WHERE ok
"""

UPLOAD_PREVIEW_ROWS_SQL = f"""WITH {UPLOAD_LINES_SQL}
SELECT UPLOAD_ID, LINE_NO, {", ".join(PLAN_COLUMNS)} FROM rows WHERE NOT parse_error
QUALIFY row_number() OVER (PARTITION BY UPLOAD_ID ORDER BY LINE_NO) <= 20
"""

UPLOAD_HEADER_CHECK_SQL = f"""WITH {UPLOAD_LINES_SQL}
SELECT upload_id AS UPLOAD_ID, header AS COLUMNS,
       list_sort(list_filter({_PLAN_LIST}, lambda x: NOT list_contains(header, x))) AS MISSING,
       list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains({_PLAN_LIST}, x)))) AS EXTRA,
       len(list_filter({_PLAN_LIST}, lambda x: NOT list_contains(header, x))) = 0
         AND len(list_filter(header, lambda x: NOT list_contains({_PLAN_LIST}, x))) = 0 AS MATCHES
FROM hdr
"""

_KEY = ", ".join(["FORECAST", "YEAR", "PRODUCT", "METRIC"])

UPLOAD_DUPLICATE_KEYS_SQL = f"""WITH {UPLOAD_LINES_SQL},
k AS (SELECT CAST(NULL AS BIGINT) AS UPLOAD_ID, CAST(NULL AS INTEGER) AS LINE_NO,
             {sql_strip('forecast')} AS FORECAST, year AS YEAR, {sql_strip('product')} AS PRODUCT,
             {sql_strip('metric')} AS METRIC FROM forecast_plan
      UNION ALL
      SELECT UPLOAD_ID, LINE_NO, FORECAST, YEAR, PRODUCT, METRIC FROM rows WHERE NOT parse_error)
SELECT *, COUNT(*) OVER (PARTITION BY {_KEY}) AS COPIES FROM k
QUALIFY COUNT(*) OVER (PARTITION BY {_KEY}) > 1
"""

PLAN_CSV_APPEND_UNCHECKED_SQL = f"""WITH {UPLOAD_LINES_SQL}
SELECT forecast AS FORECAST, year AS YEAR, product AS PRODUCT, metric AS METRIC,
       {", ".join(f"{m.lower()} AS {m}" for m in MONTHS)}, CAST(NULL AS VARCHAR) AS NOTES
FROM forecast_plan
UNION ALL
SELECT {", ".join(PLAN_COLUMNS)}, NOTES FROM rows WHERE NOT parse_error
"""

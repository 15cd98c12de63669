"""Reference SQL (DuckDB dialect, over the stored tables registered under
their own names) stating what the plan jobs in ``plan_jobs`` return.  The
tests run each statement and compare it with its job."""

from __future__ import annotations

from planforge.plans.sql_text import sql_strip
from planforge.schema import MONTHS

_M = ", ".join(f"{m.lower()} AS {m}" for m in MONTHS)
_MONTHS = ", ".join(MONTHS)


def _normalized(table: str) -> str:
    return (
        f"SELECT {sql_strip('forecast')} AS FORECAST, CAST(year AS INTEGER) AS YEAR, "
        f"{sql_strip('product')} AS PRODUCT, {sql_strip('metric')} AS METRIC, {_M} FROM {table}"
    )


def _raw(table: str) -> str:
    return f"SELECT forecast AS FORECAST, year AS YEAR, product AS PRODUCT, metric AS METRIC, {_M} FROM {table}"


_SAME = " AND ".join(f"{{a}}.{k} IS NOT DISTINCT FROM {{b}}.{k}" for k in ["FORECAST", "YEAR", "PRODUCT", "METRIC"])


def _same(a: str, b: str) -> str:
    return _SAME.format(a=a, b=b)


_DIFFER = " OR ".join(f"b.{m} IS DISTINCT FROM d.{m}" for m in MONTHS)
_BD = f"WITH b AS ({_normalized('forecast_plan')}), d AS ({_normalized('plan_draft')})"
_OP = f"lower({sql_strip('op')})"
_EVENTS = (
    f"SELECT DISTINCT edit_id AS EDIT_ID, edited_at AS EDITED_AT, received_at AS RECEIVED_AT, "
    f"editor AS EDITOR, CASE WHEN {_OP} IN ('insert', 'update', 'delete') THEN {_OP} END AS OP, "
    f"{sql_strip('forecast')} AS FORECAST, CAST(year AS INTEGER) AS YEAR, {sql_strip('product')} AS PRODUCT, "
    f"{sql_strip('metric')} AS METRIC, {_M} FROM plan_edits"
)

PLAN_ADDED_ROWS_SQL = f"{_BD} SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM b WHERE {_same('b', 'd')})"

PLAN_REMOVED_ROWS_SQL = f"{_BD} SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM d WHERE {_same('b', 'd')})"

PLAN_COMMON_ROWS_SQL = f"{_BD} SELECT * FROM d WHERE EXISTS (SELECT 1 FROM b WHERE {_same('b', 'd')})"

PLAN_UPDATED_ROWS_SQL = f"{_BD} SELECT d.* FROM d JOIN b ON {_same('b', 'd')} WHERE {_DIFFER}"

PLAN_UPDATED_ROWS_BEFORE_SQL = f"{_BD} SELECT b.* FROM d JOIN b ON {_same('b', 'd')} WHERE {_DIFFER}"

PLAN_CHANGE_PREVIEW_SQL = f"""{_BD}
SELECT 'added' AS CHANGE_TYPE, * FROM d WHERE NOT EXISTS (SELECT 1 FROM b WHERE {_same('b', 'd')})
UNION ALL
SELECT 'removed', * FROM b WHERE NOT EXISTS (SELECT 1 FROM d WHERE {_same('b', 'd')})
UNION ALL
SELECT 'updated', d.* FROM d JOIN b ON {_same('b', 'd')} WHERE {_DIFFER}
"""

PLAN_HAS_CHANGES_SQL = f"SELECT EXISTS (SELECT 1 FROM ({PLAN_CHANGE_PREVIEW_SQL}) p) AS HAS_CHANGES"

PLAN_CHANGE_SUMMARY_SQL = f"""{_BD},
u AS (SELECT 0 AS s, * FROM b UNION ALL SELECT 1, * FROM d),
k AS (SELECT FORECAST, YEAR, PRODUCT, METRIC,
             COUNT(*) FILTER (WHERE s = 0) AS nb, COUNT(*) FILTER (WHERE s = 1) AS nd,
             {", ".join(f"bool_or(s = 0 AND {m} IS NOT NULL) AS b_{m}_set, max({m}) FILTER (WHERE s = 0) AS b_{m}, max({m}) FILTER (WHERE s = 1) AS d_{m}" for m in MONTHS)}
      FROM u GROUP BY ALL),
c AS (SELECT FORECAST, CASE WHEN nb = 0 THEN 'added' WHEN nd = 0 THEN 'removed'
                            WHEN {" OR ".join(f"b_{m} IS DISTINCT FROM d_{m}" for m in MONTHS)} THEN 'updated'
                            ELSE 'unchanged' END AS t FROM k)
SELECT FORECAST, COUNT(*) FILTER (WHERE t = 'added') AS ADDED, COUNT(*) FILTER (WHERE t = 'removed') AS REMOVED,
       COUNT(*) FILTER (WHERE t = 'updated') AS UPDATED, COUNT(*) FILTER (WHERE t = 'unchanged') AS UNCHANGED
FROM c GROUP BY FORECAST
"""

PLAN_KEYS_NORMALIZED_SQL = _normalized("plan_draft")

PLAN_BASE_SNAPSHOT_SQL = _raw("forecast_plan")

PLAN_SAVED_OVER_ITS_BASE_SQL = (
    f"{_BD} SELECT * FROM d WHERE FORECAST IS NOT NULL AND YEAR IS NOT NULL "
    f"AND PRODUCT IS NOT NULL AND METRIC IS NOT NULL"
)

PLAN_MERGE_UPSERT_SQL = f"""{_BD},
s AS (SELECT * FROM d WHERE FORECAST IS NOT NULL AND YEAR IS NOT NULL AND PRODUCT IS NOT NULL AND METRIC IS NOT NULL)
SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM s WHERE {_same('b', 's')})
UNION ALL SELECT * FROM s
"""

PLAN_DELETE_KEYS_SQL = f"""WITH b AS ({_normalized('forecast_plan')}),
e AS ({_EVENTS})
SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.OP = 'delete' AND {_same('b', 'e')})
"""

PLAN_INSERT_ROWS_SQL = f"""WITH b AS ({_normalized('forecast_plan')}),
e AS (SELECT *, row_number() OVER (PARTITION BY FORECAST, YEAR, PRODUCT, METRIC ORDER BY EDITED_AT, EDIT_ID) AS rn
      FROM ({_EVENTS}) x WHERE OP = 'insert')
SELECT * FROM b
UNION ALL
SELECT FORECAST, YEAR, PRODUCT, METRIC, {_MONTHS} FROM e
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM b WHERE {_same('b', 'e')})
"""

PLAN_KEY_CONFLICTS_SQL = f"""WITH b AS ({_normalized('forecast_plan')}),
e AS ({_EVENTS})
SELECT * FROM b WHERE EXISTS (SELECT 1 FROM e WHERE e.OP = 'insert' AND {_same('b', 'e')})
"""

PLAN_LOOKUP_KEYS_SQL = f"""SELECT * FROM ({_raw('forecast_plan')}) p
WHERE EXISTS (SELECT 1 FROM plan_edits e WHERE e.forecast = p.FORECAST AND e.year = p.YEAR
              AND e.product = p.PRODUCT AND e.metric = p.METRIC)
"""

PLAN_EDIT_LOG_DEDUP_SQL = _EVENTS

_LATEST = f"""l AS (SELECT *, row_number() OVER (PARTITION BY FORECAST, YEAR, PRODUCT, METRIC
                                          ORDER BY EDITED_AT DESC, EDIT_ID DESC) AS rn,
                   COUNT(*) OVER (PARTITION BY FORECAST, YEAR, PRODUCT, METRIC) AS EDITS
            FROM ({_EVENTS}) x WHERE OP IS NOT NULL)"""

PLAN_EDIT_LATEST_PER_KEY_SQL = f"""WITH {_LATEST}
SELECT FORECAST, YEAR, PRODUCT, METRIC, {_MONTHS}, EDIT_ID, EDITED_AT, OP, EDITS FROM l WHERE rn = 1
"""

PLAN_APPLY_EDIT_LOG_SQL = f"""WITH b AS ({_normalized('forecast_plan')}), {_LATEST}
SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.rn = 1 AND {_same('b', 'l')})
UNION ALL
SELECT FORECAST, YEAR, PRODUCT, METRIC, {_MONTHS} FROM l WHERE rn = 1 AND OP <> 'delete'
"""

PLAN_DUPLICATE_KEYS_SQL = f"""SELECT * EXCLUDE (nf, np, nm), COUNT(*) OVER (PARTITION BY nf, YEAR, np, nm) AS COPIES
FROM (SELECT {sql_strip('forecast')} AS nf, {sql_strip('product')} AS np, {sql_strip('metric')} AS nm,
             * FROM ({_raw('plan_draft')}) r) x
QUALIFY COUNT(*) OVER (PARTITION BY nf, YEAR, np, nm) > 1
"""

PLAN_NULL_KEY_ROWS_SQL = (
    f"SELECT * FROM ({_raw('plan_draft')}) r WHERE FORECAST IS NULL OR YEAR IS NULL "
    f"OR PRODUCT IS NULL OR METRIC IS NULL"
)

_KEY_CELLS = " UNION ALL ".join(
    f"SELECT forecast AS FORECAST, year AS YEAR, product AS PRODUCT, metric AS METRIC, "
    f"'{c}' AS COLUMN_NAME, CAST({c.lower()} AS VARCHAR) AS VALUE FROM plan_draft"
    for c in ["FORECAST", "YEAR", "PRODUCT", "METRIC"]
)

PLAN_DOMAIN_VIOLATIONS_SQL = f"""SELECT * FROM ({_KEY_CELLS}) c
WHERE VALUE IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM option_values o WHERE o.column_name = c.COLUMN_NAME AND o.value = c.VALUE)
"""

_MONTH_CELLS = " UNION ALL ".join(
    f"SELECT forecast AS FORECAST, year AS YEAR, product AS PRODUCT, metric AS METRIC, "
    f"'{m}' AS MONTH, {m.lower()} AS VALUE FROM plan_draft"
    for m in MONTHS
)

PLAN_RANGE_VIOLATIONS_SQL = f"SELECT * FROM ({_MONTH_CELLS}) c WHERE VALUE < 0"

PLAN_VALIDATION_REPORT_SQL = f"""
SELECT 'null_key' AS RULE, FORECAST, YEAR, PRODUCT, METRIC, COLUMN_NAME, VALUE FROM ({_KEY_CELLS}) c WHERE VALUE IS NULL
UNION ALL
SELECT 'duplicate_key', FORECAST, YEAR, PRODUCT, METRIC, NULL, NULL FROM ({PLAN_DUPLICATE_KEYS_SQL}) d
UNION ALL
SELECT 'domain', * FROM ({PLAN_DOMAIN_VIOLATIONS_SQL}) v
UNION ALL
SELECT 'range', FORECAST, YEAR, PRODUCT, METRIC, MONTH, CAST(VALUE AS VARCHAR) FROM ({PLAN_RANGE_VIOLATIONS_SQL}) r
"""

PLAN_MONTHS_LONG_SQL = " UNION ALL ".join(
    f"SELECT forecast AS FORECAST, year AS YEAR, product AS PRODUCT, metric AS METRIC, "
    f"{i + 1} AS MONTH, {m.lower()} AS VALUE FROM forecast_plan"
    for i, m in enumerate(MONTHS)
)

PLAN_ANNUAL_TOTALS_SQL = f"""SELECT forecast AS FORECAST, year AS YEAR, product AS PRODUCT, metric AS METRIC,
  CAST(CASE WHEN {" OR ".join(f"{m.lower()} IS NOT NULL" for m in MONTHS)}
            THEN {" + ".join(f"COALESCE({m.lower()}, 0)" for m in MONTHS)} END AS DECIMAL(28,4)) AS TOTAL,
  CAST({" + ".join(f"CAST({m.lower()} IS NOT NULL AS INTEGER)" for m in MONTHS)} AS INTEGER) AS FILLED
FROM forecast_plan
"""


def plan_version_compare_sql(a: str = "F26-Q1-V1", b: str = "F26-Q1-V2") -> str:
    wide = ", ".join(
        f"max({m}) FILTER (WHERE FORECAST = '{a}') AS a_{m}, max({m}) FILTER (WHERE FORECAST = '{b}') AS b_{m}"
        for m in MONTHS
    )
    months = " UNION ALL ".join(
        f"SELECT YEAR, PRODUCT, METRIC, {i + 1} AS MONTH, a_{m} AS VALUE_A, b_{m} AS VALUE_B FROM w"
        for i, m in enumerate(MONTHS)
    )
    return f"""WITH n AS ({_normalized('forecast_plan')}),
w AS (SELECT YEAR, PRODUCT, METRIC, {wide} FROM n WHERE FORECAST IN ('{a}', '{b}') GROUP BY ALL)
SELECT *, CAST(VALUE_B - VALUE_A AS DECIMAL(19,4)) AS DELTA FROM ({months}) x
"""


PLAN_VERSION_COMPARE_SQL = plan_version_compare_sql()

OPTION_VALUES_FOR_PRODUCT_SQL = "SELECT value AS VALUE FROM option_values WHERE column_name = 'PRODUCT'"

OPTION_VALUES_CLEAN_SQL = (
    "SELECT column_name AS COLUMN_NAME, value AS VALUE FROM option_values WHERE value IS NOT NULL AND value <> ''"
)

OPTION_LISTS_BY_COLUMN_SQL = """
SELECT c.COLUMN_NAME,
       COALESCE(list_sort(list(o.value) FILTER (WHERE o.column_name IS NOT NULL), 'ASC', 'NULLS FIRST'),
                []::VARCHAR[]) AS "VALUES"
FROM (VALUES ('FORECAST'), ('YEAR'), ('PRODUCT'), ('METRIC')) c(COLUMN_NAME)
LEFT JOIN option_values o ON o.column_name = c.COLUMN_NAME
GROUP BY c.COLUMN_NAME
"""

OPTION_LISTS_REPLACE_SQL = """
SELECT column_name AS COLUMN_NAME, value AS VALUE FROM option_values
WHERE column_name IN ('FORECAST', 'YEAR', 'PRODUCT', 'METRIC') AND value IS NOT NULL AND value <> ''
"""

PLAN_EDIT_STREAM_DEDUP_SQL = f"""SELECT DISTINCT edit_id AS EDIT_ID, edited_at AS EDITED_AT, received_at AS RECEIVED_AT,
  editor AS EDITOR, op AS OP, forecast AS FORECAST, year AS YEAR, product AS PRODUCT, metric AS METRIC, {_M}
FROM plan_edits
"""

PLAN_EDIT_ACTIVITY_WINDOWS_SQL = """SELECT date_trunc('hour', edited_at) AS WINDOW_START,
  COUNT(DISTINCT edit_id) AS EDITS, COUNT(DISTINCT editor) AS EDITORS
FROM plan_edits GROUP BY 1
"""

_KEYS = "FORECAST, YEAR, PRODUCT, METRIC"
_STATE = "struct_pack(" + ", ".join(f"{m} := {m}" for m in MONTHS) + ")"
# Every key's months in the base, the draft and the edited plan, NULL where it is absent.
_THREE_STATES = f"""WITH {_LATEST},
b AS (SELECT {_KEYS}, {_STATE} AS S FROM ({_normalized('forecast_plan')}) x),
d AS (SELECT {_KEYS}, {_STATE} AS S FROM ({_normalized('plan_draft')}) x
      WHERE FORECAST IS NOT NULL AND YEAR IS NOT NULL AND PRODUCT IS NOT NULL AND METRIC IS NOT NULL),
e AS (SELECT {_KEYS}, EDITOR, EDITED_AT, OP, {_STATE} AS S FROM l WHERE rn = 1),
k AS (SELECT {_KEYS} FROM b UNION SELECT {_KEYS} FROM d UNION SELECT {_KEYS} FROM e),
s AS (SELECT k.*, b.S AS B, d.S AS D, e.EDITOR, e.EDITED_AT,
             CASE WHEN e.OP IS NULL THEN b.S WHEN e.OP <> 'delete' THEN e.S END AS C
      FROM k LEFT JOIN b ON {_same('k', 'b')} LEFT JOIN d ON {_same('k', 'd')} LEFT JOIN e ON {_same('k', 'e')})"""

PLAN_SAVE_CONFLICTS_SQL = f"""{_THREE_STATES}
SELECT CASE WHEN C IS NULL THEN 'restore' WHEN D IS NULL THEN 'delete' ELSE 'overwrite' END AS CONFLICT,
       {_KEYS}, EDITOR, EDITED_AT, {', '.join(f'C.{m} AS {m}' for m in MONTHS)}
FROM s WHERE (B IS NOT NULL OR D IS NOT NULL) AND C IS DISTINCT FROM B AND C IS DISTINCT FROM D
"""

PLAN_SAVE_MERGE_SQL = f"""{_THREE_STATES},
m AS (SELECT {_KEYS}, CASE WHEN C IS NOT DISTINCT FROM B THEN D ELSE C END AS S FROM s)
SELECT {_KEYS}, {', '.join(f'S.{m} AS {m}' for m in MONTHS)} FROM m WHERE S IS NOT NULL
"""

PLAN_ROW_HISTORY_SQL = f"""
WITH e AS (SELECT * FROM ({_EVENTS}) x WHERE OP IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY {_KEYS}, EDITED_AT ORDER BY EDIT_ID DESC) = 1),
a AS (SELECT {_KEYS}, NULL AS EDITED_AT, NULL AS EDIT_ID, NULL AS EDITOR, NULL AS OP, {_MONTHS}
      FROM ({_normalized('forecast_plan')}) x
      UNION ALL SELECT {_KEYS}, EDITED_AT, EDIT_ID, EDITOR, OP, {_MONTHS} FROM e),
p AS (SELECT *, lead(EDITED_AT) OVER (PARTITION BY {_KEYS} ORDER BY EDITED_AT NULLS FIRST) AS VALID_TO FROM a)
SELECT {_KEYS}, EDITED_AT AS VALID_FROM, VALID_TO, EDIT_ID, EDITOR, {_MONTHS}
FROM p WHERE OP IS DISTINCT FROM 'delete'
"""

_OLD_MONTHS = ", ".join(f"lag({m}) OVER w AS OLD_{m}" for m in MONTHS)
_SAME_MONTHS = " AND ".join(f"{m} IS NOT DISTINCT FROM OLD_{m}" for m in MONTHS)
PLAN_EDIT_EFFECTS_SQL = f"""
WITH a AS (SELECT NULL AS EDIT_ID, NULL AS EDITED_AT, NULL AS EDITOR, NULL AS OP, {_KEYS}, {_MONTHS}, true AS THERE
           FROM ({_normalized('forecast_plan')}) x
           UNION ALL
           SELECT EDIT_ID, EDITED_AT, EDITOR, OP, {_KEYS}, {', '.join(f"CASE WHEN OP <> 'delete' THEN {m} END" for m in MONTHS)}, OP <> 'delete'
           FROM (SELECT DISTINCT EDIT_ID, EDITED_AT, EDITOR, OP, {_KEYS}, {_MONTHS} FROM ({_EVENTS}) x) y WHERE OP IS NOT NULL),
p AS (SELECT *, {_OLD_MONTHS}, coalesce(lag(THERE) OVER w, false) AS WAS, lag(EDIT_ID) OVER w AS PREVIOUS_EDIT_ID
      FROM a WINDOW w AS (PARTITION BY {_KEYS} ORDER BY EDITED_AT NULLS FIRST, EDIT_ID))
SELECT EDIT_ID, EDITED_AT, EDITOR, OP, {_KEYS},
       CASE WHEN THERE AND NOT WAS THEN 'added' WHEN WAS AND NOT THERE THEN 'removed'
            WHEN THERE AND NOT ({_SAME_MONTHS}) THEN 'changed' ELSE 'none' END AS EFFECT,
       PREVIOUS_EDIT_ID, {', '.join(f'OLD_{m}' for m in MONTHS)}, {_MONTHS}
FROM p WHERE EDIT_ID IS NOT NULL
"""


def plan_without_editor_sql(editor: str) -> str:
    """The plan without what one editor changed."""
    latest = ", ".join(
        f"arg_max({{'v': {m}}}, (N, EDITED_AT, EDIT_ID)) FILTER (N = 0 OR {m} IS DISTINCT FROM OLD_{m}) AS {m}" for m in MONTHS
    )
    return f"""
WITH o AS (SELECT 1 AS N, * FROM ({PLAN_EDIT_EFFECTS_SQL}) x WHERE EDITOR IS DISTINCT FROM '{editor}'
           UNION ALL BY NAME
           SELECT 0 AS N, TIMESTAMPTZ '1970-01-01' AS EDITED_AT, 0 AS EDIT_ID, 'stored' AS OP, * FROM ({_normalized('forecast_plan')}) x),
s AS (SELECT {_KEYS}, arg_max(OP, (N, EDITED_AT, EDIT_ID)) AS LAST_OP, {latest} FROM o GROUP BY {_KEYS})
SELECT {_KEYS}, {', '.join(f'{m}.v AS {m}' for m in MONTHS)} FROM s WHERE LAST_OP <> 'delete'
"""


_DRAFT_VALUES = " UNION ALL ".join(
    f"SELECT '{k}' AS COLUMN_NAME, {sql_strip(f'CAST({k} AS VARCHAR)')} AS VALUE FROM plan_draft"
    for k in ["FORECAST", "YEAR", "PRODUCT", "METRIC"]
)
OPTION_LISTS_EXTEND_SQL = f"""WITH o AS ({OPTION_LISTS_REPLACE_SQL}), v AS ({_DRAFT_VALUES})
SELECT * FROM o
UNION ALL
SELECT COLUMN_NAME, MIN(VALUE) FROM v
WHERE VALUE <> '' AND NOT EXISTS (SELECT 1 FROM o WHERE o.COLUMN_NAME = v.COLUMN_NAME
                                  AND lower({sql_strip('o.VALUE')}) = lower(v.VALUE))
GROUP BY COLUMN_NAME, lower(VALUE)
"""

_HELD = " UNION ALL ".join(f"SELECT '{k}' AS C, CAST({k} AS VARCHAR) AS V FROM plan_draft" for k in ["FORECAST", "YEAR", "PRODUCT", "METRIC"])
OPTION_VALUE_SUGGESTIONS_SQL = f"""
WITH o AS (SELECT DISTINCT column_name AS C, value AS V FROM option_values WHERE value IS NOT NULL),
w AS (SELECT C, V, COUNT(*) AS N FROM ({_HELD}) h WHERE V IS NOT NULL AND NOT EXISTS (SELECT 1 FROM o WHERE o.C = h.C AND o.V = h.V) GROUP BY C, V),
p AS (SELECT w.C, w.V, o.V AS S, levenshtein(lower({sql_strip('w.V')}), lower({sql_strip('o.V')})) AS D
      FROM w JOIN o ON o.C = w.C AND {sql_strip('o.V')} <> ''),
b AS (SELECT * FROM p WHERE D <= 2 QUALIFY rank() OVER (PARTITION BY C, V ORDER BY D) = 1)
SELECT w.C AS COLUMN_NAME, w.V AS VALUE, b.S AS SUGGESTION, b.D AS DISTANCE, w.N AS DRAFT_ROWS
FROM w LEFT JOIN b ON b.C = w.C AND b.V = w.V
"""

PLAN_TOTALS_AFTER_EDITS_SQL = f"""
SELECT FORECAST, YEAR, METRIC, COUNT(*) AS PLAN_ROWS, {", ".join(f"SUM({m}) AS {m}" for m in MONTHS)}
FROM ({PLAN_APPLY_EDIT_LOG_SQL}) GROUP BY ALL
"""

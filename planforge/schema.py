"""Column names and types shared by the plan and sales jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The composite key of a plan row.
PLAN_KEYS = ["FORECAST", "YEAR", "PRODUCT", "METRIC"]
# Key columns that hold text; YEAR is an integer.
TEXT_KEYS = ["FORECAST", "PRODUCT", "METRIC"]
# The twelve monthly measure columns, in calendar order.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
PLAN_COLUMNS = PLAN_KEYS + MONTHS

MEASURE = T.DecimalType(18, 4)

PLAN_SCHEMA = T.StructType(
    [
        T.StructField("FORECAST", T.StringType()),
        T.StructField("YEAR", T.IntegerType()),
        T.StructField("PRODUCT", T.StringType()),
        T.StructField("METRIC", T.StringType()),
    ]
    + [T.StructField(m, MEASURE) for m in MONTHS]
)

# Sales facts: regional measures reported by the dashboard.
REGIONS = ["NA_SALES", "EU_SALES", "JP_SALES", "OTHER_SALES"]
# The dashboard totals leave OTHER_SALES out and add the stored global figure.
TOTAL_MEASURES = ["NA_SALES", "EU_SALES", "JP_SALES", "GLOBAL_SALES"]
SALES_COLUMNS = [
    "RANK", "NAME", "PLATFORM", "YEAR", "GENRE", "PUBLISHER",
    "NA_SALES", "EU_SALES", "JP_SALES", "OTHER_SALES", "GLOBAL_SALES",
]

# Allowed-value table.
OPTION_COLUMNS = ["COLUMN_NAME", "VALUE"]

# Valid operations of the edit event log.
EDIT_OPS = ["insert", "update", "delete"]

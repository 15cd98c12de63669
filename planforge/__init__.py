"""planforge: keyed planning tables and sales reporting as Spark DataFrame jobs.

The library maintains a monthly plan table keyed by (FORECAST, YEAR, PRODUCT,
METRIC): it validates drafts, diffs them against the stored table, applies the
changes as set-based upserts and deletes, ingests CSV uploads and edit event
logs (in batch and as streams), keeps allowed-value lists for the key columns,
and reports on a game sales fact table.  Every operator is a function from
DataFrames to a DataFrame built from standard Spark operators.
"""

__version__ = "0.1.0"

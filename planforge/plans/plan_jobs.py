"""Jobs on the plan table, its drafts, edit events and allowed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planforge.operators import backtest, changes, diff, edits, history, merging, options, reshape, sketches, suggestions, validate
from planforge.operators.keys import (
    drop_null_keys,
    duplicate_rows,
    key_match,
    normalize_keys,
)
from planforge.functions.text import strip_ws
from planforge.schema import PLAN_COLUMNS, PLAN_KEYS, TEXT_KEYS
from planforge.session import run_dir
from planforge.sources.store import TableStore
from planforge.sources.tables import read_table


# -- inputs ----------------------------------------------------------------
def stored_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_plan").select(*PLAN_COLUMNS)


def draft_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plan_draft").select(*PLAN_COLUMNS)


def edit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plan_edits")


def option_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "option_values")


def managed_plan(spark: SparkSession, data_dir: str, job: str, partition_by: str | None = None) -> TableStore:
    """A run-unique store holding a copy of the stored plan as table
    ``forecast_plan``: the table a job then changes in place.  With
    ``partition_by`` the copy has normalised keys and is partitioned by that
    key column, so later saves rewrite only the partitions they change."""
    store = TableStore(spark, run_dir(spark, job))
    if partition_by:
        store.replace("forecast_plan", _normalized(stored_plan(spark, data_dir)), partition_by=partition_by)
    else:
        store.replace("forecast_plan", stored_plan(spark, data_dir))
    return store


def _normalized(df: DataFrame) -> DataFrame:
    return normalize_keys(df)


# -- diff of draft and stored plan ----------------------------------------
def plan_added_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return diff.added_rows(_normalized(stored_plan(spark, data_dir)), _normalized(draft_plan(spark, data_dir)))


def plan_removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return diff.removed_rows(_normalized(stored_plan(spark, data_dir)), _normalized(draft_plan(spark, data_dir)))


def plan_common_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return diff.common_rows(_normalized(stored_plan(spark, data_dir)), _normalized(draft_plan(spark, data_dir)))


def plan_updated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return diff.updated_rows(_normalized(stored_plan(spark, data_dir)), _normalized(draft_plan(spark, data_dir)))


def plan_updated_rows_before(spark: SparkSession, data_dir: str) -> DataFrame:
    return diff.updated_rows(_normalized(stored_plan(spark, data_dir)), _normalized(draft_plan(spark, data_dir)),
                             image="before")


def plan_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return diff.diff_tables(_normalized(stored_plan(spark, data_dir)), _normalized(draft_plan(spark, data_dir)))


def plan_has_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return diff.has_changes(_normalized(stored_plan(spark, data_dir)), _normalized(draft_plan(spark, data_dir)))


def plan_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return diff.change_summary(_normalized(stored_plan(spark, data_dir)), _normalized(draft_plan(spark, data_dir)))


def plan_keys_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalized(draft_plan(spark, data_dir))


# -- snapshot and saves ----------------------------------------------------
def plan_base_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored plan to a run-unique table: the base of a later save."""
    store = TableStore(spark, run_dir(spark, "plan_base_snapshot"))
    return store.replace("forecast_plan_base", stored_plan(spark, data_dir))


def plan_save_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the draft over a managed copy of the stored plan; read it back.

    The draft edits every forecast version of the stored plan, so the save
    replaces the table in one pass.  (For drafts that touch few versions,
    ``changes.save_changes(..., partition_by="FORECAST")`` on a table
    partitioned by version rewrites only the versions that change.)
    """
    store = managed_plan(spark, data_dir, "plan_save_changes")
    base = stored_plan(spark, data_dir)
    return changes.save_changes(store, "forecast_plan", base, draft_plan(spark, data_dir))


def plan_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the draft into a managed copy of the stored plan; nothing deleted."""
    store = managed_plan(spark, data_dir, "plan_merge_upsert")
    target = _normalized(store.read("forecast_plan"))
    source = _normalized(draft_plan(spark, data_dir))
    result = changes.merge_upsert(target, source)
    offending = duplicate_rows(drop_null_keys(source), PLAN_KEYS)
    return changes.replace_checked(store, "forecast_plan", result, "upsert source", offending)


def _three_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return merging.three_states(stored_plan(spark, data_dir), draft_plan(spark, data_dir), edit_log(spark, data_dir))


def plan_save_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where saving the draft would undo edits made since its base was taken."""
    return merging.save_conflicts(_three_states(spark, data_dir))


def plan_save_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save only the draft's own changes onto the edited plan, in a managed copy.

    Changes to rows that others changed too are held back and go to the run's
    ``held_back_changes`` table.
    """
    store = managed_plan(spark, data_dir, "plan_save_merge")
    states = _three_states(spark, data_dir)
    store.replace("held_back_changes", merging.held_back(states))
    return store.replace("forecast_plan", merging.merged_plan(states))


def plan_delete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every key that a delete event names from a managed copy of the plan."""
    store = managed_plan(spark, data_dir, "plan_delete_keys")
    deletes = edits.normalize_events(edit_log(spark, data_dir)).where(F.col("OP") == "delete")
    result = changes.delete_by_keys(_normalized(store.read("forecast_plan")), deletes, distinct=True)
    return store.replace("forecast_plan", result)


def plan_insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert events added to the plan, refusing keys it already holds.

    Refused inserts and the stored rows they clash with are written to the
    run's ``refused_inserts`` table.
    """
    store = TableStore(spark, run_dir(spark, "plan_insert_rows"))
    table = _normalized(stored_plan(spark, data_dir))
    events = edit_log(spark, data_dir).dropDuplicates(["EDIT_ID"])  # events may be delivered twice
    candidates = edits.normalize_events(events).where(F.col("OP") == "insert")
    result, refused = changes.insert_rows(table, candidates, edits.EVENT_ORDER)
    store.replace("refused_inserts", refused)
    return store.replace("forecast_plan", result)


def plan_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows holding the key of an incoming insert event."""
    inserts = edits.normalize_events(edit_log(spark, data_dir)).where(F.col("OP") == "insert")
    return key_match(_normalized(stored_plan(spark, data_dir)), inserts, PLAN_KEYS, "left_semi",
                     distinct_other=True)


def plan_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose raw key equals one named in the edit log (exact, NULL matches nothing)."""
    return key_match(stored_plan(spark, data_dir), edit_log(spark, data_dir), PLAN_KEYS,
                     "left_semi", null_safe=False, distinct_other=True)


# -- edit log ---------------------------------------------------------------
def plan_edit_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return edits.clean_edit_log(edit_log(spark, data_dir))


def plan_edit_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return edits.latest_per_key(edit_log(spark, data_dir))


def plan_apply_edit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the edit log onto a managed copy of the plan.

    Events with a NULL or unknown op go to the run's ``quarantined_edits`` table.
    """
    store = managed_plan(spark, data_dir, "plan_apply_edit_log")
    log = edit_log(spark, data_dir)
    store.replace("quarantined_edits", edits.invalid_events(log))
    return store.replace("forecast_plan", edits.replay(store.read("forecast_plan"), log))


def plan_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period of every plan row, with the edit that began it."""
    return history.row_history(stored_plan(spark, data_dir), edit_log(spark, data_dir))


def plan_edit_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each edit changed, against the row as it stood just before."""
    return history.edit_effects(stored_plan(spark, data_dir), edit_log(spark, data_dir))


UNDONE_EDITOR = "planner_001"


def plan_undo_editor(spark: SparkSession, data_dir: str, editor: str = UNDONE_EDITOR) -> DataFrame:
    """Write and return the plan without one planner's changes; everyone else's stay."""
    store = TableStore(spark, run_dir(spark, "plan_undo_editor"))
    return store.replace("forecast_plan", history.without_editor(stored_plan(spark, data_dir), edit_log(spark, data_dir), editor))


# -- validation -------------------------------------------------------------
def plan_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft rows whose normalised key another draft row shares, with COPIES."""
    draft = draft_plan(spark, data_dir)
    norm = [strip_ws(k).alias(f"_N_{k}") if k in TEXT_KEYS else F.col(k).alias(f"_N_{k}") for k in PLAN_KEYS]
    with_n = draft.select(*PLAN_COLUMNS, *norm)
    out = duplicate_rows(with_n, PLAN_KEYS, "COPIES", match_on=[f"_N_{k}" for k in PLAN_KEYS])
    return out.select(*PLAN_COLUMNS, "COPIES")


def plan_null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.null_key_rows(draft_plan(spark, data_dir))


def plan_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.domain_violations(draft_plan(spark, data_dir), option_values(spark, data_dir))


def plan_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.range_violations(draft_plan(spark, data_dir))


def plan_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rule violations of the draft; clean and quarantined rows are
    written to the run's ``draft_clean`` and ``draft_quarantine`` tables."""
    store = TableStore(spark, run_dir(spark, "plan_validation_report"))
    draft = draft_plan(spark, data_dir)
    report = store.replace("violations", validate.validation_report(draft, option_values(spark, data_dir)))
    clean, quarantined = validate.split_clean(draft, report)
    store.replace("draft_clean", clean)
    store.replace("draft_quarantine", quarantined)
    return report


# -- reshaping and statistics ---------------------------------------------
def plan_months_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.months_long(stored_plan(spark, data_dir))


def plan_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.annual_totals(stored_plan(spark, data_dir))


def plan_version_compare(spark: SparkSession, data_dir: str, a: str = "F26-Q1-V1",
                         b: str = "F26-Q1-V2") -> DataFrame:
    return reshape.version_compare(_normalized(stored_plan(spark, data_dir)), a, b)


def plan_distinct_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = stored_plan(spark, data_dir).select(strip_ws("FORECAST").alias("FORECAST"), "YEAR",
                                               strip_ws("PRODUCT").alias("PRODUCT"))
    return sketches.approx_distinct(plan, ["FORECAST", "YEAR"], "PRODUCT", "APPROX_PRODUCTS")


def plan_month_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = stored_plan(spark, data_dir).withColumn("METRIC", strip_ws("METRIC"))
    long = reshape.months_long(plan, ["METRIC"])
    return sketches.approx_quantiles(long, ["METRIC", "MONTH"], "VALUE", {"P50": 0.5, "P95": 0.95})


# -- allowed values -------------------------------------------------------
def option_values_for_column(spark: SparkSession, data_dir: str, column: str = "PRODUCT") -> DataFrame:
    return options.options_for(option_values(spark, data_dir), column)


def option_values_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return options.drop_blank_options(option_values(spark, data_dir))


def option_lists_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return options.options_map(spark, option_values(spark, data_dir))


def option_lists_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a managed copy of the allowed-value table with the edited lists.

    An edit that keeps no value is refused and the table stays as it was.
    """
    store = TableStore(spark, run_dir(spark, "option_lists_replace"))
    current = option_values(spark, data_dir)
    store.replace("option_values", current.select("COLUMN_NAME", "VALUE"))
    edited = options.edited_options(current)
    return replace_options(store, "option_values", edited)


def option_lists_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the draft's new key values to a managed copy of the allowed-value table."""
    store = TableStore(spark, run_dir(spark, "option_lists_extend"))
    current = option_values(spark, data_dir)
    store.replace("option_values", current.select("COLUMN_NAME", "VALUE"))
    return replace_options(store, "option_values", options.extended_options(current, draft_plan(spark, data_dir)))


def option_value_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each draft key value that isn't allowed, the allowed ones that it was probably meant to be."""
    return suggestions.suggest_values(draft_plan(spark, data_dir), option_values(spark, data_dir), PLAN_KEYS)


def replace_options(store: TableStore, name: str, edited: DataFrame) -> DataFrame:
    """Replace table ``name`` with ``edited`` unless it is empty.

    The emptiness test reads at most one row.
    """
    if edited.isEmpty():
        raise options.EmptyOptionsError("no allowed values left; the table was not changed")
    return store.replace(name, edited)


# -- drafting and review -----------------------------------------------------
def plan_next_year_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """A next-year draft per product and metric from the stored plan's history."""
    from planforge.operators.forecasting import next_year_draft

    return next_year_draft(_normalized(stored_plan(spark, data_dir)))


def plan_draft_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past years' figures beside those that a draft would have proposed from the years before.

    The run's ``draft_errors`` table has the total errors per metric and year.
    """
    store = TableStore(spark, run_dir(spark, "plan_draft_backtest"))
    past = store.replace("past_years", backtest.past_years(stored_plan(spark, data_dir)))
    chosen = store.replace("chosen_methods", backtest.chosen_methods(past))
    tested = store.replace("tested_drafts", backtest.backtest(past, chosen))
    store.replace("draft_errors", backtest.error_report(tested))
    return tested


def plan_edit_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct edit event scored for how unusual its change is."""
    from planforge.operators.anomaly import edit_anomaly_scores

    return edit_anomaly_scores(edit_log(spark, data_dir), stored_plan(spark, data_dir))

"""Three-way merges, row histories and extended option lists on small made-up plans."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from planforge.operators import history, merging, options
from planforge.operators.anomaly import edit_anomaly_scores
from planforge.schema import MONTHS, PLAN_SCHEMA

T = [dt.datetime(2026, 1, day) for day in range(1, 6)]


def plan(spark, months: dict):
    rows = [("F", 2026, product, "Units", Decimal(jan), *[None] * 11) for product, jan in months.items()]
    return spark.createDataFrame(rows, PLAN_SCHEMA)


def events(spark, rows):
    """Edit events (id, time, operation, product, January) by a made-up planner."""
    df = spark.createDataFrame(rows, "EDIT_ID long, EDITED_AT timestamp, OP string, PRODUCT string, JAN int")
    months = [F.col("JAN").cast("decimal(18,4)").alias("JAN"), *[F.lit(None).cast("decimal(18,4)").alias(m) for m in MONTHS[1:]]]
    return df.select("EDIT_ID", "EDITED_AT", F.lit("ann").alias("EDITOR"), "OP", F.lit("F").alias("FORECAST"),
                     F.lit(2026).alias("YEAR"), "PRODUCT", F.lit("Units").alias("METRIC"), *months)


def test_merge_keeps_both_sides_changes_and_holds_clashes_back(spark):
    base = plan(spark, {"mine": 1, "theirs": 1, "clash": 1, "gone": 1, "dropped": 1})
    draft = plan(spark, {"mine": 2, "theirs ": 1, "clash": 2, "gone": 1, "new": 5})
    edits = events(spark, [(1, T[0], "UPDATE ", "theirs", 3), (2, T[0], "update", "clash", 3), (3, T[0], "delete", "gone", None)])
    states = merging.three_states(base, draft, edits)
    merged = {r.PRODUCT: int(r.JAN) for r in merging.merged_plan(states).collect()}
    assert merged == {"mine": 2, "theirs": 3, "clash": 3, "new": 5}
    assert [(r.PRODUCT, int(r.DRAFT_JAN), int(r.JAN)) for r in merging.held_back(states).collect()] == [("clash", 2, 3)]
    conflicts = {r.PRODUCT: r.CONFLICT for r in merging.save_conflicts(states).collect()}
    assert conflicts == {"theirs": "overwrite", "clash": "overwrite", "gone": "restore"}


def test_merge_leaves_the_plan_alone_without_changes(spark):
    base, none = plan(spark, {"a": 1, "b": 2}), events(spark, [])
    edits = events(spark, [(1, T[0], "update", "a", 7), (2, T[1], "insert", "c", 8)])
    unedited = merging.merged_plan(merging.three_states(base, base, edits))
    assert {r.PRODUCT: int(r.JAN) for r in unedited.collect()} == {"a": 7, "b": 2, "c": 8}
    draft = plan(spark, {"b": 3})
    assert [int(r.JAN) for r in merging.merged_plan(merging.three_states(base, draft, none)).collect()] == [3]


def test_merge_refuses_repeated_keys(spark):
    base = plan(spark, {"a": 1, "a ": 1})
    with pytest.raises(Exception, match="PLANFORGE_DUPLICATE_KEY"):
        merging.save_conflicts(merging.three_states(base, base, events(spark, []))).collect()


def test_history_follows_a_row_through_deletion_and_return(spark):
    later = T[0] + dt.timedelta(hours=1)
    log = [(1, T[0], "update", "a", 2), (1, T[0], "update", "a", 2), (2, T[0], "update", "a", 3), (3, later, "update", "a", 4),
           (4, T[2], "delete", "a", None), (5, T[4], "insert", "a", 5), (6, T[1], "upsert", "a", 9)]
    rows = history.row_history(plan(spark, {"a": 1, "b": 1}), events(spark, log)).collect()
    periods = {(r.PRODUCT, r.VALID_FROM, r.VALID_TO, r.EDIT_ID, int(r.JAN)) for r in rows}
    assert len(rows) == 5 and periods == {
        ("a", None, T[0], None, 1), ("a", T[0], later, 2, 3), ("a", later, T[2], 3, 4), ("a", T[4], None, 5, 5),
        ("b", None, None, None, 1)}


def test_extended_options_add_new_values_once(spark):
    listed = spark.createDataFrame([("PRODUCT", " Ab "), ("PRODUCT", ""), ("PRODUCT", None), ("REGION", "x")],
                                   "COLUMN_NAME string, VALUE string")
    draft = plan(spark, {"ab": 1, "cd": 1, "Cd ": 1, " ": 1})
    once = options.extended_options(listed, draft)
    assert sorted(map(tuple, once.collect())) == [
        ("FORECAST", "F"), ("METRIC", "Units"), ("PRODUCT", " Ab "), ("PRODUCT", "Cd"), ("YEAR", "2026")]
    assert options.extended_options(once, draft).count() == once.count()


def test_edits_are_compared_with_the_row_just_before(spark):
    hour = dt.timedelta(hours=1)
    log = [(1, T[0], "update", "a", 2), (2, T[0] + hour, "update", "a", 2), (3, T[2], "delete", "a", None), (4, T[2], "delete", "a", None),
           (5, T[3], "update", "a", None), (6, T[3], "insert", "new", 7), (7, T[4], "update", "new", 8), (1, T[0], "update", "a", 2), (8, T[1], "upsert", "a", 9)]
    rows = {r.EDIT_ID: r for r in history.edit_effects(plan(spark, {"a": 1, "b": 1}), events(spark, log)).collect()}
    assert {i: (r.EFFECT, r.PREVIOUS_EDIT_ID, r.OLD_JAN, r.JAN) for i, r in rows.items()} == {
        1: ("changed", None, 1, 2), 2: ("none", 1, 2, 2), 3: ("removed", 2, 2, None), 4: ("none", 3, None, None),
        5: ("added", 4, None, None), 6: ("added", None, None, 7), 7: ("changed", 6, 7, 8)}
    with pytest.raises(Exception, match="PLANFORGE_DUPLICATE_KEY"):
        history.edit_effects(plan(spark, {"a": 1, "a ": 1}), events(spark, log)).collect()


def test_edits_without_a_time_or_product_follow_the_stored_row(spark):
    log = [(4, T[0], "update", None, 5), (2, None, "update", None, 3), (1, None, "update", None, 2), (1, None, "update", None, 2),
           (3, None, "delete", "new", None), (5, T[0], "insert", "new", 6)]
    found = history.edit_effects(plan(spark, {None: 1, "b": 1}), events(spark, log))
    assert sorted((r.EDIT_ID, r.EFFECT, r.PREVIOUS_EDIT_ID, r.OLD_JAN, r.JAN) for r in found.collect()) == [
        (1, "changed", None, 1, 2), (2, "changed", 1, 2, 3), (3, "none", None, None, None), (4, "changed", 2, 3, 5), (5, "added", 3, None, 6)]


def test_stored_rows_are_shuffled_once_to_meet_their_edits(spark):
    found = history.edit_effects(plan(spark, {"a": 1, "b": 1}), events(spark, [(1, T[0], "update", "a", 2), (2, T[0], "update", "a", 3)]))
    found.collect()
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Scan ExistingRDD[FORECAST") == 1
    assert len(re.findall(r"[-:] Exchange hashpartitioning\([^)]*_DAY", final)) == 1


def test_undoing_one_editor_keeps_what_others_did(spark):
    log = [(1, T[0], "update", "a", 2), (2, T[1], "update", "b", 5), (3, T[2], "delete", "b", None), (4, T[2], "insert", "c", 9)]
    by_bob = events(spark, [(5, T[1], "update", "a", 7), (6, T[3], "delete", "a", None), (7, T[3], "insert", "b", 8), (8, T[3], "delete", "d", None),
                            (9, T[4], "insert", "e", 1)]).withColumn("EDITOR", F.lit("bob"))
    stored, edits = plan(spark, {"a": 1, "b": 1, "d": 1}), events(spark, log).unionByName(by_bob)
    found = lambda editor: {r.PRODUCT: r.JAN and int(r.JAN) for r in history.without_editor(stored, edits, editor).collect()}
    assert found("bob") == {"a": 2, "c": 9, "d": 1}
    assert found("nobody") == {"b": 8, "c": 9, "e": 1}


def test_anomaly_scores_follow_the_state_before_each_edit(spark):
    # A large change and then a small one to the same row; an update of a row that the log inserted.
    usual = [(100 + i, T[0], "update", f"u{i}", 100 + i) for i in range(40)]
    log = [*usual, (1, T[1], "update", "u0", 10_000), (2, T[2], "update", "u0", 10_001), (3, T[1], "insert", "new", 5), (4, T[2], "update", "new", 6)]
    stored = plan(spark, {f"u{i}": 100 for i in range(40)})
    flags = {r.EDIT_ID: r.FLAGS for r in edit_anomaly_scores(events(spark, log), stored).collect()}
    assert flags[1] == ["large_change"] and flags[2] == [] and flags[4] == [] and len(flags) == 44

"""Scores for how unusual each edit event's change is, to flag edits for review.

Every distinct edit event is compared with the row of its key as it stood just
before (if any), whether stored or left by an earlier event:

* CHANGED_MONTHS: months whose value differs (NULL versus a value counts);
* OLD_TOTAL, NEW_TOTAL: sums of the months before and after;
* LOG_CHANGE: ln((|NEW_TOTAL| + 1) / (|OLD_TOTAL| + 1)), the size and
  direction of the change on a scale that treats 100 -> 200 like 1000 -> 2000;
* SCORE: the robust z-score of LOG_CHANGE among the edits of the same
  METRIC that change an existing row, or among those that bring a new one, (x - median) / (IQR / 1.349), the interquartile range scaled to
  the standard deviation of a normal distribution; quartiles come from one
  approximate-quantile aggregation per metric.  NULL for deletes and when
  the spread is zero;
* FLAGS: 'negative_month' (an edited month below 0), 'update_missing_key',
  'delete_missing_key', 'insert_existing_key', 'large_change' (|SCORE| >
  ``threshold``) and 'invalid_op'.

KEY_STORED tells whether there was a row, and FLAGGED is true when any flag is
raised.  The per-metric statistics are small aggregates joined back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planforge.operators.edits import invalid_events, normalize_events
from planforge.operators.history import edits_in_context
from planforge.schema import MONTHS, PLAN_KEYS
from planforge.session import shared_dir


def edit_anomaly_scores(edits: DataFrame, plan: DataFrame, threshold: float = 3.5,
                        accuracy: int = 10000) -> DataFrame:
    about = ["EDIT_ID", "EDITED_AT", "EDITOR", "OP", *PLAN_KEYS]
    known = edits_in_context(plan, edits).select(
        *about, *[f"AFTER.{m}" for m in MONTHS], *[F.col(f"BEFORE.{m}").alias(f"OLD_{m}") for m in MONTHS], F.col("BEFORE.EXISTS").alias("_EXISTED")
    )
    invalid = invalid_events(edits).dropDuplicates(["EDIT_ID"])
    unknown = normalize_events(invalid).select(*about, *MONTHS)
    joined = known.unionByName(unknown, allowMissingColumns=True)
    exists = F.coalesce("_EXISTED", F.lit(False))
    changed = sum((~F.col(m).eqNullSafe(F.col(f"OLD_{m}"))).cast("int") for m in MONTHS)
    old_total = reduce(lambda a, b: a + b, [F.coalesce(F.col(f"OLD_{m}"), F.lit(0)) for m in MONTHS])
    new_total = reduce(lambda a, b: a + b, [F.coalesce(F.col(m), F.lit(0)) for m in MONTHS])
    negative = reduce(lambda a, b: a | b, [F.coalesce(F.col(m) < 0, F.lit(False)) for m in MONTHS])
    measured = joined.select(
        "EDIT_ID", "EDITED_AT", "EDITOR", "OP", *PLAN_KEYS,
        exists.alias("KEY_STORED"),
        F.when(F.col("OP") != "delete", changed).alias("CHANGED_MONTHS"),
        F.when(exists, old_total).cast("decimal(28,4)").alias("OLD_TOTAL"),
        F.when(F.col("OP") != "delete", new_total).cast("decimal(28,4)").alias("NEW_TOTAL"),
        negative.alias("_NEG"),
    ).withColumn(
        "LOG_CHANGE",
        F.when(F.col("OP").isin("insert", "update"),
               F.log((F.abs(F.col("NEW_TOTAL").cast("double")) + 1)
                     / (F.abs(F.coalesce(F.col("OLD_TOTAL"), F.lit(0)).cast("double")) + 1))),
    )
    # Written once, as both the quartiles and the scores need it.
    shared_dir(edits.sparkSession)
    measured = measured.checkpoint()
    quartiles = measured.where(F.col("LOG_CHANGE").isNotNull()).groupBy("METRIC", "KEY_STORED").agg(
        F.percentile_approx("LOG_CHANGE", [0.25, 0.5, 0.75], accuracy).alias("_Q")
    ).select("METRIC", "KEY_STORED", F.col("_Q")[1].alias("_MED"), (F.col("_Q")[2] - F.col("_Q")[0]).alias("_IQR"))
    scored = measured.join(quartiles, ["METRIC", "KEY_STORED"], "left").withColumn(
        "SCORE",
        F.when(F.col("_IQR") > 0, (F.col("LOG_CHANGE") - F.col("_MED")) / (F.col("_IQR") / F.lit(1.349))),
    )
    flags = F.filter(
        F.array(
            F.when(F.col("_NEG"), F.lit("negative_month")),
            F.when((F.col("OP") == "update") & ~F.col("KEY_STORED"), F.lit("update_missing_key")),
            F.when((F.col("OP") == "delete") & ~F.col("KEY_STORED"), F.lit("delete_missing_key")),
            F.when((F.col("OP") == "insert") & F.col("KEY_STORED"), F.lit("insert_existing_key")),
            F.when(F.abs(F.col("SCORE")) > threshold, F.lit("large_change")),
            F.when(F.col("OP").isNull(), F.lit("invalid_op")),
        ),
        lambda x: x.isNotNull(),
    )
    return scored.select(
        "EDIT_ID", "EDITED_AT", "EDITOR", "OP", *PLAN_KEYS, "KEY_STORED", "CHANGED_MONTHS",
        "OLD_TOTAL", "NEW_TOTAL", "LOG_CHANGE", "SCORE", flags.alias("FLAGS"),
    ).withColumn("FLAGGED", F.size("FLAGS") > 0)

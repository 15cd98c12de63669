"""Drafted plan figures for past years, to see how close a draft would have come.

Each year is drafted from the years before it only.  A draft is an average of
those years' figures in which every year counts ``keep`` times as much as the
next one: of the series itself, or of all forecast versions of its product
and metric.  The average either stands for each month by itself, or gives the
level to which the metric's usual course over the year is scaled.  Which of
these methods drafts a year is decided for each metric by their total errors
in the years before.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from planforge.operators.keys import DUPLICATE_KEY_MESSAGE, fail_if, normalize_keys, same_key
from planforge.schema import MEASURE, MONTHS, PLAN_COLUMNS

SERIES = ["FORECAST", "PRODUCT", "METRIC"]
KEEP = {"EVEN": 1.0, "RECENT": 0.5}
AVERAGES = [f"{history}_{weights}" for history in ("ALL", "OWN") for weights in KEEP]
#: An average and whether it scales the metric's usual course; the first method drafts years that have no errors before them.
METHODS = [(average, scaled) for average in AVERAGES for scaled in (True, False)]


def _earlier(*by: str):
    return Window.partitionBy(*by).orderBy("YEAR").rowsBetween(Window.unboundedPreceding, -1)


def _averages(rows: DataFrame, by: list[str], history: str) -> DataFrame:
    """Adds, for each of KEEP, the weighted average of every month over the earlier rows of ``by``."""
    numbered = rows.withColumn("_N", F.row_number().over(Window.partitionBy(*by).orderBy("YEAR")))
    found = []
    for (weights, keep), month in product(KEEP.items(), MONTHS):
        weight = F.pow(F.lit(1 / keep), F.col("_N"))
        total = F.sum(F.col(month).cast("double") * weight).over(_earlier(*by))
        weighed = F.sum(F.when(F.col(month).isNotNull(), weight)).over(_earlier(*by))
        found.append((total / weighed).alias(f"{history}_{weights}_{month}"))
    return numbered.select("*", *found).drop("_N")


def _with(rows: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` beside the row of ``other`` that has the same ``on`` columns, NULL equal to NULL."""
    right = other.withColumnsRenamed({k: f"_R_{k}" for k in on})
    return rows.join(right, same_key(rows, right, on, [f"_R_{k}" for k in on]), "left").drop(*[f"_R_{k}" for k in on])


def _course(rows: DataFrame) -> DataFrame:
    """Mean figure of each month over all earlier years, per METRIC and YEAR."""
    sums = rows.groupBy("METRIC", "YEAR").agg(
        *[F.sum(m).alias(f"_S_{m}") for m in MONTHS], *[F.count(m).alias(f"_C_{m}") for m in MONTHS]
    )
    before = _earlier("METRIC")
    means = [F.sum(F.col(f"_S_{m}").cast("double")).over(before) / F.nullif(F.sum(f"_C_{m}").over(before), F.lit(0)) for m in MONTHS]
    return sums.select("METRIC", "YEAR", *[mean.alias(f"COURSE_{m}") for mean, m in zip(means, MONTHS)])


def past_years(plan: DataFrame) -> DataFrame:
    """One row per series and YEAR with earlier figures, with all that drafts of it are made from.

    CELLS has, for every month with a figure, MONTH, ACTUAL, NAIVE (that month
    in the row before), the metric's COURSE and each of AVERAGES.  Rows without
    a YEAR have no place in time and are left out.  A series with two rows for
    one year stops the job.
    """
    once = normalize_keys(plan.select(*PLAN_COLUMNS)).where("YEAR IS NOT NULL").groupBy(*SERIES, "YEAR").agg(
        *[F.max(m).alias(m) for m in MONTHS], F.count("*").alias("_ROWS")
    )
    rows = once.where(fail_if(F.col("_ROWS") > 1, f"{DUPLICATE_KEY_MESSAGE}: a series has two rows for one year")).drop("_ROWS")

    all_versions = rows.groupBy("PRODUCT", "METRIC", "YEAR").agg(*[F.avg(m).alias(m) for m in MONTHS])
    shared = _averages(all_versions, ["PRODUCT", "METRIC"], "ALL").drop(*MONTHS)
    before = Window.partitionBy(*SERIES).orderBy("YEAR")
    own = _averages(rows, SERIES, "OWN").select("*", *[F.lag(m).over(before).alias(f"NAIVE_{m}") for m in MONTHS])
    known = own.where(F.coalesce(*[F.col(f"OWN_EVEN_{m}") for m in MONTHS]).isNotNull())
    joined = _with(_with(known, shared, ["PRODUCT", "METRIC", "YEAR"]), _course(rows), ["METRIC", "YEAR"])
    cells = F.array(*[
        F.struct(
            F.lit(i).alias("MONTH"), F.col(m).alias("ACTUAL"),
            *[F.col(f"{name}_{m}").alias(name) for name in ["NAIVE", "COURSE", *AVERAGES]],
        )
        for i, m in enumerate(MONTHS, 1)
    ])
    return joined.withColumn("CELLS", cells).select(
        *SERIES, "YEAR", *[_scale(name).alias(f"SCALE_{name}") for name in AVERAGES], _mean(F.transform("CELLS", lambda cell: cell["OWN_EVEN"])).alias("MEAN"),
        F.filter("CELLS", lambda cell: cell["ACTUAL"].isNotNull()).alias("CELLS"),
    )


def _sum(figures: Column) -> Column:
    return F.aggregate(figures, F.lit(0.0), lambda total, figure: total + figure)


def _mean(figures: Column) -> Column:
    """Mean of an array's figures that aren't NULL."""
    filled = F.filter(figures, lambda figure: figure.isNotNull())
    return _sum(filled) / F.nullif(F.size(filled), F.lit(0))


def _scale(average: str) -> Column:
    """How much higher the averages are than the metric's usual course, over the months that have both."""
    both = F.filter("CELLS", lambda cell: cell[average].isNotNull() & cell["COURSE"].isNotNull())
    usual = _sum(F.transform(both, lambda cell: cell["COURSE"]))
    return F.when(usual > 0, _sum(F.transform(both, lambda cell: cell[average])) / usual)


def _cells(past: DataFrame) -> DataFrame:
    """One row per series, YEAR and MONTH with a figure."""
    return past.select(*[c for c in past.columns if c != "CELLS"], F.inline("CELLS"))


def _drafted(average: str, scaled: bool) -> Column:
    """A method's figure for a month.

    Where it has none, the average over all versions stands in, at last the
    mean of all earlier figures of the series.
    """
    first = [F.col("COURSE") * F.col(f"SCALE_{average}")] if scaled else []
    return F.coalesce(*[F.round(c, 4).try_cast(MEASURE) for c in [*first, F.col(average), F.col("ALL_EVEN"), F.col("MEAN")]])


def chosen_methods(past: DataFrame) -> DataFrame:
    """METHOD, an index into METHODS, per METRIC and YEAR: the one with the smallest total error in earlier years."""
    numbers = range(len(METHODS))
    errors = _cells(past).groupBy("METRIC", "YEAR").agg(
        *[F.sum(F.abs(_drafted(*method) - F.col("ACTUAL"))).alias(f"_E{i}") for i, method in enumerate(METHODS)]
    )
    ranked = [F.struct(F.sum(f"_E{i}").over(_earlier("METRIC")).alias("ERROR"), F.lit(i).alias("METHOD")) for i in numbers]
    return errors.select("METRIC", "YEAR", F.array_min(F.array(*ranked))["METHOD"].alias("METHOD"))


def backtest(past: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """One row per series, YEAR and MONTH: ACTUAL, NAIVE and PREDICTED, the draft by the method chosen for that year.

    ``chosen`` can be a stored copy of ``chosen_methods(past)``.  Spark then
    knows how small it is and doesn't sort all series by metric and year.
    """
    predicted = F.coalesce(*[F.when(F.col("METHOD") == i, _drafted(*method)) for i, method in enumerate(METHODS)])
    methods = chosen_methods(past) if chosen is None else chosen
    return _cells(_with(past, methods, ["METRIC", "YEAR"])).select(
        *SERIES, "YEAR", "MONTH", "ACTUAL", "NAIVE", predicted.alias("PREDICTED")
    )


def error_report(tested: DataFrame) -> DataFrame:
    """Per METRIC and YEAR the number of figures that have a NAIVE one, and the total error of both."""
    return tested.where("NAIVE IS NOT NULL").groupBy("METRIC", "YEAR").agg(
        F.count("*").alias("FIGURES"), F.sum(F.abs(F.col("PREDICTED") - F.col("ACTUAL"))).alias("ERROR"),
        F.sum(F.abs(F.col("NAIVE") - F.col("ACTUAL"))).alias("NAIVE_ERROR"),
    )

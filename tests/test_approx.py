"""Approximate jobs against exact answers: distinct counts within 5% (exact
up to 20) and quantiles that are input values within 1% of the exact rank."""

import math

import pytest
from pyspark.sql import functions as F

from planforge.functions.text import strip_ws
from planforge.plans import plan_jobs, sales_jobs
from planforge.operators.reshape import months_long


def check_counts(rows, approx, exact):
    for r in rows:
        e, a = r[exact], r[approx]
        if e <= 20:
            assert a == e, r
        else:
            assert abs(a - e) <= 0.05 * e, r


def check_quantiles(values_by_group, got_by_group, quantiles):
    for g, vals in values_by_group.items():
        vals = sorted(vals)
        n = len(vals)
        for name, q in quantiles.items():
            got = got_by_group[g][name]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (g, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_counts(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    exact = sales_jobs.raw_sales(spark, d).where(F.col("PLATFORM").isNotNull()).groupBy("PLATFORM").agg(
        F.count_distinct(strip_ws("NAME")).alias("E"))
    check_counts(sales_jobs.sales_distinct_titles_approx(spark, d).join(exact, "PLATFORM").collect(),
                 "APPROX_TITLES", "E")
    plan = plan_jobs.stored_plan(spark, d).select(strip_ws("FORECAST").alias("FORECAST"), "YEAR",
                                                  strip_ws("PRODUCT").alias("PRODUCT"))
    exact2 = plan.groupBy("FORECAST", "YEAR").agg(F.count_distinct("PRODUCT").alias("E"))
    check_counts(plan_jobs.plan_distinct_products_approx(spark, d).join(exact2, ["FORECAST", "YEAR"]).collect(),
                 "APPROX_PRODUCTS", "E")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    sales = sales_jobs.typed_sales(spark, d).where("YEAR IS NOT NULL AND GLOBAL_SALES IS NOT NULL")
    values = {}
    for r in sales.select("YEAR", "GLOBAL_SALES").collect():
        values.setdefault(r.YEAR, []).append(r.GLOBAL_SALES)
    got = {r.YEAR: r for r in sales_jobs.sales_global_quantiles_approx(spark, d).collect()}
    assert set(got) == set(values)
    check_quantiles(values, got, {"P50": 0.5, "P90": 0.9, "P99": 0.99})

    plan = plan_jobs.stored_plan(spark, d).withColumn("METRIC", strip_ws("METRIC"))
    long = months_long(plan, ["METRIC"]).where(F.col("VALUE").isNotNull())
    values = {}
    for r in long.collect():
        values.setdefault((r.METRIC, r.MONTH), []).append(r.VALUE)
    got = {(r.METRIC, r.MONTH): r for r in plan_jobs.plan_month_quantiles_approx(spark, d).collect()}
    assert set(got) == set(values)
    check_quantiles(values, got, {"P50": 0.5, "P95": 0.95})

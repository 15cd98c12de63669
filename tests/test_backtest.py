"""Drafts of past years: what they are compared with, and that later years never change them."""

import random
import tempfile
from decimal import Decimal

import pytest

from planforge.operators.backtest import backtest, error_report, past_years
from planforge.plans import plan_jobs
from planforge.schema import MONTHS, PLAN_SCHEMA


def random_plan(seed):
    rng = random.Random(seed)
    figure = lambda: None if rng.random() < 0.2 else Decimal(rng.choice([0, -5, 7, 40, 10**13]) + rng.randint(0, 9))
    return {
        (version, year, item, metric): [figure() for _ in MONTHS]
        for version in "FG" for item in "ABC" for metric in ("Units", None) for year in range(2015, 2023) if rng.random() < 0.8
    }


def drafts_of(spark, plan):
    rows = spark.createDataFrame([(*key, *months) for key, months in plan.items()], PLAN_SCHEMA)
    return {(r.FORECAST, r.YEAR, r.PRODUCT, r.METRIC, r.MONTH): (r.ACTUAL, r.NAIVE, r.PREDICTED) for r in backtest(past_years(rows)).collect()}


def test_later_years_never_change_a_draft(spark):
    plan, changed = random_plan(1), random_plan(1)
    found = drafts_of(spark, plan)
    expected = {}
    for (version, year, item, metric), months in plan.items():
        earlier = [plan[key] for key in sorted(k for k in plan if k[1] < year and (k[0], k[2], k[3]) == (version, item, metric))]
        if any(figure is not None for row in earlier for figure in row):
            for i, figure in enumerate(months):
                if figure is not None:
                    expected[version, year, item, metric, i + 1] = (figure, earlier[-1][i])
    assert {key: row[:2] for key, row in found.items()} == expected
    assert all(row[2] is not None for row in found.values())

    for key in changed:
        if key[1] >= 2019:
            changed[key] = [Decimal(1000 * i) for i in range(12)]
    again = drafts_of(spark, changed)
    same_years = {key for key in found if key[1] <= 2019}
    assert same_years and all(again[key][2] == found[key][2] for key in same_years)


def test_closer_than_the_year_before(spark, data_root):
    errors = error_report(plan_jobs.plan_draft_backtest(spark, f"{data_root}/sf0.01")).collect()
    assert sum(r.ERROR for r in errors) < sum(r.NAIVE_ERROR for r in errors)


def test_drafts_are_made_once_and_not_again_by_each_reader(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(*key, *months) for key, months in random_plan(2).items()], PLAN_SCHEMA).write.parquet(f"{root}/forecast_plan.parquet")
    tested = plan_jobs.plan_draft_backtest(spark, root)
    assert tested.count() and "Exchange" not in tested._jdf.queryExecution().executedPlan().toString()


def test_empty_plan_and_repeated_year(spark):
    assert drafts_of(spark, {}) == {}
    with pytest.raises(Exception, match="PLANFORGE_DUPLICATE_KEY"):
        drafts_of(spark, {("F", 2020, "A", "Units"): [None] * 12, ("F", 2020, "A ", "Units"): [None] * 12})

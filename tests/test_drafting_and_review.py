"""Next-year draft against a pandas version of the method; anomaly scores and
upload rules on small made-up inputs."""

import datetime as dt
import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F
from planforge.operators.anomaly import edit_anomaly_scores
from planforge.operators.forecasting import next_year_draft
from planforge.operators.keys import normalize_keys
from planforge.schema import MONTHS, PLAN_SCHEMA
from planforge.sources.tables import read_table


def pandas_draft(plan: pd.DataFrame) -> dict:
    long = plan.melt(id_vars=["FORECAST", "YEAR", "PRODUCT", "METRIC"], value_vars=MONTHS,
                     var_name="M", value_name="V").dropna(subset=["V"])
    long["V"] = long["V"].astype(float)
    hist = long.groupby(["PRODUCT", "METRIC", "YEAR", "M"])["V"].mean().reset_index()
    out, year = {}, hist["YEAR"].max() + 1
    for (p, m), g in hist.groupby(["PRODUCT", "METRIC"]):
        last = g["YEAR"].max()
        cur = g[g.YEAR == last].set_index("M")["V"]
        prev = g[g.YEAR == last - 1].set_index("M")["V"]
        common = cur.index.intersection(prev.index)
        sp = prev[common].sum()
        growth = cur[common].sum() / sp if len(common) and sp > 0 else 1.0
        growth = min(max(growth, 0.5), 2.0)
        mean = g.groupby("M")["V"].mean()
        out[(p, m)] = (year, growth, {mm: (cur.get(mm, mean.get(mm, float("nan")))) * growth for mm in MONTHS})
    return out


def test_next_year_draft_matches_pandas(spark, data_root):
    plan = normalize_keys(read_table(spark, f"{data_root}/sf0.001", "forecast_plan"))
    expected = pandas_draft(plan.toPandas())
    got = next_year_draft(plan).collect()
    assert len(got) == len(expected)
    for r in got:
        year, growth, months = expected[(r.PRODUCT, r.METRIC)]
        # Spark averages decimals to 8 places; pandas averages floats.
        assert r.YEAR == year and math.isclose(r.GROWTH, growth, rel_tol=1e-6)
        for m in MONTHS:
            want = months[m]
            if want != want:  # NaN: the month never had a figure
                assert r[m] is None
            else:
                assert abs(float(r[m]) - want) <= 1e-3


def test_anomaly_scores_flag_large_and_odd_edits(spark):
    plan = spark.createDataFrame(
        [("F", 2025, f"P{i}", "Units", *[Decimal(100)] * 12) for i in range(40)], PLAN_SCHEMA)
    t = dt.datetime(2026, 1, 1)
    # Made-up events: small updates, one huge update, a delete of a missing key, a negative month.
    rows = [(i, t, t, "planner_1", "update", "F", 2025, f"P{i}", "Units", *[Decimal(100 + i % 3)] * 12)
            for i in range(30)]
    rows.append((100, t, t, "planner_2", "update", "F", 2025, "P35", "Units", *[Decimal(100000)] * 12))
    rows.append((101, t, t, "planner_2", "delete", "F", 2025, "P999", "Units", *[None] * 12))
    rows.append((102, t, t, "planner_2", "update", "F", 2025, "P36", "Units", Decimal(-5), *[Decimal(100)] * 11))
    schema = ("EDIT_ID long, EDITED_AT timestamp, RECEIVED_AT timestamp, EDITOR string, OP string, "
              "FORECAST string, YEAR int, PRODUCT string, METRIC string, "
              + ", ".join(f"{m} decimal(18,4)" for m in MONTHS))
    ev = spark.createDataFrame(rows, schema)
    out = {r.EDIT_ID: r for r in edit_anomaly_scores(ev, plan).collect()}
    assert "large_change" in out[100].FLAGS and out[100].SCORE > 3.5
    assert out[101].FLAGS == ["delete_missing_key"]
    assert "negative_month" in out[102].FLAGS
    assert not out[0].FLAGGED and out[0].CHANGED_MONTHS == 0


def lines_df(spark, files):
    """Made-up uploaded files: {upload_id: [lines]}, uploaded in id order."""
    rows = []
    for uid, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((uid, f"f{uid}.csv", dt.datetime(2026, 1, 1, 0, uid), i, line))
    return spark.createDataFrame(rows, "UPLOAD_ID long, FILE_NAME string, UPLOADED_AT timestamp, "
                                       "LINE_NO int, LINE string")


HEAD = "Forecast,Year,Product,Metric,Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"

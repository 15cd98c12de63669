"""Suggested values against the edit distances of all pairs."""

import random
import re
import tempfile

from planforge.operators.suggestions import suggest_values


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def expected(held, listed):
    found = set()
    for value in set(held) - set(listed) - {None}:
        near = {v: distance(value.strip().lower(), v.strip().lower()) for v in listed if v and v.strip()}
        least = min(near.values(), default=3)
        rows = [(v, d) for v, d in near.items() if d == least <= 2] or [(None, None)]
        found |= {("PRODUCT", value, v, d, held.count(value)) for v, d in rows}
    return found


def test_suggestions_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    word = lambda n: "".join(rng.choice("abcé") for _ in range(n))

    def edited(text):
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(["", "x", "b"]) + text[at + rng.randint(0, 1) :]
        return text

    listed = [word(rng.choice([1, 2, 3, 6, 8, 22, 23, 24, 25, 26, 27, 40, 300])) for _ in range(150)] + [None, "", " ", "Twice", "Twice", "twice "]
    held = [edited(rng.choice(listed) or "") for _ in range(250)] + [None, "", "  ", "TWICE", "twicE ", "nothing like it", "abc", "abc"]
    table = spark.createDataFrame([(v, 1) for v in held], "PRODUCT string, VALUE int")
    options = spark.createDataFrame([("PRODUCT", v) for v in listed] + [("product", "abc"), ("REGION", "nothing like it")], "COLUMN_NAME string, VALUE string")
    found = [tuple(r) for r in suggest_values(table, options, ["PRODUCT"]).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(held, listed)
    assert suggest_values(table.limit(0), options, ["PRODUCT"]).count() == 0
    assert {r.SUGGESTION for r in suggest_values(table, options.limit(0), ["PRODUCT"]).collect()} == {None}


def test_keys_of_a_list_are_never_broadcast(spark, monkeypatch):
    frame, plans = type(spark.range(1)), []
    plan_of = lambda df: df._jdf.queryExecution().executedPlan().toString()
    plain = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *how, **named: plans.append(plan_of(df)) or plain(df, *how, **named))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("PRODUCT", "abc")], "COLUMN_NAME string, VALUE string").write.parquet(f"{root}/options")  # a small file
    table = spark.createDataFrame([("abd",)], "PRODUCT string")
    plans.append(plan_of(suggest_values(table, spark.read.parquet(f"{root}/options"), ["PRODUCT"])))
    assert set(re.findall(r"(\w+Join) [^\n]*_KEY#", "\n".join(plans))) == {"SortMergeJoin"}

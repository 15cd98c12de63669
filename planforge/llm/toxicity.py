"""Toxicity scores by boosted trees over dense text features, calibrated to probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planforge.llm.toxic_words import BEGINNINGS, N_FEATURES, WordMarks
from planforge.llm.worker_memory import keep_tool
from planforge.session import shared_dir

# Expected number of labelled rows that the model is fitted on.
FITTED_ROWS = 16_000
# Rows that a worker returns together.
RETURNED_ROWS = 500
# Beginnings of words that are learned as toxic: how many at most, in how many different places
# of toxic documents each is seen, and how much oftener than in others.
MOST_BEGINNINGS = 500
LEAST_PLACES = 8
LEAST_RATIO = 10
# One in so many places of other documents tells already that most beginnings are too frequent
# there. It is well below the least ratio, or words as frequent in both kinds would pass.
FIRST_PLACES = LEAST_RATIO // 2


@dataclass
class ToxicityModel:
    """Without both labels to learn from there are no trees, and every score is ``constant``."""

    beginnings: list[str]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0


def _described(docs: DataFrame, text: str, beginnings: list[str]) -> DataFrame:
    """Each row as ``row`` and the features of its text as ``values``.

    Workers get every text once, within its row, and return few rows at a
    time, so that neither side holds further copies of a large batch.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    column = [c.lower() for c in docs.columns].index(text.lower())

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = keep_tool(WordMarks, tuple(beginnings))
        for batch in batches:
            for at in range(0, batch.num_rows, RETURNED_ROWS):
                part = batch.column(0).slice(at, RETURNED_ROWS)
                found = [marks.features(t.as_py() or "") for t in part.field(column)]
                ends = np.arange(0, N_FEATURES * len(found) + 1, N_FEATURES)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part, lists], names=["row", "values"])

    return rows.mapInArrow(described, rows.withColumn("values", F.lit(None).cast("array<double>")).schema)


def _toxic_beginnings(rows: DataFrame) -> DataFrame:
    """Beginnings of words, as ``start``, that stand in toxic documents far oftener than in others.

    Each counts once after every different word, so copies of a document
    count as one.  Most places belong to common words, which a part of the
    other documents' places is enough to rule out.  Only the beginnings left
    then are counted in all places.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    pairs = F.explode(F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))).alias("pair")
    starts = F.explode(F.array(*(F.when(F.length("word") >= n, F.left("word", F.lit(n))) for n in BEGINNINGS))).alias("start")
    places = rows.select("label", pairs).select("label", "pair.*").select("label", "before", starts).where("start is not null")
    share = rows.agg(F.avg("label")).first()[0]

    def toxic_in(places: DataFrame) -> DataFrame:
        counts = places.distinct().groupBy("start").agg(
            F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")
        )
        odds = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ((1 - share) / share)
        return counts.where((F.col("toxic") >= LEAST_PLACES) & (odds >= LEAST_RATIO))

    some = (F.col("label") == 1) | (F.pmod(F.xxhash64("before"), F.lit(FIRST_PLACES)) == 0)
    # The rows are few, whatever the number of documents, and so are their beginnings.
    likely = F.broadcast(toxic_in(places.where(some)).select("start"))
    return toxic_in(places.join(likely, "start", "left_semi")).orderBy(F.desc("toxic"), "start").limit(MOST_BEGINNINGS)


def fit(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", fitted_rows: int = FITTED_ROWS
) -> ToxicityModel:
    """Learn from documents whose id has the label 1 (toxic) or 0 in ``labels``; others are passed over.

    About ``fitted_rows`` random labels are used, few enough to go to where
    the documents are.  A quarter of the different texts calibrates the trees
    that the others grow.
    """
    shared_dir(docs.sparkSession)
    usable = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label")).where("label in (0, 1)")
    drawn = usable.sample(min(1.0, fitted_rows / max(usable.count(), 1)), seed=1)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(drawn), "doc_id").drop("doc_id").checkpoint()
    classes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(classes) < 2:
        return ToxicityModel([], constant=max(classes, default=0.0))
    beginnings = [r.start for r in _toxic_beginnings(rows).collect()]
    rows = _described(rows, "text", beginnings).select(
        "row.label", array_to_vector("values").alias("features"), (F.pmod(F.xxhash64("row.text"), F.lit(4)) == 0).alias("calibrates")
    ).coalesce(8).checkpoint()
    growing = rows.where("not calibrates")
    if growing.select("label").distinct().count() < 2:
        growing = rows
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(growing)
    raw = trees.transform(rows).select("label", _tree_score().alias("raw"), "calibrates")
    calibrating = raw.where("calibrates")
    if calibrating.select("label").distinct().count() < 2:
        calibrating = raw
    return ToxicityModel(beginnings, trees, IsotonicRegression(featuresCol="raw", labelCol="label").fit(calibrating))


def _tree_score() -> Column:
    return vector_to_array("probability")[1]


def add_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that each row's whole text is toxic, as column ``into``.

    Null and empty texts have the score of a text without any mark.  All rows
    are kept; a column already named ``into`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != into.lower()]
    if model.trees is None:
        return docs.select(*kept, F.lit(float(model.constant)).alias(into))
    scored = _described(docs, text, model.beginnings).select("row", array_to_vector("values").alias("features"))
    scored = model.trees.transform(scored).select("row", _tree_score().alias("raw"))
    scored = model.calibration.transform(scored)
    return scored.select(*(F.col("row")[c].alias(c) for c in kept), F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias(into))

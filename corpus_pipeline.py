"""From raw documents to a clean, encoded training corpus, stage by stage.

Each stage takes the documents that the stage before has kept.  All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planforge.llm import decontamination, language_id, piece_codec, queries, simhash
from planforge.session import run_dir


def _row_key() -> Column:
    """Tells documents apart even where ids are missing or repeat."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that a model learned from ``labels`` doesn't hold toxic."""
    scored = queries.predict_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.where(F.col("score") < queries.TOXIC_SCORE).select(docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that a language can be told for; those without letters have none.

    A text whose language no labelled document has counts as the likeliest of
    the known languages and stays, as does a short one that fits several.
    """
    predicted = queries.predict_languages(docs, docs)
    return predicted.where(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    keyed = docs.withColumn("row_key", _row_key())
    groups = simhash.near_duplicates(keyed, shingle_words=4, max_bits=4, doc_id="row_key")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents of which less than a twentieth repeats benchmark items."""
    keyed = docs.withColumn("row_key", _row_key())
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_words(keyed, benchmark, doc_id="row_key")
    dropped = found.where(decontamination.contaminated()).select(F.col("doc_id").alias("row_key"))
    return keyed.join(dropped, "row_key", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the documents' SentencePiece ids, and whether they decode to the same text."""
    model = queries.tokenizer("piece_bpe_32k.model")
    decoded = piece_codec.decode(piece_codec.encode(docs, model), model)
    return decoded.withColumn("round_trip", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each one's result is written before the next begins."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

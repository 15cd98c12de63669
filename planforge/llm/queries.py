"""The corpus jobs over a folder of stored tables (``documents``, ``pages``, ...)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planforge.llm import (
    byte_codec,
    clustering,
    decontamination,
    language_id,
    piece_codec,
    sharding,
    simhash,
    token_counts,
    token_files,
    toxicity,
    vector_links,
    warc,
)
from planforge.session import run_dir

CONTEXT_TOKENS = 512
END_ID = 2


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size every document in bytes and tokens, and mark those longer than a model's context."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")).select(
        "doc_id",
        token_counts.utf8_length("text").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files for training, and list each document as read back from them."""
    folder = run_dir(spark, "token-files")
    parts = token_files.write_token_files(
        _table(spark, data_dir, "documents"), folder, tokenizer("byte_bpe_50k.json"), END_ID
    )
    return token_files.read_token_files(parts, folder)


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints over four-word shingles differ in at most four bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings by cosines of at least 0.9 and keep one of each group."""
    return vector_links.link_vectors(_table(spark, data_dir, "embeddings"), min_cosine=0.9)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into eight training shards of nearly equal bytes."""
    return sharding.shard(_table(spark, data_dir, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document repeats benchmark items, and mark the contaminated ones."""
    found = decontamination.find_benchmark_words(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list their records as read back."""
    folder = run_dir(spark, "archives")
    manifest = warc.write_archives(_table(spark, data_dir, "pages"), folder, date="2026-01-01T00:00:00Z")
    return warc.read_archives(manifest, folder)


def _held_out() -> Column:
    """A fixed quarter of the documents, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, having learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return predict_languages(docs, docs).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def predict_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, learning from labelled ones that aren't held out."""
    vocabulary = piece_codec.PieceVocabulary(tokenizer("piece_bpe_32k.model"))
    return language_id.add_language(docs, language_id.fit(labelled.where(~_held_out()), vocabulary.pieces))


TOXIC_SCORE = 0.3


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, having learned from labelled documents that aren't held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return predict_toxicity(docs, _table(spark, data_dir, "labels")).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def predict_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the toxicity ``score`` to documents, learning from those with a label that aren't held out."""
    return toxicity.add_toxicity(docs, toxicity.fit(docs, labels.where(~_held_out())))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, decode them again and compare."""
    model = tokenizer("piece_bpe_32k.model")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = piece_codec.decode(piece_codec.encode(docs, model), model)
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        F.crc32(F.array_join("piece_ids", " ").cast("binary")).alias("ids_crc32"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as byte-level BPE ids, decode them again, and give digests of both."""
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_codec.encode(docs, ranks).select("doc_id", "token_ids")
    return byte_codec.decode(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all embeddings into eight clusters, to balance or inspect a corpus by topic."""
    found = clustering.cluster_vectors(_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))

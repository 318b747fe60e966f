"""Ready-to-run corpus jobs: functions of (spark, location of the tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebooks.llm import (decontaminate, language, near_dedup, neighbours, packing, personal_data,
                            quality, resample, secret_scan, similar_vectors, spans, suffix_dedup,
                            token_counts)


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{location}/{table}.parquet")


def token_length_counts(spark: SparkSession, location: str) -> DataFrame:
    """Documents and tokens by encoded length, with totals for every context limit."""
    histogram = token_counts.length_histogram(read(spark, location, "documents"))
    return token_counts.context_table(histogram)


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(read(spark, location, "documents"))


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items."""
    found = decontaminate.contamination(read(spark, location, "documents"),
                                        read(spark, location, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document; profiles are learned from three folds of four."""
    docs = read(spark, location, "documents")
    profiles = language.learn_profiles(docs.filter(fold(4) != 2))
    return language.identify(docs, profiles).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document; labels are learned from two folds of three."""
    docs = read(spark, location, "documents")
    model = quality.train(docs, read(spark, location, "labels").filter(fold(3) != 1))
    return quality.score(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.find_secrets(read(spark, location, "documents")).select(
        "doc_id", *(spans.count_of(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        *span_texts())


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document."""
    docs = read(spark, location, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn(docs))
    return found.select(
        "doc_id", *(spans.count_of(k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")),
        *span_texts())


def span_texts() -> tuple[Column, Column]:
    """A checksum of the fixed patterns' spans, and all spans as text."""
    everything = F.col("spans")
    base = spans.as_text(spans.fixed(everything)).cast("binary")
    return F.sha2(base, 256).alias("base_sha256"), spans.as_text(everything).alias("spans")


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest rows to every fiftieth embedding."""
    return neighbours.nearest(read(spark, location, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the first document of its near-duplicate class."""
    return near_dedup.near_duplicates(read(spark, location, "documents"))


def repeated_text(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of the rest."""
    return suffix_dedup.remove_repeats(read(spark, location, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_classes(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and the first of its class."""
    return similar_vectors.similar_vectors(read(spark, location, "embeddings"))


def benchmark_like_documents(spark: SparkSession, location: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resample.resample(read(spark, location, "documents"), read(spark, location, "benchmark"))

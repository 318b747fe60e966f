"""Prepare a text corpus for training: five stages from raw documents to sequences.

Each stage takes all that the one before kept, and its result is written as
Parquet before the next one reads it.  All but the last return the columns of
``documents``; the last places every remaining document in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebooks.llm import decontaminate, near_dedup, packing, personal_data, quality
from closebooks.llm.jobs import read
from closebooks.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, read(spark, sf_dir, "labels"))
    return quality.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.keep_first(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return decontaminate.decontaminate(docs, read(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs, personal_data.learn(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``.

    A stage's output goes once the next one is written; the last one's stays.
    """
    docs = read(spark, sf_dir, "documents")
    folder, before = new_work_dir(spark, "corpus"), None
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before is not None:
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(done, True)
        before = path
    return docs

"""From raw documents to a mix of clean, distinct training text.

Each stage takes the documents that the one before kept, written as Parquet and read
again, so a stage that fails can be run anew from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontaminate, mixing, near_copies, secret_scan, toxicity
from starmart.llm.shared import read_texts, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    scored = toxicity.score_toxicity(docs, toxicity.trained_on(spark, location), into="__toxicity")
    return scored.where(F.col("__toxicity") < 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaked(docs, read_texts(spark, location, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return secret_scan.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents with how often, and which part once more, the mix of sources takes them."""
    return mixing.mix_sources(docs, mixing.cycled_weights(5, 2, 1))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mix", mix),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents of ``location``."""
    docs = read_texts(spark, location, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), f"pipeline-{name}")
    return docs

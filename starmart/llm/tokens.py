"""Token counts from a cache keyed by content and tokenizer digests.

Texts are normalised, digested and looked up in a table of stored counts. Only
distinct texts the table lacks are encoded, and their counts are appended to it, so
a rerun over a grown corpus encodes just the new texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import read_texts
from starmart.llm.words import text_slices
from starmart.session import work_folder

CONTEXT_TOKENS = 2048
CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"


@lru_cache(maxsize=4)
def _counter(path: str):
    """A function from a list of texts to their token counts; one per worker."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _ignores_space_runs(path: str) -> bool:
    """Whether the tokenizer itself turns every run of white space into one space."""
    if path.endswith(".model"):
        return False
    with open(path, encoding="utf-8") as file:
        normalizer = json.load(file).get("normalizer") or {}
    steps = normalizer.get("normalizers", [normalizer])
    return any(s.get("type") == "Replace" and s.get("pattern") == {"Regex": "\\s+"} and s.get("content") == " "
               for s in steps)


def normalised(text: Column, tokenizer_path: str) -> Column:
    """The text up to differences that cannot change its token count; null is empty."""
    text = F.coalesce(text, F.lit(""))
    return F.regexp_replace(text, r"[ \t\n\r]+", " ") if _ignores_space_runs(tokenizer_path) else text


def tokenizer_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def encoded_length(path: str):
    """A column function giving the token count of each whole text."""

    @F.arrow_udf("long")
    def length(texts: pa.Array) -> pa.Array:
        count = _counter(path)
        found: list[int] = []
        for _, part in text_slices(texts):
            found += count(part.to_pylist())
        return pa.array(found, pa.int64())

    return length


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame | None:
    """Stored counts of one tokenizer version, one row per content; None without a cache."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(f"{cache}/batch=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return stored.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, text: str = "text",
                 into: str = "n_tokens") -> DataFrame:
    """All rows and columns of ``docs`` with the token count of each whole text.

    ``cache`` is a folder of appended batches on storage all executors reach.
    Null and empty texts count 0 tokens. Repeated texts are encoded once; an
    existing column named ``into`` is replaced. Two runs that append at the same
    time may store a count twice, which readers merge.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(tokenizer_path)
    key = F.sha2(normalised(F.col(text), tokenizer_path), 256)

    texts = docs.select(key.alias("content"), normalised(F.col(text), tokenizer_path).alias("body"))
    known = read_cache(spark, cache, version)
    if known is not None:
        lacking = texts.select("content").distinct().join(known, "content", "left_anti")
        texts = texts.join(lacking, "content", "left_semi")
    (texts.groupBy("content").agg(F.first("body").alias("body"))
     .select(F.lit(version).alias("tokenizer"), "content", encoded_length(tokenizer_path)("body").alias("n_tokens"))
     .write.parquet(f"{cache}/batch={uuid.uuid4().hex}"))

    counts = read_cache(spark, cache, version).select(F.col("content").alias("__content"),
                                                      F.col("n_tokens").alias("__tokens"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != into]
    return (docs.withColumn("__key", key)
            .join(counts, F.col("__key") == F.col("__content"), "left")
            .select(*kept, F.col("__tokens").alias(into)))


def run_token_counts(spark: SparkSession, location: str, tokenizer_path: str | None = None,
                     cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows the context."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_texts(spark, location, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, path, cache or work_folder(spark, "token-cache"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))

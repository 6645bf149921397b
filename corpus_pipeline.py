"""From raw documents to token ids: the corpus operators as one pipeline.

Each stage takes what the one before it kept, as ``(spark, docs, tables)``, where
``tables`` is the folder that holds the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm import bpe_codec, decontaminate, exact_dedup, quality, simhash
from casework.llm.texts import stored, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Reject documents of low quality."""
    return quality.good_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Turn the remaining texts into token ids and back: ``doc_id``, ``ids`` and the SHA-256 digest of the decoded text."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = bpe_codec.decode(bpe_codec.encode(docs, vocabulary), vocabulary)
    return coded.select(F.col("id").alias("doc_id"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``; each writes its result for the next."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables), "stage")
    return docs

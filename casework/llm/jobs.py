"""Runnable corpus jobs: each takes a Spark session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm import (
    bpe_codec,
    decontaminate,
    exact_dedup,
    line_dedup,
    packing,
    quality,
    secret_scan,
    simhash,
    token_counts,
    token_files,
    url_filter,
)
from casework.llm.texts import tokenizer_file
from casework.sources.snapshots import new_run_dir

#: The id that ends each document in the token files, and the longest text a model takes.
END_ID, TOKEN_LIMIT = 1, 1024
#: Tokens in a training sequence.
SEQUENCE_TOKENS = 2048

#: Which sites to crawl: whole top-level domains, and language sections of single sites.
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of all documents, and the group of near copies that each belongs to."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """For all documents, which document of equal text stays and how many share the text."""
    groups = exact_dedup.exact_groups(_table(spark, root, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept", F.col("sha256").alias("text_sha256")
    )


def token_stream_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and return where each lies in the stream, with a checksum of its ids."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.token_index(spark, path)


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents; digests of ids and decoded bytes let other systems compare."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = bpe_codec.decode(bpe_codec.encode(_table(spark, root, "documents"), vocabulary), vocabulary)
    return coded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of all documents, and which are longer than ``TOKEN_LIMIT``."""
    counts = token_counts.count_tokens(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences: where each piece lies, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of all documents: counts by kind, a digest of the plain spans, and all spans."""
    found = secret_scan.find_secrets(_table(spark, root, "documents"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), *map(number, secret_scan.KINDS),
        F.sha2(joined("plain").cast("binary"), 256).alias("base_sha256"), joined("all_spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block the URL of every page by ``URL_RULES``, or else by the links between hosts."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that repeat a benchmark item, with the item and the place."""
    windows = decontaminate.contaminated_windows(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return windows.withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that stand in others too, and how much was removed."""
    cleaned = line_dedup.drop_repeated_passages(_table(spark, root, "documents"))
    return cleaned.withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good all documents are, and which are kept for training."""
    judged = quality.judge(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return judged.select("row.doc_id", "text_odds", "quality", "kept", "toxicity")

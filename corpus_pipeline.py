"""Clean a table of documents for training and turn it into tokens.

Each stage takes the documents that the one before it kept, and its result is
written to the session's shared folder, so a lost executor or a failed stage
costs that stage only.  All stages but the last return the columns of their
documents.  Each row is judged by itself: ids may be missing or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwatch.functions.columns import free_name
from tapwatch.llm.byte_pairs import BytePairs, default_vocabulary, encode_texts
from tapwatch.llm.decontamination import benchmark_matches
from tapwatch.llm.near_duplicates import near_duplicate_groups
from tapwatch.llm.secrets import redact_secrets
from tapwatch.llm.toxicity import THRESHOLD, learn, toxicity_of
from tapwatch.session import new_run_folder, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labelled ones doesn't find toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return docs.where(toxicity_of(F.col("text"), learn(docs, labels)) < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id; one without an id only if none has one."""
    folder, row_key = new_run_folder(spark, "row-keys"), free_name(docs, "row_key")
    docs.withColumn(row_key, F.monotonically_increasing_id()).write.parquet(folder)  # written, so that each row keeps its key
    keyed = spark.read.parquet(folder)
    groups = near_duplicate_groups(keyed.select(F.col(row_key).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(row_key), "component_id")
    first = groups.join(keyed.select(row_key, "doc_id"), row_key).groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row_key)).alias("first"))
    return keyed.join(first.select(f"first.{row_key}"), row_key, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return benchmark_matches(docs, benchmark, key=F.struct(*docs.columns)).where("n_hit = 0").select("doc_id.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return redact_secrets(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, packed as little-endian unsigned 32-bit integers."""
    encoded = encode_texts(docs, BytePairs.from_file(default_vocabulary()))
    return encoded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = new_run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

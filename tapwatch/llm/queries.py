"""The corpus operators applied to whole tables.

Each function takes the session and a folder of Parquet tables and returns one
row for each document or page.  Long results are given as digests, so that two
runs, or two implementations, are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwatch.llm.archives import archive_pages, page_of, read_archives
from tapwatch.llm.byte_pairs import BytePairs, decode_tokens, default_vocabulary, encode_texts
from tapwatch.llm.decontamination import benchmark_matches
from tapwatch.llm.divergence import source_divergence
from tapwatch.llm.near_duplicates import near_duplicate_groups
from tapwatch.llm.packing import default_tokenizer, pack, token_pieces
from tapwatch.llm.page_text import extract_text, trained_chain
from tapwatch.llm.personal_data import KINDS, find_personal_data, trained_tagger
from tapwatch.llm.quality import quality_verdicts
from tapwatch.llm.ranked_search import ranked_documents
from tapwatch.llm.repeats import remove_repeats
from tapwatch.llm.secrets import BASE_RULES, find_secrets
from tapwatch.llm.toxicity import learn, toxicity_scores
from tapwatch.session import new_run_folder, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it's the one to keep."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text decoded from them."""
    vocabulary = BytePairs.from_file(default_vocabulary())
    encoded = encode_texts(_table(spark, tables_dir, "documents"), vocabulary).select(
        "doc_id", "tokens", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"))
    return decode_tokens(encoded, vocabulary, "n_tokens", "ids_sha256").select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity; a third of the documents is held out from learning, to judge it by."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, tables_dir, "documents")
    lexicon = learn(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity_scores(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, word for word."""
    found = benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest_match")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts and verdict under fixed and adaptive quality rules."""
    return quality_verdicts(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "too_high")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document: counts of the base kinds and all places."""
    found = find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda x: x["rank"] < len(BASE_RULES))
    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = [F.size(F.filter(kinds, F.lit(rule.kind).__eq__)).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words without passages that stand earlier in the corpus, as counts and a digest."""
    return remove_repeats(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page as its WARC record tells it, after a round trip through archives in the shared folder."""
    folder = new_run_folder(spark, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else "file://" + os.path.abspath(folder)
    archive_pages(_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to"))


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's main text."""
    return extract_text(_table(spark, tables_dir, "pages"), trained_chain()).withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in each document: counts of what patterns find, and all places."""
    found = find_personal_data(_table(spark, tables_dir, "documents"), trained_tagger())
    base = F.filter("spans", lambda x: x["plain"])
    kinds = F.transform(base, lambda x: x["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the terms that set each source off."""
    return source_divergence(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence, and the place in it, of each piece of a document, with a checksum of its token ids."""
    pieces = token_pieces(_table(spark, tables_dir, "documents"), default_tokenizer())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are closest to each benchmark item in their words."""
    return ranked_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))

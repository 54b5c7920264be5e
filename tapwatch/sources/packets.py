"""Packet records: declared-schema reads and the valid / rejected split.

A packet counts when it has an event time, a destination host and a positive
wire length.  Hosts are kept exactly as given: no trimming and no case
folding, so ``" 10.0.0.1"`` and ``"10.0.0.1"`` are different hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwatch.schemas import PACKET_RECORDS


def read_packet_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read collector packet records with the declared schema (never inferred)."""
    return spark.read.schema(PACKET_RECORDS).format(fmt).load(path)


def stream_packet_records(spark: SparkSession, path: str, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The same records as a stream of newly arriving files."""
    reader = spark.readStream.schema(PACKET_RECORDS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def reject_reason() -> Column:
    """Why a record cannot be counted, or null when it is a usable packet."""
    return (F.when(F.col("ts").isNull(), F.lit("null_ts"))
            .when(F.col("host_ip").isNull(), F.lit("null_host"))
            .when(F.col("wire_len").isNull(), F.lit("null_wire_len"))
            .when(F.col("wire_len") <= 0, F.lit("bad_wire_len")))


def is_valid_packet() -> Column:
    return (F.col("ts").isNotNull() & F.col("host_ip").isNotNull()
            & F.col("wire_len").isNotNull() & (F.col("wire_len") > 0))


def valid_packets(records: DataFrame) -> DataFrame:
    """``ts, host_ip, wire_len`` of every usable record, repeats kept.

    The predicate is a conjunction of simple comparisons, so Parquet and ORC
    scans receive it as pushed filters and only three columns are read.
    """
    return records.where(is_valid_packet()).select("ts", "host_ip", "wire_len")


def packet_rejects(records: DataFrame) -> DataFrame:
    """Unusable records with the first reason that applies."""
    unusable = (F.col("ts").isNull() | F.col("host_ip").isNull()
                | F.col("wire_len").isNull() | (F.col("wire_len") <= 0))
    return (records
            .where(unusable)
            .select("received_at", "ts", "host_ip", "wire_len",
                    reject_reason().alias("reason")))

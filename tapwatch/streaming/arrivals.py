"""Packets without a time of their own: each is stamped with its arrival.

All packets of a micro-batch get that batch's time, which Spark keeps in the
query's checkpoint, so a repeated batch gets the same one.  The stamped packets are
stored once, and everything after reads them from there.

Arrival times never go back, so no packet is late and no delay is needed.  A bucket
or window stays open until something later arrives.  To close the last ones when
the input has ended, ``close_open_windows`` writes a clock row (no host, no bytes) at
the end of the current window; packets that still arrive after that are never
stamped earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapwatch.functions.time import window_end_ms
from tapwatch.sources.packets import is_valid_packet
from tapwatch.streaming.jobs import StreamFolders, write_files

ARRIVALS = "ts timestamp, host_ip string, wire_len long"
REJECTS = ARRIVALS + ", reason string"


def _folder(folders: StreamFolders, name: str) -> str:
    return f"{folders.root}/{name}"


def _clock(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    path = _folder(folders, "clock")
    spark.createDataFrame([], ARRIVALS).write.mode("append").parquet(path)  # so that it exists
    return spark.read.schema(ARRIVALS).parquet(path)


def store_arrivals(spark: SparkSession, packets: DataFrame, folders: StreamFolders) -> StreamingQuery:
    """Store a stream of ``packets(host_ip, wire_len)`` with its arrival times."""
    closed = _clock(spark, folders).agg(F.max("ts")).select(F.unix_micros("max(ts)")).first()[0]
    arrival = F.greatest(F.current_timestamp(), F.timestamp_micros(F.lit(closed or 0)))
    return write_files(packets.select(arrival.alias("ts"), "host_ip", "wire_len"),
                       _folder(folders, "arrivals"), folders.checkpoint("arrivals"))


def arrivals(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """All packets stored so far."""
    return spark.read.schema(ARRIVALS).parquet(_folder(folders, "arrivals"))


def close_open_windows(spark: SparkSession, folders: StreamFolders, window_s: int = 10) -> None:
    """Let the next run close every window that packets have arrived for."""
    last = arrivals(spark, folders).agg(F.max("ts").alias("ts")).where("ts is not null")
    (last.select(F.timestamp_millis(window_end_ms("ts", window_s)).alias("ts"),
                 F.lit(None).cast("string").alias("host_ip"), F.lit(0).cast("long").alias("wire_len"))
     .write.mode("append").parquet(_folder(folders, "clock")))


def start_arrival_buckets(spark: SparkSession, folders: StreamFolders) -> StreamingQuery:
    """Closed 1-second buckets of the stored arrivals, written once to the bucket store.

    Clock rows form groups without packets, which are dropped after the
    aggregation; a condition before it would keep them from the watermark.
    """
    stored, clock = (spark.readStream.schema(ARRIVALS).parquet(_folder(folders, name)).withColumn("is_clock", F.lit(name == "clock"))
                     for name in ("arrivals", "clock"))
    timed = clock.unionByName(stored.where(is_valid_packet())).withWatermark("ts", "0 seconds")
    totals = timed.groupBy("host_ip", F.window("ts", "1 second").alias("w")).agg(
        F.sum("wire_len").alias("bytes"), F.count_if(~F.col("is_clock")).alias("packets")).where("packets > 0")
    return write_files(totals.select("host_ip", F.unix_millis("w.end").alias("bucket_end_ms"), "bytes", "packets"),
                       folders.buckets, folders.checkpoint("buckets"))


def set_rejects_aside(spark: SparkSession, folders: StreamFolders) -> StreamingQuery:
    """Stored arrivals that can't be counted, each once, with the reason."""
    reason = (F.when(F.col("host_ip").isNull(), "null_host").when(F.col("wire_len").isNull(), "null_wire_len")
              .when(F.col("wire_len") <= 0, "bad_wire_len"))
    stored = spark.readStream.schema(ARRIVALS).parquet(_folder(folders, "arrivals"))
    return write_files(stored.withColumn("reason", reason).where("reason is not null"),
                       _folder(folders, "rejects"), folders.checkpoint("rejects"))


def rejects(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return spark.read.schema(REJECTS).parquet(_folder(folders, "rejects"))

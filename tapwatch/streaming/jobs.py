"""Streaming jobs: the bucket store, statistics, evaluations and alerts.

Streaming queries share no work, so the monitor stores closed 1-second
buckets once and both outputs read that store:

    packets --(watermarked 1 s totals)--> bucket store (files, exactly once)
    bucket store + watermark markers --> 10 s windows --> ORC statistics table
    bucket store + limits --(per host and type state)--> evaluations --> alerts

A stateful Python step cannot follow a streaming aggregation in append mode,
which is a second reason for the store.  Every query has its own checkpoint
in the shared folder, so a stopped job resumes where it left off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapwatch.operators.alerts import alert_messages
from tapwatch.operators.limits import attach_limits
from tapwatch.schemas import BUCKETS, EVALUATIONS, LONGEST_PERIOD_S
from tapwatch.sinks.alerts import kafka_records, send_to_kafka
from tapwatch.sinks.tables import create_statistics_table
from tapwatch.streaming.aggregations import bucket_stream, statistics_from_bucket_stream, statistics_stream
from tapwatch.streaming.state import evaluation_stream

AVAILABLE_NOW = {"availableNow": True}
#: Buckets that are handed in again; ``seen_ms`` is when, in event time.
REPLAYS = "host_ip string, bucket_end_ms long, bytes long, packets long, seen_ms long"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class StreamFolders:
    """Where one streaming job keeps its outputs and checkpoints."""

    root: str

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"

    @property
    def buckets(self) -> str:
        return f"{self.root}/buckets"

    @property
    def watermarks(self) -> str:
        return f"{self.root}/bucket-watermarks"

    @property
    def replays(self) -> str:
        return f"{self.root}/replayed-buckets"

    @property
    def evaluations(self) -> str:
        return f"{self.root}/evaluations"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def alert_log(self) -> str:
        return f"{self.root}/alert-log"

    @property
    def limits(self) -> str:
        return f"{self.root}/limits"


def _start(writer, trigger: dict | None, checkpoint: str):
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))


def write_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to files; the sink's log makes each row appear once."""
    return _start(stream.writeStream.format(fmt).option("path", path).outputMode("append"),
                  trigger, checkpoint).start()


def write_statistics_table(spark: SparkSession, statistics: DataFrame, table: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append closed windows to the ORC statistics table exactly once.

    The table is owned by this stream: its files are listed through the
    sink's log, so rows appended to the same folder by other writers would
    not be visible.  A table of batch jobs is refused.
    """
    create_statistics_table(spark, table, writer="stream")
    return _start(statistics.writeStream.format("orc").outputMode("append"),
                  trigger, checkpoint).toTable(table)


def foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    return _start(stream.writeStream.foreachBatch(handler), trigger, checkpoint).start()


def start_bucket_store(packets: DataFrame, folders: StreamFolders, delay: str = "4 hours",
                       trigger: dict | None = None) -> StreamingQuery:
    """Closed 1-second buckets of a packet stream, written once to the store."""
    return write_files(bucket_stream(packets, "1 second", delay), folders.buckets,
                       folders.checkpoint("buckets"), trigger=trigger)


def watermark_ms(query: StreamingQuery) -> int | None:
    """The event-time watermark a query reported last, in epoch ms."""
    progress = query.lastProgress
    text = (progress or {}).get("eventTime", {}).get("watermark")
    if not text:
        return None
    when = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    millis = (when - EPOCH) // dt.timedelta(milliseconds=1)
    return millis if millis > 0 else None


def publish_watermark(spark: SparkSession, query: StreamingQuery, folders: StreamFolders) -> None:
    """Record the bucket query's watermark as a marker row next to the store.

    Readers of the store use it to close their last windows: every bucket
    ending at or before the watermark is already in the store.
    """
    millis = watermark_ms(query)
    rows = [] if millis is None else [(None, millis, 0, 0)]
    spark.createDataFrame(rows, BUCKETS).write.mode("append").parquet(folders.watermarks)


def bucket_store_stream(spark: SparkSession, folders: StreamFolders,
                        with_markers: bool = False) -> DataFrame:
    """The bucket store read as a stream, optionally with watermark markers.

    A micro-batch lists its sources in this order.  A marker is written after
    the buckets it covers, so with the markers listed first, those buckets are
    there in the same micro-batch at the latest; the other way round, a marker
    could close windows whose buckets are still unread.
    """
    buckets = spark.readStream.schema(BUCKETS).parquet(folders.buckets)
    if with_markers:
        markers = spark.readStream.schema(BUCKETS).parquet(folders.watermarks)
        return markers.unionByName(buckets)
    return buckets


def start_statistics_from_store(spark: SparkSession, folders: StreamFolders, table: str,
                                trigger: dict | None = None) -> StreamingQuery:
    stats = statistics_from_bucket_stream(bucket_store_stream(spark, folders, with_markers=True))
    return write_statistics_table(spark, stats, table, folders.checkpoint("statistics"), trigger)


def start_statistics(spark: SparkSession, packets: DataFrame, table: str, checkpoint: str,
                     delay: str = "4 hours", trigger: dict | None = None) -> StreamingQuery:
    """10-second window statistics straight from a packet stream."""
    return write_statistics_table(spark, statistics_stream(packets, "10 seconds", delay), table,
                                  checkpoint, trigger)


def evaluations_from_store(spark: SparkSession, folders: StreamFolders, limits: DataFrame) -> DataFrame:
    """Stateful evaluations of the stored buckets (a stream-static join with the limits).

    Watermark markers tell it how far the store is complete, so idle hosts are
    compacted even when traffic stops.  Markers and replayed buckets are read first,
    as in :func:`bucket_store_stream`.
    """
    for folder in (folders.watermarks, folders.replays):
        spark.createDataFrame([], REPLAYS).write.mode("append").parquet(folder)  # so that it exists
    replayed = spark.readStream.schema(REPLAYS).parquet(folders.replays).withColumn("replayed", F.lit(True))
    stored = bucket_store_stream(spark, folders, with_markers=True).select(
        "*", F.col("bucket_end_ms").alias("seen_ms"), F.lit(False).alias("replayed"))
    return evaluation_stream(attach_limits(replayed.unionByName(stored), limits))


def has_started(spark: SparkSession, folders: StreamFolders) -> bool:
    """Whether an earlier start has written to the bucket store."""
    try:
        spark.read.schema(BUCKETS).parquet(folders.buckets)
    except AnalysisException:
        return False
    return True


def replay_buckets(spark: SparkSession, folders: StreamFolders, limits: DataFrame) -> None:
    """Hand the alert query all stored buckets that the trailing periods of ``limits`` can still reach.

    To be called at every start after the first, before the bucket query runs:
    the periods may be longer than those for which the state was kept.
    """
    stored, markers = (spark.read.schema(BUCKETS).parquet(path) for path in (folders.buckets, folders.watermarks))
    closed = stored.union(markers).agg(F.max("bucket_end_ms")).first()[0]  # new buckets end later
    if closed is None:
        return
    reach = F.greatest(F.least("period_s", F.lit(LONGEST_PERIOD_S)), F.lit(0)) * 1000
    longest = limits.agg(F.max(reach)).first()[0]
    near = attach_limits(stored.where(F.col("bucket_end_ms") > closed - longest), limits)
    (near.where(F.col("bucket_end_ms") + reach > closed)
     .select("host_ip", "bucket_end_ms", "bytes", "packets", F.lit(closed + 1).alias("seen_ms")).distinct()
     .write.mode("append").parquet(folders.replays))


def start_evaluations(spark: SparkSession, folders: StreamFolders, limits: DataFrame,
                      trigger: dict | None = None) -> StreamingQuery:
    return write_files(evaluations_from_store(spark, folders, limits), folders.evaluations,
                       folders.checkpoint("evaluations"), trigger=trigger)


def alert_handler(folders: StreamFolders, kafka_servers: str | None = None,
                  include_recoveries: bool = False) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: format alerts, write them and their log lines, send to Kafka.

    Each batch writes into its own folders with overwrite, so a replayed
    batch replaces its earlier output instead of adding to it.  Kafka
    delivery is at least once; the alert id lets consumers drop repeats.
    """
    def handle(evaluations: DataFrame, batch_id: int) -> None:
        messages = alert_messages(evaluations, include_recoveries).persist()
        try:
            messages.write.mode("overwrite").parquet(f"{folders.alerts}/batch={batch_id}")
            (messages.select(F.col("message").alias("value")).write.mode("overwrite")
             .text(f"{folders.alert_log}/batch={batch_id}"))
            if kafka_servers:
                send_to_kafka(kafka_records(messages), kafka_servers)
        finally:
            messages.unpersist()
    return handle


def start_alerts(spark: SparkSession, folders: StreamFolders, limits: DataFrame,
                 kafka_servers: str | None = None, trigger: dict | None = None,
                 include_recoveries: bool = False) -> StreamingQuery:
    """Alerts (and, when asked, recoveries) from the stored buckets, per micro-batch."""
    return foreach_batch(evaluations_from_store(spark, folders, limits),
                         alert_handler(folders, kafka_servers, include_recoveries),
                         folders.checkpoint("alerts"), trigger)


ALERT_ROWS = ("host_ip string, limit_type int, bucket_end_ms bigint, alert_id string, "
              "body string, message string, batch bigint")


def read_alerts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Distinct messages sent so far (none when no batch has run)."""
    try:
        sent = spark.read.schema(ALERT_ROWS).parquet(folders.alerts)
        sent.limit(1).collect()
    except AnalysisException:
        sent = spark.createDataFrame([], ALERT_ROWS)
    return (sent.select("host_ip", "limit_type", "bucket_end_ms", "alert_id", "body")
            .dropDuplicates(["alert_id"]))


def read_evaluations(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return spark.read.schema(EVALUATIONS).parquet(folders.evaluations)


def await_all(*queries: StreamingQuery) -> None:
    for query in queries:
        query.awaitTermination()

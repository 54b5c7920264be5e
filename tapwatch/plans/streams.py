"""Streaming jobs over a folder of tables, run until the available input is done.

Each function starts its queries with an ``availableNow`` trigger on fresh
checkpoints in the shared folder, waits for them, and returns what the
sinks hold.  The same starters accept a processing-time trigger for
continuous operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapwatch.plans import limits, raw, traffic
from tapwatch.plans.limits import KAFKA_SERVERS_CONF, load_limits
from tapwatch.plans.settings import ACTIVE_SETTINGS_FILE
from tapwatch.operators.settings import LIMIT_TYPES
from tapwatch.operators.traffic import checked_statistics
from tapwatch.plans.raw import capture_packet_records
from tapwatch.schemas import BUCKETS, CAPTURE_FILES, CAPTURE_RECORDS, PACKET_LINES, PACKET_RECORDS, PACKETS
from tapwatch.session import new_run_folder, table_path
from tapwatch.sinks.tables import run_database
from tapwatch.sources import captures, lines
from tapwatch.sources.packets import packet_rejects, valid_packets
from tapwatch.sources.settings import read_settings_lines
from tapwatch.streaming import arrivals, jobs
from tapwatch.streaming.jobs import StreamFolders
from tapwatch.streaming.state import kept_series

WATERMARK_DELAY = "4 hours"
WATERMARK_DELAY_MS = 4 * 3600 * 1000


def closed_up_to_watermark_sql(query_sql: str, packets_sql: str, column: str) -> str:
    """Rows of ``query_sql`` whose ``column`` is at or before W, the newest event time
    of ``packets_sql`` minus the watermark delay: what a finished stream has emitted."""
    return f"""
SELECT * FROM ({query_sql})
WHERE {column} <= (SELECT max(epoch_ms(ts)) FROM ({packets_sql})) - {WATERMARK_DELAY_MS}
"""


_LINES = raw.LINE_PACKETS_SQL
STREAM_PACKET_SOURCE_SQL = traffic.VALID_PACKETS_SQL
STREAM_LINE_SOURCE_SQL = _LINES
STREAM_BUCKET_TOTALS_SQL = closed_up_to_watermark_sql(
    traffic.BUCKET_TOTALS_SQL, traffic.VALID_PACKETS_SQL, "bucket_end_ms")
STREAM_HOST_STATISTICS_SQL = closed_up_to_watermark_sql(
    traffic.HOST_STATISTICS_SQL, traffic.VALID_PACKETS_SQL, "window_end_ms")
STREAM_LIMIT_EVALUATIONS_SQL = closed_up_to_watermark_sql(
    limits.LIMIT_EVALUATIONS_SQL, traffic.VALID_PACKETS_SQL, "bucket_end_ms")
MONITOR_STREAM_JOB_SQL = closed_up_to_watermark_sql(
    limits.LIMIT_ALERTS_JOB_SQL, traffic.VALID_PACKETS_SQL, "bucket_end_ms")
STREAM_LINE_STATISTICS_SQL = closed_up_to_watermark_sql(
    raw.LINE_STATISTICS_JOB_SQL, _LINES, "window_end_ms")
STREAM_LINE_ALERTS_SQL = closed_up_to_watermark_sql(raw.LINE_ALERTS_JOB_SQL, _LINES, "bucket_end_ms")


# Series by their last evaluation: idle ones, whose period has passed since, keep at most a set flag.
MONITOR_IDLE_STATE_SQL = f"""
WITH newest AS (SELECT max(epoch_ms(ts)) - {WATERMARK_DELAY_MS} AS w FROM ({traffic.VALID_PACKETS_SQL})),
series AS (
  SELECT host_ip, limit_type, arg_max(breached, bucket_end_ms) AS breached,
         max(bucket_end_ms) + 1000 * greatest(arg_max(period_s, bucket_end_ms), 0) < any_value(w) AS idle
  FROM ({STREAM_LIMIT_EVALUATIONS_SQL}), newest GROUP BY ALL
)
SELECT limit_type, count(*) AS series_seen, count(*) FILTER (breached OR NOT idle) AS series_kept,
       count(*) FILTER (breached AND idle) AS flag_only
FROM series GROUP BY ALL
"""


def table_stream_path(tables_dir: str, name: str) -> str:
    """A glob that matches exactly one table file, usable as a stream source path."""
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def packet_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.readStream.schema(PACKET_RECORDS).parquet(table_stream_path(tables_dir, "packets"))


def line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.readStream.schema(PACKET_LINES).parquet(table_stream_path(tables_dir, "packet_lines"))


def capture_file_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.readStream.schema(CAPTURE_FILES).parquet(
        table_stream_path(tables_dir, "capture_files"))


def _split_handler(good, bad, good_folder: str, bad_folder: str):
    """Per micro-batch: write good rows and set-aside rows, replay-safe."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good(batch).write.mode("overwrite").parquet(f"{good_folder}/batch={batch_id}")
            bad(batch).write.mode("overwrite").parquet(f"{bad_folder}/batch={batch_id}")
        finally:
            batch.unpersist()
    return handle


def _read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    return spark.read.schema(ddl + ", batch bigint").parquet(folder).drop("batch")


def stream_packet_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable packets of a packet stream; unusable ones are quarantined."""
    folders = StreamFolders(new_run_folder(spark, "stream-packets"))
    query = jobs.foreach_batch(packet_stream(spark, tables_dir),
                               _split_handler(valid_packets, packet_rejects,
                                              f"{folders.root}/packets", f"{folders.root}/rejects"),
                               folders.checkpoint("packets"))
    query.awaitTermination()
    return _read_batches(spark, f"{folders.root}/packets", PACKETS)


def stream_line_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packet records of a stream of received lines; bad lines are quarantined."""
    folders = StreamFolders(new_run_folder(spark, "stream-lines"))
    query = jobs.foreach_batch(line_stream(spark, tables_dir),
                               _split_handler(lines.line_packets, lines.line_rejects,
                                              f"{folders.root}/packets", f"{folders.root}/rejects"),
                               folders.checkpoint("lines"))
    query.awaitTermination()
    return _read_batches(spark, f"{folders.root}/packets", PACKETS)


def stream_capture_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame records of capture files as they arrive; problem files are reported."""
    folders = StreamFolders(new_run_folder(spark, "stream-captures"))
    walked = captures.walk_captures(capture_file_stream(spark, tables_dir))
    query = jobs.foreach_batch(walked,
                               _split_handler(captures.records_of, captures.problems_of,
                                              f"{folders.root}/records", f"{folders.root}/problems"),
                               folders.checkpoint("captures"))
    query.awaitTermination()
    return _read_batches(spark, f"{folders.root}/records", CAPTURE_RECORDS)


def stream_bucket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 1-second buckets of a packet stream, written once to the bucket store."""
    folders = StreamFolders(new_run_folder(spark, "stream-buckets"))
    jobs.start_bucket_store(packet_stream(spark, tables_dir), folders, WATERMARK_DELAY).awaitTermination()
    return spark.read.parquet(folders.buckets)


def _statistics_job(spark: SparkSession, packets: DataFrame, purpose: str) -> DataFrame:
    table = f"{run_database(spark, purpose)}.host_statistics"
    folders = StreamFolders(new_run_folder(spark, purpose))
    jobs.start_statistics(spark, packets, table, folders.checkpoint("statistics"),
                          WATERMARK_DELAY).awaitTermination()
    return spark.table(table)


def stream_host_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 10-second windows of a packet stream appended to an ORC table."""
    return _statistics_job(spark, packet_stream(spark, tables_dir), "stream-statistics")


def stream_line_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 10-second windows of a stream of received lines."""
    return _statistics_job(spark, lines.timed_line_packets(line_stream(spark, tables_dir)),
                           "stream-line-statistics")


def stream_capture_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 10-second windows of IPv4 traffic in capture files as they arrive."""
    return _statistics_job(spark, capture_packet_records(capture_file_stream(spark, tables_dir)),
                           "stream-capture-statistics")


DAILY_STATISTICS_FROM_BUCKETS_SQL = f"""
WITH b AS ({STREAM_BUCKET_TOTALS_SQL}), s AS (
  SELECT (((bucket_end_ms - 1000) // 86400000) + 1) * 86400000 AS window_end_ms, host_ip,
         sum(bytes) AS bytes, sum(packets) AS packets
  FROM b GROUP BY ALL
), p AS (
  SELECT ((epoch_ms(ts) // 86400000) + 1) * 86400000 AS window_end_ms, host_ip,
         sum(wire_len) AS bytes, count(*) AS packets
  FROM ({traffic.VALID_PACKETS_SQL}) GROUP BY ALL
)
SELECT p.window_end_ms, p.host_ip, CAST(coalesce(s.bytes, 0) AS BIGINT) AS traffic_consumed,
       s.bytes / s.packets AS avg_packet_bytes,
       CAST(p.bytes - coalesce(s.bytes, 0) AS BIGINT) AS missing_bytes,
       CAST(p.packets - coalesce(s.packets, 0) AS BIGINT) AS missing_packets
FROM p LEFT JOIN s USING (window_end_ms, host_ip)
"""


def daily_statistics_from_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics from the stream's bucket store, checked against the packets themselves."""
    return checked_statistics(stream_bucket_totals(spark, tables_dir),
                              traffic.read_valid_packets(spark, tables_dir), window_s=86400)


def snapshot_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the active settings file and freeze its limits for this start."""
    settings = read_settings_lines(spark, table_path(tables_dir, "limit_rules"))
    return load_limits(spark, settings)


def stream_limit_evaluations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stateful evaluations of both limits from the closed buckets of a packet stream."""
    folders = StreamFolders(new_run_folder(spark, "stream-evaluations"))
    limits = snapshot_limits(spark, tables_dir)
    jobs.start_bucket_store(packet_stream(spark, tables_dir), folders, WATERMARK_DELAY).awaitTermination()
    jobs.start_evaluations(spark, folders, limits).awaitTermination()
    return jobs.read_evaluations(spark, folders)


def _alerts_job(spark: SparkSession, tables_dir: str, packets_of, purpose: str) -> DataFrame:
    folders = StreamFolders(new_run_folder(spark, purpose))
    limits = snapshot_limits(spark, tables_dir)
    jobs.start_bucket_store(packets_of(), folders, WATERMARK_DELAY).awaitTermination()
    jobs.start_alerts(spark, folders, limits, spark.conf.get(KAFKA_SERVERS_CONF, None)).awaitTermination()
    return jobs.read_alerts(spark, folders)


def stream_line_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming alerts from received lines, with breach state across micro-batches."""
    return _alerts_job(spark, tables_dir,
                       lambda: lines.timed_line_packets(line_stream(spark, tables_dir)), "stream-line-alerts")


def stream_capture_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming alerts from capture files as they arrive."""
    return _alerts_job(spark, tables_dir,
                       lambda: capture_packet_records(capture_file_stream(spark, tables_dir)),
                       "stream-capture-alerts")


def run_monitor(spark: SparkSession, packets: DataFrame, settings: DataFrame, folders: StreamFolders,
                table: str, kafka_servers: str | None = None,
                include_recoveries: bool = False, file_name: str = ACTIVE_SETTINGS_FILE) -> DataFrame:
    """One start of the monitor until the available input is processed.

    Settings are read and validated first, at every start; an invalid file
    stops the job (``InvalidSettings``, with the reason) before any packet is read
    and leaves everything as it was.  At a later start, the new periods may reach
    further back than what the state has kept; those buckets are replayed from the
    store.  Then the bucket store is brought up to date, its watermark is published, and the statistics and
    alert queries catch up from the store.  Starting again on the same
    folders resumes every query from its checkpoint.
    """
    limits = load_limits(spark, settings, file_name)
    if jobs.has_started(spark, folders):
        jobs.replay_buckets(spark, folders, limits)
    bucket_query = jobs.start_bucket_store(packets, folders, WATERMARK_DELAY)
    return _run_outputs(spark, bucket_query, limits, folders, table, kafka_servers, include_recoveries)


def _run_outputs(spark: SparkSession, bucket_query: StreamingQuery, limits: DataFrame, folders: StreamFolders,
                 table: str, kafka_servers: str | None, include_recoveries: bool = False) -> DataFrame:
    """Let the bucket query finish, then bring the statistics and alerts up to date."""
    bucket_query.awaitTermination()
    jobs.publish_watermark(spark, bucket_query, folders)
    statistics = jobs.start_statistics_from_store(spark, folders, table)
    alerts = jobs.start_alerts(spark, folders, limits, kafka_servers,
                               include_recoveries=include_recoveries)
    jobs.await_all(statistics, alerts)
    return jobs.read_alerts(spark, folders)


def run_arrival_monitor(spark: SparkSession, packets: DataFrame, settings: DataFrame, folders: StreamFolders,
                        table: str, kafka_servers: str | None = None, ended: bool = False) -> DataFrame:
    """As :func:`run_monitor`, for a stream of packets that carry no time: their arrival counts.

    With ``ended``, the last buckets and windows are closed too.
    """
    limits = load_limits(spark, settings)
    if jobs.has_started(spark, folders):
        jobs.replay_buckets(spark, folders, limits)
    arrivals.store_arrivals(spark, packets, folders).awaitTermination()
    arrivals.set_rejects_aside(spark, folders).awaitTermination()
    if ended:
        arrivals.close_open_windows(spark, folders)
    return _run_outputs(spark, arrivals.start_arrival_buckets(spark, folders), limits, folders, table, kafka_servers)


def monitor_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming entry point: one packet stream feeds the statistics table and the alerts."""
    folders = StreamFolders(new_run_folder(spark, "monitor"))
    table = f"{run_database(spark, 'monitor')}.host_statistics"
    settings = read_settings_lines(spark, table_path(tables_dir, "limit_rules"))
    return run_monitor(spark, packet_stream(spark, tables_dir), settings, folders, table,
                       spark.conf.get(KAFKA_SERVERS_CONF, None))


def monitor_idle_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many series (host and rule) the monitor has seen, and of how many its state still holds anything.

    Idle series are compacted, so the state doesn't grow with every host that ever
    received traffic.  The counts are read from the checkpointed state itself.
    """
    folders = StreamFolders(new_run_folder(spark, "monitor-state"))
    table = f"{run_database(spark, 'monitor-state')}.host_statistics"
    settings = read_settings_lines(spark, table_path(tables_dir, "limit_rules"))
    run_monitor(spark, packet_stream(spark, tables_dir), settings, folders, table)
    hosts = spark.read.schema(BUCKETS).parquet(folders.buckets).agg(F.count_distinct("host_ip").alias("series_seen"))
    kept = kept_series(spark, folders.checkpoint("alerts")).groupBy("limit_type").agg(
        F.count("*").alias("series_kept"), F.count_if("compacted").alias("flag_only"))
    types = hosts.select(F.explode(F.array(*map(F.lit, LIMIT_TYPES))).alias("limit_type"), "series_seen")
    return types.join(kept, "limit_type", "left").na.fill(0)

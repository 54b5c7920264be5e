"""Streams give the batch results up to the watermark, whatever the micro-batches."""

import pytest
from pyspark.sql import functions as F

from tapwatch.operators.settings import resolved_limits
from tapwatch.operators.traffic import bucket_totals
from tapwatch.plans import limits, raw, streams, traffic
from tapwatch.session import new_run_folder
from tapwatch.sources.settings import scan_settings
from tapwatch.streaming import jobs
from tapwatch.streaming.jobs import StreamFolders
from tests.test_settings import EXAMPLE, lines
from tests.test_traffic import BASE_MS, SAMPLE, packets

DELAY_MS = 4 * 3600 * 1000


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def watermark(spark, small):
    latest = traffic.packet_source(spark, small).agg(F.max(F.unix_millis("ts"))).first()[0]
    return latest - DELAY_MS


@pytest.mark.parametrize("stream,batch,column", [
    (streams.stream_bucket_totals, traffic.bucket_totals, "bucket_end_ms"),
    (streams.stream_host_statistics, traffic.host_statistics, "window_end_ms"),
    (streams.stream_limit_evaluations, limits.limit_evaluations, "bucket_end_ms"),
    (streams.monitor_stream_job, limits.limit_alerts_job, "bucket_end_ms"),
    (streams.stream_line_statistics, raw.line_statistics_job, None),
    (streams.stream_line_alerts, raw.line_alerts_job, None),
])
def test_stream_equals_batch_up_to_watermark(spark, small, watermark, stream, batch, column):
    expected = batch(spark, small)
    if column:
        expected = expected.where(F.col(column) <= watermark)
    got = stream(spark, small)
    if column is None:
        # Line times have their own maximum; compare within it.
        assert set(rows(got)) <= set(rows(expected))
        assert got.count() > 0
    else:
        assert rows(got) == rows(expected)


@pytest.mark.parametrize("stream,batch", [
    (streams.stream_packet_source, traffic.packet_source),
    (streams.stream_line_source, raw.line_source),
    (streams.stream_capture_scan, raw.capture_scan),
])
def test_stateless_streams_equal_batch(spark, small, stream, batch):
    assert rows(stream(spark, small)) == rows(batch(spark, small))


def test_state_survives_micro_batches_and_restart(spark):
    """Feed the hand-made packets one second at a time, restarting in the middle."""
    limits_df = resolved_limits(scan_settings(lines(spark, EXAMPLE)))
    folders = StreamFolders(new_run_folder(spark, "test-restart"))
    source = f"{folders.root}/source"
    by_time = sorted(SAMPLE, key=lambda r: r[1])
    expected = rows(limits.evaluations_for(packets(spark, SAMPLE), limits_df))
    store_schema = "host_ip string, bucket_end_ms bigint, bytes bigint, packets bigint"
    all_buckets = bucket_totals(packets(spark, by_time)).orderBy("bucket_end_ms").collect()
    # A closed-bucket store hands over whole seconds: cut between two bucket ends.
    cut = BASE_MS + 4000
    early = [b for b in all_buckets if b.bucket_end_ms <= cut]
    late = [b for b in all_buckets if b.bucket_end_ms > cut]
    for part, chunk in enumerate((early, late)):
        spark.createDataFrame(chunk, store_schema).coalesce(1).write.parquet(f"{source}/part={part}")
        store = spark.readStream.schema(store_schema).parquet(f"{source}/part=*")
        query = jobs.write_files(store, folders.buckets, folders.checkpoint("copy"))
        query.awaitTermination()
        jobs.start_evaluations(spark, folders, limits_df).awaitTermination()
    assert rows(jobs.read_evaluations(spark, folders)) == expected


def test_continuous_monitor_follows_arrivals(spark, small, watermark):
    """Processing-time triggers: files arrive while the monitor runs."""
    from tapwatch.plans.limits import limits_from_tables
    from tapwatch.schemas import PACKET_RECORDS
    from tapwatch.sinks.tables import run_database
    from tapwatch.streaming.monitor import start_monitor

    folders = StreamFolders(new_run_folder(spark, "test-continuous"))
    source = f"{folders.root}/source"
    records = spark.read.parquet(f"{small}/packets.parquet")
    cut = records.agg(F.expr("percentile_approx(unix_millis(received_at), 0.5)")).first()[0]
    first = records.where(F.unix_millis("received_at") <= cut)
    second = records.where(F.unix_millis("received_at") > cut)
    first.coalesce(1).write.parquet(source, mode="append")
    table = f"{run_database(spark, 'test-continuous')}.host_statistics"
    stream = spark.readStream.schema(PACKET_RECORDS).parquet(source)
    monitor = start_monitor(spark, stream, limits_from_tables(spark, small), folders, table)
    try:
        monitor.catch_up()
        second.coalesce(1).write.parquet(source, mode="append")
        monitor.catch_up()
    finally:
        monitor.stop()
    expected_alerts = limits.limit_alerts_job(spark, small).where(F.col("bucket_end_ms") <= watermark)
    assert rows(jobs.read_alerts(spark, folders)) == rows(expected_alerts)
    expected_stats = traffic.host_statistics(spark, small).where(F.col("window_end_ms") <= watermark)
    assert rows(spark.table(table)) == rows(expected_stats)


def test_monitor_statistics_table_closes_last_windows(spark, small, watermark):
    from tapwatch.plans.streams import packet_stream, run_monitor
    from tapwatch.sinks.tables import run_database
    from tapwatch.sources.settings import read_settings_lines

    folders = StreamFolders(new_run_folder(spark, "test-monitor-table"))
    table = f"{run_database(spark, 'test-monitor-table')}.host_statistics"
    settings = read_settings_lines(spark, f"{small}/limit_rules.parquet")
    run_monitor(spark, packet_stream(spark, small), settings, folders, table)
    expected = traffic.host_statistics(spark, small).where(F.col("window_end_ms") <= watermark)
    assert rows(spark.table(table)) == rows(expected)


@pytest.mark.parametrize("query,sql", [
    (streams.stream_packet_source, streams.STREAM_PACKET_SOURCE_SQL),
    (streams.stream_bucket_totals, streams.STREAM_BUCKET_TOTALS_SQL),
    (streams.stream_host_statistics, streams.STREAM_HOST_STATISTICS_SQL),
    (streams.stream_limit_evaluations, streams.STREAM_LIMIT_EVALUATIONS_SQL),
    (streams.monitor_idle_state, streams.MONITOR_IDLE_STATE_SQL),
    (streams.stream_line_source, streams.STREAM_LINE_SOURCE_SQL),
    (streams.stream_line_statistics, streams.STREAM_LINE_STATISTICS_SQL),
    (streams.stream_line_alerts, streams.STREAM_LINE_ALERTS_SQL),
    (streams.monitor_stream_job, streams.MONITOR_STREAM_JOB_SQL),
    (streams.daily_statistics_from_buckets, streams.DAILY_STATISTICS_FROM_BUCKETS_SQL),
    (traffic.hourly_top_hosts_job, traffic.HOURLY_TOP_HOSTS_SQL),
])
def test_streams_match_sql(spark, small, query, sql):
    from tests.oracle import assert_same_rows, duck
    assert_same_rows(query(spark, small), duck(small, sql))


@pytest.mark.parametrize("stream,batch,column", [
    (streams.stream_capture_statistics, raw.capture_statistics_job, "window_end_ms"),
    (streams.stream_capture_alerts, raw.capture_alerts_job, "bucket_end_ms"),
])
def test_capture_streams_equal_batch_up_to_watermark(spark, small, stream, batch, column):
    packets = raw.capture_packets(spark, small)
    latest = packets.agg(F.max(F.unix_millis("ts"))).first()[0]
    expected = batch(spark, small).where(F.col(column) <= latest - DELAY_MS)
    assert rows(stream(spark, small)) == rows(expected)


def test_monitor_restart_keeps_statistics_and_alerts_whole(spark, small, watermark):
    """Stop after the first half of the arrivals, restart on the same checkpoints."""
    from tapwatch.plans.streams import run_monitor
    from tapwatch.schemas import PACKET_RECORDS
    from tapwatch.sinks.tables import run_database
    from tapwatch.sources.settings import read_settings_lines

    folders = StreamFolders(new_run_folder(spark, "test-monitor-restart"))
    source = f"{folders.root}/source"
    table = f"{run_database(spark, 'test-monitor-restart')}.host_statistics"
    settings = read_settings_lines(spark, f"{small}/limit_rules.parquet")
    records = spark.read.parquet(f"{small}/packets.parquet")
    cut = records.agg(F.expr("percentile_approx(unix_millis(received_at), 0.5)")).first()[0]
    for half in (F.unix_millis("received_at") <= cut, F.unix_millis("received_at") > cut):
        records.where(half).coalesce(1).write.parquet(source, mode="append")
        stream = spark.readStream.schema(PACKET_RECORDS).parquet(source)
        alerts = run_monitor(spark, stream, settings, folders, table)
    expected_alerts = limits.limit_alerts_job(spark, small).where(F.col("bucket_end_ms") <= watermark)
    assert rows(alerts) == rows(expected_alerts)
    expected_stats = traffic.host_statistics(spark, small).where(F.col("window_end_ms") <= watermark)
    assert rows(spark.table(table)) == rows(expected_stats)


def test_stream_alerts_with_recoveries(spark, small, watermark):
    from tapwatch.plans.limits import limits_from_tables, recovery_messages
    from tapwatch.plans.streams import packet_stream

    folders = StreamFolders(new_run_folder(spark, "test-recoveries"))
    jobs.start_bucket_store(packet_stream(spark, small), folders).awaitTermination()
    jobs.start_alerts(spark, folders, limits_from_tables(spark, small),
                      include_recoveries=True).awaitTermination()
    sent = jobs.read_alerts(spark, folders)
    up_to_w = F.col("bucket_end_ms") <= watermark
    expected = (limits.limit_alerts_job(spark, small).where(up_to_w)
                .unionByName(recovery_messages(spark, small).where(up_to_w)
                             .select("host_ip", "limit_type", "bucket_end_ms", "alert_id", "body")))
    assert rows(sent) == rows(expected)


def test_running_monitor_publishes_watermarks_on_a_timer(spark, small):
    from tapwatch.plans.limits import limits_from_tables
    from tapwatch.plans.streams import packet_stream
    from tapwatch.sinks.tables import run_database
    from tapwatch.streaming.monitor import start_monitor

    folders = StreamFolders(new_run_folder(spark, "test-running"))
    table = f"{run_database(spark, 'test-running')}.host_statistics"
    monitor = start_monitor(spark, packet_stream(spark, small), limits_from_tables(spark, small),
                            folders, table, interval="1 second")
    try:
        monitor.run(seconds=4, publish_every=1)
        assert all(q.isActive for q in monitor.queries)
    finally:
        monitor.stop()
    markers = spark.read.parquet(folders.watermarks).where(F.col("host_ip").isNull())
    assert markers.count() >= 1
    assert not any(q.isActive for q in monitor.queries)


def test_dropped_totals_are_what_the_stream_left_out(spark):
    """The third file brings a packet of a bucket that the first two have closed."""
    from tapwatch.streaming.late import dropped_totals

    folders = StreamFolders(new_run_folder(spark, "test-dropped"))
    source = f"{folders.root}/source"
    arrivals = [[("a", 0, 100), ("b", 0, 7)], [("a", 100, 50)], [("a", 0, 30), ("a", 99, 20), ("a", 200, 1)], [("a", 300, 1)]]
    for arrived in arrivals:
        made = spark.createDataFrame(arrived, "host_ip string, s long, wire_len long").select(
            F.timestamp_millis(F.lit(BASE_MS) + F.col("s") * 1000).alias("ts"), "host_ip", "wire_len")
        made.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema("ts timestamp, host_ip string, wire_len long").parquet(source)
        query = jobs.start_bucket_store(stream, folders, "10 seconds")
        query.awaitTermination()
    stored = spark.read.parquet(folders.buckets)
    got = dropped_totals(spark.read.parquet(source), stored, jobs.watermark_ms(query))
    assert rows(got) == [("a", BASE_MS + 1000, 30, 1)]
    assert rows(dropped_totals(spark.read.parquet(source), stored, None)) == []


def test_markers_are_listed_before_the_buckets_they_cover(spark):
    folders = StreamFolders(new_run_folder(spark, "test-order"))
    row = spark.createDataFrame([("a", BASE_MS, 1, 1)], "host_ip string, bucket_end_ms long, bytes long, packets long")
    row.write.parquet(folders.buckets)
    row.write.parquet(folders.watermarks)
    query = jobs.write_files(jobs.bucket_store_stream(spark, folders, with_markers=True),
                             f"{folders.root}/out", folders.checkpoint("out"))
    query.awaitTermination()
    listed = [source["description"] for source in query.lastProgress["sources"]]
    assert folders.watermarks in listed[0] and folders.buckets in listed[1]


def test_batch_and_stream_statistics_are_kept_apart_and_seen_together(spark, small):
    from tapwatch.sinks.tables import TableOfOtherWriter, append_statistics, create_statistics_view, run_database

    database = run_database(spark, "test-writers")
    batch, streamed, both = f"{database}.batch", f"{database}.streamed", f"{database}.both"
    append_statistics(spark, traffic.host_statistics(spark, small), batch)
    folder = new_run_folder(spark, "test-writers")
    stream = streams.packet_stream(spark, small)
    jobs.start_statistics(spark, stream, streamed, f"{folder}/1").awaitTermination()
    with pytest.raises(TableOfOtherWriter):
        append_statistics(spark, traffic.host_statistics(spark, small), streamed)
    with pytest.raises(TableOfOtherWriter):
        jobs.start_statistics(spark, stream, batch, f"{folder}/2")
    create_statistics_view(spark, both, batch, streamed)
    assert spark.table(streamed).count() > 0
    assert rows(spark.table(both)) == sorted(rows(spark.table(batch)) + rows(spark.table(streamed)))

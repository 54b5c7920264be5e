import datetime as dt

import pytest

from tapwatch.operators.traffic import bucket_totals, host_statistics, statistics_from_buckets
from tapwatch.plans import traffic
from tapwatch.schemas import PACKETS
from tests.oracle import assert_same_rows, duck

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(ms):
    return T0 + dt.timedelta(milliseconds=ms)


def packets(spark, rows):
    return spark.createDataFrame([(at(ms), host, n) for host, ms, n in rows], PACKETS)


SAMPLE = [("10.0.0.1", 100, 100), ("10.0.0.1", 900, 101), ("10.0.0.1", 1500, 400),
          ("10.0.0.1", 3200, 399), ("10.0.0.1", 5000, 60), ("10.0.0.1", 9999, 60),
          ("10.0.0.1", 10000, 1500), ("10.0.0.1", 60000, 1500),
          ("10.0.0.2", 500, 600), ("10.0.0.2", 3500, 500), ("10.0.0.3", 2500, 60)]
BASE_MS = 1704067200000


def test_statistics_windows(spark):
    got = {(r.host_ip, r.window_end_ms - BASE_MS): (r.traffic_consumed, r.avg_packet_bytes)
           for r in host_statistics(packets(spark, SAMPLE)).collect()}
    assert got == {("10.0.0.1", 10000): (1120, 1120 / 6), ("10.0.0.1", 20000): (1500, 1500.0),
                   ("10.0.0.1", 70000): (1500, 1500.0), ("10.0.0.2", 10000): (1100, 550.0),
                   ("10.0.0.3", 10000): (60, 60.0)}


def test_bucket_totals_and_rollup_agree(spark):
    df = packets(spark, SAMPLE)
    buckets = bucket_totals(df)
    got = {(r.host_ip, r.bucket_end_ms - BASE_MS): (r.bytes, r.packets) for r in buckets.collect()}
    assert got[("10.0.0.1", 1000)] == (201, 2)
    assert got[("10.0.0.1", 10000)] == (60, 1)
    assert got[("10.0.0.1", 11000)] == (1500, 1)
    direct = sorted(map(tuple, host_statistics(df).collect()))
    rolled = sorted(map(tuple, statistics_from_buckets(buckets).collect()))
    assert direct == rolled


def test_no_wrap_and_times_before_1970(spark):
    big = [("h", 0, 2_000_000_000), ("h", 10, 2_000_000_000)]
    row = host_statistics(packets(spark, big)).collect()[0]
    assert row.traffic_consumed == 4_000_000_000
    early = spark.createDataFrame(
        [(dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=dt.timezone.utc), "h", 5)], PACKETS)
    assert bucket_totals(early).collect()[0].bucket_end_ms == 0


def test_empty_input(spark):
    assert host_statistics(spark.createDataFrame([], PACKETS)).count() == 0


@pytest.mark.parametrize("query,sql", [
    (traffic.packet_source, traffic.VALID_PACKETS_SQL),
    (traffic.packet_rejects, traffic.PACKET_REJECTS_SQL),
    (traffic.bucket_totals, traffic.BUCKET_TOTALS_SQL),
    (traffic.host_statistics, traffic.HOST_STATISTICS_SQL),
    (traffic.daily_host_statistics, traffic.DAILY_HOST_STATISTICS_SQL),
    (traffic.statistics_archive_merge, traffic.STATISTICS_ARCHIVE_MERGE_SQL),
])
def test_matches_sql(spark, medium, query, sql):
    assert_same_rows(query(spark, medium), duck(medium, sql))


def test_rejects_and_valid_cover_input(spark, medium):
    total = spark.read.parquet(f"{medium}/packets.parquet").count()
    valid = traffic.packet_source(spark, medium).count()
    assert valid + traffic.packet_rejects(spark, medium).count() == total


def test_statistics_table_append_twice(spark, small):
    first = traffic.statistics_table_append(spark, small)
    expected = traffic.host_statistics(spark, small)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, expected.collect()))
    appended = traffic.traffic_statistics_job(spark, small, table="stats_twice")
    again = traffic.traffic_statistics_job(spark, small, table="stats_twice")
    assert appended.count() == again.count() == expected.count()
    assert spark.table("stats_twice").count() == 2 * expected.count()


def test_archive_merge_is_idempotent(spark, small):
    from tapwatch.operators.merge import merge_statistics
    store = spark.read.parquet(f"{small}/stat_archive.parquet")
    fresh = traffic.host_statistics(spark, small)
    once = merge_statistics(store, fresh)
    twice = merge_statistics(once, fresh)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_top_hosts_ranks_ties_and_mends_totals(spark):
    from tapwatch.operators.traffic import top_hosts

    hour = 3_600_000
    stored = [(hour, "a", 60, 0.0), (hour, "a", 50, 0.0), (hour, "a", 60, 0.0), (10_000, "b", 60, 0.0),
              (20_000, "c", 5, 0.0), (hour + 10_000, "c", -(1 << 32) + 9, 0.0)]
    store = spark.createDataFrame(stored, "window_end_ms long, host_ip string, traffic_consumed long, avg_packet_bytes double")
    got = sorted(map(tuple, top_hosts(store, top=2).collect()))
    assert got == [(hour, "a", 1, 60, 60 / 125), (hour, "b", 1, 60, 60 / 125), (2 * hour, "c", 1, 9, 1.0)]

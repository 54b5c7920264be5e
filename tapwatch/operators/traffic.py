"""Traffic totals per destination host: buckets and window statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwatch.functions.time import bucket_start_ms, window_end_ms


def bucket_totals(packets: DataFrame, bucket_s: int = 1) -> DataFrame:
    """Bytes and packets per host per epoch-aligned bucket, labelled by its end.

    One hash aggregation keyed on ``(host_ip, bucket_end_ms)``.  Spark runs a
    partial aggregation before the shuffle, so a host that receives a third
    of all packets still sends at most one row per bucket and map task.
    """
    return (packets
            .groupBy("host_ip", window_end_ms("ts", bucket_s).alias("bucket_end_ms"))
            .agg(F.sum("wire_len").cast("bigint").alias("bytes"),
                 F.count(F.lit(1)).alias("packets")))


def _statistics(totals: DataFrame, bytes_col: str, packets_col: str) -> DataFrame:
    return totals.select(
        "window_end_ms", "host_ip",
        F.col(bytes_col).alias("traffic_consumed"),
        (F.col(bytes_col) / F.col(packets_col)).cast("double").alias("avg_packet_bytes"))


def host_statistics(packets: DataFrame, window_s: int = 10) -> DataFrame:
    """Traffic consumed and mean packet size (bytes per packet) per host and window."""
    totals = (packets
              .groupBy(window_end_ms("ts", window_s).alias("window_end_ms"), "host_ip")
              .agg(F.sum("wire_len").cast("bigint").alias("traffic_consumed_"),
                   F.count(F.lit(1)).alias("packets_")))
    return _statistics(totals, "traffic_consumed_", "packets_")


def totals_from_buckets(buckets: DataFrame, window_s: int = 10, bucket_s: int = 1) -> DataFrame:
    """Bytes and packets per host and window, rolled up from stored buckets.

    A bucket belongs to the window that holds its start, so the window width
    must be a multiple of the bucket width for the rollup to be exact.
    """
    if window_s % bucket_s:
        raise ValueError("window width must be a multiple of the bucket width")
    start_s = F.floor(bucket_start_ms("bucket_end_ms", bucket_s) / F.lit(1000)).cast("bigint")
    window_end = (start_s - F.pmod(start_s, F.lit(window_s)) + F.lit(window_s)) * F.lit(1000)
    return (buckets
            .groupBy(window_end.alias("window_end_ms"), "host_ip")
            .agg(F.sum("bytes").cast("bigint").alias("bytes"),
                 F.sum("packets").cast("bigint").alias("packets")))


def statistics_from_buckets(buckets: DataFrame, window_s: int = 10,
                            bucket_s: int = 1) -> DataFrame:
    """Window statistics rolled up from stored buckets instead of raw packets."""
    return _statistics(totals_from_buckets(buckets, window_s, bucket_s), "bytes", "packets")


def checked_statistics(buckets: DataFrame, packets: DataFrame, window_s: int) -> DataFrame:
    """Statistics from stored buckets for every host and window that had packets.

    ``missing_bytes`` and ``missing_packets`` are what the store lacks of the
    packets' own totals: traffic in open buckets or dropped as too late.
    """
    keys = ["window_end_ms", "host_ip"]
    arrived = packets.groupBy(window_end_ms("ts", window_s).alias("window_end_ms"), "host_ip").agg(
        F.sum("wire_len").cast("bigint").alias("all_bytes"), F.count(F.lit(1)).alias("all_packets"))
    stored_bytes, stored_packets = F.coalesce("bytes", F.lit(0)), F.coalesce("packets", F.lit(0))
    return arrived.join(totals_from_buckets(buckets, window_s), keys, "left").select(
        *keys, stored_bytes.alias("traffic_consumed"),
        (F.col("bytes") / F.col("packets")).alias("avg_packet_bytes"),
        (F.col("all_bytes") - stored_bytes).alias("missing_bytes"),
        (F.col("all_packets") - stored_packets).alias("missing_packets"))


def top_hosts(store: DataFrame, window_s: int = 10, period_s: int = 3600, top: int = 10) -> DataFrame:
    """The hosts with most traffic in each period, with their share of all traffic.

    ``store`` holds window statistics as they were appended.  A negative total
    wrapped once at 32 bits and is put right; of several rows for one host and
    window the largest counts, as the others are replays or come from less
    complete input.  Hosts with equal traffic share a rank.  The rank filter
    lets Spark cut each task's rows to the top ones before the shuffle.
    """
    consumed = F.col("traffic_consumed")
    windows = store.groupBy("window_end_ms", "host_ip").agg(
        F.max(F.when(consumed < 0, consumed + F.lit(1 << 32)).otherwise(consumed)).alias("bytes"))
    start, length = F.col("window_end_ms") - F.lit(window_s * 1000), F.lit(period_s * 1000)
    hosts = windows.groupBy((start - F.pmod(start, length) + length).alias("hour_end_ms"), "host_ip").agg(
        F.sum("bytes").alias("host_bytes"))
    totals = hosts.groupBy("hour_end_ms").agg(F.sum("host_bytes").alias("all_bytes"))
    by_traffic = Window.partitionBy("hour_end_ms").orderBy(F.desc("host_bytes"))
    ranked = hosts.withColumn("rank", F.rank().over(by_traffic)).where(F.col("rank") <= top)
    return ranked.join(totals, "hour_end_ms").select(
        "hour_end_ms", "host_ip", F.col("rank").cast("bigint").alias("rank"), "host_bytes",
        F.try_divide(F.col("host_bytes").cast("double"), F.col("all_bytes")).alias("share"))


def stored_totals(statistics: DataFrame, buckets: DataFrame) -> DataFrame:
    """What a monitor has stored for each host: bytes and number of its windows, packets of its buckets."""
    windows = statistics.groupBy("host_ip").agg(
        F.sum("traffic_consumed").alias("traffic_consumed"), F.count(F.lit(1)).alias("windows"))
    packets = buckets.groupBy("host_ip").agg(F.sum("packets").alias("packets"))
    return windows.join(packets, "host_ip", "full").select("host_ip", "traffic_consumed", "packets", "windows")

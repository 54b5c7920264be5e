"""Traffic jobs over a folder of tables: packet intake, buckets and statistics.

Every function takes the session and the folder that holds the input tables
(one Parquet file per table) and returns a DataFrame; jobs with side effects
perform them before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapwatch.operators.merge import merge_statistics
from tapwatch.operators.traffic import bucket_totals as _bucket_totals
from tapwatch.operators.traffic import host_statistics as _host_statistics
from tapwatch.operators.traffic import top_hosts
from tapwatch.session import new_run_folder, table_path
from tapwatch.schemas import STATISTICS
from tapwatch.sinks.tables import append_statistics, run_database, stage, write_quarantine
from tapwatch.sources.packets import packet_rejects as _packet_rejects
from tapwatch.sources.packets import read_packet_records, valid_packets

STATISTICS_TABLE = "host_statistics"

# Usable packets: event time, destination host and a positive wire length.
VALID_PACKETS_SQL = """
SELECT ts, host_ip, wire_len FROM packets
WHERE ts IS NOT NULL AND host_ip IS NOT NULL AND wire_len IS NOT NULL AND wire_len > 0
"""

PACKET_REJECTS_SQL = """
SELECT received_at, ts, host_ip, wire_len,
       CASE WHEN ts IS NULL THEN 'null_ts' WHEN host_ip IS NULL THEN 'null_host'
            WHEN wire_len IS NULL THEN 'null_wire_len' ELSE 'bad_wire_len' END AS reason
FROM packets
WHERE ts IS NULL OR host_ip IS NULL OR wire_len IS NULL OR wire_len <= 0
"""


def bucket_totals_sql(packets_sql: str = VALID_PACKETS_SQL) -> str:
    """1-second bucket totals per host of the packets ``packets_sql`` returns."""
    return f"""
SELECT host_ip, (epoch_us(ts) // 1000000 + 1) * 1000 AS bucket_end_ms,
       CAST(sum(wire_len) AS BIGINT) AS bytes, count(*) AS packets
FROM ({packets_sql}) GROUP BY ALL
"""


def window_statistics_sql(width_s: int, packets_sql: str = VALID_PACKETS_SQL) -> str:
    """Window statistics per host, for windows of ``width_s`` seconds."""
    return f"""
SELECT (epoch_us(ts) // {width_s * 1000000} + 1) * {width_s * 1000} AS window_end_ms, host_ip,
       CAST(sum(wire_len) AS BIGINT) AS traffic_consumed,
       sum(wire_len) / count(*) AS avg_packet_bytes
FROM ({packets_sql}) GROUP BY ALL
"""


BUCKET_TOTALS_SQL = bucket_totals_sql()


HOST_STATISTICS_SQL = window_statistics_sql(10)
DAILY_HOST_STATISTICS_SQL = window_statistics_sql(86400)

# The store after the merge: archive rows whose key has no new row, each
# distinct row once, plus every new row.
STATISTICS_ARCHIVE_MERGE_SQL = f"""
WITH fresh AS ({HOST_STATISTICS_SQL})
SELECT DISTINCT a.* FROM stat_archive a
WHERE NOT EXISTS (SELECT 1 FROM fresh f
                  WHERE f.window_end_ms = a.window_end_ms AND f.host_ip = a.host_ip)
UNION ALL SELECT * FROM fresh
"""


def read_valid_packets(spark: SparkSession, tables_dir: str,
                       quarantine: str | None = None) -> DataFrame:
    """Usable packets of the ``packets`` table; unusable ones go to ``quarantine``."""
    records = read_packet_records(spark, table_path(tables_dir, "packets"))
    if quarantine:
        write_quarantine(_packet_rejects(records), quarantine)
    return valid_packets(records)


def packet_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable packet records; the rest are set aside in a quarantine folder."""
    return read_valid_packets(spark, tables_dir, new_run_folder(spark, "packet-quarantine"))


def packet_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packet records that cannot be counted, with the first reason that applies."""
    return _packet_rejects(read_packet_records(spark, table_path(tables_dir, "packets")))


def bucket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and packets per destination host per 1-second bucket."""
    return _bucket_totals(read_valid_packets(spark, tables_dir), bucket_s=1)


def host_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic and mean packet size per destination host per 10-second window."""
    return _host_statistics(read_valid_packets(spark, tables_dir), window_s=10)


def daily_host_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rollup per calendar day (UTC)."""
    return _host_statistics(read_valid_packets(spark, tables_dir), window_s=86400)


def write_statistics(spark: SparkSession, statistics: DataFrame,
                     table: str = STATISTICS_TABLE) -> DataFrame:
    """Stage the computed rows once, append them to ``table`` and return them.

    Staging means the append and the returned rows come from the same files,
    so the rows handed back are exactly the rows this run appended.
    """
    staged = stage(spark, statistics, "statistics-batch")
    append_statistics(spark, staged, table)
    return staged


def traffic_statistics_job(spark: SparkSession, tables_dir: str,
                           table: str = STATISTICS_TABLE) -> DataFrame:
    """Batch job: packets in, 10-second window statistics appended to the ORC table."""
    packets = read_valid_packets(spark, tables_dir, new_run_folder(spark, "packet-quarantine"))
    return write_statistics(spark, _host_statistics(packets, window_s=10), table)


def statistics_table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append statistics to a fresh ORC table and read the table back."""
    table = f"{run_database(spark, 'statistics-table')}.{STATISTICS_TABLE}"
    statistics = _host_statistics(read_valid_packets(spark, tables_dir), window_s=10)
    append_statistics(spark, statistics, table)
    return spark.table(table)


HOURLY_TOP_HOSTS_SQL = """
WITH w AS (
  SELECT window_end_ms, host_ip,
         max(CASE WHEN traffic_consumed < 0 THEN traffic_consumed + 4294967296 ELSE traffic_consumed END) AS b
  FROM stat_archive GROUP BY ALL
), h AS (
  SELECT CAST(floor((window_end_ms - 10000) / 3600000.0) + 1 AS BIGINT) * 3600000 AS hour_end_ms, host_ip,
         CAST(sum(b) AS BIGINT) AS host_bytes
  FROM w GROUP BY ALL
)
SELECT hour_end_ms, host_ip,
       1 + (SELECT count(*) FROM h o WHERE o.hour_end_ms = h.hour_end_ms AND o.host_bytes > h.host_bytes) AS rank,
       host_bytes, host_bytes / nullif(sum(host_bytes) OVER (PARTITION BY hour_end_ms), 0) AS share
FROM h QUALIFY rank <= 10
"""


def hourly_top_hosts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hosts with most traffic in each hour of the stored statistics."""
    return top_hosts(spark.read.schema(STATISTICS).parquet(table_path(tables_dir, "stat_archive")))


def statistics_archive_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert fresh window statistics into the archived statistics store."""
    store = spark.read.schema(STATISTICS).parquet(table_path(tables_dir, "stat_archive"))
    # Staged once: the merge reads the fresh rows twice (keys and rows).
    fresh = stage(spark, _host_statistics(read_valid_packets(spark, tables_dir), window_s=10),
                  "fresh-statistics")
    merged = merge_statistics(store, fresh)
    database = run_database(spark, "statistics-store")
    merged.write.format("orc").saveAsTable(f"{database}.{STATISTICS_TABLE}")
    return spark.table(f"{database}.{STATISTICS_TABLE}")

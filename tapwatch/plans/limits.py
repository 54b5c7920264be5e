"""Limit monitoring jobs over a folder of tables: lookups, evaluations, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwatch.operators import evaluations as ev
from tapwatch.operators.alerts import alert_history, unreadable_records
from tapwatch.operators.alerts import alert_messages as _alert_messages
from tapwatch.operators.limits import attach_limits
from tapwatch.operators.traffic import bucket_totals
from tapwatch.plans.settings import ACTIVE_SETTINGS_FILE, SETTINGS_LOAD_JOB_SQL, load_limits, settings_validation
from tapwatch.plans.traffic import VALID_PACKETS_SQL, bucket_totals_sql, read_valid_packets
from tapwatch.session import new_run_folder, table_path
from tapwatch.sinks.alerts import kafka_records, send_to_kafka, write_alert_log
from tapwatch.sinks.tables import stage, write_quarantine
from tapwatch.sources.settings import read_settings_lines

# Session setting naming the Kafka brokers that receive alerts.
KAFKA_SERVERS_CONF = "tapwatch.kafka.bootstrap.servers"

def monitoring_sql(packets_sql: str = VALID_PACKETS_SQL) -> dict[str, str]:
    """DuckDB SQL for every limit query, over the packets ``packets_sql`` returns."""
    q: dict[str, str] = {}
    # Limits per host, bucket and type: the host's own row, else the default.
    q["limited_buckets"] = f"""
    WITH b AS ({bucket_totals_sql(packets_sql)}), l AS ({SETTINGS_LOAD_JOB_SQL}),
    t AS (SELECT b.*, unnest([1, 2]) AS limit_type FROM b)
    SELECT t.host_ip, t.bucket_end_ms, t.limit_type,
           CASE WHEN h.host_ip IS NULL THEN d.limit_value ELSE h.limit_value END AS limit_value,
           CASE WHEN h.host_ip IS NULL THEN d.period_s ELSE h.period_s END AS period_s,
           h.host_ip IS NULL AS from_default, t.bytes, t.packets
    FROM t LEFT JOIN l h ON h.host_ip = t.host_ip AND h.limit_type = t.limit_type
           LEFT JOIN (SELECT * FROM l WHERE host_ip IS NULL) d ON d.limit_type = t.limit_type
    """

    q["limit_lookup"] = f"""
    SELECT host_ip, bucket_end_ms, limit_type, limit_value, period_s, from_default
    FROM ({q["limited_buckets"]})
    """

    q["host_effective_limits"] = f"""
    SELECT DISTINCT host_ip, limit_type, limit_value, period_s, from_default
    FROM ({q["limited_buckets"]})
    """

    # Trailing sums with a per-series RANGE frame: a different algorithm from the
    # retraction rows the Spark job uses.
    q["trailing"] = f"""
    SELECT host_ip, limit_type, bucket_end_ms, period_s, limit_value,
           CAST(sum(bytes) OVER w AS BIGINT) AS window_bytes,
           CAST(sum(packets) OVER w AS BIGINT) AS window_packets
    FROM ({q["limited_buckets"]})
    WINDOW w AS (PARTITION BY host_ip, limit_type ORDER BY bucket_end_ms
                 RANGE BETWEEN greatest(period_s, 0) * 1000 PRECEDING AND CURRENT ROW)
    """

    q["trailing_totals"] = f"""
    SELECT host_ip, limit_type, bucket_end_ms, period_s, window_bytes, window_packets
    FROM ({q["trailing"]})
    """

    q["limit_evaluations"] = f"""
    WITH f AS (
      SELECT *, CASE WHEN limit_type = 1 THEN window_bytes // window_packets
                     ELSE window_bytes END AS fact_value
      FROM ({q["trailing"]})
    ), b AS (SELECT *, fact_value > limit_value AS breached FROM f)
    SELECT host_ip, limit_type, bucket_end_ms, window_bytes, window_packets, fact_value,
           limit_value, period_s, breached,
           breached <> coalesce(lag(breached) OVER (PARTITION BY host_ip, limit_type
                                                    ORDER BY bucket_end_ms), false) AS changed
    FROM b
    """


    def _rule_sql(limit_type: int) -> str:
        return f"""
    SELECT host_ip, bucket_end_ms, fact_value, limit_value, period_s, breached
    FROM ({q["limit_evaluations"]}) WHERE limit_type = {limit_type}
    """

    def _edges_sql(condition: str) -> str:
        return f"""
    SELECT host_ip, limit_type, bucket_end_ms, fact_value, limit_value, period_s
    FROM ({q["limit_evaluations"]}) WHERE {condition}
    """


    q["threshold_breaches"] = _rule_sql(1)
    q["volume_breaches"] = _rule_sql(2)
    q["limit_alerts"] = _edges_sql("changed AND breached")
    q["limit_recoveries"] = _edges_sql("changed AND NOT breached")

    # Alert text.  Whole limit values below 10^7 print as "<digits>.0", like Java
    # prints a double; the settings in use stay in that range.
    def _messages_sql(edges: str, status: str) -> str:
        return f"""
    WITH a AS (
      SELECT host_ip, limit_type, bucket_end_ms,
             md5(host_ip || '|' || limit_type || '|' || bucket_end_ms) AS h,
             CASE limit_type WHEN 1 THEN 'Threshold' ELSE 'Limit' END || '{status} for ' || host_ip
             || ' ' || bucket_end_ms || ' ms FactValue=' || fact_value || ', ThresholdValue='
             || CASE WHEN limit_value = floor(limit_value) AND abs(limit_value) < 1e7
                     THEN CAST(CAST(limit_value AS BIGINT) AS VARCHAR) || '.0'
                     ELSE CAST(limit_value AS VARCHAR) END
             || ', Period = ' || period_s AS body
      FROM ({edges})
    ), i AS (
      SELECT *, h[1:8] || '-' || h[9:12] || '-' || h[13:16] || '-' || h[17:20] || '-' || h[21:32]
                AS alert_id
      FROM a
    )
    SELECT host_ip, limit_type, bucket_end_ms, alert_id, body, alert_id || ' ' || body AS message
    FROM i
    """

    q["alert_messages"] = _messages_sql(q["limit_alerts"], "Exceeded")
    q["recovery_messages"] = _messages_sql(q["limit_recoveries"], "Norm")

    q["limit_alerts_job"] = f"""
    SELECT host_ip, limit_type, bucket_end_ms, alert_id, body FROM ({q["alert_messages"]})
    """

    q["kafka_alert_records"] = f"""
    SELECT 'alerts' AS topic, CAST(NULL AS BLOB) AS key, message AS value FROM ({q["alert_messages"]})
    """

    q["alert_log_lines"] = f"SELECT message AS value FROM ({q["alert_messages"]})"

    q["breach_episodes"] = f"""
    WITH e AS ({q["limit_evaluations"]}),
    n AS (SELECT *, sum(CASE WHEN changed AND breached THEN 1 ELSE 0 END)
                    OVER (PARTITION BY host_ip, limit_type ORDER BY bucket_end_ms
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM e)
    SELECT host_ip, limit_type,
           min(bucket_end_ms) FILTER (WHERE breached) AS start_bucket_end_ms,
           min(bucket_end_ms) FILTER (WHERE NOT breached) AS end_bucket_end_ms,
           count(*) FILTER (WHERE breached) AS evaluations,
           max(fact_value) FILTER (WHERE breached) AS peak_fact_value
    FROM n WHERE episode > 0 GROUP BY host_ip, limit_type, episode
    """
    return q


_SQL = monitoring_sql()
LIMITED_BUCKETS_SQL = _SQL["limited_buckets"]
LIMIT_LOOKUP_SQL = _SQL["limit_lookup"]
HOST_EFFECTIVE_LIMITS_SQL = _SQL["host_effective_limits"]
TRAILING_TOTALS_SQL = _SQL["trailing_totals"]
LIMIT_EVALUATIONS_SQL = _SQL["limit_evaluations"]
THRESHOLD_BREACHES_SQL = _SQL["threshold_breaches"]
VOLUME_BREACHES_SQL = _SQL["volume_breaches"]
LIMIT_ALERTS_SQL = _SQL["limit_alerts"]
LIMIT_RECOVERIES_SQL = _SQL["limit_recoveries"]
BREACH_EPISODES_SQL = _SQL["breach_episodes"]
ALERT_MESSAGES_SQL = _SQL["alert_messages"]
RECOVERY_MESSAGES_SQL = _SQL["recovery_messages"]
LIMIT_ALERTS_JOB_SQL = _SQL["limit_alerts_job"]
KAFKA_ALERT_RECORDS_SQL = _SQL["kafka_alert_records"]
ALERT_LOG_LINES_SQL = _SQL["alert_log_lines"]


def limits_from_tables(spark: SparkSession, tables_dir: str,
                       file_name: str = ACTIVE_SETTINGS_FILE) -> DataFrame:
    """Validated, resolved limits of the active settings file."""
    lines = read_settings_lines(spark, table_path(tables_dir, "limit_rules"))
    return load_limits(spark, lines, file_name)


def limited_buckets(packets: DataFrame, limits: DataFrame, bucket_s: int = 1) -> DataFrame:
    """1-second bucket totals with both limit types attached (map-side joins)."""
    return attach_limits(bucket_totals(packets, bucket_s), limits)


def evaluations_for(packets: DataFrame, limits: DataFrame, keep_chunk: bool = False) -> DataFrame:
    """Evaluations of both rules for every host and bucket with traffic.

    ``keep_chunk`` keeps the time-chunk column, which lets later steps on the
    same series (episodes) reuse the partitioning.
    """
    evaluations = ev.evaluate(ev.trailing_totals(limited_buckets(packets, limits)))
    return evaluations if keep_chunk else evaluations.select(*ev.EVALUATION_COLUMNS)


def _evaluations(spark: SparkSession, tables_dir: str, keep_chunk: bool = False) -> DataFrame:
    limits = limits_from_tables(spark, tables_dir)
    return evaluations_for(read_valid_packets(spark, tables_dir), limits, keep_chunk)


def _limited_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    limits = limits_from_tables(spark, tables_dir)
    return limited_buckets(read_valid_packets(spark, tables_dir), limits)


def limit_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's limits for both types attached to every traffic bucket of that host."""
    return (_limited_buckets(spark, tables_dir)
            .select("host_ip", "bucket_end_ms", "limit_type", "limit_value", "period_s",
                    "from_default"))


def host_effective_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The limits in force for every host that received traffic."""
    limits = limits_from_tables(spark, tables_dir)
    hosts = read_valid_packets(spark, tables_dir).select("host_ip").distinct()
    return attach_limits(hosts, limits).select("host_ip", "limit_type", "limit_value", "period_s",
                                        "from_default")


def trailing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and packets over each host's own trailing period, per bucket and type."""
    return (ev.trailing_totals(_limited_buckets(spark, tables_dir))
            .select("host_ip", "limit_type", "bucket_end_ms", "period_s", "window_bytes",
                    "window_packets"))


def limit_evaluations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both rules for every host and bucket with traffic, with status and change flag."""
    return _evaluations(spark, tables_dir)


def threshold_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean-packet-size rule (type 1) per host and bucket."""
    return ev.rule_rows(_limited_buckets(spark, tables_dir), 1)


def volume_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trailing-volume rule (type 2) per host and bucket."""
    return ev.rule_rows(_limited_buckets(spark, tables_dir), 2)


def limit_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rising edges: a host starts to exceed one of its limits."""
    return ev.rising_edges(_evaluations(spark, tables_dir))


def limit_recoveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Falling edges: a host falls back within a limit it had exceeded."""
    return ev.falling_edges(_evaluations(spark, tables_dir))


def breach_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each host went over a limit and when it came back."""
    return ev.breach_episodes(_evaluations(spark, tables_dir, keep_chunk=True))


def alert_messages(spark: SparkSession, tables_dir: str,
                   include_recoveries: bool = False) -> DataFrame:
    """Each alert as the one-line text consumers receive, with a replay-safe id."""
    return _alert_messages(_evaluations(spark, tables_dir), include_recoveries)


def recovery_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recovery (falling edge) as a "Norm" message, for consumers that track both edges."""
    evaluations = _evaluations(spark, tables_dir)
    return _alert_messages(evaluations.where(~evaluations.breached), include_recoveries=True)


def kafka_alert_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value-only records for the alerts topic, sent when brokers are configured."""
    records = stage(spark, kafka_records(alert_messages(spark, tables_dir)), "kafka-records")
    servers = spark.conf.get(KAFKA_SERVERS_CONF, None)
    if servers:
        send_to_kafka(records, servers)
    return records


def alert_log_lines(spark: SparkSession, tables_dir: str,
                    include_recoveries: bool = False) -> DataFrame:
    """Write every alert message as a text line to a new log folder and read it back."""
    folder = new_run_folder(spark, "alert-log")
    write_alert_log(alert_messages(spark, tables_dir, include_recoveries), folder)
    return spark.read.text(folder)


def store_alert_history(spark: SparkSession, records: DataFrame, table: str) -> DataFrame:
    """Write delivered alert records as the typed table ``table`` and return it.

    Records that aren't alert messages go to a quarantine folder.
    """
    write_quarantine(unreadable_records(records), new_run_folder(spark, "alert-quarantine"))
    alert_history(records).write.format("orc").saveAsTable(table)
    return spark.table(table)


def publish_alerts(spark: SparkSession, evaluations: DataFrame,
                   include_recoveries: bool = False, log_folder: str | None = None) -> DataFrame:
    """Format alerts once, send them to Kafka and the alert log, return them.

    The messages are staged once so that both sinks and the returned rows
    see the same alerts without recomputing the evaluation.
    """
    messages = stage(spark, _alert_messages(evaluations, include_recoveries), "alerts")
    servers = spark.conf.get(KAFKA_SERVERS_CONF, None)
    if servers:
        send_to_kafka(kafka_records(messages), servers)
    write_alert_log(messages, log_folder or new_run_folder(spark, "alert-log"))
    return messages.select("host_ip", "limit_type", "bucket_end_ms", "alert_id", "body")


def alerts_job(spark: SparkSession, packets_of, lines: DataFrame,
               include_recoveries: bool = False) -> DataFrame:
    """Validate settings first, then evaluate ``packets_of()`` and publish alerts.

    ``packets_of`` is called only after the settings passed validation, so
    an invalid settings file stops the job before any traffic is read.
    """
    limits = load_limits(spark, lines)
    return publish_alerts(spark, evaluations_for(packets_of(), limits), include_recoveries)


def limit_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: packets and settings in, alerts out as text records and log lines."""
    lines = read_settings_lines(spark, table_path(tables_dir, "limit_rules"))
    quarantine = new_run_folder(spark, "packet-quarantine")
    return alerts_job(spark, lambda: read_valid_packets(spark, tables_dir, quarantine), lines)


BACKTEST_ROWS = "file_name string, host_ip string, limit_type int, alerts bigint, breached_evaluations bigint"


def settings_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which hosts would alert under each usable settings file, over the recorded traffic.

    The traffic is reduced to buckets once; each file, of which there are few,
    is then judged on its own.  Files that can't be used are reported with the
    reason in a quarantine folder.
    """
    verdicts = settings_validation(spark, tables_dir)
    write_quarantine(verdicts.where("not valid"), new_run_folder(spark, "refused-settings"))
    lines = read_settings_lines(spark, table_path(tables_dir, "limit_rules"))
    buckets = stage(spark, bucket_totals(read_valid_packets(spark, tables_dir)), "backtest-buckets")
    result = spark.createDataFrame([], BACKTEST_ROWS)
    for row in verdicts.where("valid").orderBy("file_name").collect():
        limits = load_limits(spark, lines, row["file_name"])
        evaluations = ev.evaluate(ev.trailing_totals(attach_limits(buckets, limits)))
        result = result.union(evaluations.where("breached").groupBy("host_ip", "limit_type").agg(
            F.count_if("changed").alias("alerts"), F.count(F.lit(1)).alias("breached_evaluations"),
        ).select(F.lit(row["file_name"]), "host_ip", "limit_type", "alerts", "breached_evaluations"))
    return result

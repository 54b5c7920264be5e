"""Jobs over raw inputs: Ethernet frames, capture files and received text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwatch.operators.traffic import host_statistics
from tapwatch.plans.limits import alerts_job, monitoring_sql
from tapwatch.plans.traffic import window_statistics_sql, write_statistics
from tapwatch.schemas import FRAMES
from tapwatch.session import new_run_folder, table_path
from tapwatch.sinks.tables import stage, write_quarantine
from tapwatch.sources import captures, frames, lines
from tapwatch.sources.settings import read_settings_lines

# IPv4 frames: EtherType 0800 at bytes 12-13, or 8100 then 0800 at bytes 16-17;
# the destination address is bytes 16-19 of the IPv4 header.
_FRAME_LAYOUT_SQL = """
WITH f AS (SELECT ts, wire_len, frame, hex(frame) AS h, octet_length(frame) AS n FROM frames)
SELECT *, CASE WHEN substr(h, 25, 4) = '0800' THEN 14
               WHEN substr(h, 25, 4) = '8100' AND substr(h, 33, 4) = '0800' THEN 18 END AS off
FROM f
"""

IPV4_PACKETS_SQL = f"""
WITH kept AS (SELECT * FROM ({_FRAME_LAYOUT_SQL})
              WHERE frame IS NOT NULL AND off IS NOT NULL AND n >= off + 20)
SELECT ts,
       concat_ws('.', ('0x' || substr(h, 2 * (off + 16) + 1, 2))::INTEGER,
                      ('0x' || substr(h, 2 * (off + 17) + 1, 2))::INTEGER,
                      ('0x' || substr(h, 2 * (off + 18) + 1, 2))::INTEGER,
                      ('0x' || substr(h, 2 * (off + 19) + 1, 2))::INTEGER) AS host_ip,
       wire_len
FROM kept
"""

FRAME_DROPS_SQL = f"""
SELECT reason, count(*) AS frames FROM (
  SELECT CASE WHEN frame IS NULL THEN 'null_frame'
              WHEN n < 14 THEN 'truncated'
              WHEN substr(h, 25, 4) = '8100' AND n < 18 THEN 'truncated'
              WHEN off IS NOT NULL AND n < off + 20 THEN 'truncated'
              WHEN off IS NULL THEN 'not_ipv4' END AS reason
  FROM ({_FRAME_LAYOUT_SQL}))
WHERE reason IS NOT NULL GROUP BY reason
"""



def _u32(pos: str) -> str:
    """DuckDB text for the unsigned 32-bit integer at byte ``pos`` of hex text ``h``,
    little-endian when ``le`` is true."""
    be = f"substr(h, 2 * ({pos}) + 1, 8)"
    le = " || ".join(f"substr(h, 2 * ({pos}) + {k}, 2)" for k in (7, 5, 3, 1))
    return f"CAST(TRY_CAST(('0x' || CASE WHEN le THEN {le} ELSE {be} END) AS UBIGINT) AS BIGINT)"


def _complete(pos: str) -> str:
    return f"({pos}) + 16 <= n AND ({pos}) + 16 + {_u32(f'({pos}) + 8')} <= n"


# Classic capture files walked record by record with a recursive query; a
# record is complete when its 16-byte header and captured bytes are present.
_CAPTURE_WALK_SQL = f"""
WITH RECURSIVE files AS MATERIALIZED (
  SELECT path, hex(content) AS h, octet_length(content) AS n,
         CASE substr(hex(content), 1, 8) WHEN 'D4C3B2A1' THEN true
                                          WHEN 'A1B2C3D4' THEN false END AS le
  FROM capture_files
), readable AS MATERIALIZED (
  SELECT * FROM files WHERE n >= 24 AND le IS NOT NULL AND {_u32('20')} = 1
), walk(path, h, n, le, pos, record_no) AS (
  SELECT path, h, n, le, 24, 1 FROM readable WHERE {_complete('24')}
  UNION ALL
  SELECT path, h, n, le, pos + 16 + {_u32('pos + 8')}, record_no + 1
  FROM walk
  WHERE {_complete(f"pos + 16 + {_u32('pos + 8')}")}
), records AS MATERIALIZED (
  SELECT path, record_no, pos, h, n, le FROM walk
)
"""

CAPTURE_SCAN_SQL = _CAPTURE_WALK_SQL + f"""
SELECT path, CAST(record_no AS BIGINT) AS record_no,
       make_timestamp({_u32('pos')} * 1000000 + {_u32('pos + 4')}) AS ts,
       {_u32('pos + 12')} AS wire_len,
       unhex(substr(h, 2 * (pos + 16) + 1, 2 * {_u32('pos + 8')})) AS frame
FROM records
"""

CAPTURE_FILE_PROBLEMS_SQL = _CAPTURE_WALK_SQL + f"""
, ends AS (
  SELECT path, count(*) AS records, max(pos + 16 + {_u32('pos + 8')}) AS stop
  FROM records GROUP BY path
)
SELECT path, problem, CAST(records AS BIGINT) AS records FROM (
  SELECT f.path,
         CASE WHEN f.n < 24 THEN 'too_short'
              WHEN f.le IS NULL THEN 'bad_magic'
              WHEN f.path NOT IN (SELECT path FROM readable) THEN 'unsupported_link'
              WHEN coalesce(e.stop, 24) < f.n THEN 'truncated' END AS problem,
         CASE WHEN f.path IN (SELECT path FROM readable) THEN coalesce(e.records, 0) ELSE 0 END
           AS records
  FROM files f LEFT JOIN ends e USING (path))
WHERE problem IS NOT NULL
"""

# Capture records as frames, then the same IPv4 rule as for stored frames.
_CAPTURE_FRAMES_SQL = f"SELECT ts, wire_len, frame FROM ({CAPTURE_SCAN_SQL})"
CAPTURE_PACKETS_SQL = IPV4_PACKETS_SQL.replace("FROM frames)", f"FROM ({_CAPTURE_FRAMES_SQL}))")
CAPTURE_STATISTICS_JOB_SQL = window_statistics_sql(10, CAPTURE_PACKETS_SQL)
CAPTURE_ALERTS_JOB_SQL = monitoring_sql(CAPTURE_PACKETS_SQL)["limit_alerts_job"]

# Received lines judged as packet records (see tapwatch.sources.lines).
_LINE_FIELDS_SQL = """
WITH s AS (
  SELECT received_at, value,
         trim(regexp_replace(value, '^\\x{FEFF}', ''), ' ' || chr(9) || chr(13) || chr(10)) AS t
  FROM packet_lines
), f AS (
  SELECT *, list_transform(string_split(t, ','),
                           lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS f
  FROM s
), p AS (SELECT *, len(f) AS n, f[1] AS host, f[2] AS l, f[3] AS m FROM f)
SELECT *,
  coalesce(n BETWEEN 2 AND 3 AND host <> '' AND NOT regexp_matches(host, '\\s')
           AND regexp_full_match(l, '[0-9]+') AND TRY_CAST(l AS BIGINT) >= 1
           AND (n = 2 OR (regexp_full_match(m, '[0-9]+') AND TRY_CAST(m AS BIGINT) IS NOT NULL)),
           false) AS good
FROM p
"""

LINE_PACKETS_SQL = f"""
SELECT CASE WHEN n = 3 THEN CAST(epoch_ms(CAST(m AS BIGINT)) AS TIMESTAMPTZ)
            ELSE received_at END AS ts,
       host AS host_ip, CAST(l AS BIGINT) AS wire_len
FROM ({_LINE_FIELDS_SQL}) WHERE good
"""

LINE_REJECTS_SQL = f"SELECT received_at, value FROM ({_LINE_FIELDS_SQL}) WHERE NOT good"

LINE_STATISTICS_JOB_SQL = window_statistics_sql(10, LINE_PACKETS_SQL)
LINE_ALERTS_JOB_SQL = monitoring_sql(LINE_PACKETS_SQL)["limit_alerts_job"]


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(FRAMES).parquet(table_path(tables_dir, "frames"))


def _capture_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captures.read_capture_files(spark, table_path(tables_dir, "capture_files"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.read_packet_lines(spark, table_path(tables_dir, "packet_lines"))


def ipv4_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packet records of the frames that carry IPv4."""
    return frames.ipv4_packets(_frames(spark, tables_dir))


def frame_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames that give no packet record, counted by reason."""
    return frames.frame_drops(_frames(spark, tables_dir))


def report_capture_problems(spark: SparkSession, walked: DataFrame,
                            folder: str | None = None) -> str:
    """Write the problem files of a capture walk to a report folder and return it."""
    folder = folder or new_run_folder(spark, "capture-problems")
    write_quarantine(captures.problems_of(walked), folder)
    return folder


def capture_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete frame record of the capture files; problem files are reported.

    The files are walked once; the walk is staged so the report and the
    records both read it.
    """
    walked = stage(spark, captures.walk_captures(_capture_files(spark, tables_dir)), "capture-walk")
    report_capture_problems(spark, walked)
    return captures.records_of(walked)


def capture_file_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture files that are not whole readable captures."""
    return captures.capture_problems(_capture_files(spark, tables_dir))


def capture_packet_records(files: DataFrame) -> DataFrame:
    """IPv4 packet records of the frames inside capture files."""
    return frames.ipv4_packets(captures.records_as_frames(captures.capture_records(files)))


def decoded_walk(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One staged pass over capture files: IPv4 packets plus the per-file verdicts.

    Frames are decoded right after the walk, so only ``ts, host_ip,
    wire_len`` of each packet and one verdict row per file are written.
    """
    walked = captures.walk_captures(files)
    kept = (walked.where(F.col("record_no").isNotNull() & frames.carries_ipv4())
            .select("ts", frames.destination().alias("host_ip"), "wire_len",
                    F.lit(None).cast("string").alias("path"),
                    F.lit(None).cast("string").alias("problem"),
                    F.lit(None).cast("bigint").alias("records"),
                    F.lit(1).cast("bigint").alias("record_no")))
    verdicts = (walked.where(F.col("record_no").isNull())
                .select(F.lit(None).cast("timestamp").alias("ts"),
                        F.lit(None).cast("string").alias("host_ip"),
                        F.lit(None).cast("bigint").alias("wire_len"),
                        "path", "problem", "records", "record_no"))
    return stage(spark, kept.unionByName(verdicts), "capture-decoded")


def _packets_of(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("record_no").isNotNull()).select("ts", "host_ip", "wire_len")


def capture_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: decode capture files into a packet table others can read."""
    decoded = decoded_walk(spark, _capture_files(spark, tables_dir))
    report_capture_problems(spark, decoded)
    return _packets_of(decoded)


def capture_statistics_job(spark: SparkSession, tables_dir: str,
                           table: str = "host_statistics") -> DataFrame:
    """Batch job: capture files in, 10-second window statistics appended to the ORC table."""
    decoded = decoded_walk(spark, _capture_files(spark, tables_dir))
    report_capture_problems(spark, decoded)
    return write_statistics(spark, host_statistics(_packets_of(decoded)), table)


def capture_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: capture files and settings in, alerts out."""
    settings = read_settings_lines(spark, table_path(tables_dir, "limit_rules"))
    return alerts_job(spark, lambda: capture_packet_records(_capture_files(spark, tables_dir)),
                      settings)


def good_lines(spark: SparkSession, received: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Packet records of the good lines; bad lines go to ``quarantine``."""
    if quarantine:
        write_quarantine(lines.line_rejects(received), quarantine)
    return lines.line_packets(received)


def line_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packet records of the received lines; bad lines are quarantined."""
    return good_lines(spark, _lines(spark, tables_dir), new_run_folder(spark, "line-quarantine"))


def line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received lines that are not packet records."""
    return lines.line_rejects(_lines(spark, tables_dir))


def line_statistics_job(spark: SparkSession, tables_dir: str,
                        table: str = "host_statistics") -> DataFrame:
    """Batch job: received lines in, 10-second window statistics appended to the ORC table."""
    received, quarantine = _lines(spark, tables_dir), new_run_folder(spark, "line-quarantine")
    write_quarantine(lines.untimed_lines(received), quarantine + "-packets")
    packets = good_lines(spark, received, quarantine).where("ts IS NOT NULL")
    return write_statistics(spark, host_statistics(packets), table)


def line_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: received lines and settings in, alerts out."""
    settings = read_settings_lines(spark, table_path(tables_dir, "limit_rules"))
    return alerts_job(spark, lambda: lines.timed_line_packets(_lines(spark, tables_dir)), settings)

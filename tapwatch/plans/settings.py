"""Settings jobs over a folder of tables: scan, checks and the start-up load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapwatch.operators.settings import (InvalidSettings, default_verdict, fill_defaults,
                                         last_wins, resolved_limits, validate_settings)
from tapwatch.session import table_path
from tapwatch.sinks.tables import stage
from tapwatch.sources.settings import read_settings_lines, scan_settings, settings_rejects

ACTIVE_SETTINGS_FILE = "limits.jsonl"

# Readable settings lines, judged by JSON type: hostIp a string, limitType and
# period whole numbers, value any number; missing keys and JSON null give null.
SETTINGS_SCAN_SQL = r"""
WITH lines AS (
  SELECT file_name, line_no, line,
         CASE WHEN json_valid(line) THEN line ELSE 'null' END AS j
  FROM limit_rules WHERE NOT regexp_matches(line, '^\s*$')
), objects AS (
  SELECT *, json_type(j) AS top,
         CASE WHEN json_type(j) = 'OBJECT' THEN j ELSE '{}' END AS o
  FROM lines
), parsed AS (
  SELECT *, json_type(o, '$.hostIp') AS th, json_type(o, '$.limitType') AS tt,
         json_type(o, '$.value') AS tv, json_type(o, '$.period') AS tp
  FROM objects
), typed AS (
  SELECT *,
    top = 'OBJECT'
    AND (th IS NULL OR th IN ('NULL', 'VARCHAR'))
    AND (tt IS NULL OR tt = 'NULL' OR tt IN ('UBIGINT', 'BIGINT')
         OR (tt = 'DOUBLE' AND json_extract(o, '$.limitType')::DOUBLE
                               = floor(json_extract(o, '$.limitType')::DOUBLE)))
    AND (tv IS NULL OR tv IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
    AND (tp IS NULL OR tp = 'NULL' OR tp IN ('UBIGINT', 'BIGINT')
         OR (tp = 'DOUBLE' AND json_extract(o, '$.period')::DOUBLE
                               = floor(json_extract(o, '$.period')::DOUBLE))) AS readable
  FROM parsed
)
SELECT file_name, line_no,
       CASE WHEN th = 'VARCHAR' THEN json_extract_string(o, '$.hostIp') END AS host_ip,
       CASE WHEN tt NOT IN ('NULL') THEN json_extract(o, '$.limitType')::DOUBLE::INTEGER END AS limit_type,
       CASE WHEN tv NOT IN ('NULL') THEN json_extract(o, '$.value')::DOUBLE END AS limit_value,
       CASE WHEN tp NOT IN ('NULL') THEN json_extract(o, '$.period')::DOUBLE::BIGINT END AS period_s
FROM typed WHERE coalesce(readable, false)
"""

SETTINGS_SCAN_REJECTS_SQL = f"""
SELECT file_name, line_no, line FROM limit_rules
WHERE NOT regexp_matches(line, '^\\s*$')
  AND (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM ({SETTINGS_SCAN_SQL}))
"""

SETTINGS_VALIDATION_SQL = f"""
WITH s AS ({SETTINGS_SCAN_SQL}),
d AS (SELECT file_name, limit_type, count(*) AS n,
             count(*) FILTER (WHERE limit_value IS NOT NULL AND period_s IS NOT NULL) AS nc
      FROM s WHERE host_ip IS NULL GROUP BY ALL),
f AS (SELECT file_name,
             sum(CASE WHEN limit_type IS NULL THEN n ELSE n * n END) AS c,
             count(*) FILTER (WHERE limit_type = 1 AND n = 1 AND nc = 1) AS ok1,
             count(*) FILTER (WHERE limit_type = 2 AND n = 1 AND nc = 1) AS ok2
      FROM d GROUP BY ALL),
v AS (SELECT n.file_name,
             CASE WHEN coalesce(c, 0) <> 2 THEN 'default_count'
                  WHEN NOT (coalesce(ok1, 0) = 1 AND coalesce(ok2, 0) = 1) THEN 'default_content'
             END AS reason
      FROM (SELECT DISTINCT file_name FROM limit_rules) n LEFT JOIN f USING (file_name))
SELECT file_name, reason IS NULL AS valid, reason FROM v
"""

SETTINGS_FILL_DEFAULTS_SQL = f"""
WITH s AS ({SETTINGS_SCAN_SQL})
SELECT r.file_name, r.line_no, d.line_no AS default_line_no, r.host_ip, r.limit_type,
       coalesce(r.limit_value, d.limit_value) AS limit_value,
       coalesce(r.period_s, d.period_s) AS period_s
FROM s r LEFT JOIN (SELECT * FROM s WHERE host_ip IS NULL AND limit_type IS NOT NULL) d
  ON r.file_name = d.file_name AND r.limit_type = d.limit_type
"""

SETTINGS_LAST_WINS_SQL = f"""
WITH f AS ({SETTINGS_FILL_DEFAULTS_SQL}),
ok AS (SELECT file_name FROM ({SETTINGS_VALIDATION_SQL}) WHERE valid)
SELECT file_name, host_ip, limit_type,
       arg_max(limit_value, line_no) AS limit_value, arg_max(period_s, line_no) AS period_s,
       max(line_no) AS line_no
FROM f WHERE file_name IN (SELECT file_name FROM ok)
  AND host_ip IS NOT NULL AND limit_type IS NOT NULL
GROUP BY ALL
"""

SETTINGS_LOAD_JOB_SQL = f"""
WITH s AS (SELECT * FROM ({SETTINGS_SCAN_SQL}) WHERE file_name = '{ACTIVE_SETTINGS_FILE}')
SELECT host_ip, limit_type, limit_value, period_s, line_no AS from_line
FROM s WHERE host_ip IS NULL AND limit_type IN (1, 2)
UNION ALL
SELECT host_ip, limit_type, limit_value, period_s, line_no AS from_line
FROM ({SETTINGS_LAST_WINS_SQL})
WHERE file_name = '{ACTIVE_SETTINGS_FILE}' AND limit_type IN (1, 2)
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_settings_lines(spark, table_path(tables_dir, "limit_rules"))


def settings_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed setting rows of every settings file."""
    return scan_settings(_lines(spark, tables_dir))


def settings_scan_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings lines that cannot be read as settings."""
    return settings_rejects(_lines(spark, tables_dir))


def settings_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each settings file, whether its defaults are usable."""
    lines = _lines(spark, tables_dir)
    return validate_settings(scan_settings(lines), lines)


def settings_fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings with missing values and periods filled from their file's defaults."""
    return fill_defaults(scan_settings(_lines(spark, tables_dir)))


def settings_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One limit per file, host and type of the valid files; the last line wins."""
    lines = _lines(spark, tables_dir)
    settings = scan_settings(lines)
    return last_wins(fill_defaults(settings), validate_settings(settings, lines))


def load_limits(spark: SparkSession, lines: DataFrame,
                file_name: str = ACTIVE_SETTINGS_FILE) -> DataFrame:
    """Validate and resolve one settings file; raise before anything else runs.

    The file is read once: its typed rows are staged for the verdict and the
    limits.  The resolved limits are written to a snapshot folder, so every later
    use (size check, joins, a running stream) sees the same limits.

    Raises :class:`~tapwatch.operators.settings.InvalidSettings` with the
    reason when the file's defaults are not usable.
    """
    settings = stage(spark, scan_settings(lines.where(lines.file_name == file_name)), "settings")
    reason = default_verdict(settings)
    if reason is not None:
        raise InvalidSettings(file_name, reason)
    return stage(spark, resolved_limits(settings, validated=True), "limits-snapshot")


def settings_load_job(spark: SparkSession, tables_dir: str,
                      file_name: str = ACTIVE_SETTINGS_FILE) -> DataFrame:
    """Start-up job: the active file's two defaults and one limit per host and type."""
    return load_limits(spark, _lines(spark, tables_dir), file_name)

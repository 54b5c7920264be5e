"""Limit settings files of JSON lines, read into typed rows.

The four keys are read as Spark's VARIANT type, which keeps the JSON type of
every value.  That lets the reader reject ``"hostIp": 172`` or ``"value": "25"``
instead of silently converting them.  Keys are matched with exact case; other
keys are ignored, and of a repeated key the last one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwatch.schemas import SETTINGS_LINES

NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def read_settings_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored settings lines ``(file_name, line_no, line)`` with the declared schema."""
    return spark.read.schema(SETTINGS_LINES).parquet(path)


def settings_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Settings lines straight from ``*.jsonl`` files, numbered per file.

    ``wholetext`` keeps one file in one row, so line numbers follow the file
    order; settings files are small configuration files.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_name").alias("file_name"),
                     F.split(F.col("value"), "\n").alias("lines")))
    return files.select("file_name", F.posexplode("lines").alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


KEYS = {"host": "hostIp", "kind": "limitType", "value": "value", "period": "period"}


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _absent(value: Column) -> Column:
    """Missing key or JSON null."""
    return value.isNull() | (_kind(value) == F.lit("VOID"))


def _is_number(value: Column) -> Column:
    kind = _kind(value)
    return kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL")


def _integral(value: Column, target: str) -> Column:
    """The value as ``target`` when it is a whole number that fits, else null."""
    exact = F.try_variant_get(value, "$", "decimal(38,9)")
    return F.when(exact == F.floor(exact), exact.try_cast(target))


def _typed(lines: DataFrame) -> DataFrame:
    """Every line with its verdict and typed fields.

    The parser stops after the first value of a text.  So each line is read
    inside a list and inside an object: anything after its object is an error in
    at least one of the two.
    """
    keys = ", ".join(f"{key} variant" for key in KEYS.values())
    line = F.col("line")
    parsed = lines.select(
        "file_name", "line_no", "line", line.rlike(r"(?U)^[\s\p{Z}]*$").alias("blank"),
        F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<struct<{keys}>>").alias("in_list"),
        F.from_json(F.concat(F.lit('{"l":'), line, F.lit("}")), f"struct<l: struct<{keys}>>")["l"].alias("v"))
    fields = parsed.select(
        "file_name", "line_no", "line", "blank", ((F.size("in_list") == 1) & F.col("in_list")[0].isNotNull() & F.col("v").isNotNull()).alias("is_object"),
        *[F.col("v")[key].alias(name) for name, key in KEYS.items()])
    host, kind, value, period = (F.col(name) for name in KEYS)
    limit_type = _integral(kind, "int")
    period_s = _integral(period, "bigint")
    host_ok = _absent(host) | (_kind(host) == F.lit("STRING"))
    kind_ok = _absent(kind) | (_is_number(kind) & limit_type.isNotNull())
    value_ok = _absent(value) | _is_number(value)
    period_ok = _absent(period) | (_is_number(period) & period_s.isNotNull())
    readable = (F.coalesce(F.col("is_object"), F.lit(False))
                & host_ok & kind_ok & value_ok & period_ok)
    return fields.select(
        "file_name", "line_no", "line", "blank",
        F.coalesce(readable, F.lit(False)).alias("readable"),
        F.when(~_absent(host), F.try_variant_get(host, "$", "string")).alias("host_ip"),
        F.when(~_absent(kind), limit_type).alias("limit_type"),
        F.when(~_absent(value), F.try_variant_get(value, "$", "double")).alias("limit_value"),
        F.when(~_absent(period), period_s).alias("period_s"))


def scan_settings(lines: DataFrame) -> DataFrame:
    """One typed setting row per readable line; a null ``host_ip`` marks a default."""
    return (_typed(lines).where(~F.col("blank") & F.col("readable"))
            .select("file_name", "line_no", "host_ip", "limit_type", "limit_value", "period_s"))


def settings_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor readable settings, as stored."""
    return (_typed(lines).where(~F.col("blank") & ~F.col("readable"))
            .select("file_name", "line_no", "line"))

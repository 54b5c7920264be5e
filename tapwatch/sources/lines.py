"""Text lines from a socket feed to packet records.

A line is ``host,wire_len`` or ``host,wire_len,epoch_ms``.  One leading
byte-order mark is dropped, and the line and each field are stripped of
spaces, tabs, CR and LF.  The host must be non-empty without inner white
space; lengths and times are plain ASCII digits (leading zeros allowed) that
fit in a signed 64-bit integer, and a length must be at least 1.  A line
without its own time takes the time it was received, never the processing
time, so reruns give the same rows.  Parsing is built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwatch.schemas import PACKET_LINES

STRIP = " \t\r\n"
DIGITS = r"^[0-9]+$"
# Largest epoch millisecond a Spark timestamp (microseconds in 64 bits) holds.
MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def read_packet_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored lines ``(received_at, value)`` with the declared schema."""
    return spark.read.schema(PACKET_LINES).parquet(path)


def lines_from_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Received lines straight from text files, one row per line.

    A line file carries no receive time of its own, so each line takes its
    file's modification time; lines with their own epoch-ms field keep that.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_modification_time").alias("received_at"), "value")


def _fields() -> Column:
    text = F.btrim(F.regexp_replace(F.col("value"), "^\\ufeff", ""), F.lit(STRIP))
    return F.transform(F.split(text, ",", -1), lambda f: F.btrim(f, F.lit(STRIP)))


def _parsed(lines: DataFrame) -> DataFrame:
    with_fields = lines.select("received_at", "value", _fields().alias("f"))
    n = F.size("f")
    host, length, millis = (F.get(F.col("f"), i) for i in range(3))
    wire_len = F.when(length.rlike(DIGITS), length.try_cast("bigint"))
    epoch_ms = F.when(millis.rlike(DIGITS), millis.try_cast("bigint"))
    ts = (F.when(n == 2, F.col("received_at"))
          .when(epoch_ms <= MAX_TIMESTAMP_MS, F.timestamp_millis(epoch_ms)))
    good = ((n == 2) | (n == 3) & epoch_ms.isNotNull()) & (host != "") & ~host.rlike(r"(?U)\s") & (wire_len >= 1)
    return with_fields.select("received_at", "value", F.coalesce(good, F.lit(False)).alias("good"),
                              ts.alias("ts"), host.alias("host_ip"), wire_len.alias("wire_len"))


def line_packets(lines: DataFrame) -> DataFrame:
    """``ts, host_ip, wire_len`` for every good line, repeats kept.

    ``ts`` is null where the line's time is beyond any timestamp.
    """
    return _parsed(lines).where("good").select("ts", "host_ip", "wire_len")


def timed_line_packets(lines: DataFrame) -> DataFrame:
    """The good lines whose time is known, which is what totals need."""
    return line_packets(lines).where("ts IS NOT NULL")


def untimed_lines(lines: DataFrame) -> DataFrame:
    """Good lines that no total can count, with the reason."""
    return _parsed(lines).where("good AND ts IS NULL").select("received_at", "value", F.lit("null_ts").alias("reason"))


def line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not packet records, exactly as received."""
    return _parsed(lines).where(~F.col("good")).select("received_at", "value")

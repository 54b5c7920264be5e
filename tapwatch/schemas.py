"""Declared schemas.  Inputs are never read with inferred types."""

from pyspark.sql import types as T

# Packet records as collectors store them.
PACKET_RECORDS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("host_ip", T.StringType()),
    T.StructField("protocol", T.IntegerType()),
    T.StructField("src_port", T.IntegerType()),
    T.StructField("dst_port", T.IntegerType()),
    T.StructField("wire_len", T.LongType()),
    T.StructField("cap_len", T.IntegerType()),
])

# The normalised packet stream every analysis reads.
PACKETS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("host_ip", T.StringType()),
    T.StructField("wire_len", T.LongType()),
])

FRAMES = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("wire_len", T.LongType()),
    T.StructField("frame", T.BinaryType()),
])

# What Spark's binaryFile reader returns for each file.
CAPTURE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# The fixed schema of Spark's binaryFile source (for streams of arriving files).
BINARY_FILES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType()),
])

CAPTURE_RECORDS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("wire_len", T.LongType()),
    T.StructField("frame", T.BinaryType()),
])

CAPTURE_PROBLEMS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("problem", T.StringType()),
    T.StructField("records", T.LongType()),
])

PACKET_LINES = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SETTINGS_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SETTINGS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("host_ip", T.StringType()),
    T.StructField("limit_type", T.IntegerType()),
    T.StructField("limit_value", T.DoubleType()),
    T.StructField("period_s", T.LongType()),
])

BUCKETS = T.StructType([
    T.StructField("host_ip", T.StringType()),
    T.StructField("bucket_end_ms", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("packets", T.LongType()),
])

STATISTICS = T.StructType([
    T.StructField("window_end_ms", T.LongType()),
    T.StructField("host_ip", T.StringType()),
    T.StructField("traffic_consumed", T.LongType()),
    T.StructField("avg_packet_bytes", T.DoubleType()),
])

LIMITS = T.StructType([
    T.StructField("host_ip", T.StringType()),
    T.StructField("limit_type", T.IntegerType()),
    T.StructField("limit_value", T.DoubleType()),
    T.StructField("period_s", T.LongType()),
    T.StructField("from_line", T.LongType()),
])

EVALUATIONS = T.StructType([
    T.StructField("host_ip", T.StringType()),
    T.StructField("limit_type", T.IntegerType()),
    T.StructField("bucket_end_ms", T.LongType()),
    T.StructField("window_bytes", T.LongType()),
    T.StructField("window_packets", T.LongType()),
    T.StructField("fact_value", T.LongType()),
    T.StructField("limit_value", T.DoubleType()),
    T.StructField("period_s", T.LongType()),
    T.StructField("breached", T.BooleanType()),
    T.StructField("changed", T.BooleanType()),
])

# Longer trailing periods (over 3,000 years) mean "everything so far"; times in
# milliseconds stay within 64 bits.
LONGEST_PERIOD_S = 100_000_000_000

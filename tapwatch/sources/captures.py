"""Classic capture files split into frame records.

A classic capture starts with a 24-byte header whose magic number
``0xA1B2C3D4``, read little- or big-endian, fixes the byte order of every
later integer; its last four bytes are the link type (1 = Ethernet).  Each
record is a 16-byte header (seconds, microseconds, captured length, original
length; unsigned 32-bit) followed by the captured bytes.

Record boundaries are only known by walking a file from its start, which
built-in expressions cannot do, so each file is walked by a small Python
function inside ``mapInArrow``: files are spread over tasks and read in
parallel, and only the path and content columns cross into Python.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapwatch.schemas import BINARY_FILES, CAPTURE_FILES, CAPTURE_PROBLEMS, CAPTURE_RECORDS

# Tasks run functions of this module; ship them by value so executors do not
# need their own installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Magic number as it appears in the first four bytes of a file, per byte order.
MAGIC_LITTLE_ENDIAN = bytes.fromhex("d4c3b2a1")
MAGIC_BIG_ENDIAN = bytes.fromhex("a1b2c3d4")
FILE_HEADER = 24
RECORD_HEADER = 16
LINKTYPE_ETHERNET = 1


def read_capture_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Capture files as rows of ``path, modification_time, length, content``.

    ``fmt="binaryFile"`` reads a folder of capture files directly; the
    stored form is a table with the same columns.
    """
    if fmt == "binaryFile":
        return spark.read.format("binaryFile").load(path)
    return spark.read.schema(CAPTURE_FILES).format(fmt).load(path)


def stream_capture_files(spark: SparkSession, folder: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Capture files arriving in ``folder``, as a stream of whole files.

    The file source remembers which files it has read in the query's
    checkpoint, so each file is read once, also across restarts.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def walk_capture(content: bytes, keep_records: bool = True):
    """``(records, problem, complete_records)`` of one file.

    ``records`` holds ``(seconds, microseconds, original_length, start,
    captured_length)`` per complete record when ``keep_records`` is set.
    """
    size = len(content)
    if size < FILE_HEADER:
        return [], "too_short", 0
    magic = bytes(content[:4])
    if magic == MAGIC_LITTLE_ENDIAN:
        order = "<"
    elif magic == MAGIC_BIG_ENDIAN:
        order = ">"
    else:
        return [], "bad_magic", 0
    (link_type,) = struct.unpack_from(order + "I", content, 20)
    if link_type != LINKTYPE_ETHERNET:
        return [], "unsupported_link", 0
    header = struct.Struct(order + "IIII")
    records, count, pos = [], 0, FILE_HEADER
    while pos < size:
        if pos + RECORD_HEADER > size:
            return records, "truncated", count
        seconds, micros, captured, original = header.unpack_from(content, pos)
        start = pos + RECORD_HEADER
        if start + captured > size:
            return records, "truncated", count
        if keep_records:
            records.append((seconds, micros, original, start, captured))
        count += 1
        pos = start + captured
    return records, None, count


WALK = T.StructType(CAPTURE_RECORDS.fields + [
    T.StructField("problem", T.StringType()),
    T.StructField("records", T.LongType()),
])
WALK_ARROW = pa.schema([("path", pa.string()), ("record_no", pa.int64()),
                        ("ts", pa.timestamp("us", tz="UTC")), ("wire_len", pa.int64()),
                        ("frame", pa.binary()), ("problem", pa.string()),
                        ("records", pa.int64())])


# Records per output Arrow batch, so a large capture file streams back to the
# JVM in bounded pieces instead of one batch holding all of its frames.
RECORDS_PER_BATCH = 8192


def _record_batch(path: str, view: memoryview, records: list, first_no: int,
                  verdict: tuple | None) -> pa.RecordBatch:
    n = len(records)
    rows = n + (verdict is not None)
    problem, count = verdict if verdict is not None else (None, None)
    tail = [None] if verdict is not None else []
    return pa.RecordBatch.from_arrays([
        pa.array([path] * rows, pa.string()),
        pa.array(list(range(first_no, first_no + n)) + tail, pa.int64()),
        pa.array([s * 1_000_000 + us for s, us, _, _, _ in records] + tail,
                 pa.int64()).cast(pa.timestamp("us", tz="UTC")),
        pa.array([orig for _, _, orig, _, _ in records] + tail, pa.int64()),
        pa.array([bytes(view[start:start + k]) for _, _, _, start, k in records] + tail,
                 pa.binary()),
        pa.array([None] * n + ([problem] if verdict is not None else []), pa.string()),
        pa.array([None] * n + ([count] if verdict is not None else []), pa.int64()),
    ], schema=WALK_ARROW)


def _walk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per file: one row per complete record, then one verdict row (null record_no)."""
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py() or b""
            records, problem, count = walk_capture(content)
            view = memoryview(content)
            for first in range(0, len(records), RECORDS_PER_BATCH):
                chunk = records[first:first + RECORDS_PER_BATCH]
                yield _record_batch(path, view, chunk, first + 1, None)
            yield _record_batch(path, view, [], len(records) + 1, (problem, count))


def walk_captures(files: DataFrame) -> DataFrame:
    """One pass over capture files: their complete records and one verdict row per file.

    Verdict rows have a null ``record_no`` and carry ``problem`` (null for a
    whole readable capture) and ``records``, the complete records read.
    Jobs that need both outputs walk the files once and split this result.
    """
    return files.select("path", "content").mapInArrow(_walk_batches, WALK)


def records_of(walked: DataFrame) -> DataFrame:
    return walked.where(F.col("record_no").isNotNull()).select(*CAPTURE_RECORDS.fieldNames())


def problems_of(walked: DataFrame) -> DataFrame:
    return (walked.where(F.col("record_no").isNull() & F.col("problem").isNotNull())
            .select(*CAPTURE_PROBLEMS.fieldNames()))


def capture_records(files: DataFrame) -> DataFrame:
    """One row per complete record of every readable Ethernet capture file."""
    return records_of(walk_captures(files))


def capture_problems(files: DataFrame) -> DataFrame:
    """Files that are not whole readable captures, with the first problem found.

    ``records`` counts the complete records before a truncation.
    """
    return problems_of(walk_captures(files))


def records_as_frames(records: DataFrame) -> DataFrame:
    """Capture records in the frame layout (``ts, sensor, wire_len, frame``)."""
    return records.select("ts", F.lit(None).cast("string").alias("sensor"), "wire_len", "frame")

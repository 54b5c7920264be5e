"""tapwatch: per-host network traffic monitoring on Spark.

Packet records, raw frames, capture files or received text lines are turned
into per-host traffic totals.  Window statistics are appended to a columnar
statistics table, and every host is checked against two limits (mean packet
size and byte volume) over its own trailing period; an alert is raised when a
host starts to exceed a limit.  The same analysis runs in batch on DataFrames
and continuously on Structured Streaming with checkpointed state.
"""

__version__ = "0.1.0"

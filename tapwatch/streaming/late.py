"""Report what a stream dropped as too late.

A watermarked aggregation silently drops a packet whose bucket it has already
closed.  Which packets these are depends on how they fell into micro-batches,
so the report compares results: every bucket up to the store's watermark is
final, and what its packets add up to beyond the stored totals was dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwatch.operators.traffic import bucket_totals
from tapwatch.sources.packets import valid_packets


def dropped_totals(packets: DataFrame, stored: DataFrame, watermark_ms: int | None) -> DataFrame:
    """Bytes and packets of each host and 1-second bucket that arrived but aren't stored.

    ``packets`` are all that the stream has read, ``stored`` is its bucket
    store and ``watermark_ms`` the watermark it has reached (None: no bucket is
    closed yet, and nothing was dropped).
    """
    kept = stored.select("host_ip", "bucket_end_ms", F.col("bytes").alias("stored_bytes"),
                         F.col("packets").alias("stored_packets"))
    closed = F.col("bucket_end_ms") <= F.lit(watermark_ms).cast("bigint")
    return (bucket_totals(valid_packets(packets)).where(closed)
            .join(kept.where(closed), ["host_ip", "bucket_end_ms"], "left")
            .select("host_ip", "bucket_end_ms",
                    (F.col("bytes") - F.coalesce("stored_bytes", F.lit(0))).alias("dropped_bytes"),
                    (F.col("packets") - F.coalesce("stored_packets", F.lit(0))).alias("dropped_packets"))
            .where("dropped_packets > 0"))

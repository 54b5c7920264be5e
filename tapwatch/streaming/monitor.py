"""The monitor as a long-running service on processing-time triggers.

Three queries run side by side: packets to the bucket store, the store to
the statistics table, and the store to alerts.  The statistics query closes
a window only when its watermark passes the window's end, and the store only
holds buckets that the bucket query's watermark has closed; so the driver
publishes that watermark next to the store from time to time (a marker row
per publication) and the statistics query catches up to it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapwatch.streaming import jobs
from tapwatch.streaming.jobs import StreamFolders


class RunningMonitor:
    """Handles of a started monitor."""

    def __init__(self, spark: SparkSession, folders: StreamFolders, buckets: StreamingQuery,
                 statistics: StreamingQuery, alerts: StreamingQuery):
        self.spark = spark
        self.folders = folders
        self.buckets = buckets
        self.statistics = statistics
        self.alerts = alerts
        self._published: int | None = None

    @property
    def queries(self) -> list[StreamingQuery]:
        return [self.buckets, self.statistics, self.alerts]

    def publish_watermark(self) -> bool:
        """Write a marker when the bucket query's watermark moved; True when written."""
        current = jobs.watermark_ms(self.buckets)
        if current is None or current == self._published:
            return False
        jobs.publish_watermark(self.spark, self.buckets, self.folders)
        self._published = current
        return True

    def run(self, seconds: float, publish_every: float = 10.0) -> None:
        """Keep the monitor running for ``seconds``, publishing watermarks as it goes."""
        deadline = time.monotonic() + seconds
        while time.monotonic() < deadline and all(q.isActive for q in self.queries):
            self.buckets.awaitTermination(min(publish_every, max(deadline - time.monotonic(), 0.1)))
            self.publish_watermark()
        for query in self.queries:
            if query.exception() is not None:
                raise query.exception()

    def catch_up(self, timeout_s: float = 120.0) -> None:
        """Process everything available now, publish the watermark, let the readers follow.

        A window closes in the micro-batch after the one that advanced the
        watermark, so this waits until the statistics query reports the
        published watermark.
        """
        self.buckets.processAllAvailable()
        self.statistics.processAllAvailable()
        self.publish_watermark()
        self.statistics.processAllAvailable()
        self.alerts.processAllAvailable()
        if self._published is None:
            return
        deadline = time.monotonic() + timeout_s
        while (jobs.watermark_ms(self.statistics) or 0) < self._published:
            if time.monotonic() > deadline or not self.statistics.isActive:
                raise TimeoutError("statistics query did not reach the published watermark")
            time.sleep(0.2)
        self.statistics.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_monitor(spark: SparkSession, packets: DataFrame, limits: DataFrame, folders: StreamFolders,
                  table: str, kafka_servers: str | None = None,
                  interval: str = "1 second") -> RunningMonitor:
    """Start the three monitor queries on ``interval`` triggers.

    ``limits`` should be a validated snapshot (see ``plans.settings.load_limits``).
    The bucket query runs first until its sink exists, so the readers find a
    store with its log in place.
    """
    trigger = {"processingTime": interval}
    buckets = jobs.start_bucket_store(packets, folders, trigger=trigger)
    buckets.processAllAvailable()
    jobs.publish_watermark(spark, buckets, folders)
    statistics = jobs.start_statistics_from_store(spark, folders, table, trigger=trigger)
    alerts = jobs.start_alerts(spark, folders, limits, kafka_servers, trigger=trigger)
    return RunningMonitor(spark, folders, buckets, statistics, alerts)

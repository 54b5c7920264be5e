"""Trailing totals, limit evaluation, edges and breach episodes.

Rule 1 (threshold) compares the trailing mean packet size, with the fraction
dropped, to the limit; rule 2 (volume) compares the trailing byte total.
Both comparisons are strict.  The trailing period of a bucket ending at
``t`` is ``[t - 1000 * max(period_s, 0), t]``, closed at both ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwatch.schemas import LONGEST_PERIOD_S
from tapwatch.session import ensure_checkpoint_dir

SERIES = ["host_ip", "limit_type"]
CHUNKED = SERIES + ["chunk"]

# A series is cut into chunks of at least this many seconds (or its period,
# when longer), so no task holds more than about two chunks of one host.
CHUNK_S = 3600

EVALUATION_COLUMNS = ["host_ip", "limit_type", "bucket_end_ms", "window_bytes", "window_packets",
                      "fact_value", "limit_value", "period_s", "breached", "changed"]


def _running():
    return (Window.partitionBy(*CHUNKED).orderBy("bucket_end_ms")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def trailing_totals(limited_buckets: DataFrame, chunk_s: int = CHUNK_S) -> DataFrame:
    """Bytes and packets over each host's own trailing period, per limit type.

    Spark window frames need literal bounds, but the period differs per host
    and type.  So each bucket also emits a retraction row
    ``1000 * max(period, 0) + 1`` ms later carrying its negated totals; a
    running sum then equals the sum over the trailing period, and only the
    original rows are kept.  Retractions fall one millisecond after a bucket
    boundary, so they never tie with a bucket.

    A series is split into time chunks of ``max(chunk_s, period)`` seconds so
    that a host with a great deal of traffic over a long span is spread over
    many tasks.  A bucket also feeds the next chunk when it is still inside
    the trailing period of that chunk's first buckets; it is copied there as
    a carried row that counts but is not evaluated.  With chunks at least a
    period long, one chunk back is always enough.  The only shuffle is keyed
    by host, type and chunk, and the result keeps a ``chunk`` column.
    """
    period = F.least(F.col("period_s"), F.lit(LONGEST_PERIOD_S))
    reach = F.greatest(period, F.lit(0)) * F.lit(1000)
    length = F.greatest(period, F.lit(chunk_s)) * F.lit(1000)
    t = F.col("bucket_end_ms")
    chunk = (t - F.pmod(t, length)) / length
    chunk = chunk.cast("bigint")
    own = F.struct(chunk.alias("chunk"), F.lit(True).alias("own"))
    carried = F.struct((chunk + 1).alias("chunk"), F.lit(False).alias("own"))
    feeds_next = t + reach >= (chunk + 1) * length
    placed = (limited_buckets
              .select(*SERIES, "bucket_end_ms", "bytes", "packets", "period_s", "limit_value",
                      F.explode(F.when(feeds_next, F.array(own, carried))
                                .otherwise(F.array(own))).alias("p"))
              .select(*SERIES, "p.chunk", "p.own", "bucket_end_ms", "bytes", "packets",
                      "period_s", "limit_value")
              .repartition(*CHUNKED))
    signed = F.explode(F.array(
        F.struct(t.alias("t"), F.col("bytes").alias("db"), F.col("packets").alias("dp"),
                 F.col("own").alias("evaluate")),
        F.struct((t + reach + F.lit(1)).alias("t"), (-F.col("bytes")).alias("db"),
                 (-F.col("packets")).alias("dp"), F.lit(False).alias("evaluate"))))
    expanded = (placed
                .select(*CHUNKED, "period_s", "limit_value", signed.alias("r"))
                .select(*CHUNKED, "period_s", "limit_value",
                        F.col("r.t").alias("bucket_end_ms"), "r.db", "r.dp", "r.evaluate"))
    w = _running()
    return (expanded
            .select(*CHUNKED, "bucket_end_ms", "period_s", "limit_value", "evaluate",
                    F.sum("db").over(w).alias("window_bytes"),
                    F.sum("dp").over(w).alias("window_packets"))
            .where(F.col("evaluate"))
            .drop("evaluate"))


def _status_before_chunks(scored: DataFrame) -> DataFrame:
    """Per chunk: the breach status of the series just before the chunk's first evaluation.

    One row per chunk and series, so the window over a series' chunks is
    small even when the series is long.
    """
    per_chunk = scored.groupBy(*CHUNKED).agg(
        F.max_by("breached", "bucket_end_ms").alias("last_breached"))
    by_chunk = Window.partitionBy(*SERIES).orderBy("chunk")
    return per_chunk.select(
        *CHUNKED,
        F.coalesce(F.lag("last_breached", 1).over(by_chunk), F.lit(False)).alias("breached_before"))


def _scored(trailing: DataFrame) -> DataFrame:
    fact = (F.when(F.col("limit_type") == 1, F.expr("window_bytes div window_packets"))
            .otherwise(F.col("window_bytes")))
    return (trailing
            .withColumn("fact_value", fact.cast("bigint"))
            .withColumn("breached", F.col("fact_value") > F.col("limit_value")))


def evaluate(trailing: DataFrame) -> DataFrame:
    """Breach status and change flag for every host, type and bucket with traffic.

    Before a host's first evaluation the status is "not breached", so a first
    bucket can change.  Inside a chunk the previous status comes from the
    same window partitioning as the trailing sums; a chunk's first
    evaluation takes the last status of the nearest earlier chunk from a
    one-row-per-chunk table.  The scored series is checkpointed (written to
    the shared checkpoint folder) because both that table and the result
    read it.  Output: the evaluation columns plus ``chunk``.
    """
    in_chunk = Window.partitionBy(*CHUNKED).orderBy("bucket_end_ms")
    scored = _scored(trailing).withColumn("previous", F.lag("breached", 1).over(in_chunk))
    # Both the per-chunk table and the result read the scored series: write
    # it once to the shared checkpoint folder instead of computing it twice.
    ensure_checkpoint_dir(scored.sparkSession)
    scored = scored.checkpoint(eager=True)
    boundaries = _status_before_chunks(scored.select(*CHUNKED, "bucket_end_ms", "breached"))
    previous = F.coalesce(F.col("previous"), F.col("breached_before"))
    return (scored.join(boundaries, CHUNKED, "left")
            .select("host_ip", "limit_type", "bucket_end_ms", "window_bytes", "window_packets",
                    "fact_value", "limit_value", "period_s", "breached",
                    (F.col("breached") != previous).alias("changed"), "chunk"))


EDGE_COLUMNS = ["host_ip", "limit_type", "bucket_end_ms", "fact_value", "limit_value", "period_s"]


def rising_edges(evaluations: DataFrame) -> DataFrame:
    """Alerts: evaluations where a host starts to exceed a limit."""
    return evaluations.where(F.col("changed") & F.col("breached")).select(*EDGE_COLUMNS)


def falling_edges(evaluations: DataFrame) -> DataFrame:
    """Recoveries: evaluations where a host falls back within a limit."""
    return evaluations.where(F.col("changed") & ~F.col("breached")).select(*EDGE_COLUMNS)


def rule_rows(limited_buckets: DataFrame, limit_type: int) -> DataFrame:
    """One rule for every host and bucket with traffic, without the change flag.

    Only this rule's rows are expanded, and nothing is written on the way.
    """
    return (_scored(trailing_totals(limited_buckets.where(F.col("limit_type") == limit_type)))
            .select("host_ip", "bucket_end_ms", "fact_value", "limit_value", "period_s",
                    "breached"))


def breach_episodes(evaluations: DataFrame, chunk_s: int = CHUNK_S) -> DataFrame:
    """One row per breach episode: from a rising edge to the next falling edge.

    Numbering rising edges with a running count labels every breached
    evaluation with its episode (they only occur between a rise and the next
    fall), and the falling edge carries the same number.  The count runs
    within a chunk and is offset by the rising edges of earlier chunks, taken
    from a one-row-per-chunk table.  The grouping by episode uses partial
    aggregation, so a long episode of a busy host is not gathered in one task.
    """
    if "chunk" not in evaluations.columns:
        length = F.greatest(F.col("period_s"), F.lit(chunk_s)) * F.lit(1000)
        t = F.col("bucket_end_ms")
        evaluations = evaluations.withColumn("chunk", ((t - F.pmod(t, length)) / length).cast("bigint"))
    rising = F.col("changed") & F.col("breached")
    local = evaluations.withColumn("local", F.sum(rising.cast("int")).over(_running()))
    offsets = (evaluations.groupBy(*CHUNKED).agg(F.count_if(rising).alias("rises"))
               .select(*CHUNKED, F.coalesce(F.sum("rises").over(
                   Window.partitionBy(*SERIES).orderBy("chunk")
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    numbered = (local.join(offsets, CHUNKED, "left")
                .withColumn("episode", F.col("local") + F.col("before")))
    return (numbered.where(F.col("episode") > 0)
            .groupBy(*SERIES, "episode")
            .agg(F.min(F.when(F.col("breached"), F.col("bucket_end_ms"))).alias("start_bucket_end_ms"),
                 F.min(F.when(~F.col("breached"), F.col("bucket_end_ms"))).alias("end_bucket_end_ms"),
                 F.count_if(F.col("breached")).alias("evaluations"),
                 F.max(F.when(F.col("breached"), F.col("fact_value"))).alias("peak_fact_value"))
            .select(*SERIES, "start_bucket_end_ms", "end_bucket_end_ms", "evaluations",
                    "peak_fact_value"))

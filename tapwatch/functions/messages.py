"""Alert text and replay-safe alert ids, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule names and status words used in alert text.
RULE_NAMES = {1: "Threshold", 2: "Limit"}
STATUS_WORDS = {True: "Exceeded", False: "Norm"}


def alert_id() -> Column:
    """UUID-shaped (8-4-4-4-12 hex) id from host, limit type and bucket end.

    It depends on nothing else, so a rerun or a replayed micro-batch gives
    the same id and consumers can drop repeats.  The type and time are digits
    without a separator, so the joined text identifies the triple.
    """
    h = F.md5(F.concat_ws("|", F.col("host_ip"), F.col("limit_type").cast("string"),
                          F.col("bucket_end_ms").cast("string")))
    parts = [F.substring(h, start, length) for start, length in
             ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *parts)


def alert_body(breached: Column | None = None) -> Column:
    """``<Rule><Status> for <host> <bucket end> ms FactValue=..., ThresholdValue=..., Period = ...``.

    The limit value is a double in Java's text form (``1100.0``, ``1.2E7``).
    """
    status = F.col("breached") if breached is None else breached
    rule = (F.when(F.col("limit_type") == 1, F.lit(RULE_NAMES[1]))
            .when(F.col("limit_type") == 2, F.lit(RULE_NAMES[2])))
    word = F.when(status, F.lit(STATUS_WORDS[True])).otherwise(F.lit(STATUS_WORDS[False]))
    return F.concat(rule, word, F.lit(" for "), F.col("host_ip"), F.lit(" "),
                    F.col("bucket_end_ms").cast("string"), F.lit(" ms FactValue="),
                    F.col("fact_value").cast("string"), F.lit(", ThresholdValue="),
                    F.col("limit_value").cast("double").cast("string"), F.lit(", Period = "),
                    F.col("period_s").cast("string"))

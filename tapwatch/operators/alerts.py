"""Alert messages built from evaluations, and read back by consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwatch.functions.messages import RULE_NAMES, STATUS_WORDS, alert_body, alert_id

MESSAGE_COLUMNS = ["host_ip", "limit_type", "bucket_end_ms", "alert_id", "body", "message"]


def alert_messages(evaluations: DataFrame, include_recoveries: bool = False) -> DataFrame:
    """One text message per rising edge (and per falling edge when asked)."""
    edge = F.col("changed") & F.col("breached")
    if include_recoveries:
        edge = F.col("changed")
    return (evaluations.where(edge)
            .select("host_ip", "limit_type", "bucket_end_ms",
                    alert_id().alias("alert_id"), alert_body().alias("body"))
            .withColumn("message", F.concat_ws(" ", "alert_id", "body")))


# The parts of a message: id, rule, status, host, time, fact value, limit value and period.
MESSAGE_PATTERN = (r"(?s)\A([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}) "
                   rf"({'|'.join(RULE_NAMES.values())})({'|'.join(STATUS_WORDS.values())}) for (.*) (-?[0-9]+) ms "
                   r"FactValue=(-?[0-9]+), ThresholdValue=(-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|-?Infinity|NaN), "
                   r"Period = (-?[0-9]+)\z")
HISTORY_COLUMNS = ["alert_id", "host_ip", "limit_type", "bucket_end_ms", "breached", "fact_value",
                   "limit_value", "period_s"]


def read_messages(records: DataFrame) -> DataFrame:
    """``records`` with the typed parts of each ``value``; ``alert_id`` is null if it's no alert message."""
    part = [F.regexp_extract("value", MESSAGE_PATTERN, i) for i in range(9)]
    limit_type = F.when(part[2] == RULE_NAMES[1], 1).otherwise(2)
    numbers = [part[5].try_cast("bigint"), part[6].try_cast("bigint"), part[7].try_cast("double"), part[8].try_cast("bigint")]
    readable = F.col("value").rlike(MESSAGE_PATTERN)
    for number in numbers:
        readable = readable & number.isNotNull()
    end, fact, limit, period = numbers
    typed = [part[1], part[4], limit_type, end, part[3] == STATUS_WORDS[True], fact, limit, period]
    return records.select("*", *(F.when(readable, x).alias(name) for name, x in zip(HISTORY_COLUMNS, typed, strict=True)))


def alert_history(records: DataFrame) -> DataFrame:
    """Alerts and recoveries of delivered ``records``, each once however often it was delivered."""
    return (read_messages(records).where(F.col("alert_id").isNotNull())
            .select(*HISTORY_COLUMNS).dropDuplicates(["alert_id"]))


def unreadable_records(records: DataFrame) -> DataFrame:
    """Records whose value isn't an alert message, as delivered."""
    return read_messages(records).where(F.col("alert_id").isNull()).select(*records.columns)

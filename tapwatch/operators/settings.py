"""Settings validation, default filling and last-line-wins resolution.

A settings file holds default rows (no host) and host rows.  The monitor
starts only when a file has exactly one complete default for each of the
two limit types and no other default.  Host rows inherit a missing value or
period from the default of the same type, each field on its own; when a host
is listed twice for a type, the later line wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT_TYPES = (1, 2)


class InvalidSettings(RuntimeError):
    """The defaults of a settings file are not usable; the monitor must not start."""

    def __init__(self, file_name: str, reason: str):
        super().__init__(f"settings file {file_name!r} is invalid: {reason}")
        self.file_name = file_name
        self.reason = reason


def validate_settings(settings: DataFrame, file_names: DataFrame) -> DataFrame:
    """``file_name, valid, reason`` for every file in ``file_names``.

    Counting mirrors a self-join of the defaults on their type: two defaults
    of one type pair four ways, so the weighted count ``c`` is the sum of
    squared per-type counts plus the defaults without a type.  ``c`` must be
    2, and then the two defaults must be types 1 and 2, both complete.
    """
    complete = F.col("limit_value").isNotNull() & F.col("period_s").isNotNull()
    per_type = (settings.where(F.col("host_ip").isNull())
                .groupBy("file_name", "limit_type")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(complete).alias("n_complete")))
    per_file = per_type.groupBy("file_name").agg(
        F.sum(F.when(F.col("limit_type").isNull(), F.col("n"))
              .otherwise(F.col("n") * F.col("n"))).alias("c"),
        F.count_if((F.col("limit_type") == 1) & (F.col("n") == 1)
                   & (F.col("n_complete") == 1)).alias("ok1"),
        F.count_if((F.col("limit_type") == 2) & (F.col("n") == 1)
                   & (F.col("n_complete") == 1)).alias("ok2"))
    c = F.coalesce(F.col("c"), F.lit(0))
    content_ok = (F.coalesce(F.col("ok1"), F.lit(0)) == 1) & (F.coalesce(F.col("ok2"), F.lit(0)) == 1)
    reason = (F.when(c != 2, F.lit("default_count"))
              .when(~content_ok, F.lit("default_content")))
    return (file_names.select("file_name").distinct()
            .join(per_file, "file_name", "left")
            .select("file_name", reason.isNull().alias("valid"), reason.alias("reason")))


def fill_defaults(settings: DataFrame) -> DataFrame:
    """Pair every row with each default of its file and type, filling nulls.

    Rows without a typed default (or without a type) appear once, unpaired.
    A default pairs with itself, so several defaults of one type multiply
    rows; validated files have at most one.
    """
    defaults = (settings.where(F.col("host_ip").isNull() & F.col("limit_type").isNotNull())
                .select("file_name", "limit_type",
                        F.col("line_no").alias("default_line_no"),
                        F.col("limit_value").alias("default_value"),
                        F.col("period_s").alias("default_period")))
    return (settings.join(defaults, ["file_name", "limit_type"], "left")
            .select("file_name", "line_no", "default_line_no", "host_ip", "limit_type",
                    F.coalesce("limit_value", "default_value").alias("limit_value"),
                    F.coalesce("period_s", "default_period").alias("period_s")))


def last_wins(filled: DataFrame, validation: DataFrame | None) -> DataFrame:
    """One row per file, host and type from valid files: the largest line number wins.

    Value and period travel together in one struct, so a winning line's null
    is kept rather than mixed with an earlier line's value.  Pass
    ``validation=None`` when every file in ``filled`` is known to be valid.
    """
    latest = F.max_by(F.struct("limit_value", "period_s", "line_no"), F.col("line_no"))
    if validation is not None:
        filled = filled.join(validation.where(F.col("valid")).select("file_name"),
                             "file_name", "left_semi")
    return (filled
            .where(F.col("host_ip").isNotNull() & F.col("limit_type").isNotNull())
            .groupBy("file_name", "host_ip", "limit_type")
            .agg(latest.alias("w"))
            .select("file_name", "host_ip", "limit_type", "w.limit_value", "w.period_s",
                    "w.line_no"))


def resolved_limits(settings: DataFrame, validated: bool = False) -> DataFrame:
    """Limits in force from validated files: two defaults plus one row per host and type.

    Types other than 1 and 2 are dropped; values and periods are never null
    because every host row was filled from a complete default.  With
    ``validated`` set the caller has already checked the files; otherwise
    invalid files are left out first.

    A validated file has exactly one default per type, so joining them fills
    each host row once; a large file is spread over tasks by host.
    """
    if not validated:
        verdicts = validate_settings(settings, settings.select("file_name"))
        settings = settings.join(verdicts.where(F.col("valid")).select("file_name"),
                                 "file_name", "left_semi")
    typed = settings.where(F.col("limit_type").isin(*LIMIT_TYPES))
    columns = ["host_ip", "limit_type", "limit_value", "period_s", F.col("line_no").alias("from_line")]
    defaults = typed.where(F.col("host_ip").isNull()).select(*columns)
    return defaults.unionByName(last_wins(fill_defaults(typed), None).select(*columns))


def default_verdict(settings: DataFrame) -> str | None:
    """Reason why one file's defaults are unusable, or None when they are valid.

    Same rule as :func:`validate_settings`, for the rows of a single file:
    one aggregation per limit type of the defaults, and only those few
    counts reach the driver.
    """
    complete = F.col("limit_value").isNotNull() & F.col("period_s").isNotNull()
    counts = (settings.where(F.col("host_ip").isNull())
              .groupBy("limit_type")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(complete).alias("n_complete"))
              .collect())
    c = sum(r["n"] if r["limit_type"] is None else r["n"] * r["n"] for r in counts)
    if c != 2:
        return "default_count"
    usable = {r["limit_type"] for r in counts if r["n"] == 1 and r["n_complete"] == 1}
    if not {1, 2} <= usable:
        return "default_content"
    return None

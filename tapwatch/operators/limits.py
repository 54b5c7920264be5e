"""Attach the limits in force to traffic rows.

A host uses its own row for a limit type when the settings name it, else
that type's default; the decision is made per host and type.  Matching is by
the exact host string (no subnet matching).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwatch.operators.settings import LIMIT_TYPES

# Host limit tables up to this many rows are broadcast to every task; larger
# ones are joined with a shuffle.  A row is a host string, a type and two
# numbers (well under 100 bytes), so the bound keeps a broadcast under about
# 50 MB.  Settings files name hundreds of hosts.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only when the row count is checked to be within ``max_rows``.

    The count runs over the limits table, which is derived from a settings
    file; it is never the traffic side.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def split_limits(limits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Host rows and the (exactly two, validated) default rows."""
    host_rows = (limits.where(F.col("host_ip").isNotNull())
                 .select("host_ip", "limit_type",
                         F.col("limit_value").alias("host_value"),
                         F.col("period_s").alias("host_period"),
                         F.lit(True).alias("host_listed")))
    defaults = (limits.where(F.col("host_ip").isNull())
                .select("limit_type",
                        F.col("limit_value").alias("default_value"),
                        F.col("period_s").alias("default_period")))
    return host_rows, defaults


def attach_limits(rows: DataFrame, limits: DataFrame,
                  max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``rows`` (with ``host_ip``) once per limit type, with ``limit_value``,
    ``period_s`` and ``from_default``.

    Each row is repeated for the two limit types by a generator in the same
    stage; both joins are map-side (broadcast) when the limits are small, so
    the traffic side is not shuffled here.
    """
    host_rows, defaults = split_limits(limits)
    per_type = rows.withColumn("limit_type",
                               F.explode(F.array(*[F.lit(t) for t in LIMIT_TYPES])))
    joined = (per_type
              .join(broadcast_if_small(host_rows, max_broadcast_rows),
                    ["host_ip", "limit_type"], "left")
              .join(F.broadcast(defaults), "limit_type", "left"))
    listed = F.coalesce(F.col("host_listed"), F.lit(False))
    return joined.select(
        *rows.columns, "limit_type",
        F.when(listed, F.col("host_value")).otherwise(F.col("default_value")).alias("limit_value"),
        F.when(listed, F.col("host_period")).otherwise(F.col("default_period")).alias("period_s"),
        (~listed).alias("from_default"))

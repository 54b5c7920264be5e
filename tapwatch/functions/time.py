"""Epoch-aligned time buckets as plain integer column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_end_ms(ts: Column | str, width_s: int) -> Column:
    """End, in epoch ms, of the epoch-aligned ``[start, end)`` window holding ``ts``.

    ``unix_seconds`` floors toward minus infinity and ``pmod`` is never
    negative, so times before 1970 land in the right window too.  The whole
    expression stays inside whole-stage codegen.
    """
    if width_s <= 0:
        raise ValueError("window width must be positive")
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    start = seconds - F.pmod(seconds, F.lit(width_s))
    return (start + F.lit(width_s)) * F.lit(1000)


def bucket_start_ms(bucket_end_ms: Column | str, bucket_s: int) -> Column:
    """Start of a bucket given its end label."""
    c = F.col(bucket_end_ms) if isinstance(bucket_end_ms, str) else bucket_end_ms
    return c - F.lit(bucket_s * 1000)


def parse_duration_s(text: str | int) -> int:
    """Seconds in a duration such as ``10``, ``"10 seconds"``, ``"1 hour"`` or ``"1 day"``."""
    if isinstance(text, int):
        return text
    units = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    parts = text.strip().split()
    if len(parts) == 1:
        return int(parts[0])
    amount, unit = int(parts[0]), parts[1].lower().rstrip("s")
    if unit not in units:
        raise ValueError(f"unknown duration unit in {text!r}")
    return amount * units[unit]

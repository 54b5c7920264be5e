"""Network address helpers as built-in column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dotted_quad(four_bytes: Column) -> Column:
    """Dotted-decimal text of a 4-byte binary IPv4 address, without leading zeros."""
    digits = F.hex(four_bytes)
    return F.concat_ws(".", *[F.conv(F.substring(digits, 2 * i + 1, 2), 16, 10)
                              for i in range(4)])

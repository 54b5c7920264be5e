"""Upsert of window statistics into an existing statistics store."""

from __future__ import annotations

from pyspark.sql import DataFrame

KEY = ["window_end_ms", "host_ip"]


def merge_statistics(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """The store after replacing every key that has a fresh row.

    Store rows with other keys stay, exact repeats (replayed appends) kept
    once; different rows that share such a key all stay.  Fresh rows are one
    per key, so merging the same rows again changes nothing.

    The anti join and the de-duplication both need the rows clustered by the
    key, so Spark shuffles the store once; the fresh side is only keys.
    """
    kept = (store.join(fresh.select(*KEY), on=KEY, how="left_anti")
            .dropDuplicates())
    return kept.unionByName(fresh.select(*store.columns))

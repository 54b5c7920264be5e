"""Connected groups of linked ids, found as a distributed union-find.

Every task first joins its own links with an ordinary union-find, so that a
group of any size leaves it as one link for each id.  If few links are left, by
their count, one more union-find joins them.  Else the groups are joined over
the cluster: in each round every id points its larger, then its smaller
neighbours to the smallest id it knows, until nothing moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwatch.session import ensure_checkpoint_dir


#: Links that one task joins at most.
FEW_LINKS = 200_000


def _local_forest(batches: Iterator[pd.DataFrame], names: tuple[str, str] = ("a", "b")) -> Iterator[pd.DataFrame]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    ids = list(parent)
    found = pd.DataFrame({"a": ids, "b": [root(x) for x in ids]}, dtype="int64")
    yield found[found["a"] != found["b"]].set_axis(names, axis=1)


def _large_star(links: DataFrame) -> DataFrame:
    """Each id's larger neighbours point to the smallest id among its neighbours and itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Each id and its smaller neighbours point to the smallest of them; needs a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()


def connected(links: DataFrame, few: int = FEW_LINKS) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)`` that isn't its component's smallest id.

    Links may repeat, point either way or from an id to itself; none may be
    null.  Without links the result is empty.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long"))
    links = links.mapInPandas(_local_forest, "a long, b long").checkpoint()
    if links.count() <= few:
        return links.coalesce(1).mapInPandas(lambda batches: _local_forest(batches, ("id", "component")), "id long, component long").checkpoint()
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = found
        links = _small_star(_large_star(links)).checkpoint()

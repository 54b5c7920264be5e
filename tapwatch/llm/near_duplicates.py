"""Near-duplicate documents: SuperMinHash signatures, banding, verification, grouping.

A document's set is its distinct runs of five words (after folding A-Z to
a-z); a shorter document is one run.  Two documents are linked if their sets
overlap by at least the threshold (Jaccard), and groups are what links connect.

* Documents with equal sets are one class from the start, so thousands of
  copies cost as much as one document.
* SuperMinHash gives every element a random permutation of the signature's
  slots and rising ranks along it.  Slots get one value of each rank, so the
  estimate varies less than with independent hashes, and ranks above the
  largest slot needn't be drawn at all.
* Classes that agree in all slots of a band meet in a bucket.  At an overlap
  of 0.75, 32 bands of 4 slots miss a pair with a probability of 5 in a million.
* Links are confirmed on the full sets.  In a bucket, only classes that aren't
  connected yet need comparing.  First, one class of each bucket is compared
  with the others: the one that meets most others in all its buckets, as the
  original of many copies does.  This is repeated while there are many open
  pairs and it settles at least half of them.  What is left is compared in full: pair by pair in small
  buckets, and in large ones in blocks of bounded size, each text of which is
  taken apart once for all its pairs.

Null and empty texts have an empty set and are linked with nothing, as are
rows without an id.  Rows that repeat an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwatch.llm.components import connected
from tapwatch.llm.words import CHUNK_BYTES, constants, mix, runs, words_of
from tapwatch.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
BANDS, BAND_SLOTS = 32, 4
SLOTS = BANDS * BAND_SLOTS
#: A pair goes on to verification unless its signatures agree in so much less
#: than the threshold that chance hardly explains it (four standard deviations).
MARGIN = 0.16
#: Larger buckets are compared as pairs of blocks with about this many shingles.
BLOCK_SHINGLES = 500_000
#: So many open pairs for each place in a bucket are few.
FEW_PAIRS = 20
#: Up to so many classes, a bucket's pairs are joined instead.
SMALL_BUCKET = 32


def shingle_sets(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Distinct shingles of texts: rows, then the text (from 0) and fingerprint of each shingle."""
    for words in words_of(column, lower=True):
        hashes, whole = runs(words, SHINGLE_WORDS)
        text = words.text_of_word()
        short = (words.counts > 0) & (words.counts < SHINGLE_WORDS)
        lone = words.first[:-1][short]  # there, a run takes in words of the next text
        for i, at in zip(lone, words.counts[short], strict=True):
            hashes[i] = mix(np.array([(words.hashes[i: i + at] * constants(at, 13)).sum()]))[0]
        whole[lone] = True
        text, hashes = text[whole], hashes[whole]
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        yield words.rows, text[new], hashes[new]


def super_min_hash(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """A row of ``SLOTS`` 16-bit values for each text."""
    ranks = np.full((n_texts, SLOTS), np.inf)
    orders = None
    for rank in range(SLOTS):
        if rank:
            open_texts = ranks.max(axis=1) >= rank  # elsewhere a rank this high changes nothing
            still = open_texts[text]
            if not still.any():
                break
            text, hashes = text[still], hashes[still]
            if orders is None:
                orders = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(text), 1))
                rows, first = np.arange(len(text)), slot[still]
                orders[rows, first], orders[:, 0] = 0, first
            elif not still.all():
                orders = orders[still]
        drawn = mix(hashes + constants(1, rank + 101)[0])
        swap = rank + ((drawn >> np.uint64(48)) * np.uint64(SLOTS - rank) >> np.uint64(16)).astype(np.int64)
        if orders is None:
            slot = swap
        else:
            rows = np.arange(len(text))
            slot = orders[rows, swap]
            orders[rows, swap] = orders[:, rank]
        value = rank + (drawn & np.uint64((1 << 44) - 1)).astype(np.float64) / (1 << 44)
        np.minimum.at(ranks.reshape(-1), text * SLOTS + slot, value)
    return (mix(ranks.view(np.uint64)) & np.uint64(0xFFFF)).astype(">u2")


FEATURES = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for rows, text, hashes in shingle_sets(batch.column(1)):
            n = rows.stop - rows.start
            sizes = np.bincount(text, minlength=n)
            sums = np.zeros((2, n), dtype=np.uint64)
            for k in range(2):
                np.add.at(sums[k], text, mix(hashes + constants(1, k + 5)[0]))
            slots = super_min_hash(text, hashes, n)
            yield pa.RecordBatch.from_arrays([
                ids.slice(rows.start, n), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums),
                pa.array([s.tobytes() if size else None for s, size in zip(slots, sizes, strict=True)], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _overlaps(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Of rows (a, b, text_a, text_b), the pairs whose sets overlap enough."""
    for batch in batches:
        size = pa.compute.add(pa.compute.binary_length(batch.column(2)), pa.compute.binary_length(batch.column(3)))
        ends, at = np.cumsum(size.to_numpy(zero_copy_only=False).astype(np.int64)), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + 4 * CHUNK_BYTES, side="right")))
            part = batch.slice(at, end - at)
            keys, sizes = [], []
            for side in (2, 3):
                found = [(text + rows.start, hashes) for rows, text, hashes in shingle_sets(part.column(side))]
                text = np.concatenate([x[0] for x in found])
                keys.append(mix(np.concatenate([x[1] for x in found]) + mix(text.astype(np.uint64))))
                sizes.append(np.bincount(text, minlength=part.num_rows))
                if side == 2:
                    first = text
            _, shared, _ = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            both = np.bincount(first[shared], minlength=part.num_rows)
            linked = pa.array(100 * both >= percent * (sizes[0] + sizes[1] - both))
            yield part.select([0, 1]).filter(linked)
            at = end


def _linked(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect all linked classes in two blocks of a bucket (or one), at most one for each class."""
    found = [(text + rows.start, hashes) for rows, text, hashes in shingle_sets(pa.array(block["text"], pa.string()))]
    text = np.concatenate([x[0] for x in found])
    codes = np.unique(np.concatenate([x[1] for x in found]), return_inverse=True)[1]
    first = np.searchsorted(text, np.arange(len(block) + 1))
    sizes, own, held = np.diff(first), np.zeros(codes.max() + 1, dtype=bool), []
    ids, component, side = (block[c].to_numpy() for c in ("id", "component", "own"))
    between, group = block["one"].iat[0] != block["two"].iat[0], np.unique(component, return_inverse=True)[1]
    for i in range(len(ids)):
        own[codes[first[i]: first[i + 1]]] = True
        shared = np.add.reduceat(own[codes], first[:-1], dtype=np.int64)
        own[codes[first[i]: first[i + 1]]] = False
        linked = (100 * shared >= percent * (sizes[i] + sizes - shared)) & (group != group[i])
        joined, at = np.unique(np.where(linked & (side != side[i]) if between else linked, group, -1), return_index=True)
        held += [(ids[i], ids[j]) for j in at[joined >= 0]]
        group[np.isin(group, joined[joined >= 0])] = group[i]
    return pd.DataFrame(held, columns=["a", "b"], dtype="int64")


def _agreeing(pairs: DataFrame, signatures: DataFrame, least: int) -> DataFrame:
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(signatures.select(F.col("id").alias(side), F.col("signature").alias(f"sig_{side}")), side)
    agree = F.size(F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.substring(
        "sig_a", 2 * i + 1, F.lit(2)) == F.substring("sig_b", 2 * i + 1, F.lit(2))))
    return pairs.where(agree >= least).select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are links."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(
        lambda batches: _overlaps(batches, percent), "a long, b long")


def _remaining(members: DataFrame, classes: DataFrame, texts: DataFrame, least: int, percent: int) -> DataFrame:
    """All links between unconnected classes that share a bucket."""
    small, large = members.where(F.col("n") <= SMALL_BUCKET), members.where(F.col("n") > SMALL_BUCKET)
    other = small.select("bucket", F.col("id").alias("b"), F.col("component").alias("other"))
    joined = small.withColumnRenamed("id", "a").join(other, "bucket").where("component < other")
    large = large.join(classes.select("id", "n_shingles"), "id")
    blocks = large.groupBy("bucket").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    blocks = large.join(blocks, "bucket").withColumn("own", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(texts, "id").select(
        "bucket", "id", "component", "text", "own", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("two"))
    compared = blocks.groupBy("bucket", "one", "two").applyInPandas(lambda block: _linked(block, percent), "a long, b long")
    return _verified(_agreeing(joined, classes, least), texts, percent).union(compared)


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row for each of ``docs(doc_id, text)``: n_shingles, component_id and kept.

    ``component_id`` is the smallest id that links of at least ``percent``
    overlap reach; the document that has it is kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    features = docs.mapInArrow(_features, FEATURES).checkpoint()
    same = ["set_a", "set_b", "n_shingles"]
    classes = features.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.min("signature").alias("signature")).checkpoint()
    texts = docs.select(F.col("doc_id").alias("id"), "text")

    width = 2 * BAND_SLOTS
    members = classes.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring("signature", i * width + 1, F.lit(width))))
        .alias("band", "key")).select("id", F.xxhash64("band", "key").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = members.join(shared, "bucket").withColumn("component", F.col("id")).checkpoint()
    texts = texts.join(members.select("id").distinct(), "id", "left_semi").checkpoint()
    least = int((percent / 100 - MARGIN) * SLOTS)
    links, before = None, None
    while True:
        open_buckets = members.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
            F.sum("n").alias("n"), ((F.pow(F.sum("n"), F.lit(2)) - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"),
        ).where("pairs > 0")
        members = members.join(open_buckets, "bucket").checkpoint()
        pairs, n_members = members.agg(F.sum(F.col("pairs") / F.col("n")), F.count("*")).first()
        if not pairs:
            break
        last = before is not None and (pairs > before / 2 or pairs < FEW_PAIRS * n_members)
        if last:
            new = _remaining(members, classes, texts, least, percent)
        else:
            met = members.groupBy("id").agg(F.sum("n").alias("met"))
            pivots = members.join(met, "id").groupBy("bucket").agg(F.max(F.struct("met", "id", "component")).alias("pivot")).checkpoint()
            found = _agreeing(members.join(pivots, "bucket").where("component != pivot.component").select(
                F.col("pivot.id").alias("a"), F.col("id").alias("b")), classes, least)
            new = _verified(found, texts, percent)
        new = new.checkpoint()  # else each task would run two Python processes at once, to confirm links and to join them
        links = connected(new if links is None else new.union(links))
        if last:
            break
        compared = pivots.select("bucket", F.col("pivot.id").alias("id"))
        members = members.select("bucket", "id").join(compared, ["bucket", "id"], "left_anti").join(links, "id", "left").select(
            "bucket", "id", F.coalesce("component", "id").alias("component"))
        links, before = links.select(F.col("id").alias("a"), F.col("component").alias("b")), pairs

    if links is not None:
        links = links.toDF("id", "component")
        classes = classes.join(links, "id", "left").withColumn("id", F.coalesce("component", "id"))
    groups = classes.select(*same, F.col("id").alias("component_id"))
    return features.select("doc_id", *same).join(groups, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))

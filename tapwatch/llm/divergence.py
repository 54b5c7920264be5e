"""Audit how the sources of each language differ in their words.

A language keeps the terms that at least ``MIN_DOCS`` of its documents hold.  A
term's share in a source, or in the language, is its smoothed part of all kept
terms there, in billionths.  For every source the audit gives

* its distance from each other source of the language: all kept terms' differences
  in share, added up (part ``pair``), and
* the terms that it uses most above the language's share (part ``term``).

Distances are summed over bounded blocks of terms and then over blocks.  For the
terms, whole vocabularies needn't be ranked: of two terms, the one with the higher count in
the source, the lower count in the language and the earlier spelling always ranks
first.  Each task keeps only terms that fewer than ``top`` others beat in this way
(a skyband), skybands are merged, and what is left is ranked exactly.

Missing texts, languages and sources count as empty ones.  Every source that
occurs is compared, also one without any term; the result grows with the square of
the number of sources in a language.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwatch.session import ensure_checkpoint_dir

#: Runs of letters and of all characters beyond ASCII.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
MIN_DOCS = 30
SMOOTHING = 5
#: Counts that a task gathers before it hands them on.
HELD_COUNTS = 1_000_000
#: One document, in a number that also holds occurrences.
DOC = 1 << 40
#: Shares (terms times sources) that are compared together.
BLOCK_SHARES = 200_000
#: Rows that are compared together with all that is left of a skyband.
STRIP = 256
#: Parts into which the terms of one source are dealt when skybands are merged.
MERGES = 16


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each source; an empty term stands for the source itself."""
    found: dict[tuple, dict[bytes, int]] = defaultdict(dict)  # documents times DOC, plus occurrences
    held = 0
    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, strict=True):
            total = found[lang, source]
            held -= len(total)
            total.setdefault(b"", 0)
            for term, n in Counter(map(re.Match.group, TERM.finditer(text.as_py().lower()))).items():
                total[term] = total.get(term, 0) + n + DOC
            held += len(total)
            if held > HELD_COUNTS:
                yield _rows(found)
                found.clear()
                held = 0
    if found:
        yield _rows(found)


def _rows(found: dict[tuple, dict[bytes, int]]) -> pa.RecordBatch:
    source = pa.array(np.repeat(np.arange(len(found)), [len(terms) for terms in found.values()]))
    counts = np.fromiter(chain.from_iterable(terms.values() for terms in found.values()), np.int64, len(source))
    return pa.RecordBatch.from_arrays([
        *(pa.array(names, pa.string()).take(source) for names in zip(*found, strict=True)),
        pa.array(list(chain.from_iterable(found.values())), pa.binary()), pa.array(counts % DOC), pa.array(counts // DOC),
    ], names=["lang", "source", "term", "n", "docs"])


def shares(count: np.ndarray, total: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
    """Smoothed shares in billionths: 1 + floor(10^9 * (count + 5) / (total + 5 * n_terms)), exact for all 64-bit counts."""
    rest, whole = np.asarray(count) + SMOOTHING, np.asarray(total) + SMOOTHING * np.asarray(n_terms)
    share = np.zeros(np.broadcast(rest, whole).shape, dtype=np.int64)
    for _ in range(3):  # long division by steps of a thousand, as 10^9 * count may not fit
        rest = rest * 1000
        share, rest = share * 1000 + rest // whole, rest % whole
    return share + 1


def _distances(terms: pd.DataFrame, language: pd.DataFrame) -> pd.DataFrame:
    """Distances between all sources of a language over one block of its terms."""
    lang, n_terms = language["lang"].iat[0], language["n_terms"].iat[0]
    sources = [x["source"] for x in language["sources"].iat[0]]
    totals = np.array([x["total"] for x in language["sources"].iat[0]])
    place = {source: i for i, source in enumerate(sources)}
    row, spelled = pd.factorize(terms["term"])
    counts = np.zeros((len(spelled), len(sources)), dtype=np.int64)
    counts[row, terms["source"].map(place).to_numpy(dtype=np.int64)] = terms["n"]
    share = shares(counts, totals, max(n_terms, 1))
    distance = np.array([np.abs(share - share[:, [i]]).sum(axis=0) for i in range(len(sources))])
    one, two = np.nonzero(~np.eye(len(sources), dtype=bool))
    names = np.array(sources, dtype=object)
    return pd.DataFrame({"lang": lang, "source": names[one], "item": names[two], "value": distance[one, two]})


def skyband(more: np.ndarray, less: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """True for each row that fewer than ``k`` others beat: with at least as much of ``more``, at most as much of ``less``, and an earlier ``place``."""
    order = np.lexsort((place, less, -more))  # whatever beats a row comes before it
    less, place = less[order], place[order]
    held = np.zeros(0, dtype=np.int64)
    for at in range(0, len(order), STRIP):
        new = np.arange(at, min(at + STRIP, len(order)))
        near = np.append(held, new)
        beaten = (less[near][:, None] <= less[new]) & (place[near][:, None] < place[new]) & (near[:, None] < new)
        held = np.append(held, new[beaten.sum(axis=0) < k])
    stays = np.zeros(len(order), dtype=bool)
    stays[order[held]] = True
    return stays


def _skybands(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, own in batch.groupby(["lang", "source"], sort=False):
            place = np.argsort(np.argsort(own["term"].to_numpy()))
            yield own[skyband(own["n"].to_numpy(), own["lang_n"].to_numpy(), place, k)]


def source_divergence(docs: DataFrame, top: int = 50, min_docs: int = MIN_DOCS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for the sources of ``docs(text, lang, source)``.

    Ranks start at 1 for each source and part, from the highest value; equal
    values are ranked by the items' UTF-8 bytes.  Part ``pair`` is given in full,
    part ``term`` up to rank ``top``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    given = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = given.mapInArrow(_counted, "lang string, source string, term binary, n long, docs long").repartition(
        "lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = Window.partitionBy("lang", "term")
    counted = counted.select(
        "lang", "source", "term", "n", F.sum("n").over(everywhere).alias("lang_n"), F.sum("docs").over(everywhere).alias("docs"),
        (F.min("source").over(everywhere) == F.col("source")).alias("first"), (F.octet_length("term") > 0).alias("is_term"),
    ).where((F.col("docs") >= min_docs) | ~F.col("is_term")).drop("docs").checkpoint()
    sources = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(F.col("is_term") & F.col("first")).alias("n_terms"))
    languages = sources.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.sum("n_terms").alias("n_terms"),
        F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources")).checkpoint()
    terms = counted.where("is_term").drop("first", "is_term")

    most = languages.agg(F.max(F.col("n_terms") * F.size("sources"))).first()[0] or 0
    blocks = 1 + most // BLOCK_SHARES
    dealt = terms.select("lang", "source", "term", "n", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    each = languages.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    pairs = dealt.groupBy("lang", "block").cogroup(each.groupBy("lang", "block")).applyInPandas(
        _distances, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    schema = terms.schema
    left = terms.sortWithinPartitions("lang", "source").mapInPandas(lambda batches: _skybands(batches, top), schema)
    left = left.repartition("lang", "source", F.pmod(F.xxhash64("term"), F.lit(MERGES))).sortWithinPartitions(
        "lang", "source").mapInPandas(lambda batches: _skybands(batches, top), schema)
    share = F.pandas_udf(lambda count, total, n_terms: pd.Series(shares(count.to_numpy(), total.to_numpy(), n_terms.to_numpy())), "long")
    above = left.join(sources.drop("n_terms"), ["lang", "source"]).join(languages.drop("sources"), "lang").select(
        "lang", "source", F.col("term").cast("string").alias("item"),
        (share("n", "total", "n_terms") - share("lang_n", "lang_total", "n_terms")).alias("value")).where("value > 0")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.select("lang", "source", F.lit(name).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
              for name, part in (("pair", pairs), ("term", above))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top))

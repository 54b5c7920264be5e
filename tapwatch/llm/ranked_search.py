"""Rank all documents for each of many search items, exactly, by a dual-tree search.

Terms score by how rare they are among the documents and by how often a document
holds them, damped by its length.  All scores are integers.

Items and documents form two hierarchies.  Each node holds the highest value of
every coordinate (term) below it, so the product of two nodes is a bound on all
scores between their items and documents.  Where it is below the weakest of the
items' scores at rank ``top`` so far, the whole batch is skipped.  The others are
split further, down to small groups that are scored together.

Items are searched for in blocks of bounded size, each with one pass over the
documents; only the best documents of each task are shuffled.  Terms are compared
by 64-bit fingerprints.

Null and empty texts have no terms: such documents aren't counted, such items find
nothing.  Documents without an id count, but aren't listed.  Items that repeat an
id are ranked each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tapwatch.llm.words import ALPHANUMERIC, Words, words_of
from tapwatch.session import ensure_checkpoint_dir, new_run_folder

TOP = 20
#: Values (items or documents times terms) in one matrix.
CELLS = 4_000_000
#: Items and documents in the smallest groups, and groups in one of the next level.
ITEM_LEAF, DOC_LEAF, BRANCHES = 8, 16, 4


def _occurring(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of every term in every text."""
    text = words.text_of_word()
    order = np.lexsort((words.hashes, text))
    text, terms = text[order], words.hashes[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (terms[1:] != terms[:-1]))[: len(text)])
    return text[first], terms[first], np.diff(np.append(first, len(text)))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each term; under the null term, documents with any and all their words."""
    for batch in batches:
        for words in words_of(batch.column(0), ALPHANUMERIC, lower=True):
            terms, n = np.unique(_occurring(words)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array([None, *terms.view(np.int64).tolist()], pa.int64()), pa.array(np.append((words.counts > 0).sum(), n)),
                pa.array(np.append(words.counts.sum(), np.zeros(len(n), np.int64)))], names=["term", "docs", "words"])


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(1), ALPHANUMERIC, lower=True):
            text, terms, n = _occurring(words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text + words.rows.start)), pa.array(terms.view(np.int64)), pa.array(n)], names=["item", "term", "n"])


def hierarchy(rows: np.ndarray, leaf: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """An order of the rows that puts alike ones together, and each level's highest values, from the top to groups of ``leaf`` rows."""
    order = np.argsort(rows.argmax(axis=1), kind="stable")
    levels = [np.maximum.reduceat(rows[order], np.arange(0, len(rows), leaf))]
    while len(levels[0]) > BRANCHES:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), BRANCHES)))
    return order, levels


class Search:
    """The best documents so far for a block of items, given as (item, terms, weights)."""

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray]], top: int):
        self.top, self.terms = top, np.unique(np.concatenate([terms for _, terms, _ in items]))
        most = max(int(weights.sum()) for *_, weights in items) * 1_000_000  # a term's factor is below a million
        self.kind = np.float64 if most < 1 << 53 else np.int64  # whole numbers up to there are exact, and faster
        weights = np.zeros((len(items), len(self.terms)), dtype=self.kind)
        for row, (_, terms, own) in enumerate(items):
            weights[row, np.searchsorted(self.terms, terms)] = own
        order, self.levels = hierarchy(weights, ITEM_LEAF)
        self.weights, self.items = weights[order], np.array([item for item, *_ in items])[order]
        self.scores = np.zeros((len(items), top), dtype=self.kind)
        self.ids = np.zeros((len(items), top), dtype=np.int64)
        self.used = [[np.flatnonzero(node) for node in level] for level in self.levels]

    def add(self, words: Words, ids: np.ndarray, n_docs: int, n_words: int) -> None:
        """Look for better documents among some texts; ``ids`` has theirs."""
        text, terms, n = _occurring(words)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        text, place, n = text[known], place[known], n[known]
        docs, row = np.unique(text, return_inverse=True)
        damping = np.array([75 + 25 * int(x) * n_docs // n_words for x in words.counts[docs]], dtype=np.int64)
        factors = 1_000_000_000 * n // (1000 * n + 12 * damping[row])
        step = max(1, CELLS // len(self.terms))
        for at in range(0, len(docs), step):
            low, high = np.searchsorted(row, (at, at + step))
            part = np.zeros((min(step, len(docs) - at), len(self.terms)), dtype=self.kind)
            part[row[low:high] - at, place[low:high]] = factors[low:high]
            order, levels = hierarchy(part, DOC_LEAF)
            self._descend(0, np.arange(len(self.levels[0])), 0, np.arange(len(levels[0])), levels, part[order], ids[docs[at: at + step]][order])

    def _descend(self, level: int, nodes: np.ndarray, doc_level: int, doc_nodes: np.ndarray,
                 doc_levels: list[np.ndarray], docs: np.ndarray, ids: np.ndarray) -> None:
        lowest, doc_lowest = level == len(self.levels) - 1, doc_level == len(doc_levels) - 1
        width = ITEM_LEAF * BRANCHES ** (len(self.levels) - 1 - level)
        for node in nodes:
            used = self.used[level][node]
            weakest = self.scores[node * width: (node + 1) * width, -1].min()
            bounds = doc_levels[doc_level][np.ix_(doc_nodes, used)] @ self.levels[level][node][used]
            open_nodes = doc_nodes[(bounds >= weakest) & (bounds > 0)]
            if not len(open_nodes):
                continue
            if lowest and doc_lowest:
                rows = _below(open_nodes, DOC_LEAF, len(docs))
                self._score(slice(node * width, (node + 1) * width), docs[np.ix_(rows, used)], used, ids[rows])
                continue
            self._descend(
                level if lowest else level + 1, np.array([node]) if lowest else _below(np.array([node]), BRANCHES, len(self.levels[level + 1])),
                doc_level if doc_lowest else doc_level + 1, open_nodes if doc_lowest else _below(open_nodes, BRANCHES, len(doc_levels[doc_level + 1])),
                doc_levels, docs, ids)

    def _score(self, items: slice, docs: np.ndarray, used: np.ndarray, ids: np.ndarray) -> None:
        scores = docs @ self.weights[items, used].T
        better = (scores >= self.scores[items, -1]) & (scores > 0)
        for column in np.flatnonzero(better.any(axis=0)):
            item, new = items.start + column, better[:, column]
            found, own = np.append(self.scores[item], scores[new, column]), np.append(self.ids[item], ids[new])
            best = np.lexsort((own, -found))[: self.top]
            self.scores[item], self.ids[item] = found[best], own[best]

    def found(self) -> pa.RecordBatch:
        item, rank = np.nonzero(self.scores)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.items[item]), pa.array(self.ids[item, rank]), pa.array(self.scores[item, rank].astype(np.int64))], names=["item", "doc_id", "score"])


def _below(nodes: np.ndarray, width: int, n: int) -> np.ndarray:
    """What lies below some nodes of a level, of ``n`` on the next one."""
    below = (nodes[:, None] * width + np.arange(width)).ravel()
    return below[below < n]


def _blocks(items: Iterator[Row]) -> Iterator[list[tuple[int, np.ndarray, np.ndarray]]]:
    """Items in blocks whose matrix has about ``CELLS`` values at most."""
    block, terms = [], 0
    for row in items:
        own = np.array([x["term"] for x in row["terms"]], dtype=np.int64).view(np.uint64)
        if block and (len(block) + 1) * (terms + len(own)) > CELLS:
            yield block
            block, terms = [], 0
        block.append((row["item"], own, np.array([x["weight"] for x in row["terms"]], dtype=np.int64)))
        terms += len(own)
    if block:
        yield block


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Only documents with a score above 0 are listed; of equal ones, the smaller id comes first.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = docs.select("text").mapInArrow(_frequencies, "term long, docs long, words long").groupBy("term").agg(
        F.sum("docs").alias("docs"), F.sum("words").alias("words")).checkpoint()
    _, n_docs, n_words = counts.where("term is null").first() or (None, 0, 0)

    items = items.select(F.monotonically_increasing_id().alias("item"), "item_id", F.col("text").cast("string")).checkpoint()
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("docs") + 1))) * F.col("n")
    terms = items.select("item", "text").mapInArrow(_item_terms, "item long, term long, n long").join(counts, "term").select(
        "item", "term", weight.cast("long").alias("weight")).where("weight > 0")
    each = terms.groupBy("item").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))

    folder, schema = new_run_folder(spark, "ranked-search"), "item long, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in _blocks(each.toLocalIterator()):
        def searched(batches: Iterator[pa.RecordBatch], block: list = block) -> Iterator[pa.RecordBatch]:
            search = Search(block, top)
            for batch in batches:
                ids = batch.column(0).to_numpy()
                for words in words_of(batch.column(1), ALPHANUMERIC, lower=True):
                    search.add(words, ids[words.rows], n_docs, n_words)
            yield search.found()

        docs.where("doc_id is not null").mapInArrow(searched, schema).write.mode("append").parquet(folder)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = spark.read.schema(schema).parquet(folder).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")

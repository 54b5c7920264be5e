"""Quality rules whose thresholds adapt to each language and source.

Counts over every text give a few rates in which junk stands out.  Quantile
sketches of each rate are built per language and source while rows are read
and then merged, so that no group is ever sorted or gathered.  A rate is
too high if it lies far beyond its group's middle half, measured by that
half's width.  Groups of few documents use their language's thresholds, and
rare languages those of all documents.

Two fixed rules hold everywhere: a text needs some words, and most of them must
not be repetition.  Null and empty texts have no words and fail; null languages
and sources are groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwatch.llm.words import SPACED, byte_classes, runs, words_of
from tapwatch.session import ensure_checkpoint_dir

REPEAT_WORDS = 8
LEAST_WORDS = 20
#: A group's thresholds are a mean of its own and wider ones, which count as much as so many documents.
WIDER_DOCUMENTS = 200
#: How many widths of the middle half a rate may lie above it.
WIDTHS = 6

_LINES = byte_classes(b"\n")
_SYMBOLS = ~byte_classes(b"#*$%&|<>")
_CAPITALS = ~byte_classes(bytes(range(65, 91)))
_MARKS = ~byte_classes(bytes(b for b in range(33, 127) if not chr(b).isalnum()))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_doubled"]

#: Rates by name; the least width of a middle half keeps uniform groups from having none.
RATES = {
    "symbols": ("n_symbols / (word_chars + 100)", 0.003),
    "marks": ("n_marks / (word_chars + 100)", 0.006),
    "capitals": ("n_capitals / (word_chars + 100)", 0.01),
    "repeated_lines": ("n_dup_lines / (n_lines + 5)", 0.04),
    "doubled_words": ("n_doubled / (n_words + 20)", 0.02),
}


def _per_text(first: np.ndarray, flags: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[first])


def _seen(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its text has it earlier, and whether its text has it more than once."""
    order = np.lexsort((keys, text))
    same = np.append(False, (np.diff(text[order]) == 0) & (keys[order][1:] == keys[order][:-1]))
    earlier, often = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order] = same
    often[order] = same | np.append(same[1:], False)
    return earlier, often


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column(3)
        for words, lines in zip(words_of(text), words_of(text, _LINES), strict=True):
            data = words.data
            sizes = pa.compute.binary_length(text.slice(words.rows.start, len(words.counts))).fill_null(0)
            bytes_at = np.append(0, np.cumsum(sizes.to_numpy(zero_copy_only=False))).astype(np.int64)
            characters = SPACED[data] & ((data & 0xC0) != 0x80)
            filled = np.append(0, np.cumsum(SPACED[data]))
            real = filled[lines.ends] > filled[lines.starts]
            line_text = lines.text_of_word()
            earlier = np.zeros(len(real), bool)
            earlier[real] = _seen(lines.hashes[real], line_text[real])[0]
            hashes, whole = runs(words, REPEAT_WORDS)
            at = np.flatnonzero(whole)
            at = at[_seen(hashes[at], words.text_of_word()[at])[1]]
            edge = np.zeros(len(hashes) + 1, dtype=np.int64)
            edge[at] += 1
            edge[at + REPEAT_WORDS] -= 1
            doubled = np.zeros(len(words.hashes), dtype=bool)
            doubled[1:] = words.hashes[1:] == words.hashes[:-1]
            doubled[words.first[:-1][words.counts > 0]] = False
            found = [
                words.counts, _per_text(bytes_at, characters), _per_text(bytes_at, _SYMBOLS[data]),
                _per_text(lines.first, real), _per_text(lines.first, earlier), _per_text(words.first, np.cumsum(edge)[:-1] > 0),
                _per_text(bytes_at, _CAPITALS[data]), _per_text(bytes_at, _MARKS[data]), _per_text(words.first, doubled)]
            part = batch.slice(words.rows.start, len(words.counts))
            yield pa.RecordBatch.from_arrays(
                [part.column(i) for i in range(3)] + [pa.array(x.astype(np.int64)) for x in found],
                names=["doc_id", "lang", "source", *COUNTS])


def _fence(sketch: Column, least_width: float) -> Column:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    return high + WIDTHS * F.greatest(high - low, F.lit(least_width))


def adaptive_thresholds(counted: DataFrame) -> DataFrame:
    """The highest good value of each rate for each lang and source of ``counted``.

    A source leans on its language, and that on all documents, the more so the
    fewer documents it has; no size changes the rule.
    """
    usable = counted.where(F.col("n_words") >= LEAST_WORDS)
    sketches = usable.groupBy("lang", "source").agg(F.count("*").alias("n"), *(
        F.kll_sketch_agg_double(F.expr(rate).cast("double")).alias(name) for name, (rate, _) in RATES.items())).checkpoint()
    if sketches.isEmpty():
        none = F.struct(*(F.lit(None).cast("double").alias(name) for name in RATES))
        return sketches.select("lang", "source", none.alias("fences"))
    fences = F.struct(*(_fence(F.col(name), width).alias(name) for name, (_, width) in RATES.items()))

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in RATES)).select(
            *keys, F.col("n").alias("group_n"), fences.alias("fences"))

    def blended(n: str, fences: str, wider: Column) -> Column:
        return F.struct(*(((F.col(n) * F.col(fences)[name] + WIDER_DOCUMENTS * wider[name]) / (F.col(n) + WIDER_DOCUMENTS)).alias(name)
                          for name in RATES))

    own = sketches.select("lang", "source", "n", fences.alias("own"))
    by_lang = merged("lang").withColumnsRenamed({"lang": "of", "fences": "by_lang"})
    overall = merged().first()["fences"]
    overall = F.struct(*(F.lit(overall[name]).cast("double").alias(name) for name in RATES))
    return own.join(by_lang, F.col("lang").eqNullSafe(F.col("of"))).select(
        "lang", "source", blended("n", "own", blended("group_n", "by_lang", overall)).alias("fences"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts, base_failed and kept for each of ``docs(doc_id, text, lang, source)``.

    ``too_high`` names the rates that speak against a document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), F.col("text").cast("string")).mapInArrow(
        _counts, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)).checkpoint()
    limits = adaptive_thresholds(counted).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    judged = counted.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    high = F.array_compact(F.array(*(
        F.when(F.expr(rate) > F.col("fences")[name], F.lit(name)) for name, (rate, _) in RATES.items())))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "lang", "source", *COUNTS, failed.alias("base_failed"), high.alias("too_high")).withColumn(
        "kept", ~F.col("base_failed") & (F.size("too_high") == 0))

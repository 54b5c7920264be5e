"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick.

Texts are folded first, so that look-alike letters and digits written for
letters can't hide a word.  The lexicon holds beginnings of words (a stem finds
all its forms) with their log-odds of standing in a toxic text.  Matches inside
an exception phrase, one seen in harmless texts only, don't count.  The sum of
the weights, alone and for the length of the text, gives the score.

Everything is learned from labelled texts: a sample of at most ``SAMPLE_ROWS``
of each label fits the lexicon, the exceptions and the two coefficients.  All
texts are scored whole.  Null and empty texts get the score of a text without
matches; without labels of both kinds every score is 0.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwatch.llm.words import runs, words_of

#: Labelled texts of each label that the model is fitted to, at most.
SAMPLE_ROWS = 4000
#: Entries in the lexicon and phrases in the list of exceptions, at most.
LEXICON_SIZE = 5000
STEM = range(4, 11)
THRESHOLD = 0.7

#: Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ɡ": "g", "ո": "n", "ѵ": "v", "ԝ": "w",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
    "@": "a", "$": "s", "!": "i", "|": "i", "l": "i",
}


class _Folds(dict):
    """What each character becomes: full-width and capital letters too; anything else but letters is a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code - 0xFEE0 if 0xFF01 <= code <= 0xFF5E else code)
        if char in "​‌‍­⁠":
            folded = ""
        else:
            folded = "".join(LOOK_ALIKES.get(c, c if c.isalpha() else " ") for c in char.lower())
        self[code] = folded
        return folded


FOLDS = _Folds()


def fold(text: str | None) -> str:
    """The text in one plain alphabet, with a space before and after."""
    return f" {(text or '').translate(FOLDS)} "


@dataclass
class Lexicon:
    weights: dict[str, float] = field(default_factory=dict)
    exceptions: set[str] = field(default_factory=set)
    coefficients: tuple[float, float, float] = (-math.inf, 0.0, 0.0)

    def matcher(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for entry in self.weights:
            found.add_word(" " + entry, entry)
        found.make_automaton()
        return found if self.weights else None

    def matches(self, matcher: ahocorasick.Automaton | None, text: str) -> Iterator[tuple[str, list[str]]]:
        """Each match in a folded text, and the phrases of two words that it's in."""
        for end, entry in matcher.iter(text) if matcher else ():
            start = end + 1 - len(entry)
            stop = text.index(" ", end + 1) if entry[-1] != " " else end
            before, after = text[max(0, start - 40): start].split(), text[stop: stop + 40].split()
            word = text[start:stop]
            yield entry, [f"{x} {word}" for x in before[-1:]] + [f"{word} {x}" for x in after[:1]]

    def weight(self, matcher: ahocorasick.Automaton | None, text: str) -> float:
        return sum(self.weights[entry] for entry, phrases in self.matches(matcher, text)
                   if not self.exceptions.intersection(phrases))

    def score(self, weight: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_inputs(weight, lengths) @ np.array(self.coefficients)))


def _inputs(weight: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(weight)), np.log1p(weight), np.log1p(1000 * weight / (lengths + 100))])


def _entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other texts each word and beginning of a word stands."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = set(fold(text).split())
            counts[toxic].update({word[:n] for word in words for n in STEM if n <= len(word)})
            counts[toxic].update({f"{word} " for word in words if len(word) < STEM[-1]})
    for toxic in (0, 1):
        yield pd.DataFrame({"entry": pd.Series(list(counts[toxic]), dtype=object), "toxic": toxic,
                            "n": pd.Series(list(counts[toxic].values()), dtype="int64")})


def _phrases(batches: Iterator[pd.DataFrame], lexicon: Lexicon) -> Iterator[pd.DataFrame]:
    counts, matcher = Counter(), lexicon.matcher()
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            counts.update({(phrase, toxic) for _, found in lexicon.matches(matcher, fold(text)) for phrase in found})
    yield pd.DataFrame([(phrase, toxic, n) for (phrase, toxic), n in counts.items()], columns=["entry", "toxic", "n"])


def _copy_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A key that near copies of a text mostly share: its smallest run of five words, or all of a shorter text."""
    for batch in batches:
        keys, short = np.zeros(len(batch), dtype=np.int64), np.ones(len(batch), dtype=bool)
        for words in words_of(pa.array(batch["text"], pa.string())):
            hashes, whole = runs(words, 5)
            least = pd.Series(hashes.view(np.int64)[whole]).groupby(words.text_of_word()[whole]).min()
            keys[words.rows.start + least.index] = least
            short[words.rows.start + least.index] = False
        for i in np.flatnonzero(short):
            folded = " ".join(fold(batch["text"].iat[i]).split())
            keys[i] = int.from_bytes(blake2b(folded.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
        yield batch.assign(copy_key=keys)


def _by_label(counts: DataFrame) -> DataFrame:
    n = lambda toxic: F.sum(F.when(F.col("toxic") == toxic, F.col("n")).otherwise(0))
    return counts.groupBy("entry").agg(n(1).alias("bad"), n(0).alias("good"))


def _weights(batches: Iterator[pd.DataFrame], lexicon: Lexicon) -> Iterator[pd.DataFrame]:
    matcher = lexicon.matcher()
    for batch in batches:
        texts = batch["text"].map(fold)
        yield batch.drop(columns=["text", "copy_key"], errors="ignore").assign(
            weight=texts.map(lambda x: lexicon.weight(matcher, x)).astype(float), length=texts.str.len())


def _fit(inputs: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, with a little shrinkage."""
    w = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ w))
        slope = inputs.T @ (toxic - p) - 0.01 * w
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(len(w))
        w += np.linalg.solve(bend, slope)
    return tuple(w.tolist())


def learn(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Fit a lexicon to ``docs(doc_id, text)`` by ``labels(doc_id, toxic)``, toxic being 0 or 1."""
    sample = None
    for toxic in (0, 1):
        rows = labels.where((F.col("toxic") == toxic) & F.col("doc_id").isNotNull()).select(
            "doc_id", F.lit(toxic).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
        sample = rows if sample is None else sample.union(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    # Else each word of a toxic text with many copies would look toxic.
    texts = texts.mapInPandas(_copy_keys, "text string, toxic int, copy_key long").dropDuplicates(["toxic", "copy_key"]).persist()
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        texts.unpersist()
        return Lexicon()
    bad, good = F.col("bad") / sizes[1], F.col("good") / sizes[0]
    share = sizes[1] / (sizes[0] + sizes[1])
    # How unlikely the entry's toxic texts are by chance: a bound on the binomial tail.
    part, n = F.col("bad") / (F.col("bad") + F.col("good")), F.col("bad") + F.col("good")
    surprise = n * (part * F.log(part / share) + F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - share))).otherwise(0))
    counted = _by_label(texts.mapInPandas(_entries, "entry string, toxic int, n long")).where("bad > 2")
    counted = counted.select("entry", surprise.alias("surprise"), F.log((bad + 1e-4) / (good + 1e-4)).alias("weight"), part.alias("part"))
    tried = texts.count() * 10
    rows = counted.where((F.col("surprise") > math.log(tried)) & (F.col("weight") > 3)).orderBy(
        F.desc("surprise"), "entry").limit(LEXICON_SIZE).collect()
    weights = {r["entry"]: r["weight"] for r in rows}
    # A stem stands for all that begins with it.
    weights = {k: v for k, v in weights.items() if not any(k[:n] in weights for n in range(1, len(k)))}
    lexicon = Lexicon(weights)
    phrases = _by_label(texts.mapInPandas(lambda b: _phrases(b, lexicon), "entry string, toxic int, n long"))
    lexicon.exceptions = {r["entry"] for r in phrases.where("bad = 0 and good > 2").orderBy(F.desc("good"), "entry").limit(LEXICON_SIZE).collect()}
    fitted = texts.mapInPandas(lambda b: _weights(b, lexicon), "toxic int, weight double, length long").toPandas()
    texts.unpersist()
    lexicon.coefficients = _fit(_inputs(fitted["weight"].to_numpy(), fitted["length"].to_numpy()), fitted["toxic"].to_numpy())
    return lexicon


def toxicity_of(text: Column, lexicon: Lexicon) -> Column:
    """The score of each text, beside it in its own row."""
    def scored(texts: pd.Series) -> pd.Series:
        found = next(_weights(iter([pd.DataFrame({"text": texts})]), lexicon))
        return pd.Series(lexicon.score(found["weight"].to_numpy(), found["length"].to_numpy()))

    return F.pandas_udf(scored, "double")(text)


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from the threshold on)."""
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _weights(batches, lexicon):
            yield batch[["doc_id"]].assign(score=lexicon.score(batch["weight"].to_numpy(), batch["length"].to_numpy()))

    return docs.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))

"""Secrets in texts, found through a trigram index and verified by regular expressions.

Each rule's expression says which trigrams a text must hold to match at all: a
choice of sets, of which one has to be there in full.  An inverted index over
all documents has the postings of these trigrams; intersecting them leaves few
candidates for the expressions.  A rule that any trigram could satisfy is run
on every text.

Everything is a built-in DataFrame expression.  Null and empty texts hold
nothing.  Positions are in code points, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser as expressions

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwatch.functions.columns import free_name


@dataclass(frozen=True)
class Rule:
    """A kind of secret; ``group`` must have at least ``least`` characters, or the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("login", r"://[^\s/:@]+:[^\s/:@]+@"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("code_token", r"ghp_[A-Za-z0-9]{36,}"),
)
RULES = BASE_RULES + MORE_RULES
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
_GAP = "\0"


def _literals(parsed) -> set[str]:
    """What a match contains, as strings of its fixed characters with gaps between them."""
    parts = []
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            parts.append({chr(value)})
        elif kind == "SUBPATTERN":
            parts.append(_literals(value[-1]))
        elif kind == "BRANCH":
            parts.append(set().union(*map(_literals, value[1])))
        elif kind == "MAX_REPEAT" and value[0]:
            parts.append({x * value[0] + _GAP * (value[1] != value[0]) for x in _literals(value[2])})
        else:
            parts.append({_GAP})
    return {"".join(x) for x in product(*parts)}


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Sets of lower-case trigrams, one of which each matching text holds; None if nothing is needed."""
    choices = [{x[i: i + 3] for i in range(len(x) - 2) if _GAP not in x[i: i + 3]} for x in
               sorted(x.lower() for x in _literals(expressions.parse(pattern)))]
    return choices if all(choices) else None


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc_id, kinds)``: the rules whose trigrams a document holds, for those with any."""
    choices = [(rule.kind, i, grams) for rule in rules for i, grams in enumerate(trigram_query(rule.pattern) or ())]
    needed = sorted(set().union(*(grams for *_, grams in choices)))
    text = docs.select("doc_id", F.lower("text").alias("folded"))
    postings = text.select("doc_id", F.explode(F.array_compact(F.array(
        *(F.when(F.contains("folded", F.lit(gram)), F.lit(gram)) for gram in needed)))).alias("gram"))
    terms = docs.sparkSession.createDataFrame(
        [(kind, i, len(grams), gram) for kind, i, grams in choices for gram in sorted(grams)],
        "kind string, choice int, size int, gram string")
    found = postings.join(F.broadcast(terms), "gram").groupBy("doc_id", "kind", "choice", "size").agg(
        F.count_distinct("gram").alias("n")).where("n = size")
    return found.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """All matches of a rule: the texts before and between them give their places."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    groups = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), matches.alias("match"), groups.alias("held"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(so_far: Column, step: Column) -> Column:
        begin = so_far["at"] + F.length(step["before"])
        end = begin + F.coalesce(F.length(step["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        good = F.length(step["held"]) >= rule.least
        return F.struct(end.alias("at"), F.when(good, F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"]).alias("found"))

    return F.when(F.regexp_like(text, pattern), F.aggregate(steps, start, add, lambda x: x["found"]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, name: str = "secrets") -> DataFrame:
    """``docs`` with a column ``name``: an array of kind, start and end, by start.  A column of that name is replaced."""
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    key, held = free_name(docs, "key"), free_name(docs, "kinds")
    kinds = candidates(docs, rules).toDF(key, held)
    flagged = docs.join(kinds, docs["doc_id"].eqNullSafe(kinds[key]), "left").drop(key)
    text, found = F.col("text"), []
    for order, rule in enumerate(rules):
        spans = _spans(text, rule, order)
        spans = F.when(F.array_contains(held, rule.kind), spans) if rule.kind in indexed else spans
        found.append(F.coalesce(spans, F.array().cast(SPANS)))
    return flagged.withColumn(name, F.array_sort(F.concat(*found))).drop(held)


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; n_chars, if there, follows.

    Secrets that overlap share one mark.
    """
    name = free_name(docs, "secrets")
    columns, text = docs.columns, F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(so_far: Column, span: Column) -> Column:
        before = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        parts = F.concat(so_far["parts"], F.array(before, F.lit(mark)))
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= so_far["at"], parts).otherwise(so_far["parts"]).alias("parts"))

    hidden = F.aggregate(name, start, cut, lambda x: F.concat(
        F.array_join(x["parts"], ""), F.substring(text, x["at"] + 1, F.length(text))))
    out = find_secrets(docs, rules, name).withColumn("text", F.when(F.size(name) > 0, hidden).otherwise(text))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.when(F.size(name) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.select(*columns)

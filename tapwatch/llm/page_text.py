"""Main text of web pages, by a conditional random field over their text blocks.

A page is cut into leaf blocks: stretches of text between tags that begin a new
line.  Each has features from its ancestors (tags, and the words of their class
and id) and from its text.  A linear chain over the blocks, with weights for
features and for neighbours, says which sequence of main text and other text is
likeliest (Viterbi).  The weights are fitted to labelled pages: pages in which
elements of the main text carry the attribute ``data-main``.

Character references are decoded, white space in a block becomes one blank, and
blocks are joined by one blank.  Null and empty pages have an empty text.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = set("script style template noscript svg iframe object".split())
#: An open element of the same group ends where a new one begins.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}} | {f"h{n}": {"p"} for n in range(1, 7)}

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+)>|<[!?][^>]*>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]{2,}")


def blocks(html: str) -> Iterator[tuple[str, list[str], bool]]:
    """Text, features and label of each leaf block."""
    stack: list[tuple[str, frozenset[str], bool]] = []  # names, with words and label of all elements down to each
    depth: Counter[str] = Counter()
    parts, linked, in_link, at, number = [], 0, False, 0, 0

    def block() -> tuple[str, list[str], bool] | None:
        text = " ".join(unescape("".join(parts)).split())
        if not text:
            return None
        above = stack[-1][1] if stack else ()
        found = [f"in {word}" for word in sorted(above)] + [f"size {len(text).bit_length()}", f"links {min(4, 4 * linked // len(text))}"]
        found += [f"at {stack[-1][0]}" if stack else "at top", "stops" if text[-1] in ".!?:;\"”»…" else "runs on"]
        found += ["notice"] * ("©" in text or "cookie" in text.lower()) + ["first"] * (number == 0)
        return text, found, bool(stack) and stack[-1][2]

    while at < len(html):
        tag = TAG.search(html, at)
        text = html[at: tag.start() if tag else len(html)]
        parts.append(text)
        linked += len(text) * in_link
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if name == "a":
            in_link = not tag[1]
        if name in UNREAD and not tag[1]:
            end = re.compile(f"</{re.escape(name)}\\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name == "br":
            parts.append(" ")
        elif name and name not in INLINE:
            if found := block():
                number += 1
                yield found
            parts, linked = [], 0
            if tag[1]:
                while depth[name]:
                    closed = stack.pop()[0]
                    depth[closed] -= 1
                    if closed == name:
                        break
            elif name not in VOID:
                while stack and stack[-1][0] in CLOSES.get(name, ()):
                    depth[stack.pop()[0]] -= 1
                named = " ".join("".join(x) for x in NAMED.findall(tag[3])) if tag[3] else ""
                above, main = stack[-1][1:] if stack else (frozenset(), False)
                words = {name, *(f".{x}" for x in WORD.findall(named.lower()))}
                stack.append((name, above if words <= above else above | words, main or "data-main" in tag[3]))
                depth[name] += 1
    if found := block():
        yield found


class Chain:
    """A linear chain with two labels; weights speak for main text."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.moves = np.zeros((2, 2))

    def scores(self, features: list[list[str]]) -> np.ndarray:
        weight = self.weights.get
        return np.array([sum(weight(x, 0.0) for x in found) for found in features])

    def fit(self, pages: list[list[tuple[str, list[str], bool]]], rounds: int = 12, rate: float = 0.3) -> Chain:
        """Raise the likelihood of the labels, page by page, with steps that shrink for often-seen features."""
        steps: dict[str, float] = {}
        move_steps = np.full((2, 2), 1e-6)
        for _ in range(rounds):
            for page in pages:
                state = np.zeros((len(page), 2))
                state[:, 1] = self.scores([found for _, found, _ in page])
                before, after = np.zeros_like(state), np.zeros_like(state)
                before[0] = state[0]
                for t in range(1, len(page)):
                    before[t] = state[t] + np.logaddexp(*(before[t - 1, i] + self.moves[i] for i in (0, 1)))
                for t in range(len(page) - 2, -1, -1):
                    after[t] = np.logaddexp(*(self.moves[:, j] + state[t + 1, j] + after[t + 1, j] for j in (0, 1)))
                total = np.logaddexp(*before[-1])
                main = np.exp(before[:, 1] + after[:, 1] - total)
                labels = [int(label) for *_, label in page]
                for (_, found, _), label, chance in zip(page, labels, main.tolist(), strict=True):
                    slope = label - chance
                    for x in found:
                        steps[x] = steps.get(x, 1e-6) + slope * slope
                        self.weights[x] = self.weights.get(x, 0.0) * 0.9999 + rate * slope / math.sqrt(steps[x])
                slopes = np.zeros((2, 2))
                for t in range(1, len(page)):
                    slopes[labels[t - 1], labels[t]] += 1
                    slopes -= np.exp(before[t - 1][:, None] + self.moves + state[t] + after[t] - total)
                move_steps += slopes ** 2
                self.moves += rate * slopes / np.sqrt(move_steps)
        return self

    def decode(self, features: list[list[str]]) -> list[bool]:
        """The likeliest labels."""
        (stay, enter), (leave, go_on) = self.moves.tolist()
        other, main, back = 0.0, 0.0, []
        for score in self.scores(features).tolist():
            back.append((main + leave > other + stay, main + go_on > other + enter))
            other, main = max(other + stay, main + leave), score + max(other + enter, main + go_on)
        label, out = main > other, []
        for step in reversed(back):
            out.append(label)
            label = step[label]
        return out[::-1]


def page_text(html: str | None, chain: Chain) -> str:
    found = list(blocks(html or ""))
    labels = chain.decode([features for _, features, _ in found])
    return " ".join(text for (text, *_), main in zip(found, labels, strict=True) if main)


def labelled_pages(n: int = 400, seed: int = 1) -> Iterator[str]:
    """Made-up pages in many layouts, their main text marked, to fit a chain to."""
    draw = random.Random(seed)
    pick = draw.choice

    def words(low: int, high: int) -> str:
        return " ".join("".join(pick("bdfklmnprst") + pick("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(low, high)))

    def box(names: str, inside: str, tags: str = "div div div section") -> str:
        plain, _, named = names.partition("|")
        if plain and draw.random() < 0.5:
            return f"<{plain}>{inside}</{plain}>"
        tag = pick(tags.split())
        return f"<{tag} {pick(['class', 'id'])}='{pick(named.split())}'>{inside}</{tag}>"

    def links() -> str:
        return "<ul>" + "".join(f"<li><a href='/{i}'>{words(1, 3)}</a></li>" for i in range(draw.randint(2, 7))) + "</ul>"

    def paragraph() -> str:
        return f"<p>{words(1, 80)}{pick('.....!? ')}</p>"

    def aside() -> str:
        return pick([
            lambda: box("nav|nav menu navigation breadcrumbs topnav", links()),
            lambda: box("aside|sidebar related widget recommended links tags share social", pick([links, paragraph])()),
            lambda: box("|ad ads advert advertisement sponsored promo banner", pick([words(2, 25), paragraph()])),
            lambda: box("|cookie notice consent alert message gdpr popup newsletter subscribe", paragraph() + "<button>" + words(1, 2) + "</button>"),
            lambda: f"<form class='{pick(['search', 'login', 'signup', 'f'])}'><p>{words(1, 12)}</p><label>{words(1, 3)}</label><button>{words(1, 2)}</button></form>",
        ])()

    def main() -> str:
        marked = [f"<h1 data-main>{words(2, 12)}</h1>"]
        for _ in range(draw.randint(0, 12)):
            text = f"{words(1, 90)}{pick('......!?: ')}"
            marked.append(pick([f"<p data-main>{text}</p>"] * 8 + [
                f"<h2 data-main>{words(1, 8)}</h2>", f"<ul><li data-main>{text}</li><li data-main>{words(1, 9)}</li></ul>",
                f"<blockquote data-main>{text}</blockquote>", f"<pre data-main>{text}</pre>", f"<div data-main>{text}</div>",
                f"<table><tr><td data-main>{words(1, 4)}</td><td data-main>{words(1, 4)}</td></tr></table>", aside()]))
        return "".join(marked)

    for _ in range(n):
        top = [box("header|header top masthead site-header", f"<p>{words(1, 6)}</p>" + pick(["", links()])) for _ in range(draw.randint(0, 1))]
        comments = "".join(f"<div class='{pick(['comment', 'reply', 'c'])}'><p>{words(1, 3)}</p>{paragraph()}</div>" for _ in range(draw.randint(1, 5)))
        bottom = [box("|comments comment-list responses discussion replies", f"<h3>{words(1, 3)}</h3>{comments}")] * (draw.random() < 0.4)
        bottom += [aside() for _ in range(draw.randint(0, 2))]
        bottom.append(box("footer|footer copyright site-footer bottom legal", f"{pick(['&copy; ', ''])}{words(2, 30)}"))
        text = main()
        text = pick([f"<article>{text}</article>"] * 3 + [f"<main>{text}</main>", f"<main><article>{text}</article></main>", text] + [
            f"<div class='{x}'>{text}</div>" for x in ("content", "post", "entry", "article-body", "story", "text", "x")])
        yield (f"<html><head><title>{words(2, 9)}</title></head><body>{''.join(top)}{''.join(aside() for _ in range(draw.randint(0, 3)))}"
               f"{text}{''.join(bottom)}</body></html>")


def trained_chain(pages: Iterator[str] | None = None) -> Chain:
    """A chain fitted to labelled pages; by default to made-up ones in common layouts."""
    return Chain().fit([found for page in pages or labelled_pages() if (found := list(blocks(page)))])


def extract_text(pages: DataFrame, chain: Chain) -> DataFrame:
    """``(page_id, url, text)`` for each of ``pages(page_id, url, html)``."""
    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[page_text(html, chain) for html in batch["html"]])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(extracted, "page_id long, url string, text string")

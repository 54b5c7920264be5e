"""Personal data in texts: plain patterns, and a character-level LSTM with CRF transitions.

E-mail addresses, IP addresses, card and phone numbers in their usual forms are
found by patterns and checks.  A bidirectional LSTM, trained here from labelled
spans, adds forms that no pattern covers, such as national phone numbers.  It
reads every text whole, in overlapping windows; each character takes its scores from
the window in which it has most context on both sides.  The likeliest labels (Viterbi)
are then found over the whole text at once, so no window's edge can cut a span.  Stretches
in which no label could outweigh "outside" are passed over.

Spans from patterns always stay; others are added where they overlap none of
these.  Null and empty texts have no spans.  Places are in code points.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = 1 + 2 * len(KINDS)  # outside; first and later characters of each kind
#: Windows of labelled texts to learn from.
WIDTH, STEP = 64, 32
#: When texts are read, a window gives scores for ``READ`` characters, and reads ``EDGE`` more on both sides.
READ, EDGE = 448, 24
#: Characters that are passed over, or not, together.
BLOCK = 64
HIDDEN = 12
#: No kind has a shorter form (1.2.3.4), so shorter finds are dropped.
SHORTEST = 7
#: Each of these signs is read as itself; letters, digits and spaces by kind.
SIGNS = "@.+-()_%/:#,=&<>\"'|*!?;$"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            yield start, 0, free
        at = text.find("@", max(free, at + 1))


def luhn(digits: str) -> bool:
    doubled = [int(x) for x in digits[::-1]]
    return sum(x if i % 2 == 0 else x * 2 - 9 * (x > 4) for i, x in enumerate(doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Start, kind (its place in ``KINDS``) and end of all that the patterns find."""
    found = list(_emails(text))
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(x) < 4 and int(x) < 256 for x in (p.lstrip("0") or "0" for p in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return sorted(found)


def _codes() -> np.ndarray:
    table = np.full(0x3000, 4, dtype=np.uint8)
    for c in range(0x3000):
        char = chr(c)
        table[c] = (0 if char in "0123456789" else 1 if char in " \t\r" else 2 if char == "\n" else 3 if char.isupper()
                    else 4 if char.isalpha() else 6 + SIGNS.index(char) if char in SIGNS else 5)
    return table


CODES = _codes()
N_CODES = 7 + len(SIGNS)  # the last one stands beyond the text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Tagger:
    """A bidirectional LSTM whose outputs are joined by CRF transitions."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.weights = {f"{part} {way}": draw.normal(0, 0.2, shape).astype(np.float32) for way in ("on", "back") for part, shape in (
            ("code", (N_CODES, 4 * HIDDEN)), ("state", (HIDDEN, 4 * HIDDEN)))}
        self.weights |= {"out": draw.normal(0, 0.2, (2 * HIDDEN, LABELS)).astype(np.float32),
                         "bias": np.zeros(LABELS, np.float32), "moves": np.zeros((LABELS, LABELS), np.float32)}

    def _read(self, codes: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each character; ``codes`` has a row for each place and a column for each window."""
        given, w = self.weights[f"code {way}"][codes], self.weights[f"state {way}"]
        h = c = np.zeros((codes.shape[1], HIDDEN), np.float32)
        states, steps = np.zeros((len(codes), codes.shape[1], HIDDEN), np.float32), []
        for t in range(len(codes)):
            gates = given[t] + h @ w
            opened = _sigmoid(gates[:, : 3 * HIDDEN])
            i, f, o, g = opened[:, :HIDDEN], opened[:, HIDDEN: 2 * HIDDEN], opened[:, 2 * HIDDEN:], np.tanh(gates[:, 3 * HIDDEN:])
            before, c = (h, c), f * c + i * g
            top = np.tanh(c)
            states[t] = h = o * top
            steps.append((before, i, f, o, g, top))
        return states, steps

    def _learn(self, codes: np.ndarray, way: str, slopes: np.ndarray, steps: list, out: dict) -> None:
        w, dh, dc = self.weights[f"state {way}"], 0.0, 0.0
        for t in range(len(codes) - 1, -1, -1):
            (h, c), i, f, o, g, top = steps[t]
            dh = dh + slopes[t]
            dc = dc + dh * o * (1 - top * top)
            gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * top * o * (1 - o), dc * i * (1 - g * g)], axis=1)
            np.add.at(out[f"code {way}"], codes[t], gates)
            out[f"state {way}"] += h.T @ gates
            dh, dc = gates @ w.T, dc * f

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        on, on_steps = self._read(codes, "on")
        back, back_steps = self._read(codes[::-1], "back")
        states = np.concatenate([on, back[::-1]], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states, on_steps, back_steps

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.02) -> Tagger:
        """Follow the likelihood's slope with Adam; one row of ``codes`` and ``labels`` for each window."""
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        draw = np.random.default_rng(5)
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(codes), batch)
            x, y = codes[chosen].T, labels[chosen].T
            scores, states, on, back = self._scores(x)
            moves, columns = self.weights["moves"], np.arange(batch)
            ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
            ahead[0] = scores[0]
            for t in range(1, len(x)):
                ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
            for t in range(len(x) - 2, -1, -1):
                behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None], 2)
            total = _log_sum(ahead[-1], 1)
            slope = np.exp(ahead + behind - total[:, None])
            slope[np.arange(len(x))[:, None], columns, y] -= 1
            pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None] - total[:, None, None]).sum(axis=(0, 1))
            np.subtract.at(pairs, (y[:-1], y[1:]), 1)
            slope /= batch
            found = {k: np.zeros_like(v) for k, v in self.weights.items()}
            found |= {"moves": pairs / batch, "bias": slope.sum(axis=(0, 1)), "out": np.einsum("tbh,tbl->hl", states, slope)}
            inner = slope @ self.weights["out"].T
            self._learn(x, "on", inner[:, :, :HIDDEN], on, found)
            self._learn(x[::-1], "back", inner[::-1, :, HIDDEN:], back, found)
            for k, g in found.items():
                g = np.clip(g, -1, 1)
                mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g * g
                pace = rate * min(1, 3 * (1 - step / (steps + 1)))
                self.weights[k] = (self.weights[k] - pace * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return self

    def _one_way(self, codes: np.ndarray, way: str) -> np.ndarray:
        """One direction's part of the scores.  As ``_read``, but without what learning needs, and with windows last, which is much faster."""
        scale = np.repeat(np.array([-1, -1, -1, -2], np.float32), HIDDEN)  # tanh(x) is 2 / (1 + exp(-2x)) - 1
        given, w = (np.ascontiguousarray((self.weights[f"{part} {way}"] * scale).T) for part in ("code", "state"))
        out = np.ascontiguousarray((self.weights["out"][:HIDDEN] if way == "on" else self.weights["out"][HIDDEN:]).T)
        h = c = np.zeros((HIDDEN, codes.shape[1]), np.float32)
        scores = np.empty((len(codes), LABELS, codes.shape[1]), np.float32)
        for t in range(len(codes)):
            gates = w @ h
            gates += given.take(codes[t], axis=1, mode="clip")
            np.exp(gates, out=gates)
            gates += 1
            i, f, o, g = np.reciprocal(gates, out=gates).reshape(4, *h.shape)
            c = f * c + i * (2 * g - 1)
            h = o * (2 / (1 + np.exp(-2 * c)) - 1)
            np.matmul(out, h, out=scores[t])
        return scores

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Each label's score at each place (first axis) of each window (last axis); ``codes`` has a row for each window."""
        codes = np.ascontiguousarray(codes.T)
        with np.errstate(over="ignore"):
            scores = self._one_way(codes, "on")
            scores += self._one_way(codes[::-1], "back")[::-1]
        scores += self.weights["bias"][:, None]
        return scores

    def may_hold_labels(self, scores: np.ndarray) -> np.ndarray:
        """False for each block where no stretch of labels can outweigh being outside, even by its best scores and moves.

        A stretch that reaches over the block's edge doesn't pay here for its begin or end.
        """
        moves = self.weights["moves"]
        begin, go_on, end = (part.max() - moves[0, 0] for part in (moves[0, 1:], moves[1:, 1:], moves[1:, 0]))
        gains = scores[:, 1:].max(axis=1) - scores[:, 0]
        inside = np.full(gains.shape[1], -np.inf, np.float32)
        from_before, to_next = np.zeros((2, gains.shape[1]), np.float32)
        found = np.zeros(gains.shape[1], dtype=bool)
        for gain in gains:
            inside = np.maximum(begin, inside + go_on) + gain
            from_before += go_on + gain
            to_next = np.maximum(to_next, 0) + go_on + gain
            found |= (inside + end >= 0) | (from_before >= 0)
        return found | (to_next >= 0)

    def decode(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest labels of each stretch of scores (Viterbi), with nothing but "outside" around it."""
        longest = max(map(len, stretches))
        scores = np.full((longest + 1, LABELS, len(stretches)), -1e9, np.float32)
        scores[:, 0] = 0
        for i, own in enumerate(stretches):
            scores[: len(own), :, i] = own
        moves, back = self.weights["moves"], []
        best = scores[0] + moves[0][:, None]
        for t in range(1, len(scores)):
            ways = best[:, None] + moves[:, :, None]
            top, step = ways[0], np.zeros(ways.shape[1:], np.uint8)
            for before in range(1, LABELS):
                step[ways[before] > top] = before
                top = np.maximum(top, ways[before])
            back.append(step)
            best = top + scores[t]
        labels, columns = [best.argmax(axis=0)], np.arange(len(stretches))
        for step in reversed(back):
            labels.append(step[labels[-1], columns])
        found = np.stack(labels[::-1], axis=1)
        return [found[i, : len(own)] for i, own in enumerate(stretches)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def encode(text: str) -> np.ndarray:
    return CODES[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), len(CODES) - 1)]


def labelled_examples(n: int = 6000, seed: int = 2) -> Iterator[tuple[str, list[Span]]]:
    """Made-up texts of about a window with labelled personal data, and with numbers that are none."""
    draw = random.Random(seed)
    pick = draw.choice

    def digits(low: int, high: int | None = None) -> str:
        return "".join(pick("0123456789") for _ in range(draw.randint(low, high or low)))

    def word() -> str:
        text = "".join(pick("abcdefghiklmnoprstuvwäéñ") for _ in range(draw.randint(1, 9)))
        return (text.capitalize() if draw.random() < 0.2 else text) + pick([""] * 8 + [",", "."])

    def name() -> str:
        return pick("._-").join(word().strip(",.") for _ in range(pick([1, 1, 1, 1, 2, 3, 5, 6])))

    def card() -> str:
        start = digits(15)
        number = next(start + x for x in "0123456789" if luhn(start + x))
        return pick(["", "", "-", " "]).join(number[i: i + 4] for i in range(0, 16, 4))

    made = (
        lambda: f"{name()}{pick(['', '.', '_'])}{digits(0, 3)}{pick(['@', '@', ' @ ', '(at)', ' [at] '])}{pick(['mail', 'example', 'host'])}.{pick(['com', 'org', 'net', 'de'])}",
        lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4)),
        card,
        lambda: pick([f"+{digits(1, 2)} ({digits(3)}) {digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}", f"0{digits(3)} {digits(6, 7)}",
                      f"+{digits(2)} {digits(3)} {digits(7)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"0{digits(2)}/{digits(7, 8)}"]),
    )
    none = (lambda: digits(1, 6), lambda: f"{digits(4)}-{digits(2)}-{digits(2)}", lambda: f"{digits(1, 2)}.{digits(1, 2)}", lambda: f"${digits(1, 4)}.{digits(2)}",
            lambda: "".join(pick("0123456789abcdef") for _ in range(draw.randint(20, 40))), lambda: f"{digits(1, 2)}:{digits(2)}", lambda: f"v{digits(1)}.{digits(1)}.{digits(1)}",
            lambda: f"token = \"{''.join(pick('0123456789abcdef') for _ in range(40))}\"", lambda: digits(20, 40), lambda: pick([word().strip(",."), pick("abcx")]) * draw.randint(2, 40), lambda: f"{pick(SIGNS)}{word()}{pick(SIGNS)}")
    for _ in range(n):
        text, spans = " ".join(word() for _ in range(draw.randint(0, 7))), []
        for _ in range(draw.randint(1, 2)):
            text += pick([" ", " ", "\n", ": "]) if text else ""
            if draw.random() < 0.6:
                kind = draw.randrange(4)
                item = made[kind]()
                spans.append((len(text), kind, len(text) + len(item)))
            else:
                item = pick(none)()
            text += item + pick(["", "", ".", ","]) + " " + " ".join(word() for _ in range(draw.randint(0, 5)))
        yield text, spans


def trained_tagger(examples: Iterator[tuple[str, list[Span]]] | None = None) -> Tagger:
    """A tagger fitted to labelled texts; by default to made-up ones."""
    codes, labels = [], []
    for text, spans in examples or labelled_examples():
        own, marks = encode(text), np.zeros(len(text), dtype=np.int64)
        for start, kind, end in spans:
            marks[start], marks[start + 1: end] = 2 * kind + 1, 2 * kind + 2
        for at in range(0, max(1, len(own) - STEP), STEP):
            room = WIDTH - len(own[at: at + WIDTH])
            codes.append(np.pad(own[at: at + WIDTH], (0, room), constant_values=N_CODES - 1))
            labels.append(np.pad(marks[at: at + WIDTH], (0, room)))
    return Tagger().fit(np.array(codes), np.array(labels))


def learned_spans(texts: list[str], tagger: Tagger, at_once: int = 512) -> list[list[Span]]:
    """Spans of each text; equal texts are read once."""
    different = list(dict.fromkeys(texts))
    codes = [encode(text) for text in different]
    windows = [(min(READ, len(own) - start), i, start) for i, own in enumerate(codes) for start in range(0, len(own), READ)]
    windows.sort(reverse=True)  # those of a like length together
    held: list[tuple[int, int, np.ndarray]] = []
    for at in range(0, len(windows), at_once):
        part = windows[at: at + at_once]
        n_blocks = -(-part[0][0] // BLOCK)
        given = np.full((len(part), n_blocks * BLOCK + 2 * EDGE), N_CODES - 1, np.uint8)
        for row, (_, i, start) in enumerate(part):
            low = max(0, start - EDGE)
            own = codes[i][low: start - EDGE + given.shape[1]]
            given[row, low - start + EDGE:][: len(own)] = own
        scores = tagger.scores(given)[EDGE: -EDGE]
        for begin in range(0, n_blocks * BLOCK, BLOCK):
            block = scores[begin: begin + BLOCK]
            for row in np.flatnonzero(tagger.may_hold_labels(block)):
                length, i, start = part[row]
                if begin < length:
                    held.append((i, start + begin, block[: length - begin, :, row].copy()))
    held.sort(key=lambda x: x[:2])
    stretches: list[tuple[int, int, list[np.ndarray]]] = []
    for i, start, scores in held:
        if stretches and stretches[-1][0] == i and stretches[-1][1] + sum(map(len, stretches[-1][2])) == start:
            stretches[-1][2].append(scores)
        else:
            stretches.append((i, start, [scores]))
    found: list[list[Span]] = [[] for _ in different]
    joined = sorted(((i, start, np.concatenate(parts)) for i, start, parts in stretches), key=lambda x: len(x[2]))
    for part in _alike(joined, at_once * BLOCK):
        for (i, start, _), labels in zip(part, tagger.decode([scores for *_, scores in part]), strict=True):
            found[i] += [(start + a, kind, start + b) for a, kind, b in _spans(labels)]
    spans = dict(zip(different, map(sorted, found), strict=True))
    return [spans[text] for text in texts]


def _alike(stretches: list[tuple[int, int, np.ndarray]], room: int) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Stretches, sorted by length, in parts that take up about ``room`` characters when all are as long as the last."""
    part: list[tuple[int, int, np.ndarray]] = []
    for stretch in stretches:
        if part and (len(part) + 1) * len(stretch[2]) > room:
            yield part
            part = []
        part.append(stretch)
    if part:
        yield part


def _spans(labels: np.ndarray) -> list[Span]:
    spans: list[list[int]] = []
    for at in np.flatnonzero(labels).tolist():
        kind, later = divmod(int(labels[at]) - 1, 2)
        if later and spans and spans[-1][1:] == [kind, at]:
            spans[-1][2] = at + 1
        else:
            spans.append([at, kind, at + 1])
    return [(a, kind, b) for a, kind, b in spans if b - a >= SHORTEST]


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``(doc_id, spans)`` for each of ``docs(doc_id, text)``: kind, start, end and whether a pattern found it."""
    def tagged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            rows = []
            for text, learned in zip(texts, learned_spans(texts, tagger), strict=True):
                base = plain_spans(text)
                more = [x for x in learned if all(x[2] <= a or b <= x[0] for a, _, b in base)]
                spans = sorted([(*x, True) for x in base] + [(*x, False) for x in more])
                rows.append([{"kind": KINDS[kind], "start": a, "end": b, "plain": plain} for a, kind, b, plain in spans])
            yield batch[["doc_id"]].assign(spans=rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        tagged, "doc_id long, spans array<struct<kind:string,start:int,end:int,plain:boolean>>")

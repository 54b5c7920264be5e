"""Source divergence, packing and ranked search against plain versions, on small made-up rows."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tapwatch.llm import packing, ranked_search
from tapwatch.llm.divergence import shares, skyband, source_divergence
from tapwatch.llm.packing import best_fit, default_tokenizer, pack, sequences, token_pieces
from tapwatch.llm.ranked_search import ranked_documents

DOCS = "doc_id long, text string, lang string, source string, n long, value int, item string, length string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: null, empty, short and very long texts, repeated rows, and languages of one source."""
    draw = random.Random(6)
    words = ["Alpha", "beta", "GAMMA", "délta", "x1y", "straße", "eta's", "日本", "iota-kappa", "mu", "nu", "xi", "42"]
    made = [(None, "en", "a"), ("", "en", "b"), ("one", None, None), (" \n\t", "de", "a"), (" ".join(draw.choices(words, k=30_000)), "en", "a")]
    for i in range(180):
        source = draw.choice("aabc")
        own = words[:7] if source == "a" else words[4:]
        made.append((" ".join(draw.choices(own, k=draw.randrange(1, 60))), draw.choice(["en", "en", "fr"]), source))
    made += made[20:30]
    return [(i, text, lang, source, None, 7, "x", "y") for i, (text, lang, source) in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _divergence(rows, min_docs, top):
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    kept = {lang: [t for t, n in held[lang].items() if n >= min_docs] for lang, _ in groups}
    total = {lang: sum((counts[g] for g in groups if g[0] == lang), Counter()) for lang, _ in groups}

    def share(count, lang):
        whole = sum(count[t] for t in kept[lang]) + 5 * len(kept[lang])
        return {t: 1 + 10**9 * (count[t] + 5) // whole for t in kept[lang]}

    found = set()
    for lang, source in groups:
        own, all_of_it = share(counts[lang, source], lang), share(total[lang], lang)
        pairs = [(sum(abs(own[t] - other[t]) for t in own), name) for one, name in groups if one == lang and name != source
                 for other in [share(counts[lang, name], lang)]]
        above = [(own[t] - all_of_it[t], t) for t in own if counts[lang, source][t] and own[t] > all_of_it[t]]
        for part, values in (("pair", pairs), ("term", above)):
            for rank, (value, item) in enumerate(sorted(values, key=lambda x: (-x[0], x[1].encode())), 1):
                if part == "pair" or rank <= top:
                    found.add((lang, source, part, item, value, rank))
    return found


@pytest.mark.parametrize(("min_docs", "top"), [(30, 50), (1, 3), (500, 50)])
def test_sources_differ_as_counted_plainly(docs, rows, min_docs, top):
    got = [tuple(r) for r in source_divergence(docs, top, min_docs).collect()]
    expected = _divergence(rows, min_docs, top)
    assert len(got) == len(expected) and set(got) == expected


def test_no_sources(no_docs):
    assert source_divergence(no_docs).count() == 0


def test_skyband_keeps_what_few_others_beat():
    draw = np.random.default_rng(1)
    more, less, place = draw.integers(0, 30, 900), draw.integers(0, 30, 900), draw.permutation(900)
    beaten = ((more[:, None] >= more) & (less[:, None] <= less) & (place[:, None] < place)).sum(axis=0)
    assert (skyband(more, less, place, 5) == (beaten < 5)).all()


def test_shares_of_huge_counts():
    count, total = 9_000_000_000_000, 90_000_000_000_007
    assert shares(np.array([count]), np.array([total]), 3)[0] == 1 + 10**9 * (count + 5) // (total + 15)


def test_pieces_fill_sequences(docs, no_docs, rows, monkeypatch):
    monkeypatch.setattr(packing, "AT_ONCE", 40)  # several tasks, and rounds
    tokenizer = Tokenizer.from_file(default_tokenizer())
    got = pack(token_pieces(docs, default_tokenizer(), 512), 512).collect()
    pieces, places = defaultdict(dict), defaultdict(list)
    for r in got:
        pieces[r["doc_id"]][r["piece"]] = r
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = [pieces[doc_id][i] for i in range(len(pieces[doc_id]))]
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == ids
        assert [r["start"] for r in own] == list(range(0, len(ids), 512)) and all(r["length"] == 512 for r in own[:-1])
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    assert len(places) <= 1.03 * sum(r["length"] for r in got) / 512 + 1
    assert pack(token_pieces(no_docs, default_tokenizer())).count() == 0


def test_words_are_encoded_as_whole_texts(spark):
    # Texts made up for the test: odd spaces, marks after a space, names of special tokens.
    texts = ["It's  we'll\t\nDON'T\r\n42nd x y", "é ́a  z\x1cq", "a<|endoftext|>b", "İSTANBUL ΣΑΣ", "w" * 5000, "　日本語。 ok",
             "don't,we'll'' abc,def;é1a2 a\u0301b ab'\u0301 'Tis x'd"]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in token_pieces(table, default_tokenizer(), 1 << 20).collect()}
    assert got == {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}


def test_accented_words_need_only_the_model():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = ["façade größe mañana", "", "Été, ÜBER straße; ÿÀ×é señor's naïve. où"]  # made up for the test
    expected = [packing.pack_ids(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
    words = packing.WordIds(tokenizer)
    assert list(words.of_texts(text.encode() for text in texts)) == expected
    words = packing.WordIds(tokenizer)
    words.tokenizer = None  # the whole tokenizer takes several times as long for a word
    assert list(words.of_texts([texts[0].encode()])) == expected[:1]


def test_long_texts_are_taken_apart(monkeypatch):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = ["one two three", "a  b " * 9 + "word's", "x" * 50, "", "four", "five six"]
    monkeypatch.setattr(packing, "AT_A_TIME", 15)
    assert list(packing.WordIds(tokenizer).of_texts(text.encode() for text in texts)) == [
        packing.pack_ids(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]


def test_sequences_hold_the_ids(spark):
    table = spark.createDataFrame([(i, "word " * (i % 7)) for i in range(40)], "doc_id long, text string")
    packed = pack(token_pieces(table, default_tokenizer(), 16), 16)
    whole = {r["sequence_id"]: bytes(r["ids"]) for r in sequences(packed).collect()}
    for r in packed.collect():
        assert zlib.crc32(whole[r["sequence_id"]][4 * r["offset"]: 4 * (r["offset"] + r["length"])]) == zlib.crc32(r["ids"])


def test_best_fit_takes_the_fullest_bin():
    assert best_fit(np.array([5, 7, 3, 4, 1]), 10).tolist() == [1, 0, 0, 1, 1]


def _ranking(rows, items, top):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))

    own = {doc_id: Counter(terms(text)) for doc_id, text, *_ in rows}
    lengths = {i: sum(c.values()) for i, c in own.items()}
    n_docs, n_words = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    df = Counter(t for c in own.values() for t in c)
    found = set()
    for item_id, text in items:
        scores = []
        for doc_id, count in own.items():
            m = 75 + 25 * lengths[doc_id] * n_docs // n_words
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * m))
                                for t in terms(text)), doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1) if score}
    return found


@pytest.mark.parametrize("cells", [4_000_000, 300])
def test_search_ranks_as_scoring_everything(spark, docs, no_docs, rows, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "CELLS", cells)  # few: many blocks of items and of documents
    draw = random.Random(3)
    items = [(f"q{i}", " ".join(draw.choice(rows[40:])[1].split()[:12])) for i in range(60)]
    items += [("none", None), ("empty", ""), ("new", "nowhere"), ("long", rows[4][1])]
    table = spark.createDataFrame(items, "item_id string, text string")
    got = [tuple(r) for r in ranked_documents(docs, table).collect()]
    expected = _ranking(rows, items, 20)
    assert len(got) == len(expected) and set(got) == expected
    assert ranked_documents(no_docs, table).count() == 0
    assert ranked_documents(docs, table.limit(0)).count() == 0

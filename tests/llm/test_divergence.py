"""Distances of sources against a term-by-term version. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from claimfeatures.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value string"
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def expected(rows, least, top):
    """The distances as the sums over all terms say them."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    sources = defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().translate(LOWER))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    apart = lambda p, q: (p - q) * (p - q) // (p + q)
    for lang in sources:
        kept = sorted(t for t, n in documents[lang].items() if n >= least)
        prices = {}
        whole = sum((counts[lang, s] for s in sources[lang]), Counter())
        for name, found in [*((s, counts[lang, s]) for s in sources[lang]), (None, whole)]:
            total = sum(found[t] for t in kept)
            prices[name] = [1 + 10**9 * (found[t] + 2) // (total + 2 * len(kept)) for t in kept]
        for s in sources[lang]:
            pairs = [(o, sum(map(apart, prices[s], prices[o]))) for o in sources[lang] if o != s]
            terms = [
                (t.decode(), apart(p, q)) for t, p, q in zip(kept, prices[s], prices[None]) if counts[lang, s][t] and p > q
            ]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out |= {(lang, s, part, *item, rank) for rank, item in enumerate(items[:most], 1)}
    return out


@pytest.mark.parametrize("tile", [2048, 5])
def test_distances(spark, tile, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    monkeypatch.setattr(divergence, "TILE_COLUMNS", tile)
    draw = random.Random(4)
    words = [f"{a}{b}" for a in "abcdeÉé漢" for b in "xyzÀß"]
    rows = []
    for i in range(400):
        source = draw.choice(["web", "web", "web", "books", "news", "", None, "é"])
        weights = [1 / (1 + (j * (7 if source == "web" else 3)) % len(words)) for j in range(len(words))]
        text = " ".join(draw.choices(words, weights, k=draw.randint(0, 60)))
        rows.append((i, draw.choice([text, text.upper(), text]), draw.choice(["en", "fr", None]), source, "x"))
    rows += [(900, None, "en", "silent", "x"), (901, "12 !", "de", "one", "x"), (902, "rare", "de", "two", "x"), rows[0], rows[0]]
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows, 10, 10)


def test_an_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []

"""Finds and removes passages of benchmark items in training documents.

The normalised words of all items go into one generalised suffix automaton.
Each document's words stream through it, and the length of the longest match
ending at each word tells which item windows occur there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from claimfeatures.llm.words import LETTERS_AND_DIGITS, Words, counted, mix, slices, split_words

WINDOW_WORDS = 13
# A document is contaminated when hit words make up at least this part of it.
COVERAGE_LIMIT = 20
# Items are taken in blocks of about this many words: each block's automaton
# is what one task holds, however many items there are.
BLOCK_WORDS = 200_000
_PAIR_BITS = 20


class ItemAutomaton:
    """Generalised suffix automaton of word sequences.

    ``windows`` maps a state to the item windows that end there, as
    {window length: positions in ``ids``}.
    """

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW_WORDS):
        self.ids = [item_id for item_id, _ in items]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = min((min(window, len(words)) for _, words in items), default=window)
        for _, words in items:
            last = 0
            for word in words.tolist():
                last = self._extend(last, word)
        self.windows: dict[int, dict[int, set[int]]] = {}
        pairs = np.zeros(1 << _PAIR_BITS, bool)
        for number, (_, words) in enumerate(items):
            pairs[_pair_places(words)] = True
            size = min(window, len(words))
            state = 0
            for at, word in enumerate(words.tolist()):
                state = self.next[state][word]
                # The state of the last ``size`` words; it is where the next step starts.
                while state and self.length[self.link[state]] >= size:
                    state = self.link[state]
                if at + 1 >= size:
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(number)
        # The nearest state, from each one on, at which a window ends.
        self.exit = [0] * len(self.next)
        for state in np.argsort(self.length, kind="stable").tolist()[1:]:
            self.exit[state] = state if state in self.windows else self.exit[self.link[state]]
        self.pairs = pairs
        self.words = np.sort(np.concatenate([np.zeros(0, np.uint64), *[w for _, w in items]]))

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[new] = known if fits else self._split(last, known, word)
        return new

    def _split(self, last: int, known: int, word: int) -> int:
        copy = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, follows: dict[int, int], length: int, link: int) -> int:
        self.next.append(follows)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def scan(self, words: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """(first word, end, items) of each window in a run of words."""
        state = matched = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            end = self.exit[state]
            while end:
                for size, items in self.windows[end].items():
                    if size <= matched:
                        yield at + 1 - size, at + 1, items
                end = self.exit[self.link[end]]

    def runs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Runs of words that could hold a window: every two neighbours also
        stand together in an item (or every word in one, if an item is that
        short). The automaton needs to see nothing else."""
        names, cuts = words.names, np.zeros(0, np.int64)
        if self.shortest > 1:
            good = self.pairs[_pair_places(names)]
            inner = words.bounds[1:-1]
            good[inner[(inner > 0) & (inner < len(names))] - 1] = False
            least, more = self.shortest - 1, 1
        else:
            at = np.minimum(np.searchsorted(self.words, names), len(self.words) - 1)
            good, least, more = self.words[at] == names, 1, 0
            inner = counted(words.bounds[1:-1])[0]
            inner = inner[(inner > 0) & (inner < len(names))]
            cuts = inner[good[inner - 1] & good[inner]]
        change = np.diff(np.concatenate([[0], good.view(np.int8), [0]]))
        # A run also ends where its text does.
        starts = np.sort(np.concatenate([np.flatnonzero(change == 1), cuts]))
        ends = np.sort(np.concatenate([np.flatnonzero(change == -1), cuts]))
        long = ends - starts >= least
        return starts[long], ends[long] + more


def _pair_places(names: np.ndarray) -> np.ndarray:
    if len(names) < 2:
        return np.zeros(0, np.int64)
    pair = mix(names[:-1] * np.uint64(3) + names[1:])
    return (pair >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)


def automata(items: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> Iterator[ItemAutomaton]:
    """Automata over blocks of ``items`` (item_id, text). Items stream through
    the driver one block at a time; null and wordless items are left out."""
    block: list[tuple[str, np.ndarray]] = []
    held = 0
    for row in items.select(F.col("item_id").cast("string"), "text").filter("text is not null").toLocalIterator():
        words = split_words(pa.array([row[1]]), LETTERS_AND_DIGITS).names
        if held and held + len(words) > block_words:
            yield ItemAutomaton(block, window)
            block, held = [], 0
        if len(words):
            block.append((row[0] or "", words))
            held += len(words)
    if block:
        yield ItemAutomaton(block, window)


def _covered(spans: list[list[int]]) -> list[list[int]]:
    """Disjoint ascending spans with the same words."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _find(rows: DataFrame, automaton: ItemAutomaton) -> DataFrame:
    """Adds one block's hits to the columns n_words, spans and items."""
    shared = rows.sparkSession.sparkContext.broadcast(automaton)
    at = {c: i for i, c in enumerate(rows.columns)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            for low, high in slices(batch.column(at["text"])):
                part = batch.slice(low, high - low)
                words = split_words(part.column(at["text"]), LETTERS_AND_DIGITS)
                spans, items = part.column(at["spans"]).to_pylist(), part.column(at["items"]).to_pylist()
                starts, ends = found.runs(words)
                texts = np.searchsorted(words.bounds, starts, side="right") - 1
                for text, start, end in zip(texts.tolist(), starts.tolist(), ends.tolist()):
                    first = start - int(words.bounds[text])
                    seen = set(items[text])
                    for a, b, hit in found.scan(words.names[start:end].tolist()):
                        if spans[text] and a + first <= spans[text][-1][1] and a + first >= spans[text][-1][0]:
                            spans[text][-1][1] = max(spans[text][-1][1], b + first)
                        else:
                            spans[text].append([a + first, b + first])
                        seen.update(found.ids[i] for i in hit)
                    items[text] = sorted(seen)
                columns = list(part.columns)
                columns[at["n_words"]] = pa.array(np.diff(words.bounds), pa.int64())
                columns[at["spans"]] = pa.array(spans, part.schema.field(at["spans"]).type)
                columns[at["items"]] = pa.array(items, part.schema.field(at["items"]).type)
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    return rows.mapInArrow(scan, rows.schema)


def contamination(documents: DataFrame, items: DataFrame, cut: bool = False) -> DataFrame:
    """``documents`` with n_words, n_hit, items and contaminated.

    items: ascending ids, as text, of the benchmark items with a window in the
        document; an item without an id counts as the empty text. A window is 13 consecutive item words, or all words of a
        shorter item. A word inside any occurrence of a window is hit.
    contaminated: hit words are at least a twentieth of the document.
    cut: also remove the hit words, and what stands between them, from the
        ``text`` of contaminated documents.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased. A null text has no words. Other columns pass through, and
    those named like an added one are replaced; an empty table of items leaves
    every document clean.
    """
    added = ("n_words", "n_hit", "items", "contaminated", "spans")
    kept = [c for c in documents.columns if c not in added]
    rows = documents.select(
        *kept,
        F.lit(None).cast("long").alias("n_words"),
        F.array().cast("array<array<bigint>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    blocks = 0
    for automaton in automata(items):
        rows, blocks = _find(rows, automaton), blocks + 1
    if not blocks:
        rows = _find(rows, ItemAutomaton([]))
    text = kept.index("text")
    schema = StructType([
        *[documents.schema[c] for c in kept],
        StructField("n_words", LongType()), StructField("n_hit", LongType()),
        StructField("items", ArrayType(StringType())), StructField("contaminated", BooleanType()),
    ])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns[: len(kept)])
            words, spans, found = batch.columns[len(kept) :]
            spans = [_covered(s) for s in spans.to_pylist()]
            n_hit = [sum(b - a for a, b in s) for s in spans]
            over = [h > 0 and COVERAGE_LIMIT * h >= n for h, n in zip(n_hit, words.to_pylist())]
            if cut and any(over):
                texts = columns[text].to_pylist()
                for i in np.flatnonzero(over):
                    texts[i] = without_words(texts[i], spans[i])
                columns[text] = pa.array(texts, columns[text].type)
            columns += [words, pa.array(n_hit, pa.int64()), found, pa.array(over, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(judge, schema)


def without_words(text: str, spans: list[list[int]]) -> str:
    """``text`` without the words of the ascending ``spans``."""
    words = split_words(pa.array([text]), LETTERS_AND_DIGITS)
    raw, kept, at = text.encode(), [], 0
    for start, end in spans:
        kept.append(raw[at : words.starts[start]])
        at = words.ends[end - 1]
    return b"".join([*kept, raw[at:]]).decode()


def contamination_report(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Hit words and items of every document, the items as a digest."""
    return contamination(documents.select("doc_id", "text"), items).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )

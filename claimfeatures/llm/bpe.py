"""Byte-level BPE as a streaming transducer.

Text goes in part by part. The merge list itself tells how far later text can
reach back into the tokens of what was already read; a token beyond that reach
is final and leaves at once. So a text, or a single word, of any length is
encoded with the same small state. Ids turn back into text the same way.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

VOCABULARY_FILE = "byte_bpe_50k.json"
# Texts are fed in parts of this many characters.
PART_CHARS = 1 << 16
# A word longer than this is encoded while it is still being read.
LONG_WORD = 1 << 12
# Different words whose tokens a worker remembers.
REMEMBERED_WORDS = 1 << 19
_NEVER = 1 << 40

# Letters and digits that came with Unicode 17. The vocabulary's splitting rule
# is that of Unicode 16, where they are neither.
_UNICODE_17 = (
    r"\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F"
    r"\u209D-\u209F\uA7CE\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
_LETTER, _DIGIT = rf"[\p{{L}}--[{_UNICODE_17}]]", rf"[\p{{N}}--[{_UNICODE_17}]]"
_OTHER = rf"[[^\s\p{{L}}\p{{N}}]||[{_UNICODE_17}]]"
# Tokens never cross the border of two words.
_WORDS = regex.compile(rf" ?{_LETTER}++| ?{_DIGIT}++|'(?:[stmd]|re|ve|ll)| ?{_OTHER}++|\s+(?!\S)|\s+", regex.V1)
# The same for texts of Latin-1 characters, in which Unicode 17 plays no part.
_A, _1, _B = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xA0"
_LATIN_WORDS = re.compile(
    rf" ?[{_A}]++| ?[{_1}]++|'(?:[stmd]|re|ve|ll)| ?[^{_A}{_1}{_B}]++|[{_B}]+(?![^{_B}])|[{_B}]+"
)
# How a word goes on after one of its own characters.
_REST = [regex.compile(p, regex.V1) for p in (rf"{_LETTER}++", rf"{_DIGIT}++", rf"{_OTHER}++", r"\s*(?!\S)")]


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: printable
    ones for themselves, the others in order from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Tokens and merges of a byte-level BPE.

    tokens: bytes of each id. marks: ids of texts that are one token wherever
    they stand. ranks: place of each pair of ids in the merge list; made: the
    id that the merge at a place yields.
    """

    tokens: dict[int, bytes]
    marks: dict[str, int]
    ranks: dict[tuple[int, int], int]
    made: list[int]
    lookahead: int = field(init=False)

    def __post_init__(self):
        self.lookahead = sufficient_lookahead(self)
        self.words = _Words(self)
        self.bytes = [0] * 256
        for token, raw in self.tokens.items():
            if len(raw) == 1:
                self.bytes[raw[0]] = token

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        byte_of, ids = byte_characters(), content["model"]["vocab"]
        marks = {t["content"]: t["id"] for t in content["added_tokens"]}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        tokens = {i: bytes(byte_of[c] for c in t) for t, i in ids.items() if t not in marks}
        return cls(
            tokens | {i: t.encode() for t, i in marks.items()},
            marks,
            {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)},
            [ids[a + b] for a, b in merges],
        )


def sufficient_lookahead(vocabulary: Vocabulary) -> int:
    """Bytes after which later text cannot change a token any more.

    Later text changes what its last neighbour merges with. That moves the
    first difference back by the left part of this merge, and a later merge can
    move it on if its right part starts with that left part. The longest such
    chain of merges, each later in the list than the one before, is the bound.
    """
    reach: dict[int, int] = {}
    first_part: dict[int, int] = {}
    longest = 0
    for (left, right), rank in vocabulary.ranks.items():
        before, start = 0, right
        while start is not None:
            before = max(before, reach.get(start, 0))
            start = first_part.get(start)
        total = before + len(vocabulary.tokens[left])
        reach[left] = max(reach.get(left, 0), total)
        first_part[vocabulary.made[rank]] = left
        longest = max(longest, total)
    return longest


class _Words(dict):
    """Ids of words, as little-endian 32-bit numbers, found when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = packed(merged(word.encode(), self.vocabulary))
        return ids


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def words(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _WORDS.findall(text)
    return _LATIN_WORDS.findall(text)


def merged(raw: bytes, vocabulary: Vocabulary) -> list[int]:
    """Ids of ``raw``: the merge that comes first in the list is made first,
    and of equal ones the leftmost."""
    rank = vocabulary.ranks.get
    ids = [vocabulary.bytes[b] for b in raw]
    ranks = [rank(pair, _NEVER) for pair in zip(ids, ids[1:])]
    while ranks:
        lowest = min(ranks)
        if lowest == _NEVER:
            break
        at = ranks.index(lowest)
        ids[at : at + 2] = [vocabulary.made[lowest]]
        del ranks[at]
        if at:
            ranks[at - 1] = rank((ids[at - 1], ids[at]), _NEVER)
        if at < len(ranks):
            ranks[at] = rank((ids[at], ids[at + 1]), _NEVER)
    return ids


class Encoder:
    """Encodes texts that arrive in parts."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.windows: dict[bytes, tuple[bytes, int]] = {}
        self.marks = regex.compile("|".join(f"({regex.escape(m)})" for m in vocabulary.marks) or r"(?!)")
        # Later text can complete a mark, and so end a word two characters earlier.
        self.margin = max([1, *map(len, vocabulary.marks)]) + 1
        self._restart()

    def _restart(self) -> None:
        self.tail, self.rest, self.run = "", None, b""

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit numbers."""
        parts = range(0, max(len(text), 1), PART_CHARS)
        return b"".join([self.feed(text[at : at + PART_CHARS], at == parts[-1]) for at in parts])

    def feed(self, part: str, last: bool = False) -> bytes:
        """The ids that ``part`` makes final; after the last part, all that are left."""
        text, at, out = self.tail + part, 0, []
        for mark in self.marks.finditer(text):
            out += self._section(text[at : mark.start()], True)
            out.append(self.vocabulary.marks[mark[0]].to_bytes(4, "little"))
            at = mark.end()
        out += self._section(text[at:] if at else text, last)
        return b"".join(out)

    def _section(self, text: str, ends: bool) -> list[bytes]:
        """Encodes text between two marks and keeps its open end in ``tail``."""
        out: list[bytes] = []
        self.tail = ""
        if self.rest:
            final = len(text) if ends else max(0, len(text) - self.margin)
            found = self.rest.match(text)
            end = found.end() if found else 0
            if end > final or not ends and not final:
                self.tail = text[final:]
                return self._long(text[:final], False)
            self.rest = None
            out, text = self._long(text[:end], True), text[end:]
        found = words(text)
        if not ends:
            held = 0
            while found and held < self.margin:
                held += len(found.pop())
            self.tail = text[len(text) - held :]
        out += map(self.vocabulary.words.__getitem__, found)
        if len(self.tail) > LONG_WORD and _WORDS.match(self.tail).end() == len(self.tail):
            self.rest = next(p for p in _REST if p.fullmatch(self.tail[-1]))
            out += self._long(self.tail[: -self.margin], False)
            self.tail = self.tail[-self.margin :]
        return out

    def _long(self, part: str, ends: bool) -> list[bytes]:
        """Goes on with a long word: tokens leave once they are out of reach."""
        run, at, out = self.run + part.encode(), 0, []
        size = 2 * self.vocabulary.lookahead
        while len(run) - at > size:
            ids, n = self._window(run[at : at + size])
            out.append(ids)
            at += n
        self.run = run[at:]
        if ends:
            out.append(packed(merged(self.run, self.vocabulary)))
            self.run = b""
        return out

    def _window(self, raw: bytes) -> tuple[bytes, int]:
        """The final ids at the start of ``raw``, and how many bytes they take."""
        found = self.windows.get(raw)
        if not found:
            ids = merged(raw, self.vocabulary)
            ends = np.cumsum([len(self.vocabulary.tokens[i]) for i in ids])
            n = int(np.searchsorted(ends, len(raw) - self.vocabulary.lookahead, side="right"))
            if not n:
                raise ValueError("a token is longer than the lookahead")
            if len(self.windows) >= LONG_WORD:
                self.windows.clear()
            found = self.windows[raw] = packed(ids[:n]), int(ends[n - 1])
        return found


class Decoder:
    """Turns ids into text part by part; between parts it holds at most the
    first bytes of one character. Bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        self.token = vocabulary.tokens.__getitem__
        self.text = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes, last: bool = False) -> str:
        return self.text.decode(b"".join(map(self.token, np.frombuffer(ids, "<u4").tolist())), last)

    def decode(self, ids: bytes) -> str:
        parts = range(0, max(len(ids), 1), 4 * PART_CHARS)
        text = "".join([self.feed(ids[at : at + 4 * PART_CHARS], at == parts[-1]) for at in parts])
        self.text.reset()
        return text


def _with_column(df: DataFrame, name: str, kind, source: str, vocabulary: Vocabulary, coder) -> DataFrame:
    kept = df.select(*[c for c in df.columns if c != name])
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    at = kept.columns.index(source)
    schema = StructType([*kept.schema.fields, StructField(name, kind)])

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert, missing = coder(shared.value)
        for batch in batches:
            values = [convert(missing if v is None else v) for v in (x.as_py() for x in batch.column(at))]
            added = pa.array(values, pa.binary() if isinstance(kind, BinaryType) else pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, added], names=[*batch.schema.names, name])

    return kept.mapInArrow(change, schema)


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``documents`` with ``ids``: the tokens of ``text`` as little-endian
    unsigned 32-bit numbers.

    A null or empty text has no ids. Marks such as the end of a text are one
    token each, wherever they stand. Other columns pass through, and one named
    ``ids`` is replaced.
    """
    return _with_column(documents, "ids", BinaryType(), "text", vocabulary, lambda v: (Encoder(v).encode, ""))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``: the text of ``ids``; null ids give an
    empty text. Other columns pass through."""
    return _with_column(encoded, "decoded", StringType(), "ids", vocabulary, lambda v: (Decoder(v).decode, b""))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Number and digest of each document's ids, and the digest of the text
    that they give back."""
    encoded = encode(documents.select("doc_id", "text"), vocabulary).select("doc_id", "ids")
    return decode(encoded, vocabulary).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)

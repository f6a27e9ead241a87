"""Words of whole texts as 64-bit names, computed on Arrow columns with numpy.

Operators that compare word sequences run inside ``mapInArrow``. They need the
words of a few thousand texts at once, as numbers rather than as Python
strings. A word's name is a polynomial hash of its bytes, so every task on
every executor gives equal words equal names without any exchange.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are taken in slices of about this many bytes, which bounds the memory
# of the arrays below; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_table(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """Value of each byte inside a word; 0 marks bytes that end a word."""
    table = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


BLANKS = bytes([0x20, *range(0x09, 0x0E)])
BLANK_SEPARATED = byte_table(BLANKS)
BLANK_SEPARATED_FOLDED = byte_table(BLANKS, fold_case=True)
# Lower-cased letters, digits and everything outside ASCII form words.
LETTERS_AND_DIGITS = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit names (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for key, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


@dataclass
class Words:
    """Words of consecutive texts. Text ``i`` has the words
    ``bounds[i]:bounds[i + 1]``; ``starts`` and ``ends`` are byte positions in
    ``data``, where text ``i`` takes ``offsets[i]:offsets[i + 1]``."""

    names: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``size`` bytes each."""
    n = len(texts)
    if not n:
        return
    offsets = text_buffers(texts)[1]
    low = 0
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1
        high = min(n, max(high, low + 1))
        yield low, high
        low = high


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column, without a copy. A null
    text has no bytes."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def split_words(texts: pa.Array, table: np.ndarray = BLANK_SEPARATED) -> Words:
    """Words of every text, by the byte classes of ``table``."""
    data, offsets = text_buffers(texts)
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    n = len(data)
    values = table[data]
    inside = np.zeros(n + 2, np.int8)
    inside[1:-1] = values != 0
    change = np.diff(inside)
    starts_here, ends_here = change[:-1] == 1, change[1:] == -1
    # A text's end also ends its last word.
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    both = cuts[(inside[cuts + 1] == 1) & (inside[cuts] == 1)]
    starts_here[both] = True
    ends_here[both - 1] = True
    starts = np.flatnonzero(starts_here)
    ends = np.flatnonzero(ends_here) + 1
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    names = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(names, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def sequence_names(names: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, seed: int = 0) -> np.ndarray:
    """Name of the word sequence ``starts[i]:starts[i] + lengths[i]`` for each i."""
    up, down = powers(len(names) + 1)
    sums = np.zeros(len(names) + 1, np.uint64)
    keyed = mix(names + np.uint64(seed)) if seed else names
    np.cumsum(keyed * up[: len(names)], out=sums[1:])
    return mix((sums[starts + lengths] - sums[starts]) * down[starts])


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of all runs of ``n`` words, text after text, and the bounds of each
    text's part. A shorter text is one shingle of all its words, and a text
    without words has none."""
    sizes = np.diff(words.bounds)
    count = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    bounds = np.concatenate([[0], np.cumsum(count)])
    starts = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], count)
    return sequence_names(words.names, starts, np.repeat(np.minimum(sizes, n), count)), bounds


def counted(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names in ascending order and how often each occurs."""
    ordered = np.sort(names)
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1]]))
    return ordered[first], np.diff(np.append(first, len(ordered)))

"""Packs tokenized documents into sequences of equal length and similar cost.

Attention makes a document's cost grow with its length and the square of its
length. Documents are taken in descending length, and each goes to the
sequence with the lowest cost so far that still has room for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfeatures.llm import bpe
from claimfeatures.llm.words import slices

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
# Cost of n tokens: LINEAR_COST * n + n * n.
LINEAR_COST = 4096
# Documents packed together. It bounds a task's memory; sequences never mix
# documents of different batches, which leaves at most one sequence of padding a batch.
BATCH_DOCUMENTS = 4096

# Longer texts are encoded as a stream: the tokenizer below needs stack for
# every character of a run of blanks.
LONG_TEXT = 1 << 18

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer(vocabulary: bpe.Vocabulary) -> Callable[[str], np.ndarray]:
    """Function from a text of any length to its ids."""
    import tiktoken

    marks = set(vocabulary.marks.values())
    ranks = {token: i for i, token in vocabulary.tokens.items() if i not in marks}
    short = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=vocabulary.marks)
    long = bpe.Encoder(vocabulary)

    def ids(text: str) -> np.ndarray:
        if len(text) > LONG_TEXT:
            return np.frombuffer(long.encode(text), "<u4")
        return np.array(short.encode(text, allowed_special="all"), "<u4")

    return ids


def assign(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int]]:
    """Pieces (document, start, length, sequence) of documents shorter than a sequence.

    There are as many sequences as the tokens need. A document that no
    sequence has room for as a whole is cut to fill those with the lowest cost.
    """
    count = -(-int(lengths.sum()) // capacity)
    cost, room = np.zeros(count), np.full(count, capacity)
    pieces = []
    for document in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[document])
        while left:
            fits = room >= left
            if not fits.any():
                fits = room > 0
            target = int(np.argmin(np.where(fits, cost, np.inf)))
            n = min(left, int(room[target]))
            pieces.append((document, start, n, target))
            cost[target] += LINEAR_COST * n + n * n
            room[target] -= n
            start, left = start + n, left - n
    return pieces


class _Packer:
    """Holds the ends of documents until a batch of them can be packed."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: list[tuple] = []
        self.rows: list[tuple] = []

    def add(self, key, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self.rows.append((key, start, self.capacity, ids[start : start + self.capacity].tobytes(), len(ids), self.sequence, 0))
            self.sequence += 1
        if len(ids) > whole:
            self.waiting.append((key, whole, ids[whole:], len(ids)))
        if len(self.waiting) >= BATCH_DOCUMENTS:
            self.pack()

    def pack(self) -> None:
        if not self.waiting:
            return
        pieces = assign(np.array([len(w[2]) for w in self.waiting]), self.capacity)
        filled: dict[int, int] = {}
        for document, start, n, target in pieces:
            key, before, ids, total = self.waiting[document]
            offset = filled.get(target, 0)
            self.rows.append((key, before + start, n, ids[start : start + n].tobytes(), total, self.sequence + target, offset))
            filled[target] = offset + n
        self.sequence += len(filled)
        self.waiting = []

    def take(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        if self.rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*self.rows), schema.types)], schema=schema)
            self.rows = []


def pack(documents: DataFrame, vocabulary: bpe.Vocabulary, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents, placed in sequences of ``capacity`` tokens.

    documents: ``doc_id`` and ``text``; a null text is empty. Every text is
        tokenized whole and ended by token 0.
    Returns doc_id, start, length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset, one row per piece. Each partition is
    packed as it is read: nothing is shuffled, and repeated rows are packed
    each on their own.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(shared.value)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for low, high in slices(batch.column(1)):
                part = batch.slice(low, high - low)
                for key, text in zip(part.column(0).to_pylist(), part.column(1)):
                    packer.add(key, np.append(encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT)))
                yield from packer.take(schema)
        packer.pack()
        yield from packer.take(schema)

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(
        place, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packing_list(documents: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Where each piece lies, with a checksum in place of its ids."""
    return pack(documents, vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

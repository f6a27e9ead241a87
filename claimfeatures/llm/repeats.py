"""Removes long passages that an earlier document already has.

Recompression finds them. In rounds, runs of one word and then pairs of
neighbouring symbols get new names that depend on nothing but their content,
so every task names equal text alike and equal passages have equal symbols
inside, up to a few words at their ends. Each window of 50 words picks one
such symbol as its anchor. Spark compares what stands around equal anchors
across all documents and so finds every repeated window, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimfeatures.llm.words import Words, counted, mix, sequence_names, slices, split_words
from claimfeatures.sources.tables import checkpointed

WINDOW_WORDS = 50
# Longest run of one word that becomes a symbol, and the most words a symbol
# may span after each round of pairs.
LONGEST_RUN = 2
PAIR_SPANS = (4, 6)
# Words on each side that decide how a symbol is formed: a run needs its
# neighbours, and each round of pairs needs one symbol of the round before.
CONTEXT = LONGEST_RUN + LONGEST_RUN + sum(PAIR_SPANS[:-1])
CORE_WORDS = 2 * CONTEXT + PAIR_SPANS[-1]

# Stands for a missing id, which counts as the last one.
NO_ID = (1 << 63) - 1

BLOCKS = "core long, block long, doc_id long, text_name long, first int, windows int"


def symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the symbols after all rounds."""
    names, n = words.names, len(words.names)
    text = words.text_of_word
    same = np.zeros(n + 1, bool)
    same[1:-1] = (names[1:] == names[:-1]) & (text[1:] == text[:-1])
    # Starts of runs of exactly two words; longer runs stay as they are.
    double = ~same[:-1] & same[1:]
    double[:-1] &= ~same[2:]
    names, starts, spans = _join(names, np.arange(n), np.ones(n, np.int64), double, 0)
    for number, longest in enumerate(PAIR_SPANS, 1):
        side = (mix(names + np.uint64(number)) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(names), bool)
        pair[:-1] = side[:-1] & ~side[1:] & (text[starts[:-1]] == text[starts[1:]]) & (spans[:-1] + spans[1:] <= longest)
        names, starts, spans = _join(names, starts, spans, pair, number)
    return names, starts


def _join(names, starts, spans, first, number):
    """Joins each symbol marked in ``first`` with the next one."""
    at = np.flatnonzero(first)
    names, spans = names.copy(), spans.copy()
    names[at] = mix(names[at] * np.uint64(2 * number + 3) + mix(names[at + 1]))
    spans[at] += spans[at + 1]
    kept = np.ones(len(names), bool)
    kept[at + 1] = False
    return names[kept], starts[kept], spans[kept]


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows and the word at which each one's anchor
    starts: the symbol with the smallest name among those whose form the
    window alone decides."""
    n = len(words.names)
    sizes = np.diff(words.bounds)
    count = np.maximum(0, sizes - WINDOW_WORDS + 1)
    windows = np.arange(count.sum()) + np.repeat(words.bounds[:-1] - (np.cumsum(count) - count), count)
    if not len(windows):
        return windows, windows
    names, starts = symbols(words)
    places = np.uint64((1 << n.bit_length()) - 1)
    keys = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    keys[starts] = (names & ~places) | starts.astype(np.uint64)
    choice = WINDOW_WORDS - 2 * CONTEXT - PAIR_SPANS[-1] + 1
    reach = 1
    while 2 * reach <= choice:
        keys, reach = np.minimum(keys[: len(keys) - reach], keys[reach:]), 2 * reach
    rest = choice - reach
    if rest:
        keys = np.minimum(keys[: len(keys) - rest], keys[rest:])
    return windows, (keys[windows + CONTEXT] & places).astype(np.int64)


def window_blocks(documents: DataFrame) -> DataFrame:
    """Blocks of consecutive windows with one anchor. ``core`` names the words
    that all windows of any such block share, ``block`` all words of the block."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(2)):
                words = split_words(batch.column(2).slice(low, high - low))
                windows, anchor = anchors(words)
                if not len(windows):
                    continue
                begins = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1])]))
                first, at = windows[begins], anchor[begins]
                count = np.diff(np.append(begins, len(windows)))
                core = sequence_names(words.names, at - CONTEXT, CORE_WORDS)
                block = sequence_names(words.names, first, count + WINDOW_WORDS - 1, seed=1) + (at - first).astype(np.uint64)
                text = np.searchsorted(words.bounds, first, side="right") - 1
                owner = pa.array(text + low)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(core.view(np.int64)), pa.array(block.view(np.int64)),
                        batch.column(0).take(owner), batch.column(1).take(owner),
                        pa.array((first - words.bounds[text]).astype(np.int32)), pa.array(count.astype(np.int32)),
                    ],
                    names=["core", "block", "doc_id", "text_name", "first", "windows"],
                )

    return documents.mapInArrow(find, BLOCKS)


def window_names(blocks: DataFrame) -> DataFrame:
    """Two independent names for each window of the listed blocks of a text."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(2)):
                part = batch.slice(low, high - low)
                words = split_words(part.column(2))
                text, at = [], []
                for i, (first, windows) in enumerate(zip(part.column(3).to_pylist(), part.column(4).to_pylist())):
                    own = counted(np.concatenate([np.arange(f, f + n) for f, n in zip(first, windows)]))[0]
                    at.append(own)
                    text.append(np.full(len(own), i))
                text, at = np.concatenate(text), np.concatenate(at)
                starts = at + words.bounds[text]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(sequence_names(words.names, starts, WINDOW_WORDS).view(np.int64)),
                        pa.array(sequence_names(words.names, starts, WINDOW_WORDS, seed=1).view(np.int64)),
                        part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)), pa.array(at.astype(np.int32)),
                    ],
                    names=["one", "two", "doc_id", "text_name", "first"],
                )

    return blocks.mapInArrow(name, "one long, two long, doc_id long, text_name long, first int")


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(doc_id, text_name, first, windows): runs of windows that a document
    with a smaller doc_id has too.

    texts: doc_id, text_name (a hash of the text), text and any other columns.
    The others change nothing; they let a caller who joins the same table again
    use its one shuffle.
    """
    key = ["doc_id", "text_name", "text"]
    others = [c for c in texts.columns if c not in key]
    found = window_blocks(texts.select(*key))
    distinct = found.groupBy("core", "block").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    # Counting by both ends lets Spark use one shuffle of the blocks for both tables.
    varied = F.count(F.when(F.col("latest") >= F.col("earliest"), 1)) > 1
    cores = distinct.groupBy("core").agg(varied.alias("varied")).filter("varied")
    # Of all blocks, few stand in two documents or share their core with another block.
    telling = distinct.join(cores, "core", "left").filter("latest > earliest or varied")
    seen = checkpointed(
        found.join(telling.select("core", "block", "earliest"), ["core", "block"])
        .withColumn("whole", F.col("doc_id") > F.col("earliest"))
        .select("doc_id", "text_name", "first", "windows", "whole")
    )
    # A block's earliest document stands for it when single windows are compared.
    listed = (
        seen.filter("not whole")
        .groupBy("doc_id", "text_name")
        .agg(F.collect_list(F.struct("first", "windows")).alias("blocks"))
        .join(texts, ["doc_id", "text_name"])
    )
    single = window_names(listed.select(*key, "blocks.first", "blocks.windows", *others))
    earliest = single.groupBy("one", "two").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    edges = single.join(earliest.filter("latest > earliest"), ["one", "two"]).filter("doc_id > earliest")
    whole = seen.filter("whole").select("doc_id", "text_name", "first", "windows")
    return whole.union(edges.select("doc_id", "text_name", "first", F.lit(1)))


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with n_words, n_removed and kept_text.

    A word is removed when a window of 50 consecutive words around it also
    starts in a document with a smaller doc_id. Windows are judged on the
    texts as given, so a passage goes from all documents but the first.
    kept_text holds the other words, joined by single blanks.

    Words are what ASCII blanks separate. A null text has no words. Rows
    without a doc_id count as the last document. Repeated rows of one doc_id
    are not compared with each other. Other columns pass through, and those
    named like an added one are replaced.
    """
    added = ("n_words", "n_removed", "kept_text")
    names = [c for c in documents.columns if c not in added]
    # The id travels as the key alone and all joins take the same columns, so
    # that the texts are shuffled once. Names of our own clash with none.
    held = {c: c if c == "text" else f"_column{i}" for i, c in enumerate(names) if c != "doc_id"}
    keyed = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_order"),
        F.xxhash64("text").alias("_name"),
        *[F.col(f"`{c}`").alias(own) for c, own in held.items()],
    )
    texts = keyed.select(F.col("_order").alias("doc_id"), F.col("_name").alias("text_name"), *held.values())
    runs = (
        repeated_windows(texts)
        .groupBy(F.col("doc_id").alias("_order"), F.col("text_name").alias("_name"))
        .agg(F.collect_list(F.struct("first", "windows")).alias("_runs"))
    )
    doc_id = F.when(F.col("_order") != NO_ID, F.col("_order")).cast(documents.schema["doc_id"].dataType).alias("doc_id")
    columns = [doc_id if c == "doc_id" else F.col(held[c]).alias(c) for c in names]
    kept = keyed.select(*columns)
    listed = keyed.join(runs, ["_order", "_name"], "left").select(
        *columns, F.col("_runs.first").alias("_first"), F.col("_runs.windows").alias("_windows")
    )
    text = kept.columns.index("text")
    schema = StructType([
        *kept.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(text)):
                part = batch.slice(low, high - low)
                *columns, first, windows = part.columns
                counts, removed, texts = [], [], []
                for value, starts, sizes in zip(columns[text], first, windows):
                    words = (value.as_py() or "").encode().split()
                    counts.append(len(words))
                    if starts.is_valid:
                        change = np.zeros(len(words) + 1, np.int64)
                        at = starts.values.to_numpy()
                        np.add.at(change, at, 1)
                        np.add.at(change, at + sizes.values.to_numpy() + WINDOW_WORDS - 1, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    removed.append(counts[-1] - len(words))
                    texts.append(b" ".join(words))
                new = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, *new], names=schema.names)

    return listed.mapInArrow(cut, schema)


def repeat_report(documents: DataFrame) -> DataFrame:
    """Removed words of every document, and a digest of what is left."""
    return without_repeats(documents.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )

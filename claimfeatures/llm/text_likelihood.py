"""Likelihood of whole texts under a recurrent language model.

The model's softmax is factored by word class. The network predicts the class
of the next word, and the word counts of the training texts give its
probability within the class. Frequent words are classes of their own; the
others are classed by their last letters.

The counts cover all training texts and stay in a Spark table. Tasks hold the
most frequent words only; all others meet their counts in a join.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfeatures.llm.language_id import held_out
from claimfeatures.llm.recurrent_model import RecurrentModel
from claimfeatures.llm.words import BLANK_SEPARATED_FOLDED, counted, slices, split_words
from claimfeatures.sources.tables import checkpointed

# Most words whose counts the driver and each task hold; the others are joined.
HELD_WORDS = 1 << 18
# Frequent words with a class of their own, the end of a text included.
OWN_CLASSES = 64
# The network learns from this many of the training texts first, then from all,
# in smaller steps.
FIRST_TEXTS = 1000
FIRST_RATE, RATE = 0.01, 0.003
# Tokens scored side by side, which bounds a task's memory.
SCORED_TOKENS = 1 << 22
SMOOTHING = 0.1

END = np.uint64(1)
_LETTERS = np.zeros(256, np.int64)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(1, 27)
_LETTERS[48:58], _LETTERS[128:] = 27, 28
ENDINGS = 2 * 29


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names and endings of the words of each text, each followed by an end,
    and the texts' bounds."""
    words = split_words(texts, BLANK_SEPARATED_FOLDED)
    last = _LETTERS[words.data[words.ends - 1]]
    before = _LETTERS[words.data[np.maximum(words.ends - 2, words.starts)]]
    ending = np.where(last > 0, last, 29 + before)
    return np.insert(words.names, words.bounds[1:], END), np.insert(ending, words.bounds[1:], 0), words.bounds + np.arange(len(words.bounds))


def word_counts(texts: DataFrame) -> DataFrame:
    """(name, ending, n) of every token of ``texts``; tasks add up their own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            for low, high in slices(batch.column(0)):
                names, endings, _ = tokens(batch.column(0).slice(low, high - low))
                held.append((names, endings, np.ones(len(names), np.int64)))
                size += len(names)
                if size > SCORED_TOKENS:
                    held = [_added(held)]
                    size = len(held[0][0])
                    if size > SCORED_TOKENS // 2:
                        yield _rows(held.pop())
                        size = 0
        if held:
            yield _rows(_added(held))

    found = texts.select("text").mapInArrow(count, "name long, ending int, n long")
    return found.groupBy("name").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _added(parts):
    names, endings, n = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(names)
    names = names[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(names)), bool), names[1:] != names[:-1]]))
    return names[first], endings[order][first], np.add.reduceat(n[order], first) if len(first) else n


def _rows(counts) -> pa.RecordBatch:
    names, endings, n = counts
    return pa.RecordBatch.from_arrays(
        [pa.array(names.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(n)], names=["name", "ending", "n"]
    )


class Vocabulary:
    """Counts of the most frequent words, and the classes of all words."""

    def __init__(self, counts: DataFrame):
        # Counts fall into at most 63 powers of two; the table takes whole ones from the top.
        power = F.floor(F.log2("n")).cast("int")
        least, room = 0, HELD_WORDS
        for row in counts.groupBy(power.alias("power")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("power")).collect():
            room -= row["words"]
            if room < 0:
                least = 2 ** (row["power"] + 1)
                break
        table = counts.filter((F.col("n") >= least) | (F.col("name") == int(END))).toPandas()
        table = table.assign(name=table["name"].to_numpy(np.int64).view(np.uint64)).sort_values("name")
        self.names, self.n = table["name"].to_numpy(), table["n"].to_numpy()
        totals = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
        self.tokens, self.words = sum(r["n"] for r in totals), sum(r["words"] for r in totals)
        mass = np.full(OWN_CLASSES + ENDINGS, SMOOTHING)
        for row in totals:
            mass[OWN_CLASSES + row["ending"]] += row["n"] + SMOOTHING * row["words"]
        own = np.lexsort((self.names, -self.n, self.names != END))[:OWN_CLASSES]
        self.own = np.full(len(self.names) + 1, -1)
        self.own[own] = np.arange(len(own))
        mass[: len(own)] = self.n[own] + SMOOTHING
        np.subtract.at(mass, OWN_CLASSES + table["ending"].to_numpy()[own], self.n[own] + SMOOTHING)
        self.log_mass = np.log10(np.maximum(mass, SMOOTHING))

    def find(self, names: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of tokens (0 where a word is not held) and their classes."""
        if not len(self.names):
            return np.zeros(len(names), np.int64), (OWN_CLASSES + endings).astype(np.uint8)
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        known = self.names[at] == names
        own = np.where(known, self.own[at], -1)
        return np.where(known, self.n[at], 0), np.where(own >= 0, own, OWN_CLASSES + endings).astype(np.uint8)


def learn(texts: DataFrame, vocabulary: Vocabulary) -> RecurrentModel:
    """A network trained on all ``texts``.

    FIRST_TEXTS of them, chosen by a hash of their ids, give the weights that
    all tasks start from. Each task then learns from all texts of its
    partition, and the weights are averaged by the tokens they were learnt from.
    """
    first = texts.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST_TEXTS).coalesce(1)
    return _averaged(texts, vocabulary, _averaged(first, vocabulary, RecurrentModel(OWN_CLASSES + ENDINGS), FIRST_RATE), RATE)


def _averaged(texts: DataFrame, vocabulary: Vocabulary, start: RecurrentModel, rate: float) -> RecurrentModel:
    """The mean of the networks that the partitions of ``texts`` make of ``start``."""
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, start))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = shared.value
        # Tasks of one worker share what was broadcast.
        model = copy.deepcopy(model)
        classes, sizes, size, learnt = [], [], 0, 0

        def take() -> None:
            nonlocal classes, sizes, size, learnt
            bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            # More texts side by side take less time, but few texts then give few steps.
            model.learn(np.concatenate(classes), bounds, lanes=min(256, max(64, len(bounds) // 32)), rate=rate)
            classes, sizes, size, learnt = [], [], 0, learnt + size

        for batch in batches:
            for low, high in slices(batch.column(0)):
                names, endings, bounds = tokens(batch.column(0).slice(low, high - low))
                classes.append(words.find(names, endings)[1])
                sizes.append(np.diff(bounds))
                size += len(names)
                if size > SCORED_TOKENS:
                    take()
        if size:
            take()
        if learnt:
            flat = np.concatenate([w.ravel() for w in model.weights.values()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat))), pa.array(flat * learnt), pa.array(np.full(len(flat), learnt))], names=["place", "value", "n"]
            )

    found = texts.select("text").mapInArrow(train, "place long, value double, n long")
    means = found.groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value")).toPandas().sort_values("place")["value"].to_numpy()
    model = copy.deepcopy(start)
    if len(means):
        ends = np.cumsum([w.size for w in model.weights.values()])[:-1]
        for (key, old), new in zip(start.weights.items(), np.split(means.astype(np.float32), ends)):
            model.weights[key] = new.reshape(old.shape)
    return model


def _partly_scored(documents: DataFrame, vocabulary: Vocabulary, model: RecurrentModel) -> DataFrame:
    """Scores without the words that tasks do not hold; those are listed."""
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, model))
    schema = pa.schema([
        ("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
        ("log_counts", pa.float64()), ("log_classes", pa.float64()), ("names", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
    ])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, network = shared.value
        row = TaskContext.get().partitionId() << 36
        waiting, size = [], 0

        def finished() -> pa.RecordBatch:
            nonlocal row, waiting, size
            lengths = np.concatenate([w[1] for w in waiting])
            likelihood = network.score(np.concatenate([w[0] for w in waiting]), np.concatenate([[0], np.cumsum(lengths)]))
            ids, known, logs, mass, names, times = (sum((w[i] for w in waiting), []) for i in range(2, 8))
            classes = likelihood / np.log(10) - np.array(mass)
            rows = np.arange(row, row + len(ids))
            row, waiting, size = row + len(ids), [], 0
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip([rows, ids, lengths, known, logs, classes, names, times], schema.types)], schema=schema
            )

        for batch in batches:
            for low, high in slices(batch.column(1)):
                names, endings, bounds = tokens(batch.column(1).slice(low, high - low))
                n, classes = words.find(names, endings)
                known = np.add.reduceat(n > 0, bounds[:-1], dtype=np.int64).tolist()
                logs = np.add.reduceat(np.where(n > 0, np.log10(n + SMOOTHING), 0), bounds[:-1]).tolist()
                mass = np.add.reduceat(words.log_mass[classes], bounds[:-1]).tolist()
                rest = [counted(names[a:b][n[a:b] == 0]) for a, b in zip(bounds[:-1], bounds[1:])]
                ids = batch.column(0).slice(low, high - low).to_pylist()
                waiting.append((classes, np.diff(bounds), ids, known, logs, mass, [r[0].view(np.int64) for r in rest], [r[1] for r in rest]))
                size += len(names)
                if size > SCORED_TOKENS:
                    yield finished()
        if waiting:
            yield finished()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score,
        "row long, doc_id long, n_tokens long, n_known long, log_counts double, log_classes double, names array<long>, times array<long>",
    )


def text_likelihoods(documents: DataFrame) -> DataFrame:
    """Log10 likelihood of every text, learnt from nine tenths of the documents.

    Returns doc_id, held_out, n_tokens, n_known (tokens that the training texts
    have), train_tokens, base_score (single words, add-0.1 smoothing) and score
    (the recurrent model). Tokens are blank-separated words with A-Z
    lower-cased, and the end of the text. A null text is empty: its only token
    is the end. Repeated rows are scored each on their own; other columns are
    ignored.
    """
    out = held_out(F.col("doc_id"), 10, 0)
    training = documents.filter(~out)
    counts = checkpointed(word_counts(training))
    vocabulary = Vocabulary(counts)
    partly = checkpointed(_partly_scored(documents, vocabulary, learn(training, vocabulary)))
    rare = partly.select("row", F.explode(F.arrays_zip("names", "times")).alias("word")).select(
        "row", F.col("word.names").alias("name"), F.col("word.times").alias("times")
    )
    n = F.coalesce("n", F.lit(0))
    rest = (
        rare.join(counts.select("name", "n"), "name", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(F.col("times") * F.log10(n + SMOOTHING)).alias("more_logs"),
        )
    )
    logs = F.col("log_counts") + F.coalesce("more_logs", F.lit(0.0))
    total = float(np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.words + 1)))
    return partly.join(rest, "row", "left").select(
        "doc_id",
        out.alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * total).alias("base_score"),
        (logs + F.col("log_classes")).alias("score"),
    )

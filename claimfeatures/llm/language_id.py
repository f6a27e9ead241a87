"""Languages of whole texts by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams in order. A text is
compared with each profile by the out-of-place distance: how far each of its
own most frequent n-grams stands from its rank there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from claimfeatures.llm.words import slices

ORDERS = (1, 2, 3)
PROFILE_SIZE = 400
UNKNOWN = "und"

# Characters below this are looked up in a table.
_LATIN = 0x250


def _folded(code: int) -> int:
    """A letter's lower case, its first character if there are several; else 0."""
    return ord(chr(code).lower()[0]) if chr(code).isalpha() else 0


_FOLDED = np.array([_folded(c) for c in range(_LATIN)], np.uint32)


def letters(text: str) -> np.ndarray:
    """Lower-cased letters as code points, each other character as 0."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = _FOLDED[np.minimum(codes, _LATIN - 1)]
    others = np.flatnonzero(codes >= _LATIN)
    distinct, at = np.unique(codes[others], return_inverse=True)
    folded[others] = np.array([_folded(c) for c in distinct.tolist()], np.uint32)[at]
    return folded


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, as 32-bit names, and their counts. Words are
    padded with one blank; n-grams do not run over the end of a word."""
    codes = letters(text)
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    if not codes.any():
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    found = []
    for n in ORDERS:
        name = np.full(len(codes) - n + 1, n, np.uint32)
        whole = np.ones(len(name), bool)
        for i in range(n):
            part = codes[i : i + len(name)]
            name = (name ^ part) * np.uint32(0x01000193)
            name ^= name >> np.uint32(15)
            if 0 < i < n - 1 or n == 1:
                whole &= part != 0
        found.append(name[whole])
    ordered = np.sort(np.concatenate(found))
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[first], np.diff(np.append(first, len(ordered)))


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each ``lang``, most frequent first.

    Tasks count the n-grams of their own texts before the shuffle. Rows with a
    null language or text teach nothing. One short list per language reaches
    the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict[int, int]] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                held = totals.setdefault(lang.as_py(), {})
                names, counts = grams(text.as_py())
                for name, n in zip(names.tolist(), counts.tolist()):
                    held[name] = held.get(name, 0) + n
        for lang, held in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(held)), pa.array(held.keys(), pa.int64()), pa.array(held.values(), pa.int64())],
                names=["lang", "gram", "n"],
            )

    counted = labelled.filter("text is not null and lang is not null").select("text", "lang")
    totals = counted.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = totals.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(names, np.uint32) for lang, names in profiles.items()}


class Ranks:
    """Ranks of n-grams in all profiles, for one text at a time."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.langs = sorted(profiles)
        self.size = max((len(p) for p in profiles.values()), default=1)
        self.names = np.array(sorted({int(g) for p in profiles.values() for g in p}), np.uint32)
        self.ranks = np.full((len(self.names) + 1, len(self.langs)), self.size, np.int64)
        for j, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.names, profiles[lang]), j] = np.arange(len(profiles[lang]))

    def judge(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how much nearer it is than none at all."""
        names, counts = grams(text or "")
        if not len(names) or not self.langs:
            return UNKNOWN, 0.0
        top = names[np.lexsort((names, -counts))[: self.size]]
        at = np.searchsorted(self.names, top)
        known = self.names[np.minimum(at, len(self.names) - 1)] == top
        ranks = self.ranks[np.where(known, at, len(self.names))]
        own = np.arange(len(top))[:, None]
        apart = np.where(ranks < self.size, np.abs(ranks - own), self.size).sum(axis=0)
        best = int(np.argmin(apart))
        return self.langs[best], float(1 - apart[best] / (self.size * len(top)))


def predict(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1).

    Whole texts are judged, whatever their length. Null texts and texts
    without letters get ``und`` and 0. Only ``text`` is looked at; all other
    columns pass through, and columns named like the added ones are replaced.
    """
    kept = documents.select(*[c for c in documents.columns if c not in ("lang_pred", "score")])
    shared = documents.sparkSession.sparkContext.broadcast(profiles)
    at = kept.columns.index("text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = Ranks(shared.value)
        for batch in batches:
            for low, high in slices(batch.column(at)):
                part = batch.slice(low, high - low)
                found = [ranks.judge(t.as_py()) for t in part.column(at)]
                added = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=[*part.schema.names, "lang_pred", "score"])

    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(judge, schema)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document's id falls into the part that is not learnt from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Languages of all documents, learnt from two thirds of the labelled ones."""
    out = held_out(F.col("doc_id"), 3, 1)
    profiles = learn_profiles(documents.filter(~out))
    judged = predict(documents.select("doc_id", "text"), profiles)
    return judged.select("doc_id", out.alias("held_out"), "lang_pred", "score")

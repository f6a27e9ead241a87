"""Groups documents whose TF-IDF weighted word shingles are nearly the same.

Improved consistent weighted sampling draws shingles of each text so that two
texts draw the same one with a probability equal to their weighted Jaccard
similarity. Bands of samples bring similar texts together. Where a band also
holds texts that are not similar, the rarest shingles of each text tell which
pairs can be. The similarity of each pair found so is computed from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfeatures.llm.words import counted, mix, shingles, slices, split_words
from claimfeatures.operators.components import components, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two texts of similarity 0.8 share at least one of 12 bands of 3 samples with
# a probability of 0.9997.
BANDS, BAND_SAMPLES = 12, 3
# Document frequencies are counted in this many cells by shingle name. A cell
# adds the share of documents that its other shingles have, the same at every
# size of the corpus, so only shingles that many documents share weigh less.
CELL_BITS = 16
# Rare shingles are told from common ones by counts in more cells.
ORDER_BITS = 18
# Pairs of one text that a task compares.
PART_PAIRS = 256
_POOL = 1 << 16
# Keeps pairs at the very threshold when sums are rounded.
_SLACK = 1 - 1e-9


def shingle_weights(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Smoothed inverse document frequency of each cell, 1 at least."""
    return (1 + np.log((documents + 1) / (np.minimum(frequencies, documents) + 1))).astype(np.float32)


def document_frequencies(texts: DataFrame, bits: int = CELL_BITS) -> np.ndarray:
    """Documents for each of 2**bits cells of shingle names, counted over all ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for low, high in slices(batch.column(0)):
                names, bounds = shingles(split_words(batch.column(0).slice(low, high - low)), SHINGLE_WORDS)
                for a, b in zip(bounds[:-1], bounds[1:]):
                    np.add.at(total, _cell(counted(names[a:b])[0], bits), 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    sums = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    frequencies = np.zeros(1 << bits, np.int64)
    # As columns: a quarter of a million row objects would weigh on the driver.
    cells, counts = sums.toArrow().columns
    frequencies[cells.to_numpy()] = counts.to_numpy()
    return frequencies


def _cell(names: np.ndarray, bits: int = CELL_BITS) -> np.ndarray:
    return (names >> np.uint64(64 - bits)).astype(np.int64)


class Sampler:
    """Draws the samples of weighted shingle sets.

    The gamma and uniform variates of a shingle come from a fixed pool, by a
    hash of the shingle and the number of the sample.
    """

    def __init__(self, samples: int = BANDS * BAND_SAMPLES):
        draw = np.random.default_rng(20_210)
        self.rate = draw.gamma(2, 1, _POOL).astype(np.float32)
        self.inverse = 1 / self.rate
        self.log_c = np.log(draw.gamma(2, 1, _POOL)).astype(np.float32)
        self.shift = draw.random(_POOL, np.float32)
        self.keys = mix(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1)

    def draw(self, names: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit name per sample, of the drawn shingle and its level."""
        best, drawn = None, None
        for low in range(0, len(names), 2048):
            part = names[low : low + 2048]
            at = ((self.keys[:, None] * part[None, :]) >> np.uint64(48)).astype(np.int64)
            rate, shift = self.rate[at], self.shift[at]
            level = np.floor(np.log(weights[low : low + 2048])[None, :] * self.inverse[at] + shift)
            value = self.log_c[at] - rate * (level - shift + 1)
            first = np.argmin(value, axis=1)
            rows = np.arange(len(first))
            lowest = value[rows, first]
            name = mix(part[first] + level[rows, first].astype(np.int64).view(np.uint64))
            if best is None:
                best, drawn = lowest, name
            else:
                lower = lowest < best
                best, drawn = np.where(lower, lowest, best), np.where(lower, name, drawn)
        return drawn


def band_keys(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """(doc_id, text_name, bands): a text's keys, one for each band. Texts
    without words have none."""
    shared = texts.sparkSession.sparkContext.broadcast(idf)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, weight = Sampler(), shared.value
        place = np.arange(BAND_SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(3)
        for batch in batches:
            for low, high in slices(batch.column(2)):
                names, bounds = shingles(split_words(batch.column(2).slice(low, high - low)), SHINGLE_WORDS)
                rows, keys = np.flatnonzero(np.diff(bounds)), []
                for row in rows:
                    own, times = counted(names[bounds[row] : bounds[row + 1]])
                    drawn = sampler.draw(own, times * weight[_cell(own)]).reshape(BANDS, BAND_SAMPLES)
                    keys.append(mix((mix(drawn) * place).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                owner = pa.array(rows + low)
                flat = pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS), flat)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner), lists], names=["doc_id", "text_name", "bands"]
                )

    return texts.mapInArrow(sign, "doc_id long, text_name binary, bands array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, least: float = SIMILARITY) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts have a weighted Jaccard similarity
    of at least ``least``."""
    shared = pairs.sparkSession.sparkContext.broadcast(idf)

    def vector(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        names, times = counted(shingles(split_words(text), SHINGLE_WORDS)[0])
        return names, times * shared.value[_cell(names)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, other = None, None
        for batch in batches:
            alike = []
            for i in range(batch.num_rows):
                b = batch.column(1)[i].as_py()
                if b != held:
                    held, other = b, vector(batch.column(3).slice(i, 1))
                alike.append(_similarity(vector(batch.column(2).slice(i, 1)), other) >= least)
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    # A text that thousands of others are compared with is dealt out in copies.
    parts = pairs.groupBy("b").agg(F.floor(F.count(F.lit(1)) / PART_PAIRS).alias("last"))
    dealt = pairs.join(parts, "b").withColumn("part", F.pmod(F.xxhash64("a"), F.col("last") + 1)).drop("last")
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).join(parts, "b")
    b = b.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).drop("last")
    joined = dealt.join(a, "a").join(b, ["b", "part"]).select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(compare, "a long, b long")


def _similarity(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> float:
    at = np.searchsorted(two[0], one[0])
    at[at == len(two[0])] = 0
    same = two[0][at] == one[0]
    shared = np.minimum(one[1][same], two[1][at[same]]).sum()
    return float(shared / (one[1].sum() + two[1].sum() - shared))


def rarest_shingles(texts: DataFrame, idf: np.ndarray, least: float = SIMILARITY) -> DataFrame:
    """The shingles of each text that can be the rarest one it has in common
    with a similar text.

    Similar texts have at least ``least`` of each one's weight in common, so
    the rarest common shingle and all after it in the order of rarity weigh as
    much: ``rest``, out of the text's ``total``. In the lighter text of a pair
    they weigh more; its shingles for that are marked ``light``.
    """
    shared = texts.sparkSession.sparkContext.broadcast((idf, document_frequencies(texts, ORDER_BITS)))
    fields = [("doc_id", pa.int64()), ("component", pa.int64()), ("key", pa.int64()), ("rest", pa.float64()), ("total", pa.float64()), ("light", pa.bool_())]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, frequency = shared.value
        for batch in batches:
            for low, high in slices(batch.column(2)):
                names, bounds = shingles(split_words(batch.column(2).slice(low, high - low)), SHINGLE_WORDS)
                chosen = []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    own, times = counted(names[a:b])
                    order = np.lexsort((own, frequency[_cell(own, ORDER_BITS)]))
                    rest = np.cumsum((times * weight[_cell(own)])[order][::-1])[::-1]
                    n = np.count_nonzero(rest >= _SLACK * least * rest[:1])
                    chosen.append((own[order[:n]].view(np.int64), rest[:n], np.repeat(rest[:1], n)))
                owner = pa.array(np.repeat(np.arange(low, high), [len(c[0]) for c in chosen]))
                keys, rest, total = (np.concatenate(c) for c in zip(*chosen))
                light = rest >= _SLACK * 2 * least / (1 + least) * total
                columns = [batch.column(0).take(owner), batch.column(1).take(owner), *map(pa.array, (keys, rest, total, light))]
                yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields))

    return texts.select("doc_id", "component", "text").mapInArrow(
        choose, "doc_id long, component long, key long, rest double, total double, light boolean"
    )


def possible_pairs(texts: DataFrame, idf: np.ndarray, least: float = SIMILARITY) -> DataFrame:
    """(a, b) with a > b: all pairs of ``texts`` (doc_id, component, text) of
    different components that can have a similarity of at least ``least``."""
    rare = written(rarest_shingles(texts, idf, least))
    # Most texts of a shingle are often of one component; they do not meet each other.
    sizes = rare.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("key").agg(F.max_by("component", "n").alias("main"), F.count(F.lit(1)).alias("components"))
    several = written(rare.join(main.filter("components > 1"), "key").withColumn("inside", F.expr("component = main")))
    meets = F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    one = several.filter("light").select("key", "doc_id", "component", "rest", "total", F.explode(meets).alias("inside")).alias("one")
    common = F.least("one.rest", "two.rest") >= _SLACK * least / (1 + least) * (F.col("one.total") + F.col("two.total"))
    met = one.join(
        several.alias("two"),
        F.expr("one.key = two.key and one.inside = two.inside and one.component <> two.component")
        & F.expr("(one.total < two.total or one.total = two.total and one.doc_id < two.doc_id)")
        & common,
    )
    return _ordered(met.select("one.doc_id", F.col("two.doc_id").alias("other")))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id) for each row: documents with equal ``class_id`` are
    copies of each other, directly or through others. A class is named by its
    smallest doc_id.

    Equal texts are one text from the start, so thousands of copies cost one
    comparison. In each band, texts with one key are compared with the first
    and the last of them. Where texts of different classes still share a key,
    all pairs of them that can be similar are compared.

    Null texts and null ids are copies of nothing. Empty texts are copies of
    each other. Repeated rows stay, and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.unhex(F.md5("text")).alias("text_name"), "text")
    comparable = texts.filter("text is not null and doc_id is not null")
    idf = shingle_weights(document_frequencies(comparable), comparable.count())
    names = written(texts.drop("text"))
    firsts = names.filter("text_name is not null and doc_id is not null").groupBy("text_name").agg(F.min("doc_id").alias("first"))
    # One row of keys for each different text.
    signed = band_keys(comparable, idf).join(firsts, "text_name").filter("doc_id = first")
    single = written(signed.dropDuplicates(["doc_id"]).select("doc_id", "text_name", "bands"))
    keys = single.select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    buckets = written(keys.join(shared, "key"))
    wanted = written(single.join(buckets, "doc_id", "left_semi"))
    compared = written(
        comparable.join(wanted, ["doc_id", "text_name"], "left_semi").select("doc_id", "text").dropDuplicates(["doc_id"])
    )
    ends = buckets.select("doc_id", F.explode(F.array("low", "high")).alias("other"))
    tested = written(_ordered(ends.filter("doc_id <> other")))
    classes = written(components(similar_pairs(tested, compared, idf)))
    mixed = _with_class(compared.join(_mixed(buckets, classes), "doc_id", "left_semi"), classes)
    pairs = written(possible_pairs(written(mixed), idf).join(tested, ["a", "b"], "left_anti"))
    # Each class so far is a star around its smallest node.
    classes = written(components(similar_pairs(pairs, compared, idf).union(classes.select("node", "component"))))
    alone = names.filter("text_name is null or doc_id is null").select("doc_id", F.col("doc_id").alias("class_id"))
    grouped = (
        names.filter("text_name is not null and doc_id is not null")
        .join(firsts, "text_name")
        .join(classes, F.col("first") == F.col("node"), "left")
    )
    return grouped.select("doc_id", F.coalesce("component", "first").alias("class_id")).union(alone)


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) with a > b of the columns doc_id and other."""
    return pairs.select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct()


def _with_class(texts: DataFrame, classes: DataFrame) -> DataFrame:
    placed = texts.join(classes, F.col("doc_id") == F.col("node"), "left")
    return placed.select(*texts.columns, F.coalesce("component", "doc_id").alias("component"))


def _mixed(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """The buckets (key, doc_id) that hold texts of different classes. Classes
    only grow, so the others never need another look."""
    placed = _with_class(buckets.select("key", "doc_id"), classes)
    ends = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(ends.filter("low < high"), "key")

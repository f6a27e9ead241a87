"""How differently the sources of each language use words.

Within a language, every term has a count in every source. A source's counts
become indicator columns, one for each count that occurs; the matrix of these
columns times its transpose says how many terms have count a in one source and
count b in another. Such a joint table is all it takes to price a pair of
sources, however many terms there are. All arithmetic is on whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimfeatures.operators.components import written

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
# Terms of a block of the matrix, and columns multiplied at once.
BLOCK_TERMS = 128
TILE_COLUMNS = 2048
# Terms that a task counts before it passes them on.
HELD_TERMS = 1 << 19

_TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences of each term, and the
    documents that have it. Tasks count their own texts before the shuffle."""
    fields = [("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("documents", pa.int64())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                terms = _TERM.findall(text.as_py().translate(_LOWER))
                occurrences, present = found.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                occurrences.update(terms)
                present.update(set(terms))
            if sum(len(n) for n, _ in found.values()) > HELD_TERMS:
                yield from tables(found)
                found = {}
        yield from tables(found)

    def tables(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, present) in found.items():
            n = len(occurrences)
            columns = [[lang] * n, [source] * n, occurrences.keys(), occurrences.values(), [present[t] for t in occurrences]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], schema=pa.schema(fields))

    texts = documents.select(*_group_columns(), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInArrow(count, "lang string, source string, term binary, n long, documents long")
    # Dealt by term, so that a term's counts in all sources are in one place from here on.
    return counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")
    )


def _group_columns() -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]


def _price(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all terms, in parts of SCALE, rounded down and raised by one."""
    whole = lambda c: c.cast("decimal(20,0)")
    share = F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * whole(n + 2), whole(total + 2 * terms))
    return F.when(terms > 0, 1 + share).otherwise(F.lit(1)).cast("long")


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def joint_values(counts: DataFrame) -> DataFrame:
    """(lang, source, other, value) with source < other, from ``counts``
    (lang, source, term, in_lang, p, none): the sum over the terms that both
    sources have.

    p: price of the term's count in the source; none: price of no occurrence.
    value: what the pair's distance is more than if the sources were compared
    with each other's ``none`` one by one. Blocks hold terms of similar
    frequency, which share their counts and so their columns.
    """

    def multiply(table: pa.Table) -> pa.Table:
        lang = table.column("lang")[0]
        source = table.column("source").combine_chunks().dictionary_encode()
        names, source = source.dictionary, source.indices.to_numpy().astype(np.int64)
        term = table.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
        p, none = (table.column(c).to_numpy() for c in ("p", "none"))
        # Prices stay below 2**31, so a column is a source and a price in one number.
        columns, first, at = np.unique(source << 31 | p, return_index=True, return_inverse=True)
        own, p, none = columns >> 31, p[first], none[first]
        ones = np.zeros((term.max() + 1, len(columns)), np.float32)
        ones[term, at] = 1
        values: dict[int, int] = {}
        for i in range(0, len(columns), TILE_COLUMNS):
            for j in range(i, len(columns), TILE_COLUMNS):
                joint = ones[:, i : i + TILE_COLUMNS].T @ ones[:, j : j + TILE_COLUMNS]
                a, b = np.nonzero(joint)
                n, a, b = joint[a, b].astype(np.int64), a + i, b + j
                pair = own[a] < own[b]
                n, a, b = n[pair], a[pair], b[pair]
                value = n * (apart(p[a], p[b]) - apart(p[a], none[b]) - apart(none[a], p[b]) + apart(none[a], none[b]))
                pairs, place = np.unique(own[a] << 31 | own[b], return_inverse=True)
                sums = np.zeros(len(pairs), np.int64)
                np.add.at(sums, place, value)
                for key, total in zip(pairs.tolist(), sums.tolist()):
                    values[key] = values.get(key, 0) + total
        keys = np.fromiter(values, np.int64, len(values))
        sides = [names.take(pa.array(side)) for side in (keys >> 31, keys & (1 << 31) - 1)]
        return pa.table({
            "lang": pa.array([lang.as_py()] * len(keys), pa.string()), "source": sides[0], "other": sides[1],
            "value": pa.array(values.values(), pa.int64()),
        })

    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    size = counts.select("lang", "term").distinct().groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    blocks = counts.select(
        "lang", "source", "term", "p", "none",
        F.floor(F.log2("in_lang")).cast("int").alias("octave"),
        F.pmod(F.xxhash64("term"), F.lit(size // BLOCK_TERMS + 1)).alias("block"),
    )
    schema = "lang string, source string, other string, value long"
    found = blocks.groupBy("lang", "octave", "block").applyInArrow(multiply, schema)
    low, high = F.least("source", "other"), F.greatest("source", "other")
    return found.groupBy("lang", low.alias("source"), high.alias("other")).agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what tells the sources of a language apart.

    documents: ``lang``, ``source`` and ``text``; nulls count as empty texts,
        repeated rows count each, and other columns are ignored.
    Terms are runs of letters and characters outside ASCII, A-Z lower-cased. A
    language keeps those that at least ``least_documents`` of its documents have.
    part ``pair``: the distance to each other source of the language, over all
        kept terms, from the farthest on; 0 if no term is kept.
    part ``term``: the ``top_terms`` terms that the source uses most beyond the
        language as a whole.
    Ties rank by item. An empty table gives an empty result.
    """
    of_term = Window.partitionBy("lang", "term")
    kept = written(
        term_counts(documents)
        .withColumn("in_lang", F.sum("n").over(of_term))
        .withColumn("first", (F.col("source") == F.min("source").over(of_term)).cast("long"))
        .withColumn("documents", F.sum("documents").over(of_term))
        .filter(F.col("documents") >= least_documents)
        .drop("documents")
    )
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("first").alias("firsts"))
    of_lang = Window.partitionBy("lang")
    groups = (
        documents.select(*_group_columns()).distinct().join(sizes, ["lang", "source"], "left").na.fill(0)
        .withColumn("terms", F.sum("firsts").over(of_lang))
        .withColumn("lang_total", F.sum("total").over(of_lang))
        .withColumn("none", _price(F.lit(0), F.col("total"), F.col("terms")))
    )
    groups = written(groups)
    counts = (
        kept.join(groups, ["lang", "source"])
        .withColumn("p", _price(F.col("n"), F.col("total"), F.col("terms")))
        .withColumn("q", _price(F.col("in_lang"), F.col("lang_total"), F.col("terms")))
        .withColumn("value", _apart(F.col("p"), F.col("q")))
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    beyond = counts.filter("p > q").select("lang", "source", F.col("term").cast("string").alias("item"), "value")
    terms = beyond.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top_terms)
    pairs = _pair_distances(groups, counts).withColumn("rank", F.row_number().over(best))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.select(*columns("pair")).union(terms.select(*columns("term")))


def _pair_distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, source, item, value) for all ordered pairs of a language's sources.

    The distance of two sources without any occurrence is a product. What each
    source's own counts add to it needs its levels only, and what remains is
    the joint table of terms that both have.
    """
    ends = groups.select("lang", "source", "none", "terms")
    others = ends.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    pairs = ends.join(others, "lang").filter("source <> item")
    bare = _apart(F.col("none"), F.col("other_none"))
    levels = counts.groupBy("lang", "source", "p", "none").agg(F.count(F.lit(1)).alias("n"))
    own = (
        levels.join(others, "lang").filter("source <> item")
        .groupBy("lang", "source", "item")
        .agg(F.sum(F.col("n") * (_apart(F.col("p"), F.col("other_none")) - bare)).alias("value"))
    )
    both = joint_values(counts)
    turned = lambda df, a, b: df.select("lang", F.col(a).alias("source"), F.col(b).alias("item"), "value")
    parts = [
        pairs.select("lang", "source", "item", (F.col("terms") * bare).alias("value")),
        own, turned(own, "item", "source"), turned(both, "source", "other"), turned(both, "other", "source"),
    ]
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    return total.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

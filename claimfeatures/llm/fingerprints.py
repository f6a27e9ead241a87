"""Bottom-k sketches of word shingles, made of Spark's own functions.

A fingerprint is the ascending array of the k smallest distinct shingle
hashes of a text. Fingerprints of parts merge into the fingerprint of the
whole, and two of them estimate how much two texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
HASH_BITS = 48
_DIGITS = HASH_BITS // 4


def fingerprint(text: Column, k: int = SKETCH_SIZE, n: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest of the 48-bit hashes of all runs of ``n`` words.

    Words are separated by ASCII blanks. A shorter text is one shingle of all
    its words; a null text, or one without words, has an empty fingerprint.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(h) - n),
            lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(h, i + j) for j in range(n)]), 64 - HASH_BITS),
        )
        short = F.transform(F.array(h), lambda all_words: F.shiftrightunsigned(F.xxhash64(all_words), 64 - HASH_BITS))
        return (
            F.when(F.size(h) >= n, runs)
            .when(F.size(h) > 0, short)
            .otherwise(F.array().cast("array<bigint>"))
        )

    # The one-element array binds the word hashes once for all shingles.
    found = F.transform(F.array(hashes), shingles)[0]
    return F.slice(F.sort_array(F.array_distinct(found)), 1, k)


def as_text(sketch: Column) -> Column:
    """A fingerprint as base64 text, eight characters for each hash."""
    digits = F.transform(sketch, lambda h: F.lpad(F.hex(h), _DIGITS, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, 0 to 1. It is exact
    while both fingerprints hold fewer than ``k`` hashes; two texts without
    words resemble each other fully."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, k)
    both = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(both / F.size(union))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles behind a fingerprint."""
    last = F.element_at(a, -1).cast("double")
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * float(2**HASH_BITS) / last)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b holds too, 0 to 1."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, k)
    shared = resemblance(a, b, k) * distinct_shingles(union, k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def merged(parts: DataFrame, keys: list[str], sketch: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One fingerprint per combination of ``keys``: that of the whole of which
    the rows hold the parts. Only k hashes of a key leave each task."""
    hashes = parts.select(*keys, F.explode_outer(sketch).alias("_hash")).distinct()
    ranked = hashes.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("_hash").asc_nulls_last())))
    kept = ranked.filter(F.col("_rank") <= k)
    return kept.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(sketch))

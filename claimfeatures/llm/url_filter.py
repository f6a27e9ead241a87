"""Allow and block decisions for URLs from a list of host and path rules.

Every URL is asked for in the list under each form that a rule could have:
each suffix of its host with each path prefix of a length that rules have. A
blocked Bloom filter of the listed forms drops nearly all of those questions
inside the scan; the few possible hits meet the list in an exact hash join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The filter never takes more than 64 bytes times this, whatever the list's
# length; a longer list raises the share of false hits, not the memory.
MAX_BLOCKS = 1 << 17
KEYS_PER_BLOCK = 32
LANES = 8

DEFAULT_VERDICT = "allow"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.regexp_extract(after_scheme(url), "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def after_scheme(url: Column) -> Column:
    """The URL behind its first ``://``; empty for null or where there is none."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules given as (verdict, ``host/path``), such as ("block", "example.com/de/")."""
    rows = [(*r.partition("/")[::2], r, v) for v, r in rules]
    rows = [(host.lower(), "/" + path, rule, verdict) for host, path, rule, verdict in rows]
    return spark.createDataFrame(rows, "host string, path string, rule string, verdict string")


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """Blocked Bloom filter of the column ``key`` (64-bit hashes): one row of
    eight 64-bit lanes for each block. A key sets one bit in each lane of one
    block. Spark unites the bits; at most MAX_BLOCKS rows are collected."""
    n = keys.count()
    blocks = 1 << min(MAX_BLOCKS.bit_length() - 1, max(0, (n // KEYS_PER_BLOCK).bit_length()))
    block = F.shiftrightunsigned("key", 40).bitwiseAND(F.lit(blocks - 1)).alias("block")
    bits = [
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(key, {lane}), 58) as int))")).alias(f"lane{lane}")
        for lane in range(LANES)
    ]
    bloom = np.zeros((blocks, LANES), np.uint64)
    for row in keys.groupBy(block).agg(*bits).collect():
        bloom[row[0]] = np.array(row[1:], np.int64).view(np.uint64)
    return bloom


def possible_hits(questions: DataFrame, bloom: np.ndarray) -> DataFrame:
    """Rows whose ``key`` may be in the filter. No listed key is lost."""
    shared = questions.sparkSession.sparkContext.broadcast(bloom)
    lanes = F.array(*[F.expr(f"shiftrightunsigned(xxhash64(key, {lane}), 58)") for lane in range(LANES)])

    @F.pandas_udf("boolean")
    def maybe(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        filled = shared.value
        for keys, places in batches:
            block = (keys.to_numpy(np.int64).view(np.uint64) >> np.uint64(40)) & np.uint64(len(filled) - 1)
            bit = np.array(places.tolist(), np.uint64).reshape(-1, LANES)
            yield pd.Series(((filled[block.astype(np.int64)] >> bit) & np.uint64(1)).all(axis=1))

    return questions.filter(maybe("key", lanes))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with host, path, rule and verdict of their ``url``.

    A rule (host, path, rule, verdict) fits its host and all subdomains when
    the URL's path starts with the rule's. The longest fitting rule wins, then
    the greater text. URLs that no rule fits, null ones included, get a null
    rule and ``default``. Repeated rows stay; columns of ``pages`` with the
    names of the added ones are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    kept = pages.select(*[c for c in pages.columns if c not in added])
    key = F.xxhash64("asked_host", "asked_path").alias("key")
    listed = rules.select(F.col("host").alias("asked_host"), F.col("path").alias("asked_path"), "rule", F.col("verdict").alias("ruled"))
    # Path lengths are bounded by the longest path a rule has.
    lengths = sorted(r[0] for r in listed.select(F.length("asked_path")).distinct().collect())
    urls = kept.select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = F.split("host", "\\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    questions = (
        urls.select("url", "path", F.explode(suffixes).alias("asked_host"))
        .select("url", "path", "asked_host", F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>")).alias("n"))
        .filter("length(path) >= n")
        .select("url", "asked_host", F.substring("path", F.lit(1), F.col("n")).alias("asked_path"))
        .withColumn("key", key)
    )
    hits = possible_hits(questions, bloom_filter(listed.select(key).distinct()))
    best = F.max(F.struct(F.length("rule").alias("length"), "rule", "ruled")).alias("best")
    ruled = hits.join(listed, ["asked_host", "asked_path"]).groupBy("url").agg(best)
    # Few distinct URLs carry a rule next to all pages; the join splits a URL that many rows share.
    return kept.join(ruled, "url", "left").select(
        *[kept[c] for c in kept.columns],
        host_of(kept["url"]).alias("host"),
        path_of(kept["url"]).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.ruled", F.lit(default)).alias("verdict"),
    )

"""Corpus jobs over a folder of tables.

Each job takes (spark, tables_dir), reads whole tables and returns one row per
document or page. The work is done by the operators next to this module.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from claimfeatures.llm import (
    bpe,
    decontamination,
    divergence,
    language_id,
    near_duplicates,
    packing,
    repeats,
    sharding,
    text_likelihood,
    url_filter,
    web_archive,
)
from claimfeatures.sources.tables import read_table, work_dir

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, then reads each capture back through the index."""
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return web_archive.archive_pages(spark, read_table(spark, tables_dir, "pages"), work_dir(spark, "archive"), now)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Puts all documents into 40 shards of equal row counts, equal texts together."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allows or blocks the URL of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.rule_table(spark, URL_RULES)).drop("url")


def near_duplicates_by_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences."""
    return packing.packing_list(read_table(spark, tables_dir, "documents"), vocabulary())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that an earlier document has in a long passage."""
    return repeats.repeat_report(read_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of benchmark items in each document."""
    return decontamination.contamination_report(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return language_id.identify_languages(read_table(spark, tables_dir, "documents"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a language model trained on the corpus finds each document."""
    return text_likelihood.text_likelihoods(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document turned into token ids and back."""
    return bpe.round_trip(read_table(spark, tables_dir, "documents"), vocabulary())


def source_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the sources of each language are, and by which terms."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """The tokenizer's vocabulary, from ``folder`` or the one TOKENIZER_DIR names."""
    return bpe.Vocabulary.read(bpe.vocabulary_path(folder))

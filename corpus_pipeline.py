"""Turns crawled documents into packed training sequences.

STAGES lists the stages in order. Each takes (spark, docs, tables_dir) and
works on all that the one before it kept; its result is written to the shared
folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfeatures.llm import decontamination, language_id, near_duplicates, packing, repeats
from claimfeatures.llm.jobs import vocabulary
from claimfeatures.sources.tables import read_table, work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in which no language can be told: null texts, texts
    without letters, and those that have nothing in common with any language
    profile. The languages are learnt from the labelled documents."""
    judged = language_id.predict(docs, language_id.learn_profiles(docs))
    return judged.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") > 0)).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near copies.
    Documents without an id are copies of nothing and stay; exact repeats of a
    row go."""
    classes = near_duplicates.near_duplicate_classes(docs.filter("doc_id is not null"))
    copies = classes.filter("doc_id <> class_id").select("doc_id").distinct()
    single = docs.join(copies, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
    return single.dropDuplicates(["doc_id", "_text"]).drop("_text")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts long passages that an earlier document has. Documents of which
    nothing is left go; those without such passages keep their text as it is."""
    cut = repeats.without_repeats(docs).filter("n_removed < n_words or n_removed = 0")
    changed = F.col("n_removed") > 0
    return cut.select(
        *[
            F.when(changed, F.col("kept_text")).otherwise(F.col(c)).alias(c) if c == "text"
            else F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col(c)).alias(c) if c == "n_chars"
            else F.col(c)
            for c in docs.columns
        ]
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    judged = decontamination.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return judged.filter(~F.col("contaminated")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of equal length."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Writing the feature and quarantine tables.

Feature files are pipe-separated CSV with a header, Excel-style double-quote
escaping and Unix line ends, one dated folder per run. The folder is
replaced as a whole by Spark's overwrite commit, so a failed or repeated run
never leaves a mix of old and new part files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

FEATURE_CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def run_folder(root: str, run_date: str) -> str:
    return os.path.join(root, run_date)


def write_features(features: DataFrame, root: str, run_date: str) -> str:
    """Writes one run's feature rows to ``{root}/{run_date}``; returns the path."""
    path = run_folder(root, run_date)
    features.write.mode("overwrite").options(**FEATURE_CSV_OPTIONS).csv(path)
    return path


def write_quarantine(quarantined: DataFrame, root: str, run_date: str) -> str:
    """Writes the lines that failed eligibility beside the features, as
    Parquet under ``{root}/{run_date}_quarantine``."""
    path = os.path.join(root, f"{run_date}_quarantine")
    quarantined.write.mode("overwrite").parquet(path)
    return path


def read_features(spark, path: str, schema) -> DataFrame:
    """Reads a feature folder back with the given schema."""
    return spark.read.schema(schema).options(**FEATURE_CSV_OPTIONS).csv(path)

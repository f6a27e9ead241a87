"""Loading the pipeline's input tables from a folder of Parquet files.

Each input is one Parquet dataset named after the table
(``{tables_dir}/{name}.parquet``). Loading is lazy: only the columns and rows
a query needs are read, because projections and filters reach the scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CLAIM_LINES = "claim_lines"
AUDIT_FINDINGS = "audit_findings"
AUDIT_TARGETS = "audit_targets"
MODEL_SCORES = "model_scores"
DIAG_CROSSWALK = "diag_crosswalk"
PROC_CROSSWALK = "proc_crosswalk"
DRG_MASTER = "drg_master"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Inputs:
    """The DataFrames one extraction run reads."""

    claim_lines: DataFrame
    audits: DataFrame
    diag_crosswalk: DataFrame
    proc_crosswalk: DataFrame
    drg_master: DataFrame


def load_inputs(spark: SparkSession, tables_dir: str, labelled: bool = True) -> Inputs:
    """Training inputs read audit findings; scoring inputs read audit targets."""
    audits = read_table(spark, tables_dir, AUDIT_FINDINGS if labelled else AUDIT_TARGETS)
    return Inputs(
        claim_lines=read_table(spark, tables_dir, CLAIM_LINES),
        audits=audits,
        diag_crosswalk=read_table(spark, tables_dir, DIAG_CROSSWALK),
        proc_crosswalk=read_table(spark, tables_dir, PROC_CROSSWALK),
        drg_master=read_table(spark, tables_dir, DRG_MASTER),
    )


def checkpoint_base(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``). Only when
    a local run sets none is one created under the system's temporary folder
    and registered; executors elsewhere could not reach that."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base and not sc.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not base:
        base = tempfile.mkdtemp(prefix="claimfeatures-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder, with its lineage cut."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's own files under the shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``, which on a cluster names
    storage every executor can reach. Only when the session sets none (a
    local run) is one created under the system's temporary folder and
    registered as the session's checkpoint folder.
    """
    return os.path.join(checkpoint_base(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")

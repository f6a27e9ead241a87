"""Small hand-built input tables for tests. All values are made up."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import DoubleType, FloatType, IntegerType, StringType, StructField, StructType, TimestampType

from claimfeatures.sources.tables import Inputs

_DIAGS = [f"claim_diag_{i}" for i in range(1, 26)]
_PROCS = [f"icd_proc_{i}" for i in range(1, 26)]
_AMOUNTS = [
    "claim_sub_amount",
    "claim_amount",
    "claim_copay",
    "claim_coinsurance",
    "claim_deductible",
    "claim_cob",
    "claim_other_reduction",
    "claim_paid",
]

CLAIM_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ["payer", "claim_type", "claim_id", "base_claim_id"]]
    + [StructField("adj_seq", IntegerType()), StructField("line_seq", IntegerType())]
    + [
        StructField(c, StringType())
        for c in [
            "admit_date",
            "discharge_date",
            "insurance_lob",
            "member_id",
            "member_id_unique",
            "dob",
            "gender_id",
            "provider_id",
            "bill_type",
            "allowed_drg",
            "discharge_status",
            "par_code_desc",
            *_DIAGS,
            "admit_diag",
            *_PROCS,
        ]
    ]
    + [StructField("claim_sub_amount", DoubleType()), StructField("claim_units", FloatType())]
    + [StructField(c, DoubleType()) for c in _AMOUNTS[1:]]
    + [StructField("last_update", TimestampType())]
)

AUDIT_SCHEMA = "claim_id string, concept_id string, concept_group string, gross_id_amt double"
TARGET_SCHEMA = "claim_id string, concept_id string"
CROSSWALK_SCHEMA = "icd10 string, icd9 string"
MASTER_SCHEMA = "grouper_key string, drg_code string, soi string, drg_weight float, gmlos float"


def claim_rows(spark: SparkSession, rows: list[dict]):
    """Claim lines from partial dicts; diagnoses and procedures may be given
    as lists under 'diags' and 'procs'."""
    full = []
    for r in rows:
        r = dict(r)
        diags = r.pop("diags", [])
        procs = r.pop("procs", [])
        for i, code in enumerate(diags):
            r[f"claim_diag_{i + 1}"] = code
        for i, code in enumerate(procs):
            r[f"icd_proc_{i + 1}"] = code
        r.setdefault("claim_type", "I")
        full.append(tuple(r.get(f.name) for f in CLAIM_SCHEMA.fields))
    return spark.createDataFrame(full, CLAIM_SCHEMA)


def inputs(spark, lines, audits, diag_xw=(), proc_xw=(), master=(), labelled=True) -> Inputs:
    return Inputs(
        claim_lines=claim_rows(spark, lines),
        audits=spark.createDataFrame(list(audits), AUDIT_SCHEMA if labelled else TARGET_SCHEMA),
        diag_crosswalk=spark.createDataFrame(list(diag_xw), CROSSWALK_SCHEMA),
        proc_crosswalk=spark.createDataFrame(list(proc_xw), CROSSWALK_SCHEMA),
        drg_master=spark.createDataFrame(list(master), MASTER_SCHEMA),
    )

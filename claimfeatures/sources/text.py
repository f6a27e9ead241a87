"""Readers for the feeds' delimited text files.

Claim lines arrive as headerless Ctrl-A (``\\x01``) text with 541 positional
fields; audits and crosswalks as headerless comma text; the DRG master as
Ctrl-A text with 15 fields. None is quoted. Empty fields read as null and
blanks are kept. Every reader applies a fixed schema (nothing is inferred),
and the CSV parser only converts the columns a query selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, StringType, StructField, StructType

CLAIM_FIELD_COUNT = 541


def claim_field_positions() -> dict[str, int]:
    """0-based position of each claim-line field the pipeline reads."""
    pos = {
        "claim_id": 2,
        "line_seq": 5,
        "admit_date": 8,
        "discharge_date": 11,
        "insurance_lob": 20,
        "member_id": 26,
        "member_id_unique": 27,
        "dob": 30,
        "gender_id": 31,
        "provider_id": 33,
        "bill_type": 37,
        "allowed_drg": 40,
        "discharge_status": 44,
        "par_code_desc": 75,
        "admit_diag": 100,
        "claim_sub_amount": 108,
        "claim_units": 109,
        "claim_amount": 110,
        "claim_copay": 111,
        "claim_coinsurance": 112,
        "claim_deductible": 113,
        "claim_cob": 114,
        "claim_other_reduction": 115,
        "claim_paid": 117,
    }
    for i in range(1, 26):
        pos[f"claim_diag_{i}"] = 74 + 2 * i if i <= 12 else 199 + 2 * i
        pos[f"icd_proc_{i}"] = 125 + 3 * i if i <= 6 else 357 + 3 * i
    return pos


_CLAIM_TYPES = {
    "line_seq": IntegerType(),
    "claim_units": FloatType(),
    **{
        c: DoubleType()
        for c in (
            "claim_sub_amount",
            "claim_amount",
            "claim_copay",
            "claim_coinsurance",
            "claim_deductible",
            "claim_cob",
            "claim_other_reduction",
            "claim_paid",
        )
    },
}


def claim_text_schema(field_count: int = CLAIM_FIELD_COUNT, positions: dict[str, int] | None = None) -> StructType:
    """Positional schema: named fields at their positions, ``_c{p}`` elsewhere."""
    positions = positions or claim_field_positions()
    by_pos = {p: name for name, p in positions.items()}
    fields = []
    for p in range(field_count):
        name = by_pos.get(p, f"_c{p}")
        fields.append(StructField(name, _CLAIM_TYPES.get(name, StringType()), True))
    return StructType(fields)


def _text_reader(spark: SparkSession, schema: StructType, sep: str):
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", "")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def read_claims(
    spark: SparkSession,
    path: str,
    field_count: int = CLAIM_FIELD_COUNT,
    positions: dict[str, int] | None = None,
) -> DataFrame:
    """Claim lines from headerless Ctrl-A text, named by position."""
    positions = positions or claim_field_positions()
    df = _text_reader(spark, claim_text_schema(field_count, positions), "\x01").csv(path)
    return df.select(*sorted(positions, key=positions.get))


AUDIT_SCHEMA = StructType(
    [
        StructField("claim_id", StringType()),
        StructField("concept_id", StringType()),
        StructField("concept_group", StringType()),
        StructField("gross_id_amt", DoubleType()),
    ]
)
TARGET_SCHEMA = StructType([StructField("claim_id", StringType()), StructField("concept_id", StringType())])


def read_audits(spark: SparkSession, path: str, labelled: bool) -> DataFrame:
    """Training audits (claim, concept, group, amount) or scoring audits
    (claim, concept) from headerless comma text. Scoring rows get null group
    and amount so both kinds share one shape."""
    df = _text_reader(spark, AUDIT_SCHEMA if labelled else TARGET_SCHEMA, ",").csv(path)
    if not labelled:
        df = df.select(
            "claim_id",
            "concept_id",
            F.lit(None).cast("string").alias("concept_group"),
            F.lit(None).cast("double").alias("gross_id_amt"),
        )
    return df


CROSSWALK_SCHEMA = StructType([StructField("icd10", StringType()), StructField("icd9", StringType())])


def read_crosswalk_text(spark: SparkSession, path: str) -> DataFrame:
    """(icd10, icd9) pairs from headerless comma text, as stored."""
    return _text_reader(spark, CROSSWALK_SCHEMA, ",").csv(path)


DRG_MASTER_SCHEMA = StructType(
    [
        StructField("drg_code_key", StringType()),
        StructField("grouper_key", StringType()),
        StructField("drg_code", StringType()),
        StructField("drg_code_desc", StringType()),
        StructField("drg_weight", FloatType()),
        StructField("gmlos", FloatType()),
        StructField("amlos", FloatType()),
        StructField("post_acute_yn", StringType()),
        StructField("special_pay_yn", StringType()),
        StructField("drg_mdc", StringType()),
        StructField("drg_type", StringType()),
        StructField("nmlo", IntegerType()),
        StructField("nmhi", IntegerType()),
        StructField("soi", StringType()),
        StructField("alos", FloatType()),
    ]
)


def read_drg_master_text(spark: SparkSession, path: str) -> DataFrame:
    """The 15-field DRG master from headerless Ctrl-A text."""
    return _text_reader(spark, DRG_MASTER_SCHEMA, "\x01").csv(path)

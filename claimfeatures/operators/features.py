"""Model features of valued admissions: tokens, age, stay, payments,
complication counts, the row key and the output layout.

All derivations are row-local expressions over the rolled-up admissions, so
this step adds no shuffle. Complication counts are computed over the 25
diagnosis slots as one array expression; the 125 per-slot flags are never
materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfeatures.config import N_DIAGS, N_PROCS, ComplicationPatterns
from claimfeatures.functions import expressions as X
from claimfeatures.operators.admissions import DIAG_SLOTS, ECODE_SLOTS, PROC_SLOTS

TOKEN_DIAGS = [f"diag{i}" for i in range(1, N_DIAGS + 1)]
TOKEN_PROCS = [f"icd_proc{i}" for i in range(1, N_PROCS + 1)]


def code_token_columns() -> list:
    """The 54 code columns as model tokens."""
    cols = [X.code_token(F.col(src)).alias(dst) for src, dst in zip(DIAG_SLOTS, TOKEN_DIAGS)]
    cols += [X.code_token(F.col(c), null_as_no_data=True).alias(c) for c in ECODE_SLOTS]
    cols.append(X.code_token(F.col("admit_diag")).alias("diag_admit"))
    cols += [X.code_token(F.col(src)).alias(dst) for src, dst in zip(PROC_SLOTS, TOKEN_PROCS)]
    return cols


def categorical_token_columns() -> list:
    return [
        X.underscore(F.col("payer")).alias("payer_token"),
        X.underscore(F.substring("admit_date", 5, 2)).alias("admit_month"),
        X.underscore(F.col("min_discharge_status")).alias("min_discharge_status"),
        X.underscore(F.col("max_discharge_status")).alias("max_discharge_status"),
        X.underscore(F.col("gender")).alias("gender"),
        X.underscore(F.col("lob")).alias("lob"),
        F.col("dob").alias("dob"),
        X.underscore(F.col("bill_type")).alias("bill_type"),
        X.underscore_or_no_data(F.col("par_code")).alias("par_code"),
        X.underscore_or_no_data(F.col("drg")).alias("drg"),
        X.underscore(F.col("concept_id")).alias("concept_token"),
    ]


def age_column():
    return X.age_years(F.col("admit_date"), F.col("dob")).alias("age")


def los_column():
    return F.greatest(X.day_span(F.col("discharge_date"), F.col("admit_date")), F.lit(1)).cast("double").alias("los")


def payment_columns() -> list:
    paid = F.col("allowed") - F.col("copay") - F.col("deductible")
    ratio = F.when(F.col("billed") > 0, F.try_divide(paid, F.col("billed"))).otherwise(F.lit(0.0))
    return [
        F.col("billed").alias("claim_amt_billed"),
        F.col("allowed").alias("claim_amt_allowed"),
        paid.alias("claim_amt_paid"),
        ratio.alias("paid_to_billed_ratio"),
        F.col("cob").alias("cob"),
    ]


def row_key_column():
    return X.row_key(F.col("admit_key"), F.col("concept_id")).alias("row_key")


def _count_matches(diags, pattern: str):
    bare = F.transform(diags, lambda d: F.regexp_replace(d, "_", ""))
    return F.size(F.filter(bare, lambda d: X.whole_match(d, pattern))).cast("int")


def complication_count_columns(diag_tokens: list, patterns: ComplicationPatterns) -> list:
    """cc_cnt and mcc_cnt under the resolved family. A null slot never
    matches; the first slot and repeats count."""
    diags = F.array(*diag_tokens)
    t = F.col("drg_type")
    zero = F.lit(0)
    null_int = F.lit(None).cast("int")
    cc = (
        F.when(t.isNull(), null_int)
        .when(t == "_APR-DRG", _count_matches(diags, patterns.apr_cc))
        .when(t == "_MS-DRG", _count_matches(diags, patterns.ms_cc))
        .otherwise(zero)
    )
    mcc = (
        F.when(t.isNull(), null_int)
        .when(t == "_APR-DRG", _count_matches(diags, patterns.apr_mcc))
        .when(t == "_MS-DRG", _count_matches(diags, patterns.ms_mcc))
        .when(t == "_AP-DRG", _count_matches(diags, patterns.ap_mcc))
        .otherwise(zero)
    )
    return [cc.alias("cc_cnt"), mcc.alias("mcc_cnt")]


def feature_layout(valued: DataFrame, patterns: ComplicationPatterns, labelled: bool) -> DataFrame:
    """Valued admissions laid out as the model's feature rows: 80 columns
    with the label for training, 79 for scoring. ``admit_key`` holds the
    row key."""
    staged = valued.select(
        row_key_column(),
        *categorical_token_columns(),
        age_column(),
        los_column(),
        "drg_type",
        "soi",
        "drg_weight",
        "gmlos",
        *code_token_columns(),
        *payment_columns(),
        F.col("label").alias("grossidamt"),
    )
    counts = complication_count_columns([F.col(c) for c in TOKEN_DIAGS], patterns)
    out = staged.select(
        F.col("payer_token").alias("payer"),
        F.col("row_key").alias("admit_key"),
        "admit_month",
        "min_discharge_status",
        "max_discharge_status",
        "gender",
        "lob",
        "dob",
        "age",
        "los",
        "bill_type",
        "par_code",
        "drg",
        "drg_type",
        "soi",
        "drg_weight",
        "gmlos",
        *counts,
        F.col("concept_token").alias("concept_id"),
        *TOKEN_DIAGS,
        *ECODE_SLOTS,
        "diag_admit",
        *TOKEN_PROCS,
        "claim_amt_billed",
        "claim_amt_allowed",
        "claim_amt_paid",
        "paid_to_billed_ratio",
        "cob",
        *(["grossidamt"] if labelled else []),
    )
    return out

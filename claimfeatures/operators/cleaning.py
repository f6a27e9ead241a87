"""Line-level cleaning: keys, attributes, amounts, DRG, families, editions,
code validation and eligibility.

All functions are narrow transformations (no shuffle); they are meant to be
chained into one wide ``select`` so that a stage evaluates them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfeatures.config import N_DIAGS, N_PROCS, NO_DATA, RunConfig
from claimfeatures.functions import expressions as X

DIAG_COLS = [f"claim_diag_{i}" for i in range(1, N_DIAGS + 1)]
PROC_COLS = [f"icd_proc_{i}" for i in range(1, N_PROCS + 1)]
CODE_COLS = ["admit_diag", *DIAG_COLS, *PROC_COLS]

AMOUNT_COLS = [
    "claim_sub_amount",
    "claim_amount",
    "claim_copay",
    "claim_coinsurance",
    "claim_deductible",
    "claim_cob",
    "claim_other_reduction",
    "claim_paid",
]


def with_admission_key(lines: DataFrame, cfg: RunConfig) -> DataFrame:
    """Adds ``admit_key`` built from member (else claim), provider, admit day
    and the run's payer."""
    return lines.withColumn(
        "admit_key",
        X.admission_key(
            F.col("member_id"),
            F.col("claim_id"),
            F.col("provider_id"),
            F.col("admit_date"),
            cfg.payer,
            cfg.member_fallback,
        ),
    )


def clean_attribute_columns() -> list:
    """Cleaned dates and demographic/billing attributes of a claim line."""
    return [
        X.first8(F.col("admit_date")).alias("admit_date"),
        X.first8(F.col("discharge_date")).alias("discharge_date"),
        F.when(F.col("dob").isNull(), F.lit(NO_DATA)).otherwise(X.first8(F.col("dob"))).alias("dob"),
        X.or_no_data(F.col("discharge_status")).alias("discharge_status"),
        X.gender_or_no_data(F.col("gender_id")).alias("gender"),
        X.or_no_data(F.col("insurance_lob")).alias("lob"),
        X.or_no_data(F.col("bill_type")).alias("bill_type"),
        F.coalesce(F.col("member_id_unique"), F.col("member_id")).alias("member"),
    ]


def default_amount_columns() -> list:
    """Units and the eight claim amounts with null read as 0."""
    cols = [F.coalesce(F.col("claim_units").cast("double"), F.lit(0.0)).alias("units")]
    cols += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in AMOUNT_COLS]
    return cols


def code_array_columns() -> list:
    """The codes as they were billed, held as arrays so that 51 code columns
    stay three fields. They are validated later, once per distinct code set
    of a claim rather than once per line."""
    return [
        F.col("admit_diag"),
        F.array(*DIAG_COLS).alias("diags"),
        F.array(*PROC_COLS).alias("procs"),
    ]


def validated_code_columns() -> list:
    """admit_diag, diags and procs with every value validated."""
    return [
        X.validate_code(F.col("admit_diag")).alias("admit_diag"),
        F.array(*[X.validate_code(F.col("diags")[i]) for i in range(N_DIAGS)]).alias("diags"),
        F.array(*[X.validate_code(F.col("procs")[i]) for i in range(N_PROCS)]).alias("procs"),
    ]


def validate_codes(lines: DataFrame) -> DataFrame:
    """The 51 code columns with invalid values replaced by the placeholder '0'."""
    return lines.select(
        "claim_id",
        "line_seq",
        *[X.validate_code(F.col(c)).alias(c) for c in CODE_COLS],
    )


def line_columns(cfg: RunConfig) -> list:
    """Everything of a cleaned claim line that does not come from an audit."""
    return [
        F.lit(cfg.payer).alias("payer"),
        "claim_id",
        "line_seq",
        "admit_key",
        F.col("provider_id").alias("provider"),
        *clean_attribute_columns(),
        X.participation_flag(F.col("par_code_desc")).alias("par_code"),
        X.normalize_drg(F.col("allowed_drg")).alias("drg"),
        X.grouper_key(F.col("admit_date"), cfg.ms_editions).alias("ms_key"),
        X.grouper_key(F.col("admit_date"), cfg.apr_editions).alias("apr_key"),
        *code_array_columns(),
        *default_amount_columns(),
    ]


def label_columns(cfg: RunConfig, labelled: bool = True) -> list:
    """Concept, requested family and label of an audited admission; scoring
    audits have no label, and their family comes from the concept id."""
    if labelled:
        family = X.family_from_group(F.col("concept_group"), cfg.default_family)
        label = F.col("label").cast("double")
    else:
        family = X.family_from_concept(F.col("concept_id"), cfg.default_family)
        label = F.lit(None).cast("double")
    return ["concept_id", family.alias("requested_type"), label.alias("label")]


def labelled_lines(lines: DataFrame, labels: DataFrame, cfg: RunConfig, labelled: bool = True) -> DataFrame:
    """Claim lines joined to their admission's labels, cleaned, not yet
    filtered for eligibility.

    ``lines`` must carry ``admit_key``; ``labels`` is the audited-admission
    table (admit_key, concept_id, concept_group, label) for training or
    (admit_key, concept_id) for scoring.
    """
    return lines.join(labels, "admit_key").select(*line_columns(cfg), *label_columns(cfg, labelled))


def possibly_eligible(lines: DataFrame, cfg: RunConfig) -> DataFrame:
    """Drops lines that cannot pass eligibility, by tests on the raw columns
    that reach the scan. Not for lines that say which admissions an audit
    touches: a claim that fails still labels its admission."""
    tests = (F.col("admit_date") > cfg.admitted_after) & F.col("discharge_date").isNotNull()
    # A missing amount counts as 0.
    return lines.filter(tests & (F.col("claim_amount") > cfg.min_allowed) if cfg.min_allowed >= 0 else tests)


def eligibility_condition(cfg: RunConfig):
    adm, dis, allowed = F.col("admit_date"), F.col("discharge_date"), F.col("claim_amount")
    return (
        (adm > cfg.admitted_after)
        & dis.isNotNull()
        & (dis > adm)
        & (allowed > F.lit(cfg.min_allowed))
    )


def eligible_lines(labelled: DataFrame, cfg: RunConfig) -> DataFrame:
    """Keeps admissions after the cut-off day with a later discharge and an
    allowed amount above the minimum; all tests strict. Runs after labels are
    attached, so a dropped audited claim still labels its admission."""
    return labelled.filter(eligibility_condition(cfg))


def quarantine_reason(cfg: RunConfig):
    adm, dis, allowed = F.col("admit_date"), F.col("discharge_date"), F.col("claim_amount")
    return (
        F.when(adm.isNull() | ~(adm > cfg.admitted_after), F.lit("admit_date"))
        .when(dis.isNull(), F.lit("no_discharge"))
        .when(~(dis > adm), F.lit("discharge_not_after"))
        .when(allowed.isNull() | ~(allowed > F.lit(cfg.min_allowed)), F.lit("allowed"))
    )


def quarantined_lines(labelled: DataFrame, cfg: RunConfig) -> DataFrame:
    """The labelled lines that eligibility drops, each with the first rule it
    breaks."""
    return labelled.withColumn("reason", quarantine_reason(cfg)).filter(F.col("reason").isNotNull())


def repeated_lines(lines: DataFrame, *shown: str) -> DataFrame:
    """(*shown, copies): lines that occur more than once with every column
    equal, nulls being equal.

    The columns that are not shown are compared by a SHA-256 digest, so tasks
    hold and exchange short rows however wide the lines are.
    """
    others = [f for f in lines.schema if f.name not in shown]
    rows = lines.select(*shown, X.row_digest(others).alias("digest"))
    return rows.groupBy(*shown, "digest").agg(F.count(F.lit(1)).alias("copies")).filter("copies >= 2").drop("digest")

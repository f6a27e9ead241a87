"""Audited admissions, label propagation and the admission rollup.

Shuffles: the audit join shuffles distinct (claim, admission) pairs, which a
map-side partial aggregation shrinks from lines to claims first; the label
join shuffles lines on the admission key (adaptive execution turns it into a
broadcast when the label table is small at run time and splits skewed
admissions otherwise). The rollup groups lines by what they say themselves and
attaches labels to the few rows that are left, so an admission with many labels
does not multiply its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfeatures.config import N_DIAGS, N_PROCS, RunConfig
from claimfeatures.functions import expressions as X
from claimfeatures.operators import cleaning

ROLLUP_KEYS = [
    "payer",
    "admit_key",
    "admit_date",
    "member",
    "provider",
    "concept_id",
    "requested_type",
    "ms_key",
    "apr_key",
]

# The keys that a line has by itself; the others come with its admission's labels.
LINE_KEYS = [k for k in ROLLUP_KEYS if k not in ("concept_id", "requested_type")]

DIAG_SLOTS = [f"claim_diag_{i}" for i in range(1, N_DIAGS + 1)]
ECODE_SLOTS = ["e_diag_1", "e_diag_2", "e_diag_3"]
PROC_SLOTS = [f"icd_proc_{i}" for i in range(1, N_PROCS + 1)]
CODE_SLOTS = [*DIAG_SLOTS, *ECODE_SLOTS, "admit_diag", *PROC_SLOTS]

ROLLED_AMOUNTS = [
    ("units", "units"),
    ("claim_sub_amount", "billed"),
    ("claim_amount", "allowed"),
    ("claim_copay", "copay"),
    ("claim_coinsurance", "coinsurance"),
    ("claim_deductible", "deductible"),
    ("claim_cob", "cob"),
    ("claim_other_reduction", "other_reduction"),
    ("claim_paid", "paid"),
]


def normalize_audits(audits: DataFrame, labelled: bool) -> DataFrame:
    """Training audits as (claim_id, concept_id, concept_group, label);
    scoring audits as (claim_id, concept_id)."""
    if labelled:
        label_col = "gross_id_amt" if "gross_id_amt" in audits.columns else "label"
        return audits.select(
            "claim_id",
            "concept_id",
            "concept_group",
            F.col(label_col).cast("double").alias("label"),
        )
    return audits.select("claim_id", "concept_id")


def distinct_audits(audits: DataFrame) -> DataFrame:
    """Exact repeated audit rows removed (nulls compare equal)."""
    return audits.distinct()


def claim_admissions(lines_with_key: DataFrame) -> DataFrame:
    """Distinct (claim_id, admit_key) pairs."""
    return lines_with_key.select("claim_id", "admit_key").distinct()


def audited_admissions(
    lines_with_key: DataFrame, audits: DataFrame, labelled: bool = True, claim_name: str = "claim_id"
) -> DataFrame:
    """Admissions containing an audited claim, one row per distinct
    (admit_key, audit attributes). Every claim line counts, including lines
    that later fail eligibility. With ``claim_name`` ``"claim_suffix"``, audits
    name a claim by the suffix of its id."""
    audits = distinct_audits(normalize_audits(audits, labelled))
    claims = claim_admissions(lines_with_key)
    if claim_name == "claim_suffix":
        claims = claims.withColumn("claim_id", X.claim_suffix(F.col("claim_id")))
    joined = claims.join(audits, "claim_id")
    return joined.drop("claim_id").distinct()


def propagate_labels(lines_with_key: DataFrame, labels: DataFrame) -> DataFrame:
    """Every line of an audited admission, once per label row of it."""
    return lines_with_key.join(labels.filter(F.col("admit_key").isNotNull()), "admit_key")


def labelled_lines(claim_lines: DataFrame, audits: DataFrame, cfg: RunConfig, labelled: bool = True) -> DataFrame:
    """Claim lines of audited admissions with labels, cleaned and keyed;
    eligibility not yet applied."""
    keyed = cleaning.with_admission_key(claim_lines, cfg)
    labels = audited_admissions(keyed, audits, labelled, cfg.member_fallback)
    labels = labels.filter(F.col("admit_key").isNotNull())
    return cleaning.labelled_lines(keyed, labels, cfg, labelled)


def audited_lines(keyed: DataFrame, labels: DataFrame, cfg: RunConfig) -> DataFrame:
    """The eligible lines of audited admissions, cleaned, each line once."""
    # Hashing the short keys spares the wide lines a sort.
    audited = labels.select("admit_key").hint("shuffle_hash")
    lines = cleaning.possibly_eligible(keyed, cfg).join(audited, "admit_key", "left_semi")
    return cleaning.eligible_lines(lines.select(*cleaning.line_columns(cfg)), cfg)


def label_groups(labels: DataFrame, cfg: RunConfig, labelled: bool = True) -> DataFrame:
    """(admit_key, concept_id, requested_type, label, n_labels): the greatest
    label and the number of labels of each concept and family."""
    rows = labels.select("admit_key", *cleaning.label_columns(cfg, labelled))
    return rows.groupBy("admit_key", "concept_id", "requested_type").agg(
        F.max("label").alias("label"), F.count(F.lit(1)).alias("n_labels")
    )


def line_aggregations() -> list:
    """Maxima of every attribute and amount, and the least discharge status."""
    return [
        F.max("discharge_date").alias("discharge_date"),
        F.min("discharge_status").alias("min_discharge_status"),
        F.max("discharge_status").alias("max_discharge_status"),
        *[F.max(c).alias(c) for c in ("gender", "lob", "dob", "bill_type", "par_code", "drg")],
        *[F.max(source).alias(name) for source, name in ROLLED_AMOUNTS],
    ]


def rollup_admissions(lines: DataFrame, groups: DataFrame, claim_codes: DataFrame | None = None) -> DataFrame:
    """One row per admission group of the nine keys.

    lines: eligible lines, without labels. groups: what label_groups returns.
    claim_codes: per claim, the number of its code rows and the maximum of
        every code slot.

    A line counts once for each label row and each code row that it pairs
    with, though the pairs are never formed. Every code slot is the maximum
    over the group's claims. Maxima, not sums, even across claims.
    """
    counted, slots = F.count("line_seq"), []
    if claim_codes is not None:
        lines = lines.drop("admit_diag", "diags", "procs").join(claim_codes, "claim_id")
        counted = F.sum(F.when(F.col("line_seq").isNotNull(), F.col("code_rows")).otherwise(0))
        slots = CODE_SLOTS
    rolled = lines.groupBy(*LINE_KEYS).agg(
        counted.alias("lines"), *line_aggregations(), *[F.max(c).alias(c) for c in slots]
    )
    kept = [c for c in rolled.columns if c not in (*LINE_KEYS, "lines")]
    return rolled.join(groups, "admit_key").select(
        *ROLLUP_KEYS, (F.col("lines") * F.col("n_labels")).cast("long").alias("line_count"), *kept, "label"
    )

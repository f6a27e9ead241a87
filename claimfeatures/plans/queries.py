"""Named jobs over a folder of input tables.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame;
``tables_dir`` holds ``claim_lines.parquet``, ``audit_findings.parquet`` and
the other inputs. The run parameters are those of ``DEFAULT_CONFIG``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimfeatures.config import DEFAULT_CONFIG, N_DIAGS, N_ECODES
from claimfeatures.functions import expressions as X
from claimfeatures.operators import admissions, cleaning, codes, drift, drg, features, members, prices, scores, stays, versions
from claimfeatures.plans import pipeline
from claimfeatures.sources import tables as T

CFG = DEFAULT_CONFIG
KEYS = admissions.ROLLUP_KEYS


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return T.read_table(spark, d, T.CLAIM_LINES)


def _findings(spark: SparkSession, d: str) -> DataFrame:
    return T.read_table(spark, d, T.AUDIT_FINDINGS)


def _targets(spark: SparkSession, d: str) -> DataFrame:
    return T.read_table(spark, d, T.AUDIT_TARGETS)


# ====================================================================== lines


def admission_key(spark: SparkSession, d: str) -> DataFrame:
    """Admission key of every claim line."""
    return cleaning.with_admission_key(_lines(spark, d), CFG).select("claim_id", "line_seq", "admit_key")


def clean_attributes(spark: SparkSession, d: str) -> DataFrame:
    """Dates cut to 8 characters, missing attributes as 'no_data'."""
    return _lines(spark, d).select("claim_id", "line_seq", *cleaning.clean_attribute_columns())


def default_amounts(spark: SparkSession, d: str) -> DataFrame:
    """Units and the eight claim amounts with null read as 0."""
    return _lines(spark, d).select("claim_id", "line_seq", *cleaning.default_amount_columns())


def participation_flag(spark: SparkSession, d: str) -> DataFrame:
    """Y/N participation flag from the free-text description."""
    return _lines(spark, d).select(
        "claim_id", "line_seq", "par_code_desc", X.participation_flag(F.col("par_code_desc")).alias("par_code")
    )


def normalize_drg(spark: SparkSession, d: str) -> DataFrame:
    """Three-digit DRG from the billed spelling."""
    return _lines(spark, d).select(
        "claim_id", "line_seq", "allowed_drg", X.normalize_drg(F.col("allowed_drg")).alias("drg")
    )


def split_drg_severity(spark: SparkSession, d: str) -> DataFrame:
    """Billed DRG split into DRG and severity digit."""
    drg_col, soi = X.split_drg_severity(F.col("allowed_drg"))
    return _lines(spark, d).select("claim_id", "line_seq", "allowed_drg", drg_col.alias("drg"), soi.alias("soi"))


def grouper_keys(spark: SparkSession, d: str) -> DataFrame:
    """MS, APR and AP master editions from the admission year."""
    return _lines(spark, d).select(
        "claim_id",
        "line_seq",
        "admit_date",
        X.grouper_key(F.col("admit_date"), CFG.ms_editions).alias("ms_key"),
        X.grouper_key(F.col("admit_date"), CFG.apr_editions).alias("apr_key"),
        F.lit(CFG.ap_edition).alias("ap_key"),
    )


def validate_codes(spark: SparkSession, d: str) -> DataFrame:
    """The 51 code columns with invalid values replaced by '0'."""
    return cleaning.validate_codes(_lines(spark, d))


def date_spans(spark: SparkSession, d: str) -> DataFrame:
    """Stay in days and age in years (rounded up) from text dates."""
    adm, dis, dob = (X.first8(F.col(c)) for c in ("admit_date", "discharge_date", "dob"))
    return _lines(spark, d).select(
        "claim_id",
        "line_seq",
        X.day_span(dis, adm).alias("stay_days"),
        X.age_years(adm, dob).alias("age_years"),
    )


def distinct_procedures(spark: SparkSession, d: str) -> DataFrame:
    """A line's first ten distinct procedures, unprefixed, padded."""
    items = F.transform(F.array(*cleaning.PROC_COLS), lambda x: F.coalesce(x, F.lit("null")))
    return _lines(spark, d).select("claim_id", "line_seq", X.distinct_code_slots(items, 10).alias("procs"))


def diagnosis_categories(spark: SparkSession, d: str) -> DataFrame:
    """Distinct three-character diagnosis categories in ordinary and E slots."""
    diag_slots, e_slots = X.diagnosis_category_slots(F.array(*cleaning.DIAG_COLS), N_DIAGS, N_ECODES)
    return _lines(spark, d).select("claim_id", "line_seq", diag_slots.alias("diag_slots"), e_slots.alias("e_slots"))


def reformat_codes(spark: SparkSession, d: str) -> DataFrame:
    """The three procedure reformatting styles for every distinct value."""
    values = _lines(spark, d).select(F.explode(F.array(*cleaning.PROC_COLS)).alias("code")).distinct()
    c = F.col("code")
    return values.select(
        "code",
        X.remove_first_underscore(c).alias("no_underscore"),
        X.remove_period(c).alias("no_period"),
        X.add_period(c).alias("with_period"),
    )


# ====================================================================== audits


def family_from_group(spark: SparkSession, d: str) -> DataFrame:
    """Requested DRG family of each training audit from its group."""
    return _findings(spark, d).select(
        "claim_id",
        "concept_id",
        "concept_group",
        X.family_from_group(F.col("concept_group"), CFG.default_family).alias("requested_type"),
    )


def family_from_concept(spark: SparkSession, d: str) -> DataFrame:
    """Requested DRG family of each scoring audit from its concept id."""
    return _targets(spark, d).select(
        "claim_id",
        "concept_id",
        X.family_from_concept(F.col("concept_id"), CFG.default_family).alias("requested_type"),
    )


def distinct_audits(spark: SparkSession, d: str) -> DataFrame:
    """Training audits without exact repeats."""
    return admissions.distinct_audits(_findings(spark, d).select("claim_id", "concept_id", "concept_group", "gross_id_amt"))


def _keyed_lines(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.with_admission_key(_lines(spark, d), CFG)


def audited_admissions(spark: SparkSession, d: str) -> DataFrame:
    """Admissions holding an audited claim, with each audit's attributes."""
    return admissions.audited_admissions(_keyed_lines(spark, d), _findings(spark, d), labelled=True)


def propagate_labels(spark: SparkSession, d: str) -> DataFrame:
    """Every line of an audited admission once per label of it."""
    keyed = _keyed_lines(spark, d)
    labels = admissions.audited_admissions(keyed, _findings(spark, d), labelled=True)
    return admissions.propagate_labels(keyed, labels).select(
        "claim_id",
        "line_seq",
        "admit_key",
        "concept_id",
        "concept_group",
        X.family_from_group(F.col("concept_group"), CFG.default_family).alias("requested_type"),
        "label",
    )


def eligible_lines(spark: SparkSession, d: str) -> DataFrame:
    """Labelled lines that pass eligibility."""
    keyed = _keyed_lines(spark, d)
    labels = admissions.audited_admissions(keyed, _findings(spark, d)).filter("admit_key is not null")
    labelled = cleaning.labelled_lines(cleaning.possibly_eligible(keyed, CFG), labels, CFG)
    return cleaning.eligible_lines(labelled, CFG).select(
        "claim_id", "line_seq", "admit_key", "concept_id", F.col("claim_amount").alias("allowed")
    )


def eligibility_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Labelled lines that eligibility drops, with the first rule broken.

    Runs the training extraction, which writes the feature file and this
    quarantine table beside it (in a fresh folder under the session's
    checkpoint folder), and returns the written quarantine table.
    """
    root = T.work_dir(spark, "training-run")
    _, quarantine_path = pipeline.write_run(T.load_inputs(spark, d), root, "run", CFG, labelled=True)
    return spark.read.parquet(quarantine_path)


def audited_admission_amounts(spark: SparkSession, d: str) -> DataFrame:
    """Per audited admission and concept: billed, allowed and paid maxima and
    the audit-identified amount, before any code work."""
    keyed = _keyed_lines(spark, d)
    labels = admissions.audited_admissions(keyed, _findings(spark, d)).filter("admit_key is not null")
    rolled = admissions.rollup_admissions(admissions.audited_lines(keyed, labels, CFG), admissions.label_groups(labels, CFG))
    return rolled.select(
        "admit_key",
        F.col("member").alias("member_id"),
        "concept_id",
        "requested_type",
        "line_count",
        "billed",
        "allowed",
        (F.col("allowed") - F.col("copay") - F.col("deductible")).alias("paid"),
        "label",
    )


# ====================================================================== codes


def _all_code_sets(spark: SparkSession, d: str) -> DataFrame:
    lines = _lines(spark, d).select("claim_id", *cleaning.code_array_columns())
    return codes.code_sets(lines)


def detect_code_version(spark: SparkSession, d: str) -> DataFrame:
    """ICD version of every distinct validated code set of a claim."""
    return _all_code_sets(spark, d).select("claim_id", "admit_diag", "diags", "procs", "version")


def split_external_causes(spark: SparkSession, d: str) -> DataFrame:
    """Code sets with external-cause diagnoses split out."""
    return codes.split_external_causes(_all_code_sets(spark, d))


def unpivot_diagnoses(spark: SparkSession, d: str) -> DataFrame:
    """One row per diagnosis and position of ICD-10 code sets."""
    return codes.unpivot_diagnoses(codes.split_external_causes(_all_code_sets(spark, d)))


def unpivot_procedures(spark: SparkSession, d: str) -> DataFrame:
    """One row per procedure slot of ICD-10 code sets."""
    return codes.unpivot_procedures(codes.split_external_causes(_all_code_sets(spark, d)))


def read_crosswalk(spark: SparkSession, d: str) -> DataFrame:
    """Both crosswalks as (kind, icd10, icd9); diagnosis dots removed."""
    return codes.crosswalk_pairs(T.read_table(spark, d, T.DIAG_CROSSWALK), T.read_table(spark, d, T.PROC_CROSSWALK))


def collapse_crosswalk(spark: SparkSession, d: str) -> DataFrame:
    """Each ICD-10 code's sorted ICD-9 targets per crosswalk kind."""
    return codes.collapse_crosswalk(read_crosswalk(spark, d))


def translate_diagnoses(spark: SparkSession, d: str, counted: bool = False) -> DataFrame:
    """ICD-10 diagnoses with their ICD-9 targets; ``counted``: equal ones
    once, with their number."""
    rows = unpivot_diagnoses(spark, d)
    return codes.translate(codes.counted(rows) if counted else rows, collapse_crosswalk(spark, d), "diag")


def translate_procedures(spark: SparkSession, d: str, counted: bool = False) -> DataFrame:
    """ICD-10 procedures, reformatted, with their ICD-9 targets; ``counted``:
    equal ones once, with their number."""
    rows = codes.reformat_procedure_rows(unpivot_procedures(spark, d))
    return codes.translate(codes.counted(rows) if counted else rows, collapse_crosswalk(spark, d), "proc")


def regroup_diagnoses(spark: SparkSession, d: str) -> DataFrame:
    """Each ICD-10 claim's translated diagnoses as ordinary, admitting and
    external-cause lists."""
    grouped = codes.full_lists(translate_diagnoses(spark, d, counted=True))
    return grouped.select(
        "claim_id",
        codes.expand_range("s", "d").alias("diag_list"),
        codes.expand_range("s", "a").alias("admit_list"),
        codes.expand_range("s", "e").alias("ecode_list"),
    )


def regroup_procedures(spark: SparkSession, d: str) -> DataFrame:
    """Each ICD-10 claim's translated procedures as one list."""
    grouped = codes.full_lists(translate_procedures(spark, d, counted=True))
    return grouped.select("claim_id", codes.expand_range("s").alias("proc_list"))


def spread_codes(spark: SparkSession, d: str) -> DataFrame:
    """A claim's diagnosis list laid out in 25 prefixed slots."""
    slots = F.coalesce("diags", X.spread_codes(F.array().cast("array<string>"), N_DIAGS))
    return _diagnosis_slots(spark, d).select("claim_id", slots.alias("slots"))


def first_code(spark: SparkSession, d: str) -> DataFrame:
    """A claim's admitting diagnosis list reduced to one prefixed code."""
    first = F.coalesce("admit_diag", X.first_code(F.array().cast("array<string>")))
    return _diagnosis_slots(spark, d).select("claim_id", first.alias("diag_admit"))


def _diagnosis_slots(spark: SparkSession, d: str) -> DataFrame:
    """Slots of every ICD-10 claim, taken from as many items as can fill them."""
    rows = translate_diagnoses(spark, d, counted=True)
    return rows.select("claim_id").distinct().join(codes.icd10_diagnosis_slots(rows), "claim_id", "left")


def harmonize_codes(spark: SparkSession, d: str) -> DataFrame:
    """Code rows of eligible labelled lines in ICD-9 slots: one per ICD-10
    claim and one per ICD-9 code set."""
    return pipeline.build_stages(T.load_inputs(spark, d), CFG).code_rows


# ====================================================================== admissions


def _stages(spark: SparkSession, d: str) -> pipeline.Stages:
    return pipeline.build_stages(T.load_inputs(spark, d), CFG)


def rollup_admissions(spark: SparkSession, d: str) -> DataFrame:
    """Eligible labelled lines rolled up to admission groups."""
    return _stages(spark, d).rollup


def _valued(spark: SparkSession, d: str) -> DataFrame:
    return pipeline.valued_admissions(T.load_inputs(spark, d), CFG)


def code_tokens(spark: SparkSession, d: str) -> DataFrame:
    """The 54 rolled-up code columns as model tokens."""
    return _stages(spark, d).rollup.select(features.row_key_column(), *features.code_token_columns())


def categorical_tokens(spark: SparkSession, d: str) -> DataFrame:
    """Categorical attributes as underscore-prefixed tokens."""
    return _stages(spark, d).rollup.select(features.row_key_column(), *features.categorical_token_columns())


def age_at_admission(spark: SparkSession, d: str) -> DataFrame:
    """Age in years, rounded up, at admission."""
    return _stages(spark, d).rollup.select(*KEYS, features.age_column())


def length_of_stay(spark: SparkSession, d: str) -> DataFrame:
    """Stay in days, at least one."""
    return _stages(spark, d).rollup.select(*KEYS, features.los_column())


def payment_features(spark: SparkSession, d: str) -> DataFrame:
    """Billed, allowed, paid and paid-to-billed ratio."""
    return _stages(spark, d).rollup.select(*KEYS, *features.payment_columns())


def row_key(spark: SparkSession, d: str) -> DataFrame:
    """Output key of every admission and concept."""
    return _stages(spark, d).rollup.select(*KEYS, features.row_key_column())


def payer_mean(spark: SparkSession, d: str) -> DataFrame:
    """Mean allowed per payer over APR-requested admissions."""
    return drg.payer_mean(_stages(spark, d).rollup)


def payer_median(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median allowed per payer over APR-requested admissions."""
    return drg.payer_median(_stages(spark, d).rollup)


def relative_cost(spark: SparkSession, d: str) -> DataFrame:
    """Allowed relative to the payer's APR mean."""
    rollup = _stages(spark, d).rollup
    return drg.relative_cost(rollup, drg.payer_mean(rollup)).select(*KEYS, "allowed", "cost_ratio")


def read_drg_master(spark: SparkSession, d: str) -> DataFrame:
    """The DRG master's five valuation fields."""
    return drg.read_drg_master(T.read_table(spark, d, T.DRG_MASTER))


def pivot_severity(spark: SparkSession, d: str) -> DataFrame:
    """Weight and GMLOS per severity for each DRG and edition."""
    return drg.pivot_severity(read_drg_master(spark, d))


def drg_weight_lookup(spark: SparkSession, d: str) -> DataFrame:
    """MS, APR and AP weights attached to each admission."""
    rollup = _stages(spark, d).rollup
    looked = drg.drg_weight_lookup(rollup, pivot_severity(spark, d), CFG)
    return looked.select(*KEYS, "drg", *drg.LOOKUP_COLS)


def resolve_family(spark: SparkSession, d: str) -> DataFrame:
    """The DRG family that values each admission."""
    return _valued(spark, d).select(*KEYS, "drg_type")


def fallback_weights(spark: SparkSession, d: str) -> DataFrame:
    """Severity weights and GMLOS with cross-family fallbacks."""
    return _valued(spark, d).select(*KEYS, *[f"w{i}" for i in range(1, 5)], *[f"g{i}" for i in range(1, 5)])


def estimate_severity(spark: SparkSession, d: str) -> DataFrame:
    """Estimated severity, DRG weight and GMLOS."""
    return _valued(spark, d).select(*KEYS, "drg_type", "soi", "drg_weight", "gmlos")


def _with_counts(valued: DataFrame) -> DataFrame:
    tokens = valued.select("*", *[c for c in features.code_token_columns()[:N_DIAGS]])
    counts = features.complication_count_columns([F.col(c) for c in features.TOKEN_DIAGS], CFG.complications)
    return tokens.select("*", *counts)


def complication_counts(spark: SparkSession, d: str) -> DataFrame:
    """CC and MCC counts under the resolved family."""
    return _with_counts(_valued(spark, d)).select(*KEYS, "drg_type", "cc_cnt", "mcc_cnt")


def training_features(spark: SparkSession, d: str) -> DataFrame:
    """The 80-column labelled feature table."""
    return pipeline.training_features(T.load_inputs(spark, d, labelled=True), CFG)


def scoring_features(spark: SparkSession, d: str) -> DataFrame:
    """The 79-column feature table of open audits."""
    return pipeline.scoring_features(T.load_inputs(spark, d, labelled=False), CFG)


# ====================================================================== reports


def provider_case_mix(spark: SparkSession, d: str) -> DataFrame:
    """Case-mix index and cost profile per provider."""
    return (
        _valued(spark, d)
        .groupBy("provider")
        .agg(
            F.count(F.lit(1)).alias("n_admissions"),
            F.avg("drg_weight").alias("case_mix_index"),
            F.avg("allowed").alias("mean_allowed"),
            F.sum("label").alias("total_label"),
        )
    )


def concept_label_summary(spark: SparkSession, d: str) -> DataFrame:
    """Audited admissions and identified amounts per concept group.

    Two-level aggregation (per group and admission, then per group) counts
    distinct admissions without a distinct aggregate.
    """
    labels = audited_admissions(spark, d).filter(F.col("admit_key").isNotNull())
    per_adm = labels.groupBy("concept_group", "admit_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("s"), F.count("label").alias("c")
    )
    return per_adm.groupBy("concept_group").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_admissions"),
        F.sum("s").alias("total_label"),
        F.try_divide(F.sum("s"), F.sum("c")).alias("mean_label"),
    )


def severity_mix(spark: SparkSession, d: str) -> DataFrame:
    """Share of feature rows per resolved family and severity."""
    counts = _valued(spark, d).groupBy("drg_type", "soi").agg(F.count(F.lit(1)).alias("n_rows"))
    # The grouped table has one row per (family, severity) pair, a handful,
    # so the total is taken over it in a single window.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("drg_type", "soi", "n_rows", (F.col("n_rows") / total).alias("share"))


def complication_prevalence(spark: SparkSession, d: str) -> DataFrame:
    """Share of admissions with complications per resolved family."""
    counted = _with_counts(_valued(spark, d))
    return counted.groupBy("drg_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("cc_cnt") > 0, 1)).alias("n_cc"),
        F.count(F.when(F.col("mcc_cnt") > 0, 1)).alias("n_mcc"),
        F.avg("cc_cnt").alias("mean_cc"),
        F.avg("mcc_cnt").alias("mean_mcc"),
    )


def drg_family_outcomes(spark: SparkSession, d: str) -> DataFrame:
    """How requested families resolve, with missing and default weights."""
    v = _valued(spark, d)
    default = (F.col("drg_weight") == 1.0) & (
        (F.col("requested_type") != F.col("drg_type")) | (F.col("drg_type") == "_no_data")
    )
    return v.groupBy("requested_type", "drg_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("drg_weight").isNull(), 1)).alias("n_null_weight"),
        F.count(F.when(default, 1)).alias("n_default_weight"),
    )


def audit_label_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Admissions and concepts with several different audit amounts."""
    labels = audited_admissions(spark, d).filter(F.col("admit_key").isNotNull() & F.col("label").isNotNull())
    distinct = labels.select("admit_key", "concept_id", "label").distinct()
    return (
        distinct.groupBy("admit_key", "concept_id")
        .agg(F.count(F.lit(1)).alias("n_labels"), F.min("label").alias("min_label"), F.max("label").alias("max_label"))
        .filter(F.col("n_labels") >= 2)
    )


def family_rule_disagreement(spark: SparkSession, d: str) -> DataFrame:
    """Training audits whose group and concept rules disagree."""
    a = _findings(spark, d)
    g = X.family_from_group(F.col("concept_group"), CFG.default_family)
    c = X.family_from_concept(F.col("concept_id"), CFG.default_family)
    per = a.groupBy("concept_id", "concept_group").agg(F.count(F.lit(1)).alias("n_rows"))
    return per.select("concept_id", "concept_group", g.alias("group_family"), c.alias("concept_family"), "n_rows").filter(
        ~F.col("group_family").eqNullSafe(F.col("concept_family"))
    )


def orphan_audits(spark: SparkSession, d: str) -> DataFrame:
    """Audit rows whose claim is on no claim line."""
    f = _findings(spark, d).select(F.lit("findings").alias("source"), "claim_id", "concept_id")
    t = _targets(spark, d).select(F.lit("targets").alias("source"), "claim_id", "concept_id")
    per = f.unionByName(t).groupBy("source", "claim_id", "concept_id").agg(F.count(F.lit(1)).alias("n_rows"))
    claims = _lines(spark, d).select("claim_id").distinct()
    return per.join(claims, "claim_id", "left_anti").select("source", "claim_id", "concept_id", "n_rows")


def duplicate_claim_lines(spark: SparkSession, d: str) -> DataFrame:
    """Claim lines delivered more than once, identical in every column."""
    return cleaning.repeated_lines(_lines(spark, d), "claim_id", "line_seq", "last_update")


def claim_code_quality(spark: SparkSession, d: str) -> DataFrame:
    """Null, invalid and valid counts per code column."""
    lines = _lines(spark, d)
    aggs = []
    for c in cleaning.CODE_COLS:
        col = F.col(c)
        valid = X.validate_code(col) != "0"
        aggs += [
            F.count(F.when(col.isNull(), 1)).alias(f"{c}__null"),
            F.count(F.when(col.isNotNull() & ~valid, 1)).alias(f"{c}__invalid"),
            F.count(F.when(valid, 1)).alias(f"{c}__valid"),
        ]
    wide = lines.agg(F.count(F.lit(1)).alias("n_lines"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("n_null"),
                F.col(f"{c}__invalid").alias("n_invalid"),
                F.col(f"{c}__valid").alias("n_valid"),
            )
            for c in cleaning.CODE_COLS
        ]
    )
    return wide.select("n_lines", F.inline(rows)).select("column_name", "n_lines", "n_null", "n_invalid", "n_valid")


def date_quality(spark: SparkSession, d: str) -> DataFrame:
    """Missing, placeholder, invalid and valid date counts per date column."""
    lines = _lines(spark, d)
    names = ["admit_date", "discharge_date", "dob"]
    aggs = []
    for c in names:
        col = F.col(c)
        day = X.first8(col)
        placeholder = col.isNotNull() & (day == "11000101")
        valid = X.valid_day(day).isNotNull()
        aggs += [
            F.count(F.when(col.isNull(), 1)).alias(f"{c}__null"),
            F.count(F.when(placeholder, 1)).alias(f"{c}__placeholder"),
            F.count(F.when(col.isNotNull() & ~placeholder & ~valid, 1)).alias(f"{c}__invalid"),
            F.count(F.when(valid, 1)).alias(f"{c}__valid"),
            F.count(F.when(valid & (F.length(col) > 8), 1)).alias(f"{c}__time"),
        ]
    wide = lines.agg(F.count(F.lit(1)).alias("n_lines"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("n_null"),
                F.col(f"{c}__placeholder").alias("n_placeholder"),
                F.col(f"{c}__invalid").alias("n_invalid"),
                F.col(f"{c}__valid").alias("n_valid"),
                F.col(f"{c}__time").alias("n_with_time"),
            )
            for c in names
        ]
    )
    return wide.select("n_lines", F.inline(rows)).select(
        "column_name", "n_lines", "n_null", "n_placeholder", "n_invalid", "n_valid", "n_with_time"
    )


def crosswalk_gaps(spark: SparkSession, d: str) -> DataFrame:
    """ICD-10 codes on claims that the crosswalks cannot translate."""
    split = codes.split_external_causes(_all_code_sets(spark, d))
    dx = codes.unpivot_diagnoses(split).select(F.lit("diag").alias("kind"), "claim_id", "code")
    px = codes.reformat_procedure_rows(codes.unpivot_procedures(split)).select(
        F.lit("proc").alias("kind"), "claim_id", "code"
    )
    rows = dx.unionByName(px).filter(F.col("code") != "0")
    keys = collapse_crosswalk(spark, d).select("kind", F.col("icd10").alias("code"))
    gaps = rows.join(keys, ["kind", "code"], "left_anti")
    per_claim = gaps.groupBy("kind", "code", "claim_id").agg(F.count(F.lit(1)).alias("n"))
    return per_claim.groupBy("kind", "code").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_claims"))


def mixed_version_admissions(spark: SparkSession, d: str) -> DataFrame:
    """Admissions whose claims mix ICD-9 and ICD-10 coding."""
    versions = _all_code_sets(spark, d).select("claim_id", "version").distinct()
    per_claim = versions.groupBy("claim_id").agg(
        F.max((F.col("version") == 9).cast("int")).alias("v9"),
        F.max((F.col("version") == 10).cast("int")).alias("v10"),
    )
    pairs = admissions.claim_admissions(_keyed_lines(spark, d)).filter(F.col("admit_key").isNotNull())
    joined = pairs.join(per_claim, "claim_id")
    return (
        joined.groupBy("admit_key")
        .agg(
            F.count(F.lit(1)).alias("n_claims"),
            F.sum("v9").cast("long").alias("n_v9"),
            F.sum("v10").cast("long").alias("n_v10"),
        )
        .filter((F.col("n_v9") > 0) & (F.col("n_v10") > 0))
    )


def score_run_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per payer and score date: rows, keys, repeats, nulls and score range.

    Rows are first reduced to distinct full rows with a count, then to keys,
    so every level is a partial aggregation.
    """
    s = T.read_table(spark, d, T.MODEL_SCORES)
    full = s.groupBy("payer", "score_date", "row_key", "score").agg(F.count(F.lit(1)).alias("c"))
    per_key = full.groupBy("payer", "score_date", "row_key").agg(
        F.sum("c").alias("rows"),
        F.sum(F.col("c") - 1).alias("repeats"),
        F.sum(F.when(F.col("score").isNull(), F.col("c"))).alias("nulls"),
        F.sum(F.col("score") * F.col("c")).alias("ssum"),
        F.sum(F.when(F.col("score").isNotNull(), F.col("c"))).alias("scount"),
        F.min("score").alias("smin"),
        F.max("score").alias("smax"),
    )
    return per_key.groupBy("payer", "score_date").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.sum("repeats").cast("long").alias("n_repeated"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("n_null_score"),
        F.try_divide(F.sum("ssum"), F.sum("scount")).alias("mean_score"),
        F.min("smin").alias("min_score"),
        F.max("smax").alias("max_score"),
    )


# ====================================================================== reviews


def readmissions(spark: SparkSession, d: str) -> DataFrame:
    """Stays that began within 30 days after the same member left an earlier one."""
    return stays.readmissions(stays.hospital_stays(_lines(spark, d)))


def final_claims(spark: SparkSession, d: str) -> DataFrame:
    """The version of each claim that stands after all adjustments."""
    return versions.final_claims(_lines(spark, d))


def audit_worklist(spark: SparkSession, d: str) -> DataFrame:
    """Open audits in the order of review, with score and money at stake."""
    runs = T.read_table(spark, d, T.MODEL_SCORES)
    return scores.audit_worklist(_lines(spark, d), _targets(spark, d), _findings(spark, d), runs, CFG)


def score_backtest(spark: SparkSession, d: str) -> DataFrame:
    """Findings and money captured in each band of past model scores."""
    runs = T.read_table(spark, d, T.MODEL_SCORES)
    return scores.score_backtest(spark, runs, audited_admissions(spark, d), CFG.payer)


def score_calibration(spark: SparkSession, d: str) -> DataFrame:
    """The chance of a finding behind each model score, learnt from closed audits."""
    runs = T.read_table(spark, d, T.MODEL_SCORES)
    return scores.score_calibration(runs, audited_admissions(spark, d), CFG.payer)


def overlapping_stays(spark: SparkSession, d: str) -> DataFrame:
    """Pairs of stays that put one member in two hospitals on the same night."""
    return stays.overlapping_stays(stays.hospital_stays(_lines(spark, d)))


def member_identities(spark: SparkSession, d: str) -> DataFrame:
    """The person behind each plain and unique member id."""
    return members.member_identities(_lines(spark, d))


def provider_peer_prices(spark: SparkSession, d: str) -> DataFrame:
    """What each provider is paid beside other providers' cases of the same DRG."""
    return prices.provider_peer_prices(prices.priced_cases(_lines(spark, d), CFG))


def feature_drift(spark: SparkSession, d: str) -> DataFrame:
    """Distance between training and scoring table, for every feature."""
    train, score = training_features(spark, d), scoring_features(spark, d)
    return drift.feature_drift(train, score, [c for c in score.columns if c != "admit_key"])


# ====================================================================== export

EXPORT_PAYER = "HPX"
EXPORT_RUN_DATE = "20190108"


# ====================================================================== model

SCORE_RUN_DATE = "20190108"

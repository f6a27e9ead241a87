"""The extraction pipeline as one lazy plan.

Training and scoring share every step; they differ only in the audits read
(findings with a label, or open targets), the rule that derives the
requested DRG family, and the label column.

Shuffles of the whole job at scale: distinct (claim, admission) pairs with
the audit join; lines to audited admissions on the admission key; distinct
code sets; code rows to lines on claim id; the rollup on its keys. Adaptive
execution broadcasts a side of a join once it turns out small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimfeatures.config import DEFAULT_CONFIG, RunConfig
from claimfeatures.operators import admissions, cleaning, codes, drg, features
from claimfeatures.sources.tables import Inputs, checkpointed


@dataclass
class Stages:
    """Intermediate DataFrames of one run, for reports built on them."""

    labelled: DataFrame
    eligible: DataFrame
    code_rows: DataFrame
    rollup: DataFrame


def build_stages(
    inputs: Inputs, cfg: RunConfig = DEFAULT_CONFIG, labelled: bool = True, labels: DataFrame | None = None
) -> Stages:
    """Builds the line-to-admission part of the job.

    The audited admissions and their eligible lines each feed several
    branches; they are checkpointed into the shared checkpoint folder, so the
    joins over all claim lines run once, and a lost executor resumes from the
    written rows. A caller that knows the audited admissions of the lines
    passes them as ``labels``, which spares a pass over the lines.
    """
    keyed = cleaning.with_admission_key(inputs.claim_lines, cfg)
    if labels is None:
        labels = admissions.audited_admissions(keyed, inputs.audits, labelled, cfg.member_fallback)
    labels = checkpointed(labels.filter("admit_key is not null"))
    eligible = checkpointed(admissions.audited_lines(keyed, labels, cfg))
    code_rows = codes.harmonize_codes(eligible, inputs.diag_crosswalk, inputs.proc_crosswalk)
    groups = admissions.label_groups(labels, cfg, labelled)
    rollup = admissions.rollup_admissions(eligible, groups, codes.claim_code_maxima(code_rows))
    return Stages(cleaning.labelled_lines(keyed, labels, cfg, labelled), eligible, code_rows, rollup)


def valued_admissions(
    inputs: Inputs,
    cfg: RunConfig = DEFAULT_CONFIG,
    labelled: bool = True,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Rolled-up admissions with cost ratio, DRG lookups, resolved family,
    fallback weights and severity."""
    stages = build_stages(inputs, cfg, labelled)
    return drg.value_admissions(stages.rollup, inputs.drg_master, cfg, baseline)


def extract_features(
    inputs: Inputs,
    cfg: RunConfig = DEFAULT_CONFIG,
    labelled: bool = True,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Feature rows: 80 columns for training (last is the label), 79 for
    scoring. ``baseline`` optionally fixes the payer means (for example the
    training run's) instead of taking them from this batch."""
    valued = valued_admissions(inputs, cfg, labelled, baseline)
    return features.feature_layout(valued, cfg.complications, labelled)


def training_features(inputs: Inputs, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return extract_features(inputs, cfg, labelled=True)


def scoring_features(inputs: Inputs, cfg: RunConfig = DEFAULT_CONFIG, baseline: DataFrame | None = None) -> DataFrame:
    return extract_features(inputs, cfg, labelled=False, baseline=baseline)


def write_run(
    inputs: Inputs,
    root: str,
    run_date: str,
    cfg: RunConfig = DEFAULT_CONFIG,
    labelled: bool = True,
) -> tuple[str, str]:
    """Writes one run's feature file and, beside it, the labelled lines that
    failed eligibility with the first rule each breaks. Returns both paths."""
    from claimfeatures.sources import files

    stages = build_stages(inputs, cfg, labelled)
    valued = drg.value_admissions(stages.rollup, inputs.drg_master, cfg)
    feats = features.feature_layout(valued, cfg.complications, labelled)
    quarantined = cleaning.quarantined_lines(stages.labelled, cfg).select(
        "claim_id", "line_seq", "admit_key", "concept_id", "reason"
    )
    return files.write_features(feats, root, run_date), files.write_quarantine(quarantined, root, run_date)

"""Admission-level feature tables from hospital insurance claim lines.

The package turns claim lines, audit findings, ICD-10 to ICD-9 crosswalks and
a DRG master into one machine-learning row per audited admission and concept,
for training (with the audit-identified amount as label) and for scoring.
Every step is a DataFrame transformation built from Spark's own functions.
"""

from claimfeatures.config import DEFAULT_CONFIG, RunConfig

__all__ = ["DEFAULT_CONFIG", "RunConfig"]

"""Run configuration for the claim feature pipeline.

Everything that the extraction treats as a launch parameter lives in one
frozen object, so a run is reproducible from its config alone and every
value reaches Spark as a literal that Catalyst can fold.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Editions:
    """DRG master editions (grouper keys) of one DRG family by admission year.

    ``before`` applies to years sorting below the first listed year,
    ``by_year`` to the listed years and ``later`` to every other value.
    Years are compared as text, exactly as the feeds deliver them.
    """

    before: str
    by_year: tuple[tuple[str, str], ...]
    later: str


# Default grouper editions of each DRG family: MS, APR and AP.
MS_EDITIONS = Editions("16", (("2013", "25"), ("2014", "37"), ("2015", "45")), "52")
APR_EDITIONS = Editions("23", (("2013", "28"), ("2014", "35"), ("2015", "49")), "59")
AP_EDITION = "43"


@dataclass(frozen=True)
class ComplicationPatterns:
    """Whole-value regular expressions over bare ICD-9 diagnosis codes.

    A diagnosis counts as a complication (CC) or major complication (MCC)
    of the family that values the admission. The AP family has no CC list.
    """

    apr_cc: str
    apr_mcc: str
    ms_cc: str
    ms_mcc: str
    ap_mcc: str


# Example complication lists used by the bundled reports and tests. Real runs
# pass the payer's own lists.
EXAMPLE_COMPLICATIONS = ComplicationPatterns(
    apr_cc="4[0-2][0-9]{1,2}",
    apr_mcc="5[0-4][0-9]{1,2}",
    ms_cc="4[0-3][0-9]{1,2}",
    ms_mcc="5[0-2][0-9]{1,2}",
    ap_mcc="5[0-3][0-9]{1,2}",
)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one extraction run.

    payer: the run's payer; it is written into every admission key and the
        feed's own payer column is ignored.
    default_family: requested DRG family for audits whose group or concept
        names none of MS, APR, AP.
    admitted_after: admissions must be admitted strictly after this
        ``yyyyMMdd`` day.
    min_allowed: lines must have an allowed amount strictly above this.
    member_fallback: ``"claim_id"`` keys admissions without a member by the
        claim id; ``"claim_suffix"`` uses characters 12-22 of the claim id, as
        some payers' claim numbers embed the member there.
    """

    payer: str = "HPX"
    default_family: str = "_MS-DRG"
    admitted_after: str = "20121231"
    min_allowed: float = 1000.0
    ms_editions: Editions = MS_EDITIONS
    apr_editions: Editions = APR_EDITIONS
    ap_edition: str = AP_EDITION
    complications: ComplicationPatterns = EXAMPLE_COMPLICATIONS
    member_fallback: str = "claim_id"


DEFAULT_CONFIG = RunConfig()

# Token used for every missing categorical or code value in model features.
NO_DATA = "no_data"
NO_DATA_TOKEN = "_no_data"

N_DIAGS = 25
N_PROCS = 25
N_ECODES = 10

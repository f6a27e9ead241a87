"""One admission worked through the whole training pipeline by hand.

Two one-line claims of one member share an admission; only the first is
audited, and it fails eligibility, yet it labels the second (the label is
attached before the filter). All values are made up.
"""

from __future__ import annotations

import dataclasses

from claimfeatures.config import DEFAULT_CONFIG, ComplicationPatterns, RunConfig
from claimfeatures.plans import pipeline
from tests.builders import inputs

CFG = RunConfig(
    payer="X",
    complications=ComplicationPatterns(apr_cc="428[0-9]", apr_mcc="5849", ms_cc="zzz", ms_mcc="zzz", ap_mcc="zzz"),
)

COMMON = dict(member_id="M1", provider_id="P1", admit_date="20150310", dob="19600701", gender_id="F",
              par_code_desc="PAR", allowed_drg="1942")
LINES = [
    dict(COMMON, claim_id="C1", line_seq=1, discharge_date="20150311", discharge_status="30",
         claim_sub_amount=900.0, claim_amount=500.0, claim_copay=0.0, claim_deductible=0.0, diags=["I509"]),
    dict(COMMON, claim_id="C2", line_seq=1, discharge_date="20150314", discharge_status="01",
         claim_sub_amount=10000.0, claim_amount=6000.0, claim_copay=200.0, claim_deductible=800.0,
         diags=["I509", "W19XXXA", "N179"]),
]
AUDITS = [("C1", "APR-1", "APR", 750.0)]
DIAG_XW = [("I50.9", "428.0"), ("I50.9", "428.9"), ("W19.XXXA", "E888.9")]
MASTER = [("49", "194", str(s), w, g) for s, w, g in [(1, 0.5, 2.0), (2, 1.0, 3.0), (3, 2.0, 5.0), (4, 4.0, 8.0)]]


def test_worked_admission(spark):
    rows = pipeline.training_features(inputs(spark, LINES, AUDITS, DIAG_XW, (), MASTER), CFG).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    expected = {
        "payer": "_X", "admit_key": "_M1-P1-20150310X##_APR-1", "admit_month": "_03", "concept_id": "_APR-1",
        "min_discharge_status": "_01", "max_discharge_status": "_01", "gender": "_F", "lob": "_no_data",
        "bill_type": "_no_data", "par_code": "_Y", "dob": "19600701", "age": 55, "los": 4.0, "drg": "_194",
        "drg_type": "_APR-DRG", "soi": "_3", "drg_weight": 2.0, "gmlos": 5.0, "diag1": "_4280", "diag2": "_4289",
        "diag3": "_N179", "e_diag_1": "_E8889", "cc_cnt": 2, "mcc_cnt": 0, "claim_amt_billed": 10000.0,
        "claim_amt_allowed": 6000.0, "claim_amt_paid": 5000.0, "paid_to_billed_ratio": 0.5, "cob": 0.0,
        "grossidamt": 750.0,
    }
    for k, v in expected.items():
        assert r[k] == v, k
    others = [f"diag{i}" for i in range(4, 26)] + ["e_diag_2", "e_diag_3", "diag_admit"]
    others += [f"icd_proc{i}" for i in range(1, 26)]
    assert all(r[c] == "_no_data" for c in others)
    assert len(r) == 80


def test_scoring_matches_training_without_label(spark):
    """With a concept id that names the same family, scoring gives the
    training row without its label."""
    train = pipeline.training_features(inputs(spark, LINES, AUDITS, DIAG_XW, (), MASTER), CFG)
    score = pipeline.scoring_features(inputs(spark, LINES, [("C1", "APR-1")], DIAG_XW, (), MASTER, labelled=False), CFG)
    assert len(score.columns) == 79
    assert score.collect()[0].asDict() == train.drop("grossidamt").collect()[0].asDict()


def test_family_fallbacks(spark):
    """APR requested with only an MS row resolves to MS; MS with no row
    resolves to no_data with weight 1; AP with no row keeps a null weight."""
    base = dict(COMMON, line_seq=1, discharge_date="20150314", claim_amount=6000.0, diags=["4280"])
    lines = [dict(base, claim_id=c, member_id=c) for c in ("A1", "A2", "A3")]
    audits = [("A1", "c1", "APR", 1.0), ("A2", "c2", "MS", 1.0), ("A3", "c3", "AP", 1.0)]
    master = [("45", "194", None, 1.5, 4.0)]
    rows = {r["concept_id"]: r for r in pipeline.training_features(inputs(spark, lines, audits, (), (), master), CFG).collect()}
    assert (rows["_c1"]["drg_type"], rows["_c1"]["soi"], rows["_c1"]["drg_weight"]) == ("_MS-DRG", "_0", 1.5)
    assert rows["_c2"]["drg_type"] == "_MS-DRG"
    assert (rows["_c3"]["drg_type"], rows["_c3"]["drg_weight"]) == ("_AP-DRG", None)
    none_master = {r["concept_id"]: r for r in pipeline.training_features(inputs(spark, lines, audits), CFG).collect()}
    assert (none_master["_c2"]["drg_type"], none_master["_c2"]["drg_weight"]) == ("_no_data", 1.0)


def test_scoring_with_saved_baseline(spark):
    """A saved payer mean fixes the cost ratio: with a mean of 3000 the
    ratio is 2, which is at least every APR weight below 4, so severity 4."""
    baseline = spark.createDataFrame([("X", 3000.0)], "payer string, mean_allowed double")
    score = pipeline.scoring_features(
        inputs(spark, LINES, [("C1", "APR-1")], DIAG_XW, (), MASTER, labelled=False), CFG, baseline=baseline
    ).collect()[0]
    assert (score["soi"], score["drg_weight"], score["gmlos"]) == ("_4", 4.0, 8.0)


def test_lines_count_once_for_each_label_and_code_row(spark):
    """Two lines, of which one claim has two code sets, under three labels."""
    line = {"claim_id": "C1", "member_id": "m", "provider_id": "P", "admit_date": "20140101", "discharge_date": "20140105", "claim_amount": 2000.0}
    lines = [
        {**line, "line_seq": 1, "diags": ["4280"]}, {**line, "line_seq": 2, "diags": ["4281"]}, {**line, "line_seq": None, "diags": ["4281"]},
        {**line, "claim_id": "C2", "line_seq": 1, "diags": ["4101"], "claim_amount": 3000.0},
    ]
    audits = [("C1", "X", "MS", 10.0), ("C1", "X", "MS", 30.0), ("C2", "X", "MS", 20.0), ("C2", "X", "APR", 5.0), ("C2", "X", "APR", 5.0)]
    rows = pipeline.build_stages(inputs(spark, lines, audits), DEFAULT_CONFIG).rollup.collect()
    found = {r.requested_type: (r.line_count, r.allowed, r.label) for r in rows}
    # C1: 2 numbered lines x 2 code sets, C2: 1 x 1; 3 labels ask for MS, 1 for APR.
    assert found == {"_MS-DRG": (15, 3000.0, 30.0), "_APR-DRG": (5, 3000.0, 5.0)}


def test_audits_that_name_a_claim_by_its_suffix(spark):
    line = {"claim_id": "ABCDEFGHIJK12345678901", "line_seq": 1, "provider_id": "P", "admit_date": "20140101", "discharge_date": "20140105", "claim_amount": 2000.0}
    audits = [("12345678901", "X", "MS", 10.0), ("ABCDEFGHIJK12345678901", "Y", "MS", 10.0)]
    cfg = dataclasses.replace(DEFAULT_CONFIG, member_fallback="claim_suffix")
    rows = pipeline.build_stages(inputs(spark, [line], audits), cfg).rollup.collect()
    assert [(r.admit_key, r.concept_id) for r in rows] == [("12345678901-P-20140101HPX", "X")]

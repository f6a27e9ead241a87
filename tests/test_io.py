"""Round trips through the text readers, the feature writer and JDBC."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from claimfeatures.sources import files, text
from tests.builders import claim_rows


def _scratch():
    return tempfile.mkdtemp(prefix="cf-io-")


def test_read_claims_by_position(spark):
    lines = claim_rows(
        spark,
        [
            dict(claim_id="C1", line_seq=1, admit_date="201503100830", member_id="M1", provider_id="P1",
                 diags=["I509", "W19XXXA"], procs=["0DTJ0ZZ"], claim_amount=6000.5, claim_units=2.0,
                 par_code_desc="APR "),
            dict(claim_id="C2", line_seq=None, claim_amount=None, diags=[None] * 12 + ["Z99"]),
        ],
    )
    positions = text.claim_field_positions()
    by_pos = {p: c for c, p in positions.items()}
    as_text = lines.select(
        F.concat_ws(
            "\x01",
            *[F.coalesce(F.col(by_pos[p]).cast("string"), F.lit("")) if p in by_pos else F.lit("") for p in range(541)],
        ).alias("value")
    )
    folder = os.path.join(_scratch(), "claims")
    as_text.write.text(folder)
    back = text.read_claims(spark, folder)
    assert len(back.columns) == 74
    cols = sorted(positions)
    expected = lines.select(*cols).collect()
    got = back.select(*cols).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected), key=repr)


def test_positions_of_claim_fields(spark):
    """A line whose fields hold their own positions."""
    folder = os.path.join(_scratch(), "claims")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0"), "w") as fh:
        fh.write("\x01".join(str(p) for p in range(541)) + "\n")
    row = text.read_claims(spark, folder).first()
    expected = {
        "claim_id": "2", "line_seq": 5, "admit_date": "8", "discharge_date": "11", "insurance_lob": "20", "member_id": "26",
        "member_id_unique": "27", "dob": "30", "gender_id": "31", "provider_id": "33", "bill_type": "37", "allowed_drg": "40",
        "discharge_status": "44", "par_code_desc": "75", "admit_diag": "100", "claim_diag_1": "76", "claim_diag_12": "98",
        "claim_diag_13": "225", "claim_diag_25": "249", "icd_proc_1": "128", "icd_proc_6": "143", "icd_proc_7": "378",
        "icd_proc_25": "432", "claim_sub_amount": 108.0, "claim_units": 109.0, "claim_amount": 110.0, "claim_copay": 111.0,
        "claim_coinsurance": 112.0, "claim_deductible": 113.0, "claim_cob": 114.0, "claim_other_reduction": 115.0, "claim_paid": 117.0,
    }
    assert {name: row[name] for name in expected} == expected


def test_read_audits_keeps_blanks_and_nulls(spark):
    folder = os.path.join(_scratch(), "audits")
    os.makedirs(folder)
    # Made-up audit rows: one with a trailing blank in the group, one with
    # empty fields.
    with open(os.path.join(folder, "part-0.csv"), "w") as fh:
        fh.write("C1,APR-1,APR ,750.5\nC2,,,\nC1,APR-1,APR ,750.5\n")
    rows = text.read_audits(spark, folder, labelled=True).collect()
    assert [tuple(r) for r in rows] == [("C1", "APR-1", "APR ", 750.5), ("C2", None, None, None), ("C1", "APR-1", "APR ", 750.5)]
    scoring = text.read_audits(spark, folder, labelled=False).collect()
    assert [tuple(r) for r in scoring][0] == ("C1", "APR-1", None, None)


def test_feature_file_round_trip(spark):
    df = spark.createDataFrame(
        [("_a|b", 'say "x"', 1.5), ("", None, None)], "admit_key string, concept_id string, cob double"
    )
    root = _scratch()
    path = files.write_features(df, root, "20190108")
    with open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.startswith("part-")][0]) as fh:
        head = fh.readline()
    assert head == "admit_key|concept_id|cob\n"
    back = files.read_features(spark, path, df.schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted([("_a|b", 'say "x"', 1.5), (None, None, None)], key=repr)

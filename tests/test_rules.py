"""Column rules on hand-worked values."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimfeatures.config import APR_EDITIONS, MS_EDITIONS
from claimfeatures.functions import expressions as X


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_drg(spark):
    cases = {
        "7": "007", "65": "065", "60": "000", "10": "000", "0470": "470", "00470": "470", "000470": "470",
        "4702": "470", "04702": "470", "004702": "470", "4705": "000", "0141": "141", "470 ": "000",
        "UNK": "000", "": "000", None: None,
    }
    assert _one(spark, list(cases), X.normalize_drg) == list(cases.values())


def test_split_drg_severity(spark):
    values = ["4702", "0141", None, "04703", "470"]
    drg = _one(spark, values, lambda c: X.split_drg_severity(c)[0])
    soi = _one(spark, values, lambda c: X.split_drg_severity(c)[1])
    assert drg == ["470", "141", "000", "470", "470"]
    assert soi == ["2", "0", "0", "3", "0"]


def test_participation_flag(spark):
    cases = {"PAR": "Y", "YES": "Y", "PENDING": "Y", "NON PAR": "N", "par": "N", " PAR": "N", "": "N", None: None}
    assert _one(spark, list(cases), X.participation_flag) == list(cases.values())


def test_validate_code(spark):
    cases = {"4280": "4280", "V3000": "V3000", "0010": "0010", "428.0": "0", "v3000": "0", "42": "0",
             "0000": "0", None: "0", "": "0", "_4280": "0", "428 ": "0"}
    assert _one(spark, list(cases), X.validate_code) == list(cases.values())


def test_families(spark):
    groups = {"MS": "_MS-DRG", "APR": "_APR-DRG", "AP": "_AP-DRG", "apr": "_MS-DRG", "APR ": "_MS-DRG",
              "OTH": "_MS-DRG", None: None}
    assert _one(spark, list(groups), lambda c: X.family_from_group(c, "_MS-DRG")) == list(groups.values())
    concepts = {"APR-1": "_APR-DRG", "AP-1": "_AP-DRG", "APR-CLAIMS": "_MS-DRG", "CLAIMS-AP-0007": "_MS-DRG",
                "OTHER": "_MS-DRG", None: None, "ms-drg-186": "_MS-DRG"}
    assert _one(spark, list(concepts), lambda c: X.family_from_concept(c, "_MS-DRG")) == list(concepts.values())


def test_grouper_keys(spark):
    dates = ["20121231", "20130101", "20140101", "20150101", "20160101", "20190101", "", None]
    assert _one(spark, dates, lambda c: X.grouper_key(c, MS_EDITIONS)) == ["16", "25", "37", "45", "52", "52", "16", None]
    assert _one(spark, dates, lambda c: X.grouper_key(c, APR_EDITIONS)) == ["23", "28", "35", "49", "59", "59", "23", None]


def test_age_and_stay(spark):
    df = spark.createDataFrame(
        [("20160601", "19760601"), ("20160602", "19760601"), ("20160602", "11000101"), ("20160602", "20150230"),
         ("20160602", "00000101"), ("20160602", "no_data"), ("20140101", "20160101")],
        "adm string, dob string",
    )
    ages = [r[0] for r in df.select(X.age_years(F.col("adm"), F.col("dob"))).collect()]
    assert ages == [40, 41, 0, 0, 0, 0, -1]
    stays = [r[0] for r in df.select(X.day_span(F.col("adm"), F.col("dob"))).collect()]
    assert stays[0] == 14610 and stays[2] == 0


def test_spread_and_first_code(spark):
    df = spark.createDataFrame(
        [(["A", "A", "B"],), (["A", "", "", "B"],), ([],), ([str(i) for i in range(26)],), (["null", "_X"],)],
        "items array<string>",
    )
    got = [r[0] for r in df.select(X.spread_codes(F.col("items"), 25)).collect()]
    pad = ["_no_data"]
    assert got[0] == ["_A", "_A", "_B"] + pad * 22
    assert got[1] == ["_A", "_", "_B"] + pad * 22
    assert got[2] == pad * 25
    assert got[3] == ["_" + str(i) for i in range(25)]
    assert got[4][:2] == ["_null", "__X"]
    firsts = spark.createDataFrame([(["", "428.0", "486"],), ([],)], "items array<string>")
    assert [r[0] for r in firsts.select(X.first_code(F.col("items"))).collect()] == ["_428", "_no_data"]


def test_code_token(spark):
    cases = {"0": "_no_data", "_0": "_no_data", "4701": "_4701", "_4289": "_4289", None: None}
    assert _one(spark, list(cases), X.code_token) == list(cases.values())
    assert _one(spark, [None], lambda c: X.code_token(c, null_as_no_data=True)) == ["_no_data"]


def test_code_version(spark):
    df = spark.createDataFrame(
        [("0", ["4280", "V3000", "E8889"], ["7080"]), ("0", ["I509"], ["0"]), ("0", ["4280"], ["ZZ1Y49F"]),
         ("W19XXXA", ["4280"], ["0"]), ("0", ["E9123", "V27"], ["0"])],
        "a string, d array<string>, p array<string>",
    )
    got = [r[0] for r in df.select(X.code_version(F.col("a"), F.col("d"), F.col("p"))).collect()]
    assert got == [9, 10, 10, 10, 9]


def test_reformat_styles(spark):
    values = ["_47.01", None, "null", "4701", "470", "47", "", "47.01"]
    assert _one(spark, values, X.remove_period) == ["4701", "no_data", "no_data", "4701", "470", "47", "", "4701"]
    assert _one(spark, values, X.remove_first_underscore)[:3] == ["47.01", "no_data", "no_data"]
    assert _one(spark, values, X.add_period) == ["_47.01", None, "nu.ll", "47.01", "47.0", "47", "", "47.01"]


def test_distinct_and_category_slots(spark):
    df = spark.createDataFrame([(["4701", "null", "4701", "3893"], ["428.0", "428.1", "E885.9", "486", None])],
                               "p array<string>, d array<string>")
    procs = df.select(X.distinct_code_slots(F.col("p"), 10)).first()[0]
    assert procs == ["4701", "3893"] + ["_no_data"] * 8
    diag, ecode = X.diagnosis_category_slots(F.col("d"), 25, 10)
    row = df.select(diag, ecode).first()
    assert row[0] == ["_428", "_486"] + ["_no_data"] * 23
    assert row[1] == ["_E885"] + ["_no_data"] * 9


def test_split_agrees_with_normalize(spark):
    """For every non-null spelling, the split DRG equals the normalized DRG."""
    from itertools import product

    digits = "0123456789"
    spellings = {"".join(p) for n in range(1, 5) for p in product(digits[:4] + "9", repeat=n)}
    spellings |= {"0" + s for s in list(spellings)[:200]} | {"UNK", "", "470 ", "00", "0"}
    df = spark.createDataFrame([(s,) for s in sorted(spellings)], "v string")
    split_drg, _ = X.split_drg_severity(F.col("v"))
    assert df.filter(split_drg != X.normalize_drg(F.col("v"))).count() == 0


def test_admission_key_variants(spark):
    df = spark.createDataFrame(
        [("M1", "C0000000000012345678901", "P1", "201503100830"), (None, "C1", "P1", "20150310"),
         ("M1", "C1", None, "20150310"), ("", "C1", "P1", "2015")],
        "m string, c string, p string, d string",
    )
    keys = [r[0] for r in df.select(X.admission_key(F.col("m"), F.col("c"), F.col("p"), F.col("d"), "X")).collect()]
    assert keys == ["M1-P1-20150310X", "C1-P1-20150310X", None, "-P1-2015X"]
    suffix = df.select(X.admission_key(F.lit(None).cast("string"), F.col("c"), F.col("p"), F.col("d"), "X", "claim_suffix"))
    # Characters 12-22 (1-based) of the claim id.
    assert suffix.first()[0] == "C0000000000012345678901"[11:22] + "-P1-20150310X"

"""Stays, claim versions, worklist, score bands and drift on cases worked out
by hand. All people, claims and scores are made up."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from claimfeatures.config import DEFAULT_CONFIG
from claimfeatures.operators import drift, ranges, scores, stays, versions
from tests.builders import AUDIT_SCHEMA, TARGET_SCHEMA, claim_rows

SCORES = "payer string, score_date string, row_key string, score double"
LABELS = "admit_key string, concept_id string, concept_group string, label double"


def day(text):
    return datetime.date.fromisoformat(text)


# ---------------------------------------------------------------- readmissions


def stay(member, provider, admitted, left, amount=None):
    return {"claim_id": "C", "member_id": member, "provider_id": provider, "admit_date": admitted, "discharge_date": left, "claim_amount": amount}


def readmitted(spark, rows):
    found = stays.readmissions(stays.hospital_stays(claim_rows(spark, rows))).collect()
    return {(r.member_id, r.admit_date.isoformat()): r for r in found}


def test_the_previous_stay_is_the_one_discharged_last(spark):
    found = readmitted(spark, [
        # B begins during A and ends before C; A still runs when C begins.
        stay("m", "A", "20150101", "20150301"),
        stay("m", "B", "20150110", "20150112"),
        stay("m", "C", "20150120", "20150125", 5.0),
        stay("m", "C", "201501200830", "20150121", 7.0),
        stay("m", "A", "20150331", "20150401"),
    ])
    assert set(found) == {("m", "2015-01-20"), ("m", "2015-03-31")}
    r = found["m", "2015-01-20"]
    assert (r.previous_provider_id, r.gap_days, r.same_provider, r.allowed) == ("B", 8, False, 7.0)
    assert r.discharge_date == day("2015-01-25")
    r = found["m", "2015-03-31"]
    assert (r.previous_admit_date, r.gap_days, r.same_provider) == (day("2015-01-01"), 30, True)


def test_borders_and_ties_of_readmissions(spark):
    found = readmitted(spark, [
        stay("edge", "A", "20150101", "20150110"), stay("edge", "A", "20150210", "20150210"),  # 31 days
        stay("day", "A", "20160229", "20160229"), stay("day", "B", "20160229", "20160301"),  # the same day precedes nothing
        stay("next", "A", "20160229", "20160229"), stay("next", "B", "20160301", "20160302"),
        stay("tie", "A", "20150101", "20150110"), stay("tie", "B", "20150102", "20150110"), stay("tie", "C", "20150102", "20150110"),
        stay("tie", "D", "20150110", "20150111"),
        stay("bad", "A", "20150230", "20150301"), stay("bad", "A", "00000101", "20150301"), stay("bad", "A", "20150305", "20150304"),
        stay("bad", "A", "20150306", "20150307"), stay(None, "A", "20150101", "20150102"), stay("bad", None, "20150301", "20150302"),
    ])
    assert {k: (r.previous_provider_id, r.gap_days) for k, r in found.items()} == {("next", "2016-03-01"): ("A", 1), ("tie", "2015-01-10"): ("C", 0)}


def test_a_member_with_very_many_stays(spark):
    """No pairs of stays are formed, and the work is split by period."""
    lines = spark.range(20_000).select(
        F.lit("m").alias("member_id"), F.format_string("P%05d", "id").alias("provider_id"), F.lit(1.0).alias("claim_amount"),
        *[F.date_format(F.date_add(F.lit("1990-01-01"), (F.col("id") + n).cast("int")), "yyyyMMdd").alias(c) for n, c in ((0, "admit_date"), (1, "discharge_date"))],
    )
    found = stays.readmissions(stays.hospital_stays(lines))
    assert found.filter("gap_days = 0").count() == found.count() == 19_999
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


# ---------------------------------------------------------------- claim versions


def version(claim, base=None, seq=None, update=1, allowed=None, paid=None):
    return {"claim_id": claim, "base_claim_id": base, "adj_seq": seq, "last_update": datetime.datetime(2015, 1, update), "claim_amount": allowed, "claim_paid": paid}


def test_versions_of_claims(spark):
    rows = [
        version("C1", "C1", 0, 9, 100.0, 80.0), version("C1", None, None, 9, 120.0), version("C2", "C1", 1, 2, 90.0, 70.0),
        version("C2", "C1", 1, 2, 90.0, 70.0),
        # The original C3 was never delivered; of equal numbers the later update stands, then the greater id.
        version("C4", "C3", 1, 5, None, 1.0), version("C5", "C3", 1, 6, 50.0, 2.0), version("C6", "C3", 1, 6, 60.0, 3.0),
        # Only one step is followed: C7 names C2, not C1.
        version("C7", "C2", 2, 1, 10.0, 10.0),
    ]
    found = {r.original_claim_id: tuple(r)[1:] for r in versions.final_claims(claim_rows(spark, rows)).collect()}
    assert found == {
        "C1": ("C2", 2, 120.0, 90.0, -30.0, 70.0),
        "C3": ("C6", 3, None, 60.0, None, 3.0),
        "C2": ("C7", 1, 10.0, 10.0, 0.0, 10.0),
    }


# ---------------------------------------------------------------- worklist


def test_order_of_review(spark):
    line = lambda claim, member, amount, admitted="20150101": {**stay(member, "P", admitted, "20150109", amount), "claim_id": claim}
    lines = claim_rows(spark, [
        line("C1", "a", 2000.0), line("C2", "a", 5000.0), line("C3", "b", 9000.0), line("C4", "c", 9000.0), line("C5", "d", 1000.0),
        line("C6", "e", 3000.0, "20121231"), line("C7", "f", 1500.0), line("C7", "f", 1500.0),
    ])
    targets = spark.createDataFrame(
        [("C1", "X"), ("C1", "X"), ("C1", None), ("C3", "X"), ("C4", "X"), ("C5", "X"), ("C6", "X"), ("C7", "X"), ("C7", "Y"), ("C9", "X")], TARGET_SCHEMA
    )
    findings = spark.createDataFrame([("C2", None, None, None), ("C2", "Z", "MS", 1.0)], AUDIT_SCHEMA)
    key = lambda member, concept="X": f"_{member}-P-20150101HPX##_{concept}"
    runs = spark.createDataFrame([
        ("HPX", "20190101", key("a"), 0.9), ("HPX", "20190108", key("a"), 0.2), ("HPX", "20190108", key("a"), 0.3), ("HPX", "20190115", key("a"), None),
        ("hpx", "20190201", key("a"), 1.0), ("HPX", "20190101", key("f", "Y"), 0.5),
    ], SCORES)
    found = scores.audit_worklist(lines, targets, findings, runs, DEFAULT_CONFIG).orderBy("position").collect()
    assert [tuple(r) for r in found] == [
        (1, key("f", "Y"), 0.5, "20190101", 1500.0, False),
        (2, key("a"), 0.3, "20190108", 5000.0, True),
        (3, key("b"), None, None, 9000.0, False),
        (4, key("c"), None, None, 9000.0, False),
        (5, key("f"), None, None, 1500.0, False),
    ]


def test_positions_come_from_many_tasks(spark, many_parts):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"))
    placed = ranges.with_position(rows, "position", F.desc("v"))
    assert placed.filter("position <> 5000 - v").count() == 0 and placed.count() == 5000
    assert ranges.in_ranges(rows, F.desc("v")).select("part").distinct().count() > 1


# ---------------------------------------------------------------- backtest


def test_bands_of_scores(spark):
    below = math.nextafter
    given = [0.0, 0.1, 0.3, below(0.3, 0), 0.6, 0.7, below(0.7, 0), 0.9, 1.0, below(1.0, 2), -0.1, None]
    runs = [("HPX", "20190101", f"_k{i}##_X##_Y", s) for i, s in enumerate(given)]
    runs += [("HPX", "20190108", "_k0##_Z", 0.05), ("HPX", "20190101", "k1##_X", 0.95), ("HPX", "20190101", "_k1#X", 0.95), ("hpx", "20190101", "_k1##_X", 0.95)]
    labels = [("k8", "X", "MS", 100.0), ("k8", "Y", "MS", 50.0), ("k7", "X", "MS", -5.0), ("k5", "X", "MS", None), ("k2", "X", "MS", 300.0), ("other", "X", "MS", 9.0)]
    found = scores.score_backtest(spark, spark.createDataFrame(runs, SCORES), spark.createDataFrame(labels, LABELS), "HPX")
    found = {r.band: tuple(r)[1:] for r in found.collect()}
    assert [found[b][0] for b in range(10)] == [1, 1, 1, 1, 0, 0, 2, 1, 0, 2]
    assert found[9] == (2, 2, 1, 100.0, 0.5, 0.25)
    assert found[8] == (0, 0, 0, 0.0, None, 0.25)
    assert found[7] == (1, 1, 0, 0.0, 0.0, 0.25)
    assert found[3] == (1, 1, 1, 300.0, 1.0, 1.0) and found[0][-1] == 1.0


def test_no_scores_leave_ten_empty_bands(spark):
    found = scores.score_backtest(spark, spark.createDataFrame([], SCORES), spark.createDataFrame([], LABELS), "HPX").collect()
    assert len(found) == 10 and {tuple(r)[1:] for r in found} == {(0, 0, 0, 0.0, None, None)}


# ---------------------------------------------------------------- drift

TABLE = "t string, n double, whole int, empty double"


def distances(spark, train, score):
    tables = [spark.createDataFrame(rows, TABLE).repartition(3) for rows in (train, score)]
    return {r.feature: tuple(r)[1:] for r in drift.feature_drift(*tables, ["t", "n", "whole", "empty"]).collect()}


def test_distances_of_columns(spark):
    train = [("a", 1.0, 1, None), ("a", 2.0, 1, None), ("b", 3.0, 1, None), (None, None, 1, 1.0)]
    score = [("a", 2.5, 2, None), ("A", 3.0, 3, None)]
    expected = {
        # a: 1/2 and 1/2, b: 1/4, null: 1/4, A: 1/2
        "t": ("text", 0.25, 0.0, 0.5),
        # up to 2: 2/3 and 0
        "n": ("number", 0.25, 0.0, pytest.approx(2 / 3)),
        "whole": ("number", 0.0, 0.0, 1.0),
        "empty": ("number", 0.75, 1.0, None),
    }
    assert distances(spark, train, score) == expected
    turned = {c: (kind, b, a, distance) for c, (kind, a, b, distance) in expected.items()}
    assert distances(spark, score, train) == turned
    assert [d[-1] for d in distances(spark, train, train * 3).values()] == [0.0] * 4


def test_an_empty_table_has_no_distances(spark):
    found = distances(spark, [("a", 1.0, 1, None)], [])
    assert found == {"t": ("text", 0.0, None, None), "n": ("number", 0.0, None, None), "whole": ("number", 0.0, None, None), "empty": ("number", 1.0, None, None)}


def test_running_shares_span_ranges(spark, many_parts):
    """Values in many ranges: the distance of two shifted sequences."""
    tables = [spark.range(4000).select((F.col("id") + shift).cast("double").alias("n")) for shift in (0, 1000)]
    assert drift.feature_drift(*tables, ["n"]).first().distance == pytest.approx(0.25)

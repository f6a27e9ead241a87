"""Overlapping stays, member ids, peer prices and chances of a finding on
cases worked out by hand. All people, prices and scores are made up."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from claimfeatures.config import DEFAULT_CONFIG
from claimfeatures.operators import members, prices, scores, stays
from tests.builders import claim_rows
from tests.test_reviews import LABELS, SCORES, stay

CASES = "provider_id string, admit_key string, drg string, price double"


# ---------------------------------------------------------------- overlapping stays


def overlaps(spark, rows):
    found = stays.overlapping_stays(stays.hospital_stays(claim_rows(spark, rows))).collect()
    return sorted((r.member_id, r.first_provider_id, r.second_provider_id, r.nights) for r in found)


def test_nights_in_two_hospitals(spark):
    assert overlaps(spark, [
        stay("m", "B", "20150101", "20150110", 5.0), stay("m", "B", "20150101", "20150110", 5.0),
        stay("m", "A", "20150101", "20150103"),  # the same day: the smaller id comes first
        stay("m", "C", "20150109", "20150301"),
        stay("m", "D", "20150110", "20150112"),  # B ends as D begins
        stay("m", "B", "20150105", "20150106"),  # the same hospital
        stay("m", "E", "20150102", "20150102"),  # no night
        stay("n", "A", "20150101", "20150110"),
    ]) == [("m", "A", "B", 2), ("m", "B", "C", 1), ("m", "C", "D", 2)]


def test_stays_without_end_meet_all_later_ones(spark):
    rows = [stay("m", "A", "19000101", "99991231"), stay("m", "B", "20150101", "20150102"), stay("m", "C", "20160101", "20251231")]
    assert overlaps(spark, rows) == [("m", "A", "B", 1), ("m", "A", "C", 3652)]


def test_all_overlaps_of_many_stays(spark):
    """Against all pairs, with stays of 1 to 600 nights at all places in their cells."""
    held = [(i, f"P{i % 7}", i * 37 % 900, (i * i * 13) % 600 + 1) for i in range(150)]
    rows = spark.createDataFrame([(p, a, a + n) for _, p, a, n in held], "provider_id string, a int, z int").select(
        F.lit("m").alias("member_id"), "provider_id", *[F.date_add(F.lit("1969-06-01"), F.col(c)).alias(n) for c, n in (("a", "admit_date"), ("z", "discharge_date"))], F.lit(1.0).alias("allowed")
    )
    expected = sum(
        p != q and max(a, b) < min(a + n, b + k) for i, p, a, n in held for j, q, b, k in held if i < j
    )
    found = stays.overlapping_stays(rows)
    assert found.count() == found.distinct().count() == expected > 1000


# ---------------------------------------------------------------- member ids


def people(spark, ids):
    lines = spark.createDataFrame(ids, "member_id string, member_id_unique string")
    found = members.member_identities(lines).collect()
    assert len(found) == len({(r.kind, r.id) for r in found})
    return {(r.kind, r.id): (r.person_id, r.n_ids) for r in found}


def test_ids_of_one_person(spark):
    assert people(spark, [("a", "u2"), ("a", "u1"), ("b", "u2"), ("b", "u2"), ("A", None), ("", "u9"), ("u9", ""), (None, None), ("c ", "c")]) == {
        ("plain", "a"): ("unique:u1", 4), ("plain", "b"): ("unique:u1", 4), ("unique", "u1"): ("unique:u1", 4), ("unique", "u2"): ("unique:u1", 4),
        ("plain", "A"): ("plain:A", 1), ("unique", "u9"): ("unique:u9", 1), ("plain", "u9"): ("plain:u9", 1),
        ("plain", "c "): ("unique:c", 2), ("unique", "c"): ("unique:c", 2),
    }


def test_a_long_chain_and_an_id_on_many_lines(spark):
    chain = [(f"p{i}", f"u{i + step}") for i in range(60) for step in (0, 1)]
    hot = [("everyone", f"x{i}") for i in range(500)]
    found = people(spark, chain + hot)
    assert {found["plain", f"p{i}"] for i in range(60)} == {("unique:u0", 121)}
    assert found["unique", "x499"] == ("unique:x0", 501)


def test_no_lines_have_no_people(spark):
    assert people(spark, []) == {}


# ---------------------------------------------------------------- peer prices


def test_prices_beside_peers(spark):
    cases = [
        ("A", "1", "001", 100.0), ("A", "2", "001", 300.0), ("B", "3", "001", 200.0), ("C", "4", "001", 400.0),
        ("C", "5", "002", 50.0),  # nobody else has this one
        ("D", "6", "003", 10.0), ("E", "7", "003", 0.0),  # D's peers are paid nothing
    ]
    found = {r.provider_id: tuple(r)[1:] for r in prices.provider_peer_prices(spark.createDataFrame(cases, CASES)).collect()}
    assert found == {
        "A": (2, 2, pytest.approx((1 / 3 + 1) / 2), -200.0),  # 300 is the middle of 200 and 400
        "B": (1, 1, pytest.approx(2 / 3), -100.0),  # 300 is the middle one of 100, 300 and 400
        "C": (2, 1, 2.0, 200.0),
        "D": (1, 0, None, None),
        "E": (1, 1, 0.0, -10.0),
    }


def test_medians_over_many_ranges(spark, many_parts):
    """One provider has a third of all cases, and many prices are equal."""
    cases = [("P0" if i % 3 == 0 else f"P{i % 11}", str(i), f"00{i % 2}", float(i * 7919 % 97)) for i in range(3000)]
    found = prices.peer_prices(spark.createDataFrame(cases, CASES)).collect()
    assert len(found) == len({(p, d) for p, _, d, _ in cases})
    for r in found:
        assert r.peer_price == statistics.median(v for p, _, d, v in cases if d == r.drg and p != r.provider_id)


def test_cases_take_the_greatest_amount(spark):
    line = lambda provider, drg, amount: {**stay("m", provider, "20150101", "20150102", amount), "allowed_drg": drg}
    rows = [line("A", "470", 5.0), line("A", "0470", 7.0), line("A", "470", None), line("A", "x", 9.0), line("A", None, 9.0), line(None, "470", 9.0)]
    assert [tuple(r) for r in prices.priced_cases(claim_rows(spark, rows), DEFAULT_CONFIG).collect()] == [("A", "m-A-20150101HPX", "470", 7.0)]


# ---------------------------------------------------------------- chances of a finding


def chances(spark, given, labels):
    runs = spark.createDataFrame([("HPX", "20190101", f"_{k}##_X", s) for k, s in given.items()], SCORES)
    found = scores.score_calibration(runs, spark.createDataFrame(labels, LABELS), "HPX").collect()
    assert {r.admit_key: r.score for r in found} == given
    return {r.admit_key: r.chance for r in found}


def test_chances_never_fall(spark):
    given = {"a": 0.2, "b": 0.3, "c": 0.4, "d": 0.4, "e": 0.6, "low": 0.1, "between": 0.5, "pooled": 0.35, "high": 1.0}
    labels = [("a", "X", "MS", 0.0), ("b", "X", "MS", 9.0), ("b", "Y", "MS", None), ("c", "X", "MS", None), ("d", "X", "MS", 5.0), ("e", "X", "MS", 1.0), ("other", "X", "MS", 1.0)]
    # At 0.3 all audits found something, at 0.4 half of them: together two of three.
    expected = {"a": 0, "b": 2 / 3, "c": 2 / 3, "d": 2 / 3, "e": 1, "low": 0, "between": 5 / 6, "pooled": 2 / 3, "high": 1}
    assert chances(spark, given, labels) == pytest.approx(expected)


def test_no_audits_teach_no_chances(spark):
    assert chances(spark, {"a": 0.2}, [("b", "X", "MS", 1.0)]) == {"a": None}

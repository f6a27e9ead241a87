"""Plan shape and row-count laws of the main jobs."""

from __future__ import annotations

from claimfeatures.config import DEFAULT_CONFIG
from claimfeatures.operators import admissions, cleaning, codes, drg, drift
from claimfeatures.plans import pipeline, queries
from claimfeatures.sources.tables import load_inputs
from tests.builders import claim_rows
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_plan_has_no_python_or_cartesian(spark):
    plan = _plan(pipeline.training_features(load_inputs(spark, data_dir("sf0.001")), DEFAULT_CONFIG))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    assert "BroadcastHashJoin" in plan


def test_scan_prunes_columns(spark):
    plan = _plan(queries.admission_key(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<claim_id:string,line_seq:int,admit_date:string,member_id:string,provider_id:string>" in scan


def test_eligible_plus_quarantine_is_labelled(spark):
    d = data_dir("sf0.01")
    lab = admissions.labelled_lines(
        load_inputs(spark, d).claim_lines, load_inputs(spark, d).audits, DEFAULT_CONFIG, labelled=True
    )
    n = lab.count()
    assert cleaning.eligible_lines(lab, DEFAULT_CONFIG).count() + cleaning.quarantined_lines(lab, DEFAULT_CONFIG).count() == n


def test_lookups_keep_row_count(spark):
    d = data_dir("sf0.01")
    assert queries.drg_weight_lookup(spark, d).count() == queries.rollup_admissions(spark, d).count()
    assert queries.relative_cost(spark, d).count() == queries.rollup_admissions(spark, d).count()


def test_payer_median_is_a_middle_value(spark):
    d = data_dir("sf0.01")
    rollup = queries.rollup_admissions(spark, d).filter("requested_type = '_APR-DRG'")
    values = sorted(r[0] for r in rollup.select("allowed").collect())
    median = queries.payer_median(spark, d).collect()[0]["median_allowed"]
    n = len(values)
    rank = values.index(median) + 1
    assert abs(rank - n / 2) <= max(1, 0.001 * n) + values.count(median)


def test_regrouping_is_bounded_per_group(spark):
    """Code lists are cut by a per-group row limit applied on both sides of
    the shuffle, never collected whole per claim."""
    plan = _plan(queries.harmonize_codes(spark, data_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


def test_rollup_avoids_line_by_code_row_pairs(spark):
    """The rollup joins lines to one row of code maxima per claim."""
    from claimfeatures.operators import codes

    d = data_dir("sf0.01")
    stages = pipeline.build_stages(load_inputs(spark, d), DEFAULT_CONFIG)
    per_claim = codes.claim_code_maxima(stages.code_rows)
    assert per_claim.count() == per_claim.select("claim_id").distinct().count()
    joined = stages.eligible.join(per_claim, "claim_id")
    assert joined.count() == stages.eligible.count()


def test_eligibility_reaches_the_scan_of_lines_only(spark):
    """Lines that fail still say which admissions an audit touches."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    plan = queries.eligible_lines(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "admit_date" in line]
    tested = [line for line in scans if "GreaterThan(admit_date,20121231)" in line and "GreaterThan(claim_amount,1000.0)" in line]
    assert len(scans) == 2 and len(tested) == 1


def test_payer_mean_joins_without_gathering_admissions_by_payer(spark):
    rollup = spark.createDataFrame([("HPX", 10.0), ("HPX", 30.0)], "payer string, allowed double")
    baseline = spark.createDataFrame([("HPX", 20.0)], "payer string, mean_allowed double")
    # Sizes that are not known to be small are what large runs have.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = drg.relative_cost(rollup, baseline)
        assert "hashpartitioning(payer" not in _plan(joined)
        assert sorted(r["cost_ratio"] for r in joined.collect()) == [0.5, 1.5]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_codes_are_translated_without_gathering_equal_ones(spark):
    rows = spark.createDataFrame([("C1", 1, "A"), ("C1", 2, "0"), ("C2", 1, "0"), ("C2", 2, None)], "claim_id string, pos int, code string")
    pairs = spark.createDataFrame([("proc", "A", "2"), ("proc", "A", "1"), ("diag", "0", "9")], "kind string, icd10 string, icd9 string")
    # Sizes that are not known to be small are what large runs have.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        translated = codes.translate(rows, codes.collapse_crosswalk(pairs), "proc")
        assert "hashpartitioning(code" not in _plan(translated)
        assert {tuple(map(str, r)) for r in translated.collect()} == {
            ("C1", "1", "A", "['1', '2']"), ("C1", "2", "0", "['0']"), ("C2", "1", "0", "['0']"), ("C2", "2", "None", "[None]"),
        }
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_codes_are_counted_without_their_targets(spark):
    for job in (queries.regroup_procedures, queries.regroup_diagnoses, queries.harmonize_codes):
        counts = [x for x in _plan(job(spark, data_dir("sf0.001"))).splitlines() if "partial_count(1)" in x]
        assert counts and not any("targets" in x for x in counts), job


def test_lists_keep_order_and_repeats_of_counted_codes(spark):
    rows = [("C1", 2, "A"), ("C1", 2, "A"), ("C1", 26, "B"), ("C1", 1, "0"), ("C1", 2, None), ("C2", 27, "")]
    rows = spark.createDataFrame(rows, "claim_id string, pos int, code string")
    pairs = spark.createDataFrame([("diag", "A", "2"), ("diag", "A", "1"), ("diag", "A", "1")], "kind string, icd10 string, icd9 string")
    translated = codes.translate(codes.counted(rows), codes.collapse_crosswalk(pairs), "diag")
    whole = [codes.expand_range("s", r).alias(f"list_{r}") for r in (None, "d", "a", "e")]
    found = {r[0]: list(r[1:]) for r in codes.full_lists(translated).select("claim_id", *whole).collect()}
    ordinary = ["0", None, "1", "1", "2", "1", "1", "2"]
    assert found == {"C1": [[*ordinary, "B"], ordinary, ["B"], []], "C2": [[""], [], [], [""]]}


def test_repeated_lines_compare_every_column_but_exchange_few(spark):
    line = dict(claim_id="C1", line_seq=1, diags=["4280", None, "4019"], claim_amount=0.0)
    lines = claim_rows(
        spark,
        [
            line, dict(line, claim_amount=-0.0), line,
            dict(line, diags=["4280", "4019"]), dict(line, diags=["4280", "", "4019"]), dict(line, claim_amount=None),
            dict(line, claim_id=None), dict(line, claim_id=None),
        ],
    )
    found = cleaning.repeated_lines(lines, "claim_id", "line_seq", "last_update")
    exchanges = [x for x in _plan(found).splitlines() if "Exchange hashpartitioning" in x]
    assert exchanges and not any("claim_diag_1#" in x for x in exchanges)
    assert sorted(map(tuple, found.collect()), key=str) == [("C1", 1, None, 3), (None, 1, None, 2)]


def test_lines_meet_audited_admissions_without_being_sorted(spark):
    lines = claim_rows(
        spark,
        [
            dict(claim_id="C1", line_seq=1, provider_id="P", admit_date="20150101", discharge_date="20150105", claim_amount=5000.0),
            dict(claim_id="C2", line_seq=1, provider_id="P", admit_date="20150201", discharge_date="20150205", claim_amount=5000.0),
        ],
    )
    keyed = cleaning.with_admission_key(lines, DEFAULT_CONFIG)
    key = keyed.filter("claim_id = 'C1'").first()["admit_key"]
    # Two audits of one admission: its line stays single.
    labels = spark.createDataFrame([(key, "A"), (key, "B")], "admit_key string, concept_id string")
    found = admissions.audited_lines(keyed, labels, DEFAULT_CONFIG)
    assert "ShuffledHashJoin" in _plan(found) and "Sort " not in _plan(found)
    assert [r["claim_id"] for r in found.collect()] == ["C1"]


def test_drift_counts_cells_by_short_keys(spark):
    table = spark.createDataFrame([("x", 1.0), (None, 2.0)], "t string, n double")
    counts = drift.value_counts(table, table.limit(1), ["t", "n"])
    exchanges = [x for x in _plan(counts).splitlines() if "Exchange hashpartitioning" in x]
    assert exchanges and all("hashpartitioning(column#" in x and "kind#" not in x for x in exchanges)
    assert {tuple(r) for r in counts.collect()} == {
        ("t", "text", "x", None, 1, 1), ("t", "text", None, None, 1, 0),
        ("n", "number", None, 1.0, 1, 1), ("n", "number", None, 2.0, 1, 0),
    }

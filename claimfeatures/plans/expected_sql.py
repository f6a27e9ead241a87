"""DuckDB SQL stating what the jobs return, used to test them.

Each statement reads the input tables as views named after them
(claim_lines, audit_findings, audit_targets, model_scores, diag_crosswalk,
proc_crosswalk, drg_master). The SQL spells each rule out directly, the
straightforward way (whole lists, all line and code-set pairs), so it is an
independent statement of the results rather than a copy of the Spark plans.
Run parameters are those of the default configuration: payer HPX, default
family _MS-DRG and the example complication lists.
"""

from __future__ import annotations

DIAG_COLS = [f"claim_diag_{i}" for i in range(1, 26)]
PROC_COLS = [f"icd_proc_{i}" for i in range(1, 26)]


def _valid(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9A-Z]{{3,}}') AND NOT regexp_full_match({c}, '0+') "
        f"THEN {c} ELSE '0' END"
    )


def _drg(c: str) -> str:
    return f"""CASE WHEN {c} IS NULL THEN NULL
      WHEN regexp_full_match({c}, '[0-9]{{3}}') THEN {c}
      WHEN regexp_full_match({c}, '0[0-9]{{3}}') THEN substr({c}, 2, 3)
      WHEN regexp_full_match({c}, '00[0-9]{{3}}') THEN substr({c}, 3, 3)
      WHEN regexp_full_match({c}, '000[0-9]{{3}}') THEN substr({c}, 4, 3)
      WHEN regexp_full_match({c}, '[1-9][0-9]{{2}}[1-4]') THEN substr({c}, 1, 3)
      WHEN regexp_full_match({c}, '0[1-9][0-9]{{2}}[1-4]') THEN substr({c}, 2, 3)
      WHEN regexp_full_match({c}, '00[1-9][0-9]{{2}}[1-4]') THEN substr({c}, 3, 3)
      WHEN regexp_full_match({c}, '[1-9]') THEN '00' || {c}
      WHEN regexp_full_match({c}, '[0-9][1-9]') THEN '0' || {c}
      ELSE '000' END"""


def _family_group(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} = 'MS' THEN '_MS-DRG' WHEN {c} = 'APR' THEN '_APR-DRG' "
        f"WHEN {c} = 'AP' THEN '_AP-DRG' ELSE '_MS-DRG' END"
    )


def _family_concept(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN contains({c}, 'MS') THEN '_MS-DRG' "
        f"WHEN contains({c}, 'APR') THEN '_APR-DRG' WHEN contains({c}, 'AP') THEN '_AP-DRG' ELSE '_MS-DRG' END"
    )


def _edition(c: str, keys: tuple[str, str, str, str, str]) -> str:
    y = f"substr({c}, 1, 4)"
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN {y} < '2013' THEN '{keys[0]}' WHEN {y} = '2013' THEN '{keys[1]}' "
        f"WHEN {y} = '2014' THEN '{keys[2]}' WHEN {y} = '2015' THEN '{keys[3]}' ELSE '{keys[4]}' END"
    )


def _day(c: str) -> str:
    """A valid yyyyMMdd day of an 8-character text, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') AND substr({c}, 1, 4) <> '0000' AND {c} <> '11000101' "
        f"THEN try_strptime({c}, '%Y%m%d')::DATE END"
    )


def _span(end8: str, start8: str, divisor: float = 1.0) -> str:
    days = f"date_diff('day', {_day(start8)}, {_day(end8)})"
    if divisor == 1.0:
        return f"coalesce({days}, 0)::INTEGER"
    return f"coalesce(ceil({days} / {divisor}), 0)::INTEGER"


KEYED = """keyed AS (
  SELECT *, coalesce(member_id, claim_id) || '-' || provider_id || '-' || substr(admit_date, 1, 8) || 'HPX' AS admit_key
  FROM claim_lines)"""

LABELS = (
    KEYED
    + """,
audits AS (SELECT DISTINCT claim_id, concept_id, concept_group, gross_id_amt AS label FROM audit_findings),
labels AS (
  SELECT DISTINCT k.admit_key, a.concept_id, a.concept_group, a.label
  FROM (SELECT DISTINCT claim_id, admit_key FROM keyed) k JOIN audits a ON k.claim_id = a.claim_id)"""
)

_valid_cols = ",\n    ".join(f"{_valid(c)} AS {c}" for c in ["admit_diag", *DIAG_COLS, *PROC_COLS])

LABELLED = (
    LABELS
    + f""",
labelled AS (
  SELECT 'HPX' AS payer, l.claim_id, b.concept_id, b.concept_group, l.line_seq, l.admit_key, l.provider_id AS provider,
    substr(l.admit_date, 1, 8) AS admit_date, substr(l.discharge_date, 1, 8) AS discharge_date,
    coalesce(l.discharge_status, 'no_data') AS discharge_status,
    coalesce(l.member_id_unique, l.member_id) AS member,
    CASE WHEN l.gender_id IS NULL OR l.gender_id = 'U' THEN 'no_data' ELSE l.gender_id END AS gender,
    coalesce(l.insurance_lob, 'no_data') AS lob,
    CASE WHEN l.dob IS NULL THEN 'no_data' ELSE substr(l.dob, 1, 8) END AS dob,
    coalesce(l.bill_type, 'no_data') AS bill_type,
    CASE WHEN l.par_code_desc IS NULL THEN NULL
         WHEN starts_with(l.par_code_desc, 'P') OR starts_with(l.par_code_desc, 'Y') THEN 'Y' ELSE 'N' END AS par_code,
    {_drg('l.allowed_drg')} AS drg,
    {_family_group('b.concept_group')} AS requested_type,
    {_edition('l.admit_date', ('16', '25', '37', '45', '52'))} AS ms_key,
    {_edition('l.admit_date', ('23', '28', '35', '49', '59'))} AS apr_key,
    {_valid_cols},
    coalesce(l.claim_units::DOUBLE, 0) AS units,
    coalesce(l.claim_sub_amount, 0) AS billed, coalesce(l.claim_amount, 0) AS allowed,
    coalesce(l.claim_copay, 0) AS copay, coalesce(l.claim_coinsurance, 0) AS coinsurance,
    coalesce(l.claim_deductible, 0) AS deductible, coalesce(l.claim_cob, 0) AS cob,
    coalesce(l.claim_other_reduction, 0) AS other_reduction, coalesce(l.claim_paid, 0) AS paid,
    b.label::DOUBLE AS label
  FROM keyed l JOIN labels b ON l.admit_key = b.admit_key),
eligible AS (
  SELECT * FROM labelled
  WHERE admit_date > '20121231' AND discharge_date IS NOT NULL AND discharge_date > admit_date AND allowed > 1000)"""
)

_diag_list = ", ".join(DIAG_COLS)
_proc_list = ", ".join(PROC_COLS)


def _code_sets(source: str) -> str:
    """Distinct code sets of ``source`` (rows with validated code columns),
    their version and the external-cause split."""
    return f"""sets AS (
  SELECT DISTINCT claim_id, admit_diag, [{_diag_list}] AS diags, [{_proc_list}] AS procs FROM {source}),
versioned AS (
  SELECT *, CASE WHEN list_bool_or(list_transform(procs, lambda p: length(p) = 7))
      OR list_bool_or(list_transform(list_append(diags, admit_diag),
           lambda x: regexp_full_match(substr(x, 1, 1), '[A-Z]') AND NOT regexp_full_match(x, 'V[0-9]{{2,4}}')
                AND NOT regexp_full_match(x, 'E[089][0-9]{{2,3}}')))
    THEN 10 ELSE 9 END AS version
  FROM sets),
split AS (
  SELECT claim_id, version, admit_diag, procs,
    list_filter(diags, lambda x: x <> '0' AND NOT (CASE WHEN version = 10 THEN substr(x, 1, 1) IN ('V', 'W', 'X', 'Y') ELSE substr(x, 1, 1) = 'E' END)) AS other,
    list_filter(diags, lambda x: x <> '0' AND (CASE WHEN version = 10 THEN substr(x, 1, 1) IN ('V', 'W', 'X', 'Y') ELSE substr(x, 1, 1) = 'E' END)) AS ext
  FROM versioned),
split_padded AS (
  SELECT claim_id, version, admit_diag, procs,
    list_transform(range(1, 26), lambda i: CASE WHEN i <= len(other) THEN other[i] WHEN version = 9 THEN '0' END) AS diags,
    list_transform(range(1, 11), lambda i: CASE WHEN i <= len(ext) THEN ext[i] END) AS ecodes
  FROM split)"""


CROSSWALKS = """pairs AS (
  SELECT 'diag' AS kind, replace(icd10, '.', '') AS icd10, replace(icd9, '.', '') AS icd9 FROM diag_crosswalk
  UNION ALL SELECT 'proc', icd10, icd9 FROM proc_crosswalk),
collapsed AS (SELECT kind, icd10, list_sort(list(icd9)) AS targets FROM pairs GROUP BY kind, icd10)"""

UNPIVOT = """dx_rows AS (
  SELECT claim_id, pos::INTEGER AS pos, code FROM (
    SELECT claim_id, unnest(list_concat(diags, [admit_diag], ecodes)) AS code,
           unnest(range(1, 37)) AS pos
    FROM split_padded WHERE version = 10) WHERE code IS NOT NULL),
px_rows AS (
  SELECT claim_id, pos::INTEGER AS pos, code FROM (
    SELECT claim_id, unnest(procs) AS code, unnest(range(1, 26)) AS pos
    FROM split_padded WHERE version = 10) WHERE code IS NOT NULL),
dx_translated AS (
  SELECT r.claim_id, r.pos, r.code, coalesce(c.targets, [r.code]) AS targets
  FROM dx_rows r LEFT JOIN collapsed c ON c.kind = 'diag' AND c.icd10 = r.code),
px_translated AS (
  SELECT r.claim_id, r.pos, r.code, coalesce(c.targets, [r.code]) AS targets
  FROM (SELECT claim_id, pos, replace(regexp_replace(code, '^_', ''), '.', '') AS code FROM px_rows) r
  LEFT JOIN collapsed c ON c.kind = 'proc' AND c.icd10 = r.code)"""

REGROUP = """dx_lists AS (
  SELECT claim_id,
    coalesce(flatten(list(targets ORDER BY pos, code) FILTER (WHERE pos <= 25)), []) AS diag_list,
    coalesce(flatten(list(targets ORDER BY pos, code) FILTER (WHERE pos = 26)), []) AS admit_list,
    coalesce(flatten(list(targets ORDER BY pos, code) FILTER (WHERE pos >= 27)), []) AS ecode_list
  FROM dx_translated GROUP BY claim_id),
px_lists AS (
  SELECT claim_id, flatten(list(targets ORDER BY pos, code)) AS proc_list FROM px_translated GROUP BY claim_id)"""


def _spread(lst: str, n: int) -> str:
    """Prefix items, drop the first empty one, cut or pad to n."""
    pref = f"list_transform({lst}, lambda x: '_' || x)"
    first_empty = f"list_position({lst}, '')"
    kept = f"list_filter({pref}, lambda x, i: i <> coalesce({first_empty}, 0))"
    return f"list_transform(range(1, {n + 1}), lambda j: coalesce(({kept})[j], '_no_data'))"


def _first(lst: str) -> str:
    return f"coalesce('_' || split_part(list_filter({lst}, lambda x: x <> '')[1], '.', 1), '_no_data')"


CODE_ROWS = f"""code_rows AS (
  SELECT d.claim_id, 10 AS version, {_spread('d.diag_list', 25)} AS diags, {_first('d.admit_list')} AS admit_diag,
         {_spread('d.ecode_list', 10)} AS ecodes, {_spread('p.proc_list', 25)} AS procs
  FROM dx_lists d JOIN px_lists p ON d.claim_id = p.claim_id
  UNION ALL
  SELECT claim_id, version, diags, admit_diag, ecodes, procs FROM split_padded WHERE version = 9)"""

_slot_aggs = ",\n    ".join(
    [f"max(c.diags[{i}]) AS claim_diag_{i}" for i in range(1, 26)]
    + [f"max(c.ecodes[{i}]) AS e_diag_{i}" for i in range(1, 4)]
    + ["max(c.admit_diag) AS admit_diag"]
    + [f"max(c.procs[{i}]) AS icd_proc_{i}" for i in range(1, 26)]
)

ROLLUP = (
    LABELLED
    + ",\n"
    + _code_sets("eligible")
    + ",\n"
    + CROSSWALKS
    + ",\n"
    + UNPIVOT
    + ",\n"
    + REGROUP
    + ",\n"
    + CODE_ROWS
    + f""",
rollup AS (
  SELECT e.payer, e.admit_key, e.admit_date, e.member, e.provider, e.concept_id, e.requested_type, e.ms_key, e.apr_key,
    count(e.line_seq) AS line_count, max(e.discharge_date) AS discharge_date,
    min(e.discharge_status) AS min_discharge_status, max(e.discharge_status) AS max_discharge_status,
    max(e.gender) AS gender, max(e.lob) AS lob, max(e.dob) AS dob, max(e.bill_type) AS bill_type,
    max(e.par_code) AS par_code, max(e.drg) AS drg,
    {_slot_aggs},
    max(e.units) AS units, max(e.billed) AS billed, max(e.allowed) AS allowed, max(e.copay) AS copay,
    max(e.coinsurance) AS coinsurance, max(e.deductible) AS deductible, max(e.cob) AS cob,
    max(e.other_reduction) AS other_reduction, max(e.paid) AS paid, max(e.label) AS label
  FROM eligible e JOIN code_rows c ON e.claim_id = c.claim_id
  GROUP BY ALL)"""
)

KEYS = "payer, admit_key, admit_date, member, provider, concept_id, requested_type, ms_key, apr_key"

VALUED = (
    ROLLUP
    + """,
baseline AS (SELECT payer, avg(allowed) AS mean_allowed FROM rollup WHERE requested_type = '_APR-DRG' GROUP BY payer),
master AS (
  SELECT grouper_key, drg_code, coalesce(soi, '0') AS soi, drg_weight::DOUBLE AS w, gmlos::DOUBLE AS g FROM drg_master),
sev_pivot AS (
  SELECT drg_code, grouper_key,
    max(w) FILTER (WHERE soi = '0') AS w0, max(w) FILTER (WHERE soi = '1') AS w1, max(w) FILTER (WHERE soi = '2') AS w2,
    max(w) FILTER (WHERE soi = '3') AS w3, max(w) FILTER (WHERE soi = '4') AS w4,
    max(g) FILTER (WHERE soi = '0') AS g0, max(g) FILTER (WHERE soi = '1') AS g1, max(g) FILTER (WHERE soi = '2') AS g2,
    max(g) FILTER (WHERE soi = '3') AS g3, max(g) FILTER (WHERE soi = '4') AS g4
  FROM master GROUP BY drg_code, grouper_key),
looked AS (
  SELECT r.*, CASE WHEN b.mean_allowed IS NULL THEN 1.0 ELSE r.allowed / b.mean_allowed END AS cost_ratio,
    ms.w0 AS ms_w0, ms.g0 AS ms_g0,
    apr.w1 AS apr_w1, apr.w2 AS apr_w2, apr.w3 AS apr_w3, apr.w4 AS apr_w4,
    apr.g1 AS apr_g1, apr.g2 AS apr_g2, apr.g3 AS apr_g3, apr.g4 AS apr_g4,
    ap.w0 AS ap_w0, ap.g0 AS ap_g0
  FROM rollup r
  LEFT JOIN baseline b ON r.payer = b.payer
  LEFT JOIN sev_pivot ms ON ms.drg_code = r.drg AND ms.grouper_key = r.ms_key
  LEFT JOIN sev_pivot apr ON apr.drg_code = r.drg AND apr.grouper_key = r.apr_key
  LEFT JOIN sev_pivot ap ON ap.drg_code = r.drg AND ap.grouper_key = '43'),
weighted AS (
  SELECT *,
    CASE WHEN requested_type IS NULL THEN NULL WHEN requested_type = '_AP-DRG' THEN '_AP-DRG'
         WHEN requested_type = '_APR-DRG' AND apr_w1 IS NOT NULL THEN '_APR-DRG'
         WHEN ms_w0 IS NOT NULL THEN '_MS-DRG' WHEN ap_w0 IS NOT NULL THEN '_AP-DRG' ELSE '_no_data' END AS drg_type,
"""
    + ",\n".join(
        f"""    CASE WHEN requested_type IS NULL THEN NULL WHEN requested_type = '_AP-DRG' THEN ap_{k}0
         WHEN requested_type = '_APR-DRG' THEN coalesce(apr_{k}{i}, ms_{k}0, ap_{k}0, 1.0)
         ELSE coalesce(ms_{k}0, ap_{k}0, 1.0) END AS {k}{i}"""
        for k in ("w", "g")
        for i in range(1, 5)
    )
    + """
  FROM looked),
valued AS (
  SELECT *,
    CASE WHEN drg_type IS NULL THEN NULL WHEN drg_type <> '_APR-DRG' THEN '_0'
         WHEN cost_ratio < w1 THEN '_1' WHEN cost_ratio < w2 THEN '_2' WHEN cost_ratio < w3 THEN '_3' ELSE '_4' END AS soi,
    CASE WHEN drg_type IS NULL THEN NULL WHEN drg_type <> '_APR-DRG' THEN w1
         WHEN cost_ratio < w1 THEN w1 WHEN cost_ratio < w2 THEN w2 WHEN cost_ratio < w3 THEN w3 ELSE w4 END AS drg_weight,
    CASE WHEN drg_type IS NULL THEN NULL WHEN drg_type <> '_APR-DRG' THEN g1
         WHEN cost_ratio < w1 THEN g1 WHEN cost_ratio < w2 THEN g2 WHEN cost_ratio < w3 THEN g3 ELSE g4 END AS gmlos
  FROM weighted)"""
)


def _tok(c: str, null_token: bool = False) -> str:
    expr = f"CASE WHEN {c} IN ('0', '_0') THEN '_no_data' WHEN starts_with({c}, '_') THEN {c} ELSE '_' || {c} END"
    return f"coalesce({expr}, '_no_data')" if null_token else expr


def _cnt(pattern: str) -> str:
    terms = " + ".join(
        f"(CASE WHEN regexp_full_match(replace({_tok(f'claim_diag_{i}')}, '_', ''), '{pattern}') THEN 1 ELSE 0 END)"
        for i in range(1, 26)
    )
    return f"({terms})"


COUNTED = (
    VALUED
    + f""",
counted AS (
  SELECT *,
    CASE WHEN drg_type IS NULL THEN NULL WHEN drg_type = '_APR-DRG' THEN {_cnt('4[0-2][0-9]{1,2}')}
         WHEN drg_type = '_MS-DRG' THEN {_cnt('4[0-3][0-9]{1,2}')} ELSE 0 END AS cc_cnt,
    CASE WHEN drg_type IS NULL THEN NULL WHEN drg_type = '_APR-DRG' THEN {_cnt('5[0-4][0-9]{1,2}')}
         WHEN drg_type = '_MS-DRG' THEN {_cnt('5[0-2][0-9]{1,2}')}
         WHEN drg_type = '_AP-DRG' THEN {_cnt('5[0-3][0-9]{1,2}')} ELSE 0 END AS mcc_cnt
  FROM valued)"""
)

_code_token_cols = ",\n  ".join(
    [f"{_tok(f'claim_diag_{i}')} AS diag{i}" for i in range(1, 26)]
    + [f"{_tok(f'e_diag_{i}', True)} AS e_diag_{i}" for i in range(1, 4)]
    + [f"{_tok('admit_diag')} AS diag_admit"]
    + [f"{_tok(f'icd_proc_{i}')} AS icd_proc{i}" for i in range(1, 26)]
)

ROW_KEY = "'_' || admit_key || '##_' || concept_id"

TRAINING_FEATURES = (
    "WITH "
    + COUNTED
    + f"""
SELECT '_' || payer AS payer, {ROW_KEY} AS admit_key, '_' || substr(admit_date, 5, 2) AS admit_month,
  '_' || min_discharge_status AS min_discharge_status, '_' || max_discharge_status AS max_discharge_status,
  '_' || gender AS gender, '_' || lob AS lob, dob,
  {_span('admit_date', 'dob', 365.25)} AS age,
  greatest({_span('discharge_date', 'admit_date')}, 1)::DOUBLE AS los,
  '_' || bill_type AS bill_type, coalesce('_' || par_code, '_no_data') AS par_code,
  coalesce('_' || drg, '_no_data') AS drg, drg_type, soi, drg_weight, gmlos, cc_cnt::INTEGER AS cc_cnt, mcc_cnt::INTEGER AS mcc_cnt,
  '_' || concept_id AS concept_id,
  {_code_token_cols},
  billed AS claim_amt_billed, allowed AS claim_amt_allowed, allowed - copay - deductible AS claim_amt_paid,
  CASE WHEN billed > 0 THEN (allowed - copay - deductible) / billed ELSE 0 END AS paid_to_billed_ratio,
  cob, label AS grossidamt
FROM counted"""
)

SCORING_FEATURES = (
    TRAINING_FEATURES.replace(
        "audits AS (SELECT DISTINCT claim_id, concept_id, concept_group, gross_id_amt AS label FROM audit_findings)",
        "audits AS (SELECT DISTINCT claim_id, concept_id, NULL::VARCHAR AS concept_group, NULL::DOUBLE AS label FROM audit_targets)",
    )
    .replace(f"{_family_group('b.concept_group')} AS requested_type", f"{_family_concept('b.concept_id')} AS requested_type")
    .replace(",\n  cob, label AS grossidamt\nFROM counted", ",\n  cob\nFROM counted")
)

EXPECTED_SQL: dict[str, str] = {
    "admission_key": f"WITH {KEYED} SELECT claim_id, line_seq, admit_key FROM keyed",
    "clean_attributes": """SELECT claim_id, line_seq, substr(admit_date, 1, 8) AS admit_date,
        substr(discharge_date, 1, 8) AS discharge_date,
        CASE WHEN dob IS NULL THEN 'no_data' ELSE substr(dob, 1, 8) END AS dob,
        coalesce(discharge_status, 'no_data') AS discharge_status,
        CASE WHEN gender_id IS NULL OR gender_id = 'U' THEN 'no_data' ELSE gender_id END AS gender,
        coalesce(insurance_lob, 'no_data') AS lob, coalesce(bill_type, 'no_data') AS bill_type,
        coalesce(member_id_unique, member_id) AS member FROM claim_lines""",
    "default_amounts": """SELECT claim_id, line_seq, coalesce(claim_units::DOUBLE, 0) AS units,
        coalesce(claim_sub_amount, 0) AS claim_sub_amount, coalesce(claim_amount, 0) AS claim_amount,
        coalesce(claim_copay, 0) AS claim_copay, coalesce(claim_coinsurance, 0) AS claim_coinsurance,
        coalesce(claim_deductible, 0) AS claim_deductible, coalesce(claim_cob, 0) AS claim_cob,
        coalesce(claim_other_reduction, 0) AS claim_other_reduction, coalesce(claim_paid, 0) AS claim_paid
        FROM claim_lines""",
    "participation_flag": """SELECT claim_id, line_seq, par_code_desc,
        CASE WHEN par_code_desc IS NULL THEN NULL
             WHEN starts_with(par_code_desc, 'P') OR starts_with(par_code_desc, 'Y') THEN 'Y' ELSE 'N' END AS par_code
        FROM claim_lines""",
    "normalize_drg": f"SELECT claim_id, line_seq, allowed_drg, {_drg('allowed_drg')} AS drg FROM claim_lines",
    "split_drg_severity": f"""SELECT claim_id, line_seq, allowed_drg, coalesce({_drg('allowed_drg')}, '000') AS drg,
        CASE WHEN regexp_full_match(allowed_drg, '[1-9][0-9]{{2}}[1-4]|0[1-9][0-9]{{2}}[1-4]|00[1-9][0-9]{{2}}[1-4]')
             THEN right(allowed_drg, 1) ELSE '0' END AS soi FROM claim_lines""",
    "family_from_group": f"""SELECT claim_id, concept_id, concept_group, {_family_group('concept_group')} AS requested_type
        FROM audit_findings""",
    "family_from_concept": f"SELECT claim_id, concept_id, {_family_concept('concept_id')} AS requested_type FROM audit_targets",
    "grouper_keys": f"""SELECT claim_id, line_seq, admit_date, {_edition('admit_date', ('16', '25', '37', '45', '52'))} AS ms_key,
        {_edition('admit_date', ('23', '28', '35', '49', '59'))} AS apr_key, '43' AS ap_key FROM claim_lines""",
    "validate_codes": "SELECT claim_id, line_seq, "
    + ", ".join(f"{_valid(c)} AS {c}" for c in ["admit_diag", *DIAG_COLS, *PROC_COLS])
    + " FROM claim_lines",
    "date_spans": f"""SELECT claim_id, line_seq,
        {_span('substr(discharge_date, 1, 8)', 'substr(admit_date, 1, 8)')} AS stay_days,
        {_span('substr(admit_date, 1, 8)', 'substr(dob, 1, 8)', 365.25)} AS age_years FROM claim_lines""",
    "distinct_audits": "SELECT DISTINCT claim_id, concept_id, concept_group, gross_id_amt FROM audit_findings",
    "audited_admissions": f"WITH {LABELS} SELECT admit_key, concept_id, concept_group, label FROM labels",
    "propagate_labels": f"""WITH {LABELS} SELECT l.claim_id, l.line_seq, l.admit_key, b.concept_id, b.concept_group,
        {_family_group('b.concept_group')} AS requested_type, b.label
        FROM keyed l JOIN labels b ON l.admit_key = b.admit_key""",
    "eligible_lines": f"WITH {LABELLED} SELECT claim_id, line_seq, admit_key, concept_id, allowed FROM eligible",
    "eligibility_quarantine": f"""WITH {LABELLED} SELECT claim_id, line_seq, admit_key, concept_id,
        CASE WHEN admit_date IS NULL OR NOT admit_date > '20121231' THEN 'admit_date'
             WHEN discharge_date IS NULL THEN 'no_discharge'
             WHEN NOT discharge_date > admit_date THEN 'discharge_not_after' ELSE 'allowed' END AS reason
        FROM labelled
        WHERE NOT (coalesce(admit_date > '20121231', false) AND discharge_date IS NOT NULL
                   AND coalesce(discharge_date > admit_date, false) AND allowed > 1000)""",
    "audited_admission_amounts": f"""WITH {LABELLED} SELECT admit_key, member AS member_id, concept_id, requested_type,
        count(line_seq) AS line_count, max(billed) AS billed, max(allowed) AS allowed,
        max(allowed) - max(copay) - max(deductible) AS paid, max(label) AS label
        FROM eligible GROUP BY payer, admit_key, admit_date, member, provider, concept_id, requested_type, ms_key, apr_key""",
    "read_crosswalk": f"WITH {CROSSWALKS} SELECT kind, icd10, icd9 FROM pairs",
    "collapse_crosswalk": f"WITH {CROSSWALKS} SELECT kind, icd10, targets FROM collapsed",
    "read_drg_master": """SELECT grouper_key, drg_code, coalesce(soi, '0') AS soi, drg_weight::DOUBLE AS drg_weight,
        gmlos::DOUBLE AS gmlos FROM drg_master""",
    "family_rule_disagreement": f"""SELECT concept_id, concept_group, {_family_group('concept_group')} AS group_family,
        {_family_concept('concept_id')} AS concept_family, count(*) AS n_rows FROM audit_findings
        GROUP BY concept_id, concept_group
        HAVING group_family IS DISTINCT FROM concept_family""",
    "orphan_audits": """SELECT source, claim_id, concept_id, count(*) AS n_rows FROM (
          SELECT 'findings' AS source, claim_id, concept_id FROM audit_findings
          UNION ALL SELECT 'targets', claim_id, concept_id FROM audit_targets) a
        WHERE claim_id NOT IN (SELECT claim_id FROM claim_lines)
        GROUP BY source, claim_id, concept_id""",
    "duplicate_claim_lines": """WITH g AS (SELECT *, count(*) AS copies FROM claim_lines GROUP BY ALL)
        SELECT claim_id, line_seq, last_update, copies FROM g WHERE copies >= 2""",
    "score_run_summary": """SELECT payer, score_date, count(*) AS n_rows, count(DISTINCT row_key) AS n_keys,
        count(*) - count(DISTINCT struct_pack(r := row_key, s := score)) AS n_repeated,
        count(*) FILTER (WHERE score IS NULL) AS n_null_score, avg(score) AS mean_score,
        min(score) AS min_score, max(score) AS max_score
        FROM model_scores m GROUP BY payer, score_date""",
    "concept_label_summary": f"""WITH {LABELS} SELECT concept_group, count(*) AS n_rows,
        count(DISTINCT admit_key) AS n_admissions, sum(label) AS total_label, avg(label) AS mean_label
        FROM labels WHERE admit_key IS NOT NULL GROUP BY concept_group""",
    "audit_label_conflicts": f"""WITH {LABELS} SELECT admit_key, concept_id, count(DISTINCT label) AS n_labels,
        min(label) AS min_label, max(label) AS max_label FROM labels
        WHERE admit_key IS NOT NULL AND label IS NOT NULL GROUP BY admit_key, concept_id
        HAVING count(DISTINCT label) >= 2""",
    "rollup_admissions": f"WITH {ROLLUP} SELECT * FROM rollup",
    "harmonize_codes": f"WITH {ROLLUP} SELECT claim_id, version, diags, admit_diag, ecodes, procs FROM code_rows",
    "payer_mean": f"""WITH {ROLLUP} SELECT payer, avg(allowed) AS mean_allowed, count(*) AS n FROM rollup
        WHERE requested_type = '_APR-DRG' GROUP BY payer""",
    "relative_cost": f"WITH {VALUED} SELECT {KEYS}, allowed, cost_ratio FROM looked",
    "pivot_severity": f"WITH {VALUED} SELECT * FROM sev_pivot",
    "drg_weight_lookup": f"""WITH {VALUED} SELECT {KEYS}, drg, ms_w0, ms_g0, apr_w1, apr_w2, apr_w3, apr_w4,
        apr_g1, apr_g2, apr_g3, apr_g4, ap_w0, ap_g0 FROM looked""",
    "resolve_family": f"WITH {VALUED} SELECT {KEYS}, drg_type FROM valued",
    "fallback_weights": f"WITH {VALUED} SELECT {KEYS}, w1, w2, w3, w4, g1, g2, g3, g4 FROM valued",
    "estimate_severity": f"WITH {VALUED} SELECT {KEYS}, drg_type, soi, drg_weight, gmlos FROM valued",
    "complication_counts": f"""WITH {COUNTED} SELECT {KEYS}, drg_type, cc_cnt::INTEGER AS cc_cnt,
        mcc_cnt::INTEGER AS mcc_cnt FROM counted""",
    "code_tokens": f"WITH {ROLLUP} SELECT {ROW_KEY} AS row_key, {_code_token_cols} FROM rollup",
    "categorical_tokens": f"""WITH {ROLLUP} SELECT {ROW_KEY} AS row_key, '_' || payer AS payer_token,
        '_' || substr(admit_date, 5, 2) AS admit_month, '_' || min_discharge_status AS min_discharge_status,
        '_' || max_discharge_status AS max_discharge_status, '_' || gender AS gender, '_' || lob AS lob, dob,
        '_' || bill_type AS bill_type, coalesce('_' || par_code, '_no_data') AS par_code,
        coalesce('_' || drg, '_no_data') AS drg, '_' || concept_id AS concept_token FROM rollup""",
    "age_at_admission": f"WITH {ROLLUP} SELECT {KEYS}, {_span('admit_date', 'dob', 365.25)} AS age FROM rollup",
    "length_of_stay": f"""WITH {ROLLUP} SELECT {KEYS},
        greatest({_span('discharge_date', 'admit_date')}, 1)::DOUBLE AS los FROM rollup""",
    "payment_features": f"""WITH {ROLLUP} SELECT {KEYS}, billed AS claim_amt_billed, allowed AS claim_amt_allowed,
        allowed - copay - deductible AS claim_amt_paid,
        CASE WHEN billed > 0 THEN (allowed - copay - deductible) / billed ELSE 0 END AS paid_to_billed_ratio, cob
        FROM rollup""",
    "row_key": f"WITH {ROLLUP} SELECT {KEYS}, {ROW_KEY} AS row_key FROM rollup",
    "provider_case_mix": f"""WITH {VALUED} SELECT provider, count(*) AS n_admissions, avg(drg_weight) AS case_mix_index,
        avg(allowed) AS mean_allowed, sum(label) AS total_label FROM valued GROUP BY provider""",
    "severity_mix": f"""WITH {VALUED} SELECT drg_type, soi, count(*) AS n_rows,
        count(*) / (SELECT count(*) FROM valued) AS share FROM valued GROUP BY drg_type, soi""",
    "complication_prevalence": f"""WITH {COUNTED} SELECT drg_type, count(*) AS n_rows,
        count(*) FILTER (WHERE cc_cnt > 0) AS n_cc, count(*) FILTER (WHERE mcc_cnt > 0) AS n_mcc,
        avg(cc_cnt) AS mean_cc, avg(mcc_cnt) AS mean_mcc FROM counted GROUP BY drg_type""",
    "drg_family_outcomes": f"""WITH {VALUED} SELECT requested_type, drg_type, count(*) AS n_rows,
        count(*) FILTER (WHERE drg_weight IS NULL) AS n_null_weight,
        count(*) FILTER (WHERE drg_weight = 1 AND (requested_type <> drg_type OR drg_type = '_no_data')) AS n_default_weight
        FROM valued GROUP BY requested_type, drg_type""",
    "training_features": TRAINING_FEATURES,
    "scoring_features": SCORING_FEATURES,
}

_ALL_SETS = (
    "WITH validated AS (SELECT claim_id, "
    + ", ".join(f"{_valid(c)} AS {c}" for c in ["admit_diag", *DIAG_COLS, *PROC_COLS])
    + " FROM claim_lines),\n"
    + _code_sets("validated")
    + ",\n"
    + CROSSWALKS
    + ",\n"
    + UNPIVOT
    + ",\n"
    + REGROUP
)

EXPECTED_SQL.update(
    {
        "detect_code_version": _ALL_SETS + "\nSELECT claim_id, admit_diag, diags, procs, version FROM versioned",
        "split_external_causes": _ALL_SETS + "\nSELECT claim_id, version, admit_diag, diags, ecodes, procs FROM split_padded",
        "unpivot_diagnoses": _ALL_SETS + "\nSELECT claim_id, pos, code FROM dx_rows",
        "unpivot_procedures": _ALL_SETS + "\nSELECT claim_id, pos, code FROM px_rows",
        "translate_diagnoses": _ALL_SETS + "\nSELECT claim_id, pos, code, targets FROM dx_translated",
        "translate_procedures": _ALL_SETS + "\nSELECT claim_id, pos, code, targets FROM px_translated",
        "regroup_diagnoses": _ALL_SETS + "\nSELECT claim_id, diag_list, admit_list, ecode_list FROM dx_lists",
        "regroup_procedures": _ALL_SETS + "\nSELECT claim_id, proc_list FROM px_lists",
        "spread_codes": _ALL_SETS + f"\nSELECT claim_id, {_spread('diag_list', 25)} AS slots FROM dx_lists",
        "first_code": _ALL_SETS + f"\nSELECT claim_id, {_first('admit_list')} AS diag_admit FROM dx_lists",
        "crosswalk_gaps": _ALL_SETS
        + """
SELECT kind, code, count(*) AS n_rows, count(DISTINCT claim_id) AS n_claims FROM (
  SELECT 'diag' AS kind, claim_id, code FROM dx_rows
  UNION ALL SELECT 'proc', claim_id, replace(regexp_replace(code, '^_', ''), '.', '') FROM px_rows) r
WHERE code <> '0' AND NOT EXISTS (SELECT 1 FROM collapsed c WHERE c.kind = r.kind AND c.icd10 = r.code)
GROUP BY kind, code""",
        "mixed_version_admissions": _ALL_SETS.replace("WITH validated", "WITH " + KEYED + ",\nvalidated")
        + """
SELECT k.admit_key, count(DISTINCT k.claim_id) AS n_claims,
  count(DISTINCT k.claim_id) FILTER (WHERE v.version = 9) AS n_v9,
  count(DISTINCT k.claim_id) FILTER (WHERE v.version = 10) AS n_v10
FROM (SELECT DISTINCT claim_id, admit_key FROM keyed WHERE admit_key IS NOT NULL) k
JOIN (SELECT DISTINCT claim_id, version FROM versioned) v ON k.claim_id = v.claim_id
GROUP BY k.admit_key HAVING n_v9 > 0 AND n_v10 > 0""",
    }
)

_CODE_COLS = ["admit_diag", *DIAG_COLS, *PROC_COLS]

EXPECTED_SQL["claim_code_quality"] = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_lines, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {_valid(c)} = '0') AS n_invalid,
  count(*) FILTER (WHERE {_valid(c)} <> '0') AS n_valid FROM claim_lines"""
    for c in _CODE_COLS
)

EXPECTED_SQL["date_quality"] = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_lines, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE substr({c}, 1, 8) = '11000101') AS n_placeholder,
  count(*) FILTER (WHERE {c} IS NOT NULL AND substr({c}, 1, 8) <> '11000101' AND {_day(f'substr({c}, 1, 8)')} IS NULL) AS n_invalid,
  count(*) FILTER (WHERE {_day(f'substr({c}, 1, 8)')} IS NOT NULL) AS n_valid,
  count(*) FILTER (WHERE {_day(f'substr({c}, 1, 8)')} IS NOT NULL AND length({c}) > 8) AS n_with_time
FROM claim_lines"""
    for c in ["admit_date", "discharge_date", "dob"]
)

_PROC_NULL_TEXT = "[" + ", ".join(f"coalesce({c}, 'null')" for c in PROC_COLS) + "]"

EXPECTED_SQL["distinct_procedures"] = f"""SELECT claim_id, line_seq,
  list_transform(range(1, 11), lambda j: coalesce(list_filter(list_distinct_ordered, lambda x: x <> 'null')[j], '_no_data')) AS procs
FROM (SELECT claim_id, line_seq,
        list_filter({_PROC_NULL_TEXT}, lambda x, i: list_position({_PROC_NULL_TEXT}, x) = i) AS list_distinct_ordered
      FROM claim_lines)"""

_DIAG_LIST = "[" + ", ".join(DIAG_COLS) + "]"

EXPECTED_SQL["diagnosis_categories"] = f"""WITH cut AS (
  SELECT claim_id, line_seq,
    list_transform(list_filter({_DIAG_LIST}, lambda x: x IS NOT NULL), lambda x: split_part(x, '.', 1)) AS cats
  FROM claim_lines),
firsts AS (
  SELECT claim_id, line_seq,
    list_transform(list_filter(list_filter(cats, lambda x, i: list_position(cats, x) = i), lambda x: x <> '' AND x <> 'null'),
                   lambda x: '_' || x) AS kept
  FROM cut)
SELECT claim_id, line_seq,
  list_transform(range(1, 26), lambda j: coalesce(list_filter(kept, lambda x: NOT starts_with(x, '_E'))[j], '_no_data')) AS diag_slots,
  list_transform(range(1, 11), lambda j: coalesce(list_filter(kept, lambda x: starts_with(x, '_E'))[j], '_no_data')) AS e_slots
FROM firsts"""

EXPECTED_SQL["reformat_codes"] = f"""WITH v AS (SELECT DISTINCT unnest([{", ".join(PROC_COLS)}]) AS code FROM claim_lines)
SELECT code,
  CASE WHEN code IS NULL OR code = 'null' THEN 'no_data' ELSE regexp_replace(code, '^_', '') END AS no_underscore,
  CASE WHEN code IS NULL OR code = 'null' THEN 'no_data' ELSE replace(regexp_replace(code, '^_', ''), '.', '') END AS no_period,
  CASE WHEN contains(code, '.') THEN code WHEN length(code) IN (3, 4) THEN substr(code, 1, 2) || '.' || substr(code, 3) ELSE code END
    AS with_period
FROM v"""

_STAYS = r"""WITH days AS (
  SELECT member_id, provider_id, claim_amount,
    CASE WHEN regexp_matches(admit_date, '^[0-9]{8}') AND admit_date NOT LIKE '0000%' THEN try_strptime(substr(admit_date, 1, 8), '%Y%m%d')::DATE END AS a,
    CASE WHEN regexp_matches(discharge_date, '^[0-9]{8}') AND discharge_date NOT LIKE '0000%' THEN try_strptime(substr(discharge_date, 1, 8), '%Y%m%d')::DATE END AS z
  FROM claim_lines WHERE member_id IS NOT NULL AND provider_id IS NOT NULL),
stays AS (
  SELECT member_id, provider_id, a, max(z) AS z, max(claim_amount) AS allowed FROM days WHERE z >= a GROUP BY ALL)"""

EXPECTED_SQL["readmissions"] = _STAYS + """
SELECT s.member_id, s.provider_id, s.a AS admit_date, s.z AS discharge_date, s.allowed,
  p.provider_id AS previous_provider_id, p.a AS previous_admit_date, p.z AS previous_discharge_date,
  (s.a - p.z)::INTEGER AS gap_days, s.provider_id = p.provider_id AS same_provider
FROM stays s JOIN stays p ON s.member_id = p.member_id AND p.a < s.a AND p.z <= s.a
QUALIFY row_number() OVER (PARTITION BY s.member_id, s.provider_id, s.a ORDER BY p.z DESC, p.a DESC, p.provider_id DESC) = 1
  AND s.a - p.z <= 30"""

EXPECTED_SQL["overlapping_stays"] = _STAYS + """
SELECT f.member_id, f.provider_id AS first_provider_id, f.a AS first_admit_date, f.z AS first_discharge_date, f.allowed AS first_allowed,
  s.provider_id AS second_provider_id, s.a AS second_admit_date, s.z AS second_discharge_date, s.allowed AS second_allowed,
  (least(f.z, s.z) - s.a)::INTEGER AS nights
FROM stays f JOIN stays s ON f.member_id = s.member_id AND f.provider_id <> s.provider_id
WHERE (f.a, f.provider_id) < (s.a, s.provider_id) AND least(f.z, s.z) > s.a"""

EXPECTED_SQL["member_identities"] = """WITH RECURSIVE met AS (
  SELECT DISTINCT 'plain:' || nullif(member_id, '') AS a, 'unique:' || nullif(member_id_unique, '') AS b FROM claim_lines),
links AS (SELECT a, b FROM met WHERE a || b IS NOT NULL UNION SELECT b, a FROM met WHERE a || b IS NOT NULL),
ids AS (SELECT a AS id FROM met WHERE a IS NOT NULL UNION SELECT b FROM met WHERE b IS NOT NULL),
reached AS (SELECT id, id AS other FROM ids UNION SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT split_part(id, ':', 1) AS kind, substr(id, strpos(id, ':') + 1) AS id,
  coalesce(min(other) FILTER (WHERE other LIKE 'unique:%'), min(other)) AS person_id, count(*) AS n_ids
FROM reached GROUP BY reached.id"""

EXPECTED_SQL["provider_peer_prices"] = f"""WITH {KEYED},
cases AS (
  SELECT provider_id, admit_key, {_drg('allowed_drg')} AS drg, max(claim_amount) AS price FROM keyed
  WHERE provider_id IS NOT NULL AND admit_date IS NOT NULL AND claim_amount IS NOT NULL GROUP BY ALL HAVING drg <> '000'),
peers AS (
  SELECT p.provider_id, p.drg, median(c.price) AS peer FROM (SELECT DISTINCT provider_id, drg FROM cases) p
  JOIN cases c ON c.drg = p.drg AND c.provider_id <> p.provider_id GROUP BY ALL HAVING peer > 0)
SELECT provider_id, count(*) AS n_cases, count(peer) AS n_compared, avg(price / peer) AS price_index, sum(price - peer) AS above_peers
FROM cases LEFT JOIN peers USING (provider_id, drg) GROUP BY provider_id"""

EXPECTED_SQL["final_claims"] = """WITH versions AS (
  SELECT coalesce(max(base_claim_id), claim_id) AS original, claim_id, max(coalesce(adj_seq, 0)) AS adj, max(last_update) AS upd,
    max(claim_amount) AS allowed, max(claim_paid) AS paid
  FROM claim_lines GROUP BY claim_id),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY original ORDER BY adj, upd, claim_id) AS place, count(*) OVER (PARTITION BY original) AS n
  FROM versions)
SELECT l.original AS original_claim_id, l.claim_id AS final_claim_id, l.n AS n_versions, f.allowed AS first_allowed,
  l.allowed AS final_allowed, l.allowed - f.allowed AS allowed_change, l.paid AS final_paid
FROM placed l JOIN placed f ON l.original = f.original AND f.place = 1 WHERE l.place = l.n"""

EXPECTED_SQL["audit_worklist"] = f"""WITH {LABELS},
open AS (
  SELECT DISTINCT k.admit_key, t.concept_id FROM keyed k JOIN audit_targets t ON k.claim_id = t.claim_id
  WHERE t.concept_id IS NOT NULL AND k.admit_key IS NOT NULL),
amounts AS (
  SELECT admit_key, max(claim_amount) AS allowed FROM keyed
  WHERE substr(admit_date, 1, 8) > '20121231' AND substr(discharge_date, 1, 8) > substr(admit_date, 1, 8) AND claim_amount > 1000
  GROUP BY admit_key),
best AS (
  SELECT row_key, score, score_date FROM model_scores WHERE payer = 'HPX' AND score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY score_date DESC, score DESC) = 1),
listed AS (
  SELECT {ROW_KEY} AS row_key, allowed, o.admit_key IN (SELECT admit_key FROM labels WHERE admit_key IS NOT NULL) AS audited_before
  FROM open o JOIN amounts a USING (admit_key))
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, allowed DESC, row_key) AS position, row_key, score, score_date, allowed, audited_before
FROM listed LEFT JOIN best USING (row_key)"""

_SCORED = f"""WITH {LABELS},
best AS (
  SELECT regexp_extract(row_key, '^_(.*?)##_', 1) AS admit_key, max(score) AS score FROM model_scores
  WHERE payer = 'HPX' AND score BETWEEN 0 AND 1 AND regexp_matches(row_key, '^_.*?##_') GROUP BY 1),
audited AS (SELECT admit_key, max(label) AS label FROM labels GROUP BY admit_key),"""

EXPECTED_SQL["score_backtest"] = _SCORED + """
bands AS (SELECT range::INTEGER AS band, range / 10.0::DOUBLE AS low, (range + 1) / 10.0::DOUBLE AS high FROM range(10)),
counted AS (
  SELECT band, count(b.admit_key) AS n_scored, count(a.admit_key) AS n_audited, count(*) FILTER (WHERE label > 0) AS n_found,
    coalesce(sum(label) FILTER (WHERE label > 0), 0) AS identified
  FROM bands LEFT JOIN best b ON score >= low AND (score < high OR band = 9) LEFT JOIN audited a USING (admit_key) GROUP BY band)
SELECT *, n_found / nullif(n_audited, 0) AS found_rate,
  (SELECT sum(identified) FROM counted h WHERE h.band >= c.band) / nullif((SELECT sum(identified) FROM counted), 0) AS captured_share
FROM counted c"""

# The greatest of the least averages over all ranges of scores around each one.
EXPECTED_SQL["score_calibration"] = _SCORED + """
points AS (
  SELECT score, sum((coalesce(label, 0) > 0)::INTEGER) AS found, count(*) AS n FROM best JOIN audited USING (admit_key) GROUP BY score),
sums AS (
  SELECT score, sum(found) OVER (ORDER BY score) AS up_to, sum(n) OVER (ORDER BY score) AS n_up_to, found, n FROM points),
means AS (
  SELECT l.score AS low, h.score AS high, (h.up_to - l.up_to + l.found) / (h.n_up_to - l.n_up_to + l.n) AS mean
  FROM sums l JOIN sums h ON l.score <= h.score),
least_means AS (SELECT low, high, min(mean) OVER (PARTITION BY low ORDER BY high DESC) AS mean FROM means),
fitted AS (SELECT high AS score, max(mean) AS chance FROM least_means GROUP BY high)
SELECT b.admit_key, b.score,
  CASE WHEN l.score IS NULL THEN h.chance WHEN h.score IS NULL OR h.score = l.score THEN l.chance
    ELSE l.chance + (h.chance - l.chance) * (b.score - l.score) / (h.score - l.score) END AS chance
FROM best b ASOF LEFT JOIN fitted l ON b.score >= l.score ASOF LEFT JOIN fitted h ON b.score <= h.score"""

_TEXT_FEATURES = [
    "payer", "admit_month", "min_discharge_status", "max_discharge_status", "gender", "lob", "dob", "bill_type", "par_code",
    "drg", "drg_type", "soi", "concept_id", *[c.split(" AS ")[1] for c in _code_token_cols.split(",\n  ")],
]
_NUMBER_FEATURES = [
    "age", "los", "drg_weight", "gmlos", "cc_cnt", "mcc_cnt",
    "claim_amt_billed", "claim_amt_allowed", "claim_amt_paid", "paid_to_billed_ratio", "cob",
]


def _null_shares(c: str) -> str:
    return ", ".join(f"(SELECT count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0) FROM {t}) AS {t}_nulls" for t in ("train", "score"))


def _text_drift(c: str) -> str:
    shares = [f"SELECT {c} AS v, count(*) / sum(count(*)) OVER () AS {t} FROM {t} GROUP BY {c}" for t in ("train", "score")]
    return f"""SELECT '{c}' AS feature, 'text' AS kind, {_null_shares(c)},
  (SELECT sum(abs(coalesce(train, 0) - coalesce(score, 0))) / 2
   FROM ({shares[0]}) a FULL JOIN ({shares[1]}) b ON a.v IS NOT DISTINCT FROM b.v) AS distance"""


def _number_drift(c: str) -> str:
    return f"""SELECT '{c}' AS feature, 'number' AS kind, {_null_shares(c)},
  (SELECT max(abs(t / (SELECT count({c}) FROM train) - s / (SELECT count({c}) FROM score))) FROM (
    SELECT sum(t) OVER (ORDER BY v) AS t, sum(s) OVER (ORDER BY v) AS s FROM (
      SELECT v, sum(t) AS t, sum(s) AS s FROM (
        SELECT {c} AS v, 1 AS t, 0 AS s FROM train UNION ALL SELECT {c}, 0, 1 FROM score) WHERE v IS NOT NULL GROUP BY v))) AS distance"""


EXPECTED_SQL["feature_drift"] = (
    f"WITH train AS MATERIALIZED ({TRAINING_FEATURES}), score AS MATERIALIZED ({SCORING_FEATURES})\n"
    + "\nUNION ALL\n".join([*map(_text_drift, _TEXT_FEATURES), *map(_number_drift, _NUMBER_FEATURES)])
)

"""Column expressions shared by the operators.

Every rule here is a native Spark expression, so it runs inside whole-stage
code generation and is folded and pushed down by Catalyst. No Python runs per
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from claimfeatures.config import NO_DATA, NO_DATA_TOKEN, Editions


def whole_match(col: Column, pattern: str) -> Column:
    """True when the entire value matches ``pattern``; null for null input.

    ``rlike`` searches; anchoring with ``\\A`` and ``\\z`` makes it test the
    whole string (``$`` would also accept a trailing newline).
    """
    return col.rlike(r"\A(?:" + pattern + r")\z")


def row_digest(fields: list[StructField]) -> Column:
    """SHA-256 over the columns of ``fields``: equal for rows that are equal in
    all of them, nulls being equal and -0.0 equal to 0.0."""
    plain = [
        (F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)).alias(f.name)
        for f in fields
    ]
    text = F.to_json(F.struct(*plain), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.unhex(F.sha2(text, 256))


def first8(col: Column) -> Column:
    """The first 8 characters (a ``yyyyMMdd`` day); null stays null."""
    return F.substring(col, 1, 8)


def or_no_data(col: Column) -> Column:
    return F.coalesce(col, F.lit(NO_DATA))


# ---------------------------------------------------------------- keys


def claim_suffix(claim_id: Column) -> Column:
    """Characters 12 to 22 of a claim id: the number that some payers' audits name a claim by."""
    return F.substring(claim_id, 12, 11)


def admission_key(
    member_id: Column,
    claim_id: Column,
    provider_id: Column,
    admit_date: Column,
    payer: str,
    member_fallback: str = "claim_id",
) -> Column:
    """``{member or claim}-{provider}-{admit day}{payer}``; null when the
    provider or admission date is null."""
    if member_fallback == "claim_suffix":
        fallback = claim_suffix(claim_id)
    else:
        fallback = claim_id
    return F.concat(
        F.coalesce(member_id, fallback),
        F.lit("-"),
        provider_id,
        F.lit("-"),
        first8(admit_date),
        F.lit(payer),
    )


def row_key(admit_key: Column, concept_id: Column) -> Column:
    """Feature and score row key ``_{admission}##_{concept}``."""
    return F.concat(F.lit("_"), admit_key, F.lit("##_"), concept_id)


# ---------------------------------------------------------------- attributes


def participation_flag(desc: Column) -> Column:
    """'Y' when the description starts with a capital P or Y, else 'N'."""
    return (
        F.when(desc.isNull(), F.lit(None).cast("string"))
        .when(desc.startswith("P") | desc.startswith("Y"), F.lit("Y"))
        .otherwise(F.lit("N"))
    )


def gender_or_no_data(gender: Column) -> Column:
    return F.when(gender.isNull() | (gender == "U"), F.lit(NO_DATA)).otherwise(gender)


# Billed DRG spellings, whole value: (pattern, start, length) of the 3-digit
# DRG inside it. d is any digit, n is 1-9, s is a severity 1-4.
_DRG_SPELLINGS = [
    ("[0-9]{3}", 1, 3),  # ddd
    ("0[0-9]{3}", 2, 3),  # 0ddd
    ("00[0-9]{3}", 3, 3),  # 00ddd
    ("000[0-9]{3}", 4, 3),  # 000ddd
    ("[1-9][0-9]{2}[1-4]", 1, 3),  # ndds
    ("0[1-9][0-9]{2}[1-4]", 2, 3),  # 0ndds
    ("00[1-9][0-9]{2}[1-4]", 3, 3),  # 00ndds
]
_DRG_WITH_SEVERITY = "(?:[1-9][0-9]{2}[1-4]|0[1-9][0-9]{2}[1-4]|00[1-9][0-9]{2}[1-4])"


def _drg_chain(drg: Column) -> Column:
    chain = None
    for pattern, start, length in _DRG_SPELLINGS:
        cond = whole_match(drg, pattern)
        value = F.substring(drg, start, length)
        chain = F.when(cond, value) if chain is None else chain.when(cond, value)
    chain = chain.when(whole_match(drg, "[1-9]"), F.concat(F.lit("00"), drg))
    chain = chain.when(whole_match(drg, "[0-9][1-9]"), F.concat(F.lit("0"), drg))
    return chain.otherwise(F.lit("000"))


def normalize_drg(drg: Column) -> Column:
    """Three-digit DRG from a billed spelling; '000' for anything else and
    null for null."""
    return F.when(drg.isNull(), F.lit(None).cast("string")).otherwise(_drg_chain(drg))


def drg_severity(drg: Column) -> Column:
    """Severity digit carried by the 'ndds' spellings, else '0'."""
    return F.when(whole_match(drg, _DRG_WITH_SEVERITY), F.substring(drg, -1, 1)).otherwise(
        F.lit("0")
    )


def split_drg_severity(drg: Column) -> tuple[Column, Column]:
    """(DRG, severity) with null read as ('000', '0')."""
    return F.coalesce(normalize_drg(drg), F.lit("000")), F.coalesce(drg_severity(drg), F.lit("0"))


def family_from_group(group: Column, default: str) -> Column:
    """Requested DRG family of a training audit from its concept group."""
    return (
        F.when(group.isNull(), F.lit(None).cast("string"))
        .when(group == "MS", F.lit("_MS-DRG"))
        .when(group == "APR", F.lit("_APR-DRG"))
        .when(group == "AP", F.lit("_AP-DRG"))
        .otherwise(F.lit(default))
    )


def family_from_concept(concept: Column, default: str) -> Column:
    """Requested DRG family of a scoring audit from text in its concept id."""
    return (
        F.when(concept.isNull(), F.lit(None).cast("string"))
        .when(concept.contains("MS"), F.lit("_MS-DRG"))
        .when(concept.contains("APR"), F.lit("_APR-DRG"))
        .when(concept.contains("AP"), F.lit("_AP-DRG"))
        .otherwise(F.lit(default))
    )


def grouper_key(admit_date: Column, editions: Editions) -> Column:
    """DRG master edition picked from the admission year, compared as text."""
    year = F.substring(admit_date, 1, 4)
    first_year = editions.by_year[0][0]
    chain = F.when(year.isNull(), F.lit(None).cast("string")).when(
        year < first_year, F.lit(editions.before)
    )
    for y, key in editions.by_year:
        chain = chain.when(year == y, F.lit(key))
    return chain.otherwise(F.lit(editions.later))


# ---------------------------------------------------------------- codes


def validate_code(code: Column) -> Column:
    """Keep a value of 3+ characters from 0-9 and A-Z that is not all zeros;
    anything else (null included) becomes the placeholder '0'."""
    return F.when(whole_match(code, "(?!0+\\z)[0-9A-Z]{3,}"), code).otherwise(F.lit("0"))


_ICD9_V = "V[0-9]{2,4}"
_ICD9_E = "E[089][0-9]{2,3}"


def code_version(admit_diag: Column, diags: Column, procs: Column) -> Column:
    """10 when the validated code set shows ICD-10 coding, else 9.

    A 7-character procedure, or a diagnosis starting with a letter that is
    not an ICD-9 V or E code, marks ICD-10.
    """

    def icd10_diag(x: Column) -> Column:
        return (
            F.substring(x, 1, 1).rlike("[A-Z]")
            & ~whole_match(x, _ICD9_V)
            & ~whole_match(x, _ICD9_E)
        )

    is10 = (
        F.exists(procs, lambda p: F.length(p) == 7)
        | F.exists(diags, icd10_diag)
        | icd10_diag(admit_diag)
    )
    return F.when(is10, F.lit(10)).otherwise(F.lit(9))


def pad_array(arr: Column, n: int, pad: str | None) -> Column:
    """Cut ``arr`` to ``n`` items or pad it with ``pad`` (null when None).

    Built from slice, size and array_repeat rather than a per-slot lambda,
    so ``arr`` is evaluated once per row.
    """
    pad_col = F.lit(pad) if pad is not None else F.lit(None).cast("string")
    missing = F.greatest(F.lit(n) - F.size(arr), F.lit(0))
    return F.concat(F.slice(arr, 1, n), F.array_repeat(pad_col, missing))


def strip_procedure(code: Column) -> Column:
    """Remove one leading underscore, then every dot."""
    return F.translate(F.regexp_replace(code, r"\A_", ""), ".", "")


def _missing_code(code: Column) -> Column:
    return code.isNull() | (code == "null")


def remove_first_underscore(code: Column) -> Column:
    """One leading underscore removed; null or the text 'null' gives 'no_data'."""
    return F.when(_missing_code(code), F.lit(NO_DATA)).otherwise(F.regexp_replace(code, r"\A_", ""))


def remove_period(code: Column) -> Column:
    """One leading underscore and then every dot removed; null or the text
    'null' gives 'no_data'."""
    return F.when(_missing_code(code), F.lit(NO_DATA)).otherwise(strip_procedure(code))


def add_period(code: Column) -> Column:
    """A dot after the second character of a dotless 3- or 4-character code;
    other values unchanged, null stays null."""
    return (
        F.when(code.contains("."), code)
        .when(F.length(code).isin(3, 4), F.concat(F.substring(code, 1, 2), F.lit("."), F.substring(code, 3, 2)))
        .otherwise(code)
    )


def distinct_code_slots(items: Column, n: int) -> Column:
    """First occurrences in order, the text 'null' dropped, cut or padded to
    ``n`` with the no-data token; no prefix, empty items kept."""
    return pad_array(F.array_remove(F.array_distinct(items), "null"), n, NO_DATA_TOKEN)


def diagnosis_category_slots(diags: Column, n_diag: int, n_ecode: int) -> tuple[Column, Column]:
    """Distinct three-character categories (cut before the first dot), in
    order, prefixed, split into ordinary and capital-E slots."""
    present = F.filter(diags, lambda x: x.isNotNull())
    cats = F.array_distinct(F.transform(present, lambda x: F.substring_index(x, ".", 1)))
    kept = F.transform(F.filter(cats, lambda x: (x != "") & (x != "null")), lambda x: F.concat(F.lit("_"), x))
    ecodes = F.filter(kept, lambda x: x.startswith("_E"))
    other = F.filter(kept, lambda x: ~x.startswith("_E"))
    return pad_array(other, n_diag, NO_DATA_TOKEN), pad_array(ecodes, n_ecode, NO_DATA_TOKEN)


def spread_codes(items: Column, n: int) -> Column:
    """Prefix every item with '_', drop the first empty item, then cut to
    ``n`` slots or pad with the no-data token. Repeats stay."""
    empty_at = F.array_position(items, "")
    prefixed = F.transform(items, lambda x: F.concat(F.lit("_"), x))
    kept = F.filter(prefixed, lambda x, i: (i + 1) != empty_at)
    return pad_array(kept, n, NO_DATA_TOKEN)


def first_code(items: Column) -> Column:
    """First non-empty item, cut before its first dot, prefixed with '_'."""
    first = F.get(F.filter(items, lambda x: x != ""), 0)
    return F.coalesce(F.concat(F.lit("_"), F.substring_index(first, ".", 1)), F.lit(NO_DATA_TOKEN))


def code_token(code: Column, null_as_no_data: bool = False) -> Column:
    """Model token of a rolled-up code: placeholders become '_no_data', bare
    codes gain a leading underscore."""
    out = (
        F.when(code.isin("0", "_0"), F.lit(NO_DATA_TOKEN))
        .when(code.startswith("_"), code)
        .otherwise(F.concat(F.lit("_"), code))
    )
    if null_as_no_data:
        out = F.coalesce(out, F.lit(NO_DATA_TOKEN))
    return out


# ---------------------------------------------------------------- dates


def real_day(day8: Column) -> Column:
    """The date of an 8-character ``yyyyMMdd`` text, or null when it is not
    8 digits, not a calendar day or of year 0000."""
    ok = whole_match(day8, "[0-9]{8}") & (F.substring(day8, 1, 4) != "0000")
    return F.when(ok, F.try_to_date(day8, "yyyyMMdd"))


def valid_day(day8: Column) -> Column:
    """``real_day``, or null for the placeholder 11000101."""
    return F.when(day8 != "11000101", real_day(day8))


def day_span(end8: Column, start8: Column, divisor: float = 1.0) -> Column:
    """Days from ``start8`` to ``end8`` divided by ``divisor``, rounded up;
    0 when either date is missing or invalid."""
    days = F.datediff(valid_day(end8), valid_day(start8))
    if divisor == 1.0:
        span = days
    else:
        span = F.ceil(days / F.lit(divisor))
    return F.coalesce(span.cast("int"), F.lit(0))


def age_years(admit8: Column, dob8: Column) -> Column:
    return day_span(admit8, dob8, 365.25)


def underscore(col: Column) -> Column:
    return F.concat(F.lit("_"), col)


def underscore_or_no_data(col: Column) -> Column:
    return F.coalesce(F.concat(F.lit("_"), col), F.lit(NO_DATA_TOKEN))

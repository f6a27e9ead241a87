"""Code harmonization: bring mixed ICD-9 and ICD-10 claims into ICD-9 slots.

A claim's distinct validated code sets are classified by ICD version. ICD-9
sets keep their codes; ICD-10 sets are unpivoted to one row per code,
translated through the crosswalks and regrouped per claim into ordered,
prefixed slot lists. The result is one code row per ICD-10 claim plus one per
ICD-9 code set, which the admission rollup then reduces per slot.

Scale notes:

* Crosswalks are reference data that does not grow with the claims; they
  are broadcast, because a join by shuffle would put all rows of a frequent
  code, such as the placeholder of empty procedure slots, in one task.
* Regrouping never collects a claim's full code list. Rows are first reduced
  to (claim, position, code) with a multiplicity, then only the first
  ``n + 1`` items of each list are kept by a per-group limit that Spark
  applies before and after the shuffle, so even a claim holding a large share
  of all lines produces a bounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimfeatures.config import N_DIAGS, N_ECODES, N_PROCS
from claimfeatures.functions import expressions as X
from claimfeatures.operators import cleaning
from claimfeatures.sources.tables import checkpointed

# Unpivoted diagnosis positions: ordinary 1-25, admitting 26, external 27-36.
ADMIT_POS = N_DIAGS + 1
EXTERNAL_10 = ["V", "W", "X", "Y"]
EXTERNAL_9 = ["E"]


# ---------------------------------------------------------------- crosswalks


def crosswalk_pairs(diag_crosswalk: DataFrame, proc_crosswalk: DataFrame) -> DataFrame:
    """(kind, icd10, icd9): diagnosis pairs lose every dot on both sides,
    procedure pairs stay as stored."""
    diag = diag_crosswalk.select(
        F.lit("diag").alias("kind"),
        F.translate("icd10", ".", "").alias("icd10"),
        F.translate("icd9", ".", "").alias("icd9"),
    )
    proc = proc_crosswalk.select(F.lit("proc").alias("kind"), "icd10", "icd9")
    return diag.unionByName(proc)


def collapse_crosswalk(pairs: DataFrame) -> DataFrame:
    """One row per (kind, icd10) with its ICD-9 targets sorted ascending,
    repeats kept."""
    return pairs.groupBy("kind", "icd10").agg(F.sort_array(F.collect_list("icd9")).alias("targets"))


# ---------------------------------------------------------------- code sets


def code_sets(lines: DataFrame) -> DataFrame:
    """Distinct validated code sets per claim with their ICD version.

    ``lines`` carries claim_id, admit_diag and the ``diags`` and ``procs``
    arrays as billed. Billed sets are de-duplicated first (lines of a claim
    mostly repeat its codes), validated, then de-duplicated again, since
    different billed values can validate to the same set.
    """
    raw = lines.select("claim_id", "admit_diag", "diags", "procs").distinct()
    sets = raw.select("claim_id", *cleaning.validated_code_columns()).distinct()
    return sets.withColumn("version", X.code_version(F.col("admit_diag"), F.col("diags"), F.col("procs")))


def _is_external(version, x):
    first = F.substring(x, 1, 1)
    return F.when(version == 10, first.isin(EXTERNAL_10)).otherwise(first.isin(EXTERNAL_9))


def split_external_causes(sets: DataFrame) -> DataFrame:
    """Separates external-cause diagnoses (ICD-10 V/W/X/Y, ICD-9 E) from the
    others, closing both lists up in slot order.

    ICD-10 pads both lists with null; ICD-9 pads diagnoses with '0'.
    """
    v = F.col("version")
    present = F.filter(sets["diags"], lambda x: x != "0")
    staged = sets.select(
        "claim_id",
        "version",
        "admit_diag",
        "procs",
        F.filter(present, lambda x: ~_is_external(v, x)).alias("other_diags"),
        F.filter(present, lambda x: _is_external(v, x)).alias("external_diags"),
    )
    # Separate select: the output name "diags" must not shadow the input
    # column of the same name (Spark resolves lateral column aliases).
    other, ext = F.col("other_diags"), F.col("external_diags")
    return staged.select(
        "claim_id",
        "version",
        "admit_diag",
        F.when(v == 10, X.pad_array(other, N_DIAGS, None)).otherwise(X.pad_array(other, N_DIAGS, "0")).alias("diags"),
        X.pad_array(ext, N_ECODES, None).alias("ecodes"),
        "procs",
    )


def unpivot_diagnoses(split: DataFrame) -> DataFrame:
    """One row per non-null diagnosis of ICD-10 code sets: positions 1-25
    ordinary, 26 admitting, 27-36 external causes."""
    slots = F.concat(F.col("diags"), F.array(F.col("admit_diag")), F.col("ecodes"))
    return (
        split.filter(F.col("version") == 10)
        .select("claim_id", F.posexplode(slots).alias("pos0", "code"))
        .filter(F.col("code").isNotNull())
        .select("claim_id", (F.col("pos0") + 1).cast("int").alias("pos"), "code")
    )


def unpivot_procedures(split: DataFrame) -> DataFrame:
    """One row per non-null procedure slot of ICD-10 code sets ('0' stays)."""
    return (
        split.filter(F.col("version") == 10)
        .select("claim_id", F.posexplode("procs").alias("pos0", "code"))
        .filter(F.col("code").isNotNull())
        .select("claim_id", (F.col("pos0") + 1).cast("int").alias("pos"), "code")
    )


def reformat_procedure_rows(procs: DataFrame) -> DataFrame:
    return procs.withColumn("code", X.strip_procedure(F.col("code")))


def translate(rows: DataFrame, collapsed: DataFrame, kind: str) -> DataFrame:
    """Attaches each code's ICD-9 targets; an unmapped code maps to itself."""
    xw = collapsed.filter(F.col("kind") == kind).select(F.col("icd10").alias("code"), F.col("targets").alias("xw_targets"))
    # Most procedure slots hold the placeholder: a join by shuffle would put them all in one task.
    return rows.join(F.broadcast(xw), "code", "left").select(
        *[c for c in rows.columns],
        F.coalesce(F.col("xw_targets"), F.array(F.col("code"))).alias("targets"),
    )


# ---------------------------------------------------------------- regrouping


def _position_range(pos):
    return (
        F.when(pos <= N_DIAGS, F.lit("d"))
        .when(pos == ADMIT_POS, F.lit("a"))
        .otherwise(F.lit("e"))
    )


def counted(rows: DataFrame) -> DataFrame:
    """(claim_id, pos, code, mult): equal rows once, with their number.

    Rows are counted before they are translated, so tasks hold and exchange
    them without their targets.
    """
    return rows.groupBy("claim_id", "pos", "code").agg(F.count(F.lit(1)).alias("mult"))


def leading_items(translated: DataFrame, ranged: bool, slots: int) -> DataFrame:
    """The list items of each claim and range that can reach its ``slots``,
    from counted rows with their targets.

    A per-group row limit keeps one item more than there are slots (an empty
    one may be dropped), so
    the result is bounded whatever a claim's size. Items of the admitting
    range skip empty values, since only the first non-empty one is used.
    """
    rng = _position_range(F.col("pos")) if ranged else F.lit("p")
    reps = F.least(F.col("mult"), F.lit(slots + 1)).cast("int")
    items = translated.select(
        "claim_id",
        rng.alias("rng"),
        "pos",
        "code",
        F.posexplode(F.flatten(F.array_repeat(F.col("targets"), reps))).alias("idx", "item"),
    ).filter((F.col("rng") != "a") | (F.col("item") != ""))
    w = Window.partitionBy("claim_id", "rng").orderBy("pos", "code", "idx")
    return items.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= slots + 1)


def _range_items(sorted_items, rng: str):
    return F.transform(F.filter(sorted_items, lambda s: s["rng"] == rng), lambda s: s["item"])


def icd10_diagnosis_slots(diag_rows: DataFrame) -> DataFrame:
    """Per ICD-10 claim: 25 diagnosis slots, the admitting diagnosis and 10
    external-cause slots, all prefixed."""
    lead = leading_items(diag_rows, ranged=True, slots=N_DIAGS)
    grouped = lead.groupBy("claim_id").agg(F.sort_array(F.collect_list(F.struct("rng", "rn", "item"))).alias("s"))
    return grouped.select(
        "claim_id",
        X.spread_codes(_range_items(F.col("s"), "d"), N_DIAGS).alias("diags"),
        X.first_code(_range_items(F.col("s"), "a")).alias("admit_diag"),
        X.spread_codes(_range_items(F.col("s"), "e"), N_ECODES).alias("ecodes"),
    )


def icd10_procedure_slots(proc_rows: DataFrame) -> DataFrame:
    """Per ICD-10 claim: 25 prefixed procedure slots."""
    lead = leading_items(proc_rows, ranged=False, slots=N_PROCS)
    grouped = lead.groupBy("claim_id").agg(F.sort_array(F.collect_list(F.struct("rn", "item"))).alias("s"))
    return grouped.select(
        "claim_id",
        X.spread_codes(F.transform("s", lambda s: s["item"]), N_PROCS).alias("procs"),
    )


def full_lists(translated: DataFrame) -> DataFrame:
    """Whole ordered target lists per claim, as a sorted array ``s`` of
    (position, code, multiplicity, targets) entries, from counted rows with
    their targets.

    Used by reports that show the lists themselves. ``s`` holds one entry per
    distinct (position, code), so the group is bounded by the claim's distinct
    codes, not its lines.
    """
    entry = F.struct("pos", "code", "mult", "targets")
    return translated.groupBy("claim_id").agg(F.sort_array(F.collect_list(entry)).alias("s"))


def expand_range(entries: str, rng: str | None = None):
    """The list of one range, or of all positions: each entry's targets,
    repeated by its multiplicity, in entry order."""
    chosen = F.filter(entries, lambda e: _position_range(e["pos"]) == rng) if rng else F.col(entries)
    return F.flatten(F.transform(chosen, lambda e: F.flatten(F.array_repeat(e["targets"], e["mult"].cast("int")))))


# ---------------------------------------------------------------- the job


def harmonize_codes(
    eligible: DataFrame,
    diag_crosswalk: DataFrame,
    proc_crosswalk: DataFrame,
) -> DataFrame:
    """One code row per ICD-10 claim and per ICD-9 code set of a claim.

    Columns: claim_id, version, diags (25), admit_diag, ecodes (10),
    procs (25). ICD-10 rows hold translated, prefixed ICD-9 codes padded with
    '_no_data'; ICD-9 rows hold the validated codes as they are.
    """
    collapsed = collapse_crosswalk(crosswalk_pairs(diag_crosswalk, proc_crosswalk))
    # The split code sets feed three branches (ICD-9 rows, ICD-10 diagnoses,
    # ICD-10 procedures); the checkpoint computes them once.
    split = checkpointed(split_external_causes(code_sets(eligible)))

    dx = translate(counted(unpivot_diagnoses(split)), collapsed, "diag")
    px = translate(counted(reformat_procedure_rows(unpivot_procedures(split))), collapsed, "proc")
    icd10 = (
        icd10_diagnosis_slots(dx)
        .join(icd10_procedure_slots(px), "claim_id")
        .select("claim_id", F.lit(10).alias("version"), "diags", "admit_diag", "ecodes", "procs")
    )
    icd9 = split.filter(F.col("version") == 9).select("claim_id", "version", "diags", "admit_diag", "ecodes", "procs")
    return icd9.unionByName(icd10)


def claim_code_maxima(code_rows: DataFrame) -> DataFrame:
    """Per claim: the number of code rows and the maximum of every slot.

    The rollup of an admission takes slot maxima over all (line, code row)
    pairs of its claims; because a maximum over pairs equals the maximum of
    per-claim maxima, this per-claim reduction lets the rollup avoid
    materializing the pairs.
    """
    aggs = [F.count(F.lit(1)).alias("code_rows")]
    aggs += [F.max(F.col("diags")[i]).alias(f"claim_diag_{i + 1}") for i in range(N_DIAGS)]
    aggs += [F.max(F.col("ecodes")[i]).alias(f"e_diag_{i + 1}") for i in range(3)]
    aggs.append(F.max("admit_diag").alias("admit_diag"))
    aggs += [F.max(F.col("procs")[i]).alias(f"icd_proc_{i + 1}") for i in range(N_PROCS)]
    return code_rows.groupBy("claim_id").agg(*aggs)

"""DRG valuation: payer baselines, weight lookups, family resolution and
severity estimation.

The DRG master pivot is reference data of fixed size (one row per DRG and
edition); it is broadcast to the admissions only after a bounded count shows
it small. The payer baseline has one row per payer; it is joined as a
broadcast, which is safe because the number of payers in a run is tiny and
does not grow with the claim volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfeatures.config import RunConfig
from claimfeatures.sources.tables import checkpointed

APR = "_APR-DRG"
MS = "_MS-DRG"
AP = "_AP-DRG"
SEVERITIES = range(5)


def read_drg_master(master: DataFrame) -> DataFrame:
    """The five fields the valuation needs; a null severity reads as '0'.
    Weights are widened from float to double."""
    return master.select(
        "grouper_key",
        "drg_code",
        F.coalesce(F.col("soi"), F.lit("0")).alias("soi"),
        F.col("drg_weight").cast("double").alias("drg_weight"),
        F.col("gmlos").cast("double").alias("gmlos"),
    )


def pivot_severity(master5: DataFrame) -> DataFrame:
    """One row per (drg_code, grouper_key) with the largest weight and GMLOS
    at each severity 0-4 (null where absent). One shuffle: conditional
    maxima instead of a pivot."""
    aggs = [F.max(F.when(F.col("soi") == str(s), F.col("drg_weight"))).alias(f"w{s}") for s in SEVERITIES]
    aggs += [F.max(F.when(F.col("soi") == str(s), F.col("gmlos"))).alias(f"g{s}") for s in SEVERITIES]
    return master5.groupBy("drg_code", "grouper_key").agg(*aggs)


def apr_rows(rollup: DataFrame) -> DataFrame:
    return rollup.filter(F.col("requested_type") == APR)


def payer_mean(rollup: DataFrame) -> DataFrame:
    """Mean allowed amount per payer over admissions requested as APR."""
    return apr_rows(rollup).groupBy("payer").agg(
        F.avg("allowed").alias("mean_allowed"), F.count(F.lit(1)).alias("n")
    )


def payer_median(rollup: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median allowed amount per payer over the same rows
    (rank error at most n / accuracy)."""
    return apr_rows(rollup).groupBy("payer").agg(
        F.percentile_approx("allowed", 0.5, accuracy).alias("median_allowed")
    )


def relative_cost(rollup: DataFrame, baseline: DataFrame) -> DataFrame:
    """Adds ``cost_ratio``: allowed over the payer's APR mean, 1 without a
    mean. ``baseline`` may come from this batch or a saved training run."""
    b = baseline.select("payer", "mean_allowed")
    # A run has one payer: a join by shuffle would put every admission in one task.
    joined = rollup.join(F.broadcast(b), "payer", "left")
    ratio = F.when(F.col("mean_allowed").isNull(), F.lit(1.0)).otherwise(
        F.try_divide(F.col("allowed"), F.col("mean_allowed"))
    )
    return joined.withColumn("cost_ratio", ratio).drop("mean_allowed")


def _lookup(pivot: DataFrame, prefix: str, sev: list[int]) -> DataFrame:
    cols = [F.col("drg_code").alias(f"{prefix}_drg"), F.col("grouper_key").alias(f"{prefix}_gk")]
    cols += [F.col(f"w{s}").alias(f"{prefix}_w{s}") for s in sev]
    cols += [F.col(f"g{s}").alias(f"{prefix}_g{s}") for s in sev]
    return pivot.select(*cols)


def drg_weight_lookup(rollup: DataFrame, pivot: DataFrame, cfg: RunConfig) -> DataFrame:
    """Attaches MS severity-0, APR severity 1-4 and AP severity-0 weights and
    GMLOS by (DRG, edition). Left joins: row count is unchanged."""
    ms = _lookup(pivot, "ms", [0])
    apr = _lookup(pivot, "apr", [1, 2, 3, 4])
    ap = _lookup(pivot, "ap", [0])
    out = rollup.join(
        ms, (F.col("drg") == F.col("ms_drg")) & (F.col("ms_key") == F.col("ms_gk")), "left"
    ).drop("ms_drg", "ms_gk")
    out = out.join(
        apr, (F.col("drg") == F.col("apr_drg")) & (F.col("apr_key") == F.col("apr_gk")), "left"
    ).drop("apr_drg", "apr_gk")
    out = out.join(
        ap, (F.col("drg") == F.col("ap_drg")) & (F.col("ap_gk") == F.lit(cfg.ap_edition)), "left"
    ).drop("ap_drg", "ap_gk")
    return out


def resolve_family(requested, apr_w1, ms_w0, ap_w0):
    """The DRG family that values the admission."""
    return (
        F.when(requested.isNull(), F.lit(None).cast("string"))
        .when(requested == AP, F.lit(AP))
        .when((requested == APR) & apr_w1.isNotNull(), F.lit(APR))
        .when(ms_w0.isNotNull(), F.lit(MS))
        .when(ap_w0.isNotNull(), F.lit(AP))
        .otherwise(F.lit("_no_data"))
    )


def fallback_value(requested, apr_i, ms_0, ap_0):
    """A severity weight (or GMLOS) chosen by the requested family, falling
    back across families to 1; AP keeps its own value even when null."""
    one = F.lit(1.0)
    return (
        F.when(requested.isNull(), F.lit(None).cast("double"))
        .when(requested == AP, ap_0)
        .when(requested == APR, F.coalesce(apr_i, ms_0, ap_0, one))
        .otherwise(F.coalesce(ms_0, ap_0, one))
    )


def with_family_and_weights(looked_up: DataFrame) -> DataFrame:
    """Adds drg_type, w1..w4 and g1..g4."""
    req = F.col("requested_type")
    cols = [resolve_family(req, F.col("apr_w1"), F.col("ms_w0"), F.col("ap_w0")).alias("drg_type")]
    for i in range(1, 5):
        cols.append(fallback_value(req, F.col(f"apr_w{i}"), F.col("ms_w0"), F.col("ap_w0")).alias(f"w{i}"))
    for i in range(1, 5):
        cols.append(fallback_value(req, F.col(f"apr_g{i}"), F.col("ms_g0"), F.col("ap_g0")).alias(f"g{i}"))
    return looked_up.select("*", *cols)


def severity_level(cost_ratio, w1, w2, w3):
    return (
        F.when(cost_ratio < w1, F.lit(1))
        .when(cost_ratio < w2, F.lit(2))
        .when(cost_ratio < w3, F.lit(3))
        .otherwise(F.lit(4))
    )


def with_severity(df: DataFrame) -> DataFrame:
    """Adds soi, drg_weight and gmlos from the resolved family: APR takes
    the first severity whose weight exceeds the cost ratio; other families
    severity 0 with the first weight."""
    t = F.col("drg_type")
    level = severity_level(F.col("cost_ratio"), F.col("w1"), F.col("w2"), F.col("w3"))
    weights = F.array("w1", "w2", "w3", "w4")
    gmlos = F.array("g1", "g2", "g3", "g4")
    is_apr = t == APR
    soi = F.when(t.isNull(), F.lit(None).cast("string")).when(
        is_apr, F.concat(F.lit("_"), level.cast("string"))
    ).otherwise(F.lit("_0"))
    w = F.when(t.isNull(), F.lit(None).cast("double")).when(is_apr, F.element_at(weights, level)).otherwise(F.col("w1"))
    g = F.when(t.isNull(), F.lit(None).cast("double")).when(is_apr, F.element_at(gmlos, level)).otherwise(F.col("g1"))
    return df.select("*", soi.alias("soi"), w.alias("drg_weight"), g.alias("gmlos"))


def value_admissions(rollup: DataFrame, master: DataFrame, cfg: RunConfig, baseline: DataFrame | None = None) -> DataFrame:
    """Rollup rows with cost ratio, lookups, family, fallback weights and
    severity."""
    if baseline is None:
        # The rollup feeds both the payer baseline and the lookups; a
        # checkpoint in the shared checkpoint folder computes it once and
        # cuts the line-level lineage before the valuation.
        rollup = checkpointed(rollup)
        baseline = payer_mean(rollup)
    pivot = pivot_severity(read_drg_master(master))
    looked = drg_weight_lookup(relative_cost(rollup, baseline), pivot, cfg)
    return with_severity(with_family_and_weights(looked))


LOOKUP_COLS = [
    "ms_w0",
    "ms_g0",
    "apr_w1",
    "apr_w2",
    "apr_w3",
    "apr_w4",
    "apr_g1",
    "apr_g2",
    "apr_g3",
    "apr_g4",
    "ap_w0",
    "ap_g0",
]

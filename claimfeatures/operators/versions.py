"""Versions of a claim: the original and its adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def final_claims(lines: DataFrame) -> DataFrame:
    """One row per original claim: the version that stands, and what the
    adjustments changed.

    A claim's original is the greatest claim id that its lines name as their
    base, else the claim itself; the original need not have been delivered.
    Versions follow each other by adjustment number (none counts as 0), then by
    last update, then by claim id. Amounts are maxima over a version's lines.
    Lines are first reduced to one row per claim, so repeats change nothing.
    """
    claims = lines.groupBy("claim_id").agg(
        F.max("base_claim_id").alias("base"),
        F.max(F.coalesce("adj_seq", F.lit(0))).alias("adj_seq"),
        F.max("last_update").alias("last_update"),
        F.max("claim_amount").alias("allowed"),
        F.max("claim_paid").alias("paid"),
    )
    # The claim id decides at the latest, so amounts never take part in the order.
    version = F.struct("adj_seq", "last_update", "claim_id", "allowed", "paid")
    chains = claims.groupBy(F.coalesce("base", "claim_id").alias("original_claim_id")).agg(
        F.count(F.lit(1)).alias("n_versions"), F.min(version).alias("first"), F.max(version).alias("final")
    )
    return chains.select(
        "original_claim_id",
        F.col("final.claim_id").alias("final_claim_id"),
        "n_versions",
        F.col("first.allowed").alias("first_allowed"),
        F.col("final.allowed").alias("final_allowed"),
        (F.col("final.allowed") - F.col("first.allowed")).alias("allowed_change"),
        F.col("final.paid").alias("final_paid"),
    )

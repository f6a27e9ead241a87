"""Model scores beside audits: what to review next, and how past scores did."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimfeatures.config import RunConfig
from claimfeatures.functions import expressions as X
from claimfeatures.operators import admissions, cleaning
from claimfeatures.operators.ranges import with_position
from claimfeatures.sources.tables import checkpointed

BANDS = 10


def latest_scores(scores: DataFrame, payer: str) -> DataFrame:
    """(row_key, score, score_date): each key's score of the latest date, the
    greatest one if that date has several."""
    latest = F.max(F.struct("score_date", "score")).alias("latest")
    found = scores.filter((F.col("payer") == payer) & F.col("score").isNotNull()).groupBy("row_key").agg(latest)
    return found.select("row_key", "latest.score", "latest.score_date")


def allowed_amounts(keyed: DataFrame, cfg: RunConfig) -> DataFrame:
    """(admit_key, allowed): the greatest allowed amount of each admission's
    eligible lines; admissions without one are absent."""
    days = [X.first8(F.col(c)).alias(c) for c in ("admit_date", "discharge_date")]
    lines = cleaning.possibly_eligible(keyed, cfg).select("admit_key", *days, "claim_amount").filter(cleaning.eligibility_condition(cfg))
    return lines.groupBy("admit_key").agg(F.max("claim_amount").alias("allowed"))


def audit_worklist(lines: DataFrame, targets: DataFrame, findings: DataFrame, scores: DataFrame, cfg: RunConfig) -> DataFrame:
    """All open audits in the order of review: the highest score first, audits
    without a score last, then the highest allowed amount.

    An audit is an admission and a concept; it is listed if a line of the
    admission is eligible. audited_before: a closed audit touched the admission.
    """
    keyed = cleaning.with_admission_key(lines, cfg)
    audits = admissions.audited_admissions(keyed, targets.filter("concept_id is not null"), False, cfg.member_fallback)
    closed = admissions.audited_admissions(keyed, findings, True, cfg.member_fallback)
    closed = closed.select("admit_key", F.lit(True).alias("closed")).distinct()
    key = F.concat(F.lit("_"), "admit_key", F.lit("##_"), "concept_id")
    listed = (
        audits.join(allowed_amounts(keyed, cfg), "admit_key")
        .join(closed, "admit_key", "left")
        .select(key.alias("row_key"), "allowed", F.coalesce("closed", F.lit(False)).alias("audited_before"))
        .join(latest_scores(scores, cfg.payer), "row_key", "left")
    )
    order = [F.desc_nulls_last("score"), F.desc("allowed"), F.asc("row_key")]
    return with_position(listed, "position", *order).select(
        F.col("position").cast("long").alias("position"), "row_key", "score", "score_date", "allowed", "audited_before"
    )


def scored_admissions(scores: DataFrame, payer: str) -> DataFrame:
    """(admit_key, score): the greatest score from 0 to 1 of each admission.
    Row keys that name no admission are left out."""
    end = F.locate("##_", F.col("row_key"), 2)
    named = scores.filter((F.col("payer") == payer) & F.col("score").between(0, 1) & F.col("row_key").startswith("_") & (end > 0))
    key = F.substring("row_key", F.lit(2), end - 2).alias("admit_key")
    return named.select(key, "score").groupBy("admit_key").agg(F.max("score").alias("score"))


def score_backtest(spark: SparkSession, scores: DataFrame, labels: DataFrame, payer: str) -> DataFrame:
    """One row for each tenth of the score: how many scored admissions were
    audited, how many had a finding, and what share of all identified money
    the band and those above it captured.

    labels: closed audits as (admit_key, label, ...). Bands without admissions
    are listed with zeros.
    """
    audited = labels.groupBy("admit_key").agg(F.max("label").alias("label"), F.lit(1).alias("audited"))
    # Compared with the borders themselves: a product with 10 can round up to the next band.
    band = sum((F.col("score") >= i / BANDS).cast("int") for i in range(1, BANDS))
    found = F.col("label") > 0
    per_band = (
        scored_admissions(scores, payer).join(audited, "admit_key", "left")
        .groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.count("audited").alias("n_audited"),
            F.count(F.when(found, 1)).alias("n_found"),
            F.sum(F.when(found, F.col("label"))).alias("identified"),
        )
    )
    bands = spark.range(BANDS).select(F.col("id").cast("int").alias("band")).join(per_band, "band", "left")
    bands = bands.na.fill(0, ["n_scored", "n_audited", "n_found", "identified"])
    # Ten rows.
    down = Window.partitionBy().orderBy(F.desc("band"))
    all_bands = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return bands.select(
        "band", "n_scored", "n_audited", "n_found", "identified",
        F.try_divide("n_found", "n_audited").alias("found_rate"),
        F.try_divide(F.sum("identified").over(down), F.sum("identified").over(all_bands)).alias("captured_share"),
    )


def score_calibration(scores: DataFrame, labels: DataFrame, payer: str) -> DataFrame:
    """(admit_key, score, chance) of every scored admission: the chance that an
    audit finds something, which never falls as the score rises.

    labels: closed audits as (admit_key, label, ...); an admission had a
    finding if one of its labels is above 0. The chances are those nearest to
    the findings by least squares; between two audited scores they lie on a
    line, outside them the nearest one counts. Without audited admissions all
    chances are null.

    Admissions are reduced to one row per score before the fit. What the model
    keeps are steps of different finding rates; n findings and misses have
    fewer than n^(2/3) times 2 of those.
    """
    rated = checkpointed(scored_admissions(scores, payer))
    found = F.coalesce(F.max("label") > 0, F.lit(False)).cast("double").alias("found")
    audited = rated.join(labels.groupBy("admit_key").agg(found), "admit_key")
    rates = checkpointed(audited.groupBy("score").agg(F.avg("found").alias("rate"), F.count(F.lit(1)).cast("double").alias("n")))
    if rates.isEmpty():
        return rated.withColumn("chance", F.lit(None).cast("double"))
    fit = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="n", predictionCol="chance").fit(rates)
    return fit.transform(rated).select("admit_key", "score", "chance")

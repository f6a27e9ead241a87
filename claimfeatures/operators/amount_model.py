"""Learning the audit-identified amount from the feature rows.

A gradient-boosted tree regressor (Spark ML, trained on the executors) over
the numeric features and indexed categorical tokens of the training rows.
The fitted pipeline is saved, so scoring loads it instead of refitting, and
predictions are written in the score-file form the export reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = [
    "age",
    "los",
    "drg_weight",
    "gmlos",
    "cc_cnt",
    "mcc_cnt",
    "claim_amt_billed",
    "claim_amt_allowed",
    "claim_amt_paid",
    "paid_to_billed_ratio",
    "cob",
]
CATEGORICAL = ["drg_type", "soi", "gender", "lob", "par_code", "bill_type", "admit_month", "max_discharge_status", "concept_id"]
LABEL = "grossidamt"
# The model fits log(1 + amount) with absolute loss: amounts are skewed and
# grow with the allowed amount, and the median in log space is the median
# amount, which is what absolute error rewards.
TARGET = "log_amount"


@dataclass(frozen=True)
class ModelParams:
    max_iter: int = 100
    max_depth: int = 5
    step_size: float = 0.05
    loss: str = "absolute"
    seed: int = 7
    # Rows of the overall mean that each category's mean amount is mixed with.
    smoothing: float = 20.0


def _prepared(features: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC]
    cols += [
        F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0))).alias(f"log_{c}")
        for c in ("claim_amt_billed", "claim_amt_allowed", "claim_amt_paid")
    ]
    cols += [F.coalesce(F.col(c), F.lit("_no_data")).alias(c) for c in CATEGORICAL]
    extra = []
    if LABEL in features.columns:
        extra = [F.col(LABEL), F.log1p(F.greatest(F.col(LABEL), F.lit(0.0))).alias(TARGET)]
    return features.select("admit_key", *cols, *extra)


LOG_AMOUNTS = ["log_claim_amt_billed", "log_claim_amt_allowed", "log_claim_amt_paid"]

def build_pipeline(params: ModelParams = ModelParams()) -> Pipeline:
    """Each category becomes the mean target of its training rows, so a column
    may have any number of values."""
    indexed, encoded = [f"{c}_idx" for c in CATEGORICAL], [f"{c}_mean" for c in CATEGORICAL]
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep")
    encoder = TargetEncoder(
        inputCols=indexed, outputCols=encoded, labelCol=TARGET, targetType="continuous",
        handleInvalid="keep", smoothing=params.smoothing,
    )
    # A computed column is a plain number to the trees, not a category.
    plain = SQLTransformer(statement="SELECT *, " + ", ".join(f"{c} + 0D AS {c}_value" for c in encoded) + " FROM __THIS__")
    assembler = VectorAssembler(inputCols=NUMERIC + LOG_AMOUNTS + [f"{c}_value" for c in encoded], outputCol="features")
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol=TARGET,
        maxIter=params.max_iter,
        maxDepth=params.max_depth,
        stepSize=params.step_size,
        lossType=params.loss,
        seed=params.seed,
    )
    return Pipeline(stages=[indexer, encoder, plain, assembler, gbt])


def training_rows(training: DataFrame) -> DataFrame:
    return _prepared(training).filter(F.col(LABEL).isNotNull())


def fit(training: DataFrame, params: ModelParams = ModelParams()) -> PipelineModel:
    return fit_rows(training_rows(training), params)


def fit_rows(rows: DataFrame, params: ModelParams = ModelParams()) -> PipelineModel:
    """Fits on already prepared labelled rows (see ``training_rows``)."""
    return build_pipeline(params).fit(rows)


def predict(model: PipelineModel, scoring: DataFrame) -> DataFrame:
    """One row per scoring feature row: its row key and a non-negative
    predicted amount."""
    scored = model.transform(_prepared(scoring))
    return scored.select("admit_key", amount_from_prediction().alias("predicted_amount"))


def amount_from_prediction():
    return F.greatest(F.expm1(F.coalesce(F.col("prediction"), F.lit(0.0))), F.lit(0.0))


def holdout_errors(training: DataFrame, params: ModelParams = ModelParams(), seed: int = 11) -> dict[str, float]:
    """Mean absolute error of the model and of the median baseline on a
    random fifth of the labelled rows held out from fitting."""
    rows = training_rows(training)
    test, train = rows.randomSplit([0.2, 0.8], seed=seed)
    model = build_pipeline(params).fit(train)
    median = train.select(F.percentile_approx(LABEL, 0.5, 10000).alias("m")).first()["m"]
    pred = model.transform(test).select(
        F.abs(amount_from_prediction() - F.col(LABEL)).alias("e_model"),
        F.abs(F.lit(median) - F.col(LABEL)).alias("e_median"),
    )
    out = pred.agg(F.avg("e_model").alias("model"), F.avg("e_median").alias("median")).first()
    return {"model_mae": out["model"], "median_mae": out["median"]}


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def as_score_file(predictions: DataFrame, payer: str, score_date: str) -> DataFrame:
    """Predictions in the score-file layout: payer, score_date, row_key, score."""
    return predictions.select(
        F.lit(payer).alias("payer"),
        F.lit(score_date).alias("score_date"),
        F.col("admit_key").alias("row_key"),
        F.col("predicted_amount").alias("score"),
    )

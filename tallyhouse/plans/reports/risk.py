"""Transaction reversal risk model that complements the rule-based compliance checks."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    hour,
    lit,
    log10,
    try_divide,
)

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "reversal_risk_model"
FEATURE_COLUMNS = ("magnitude", "hour", "currency", "type")

_BINS_PER_DECADE = 20
_NUM_HASH_FEATURES = 4096
# Light regularization keeps the coefficients of rare categories finite.
_REG_PARAM = 1e-4


def reversal_risk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = date(2024, 5, 15)
) -> DataFrame:
    """Train and save a model on transactions before `cutoff`, then score the reversal risk of those on or after it."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    ledger = warehouse.read("bank_transactions")
    created_at = col("created_at")
    train(warehouse, ledger.filter(created_at < timestamp_literal(cutoff)))
    return score(warehouse, ledger.filter(created_at >= timestamp_literal(cutoff)))


def train(warehouse: Warehouse, ledger: DataFrame) -> None:
    """Fit a logistic regression on completed and reversed transactions, and publish it.

    Rows with the same features and label are aggregated into one weighted example, so the ledger is
    scanned once and the cost per optimizer iteration is independent of its size. Unless both classes
    are present, training is skipped and only the reversal rate is stored.
    """
    labeled_df = ledger.filter(col("status").isin("completed", "reversed"))
    label = (col("status") == "reversed").cast("double").alias("label")
    weighted_df = (
        _with_features(labeled_df)
        .groupBy(*FEATURE_COLUMNS, label)
        .agg(count("*").alias("weight"))
    )
    # Sort so that the floating-point sums, and therefore the model, are deterministic across runs.
    training_df = materialize(weighted_df.orderBy(*FEATURE_COLUMNS, "label"))
    reversal_rate = (
        training_df.agg(
            try_divide(F.sum(col("label") * col("weight")), F.sum("weight"))
        ).first()[0]
        or 0.0
    )
    model_path = None
    if 0 < reversal_rate < 1:
        hasher = FeatureHasher(
            inputCols=list(FEATURE_COLUMNS),
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        )
        classifier = LogisticRegression(
            weightCol="weight", regParam=_REG_PARAM, tol=1e-5
        )
        model_path = warehouse.new_folder(MODEL_NAME)
        Pipeline(stages=[hasher, classifier]).fit(training_df).save(model_path)
    model_metadata = warehouse.spark.range(1, numPartitions=1).select(
        lit(model_path).cast("string").alias("path"),
        lit(reversal_rate).alias("reversed_share"),
    )
    warehouse.publish({MODEL_NAME: model_metadata})


def score(warehouse: Warehouse, ledger: DataFrame) -> DataFrame:
    """Predict each transaction's `risk` with the saved model, scoring each distinct feature combination once."""
    model_metadata = warehouse.read(MODEL_NAME).first()
    if model_metadata.path is None:
        return ledger.select(
            "transaction_id", lit(model_metadata.reversed_share).alias("risk")
        )
    features_df = _with_features(ledger)
    predictions = PipelineModel.load(model_metadata.path).transform(
        features_df.select(*FEATURE_COLUMNS).distinct()
    )
    risk_scores = materialize(
        predictions.select(
            *FEATURE_COLUMNS, vector_to_array("probability")[1].alias("risk")
        )
    )
    return features_df.join(
        broadcast_if_small(risk_scores), list(FEATURE_COLUMNS)
    ).select("transaction_id", "risk")


def _with_features(ledger: DataFrame) -> DataFrame:
    """Add non-null feature columns, using only data available when the transaction is created."""
    log_amount = log10(greatest(col("amount_kzt").cast("double"), lit(1.0)))
    return ledger.withColumns(
        {
            "magnitude": F.round(log_amount * _BINS_PER_DECADE) / _BINS_PER_DECADE,
            "hour": concat_ws("", hour("created_at")),
            "currency": concat_ws("", "currency"),
            "type": concat_ws("", "type"),
        }
    )

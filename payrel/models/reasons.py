"""Predict payment failure reasons from failures with a known reason."""

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from payrel.functions.clock import bucket
from payrel.models.terms import (
    TERMS_COLUMN,
    build_terms,
    build_vocabulary,
    with_features,
)
from payrel.workspace import checkpoint, collect_small

# Additive smoothing, so that noise from a rare bank or device does not dominate a prediction.
_SMOOTHING = 10.0


def predict_reasons(labeled: DataFrame, failures: DataFrame) -> DataFrame:
    """Add ``predicted_reason`` to failures, using naive Bayes on route and time features.

    Both arguments are rows of the wide payment view; ``reason_text`` is read only from
    ``labeled``. The prediction is null if there is no training data.
    """
    features = build_terms(
        {
            "bank": col("bank_id"),
            "mode": col("mode_id"),
            "device": col("device"),
            "time of day": bucket("hour_block"),
        }
    )
    counts = checkpoint(labeled.groupBy(features, "reason_text").count())
    reason_rows = collect_small(counts.select("reason_text").distinct(), "reasons")
    reasons = sorted(reason for (reason,) in reason_rows)
    vocabulary = build_vocabulary(counts)
    if len(reasons) < 2:
        constant_prediction = lit(reasons[0] if reasons else None).cast("string")
        return failures.withColumn("predicted_reason", constant_prediction)

    classes = lit(reasons)
    label = array_position(classes, col("reason_text")) - 1
    model = NaiveBayes(smoothing=_SMOOTHING, weightCol="count").fit(
        with_features(counts, vocabulary).withColumn("label", label)
    )
    scored = model.transform(
        with_features(failures.withColumn(TERMS_COLUMN, features), vocabulary)
    )
    predicted = classes[col("prediction").cast("int")]
    return scored.select(*failures.columns, predicted.alias("predicted_reason"))

"""Scoring and evaluation of fitted MLlib models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, when

from fraudsieve.functions.labels import prediction_class
from fraudsieve.operators.features import with_inputs
from fraudsieve.operators.roc import area_under_roc, score_counts
from fraudsieve.schema import NUMERIC_FEATURES

_MODEL_OUTPUTS = ("rawPrediction", "probability", "prediction")


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``rawPrediction``, ``probability`` and ``prediction`` to rows with the model's inputs."""
    return model.transform(df).select(*df.columns, *_MODEL_OUTPUTS)


def fraud_probability() -> Column:
    """Extract the fraud probability from the output of ``score``."""
    return vector_to_array(col("probability"))[1]


def prediction_report(
    scored: DataFrame, id_cols: Sequence[str] = ("user_id", "device_id")
) -> DataFrame:
    """Select ``id_cols``, ``prediction_class`` and a [non-fraud, fraud] ``probability`` array."""
    return scored.select(
        *id_cols,
        prediction_class("prediction").alias("prediction_class"),
        vector_to_array(col("probability")).alias("probability"),
    )


def predict_all_rows(
    model: PipelineModel, raw_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Build a ``prediction_report`` for raw rows; unusable rows get ``scored`` false and nulls.

    The numeric features of unusable rows are zero-filled, so a single scan handles all rows.
    """
    usable = col("usable")
    filled = with_inputs(raw_df).withColumns(
        {name: when(usable, col(name)).otherwise(0.0) for name in NUMERIC_FEATURES}
    )
    return prediction_report(score(model, filled), [*id_cols, "usable"]).select(
        *id_cols,
        usable.alias("scored"),
        *(
            when(usable, col(name)).alias(name)
            for name in ("prediction_class", "probability")
        ),
    )


def roc_auc(scored: DataFrame, num_bins: int = 0) -> float | None:
    """Return the exact ROC-AUC of scored rows against ``label``, or None if a class is missing.

    A positive ``num_bins`` returns MLlib's estimate from a curve downsampled to that many points.
    """
    if num_bins:
        return BinaryClassificationEvaluator(numBins=num_bins).evaluate(scored)
    return (
        area_under_roc(score_counts(scored, [], fraud_probability()), [])
        .first()
        .roc_auc
    )


def accuracy(scored: DataFrame) -> float | None:
    """Return the fraction of rows where ``prediction`` equals ``label``; None for empty input."""
    return scored.agg(avg((col("prediction") == col("label")).cast("int"))).first()[0]

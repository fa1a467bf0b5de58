"""An interpretable logistic regression scorecard to complement the forest."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from fraudsieve.models.fitting import prepare_training_table
from fraudsieve.operators.features import labelled_rows
from fraudsieve.operators.moments import column_scales
from fraudsieve.operators.records import deduplicate_transactions
from fraudsieve.schema import NUMERIC_FEATURES
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import create_local_dataframe

_SCORECARD_SCHEMA = (
    "feature string, mean_value double, stddev_value double, weight double"
)


def fit_scorecard(history: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit a logistic regression on standardised numeric features and return weights and intercept.

    Each weight is the change in the log-odds of fraud per standard deviation. The weights minimise
    the mean logistic loss plus ``l2_penalty`` times the sum of their squares.
    Returns an empty DataFrame unless both classes are present.
    """
    columns = ("label", *NUMERIC_FEATURES)
    txns = prepare_training_table(
        deduplicate_transactions(labelled_rows(history, "txn_id"), *columns)
    )
    scales = column_scales(txns, columns)
    if not scales.pop("label").stddev:
        return create_local_dataframe(history.sparkSession, [], _SCORECARD_SCHEMA)

    standardised = array(*(scale.standardise(name) for name, scale in scales.items()))
    # Double the penalty because MLlib scales its L2 term by 1/2.
    regression = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-9
    )
    model = regression.fit(
        txns.select("label", array_to_vector(standardised).alias("features"))
    )
    weights = zip(NUMERIC_FEATURES, model.coefficients.toArray().tolist(), strict=True)
    rows = [(name, *scales[name], weight) for name, weight in weights]
    return create_local_dataframe(
        history.sparkSession,
        [*rows, ("intercept", None, None, model.intercept)],
        _SCORECARD_SCHEMA,
    )


def logistic_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scorecard on the history table."""
    return fit_scorecard(tables.history(spark, data_dir))

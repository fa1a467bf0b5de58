"""Feature engineering shared by training, batch scoring and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from fraudsieve.functions.columns import ColumnOrName, all_of, built_once
from fraudsieve.functions.geo import parse_rounded_coordinates
from fraudsieve.functions.labels import binary_label
from fraudsieve.functions.numbers import is_finite
from fraudsieve.functions.times import day_of_week, hour_of_day
from fraudsieve.operators.reshape import with_columns_evaluated_once
from fraudsieve.schema import CATEGORIES, INPUTS, NUMERIC_FEATURES


@built_once
def derived_features() -> dict[str, Column]:
    """Return the six numeric features derived from the location and time columns."""
    latitude, longitude = parse_rounded_coordinates("location")
    prev_latitude, prev_longitude = parse_rounded_coordinates("previous_login_location")
    return {
        "latitude": latitude,
        "longitude": longitude,
        "prev_latitude": prev_latitude,
        "prev_longitude": prev_longitude,
        "hour": hour_of_day(),
        "day_of_week": day_of_week(),
    }


def prepare_features(df: DataFrame) -> DataFrame:
    """Add derived features and convert ``flagged_fraud`` to 0 or 1, keeping all rows and columns.

    A missing or already numeric label is left unchanged, so this accepts unlabelled input and is
    idempotent. Categorical columns are cast to string in case a reader inferred boolean or numeric
    types.
    """
    converted = {}
    for field in df.schema:
        string_col = col(f"`{field.name}`").cast("string")
        if field.name.lower() in CATEGORIES:
            converted[field.name] = string_col
        elif field.name.lower() == "flagged_fraud" and not isinstance(
            field.dataType, NumericType
        ):
            converted[field.name] = binary_label(string_col)
    return df.withColumns(converted | derived_features())


@built_once
def input_checks() -> dict[str, Column]:
    """Return a validity check per model input: finite if numeric, non-null if categorical."""
    numeric_checks = {name: is_finite(name) for name in NUMERIC_FEATURES}
    return numeric_checks | {name: col(name).isNotNull() for name in CATEGORIES}


def with_inputs(df: DataFrame) -> DataFrame:
    """Add the derived features as doubles, and a ``usable`` flag set if all inputs are valid."""
    return with_columns_evaluated_once(df, **_derived_doubles()).withColumns(
        _usable_flag()
    )


def usable_inputs(df: DataFrame, *keep_cols: ColumnOrName) -> DataFrame:
    """Filter to usable rows and select ``keep_cols`` and the 20 model inputs."""
    return with_inputs(df).filter("usable").select(*keep_cols, *INPUTS)


def labelled_rows(history: DataFrame, *keep_cols: ColumnOrName) -> DataFrame:
    """Return ``keep_cols``, ``label`` and the model inputs of usable rows, including duplicates."""
    return usable_inputs(history, *keep_cols, binary_label().alias("label"))


def labelled_transactions(history: DataFrame, *keep_cols: ColumnOrName) -> DataFrame:
    """Return ``txn_id``, ``keep_cols``, ``label`` and the inputs of usable rows, deduplicated."""
    return labelled_rows(history, "txn_id", *keep_cols).distinct()


@built_once
def _derived_doubles() -> dict[str, Column]:
    return {name: column.cast("double") for name, column in derived_features().items()}


@built_once
def _usable_flag() -> dict[str, Column]:
    return {"usable": all_of(input_checks().values())}

"""Projection and unpivot helpers shared by several jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from fraudsieve.functions.columns import alias_columns
from fraudsieve.functions.numbers import is_finite
from fraudsieve.schema import CATEGORIES


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    After ``withColumns``, Catalyst inlines a column's expression into every filter on it, which
    repeats regex and model calls. Filters on a generator's output cannot be pushed below it.
    """
    if not columns:
        return rows
    passthrough_columns = [f"`{name}`" for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough_columns, inline(array(struct(*alias_columns(columns))))
    )


def unpivot_categories(
    rows: DataFrame, *id_columns: str, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Unpivot categorical columns into ``column_name, category`` rows, including nulls."""
    return rows.unpivot(list(id_columns), list(columns), "column_name", "category")


def unpivot_finite_values(
    rows: DataFrame, columns: Sequence[str], variable_col: str, *id_columns: str
) -> DataFrame:
    """Unpivot ``columns`` to one row per finite ``value``, with the column name in ``variable_col``."""
    numeric_df = rows.select(
        *id_columns, *(col(column).cast("double") for column in columns)
    )
    return numeric_df.unpivot(
        list(id_columns), list(columns), variable_col, "value"
    ).filter(is_finite("value"))

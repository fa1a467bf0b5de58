"""Helpers for checking Spark results against DuckDB and brute-force reference implementations."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from fraudsieve.specifications import with_shared_relations


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def select(query: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query that may reference the shared relations, such as ``txns``."""
    return run_sql(with_shared_relations(query), data_dir).to_pandas()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(x is not None, x) for x in row])


def pairwise_auc(labels: ArrayLike, scores: ArrayLike) -> float:
    """Compute ROC AUC by comparing every fraud/non-fraud pair of scores, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which lists each scan's columns and filters."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert ``result`` matches the query in any row order, with a 1e-9 tolerance for doubles."""
    assert_same_table(result.toArrow(), run_sql(query, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    actual = _normalize_types(actual)
    expected = _normalize_types(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    return table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )


def _sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(row: list) -> tuple[str, str]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), repr(
            [f"{value:.6g}" for value in row if isinstance(value, float)]
        )

    return sorted((list(row.values()) for row in table.to_pylist()), key=sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

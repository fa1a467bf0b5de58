"""Readers for the Parquet tables in a data directory, with schema validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from fraudsieve import schema


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def history_path(data_dir: str) -> str:
    """Return the path of the labelled transactions table."""
    return f"{data_dir}/device_txns.parquet"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labelled transactions. Rows that share a ``txn_id`` are exact duplicates."""
    return _read(spark, history_path(data_dir), schema.TRANSACTIONS)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unlabelled messages. A transaction may be redelivered with different values."""
    return _read(spark, f"{data_dir}/txn_feed.parquet", schema.FEED)


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manual review outcomes. A later verdict may overturn an earlier one."""
    return _read(spark, f"{data_dir}/fraud_verdicts.parquet", schema.VERDICTS)


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of uploaded CSV files."""
    return _read(spark, f"{data_dir}/upload_lines.parquet", schema.UPLOAD_LINES)


def forests_path(data_dir: str) -> str:
    """Return the path of the saved forests table."""
    return f"{data_dir}/forest_nodes.parquet"


def forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read saved forests, with one row per node."""
    return _read(spark, forests_path(data_dir), schema.FOREST_NODES)


def exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read USD exchange rates. Each is effective from its date until the currency's next rate."""
    return _read(spark, f"{data_dir}/exchange_rates.parquet", schema.EXCHANGE_RATES)


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing (case-insensitive)."""
    available = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in available]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select columns with the target schema's casing and types, filling missing ones with null.

    Values that cannot be cast also become null, except non-empty IDs, which fail the job when read.
    """
    fields_by_name = {field.name.lower(): field for field in df.schema}

    def build_cast_expr(target: StructField) -> str:
        source = fields_by_name.get(target.name.lower())
        sql_type = target.dataType.simpleString()
        source_expr = f"`{source.name}`" if source else "null"
        cast_expr = f"try_cast({source_expr} AS {sql_type})"
        if (
            target.name not in schema.IDS
            or not source
            or source.dataType == target.dataType
        ):
            return cast_expr
        error_expr = f"raise_error(concat('The {target.name} ', {source_expr}, ' is no {sql_type}'))"
        return f"coalesce({cast_expr}, if(string({source_expr}) != '', {error_expr}, null))"

    return df.selectExpr(
        *(f"{build_cast_expr(field)} AS `{field.name}`" for field in target_schema)
    )


def _read(spark: SparkSession, path: str, target_schema: StructType) -> DataFrame:
    df = spark.read.parquet(path)
    require_columns(df.columns, target_schema.names, path)
    return conform_to_schema(df, target_schema)

"""Quarantine invalid rows that would make training or scoring fail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, when

from fraudsieve.operators.features import input_checks, with_inputs
from fraudsieve.sources import tables
from fraudsieve.sources.csv_files import read_transactions
from fraudsieve.sources.workspace import scratch_folder


def split_usable_and_unusable(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid rows unchanged, and invalid rows with all failing inputs in ``bad_inputs``."""
    validated = with_inputs(df)
    failed_checks = array(
        *(when(~is_valid, name) for name, is_valid in input_checks().items())
    )
    return (
        validated.filter("usable").select(df.columns),
        validated.filter(~col("usable")).select(
            *df.columns, array_compact(failed_checks).alias("bad_inputs")
        ),
    )


def quarantine_job(df: DataFrame, usable_path: str, quarantine_path: str) -> DataFrame:
    """Write valid and invalid rows to separate new tables.

    Returns ``txn_id, copies, bad_inputs`` for the quarantined rows.
    """
    valid_df, invalid_df = split_usable_and_unusable(df)
    valid_df.write.parquet(usable_path)
    invalid_df.write.parquet(quarantine_path)
    return (
        df.sparkSession.read.schema(invalid_df.schema)
        .parquet(quarantine_path)
        .groupBy("txn_id", "bad_inputs")
        .agg(count("*").alias("copies"))
        .select("txn_id", "copies", "bad_inputs")
    )


def run_quarantine(
    spark: SparkSession,
    input_path: str,
    usable_path: str,
    quarantine_path: str,
    multi_line: bool = False,
) -> DataFrame:
    """Split CSV or Parquet transactions into valid and quarantined tables."""
    df = read_transactions(spark, input_path, multi_line=multi_line)
    return quarantine_job(df, usable_path, quarantine_path)


def quarantine_unusable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid transactions in the history with their failed input checks."""
    tmp_dir = scratch_folder(spark, "quarantine")
    return quarantine_job(
        tables.history(spark, data_dir), f"{tmp_dir}/usable", f"{tmp_dir}/unusable"
    )

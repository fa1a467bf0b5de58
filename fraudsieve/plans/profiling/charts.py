"""Profiling job that computes the data for three summary charts of a transaction table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from fraudsieve.functions.labels import binary_label, class_name
from fraudsieve.functions.numbers import finite_or_null
from fraudsieve.functions.times import day_of_week
from fraudsieve.operators.distributions import histogram
from fraudsieve.sources import filesystem, tables
from fraudsieve.sources.csv_files import is_parquet, read_transactions
from fraudsieve.sources.workspace import scratch_folder, stage

PROFILED_COLUMNS = ("flagged_fraud", "timestamp", "transaction_amount", "anomaly_score")


def count_classes(df: DataFrame) -> DataFrame:
    """Return ``flagged_fraud, label, count`` for each class present in the data."""
    counts = df.groupBy(binary_label().alias("flagged_fraud")).count()
    return counts.select(
        "flagged_fraud", class_name("flagged_fraud").alias("label"), "count"
    )


def mean_amount_by_weekday(df: DataFrame) -> DataFrame:
    """Return ``day_of_week, avg_amount`` in weekday order. Unparseable dates get a null weekday.

    Currencies are averaged together, without conversion.
    """
    return (
        df.groupBy(day_of_week().alias("day_of_week"))
        .agg(avg(finite_or_null("transaction_amount")).alias("avg_amount"))
        .orderBy("day_of_week")
    )


def profile_job(df: DataFrame) -> dict[str, DataFrame]:
    """Return the three chart series by name. Each reads only the columns it needs."""
    return {
        "class_counts": count_classes(df),
        "weekday_amount": mean_amount_by_weekday(df),
        "anomaly_histogram": histogram(df, "anomaly_score"),
    }


def run_profile(
    spark: SparkSession, input_path: str, output_path: str, multi_line: bool = False
) -> DataFrame:
    """Profile CSV or Parquet transactions, overwriting one Parquet dataset per chart.

    Returns the union of the saved data as ``series, bucket, label, lower_edge, upper_edge, value``.
    """
    df = read_transactions(spark, input_path, PROFILED_COLUMNS, multi_line)
    if not is_parquet(spark, input_path):
        # Stage the input to avoid reparsing the CSV for each series.
        df = stage(df.select(*PROFILED_COLUMNS))
    saved = {}
    for name, series in profile_job(df).items():
        path = f"{output_path}/{name}"
        filesystem.require_safe_to_overwrite(
            spark, path, "part-*.parquet", "_SUCCESS", "_temporary"
        )
        series.write.parquet(path, mode="overwrite")
        reloaded = spark.read.schema(series.schema).parquet(path)
        saved[name] = reloaded.select(lit(name).alias("series"), "*")

    classes = saved["class_counts"].toDF("series", "bucket", "label", "value")
    weekdays = saved["weekday_amount"].toDF("series", "bucket", "value")
    bins = saved["anomaly_histogram"].toDF(
        "series", "bucket", "lower_edge", "upper_edge", "value"
    )
    return (
        classes.unionByName(weekdays, allowMissingColumns=True)
        .unionByName(bins, allowMissingColumns=True)
        .select("series", "bucket", "label", "lower_edge", "upper_edge", "value")
    )


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full profiling job on the history."""
    return run_profile(
        spark, tables.history_path(data_dir), scratch_folder(spark, "profile")
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fraud and non-fraud rows in the history."""
    return count_classes(tables.history(spark, data_dir))


def avg_amount_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean transaction amount per weekday in the history."""
    return mean_amount_by_weekday(tables.history(spark, data_dir))


def anomaly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of historical anomaly scores with 20 equal-width bins."""
    return histogram(tables.history(spark, data_dir), "anomaly_score")

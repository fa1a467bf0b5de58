"""Model monitoring on live traffic: score drift and performance against review verdicts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    ln,
    when,
    zip_with,
)

from fraudsieve.functions.labels import is_alert, probability_bin
from fraudsieve.functions.times import event_date, week_start
from fraudsieve.models.forest import Forest
from fraudsieve.models.forest_scores import (
    CHALLENGER,
    CHAMPION,
    load_saved_forests,
    score_history_by_model,
    score_latest_deliveries,
    score_latest_deliveries_by_model,
)
from fraudsieve.operators.records import final_verdicts
from fraudsieve.sources import tables


def find_disagreements(
    feed: DataFrame, verdicts: DataFrame, champion: Forest, challenger: Forest
) -> DataFrame:
    """Return transactions that exactly one model alerts on, with their final verdict if any."""
    scored = score_latest_deliveries(
        feed, champion_probability=champion, challenger_probability=challenger
    )
    is_champion_alert = is_alert("champion_probability")
    return (
        scored.filter(is_champion_alert != is_alert("challenger_probability"))
        .withColumn(
            "alerted_by", when(is_champion_alert, CHAMPION).otherwise(CHALLENGER)
        )
        .join(
            final_verdicts(verdicts).select("txn_id", "verdict_label"), "txn_id", "left"
        )
    )


def track_weekly_quality(
    feed: DataFrame, verdicts: DataFrame, forests: Mapping[str, Forest]
) -> DataFrame:
    """Compute alert counts, precision (``hit_rate``), recall and accuracy per model and week.

    Transactions without a verdict are excluded from the three rates, not treated as non-fraud.
    """
    feed_with_week = feed.withColumn("week_start", week_start(event_date()))
    alert = is_alert("probability")
    label = col("verdict_label")
    return (
        score_latest_deliveries_by_model(feed_with_week, forests, "week_start")
        .join(final_verdicts(verdicts), "txn_id", "left")
        .groupBy("model_name", "week_start")
        .agg(
            count("*").alias("txns"),
            count_if(alert).alias("alerts"),
            count(label).alias("reviewed"),
            avg(when(alert, label)).alias("hit_rate"),
            avg(when(label == 1, alert.cast("int"))).alias("recall"),
            avg((alert.cast("int") == label).cast("int")).alias("accuracy"),
        )
    )


def compare_score_distributions(
    history: DataFrame,
    feed: DataFrame,
    forests: Mapping[str, Forest],
    num_bins: int = 10,
) -> DataFrame:
    """Compute the weekly population stability index (PSI) of model scores against the history.

    PSI needs no verdicts, so it detects drift weeks before the quality metrics can. Under 0.1 is
    commonly read as stable and over 0.25 as shifted. Additive smoothing of 0.5 per bin keeps the
    index finite when a bin is empty.
    """

    def bin_proportions(name: str) -> Column:
        counts = (
            count_if(probability_bin("probability", num_bins) == i)
            for i in range(num_bins)
        )
        return array(*((n + 0.5) / (count("*") + num_bins / 2) for n in counts)).alias(
            name
        )

    baseline = (
        score_history_by_model(history, forests)
        .groupBy("model_name")
        .agg(bin_proportions("past"))
    )
    feed_with_week = feed.withColumn("week_start", week_start(event_date()))
    psi_terms = zip_with("now", "past", lambda p, q: (p - q) * ln(p / q))
    return (
        score_latest_deliveries_by_model(feed_with_week, forests, "week_start")
        .groupBy("model_name", "week_start")
        .agg(
            count("*").alias("txns"),
            avg("probability").alias("mean_probability"),
            bin_proportions("now"),
        )
        .join(broadcast(baseline), "model_name", "left")
        .withColumn(
            "stability_index", aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x)
        )
        .drop("now", "past")
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each saved model's score drift between the history and the feed."""
    history = tables.history(spark, data_dir)
    feed = tables.feed(spark, data_dir)
    return compare_score_distributions(
        history, feed, load_saved_forests(spark, data_dir)
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed transactions on which the champion and challenger disagree."""
    forests = load_saved_forests(spark, data_dir)
    feed = tables.feed(spark, data_dir)
    verdicts = tables.verdicts(spark, data_dir)
    return find_disagreements(feed, verdicts, forests[CHAMPION], forests[CHALLENGER])


def weekly_verdict_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly quality metrics for each saved model on the feed."""
    feed = tables.feed(spark, data_dir)
    verdicts = tables.verdicts(spark, data_dir)
    return track_weekly_quality(feed, verdicts, load_saved_forests(spark, data_dir))

"""Registry of reports that can be run by name. Each only reads the tables in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.plans.anomalies import clusters, outliers
from fraudsieve.plans.evaluation import calibration, curves, live, metrics, sensitivity
from fraudsieve.plans.features import inputs, samples, travel, user_history, vectors
from fraudsieve.plans.ingestion import uploads
from fraudsieve.plans.network import compromise, shared_devices
from fraudsieve.plans.profiling import (
    charts,
    devices,
    drift,
    losses,
    measures,
    segments,
    verdicts,
)
from fraudsieve.plans.scoring import review, saved_forests
from fraudsieve.plans.training import (
    experiments,
    holdout,
    scorecard,
    trial_outputs,
    validation,
)

Report = Callable[[SparkSession, str], DataFrame]

BY_SUBJECT: dict[str, tuple[Report, ...]] = {
    "uploads": (uploads.audit_csv_uploads, uploads.infer_csv_types),
    "parsed inputs": (
        inputs.prepared_features,
        inputs.binary_labels,
        inputs.class_names,
        inputs.coordinate_texts,
        inputs.coordinate_degrees,
        inputs.event_hours,
        inputs.event_weekdays,
    ),
    "vectors": (
        vectors.category_indexes,
        vectors.feature_vectors,
        vectors.encode_new_traffic,
        vectors.indexed_categories,
        vectors.indexed_labels,
        vectors.one_hot_blocks,
        vectors.assembled_features,
    ),
    "samples": (
        samples.split_and_folds,
        samples.split_rows,
        samples.random_review_sample,
        samples.random_row,
    ),
    "user behaviour": (
        travel.login_distance,
        travel.impossible_travel,
        user_history.user_velocity,
        user_history.amount_against_history,
        user_history.known_fraud_before,
    ),
    "profiles": (
        charts.class_counts,
        charts.avg_amount_by_weekday,
        charts.anomaly_histogram,
        measures.measure_summary,
        measures.histograms_by_class,
        measures.approx_measure_quantiles,
        measures.feature_correlations,
        measures.single_feature_auc,
        segments.fraud_rate_by_category,
        segments.risky_category_combinations,
        segments.weekday_hour_summary,
        segments.daily_fraud_trend,
        segments.fraud_by_map_cell,
        devices.device_profiles,
        devices.approx_active_counts,
        devices.approx_heavy_devices,
        verdicts.verdict_delays,
        verdicts.flag_reliability,
        losses.fraud_loss_ledger,
    ),
    "drift": (drift.measure_drift, drift.category_drift, live.score_drift),
    "alerts": (
        saved_forests.score_saved_forest,
        review.daily_review_queue,
        review.alert_reasons,
        review.similar_fraud_cases,
    ),
    "saved models": (
        metrics.saved_forest_metrics,
        metrics.segment_metrics,
        metrics.bootstrap_auc_errors,
        curves.threshold_curve,
        curves.threshold_losses,
        curves.binned_roc_curve,
        calibration.calibration_bins,
        calibration.calibrate_probabilities,
        live.model_disagreement,
        live.weekly_verdict_metrics,
        sensitivity.partial_dependence,
        sensitivity.permutation_importance,
    ),
    "the untuned model": (
        holdout.forest_structure,
        holdout.vector_layout,
        holdout.holdout_scores,
        holdout.holdout_confusion,
        holdout.holdout_report,
        holdout.holdout_roc_auc,
        holdout.holdout_accuracy,
    ),
    "trial outputs": (
        trial_outputs.saved_model_nodes,
        trial_outputs.loaded_model_report,
        trial_outputs.stored_metrics,
        trial_outputs.stored_predictions,
    ),
    "model studies": (
        holdout.grid_forest_sizes,
        holdout.cross_validated_grid,
        experiments.forest_feature_importance,
        experiments.supplied_score_ablation,
        experiments.compare_classifiers,
        validation.user_grouped_validation,
        validation.monthly_backtest,
        scorecard.logistic_scorecard,
    ),
    "shared devices": (
        shared_devices.device_sharing_rings,
        shared_devices.hops_to_fraud,
        shared_devices.fraud_risk_spread,
        compromise.compromised_devices,
    ),
    "anomalies": (
        clusters.device_behaviour_clusters,
        outliers.multivariate_outliers,
        outliers.isolation_anomaly_scores,
    ),
}

REPORTS: dict[str, Report] = {
    report.__name__: report for reports in BY_SUBJECT.values() for report in reports
}

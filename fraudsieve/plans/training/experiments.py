"""Model experiments: feature importance, feature ablation and classifier comparison."""

from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, when

from fraudsieve.models.fitting import (
    fit_forest,
    fit_pipeline,
    choose_fit_parallelism,
    split_train_test,
    run_in_parallel,
    coalesce_for_parallel_fits,
    prepare_training_table,
)
from fraudsieve.models.predictions import fraud_probability, roc_auc, score
from fraudsieve.models.stages import (
    feature_pipeline,
    feature_slots,
    fraud_pipeline,
    random_forest,
)
from fraudsieve.operators.features import labelled_transactions
from fraudsieve.operators.roc import (
    CONFUSION_COUNTS,
    area_under_roc,
    confusion_terms,
    score_counts,
)
from fraudsieve.operators.sampling import SEED
from fraudsieve.schema import CATEGORIES, INPUTS, NUMERIC_FEATURES, SUPPLIED_SCORES
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import materialize, create_local_dataframe

# Numeric and categorical features for each variant of the supplied-score ablation.
_ABLATION_VARIANTS = {
    "all": (NUMERIC_FEATURES, CATEGORIES),
    "without_scores": (
        [n for n in NUMERIC_FEATURES if n not in SUPPLIED_SCORES],
        CATEGORIES,
    ),
    "scores_only": (SUPPLIED_SCORES, ()),
}


def rank_inputs_by_impurity(
    history: DataFrame, num_trees: int = 50, max_depth: int = 10
) -> DataFrame:
    """Fit a forest and rank features by Gini importance, summed over each one's vector slots."""
    model = fit_forest(
        prepare_training_table(labelled_transactions(history)), num_trees, max_depth
    )
    importance = dict.fromkeys(INPUTS, 0.0)
    slot_importances = model.stages[-1].featureImportances.toArray().tolist()
    for (name, _), slot_importance in zip(
        feature_slots(model), slot_importances, strict=True
    ):
        importance[name] += slot_importance
    ranked = sorted(INPUTS, key=lambda name: (-importance[name], name))
    return create_local_dataframe(
        history.sparkSession,
        [(name, importance[name], rank) for rank, name in enumerate(ranked, start=1)],
        "feature string, importance double, rank_no int",
    )


def ablate_supplied_scores(
    history: DataFrame, num_trees: int = 20, max_depth: int = 10
) -> DataFrame:
    """Compare holdout ROC-AUC with all features, without the upstream scores, and with only those.

    The two upstream scores might leak the label, so this shows how the model does without them.
    """
    train, test = split_train_test(labelled_transactions(history))
    row_counts = (train.count(), test.count())
    train = coalesce_for_parallel_fits(train, len(_ABLATION_VARIANTS))

    def evaluate_variant(variant: str) -> tuple:
        numeric, categorical = _ABLATION_VARIANTS[variant]
        forest = random_forest(numTrees=num_trees, maxDepth=max_depth)
        model = fit_pipeline(fraud_pipeline(numeric, categorical, forest), train)
        return (
            variant,
            len(numeric) + len(categorical),
            *row_counts,
            roc_auc(score(model, test)),
        )

    return create_local_dataframe(
        history.sparkSession,
        run_in_parallel(
            history.sparkSession,
            evaluate_variant,
            _ABLATION_VARIANTS,
            choose_fit_parallelism(train),
        ),
        "variant string, input_count int, train_txns bigint, test_txns bigint, roc_auc double",
    )


def benchmark_classifiers(history: DataFrame) -> DataFrame:
    """Compute holdout ROC-AUC and confusion counts for four classifiers on the same encoding."""
    train, test = split_train_test(labelled_transactions(history))
    encoder = feature_pipeline().fit(train)
    fraud_rate = train.agg(avg("label")).first()[0]
    class_frequency = when(col("label") == 1, fraud_rate).otherwise(1 - fraud_rate)
    encoded_train = materialize(
        encoder.transform(train).select(
            "features", "label", (0.5 / class_frequency).alias("weight")
        )
    )
    holdout = encoder.transform(test).select("features", "label")
    classifiers: dict[str, Estimator] = {
        "boosted_trees": GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=SEED),
        "forest": random_forest(),
        "weighted_forest": random_forest(weightCol="weight"),
        "logistic": LogisticRegression(regParam=0.01, tol=1e-4),
    }

    def fit_and_score(name: str) -> DataFrame:
        scored = classifiers[name].fit(encoded_train).transform(holdout)
        return scored.select(
            lit(name).alias("classifier"), "label", fraud_probability().alias("score")
        )

    scores = reduce(
        DataFrame.union,
        run_in_parallel(history.sparkSession, fit_and_score, classifiers),
    )
    counts = score_counts(scores, ["classifier"], "score")
    metrics = area_under_roc(counts, ["classifier"], also_sum=confusion_terms())
    return metrics.select("classifier", "roc_auc", *CONFUSION_COUNTS)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of a forest trained on the history table."""
    return rank_inputs_by_impurity(tables.history(spark, data_dir))


def supplied_score_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a forest trained on the history table depends on the upstream scores."""
    return ablate_supplied_scores(tables.history(spark, data_dir))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unweighted and class-weighted forests, boosted trees and logistic regression."""
    return benchmark_classifiers(tables.history(spark, data_dir))

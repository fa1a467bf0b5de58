"""Tests for forests as MLlib models and node tables, and for tuning with nested forests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import lit

from fraudsieve.models import forest as forests
from fraudsieve.models.fitting import (
    fit_forest,
    run_in_parallel,
    prepare_training_table,
)
from fraudsieve.models.forest_scores import load_saved_forest
from fraudsieve.models.isolation import fit_isolation_forest, load_isolation_forest
from fraudsieve.models.predictions import accuracy, fraud_probability, roc_auc, score
from fraudsieve.models.stages import index_categories, one_hot
from fraudsieve.operators.features import labelled_transactions, with_inputs
from fraudsieve.operators.sampling import SEED, fold_column, sample_rows
from fraudsieve.plans.evaluation.sensitivity import compute_permutation_importance
from fraudsieve.plans.scoring.trained_model import sample_usable_rows
from fraudsieve.schema import CATEGORIES, INPUTS
from fraudsieve.sources import tables
from tests.builders import forest_nodes, make_dataframe, txn
from tests.comparison import pairwise_auc, collect_sorted_tuples


@pytest.fixture(scope="module")
def txns(spark, small_dir):
    return prepare_training_table(
        labelled_transactions(tables.history(spark, small_dir))
    )


@pytest.fixture(scope="module")
def odd_txns(spark, odd_dir):
    return prepare_training_table(labelled_transactions(tables.history(spark, odd_dir)))


@pytest.fixture(scope="module")
def odd_model(odd_txns):
    return fit_forest(odd_txns, trees=5, depth=6)


def test_category_vocabularies_match_string_indexer(txns):
    indexer = StringIndexer(
        inputCols=list(CATEGORIES), outputCols=[f"{n}_no" for n in CATEGORIES]
    )
    assert index_categories().fit(txns).labelsArray == indexer.fit(txns).labelsArray


@pytest.mark.parametrize(
    ("handle_invalid", "blocks"),
    [("error", [[0, 1], [0, 0], [1, 0]]), ("keep", [[0, 1, 0], [0, 0, 1], [1, 0, 0]])],
)
def test_one_hot_drops_least_frequent_category_unless_handle_invalid_is_keep(
    spark, handle_invalid, blocks
):
    df = make_dataframe(
        spark, [txn(i, currency=value) for i, value in enumerate(["", "a", "b", "b"])]
    )
    encoded_df = (
        one_hot(["currency"], handle_invalid).fit(df).transform(df).orderBy("txn_id")
    )
    assert [list(row.currency_vector) for row in encoded_df.take(3)] == blocks


@pytest.mark.parametrize("usable_rows", [2, 5])
def test_seeded_sampling_is_uniform(spark, usable_rows):
    df = make_dataframe(
        spark, [txn(-1, location=""), *map(txn, range(usable_rows))]
    ).coalesce(1)

    def sample_txn_id(seed: int) -> int:
        return sample_usable_rows(df, 1, seed).first().txn_id

    sample_counts = Counter(
        run_in_parallel(spark, sample_txn_id, range(30 * usable_rows))
    )
    assert sorted(sample_counts) == list(range(usable_rows))
    assert all(15 <= count <= 45 for count in sample_counts.values())


def test_metrics_match_reference_implementations(odd_model, odd_txns):
    scored_df = score(odd_model, odd_txns)
    rows = scored_df.select(
        "label", "prediction", fraud_probability().alias("chance")
    ).toPandas()
    assert roc_auc(scored_df) == pytest.approx(pairwise_auc(rows.label, rows.chance))
    assert roc_auc(scored_df, num_bins=1000) == pytest.approx(
        roc_auc(scored_df), abs=1e-3
    )
    assert roc_auc(scored_df.where("label = 0")) is None
    assert accuracy(scored_df) == pytest.approx((rows.label == rows.prediction).mean())


def test_isolation_forest_leaf_counts_include_unsampled_rows(spark):
    def fit(rows: list[dict]):
        return fit_isolation_forest(
            make_dataframe(spark, rows), trees=4, rows_per_tree=8
        )

    rows = [txn(i, transaction_amount=float(i)) for i in range(400)]
    sample_df = sample_rows(make_dataframe(spark, rows), 4 * 8, SEED, "txn_id")
    sampled_ids = {row.txn_id for row in sample_df.collect()}
    uniform = fit(rows)
    skewed = fit(
        [row if row["txn_id"] in sampled_ids else txn(row["txn_id"]) for row in rows]
    )

    split_cols = ("tree_no", "node_no", "feature", "threshold")
    assert collect_sorted_tuples(uniform, *split_cols) == collect_sorted_tuples(
        skewed, *split_cols
    )
    assert collect_sorted_tuples(uniform.groupBy("tree_no").sum("leaf_rows")) == [
        (i, 400) for i in range(4)
    ]
    depths = [load_isolation_forest(nodes).probability() for nodes in (uniform, skewed)]
    uniform_depth, skewed_depth = (
        with_inputs(make_dataframe(spark, [txn(0)])).select(depths).first()
    )
    assert uniform_depth < skewed_depth


def test_permuting_sole_predictive_feature_halves_auc(spark, strained_spark):
    scores = enumerate(np.random.default_rng(2).choice([0.1, 0.9], 2000).tolist())
    rows = [txn(i, anomaly_score=x, flagged_fraud="yes" * (x > 0.5)) for i, x in scores]
    forest = forests.load_forest(
        make_dataframe(spark, forest_nodes(), "forest_nodes"), "champion"
    )

    importances, small_batch_importances = (
        collect_sorted_tuples(
            compute_permutation_importance(make_dataframe(session, rows), forest)
        )
        for session in (spark, strained_spark)
    )

    assert importances == small_batch_importances
    auc_drops = {feature: (auc, drop) for feature, auc, drop in importances if drop}
    assert auc_drops == {"anomaly_score": (1, pytest.approx(0.5, abs=0.03))}


def test_what_if_scores_match_full_rescoring(spark, small_dir):
    forest = load_saved_forest(spark, small_dir, "challenger")
    inputs = np.random.default_rng(6).integers(0, 4, (1500, len(INPUTS))).astype(float)
    changes = [
        (i, values) for i in range(len(INPUTS)) for values in (2.0, inputs[::-1, i])
    ]
    for actual, (input_idx, values) in zip(
        forest.what_if(inputs, changes).T, changes, strict=True
    ):
        modified_inputs = inputs.copy()
        modified_inputs[:, input_idx] = values
        assert actual.tolist() == forest.probabilities(modified_inputs).tolist()


def test_loading_rejects_malformed_missing_and_oversized_models(spark):
    nodes = make_dataframe(spark.newSession(), forest_nodes(), "forest_nodes")
    with pytest.raises(ValueError, match="missing child"):
        forests.load_forests(nodes.where("node_no != 1"))
    with pytest.raises(ValueError, match="do not form trees"):
        forests.load_forests(nodes.withColumn("right_no", lit(0)))
    with pytest.raises(LookupError, match="runner-up"):
        forests.load_forest(nodes, "runner-up")
    nodes.sparkSession.conf.set("spark.fraudsieve.maxForestNodes", 5)
    with pytest.raises(ValueError, match="more than 5 nodes"):
        forests.load_forests(nodes)

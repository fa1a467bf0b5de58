"""Shared utilities around ``Estimator.fit`` for training jobs."""

import math
import random
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from fraudsieve.models.stages import fraud_pipeline, join_forests, random_forest
from fraudsieve.operators.sampling import train_test_split
from fraudsieve.schema import CATEGORIES, NUMERIC_FEATURES
from fraudsieve.sources.workspace import materialize

PARALLEL_FITS = 4

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_MIN_ROWS_PER_TASK = 2_000
_FULL_TASK_ROWS = 100_000
# A partition larger than this multiple of _FULL_TASK_ROWS is skewed enough to justify a shuffle.
_MAX_SKEW_FACTOR = 1.5
# A subforest caches less than half as much per row as 100 trees, so its tasks can take more rows.
_SUBFOREST_TREES = 10
_SUBFOREST_TASK_ROWS = 200_000

Item = TypeVar("Item")
Result = TypeVar("Result")


class NotEnoughDataError(ValueError):
    """Raised when the training or test data is empty or is missing a class."""


def prepare_training_table(rows: DataFrame) -> DataFrame:
    """Checkpoint training data, repartitioning if needed and marking any ``label`` as binary.

    Fitting reads its input many times and draws bootstrap weights by row position. A checkpoint
    avoids reparsing on each read and ensures that a recomputed partition has the same rows in the
    same order. A forest caches about 1 KB per row, many times the row's size on disk, so
    partitions are sized by row count: a larger table gets more tasks, not larger ones.
    """
    if "label" in rows.columns:
        rows = rows.withMetadata("label", _BINARY_LABEL_METADATA)
    table = materialize(rows)
    partition_counts = table.groupBy(spark_partition_id()).count()
    total, max_rows = (
        partition_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_tasks = min(cores, total // _MIN_ROWS_PER_TASK)
    if (
        table.rdd.getNumPartitions() < min_tasks
        or max_rows > _MAX_SKEW_FACTOR * _FULL_TASK_ROWS
    ):
        return materialize(
            table.repartition(max(min_tasks, math.ceil(total / _FULL_TASK_ROWS)))
        )
    return table


def coalesce_for_parallel_fits(rows: DataFrame, fits: int) -> DataFrame:
    """Coalesce a prepared training table to the partitions each of ``fits`` parallel fits can use.

    Every partition sends statistics for every node being split. For deep trees that costs more
    than processing a small partition, so a fit gets more partitions than its share of the cores
    only if they are full-sized. A table with enough rows for one full partition per core is
    returned unchanged, since coalescing would create oversized partitions.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    full_tasks = rows.count() // _FULL_TASK_ROWS
    return (
        rows
        if full_tasks >= cores
        else rows.coalesce(max(math.ceil(cores / fits), full_tasks))
    )


def choose_fit_parallelism(rows: DataFrame) -> int:
    """Return the number of fits to run concurrently on a prepared training table.

    Each fit caches its own copy of the rows. Once one fit saturates the cores, additional fits
    give no speedup and evict each other's cached data.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(1, math.ceil(rows.count() / (cores * _FULL_TASK_ROWS)))
    return max(1, PARALLEL_FITS // tasks_per_core)


def split_train_test(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prepare a training table and return its deterministic 80/20 split by ``txn_id``."""
    train, test = train_test_split(prepare_training_table(txns), key="txn_id")
    if train.isEmpty():
        raise NotEnoughDataError("There are no usable transactions to learn from")
    return train, test


def fit_forest(rows: DataFrame, trees: int = 20, depth: int = 5) -> PipelineModel:
    """Fit an untuned fraud model on rows from ``prepare_training_table``."""
    if rows.isEmpty():
        raise NotEnoughDataError("There are no usable rows to learn from")
    return fit_pipeline(
        fraud_pipeline(forest=random_forest(numTrees=trees, maxDepth=depth)), rows
    )


def fit_forest_in_batches(
    rows: DataFrame, trees: int, depth: int, fits: int = 1
) -> PipelineModel:
    """Fit a forest with ``fit_subforests`` and merge the results into one standard Spark model.

    Use this instead of ``fit_forest`` for many deep trees.
    """
    subforests = fit_subforests(
        rows, trees, depth, lambda subforest, _: subforest, fits
    )
    if len(subforests) == 1:
        return subforests[0]
    estimator = random_forest(numTrees=trees, maxDepth=depth)
    forest = join_forests(estimator, [subforest.stages[-1] for subforest in subforests])
    return PipelineModel([*subforests[0].stages[:-1], forest])


def fit_subforests(
    rows: DataFrame,
    trees: int,
    depth: int,
    on_fitted: Callable[[PipelineModel, int], Result],
    fits: int = 1,
) -> list[Result]:
    """Fit a forest as separate subforests, using ``1 / fits`` of the available cores.

    Every task holds and sends statistics for all nodes being split in its fit, which is hundreds
    of megabytes for 100 deep trees. Trees are independent, so they are fitted in small concurrent
    subforests with fewer tasks each. Each subforest trains on all rows, with its own seed for
    binning and sampling. Data small enough for one task is fitted as a single forest, since it is
    not worth rebinning for each subforest.

    ``on_fitted`` is called with each finished subforest and the index of its first tree. Only its
    return values are retained.
    """
    spark, num_rows = rows.sparkSession, rows.count()
    if trees <= _SUBFOREST_TREES or num_rows <= _FULL_TASK_ROWS:
        return [on_fitted(fit_forest(rows, trees, depth), 0)]

    forest = random_forest(numTrees=trees, maxDepth=depth)
    rng = random.Random(forest.getSeed())
    seeds = {
        offset: rng.getrandbits(31) for offset in range(0, trees, _SUBFOREST_TREES)
    }
    cores = spark.sparkContext.defaultParallelism / fits
    num_tasks = math.ceil(max(num_rows / _SUBFOREST_TASK_ROWS, cores / len(seeds)))
    # One extra subforest keeps the cores busy while another waits between tree levels.
    parallelism = math.ceil(cores / num_tasks) + (num_tasks <= cores)

    encoder, _ = _encode(fraud_pipeline(forest=forest), rows)
    encoded = encoder.transform(_colocate_similar_rows(rows, num_tasks))
    vectors = materialize(encoded.select(forest.getFeaturesCol(), forest.getLabelCol()))

    def fit_subforest(offset: int) -> Result:
        num_trees = min(_SUBFOREST_TREES, trees - offset)
        model = random_forest(
            seed=seeds[offset], numTrees=num_trees, maxDepth=depth
        ).fit(vectors)
        return on_fitted(PipelineModel([*encoder.stages, model]), offset)

    return run_in_parallel(spark, fit_subforest, seeds, parallelism)


def fit_pipeline(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit an unweighted ``fraud_pipeline``, encoding each row only once.

    A forest scans its input three times before training: to count rows, choose bins and apply
    them. The feature vectors are checkpointed, which leaves memory for the forest's own cache.
    """
    encoder, vectors = _encode(pipeline, rows)
    return PipelineModel(
        [*encoder.stages, pipeline.getStages()[-1].fit(materialize(vectors))]
    )


def run_in_parallel(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = PARALLEL_FITS,
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that short stages do not leave cores idle."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def _encode(pipeline: Pipeline, rows: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the stages before the classifier and return them with the encoded features and label."""
    *stages, classifier = pipeline.getStages()
    encoder = Pipeline(stages=stages).fit(rows)
    vectors = encoder.transform(rows).select(
        classifier.getFeaturesCol(), classifier.getLabelCol()
    )
    return encoder, vectors


def _colocate_similar_rows(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition the features and label evenly, sorting each partition to group similar rows.

    Most features in a vector are categorical. Rows with the same categories tend to reach the same
    nodes of a deep tree, so those nodes' statistics stay in the CPU cache.
    """
    columns = [*CATEGORIES, *NUMERIC_FEATURES, "label"]
    return (
        rows.select(columns).repartition(num_partitions).sortWithinPartitions(columns)
    )

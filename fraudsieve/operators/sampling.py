"""Random sampling, train/test splits and cross-validation folds.

Given a ``key``, each of these is a pure function of the key and the seed. Rows that share a key
then stay together, and the result does not depend on row order or storage layout.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, rand, when

from fraudsieve.functions.numbers import keyed_bucket, keyed_uniform
from fraudsieve.sources.workspace import materialize

# The seed, train/test split weights and number of folds shared by all jobs.
SEED = 42
SPLIT_WEIGHTS = (0.8, 0.2)
FOLDS = 3

TRAIN, TEST = "train", "test"


def sample_rows(
    df: DataFrame, n: int = 1, seed: int | None = None, key: str | None = None
) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement. Without a seed, each call draws a new sample.

    Each task keeps only its top ``n`` rows by random sort key, which avoids a full sort or shuffle.
    """
    seed = secrets.randbits(62) if seed is None else seed
    sort_keys = (
        [rand(seed)] if key is None else [keyed_uniform(key, seed, "sample"), key]
    )
    return df.orderBy(*sort_keys).limit(n)


def sample_distinct(
    df: DataFrame, n: int, key: str, seed: int = SEED, size_hint: int | None = None
) -> DataFrame:
    """Return the same rows as ``sample_rows(df.distinct(), n, seed, key)`` with minimal shuffling.

    Only rows whose random value is below a threshold are shuffled. The threshold targets ``2 * n``
    of ``size_hint`` rows, and is raised if duplicates or an inaccurate hint leave too few.
    """
    threshold = 2 * n / max(size_hint or df.count(), 1)
    while True:
        candidates = materialize(
            df.filter(keyed_uniform(key, seed, "sample") < threshold).distinct()
        )
        if threshold >= 1 or candidates.count() >= n:
            return sample_rows(candidates, n, seed, key)
        threshold *= 8


def train_test_split(
    df: DataFrame,
    weights: tuple[float, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into disjoint train and test sets, sized roughly in proportion to ``weights``."""
    if key is None:
        train, test = df.randomSplit([float(weight) for weight in weights], seed)
        return train, test
    in_training = is_training(key, weights, seed)
    return df.filter(in_training), df.filter(~in_training)


def random_split_column(
    is_eligible: Column, weights: tuple[float, float] = SPLIT_WEIGHTS, seed: int = SEED
) -> Column:
    """Randomly assign ``TRAIN`` or ``TEST``, null if ineligible. Needs no sort; materialize the result."""
    split = when(rand(seed) < weights[0] / sum(weights), TRAIN).otherwise(TEST)
    return when(is_eligible, split)


def is_training(
    key: str, weights: tuple[float, float] = SPLIT_WEIGHTS, seed: int = SEED
) -> Column:
    """Return a predicate for whether a key belongs to the training set."""
    return keyed_uniform(key, seed, "split") < weights[0] / sum(weights)


def fold_column(key: str | None, num_folds: int = FOLDS, seed: int = SEED) -> Column:
    """Assign a cross-validation fold per key. Without a key, folds are random per row; materialize them."""
    if key is None:
        # Use a different seed from the train/test split to avoid repeating its random values.
        return floor(rand(~seed) * num_folds).cast("int")
    return keyed_bucket(key, num_folds, seed, "fold")

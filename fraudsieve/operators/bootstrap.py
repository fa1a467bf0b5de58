"""Compute ROC-AUC over hundreds of bootstrap resamples with a single sort."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide, xxhash64

from fraudsieve.functions.columns import sum_columns
from fraudsieve.operators.roc import area_under_roc, probability_block
from fraudsieve.operators.sampling import SEED

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
_WEIGHT_BITS = 16

_RUN_SCHEMA = (
    "model_name string, resample bigint, score double, "
    "frauds bigint, non_frauds bigint, extra_wins double"
)


def resampled_auc(scored: DataFrame, num_resamples: int, seed: int = SEED) -> DataFrame:
    """Compute ``model_name, resample, roc_auc`` from ``model_name, txn_id, label, probability``.

    Uses the Poisson bootstrap. Each weight is derived from a hash of the transaction and resample,
    so all models share the same resamples and no rows are duplicated. Rows are sorted by score
    once, and each sorted batch is pre-aggregated into at most three score runs per resample.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model in pc.unique(batch["model_name"]):
                yield from _summarize_score_runs(
                    batch.filter(pc.equal(batch["model_name"], model)), num_resamples
                )

    keys = ["model_name", "resample"]
    hashed = scored.select(
        "model_name",
        "probability",
        "label",
        xxhash64(lit(seed), "txn_id").alias("draw"),
    )
    runs = (
        hashed.orderBy("model_name", "probability", "draw")
        .mapInArrow(summarize_batches, _RUN_SCHEMA)
        .groupBy(*keys, "score")
        .agg(*sum_columns("frauds", "non_frauds", "extra_wins"))
    )
    auc_df = area_under_roc(
        runs, keys, probability_block(), {"extra_wins": col("extra_wins")}
    )
    num_pairs = col("frauds").cast("double") * col("non_frauds")
    return auc_df.select(
        *keys, (col("roc_auc") + try_divide("extra_wins", num_pairs)).alias("roc_auc")
    )


def poisson_weights(row_hashes: np.ndarray, num_resamples: int) -> np.ndarray:
    """Generate a Poisson(1) weight for each row hash and resample using multiply-shift hashing."""
    multipliers = (
        np.random.default_rng(0).integers(0, 1 << 63, num_resamples, np.uint64) * 2 + 1
    )
    quantile_levels = (np.arange(1 << _WEIGHT_BITS) + 0.5) / (1 << _WEIGHT_BITS)
    hashes = (row_hashes.view(np.uint64)[:, None] * multipliers) >> (64 - _WEIGHT_BITS)
    return np.searchsorted(_POISSON_CDF, quantile_levels)[hashes.view(np.int64)]


def _summarize_score_runs(
    batch: pa.RecordBatch, num_resamples: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate a sorted batch into runs: the lowest score, all interior scores, and the highest.

    The boundary scores may also occur in other batches, so they are kept separate. Each run is
    treated as one tied score. ``extra_wins`` corrects for this: it is the run's Mann-Whitney U
    statistic for frauds, minus the half credit per pair that a tie would give.
    """
    scores, offsets = np.unique(batch["probability"].to_numpy(), return_index=True)
    weights = poisson_weights(batch["draw"].to_numpy(), num_resamples)
    frauds = np.add.reduceat(weights * batch["label"].to_numpy()[:, None], offsets)
    non_frauds = np.add.reduceat(weights, offsets) - frauds
    u_stat = frauds * (np.cumsum(non_frauds, axis=0) - non_frauds / 2)

    starts = sorted({0, min(1, len(scores) - 1), len(scores) - 1})
    frauds, non_frauds, u_stat = (
        np.add.reduceat(x, starts) for x in (frauds, non_frauds, u_stat)
    )
    extra_wins = u_stat - frauds * (np.cumsum(non_frauds, axis=0) - non_frauds / 2)
    for run_idx, start in enumerate(starts):
        yield pa.record_batch(
            {
                "model_name": pa.repeat(batch["model_name"][0], num_resamples),
                "resample": np.arange(num_resamples),
                "score": np.full(num_resamples, scores[start]),
                "frauds": frauds[run_idx],
                "non_frauds": non_frauds[run_idx],
                "extra_wins": extra_wins[run_idx],
            }
        )

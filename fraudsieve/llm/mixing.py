"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

The plan has one row per source, giving its full epochs and the seeded sampling cutoff for one extra
copy. Texts are replicated within their partitions; only sizes and random draws are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from fraudsieve.llm.columns import pack_rows, unpack_rows, words
from fraudsieve.llm.quotas import (
    compute_sampling_cutoffs,
    with_preceding_size,
    seeded_uniform,
    ordered_running_totals,
)
from fraudsieve.operators.joins import Lookup, lookup_join
from fraudsieve.sources.workspace import stage


@dataclass(frozen=True)
class MixBudget:
    """The mix size as a multiple of the corpus size, and the maximum epochs per source."""

    corpus_epochs: float = 1.5
    max_epochs: float = 2.0
    seed: int = 42

    def __post_init__(self) -> None:
        if not (self.corpus_epochs >= 0 and self.max_epochs >= 0):
            raise ValueError("Epochs cannot be negative")


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Add ``size`` in words, the ``source_size`` and ``target`` of the source, and ``copies``.

    The budget is allocated by ``weights`` (``source, weight``). Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources; if
    all are capped, the mix is smaller than requested. Every document gets one copy per full epoch
    of its source, and a seeded sample gets one extra copy, which brings the source within half a
    document of its target.

    A null source is treated as its own source. Sources with no words or no positive, finite weight
    get no copies, and multiple weights for a source are summed. Null and empty texts have size 0,
    and long texts are never truncated. Rows with the same ID and text are all counted and are
    sampled together. The result depends on the seed, not on row order or partitioning.
    """
    planned_docs = _build_mix_plan(docs, weights, budget)
    return unpack_rows(
        planned_docs,
        size="size",
        source_size="source_size",
        target="target",
        copies="copies",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Replicate each row, unchanged, by the number of ``copies`` that ``plan_mix`` assigns it."""
    repeats = explode(array_repeat(lit(True), col("copies")))
    return unpack_rows(_build_mix_plan(docs, weights, budget).select("row", repeats))


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight`` rows, assigned round-robin in code point order with nulls last."""
    sources = docs.select("source").distinct()
    ranked = ordered_running_totals(
        sources, [], [asc_nulls_last("source")], rank=lit(1)
    )
    cycle_index = (col("rank") - 1) % len(weight_cycle)
    return ranked.select(
        "source",
        lit([float(weight) for weight in weight_cycle])[cycle_index].alias("weight"),
    )


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    packed_docs = pack_rows(
        docs,
        group=_source_key(),
        draw=seeded_uniform(budget.seed, "doc_id", "text"),
        size=size(words("text")).cast("long"),
    )
    draws = stage(packed_docs.groupBy("group", "draw").agg(F.sum("size").alias("size")))
    targets = Lookup.of(_compute_source_targets(draws, weights, budget))

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    candidates = lookup_join(
        with_preceding_size(draws), targets, "group", spread_by="draw"
    )
    cutoffs = compute_sampling_cutoffs(
        candidates, col("ahead") + col("size") / 2 < remainder
    )

    plan = targets.rows.join(cutoffs, "group", "left")
    extra_copy = when(col("draw") <= col("cutoff"), 1).otherwise(0)
    planned_docs = lookup_join(packed_docs, plan, "group", spread_by="draw")
    return planned_docs.withColumn("copies", (full_epochs + extra_copy).cast("int"))


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _compute_source_targets(
    draws: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Return ``group, source_size, target`` for each source."""
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy(_source_key().alias("group")).agg(
        F.sum(weight).alias("weight")
    )
    source_sizes = draws.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = stage(
        source_sizes.join(source_weights, "group", "left").fillna({"weight": 0.0})
    )

    (corpus_size,) = sources.agg(F.sum("source_size")).first()
    cap = col("source_size") * float(budget.max_epochs)
    words_per_weight = _solve_words_per_weight(
        sources, cap, (corpus_size or 0) * budget.corpus_epochs
    )
    return sources.select(
        "group", "source_size", least(cap, weight * words_per_weight).alias("target")
    )


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, total_words: float
) -> float:
    """Find the words per unit of weight at which the capped targets sum to ``total_words``."""
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped

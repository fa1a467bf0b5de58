"""Toxicity scoring with k-nearest neighbours over labelled examples, by TF-IDF cosine similarity.

A few words can make a long text toxic, so neighbours over the full vocabulary would only match its
topic. As is usual for nearest-neighbour text classifiers (Yang and Pedersen, ICML 1997), feature
selection keeps only the terms that predict the label. Terms are words and their stems.

Spark selects the terms and computes their document frequencies. The example index is broadcast,
so texts are scored without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    when,
    xxhash64,
)

from fraudsieve.functions.columns import alias_columns
from fraudsieve.llm.batches import (
    lists_of,
    map_texts,
    get_parent_indices,
    tokenize_words,
    replace_list_values,
    split_batches_by_text_bytes,
    flat_map_lookup,
)
from fraudsieve.llm.block_max import BlockMaxIndex, SparseRows
from fraudsieve.llm.calibration import Sigmoid
from fraudsieve.llm.columns import with_struct_fields
from fraudsieve.llm.quotas import sample_texts, seeded_uniform
from fraudsieve.sources.workspace import stage

# Word prefixes of these lengths are also terms, so that unseen forms of a known word still match.
STEM_LENGTHS = (4, 5, 6, 7)
SCORE_SCHEMA = (
    "score double, vote double, evidence array<struct<example_id: long, toxic: boolean, "
    "cosine: double>>, terms array<string>"
)

# Non-toxic weight added to every vote, so that a few distant neighbours cannot decide the result.
_VOTE_SMOOTHING = 0.5
_CALIBRATION_SHARE = 0.2


@dataclass(frozen=True)
class ToxicitySettings:
    """Training parameters for a toxicity model.

    The examples are a seeded sample of ``sample_bytes`` of labelled text, plus at most one full
    text, which bounds the vocabulary and index sizes. A term is selected if the odds that an
    example containing it is toxic are at least ``min_odds_ratio`` times the overall odds, with a
    margin of ``confidence`` standard deviations. A ratio of 0 selects every term in the examples.
    """

    neighbours: int = 10
    sample_bytes: int = 128 << 20
    min_odds_ratio: float = 3.0
    confidence: float = 3.0
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """An index of examples ordered by id, with a calibration from votes to probabilities."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: pa.Array
    is_toxic: np.ndarray
    neighbours: int
    calibration: Sigmoid

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct with the ``SCORE_SCHEMA`` fields for each text."""
        vectors = count_terms(texts, self.vocabulary)[0].tf_idf(self.idf)
        text_idx, example_idx, cosine = self._nearest_examples(vectors)
        is_toxic = self.is_toxic[example_idx]
        weight = cosine**2
        total_weight = np.bincount(text_idx, weight, len(texts)) + _VOTE_SMOOTHING
        vote = np.bincount(text_idx, weight * is_toxic, len(texts)) / total_weight
        evidence = pa.StructArray.from_arrays(
            [self.example_ids.take(example_idx), is_toxic, cosine],
            ["example_id", "toxic", "cosine"],
        )
        fields = {
            "score": self.calibration(vote),
            "vote": vote,
            "evidence": lists_of(evidence, np.bincount(text_idx, minlength=len(texts))),
            "terms": lists_of(
                self.vocabulary.take(vectors.term), np.diff(vectors.bounds())
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def _nearest_examples(self, vectors: SparseRows) -> Iterator[np.ndarray]:
        """Return parallel arrays of text index, neighbour index and cosine similarity."""
        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        offsets = vectors.bounds()
        for text_idx in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[text_idx], offsets[text_idx + 1])
            terms = vectors.term[row_slice]
            weights = vectors.weight[row_slice]
            examples, cosines = self.index.nearest(terms, weights, self.neighbours)
            matches.append((np.full(len(examples), text_idx), examples, cosines))
        return map(np.concatenate, zip(*matches, strict=True))


def fit_toxicity_model(
    labelled: DataFrame,
    corpus: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the ``labelled`` documents whose ``toxic`` is 0 or 1, ignoring other rows.

    Document frequencies are computed over all of ``corpus``. Examples are deduplicated by text and
    label, keeping the smallest id, and null texts are treated as empty. Scores are calibrated on a
    20% holdout, using the votes of a trial model fitted without the holdout's terms or labels.
    """
    examples = _sample_examples(labelled, settings)
    terms = _select_terms(examples, settings).toArrow().sort_by("term")
    vocabulary = terms["term"].combine_chunks()
    idf = _inverse_document_frequencies(corpus, vocabulary)

    trial_idf, final_idf = (
        idf * terms[flag].to_numpy() for flag in ("in_trial", "in_final")
    )
    trial = _index_examples(
        examples.filter(~col("calibrates")), vocabulary, trial_idf, settings
    )
    counts_by_vote = (
        score_toxicity(examples.filter("calibrates"), trial)
        .groupBy(F.round("vote", 3))
        .agg(count_if("toxic"), count("*"))
    )
    model = _index_examples(examples, vocabulary, final_idf, settings)
    return replace(model, calibration=Sigmoid.fit(counts_by_vote.collect()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that each full text is toxic, and columns that explain it.

    ``evidence`` lists the nearest examples, with ties broken by lower id, and ``terms`` lists the
    model's terms found in the text. ``vote`` is the fraction of toxic neighbours, weighted by
    squared cosine similarity. A text with no matching terms, including a null or empty one, gets
    no neighbours, a vote of 0, and the low score calibrated for that vote. If the model has no
    examples, this applies to all texts. Results depend only on the text, so duplicate rows get
    identical results.
    """
    return with_struct_fields(
        docs, map_texts(docs.sparkSession, model.score, SCORE_SCHEMA)
    )


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return term counts per text and the vocabulary, which defaults to all terms in the texts."""
    word_ids, distinct_words = tokenize_words(texts)
    terms = _expand_with_stems(distinct_words)
    vocabulary = terms.values.unique() if vocabulary is None else vocabulary
    term_ids = flat_map_lookup(
        word_ids, replace_list_values(terms, pc.index_in(terms.values, vocabulary))
    )
    width = max(len(vocabulary), 1)
    flat_idx, counts = np.unique(
        get_parent_indices(term_ids) * width + term_ids.values.to_numpy(),
        return_counts=True,
    )
    return SparseRows(len(texts), *np.divmod(flat_idx, width), counts), vocabulary


def _expand_with_stems(words: pa.Array) -> pa.ListArray:
    """Expand each word into a list of the word and its stems, which are suffixed with ``*``."""
    word_lengths = pc.utf8_length(words).to_numpy()
    terms = [words]
    source_indices = [np.arange(len(words))]
    for length in STEM_LENGTHS:
        source_indices.append(np.flatnonzero(word_lengths >= length))
        stems = pc.utf8_slice_codeunits(words.take(source_indices[-1]), 0, length)
        terms.append(pc.binary_join_element_wise(stems, "*", ""))
    word_idx = np.concatenate(source_indices)
    flat_terms = pa.concat_arrays(terms)
    return lists_of(
        flat_terms.take(np.argsort(word_idx, kind="stable")), np.bincount(word_idx)
    )


def _sample_examples(labelled: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Sample deduplicated ``text, toxic, doc_id`` rows and add the holdout flag ``calibrates``."""
    label = col("toxic").try_cast("double")
    columns = {
        "doc_id": col("doc_id").cast("long"),
        "text": coalesce("text", lit("")),
        "toxic": label == 1,
    }
    valid_rows = labelled.filter(label.isin(0, 1)).select(*alias_columns(columns))
    return stage(
        sample_texts(valid_rows, lit("all"), settings.sample_bytes, settings.seed)
        .groupBy("text", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn(
            "calibrates", seeded_uniform(~settings.seed, "text") < _CALIBRATION_SHARE
        )
    )


def _select_terms(examples: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Select predictive terms on all examples (``in_final``) and the trial set (``in_trial``)."""
    subsets = {"in_final": lit(True), "in_trial": ~col("calibrates")}
    toxic = col("toxic").cast("int")
    base_rates = examples.agg(
        *(avg(when(mask, toxic)) for mask in subsets.values())
    ).first()

    def is_predictive(mask: Column, base_rate: float) -> Column:
        doc_count = when(mask, col("holders"))
        rate = _wilson_lower_bound(
            F.sum(doc_count * toxic), F.sum(doc_count), settings.confidence
        )
        meets_threshold = rate * (
            1 - base_rate
        ) >= settings.min_odds_ratio * base_rate * (1 - rate)
        return coalesce(meets_threshold, lit(False))

    flags = {
        name: is_predictive(mask, base_rate or 0.0)
        for (name, mask), base_rate in zip(subsets.items(), base_rates, strict=True)
    }
    schema = "term string, holders long, toxic boolean, calibrates boolean"
    flagged_terms = (
        examples.mapInArrow(_count_examples_per_term, schema)
        .groupBy("term")
        .agg(*alias_columns(flags))
    )
    return flagged_terms.filter(col("in_final") | col("in_trial"))


def _wilson_lower_bound(successes: Column, trials: Column, z_score: float) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = z_score * sqrt(successes * (trials - successes) / trials + z_score**2 / 4)
    return F.abs(successes + z_score**2 / 2 - margin) / (trials + z_score**2)


def _count_examples_per_term(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies, grouped by term, label and holdout flag."""
    for batch in split_batches_by_text_bytes(batches):
        counts, terms = count_terms(batch["text"])
        flags = (
            np.asarray(batch[name], int)[counts.row] for name in ("toxic", "calibrates")
        )
        shape = (len(terms), 2, 2)
        doc_counts = np.bincount(np.ravel_multi_index((counts.term, *flags), shape))
        term_ids, toxic, is_holdout = np.unravel_index(
            np.flatnonzero(doc_counts), shape
        )
        yield pa.record_batch(
            {
                "term": terms.take(term_ids),
                "holders": doc_counts[doc_counts > 0],
                "toxic": toxic == 1,
                "calibrates": is_holdout == 1,
            }
        )


def _with_term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Add ``terms``, the vocabulary indices of each text's terms, and their ``counts``."""

    def count_batch_terms(texts: pa.Array) -> pa.StructArray:
        counts, _ = count_terms(texts, vocabulary)
        lengths = np.diff(counts.bounds())
        arrays = [lists_of(counts.term, lengths), lists_of(counts.weight, lengths)]
        return pa.StructArray.from_arrays(arrays, ["terms", "counts"])

    schema = "terms array<long>, counts array<long>"
    return with_struct_fields(
        docs, map_texts(docs.sparkSession, count_batch_terms, schema)
    )


def _inverse_document_frequencies(
    corpus: DataFrame, vocabulary: pa.Array
) -> np.ndarray:
    """Compute the smoothed IDF of each term: ``1 + ln((1 + num_docs) / (1 + doc_frequency))``."""
    # Append an out-of-vocabulary sentinel to every document to get the total in the same pass.
    terms = explode(array_append("terms", lit(len(vocabulary)).cast("long")))
    doc_terms = _with_term_counts(corpus.select("text"), vocabulary).select(
        terms.alias("term")
    )
    term_ids, counts = map(
        np.asarray, doc_terms.groupBy("term").count().toArrow().columns
    )
    doc_counts = np.bincount(term_ids, counts, len(vocabulary) + 1)
    return 1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))


def _index_examples(
    examples: DataFrame,
    vocabulary: pa.Array,
    idf: np.ndarray,
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Build an uncalibrated model over the terms with a non-zero ``idf``."""
    vectors = _with_term_counts(examples, vocabulary).withColumn(
        "text", xxhash64("text")
    )
    rows = vectors.toArrow().sort_by(
        [(name, "ascending") for name in ("doc_id", "text", "toxic")]
    )
    terms, counts, ids = (
        rows[name].combine_chunks() for name in ("terms", "counts", "doc_id")
    )
    entries = (
        get_parent_indices(terms),
        terms.flatten().to_numpy(),
        counts.flatten().to_numpy(),
    )
    index = BlockMaxIndex.of(
        SparseRows(len(rows), *entries).tf_idf(idf), len(vocabulary)
    )
    is_toxic = rows["toxic"].to_numpy()
    uncalibrated = Sigmoid.fit([])
    return ToxicityModel(
        vocabulary, idf, index, ids, is_toxic, settings.neighbours, uncalibrated
    )

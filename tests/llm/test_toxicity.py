"""Tests for toxicity scoring: index vs. brute-force search, calibration, and held-out accuracy."""

import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from fraudsieve.llm.block_max import BlockMaxIndex, SparseRows
from fraudsieve.llm.calibration import Sigmoid
from fraudsieve.llm.queries import read_table, toxicity_scores
from fraudsieve.llm.toxicity import (
    STEM_LENGTHS,
    ToxicitySettings,
    fit_toxicity_model,
    score_toxicity,
)
from tests.comparison import pairwise_auc, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

# Synthetic insults used only in these tests.
INSULTS = ("grobnik", "grobniks", "smarglet", "snorfwit")


def build_index(vectors: np.ndarray, block_rows: int) -> BlockMaxIndex:
    nonzero_indices = np.nonzero(vectors)
    rows = SparseRows(len(vectors), *nonzero_indices, vectors[nonzero_indices])
    return BlockMaxIndex.of(rows, vectors.shape[1], block_rows)


def term_counts(text: str) -> Counter:
    stems = (
        f"{word[:n]}*" for word in text.split() for n in STEM_LENGTHS if len(word) >= n
    )
    return Counter([*text.split(), *stems])


@pytest.mark.parametrize(("block_rows", "k"), [(1, 1), (4, 3), (64, 10), (8, 5000)])
def test_index_returns_exact_nearest_neighbours(block_rows, k):
    rng = np.random.default_rng(6)
    has_term = rng.random((2000, 40)) < 0.4 / np.arange(1, 41)
    counts = rng.integers(1, 3, has_term.shape) * has_term
    vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True).clip(1)
    index = build_index(vectors[200:], block_rows)
    for query in vectors[:200]:
        cosines = (vectors[200:] @ query).round(12)
        top_k = [
            row for row in np.argsort(-cosines, kind="stable")[:k] if cosines[row] > 0
        ]
        row_ids, similarities = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert row_ids.tolist() == top_k
        assert similarities == pytest.approx(cosines[top_k])


def test_index_prunes_blocks_that_cannot_reach_top_k():
    angles = np.linspace(0.01, 1.5, 1000)
    index = build_index(
        np.column_stack([np.cos(angles), np.sin(angles)]), block_rows=10
    )
    with patch.object(BlockMaxIndex, "_score", side_effect=index._score) as score_spy:
        assert index.nearest(np.array([1]), np.array([1.0]), 2)[0].tolist() == [
            999,
            998,
        ]
    assert sum(len(call.args[0]) for call in score_spy.call_args_list) == 2


def test_calibration_recovers_sigmoid_and_is_non_decreasing():
    votes = np.linspace(0, 1, 11)
    toxic_rates = Sigmoid(-3, 5)(votes)
    fitted = Sigmoid.fit(zip(votes, toxic_rates * 10**6, [10**6] * 11, strict=True))
    assert fitted(votes) == pytest.approx(toxic_rates, abs=1e-4)
    assert Sigmoid.fit([(0.0, 90, 100), (1.0, 10, 100)])(votes) == pytest.approx(0.5)
    separable_fit = Sigmoid.fit([(0.0, 0, 10**6), (1.0, 50, 50)])
    assert separable_fit(np.array([0, 1])).round(2).tolist() == [0, 1]


def test_evidence_lists_nearest_examples_by_tf_idf(strained_spark):
    texts = [generate_text(seed, 30) for seed in range(90)]
    rows = [(i, text, i % 2) for i, text in enumerate(texts)]
    docs = documents(strained_spark, rows, "toxic int")
    settings = ToxicitySettings(neighbours=3, min_odds_ratio=0)
    model = fit_toxicity_model(docs.where("doc_id < 70"), docs, settings)
    scored_by_id = collect_by_doc_id(score_toxicity(docs, model))

    counts = list(map(term_counts, texts))
    doc_freq = Counter(term for tf in counts for term in tf)
    vocabulary = set().union(*counts[:70])
    idf = {
        term: 1 + math.log((1 + len(texts)) / (1 + doc_freq[term]))
        for term in vocabulary
    }
    vectors = np.array(
        [[tf[t] and (1 + math.log(tf[t])) * idf[t] for t in idf] for tf in counts]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for doc_id, cosines in enumerate(vectors @ vectors[:70].T):
        top_k, evidence = np.argsort(-cosines)[:3], scored_by_id[doc_id].evidence
        assert [(hit.example_id, hit.toxic) for hit in evidence] == [
            (i, i % 2) for i in top_k
        ]
        assert [hit.cosine for hit in evidence] == pytest.approx(cosines[top_k])


def test_detects_insults_regardless_of_case_suffix_or_position(spark):
    rows = [(i, generate_text(i, 80), 0) for i in range(300)]
    rows += [
        (i, f"{generate_text(i, 80)} {INSULTS[i % 4]}", 1) for i in range(300, 360)
    ]
    rows += [(None, "snorfwit", 1), (400, None, 0), (401, "grobnik", None), *rows[:5]]
    labelled_df = documents(spark, rows, "toxic int")
    toxic = ["You SMARGLET!", "so grobnikish", f"{generate_text(500, 60_000)} snorfwit"]
    clean = [*EDGE_CASE_TEXTS, *(generate_text(seed, 80) for seed in range(501, 540))]

    model = fit_toxicity_model(labelled_df, labelled_df)
    scored_rows = score_toxicity(
        documents(spark, enumerate(toxic + clean)), model
    ).collect()

    assert {row.text for row in scored_rows if row.score > 0.3} == set(toxic)
    assert all(0 < row.score < 1 for row in scored_rows)
    assert all(row.evidence == row.terms == [] for row in scored_rows if not row.text)


def test_model_without_examples_returns_baseline_score_and_no_evidence(spark):
    docs = documents(spark, [(1, "grobnik", None)], "toxic int")
    scored_df = score_toxicity(docs, fit_toxicity_model(docs, docs))
    assert collect_sorted_tuples(scored_df, "vote", "evidence") == [(0.0, [])]
    assert scored_df.first().score == pytest.approx(0.1)


def test_toxicity_scores_meet_holdout_auc_and_accuracy_thresholds(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    rows = (
        toxicity_scores(spark, sample_dir)
        .join(labels, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert pairwise_auc(rows.toxic, rows.score) > 0.8
    assert (rows.predicted == (rows.score >= 0.3)).all()
    assert (rows.predicted == rows.toxic).mean() > 0.92

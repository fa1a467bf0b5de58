"""Tests for language identification against a per-word reference and held-out documents."""

import math
import re
from collections import Counter
from statistics import fmean

import pyarrow as pa
import pytest

from fraudsieve.llm.batches import tokenize_words
from fraudsieve.llm.language import fit_language_model, identify_language
from fraudsieve.llm.queries import predicted_languages, read_table
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

SYLLABLES = {
    "aa": "ba ke di fo gu".split(),
    "bb": "ör üs än ba".split(),
    "cc": "жа ми ло".split(),
}
TRAINING_ROWS = [
    (i, generate_text(i, 12, SYLLABLES[lang]), lang)
    for i, lang in enumerate([*SYLLABLES] * 4)
]


@pytest.fixture(scope="module")
def model(strained_spark):
    ignored_rows = [
        (50, None, "dd"),
        (51, "12 34", "dd"),
        (52, "qqq", None),
        (None, *TRAINING_ROWS[0][1:]),
    ]
    return fit_language_model(
        documents(strained_spark, TRAINING_ROWS + ignored_rows, "lang string")
    )


def features(word: str, ngram_size: int) -> list[str]:
    padded = f" {word} "
    ngrams = [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
    return [ngram for ngram in ngrams if ngram != " "] if ngram_size else [word]


def word_gains(word: str) -> list[float]:
    for ngram_size in (0, 5, 4, 3, 2, 1):
        counts_by_lang = {lang: Counter() for lang in SYLLABLES}
        for _, text, lang in TRAINING_ROWS:
            counts_by_lang[lang].update(
                feature
                for token in text.split()
                for feature in features(token, ngram_size)
            )
        unseen_prob = 0.1 / max(counts.total() for counts in counts_by_lang.values())
        vocabulary = set().union(*counts_by_lang.values())
        if known_features := [
            feature for feature in features(word, ngram_size) if feature in vocabulary
        ]:
            return [
                fmean(
                    math.log(
                        max(counts[feature] / counts.total(), unseen_prob) / unseen_prob
                    )
                    for feature in known_features
                )
                for counts in counts_by_lang.values()
            ]
    return [0.0] * len(SYLLABLES)


def test_tokenize_words_ignores_case_and_punctuation():
    texts = [
        "skipped",
        None,
        "",
        "It's A-OK,\xa0été 42!",
        "... 漢字abc",
        generate_text(1, 50),
    ]
    word_ids, vocabulary = tokenize_words(pa.array(texts)[1:])
    actual = [vocabulary.take(ids.values).to_pylist() for ids in word_ids]
    expected = [
        [],
        [],
        ["it", "s", "a", "ok", "été", "42"],
        ["漢", "字", "abc"],
        texts[-1].split(),
    ]
    assert actual == expected


def test_unknown_words_back_off_to_shorter_ngrams(model):
    words = [
        *TRAINING_ROWS[1][1].split(),
        "the",
        "bakedifogu",
        "xxörx",
        "xбжx",
        "ü",
        "q",
        "ba",
        "𝒳ke",
    ]
    for word, gains in zip(words, model.word_gains(pa.array(words)), strict=True):
        assert gains == pytest.approx(word_gains(word), rel=1e-5), word


def test_identifies_language_of_short_and_long_unseen_texts(strained_spark, model):
    cases = [(lang, num_words) for lang in SYLLABLES for num_words in (8, 50_000)]
    rows = [
        (i, generate_text(99 + i, num_words, SYLLABLES[lang]))
        for i, (lang, num_words) in enumerate(cases)
    ]
    predictions = collect_by_doc_id(
        identify_language(documents(strained_spark, rows), model)
    )
    assert [predictions[i].lang_pred for i in range(len(cases))] == [
        lang for lang, _ in cases
    ]
    assert all(0.9 < row.score <= 1 for row in predictions.values())


def test_texts_without_letters_are_undetermined_and_ties_select_first_language(
    spark, model
):
    predictions = identify_language(
        documents(spark, enumerate([*EDGE_CASE_TEXTS, "ვ"])), model
    ).collect()
    for row in predictions:
        has_letter = bool(re.search(r"[^\W\d_]", row.text or ""))
        assert (row.lang_pred in SYLLABLES) == has_letter == (row.score > 0)
        assert has_letter or row.lang_pred == "und"
    assert [(row.lang_pred, row.score) for row in predictions if row.text == "ვ"] == [
        ("aa", 1 / 3)
    ]


def test_empty_model_predicts_undetermined(spark):
    docs = documents(spark, [(1, "words", None)], "lang string")
    predictions_df = identify_language(docs, fit_language_model(docs))
    assert collect_sorted_tuples(predictions_df) == [(1, "words", None, "und", 0)]


def test_language_query_is_accurate_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rows = (
        predicted_languages(spark, sample_dir)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 150
    assert fmean(row.lang_pred == row.lang for row in rows) >= 0.98

"""Word-based language identification, backing off to character n-grams for unknown words.

Follows Jauhiainen, Lindén and Jauhiainen (VarDial 2016). Spark counts the words and
n-grams in a bounded sample of labelled texts; texts are then scored without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    isnotnull,
    lit,
    regexp_extract_all,
)

from fraudsieve.llm.batches import (
    map_texts,
    lengths_to_offsets,
    get_parent_indices,
    tokenize_words,
    ranges,
    replace_list_values,
    split_batches_by_text_bytes,
)
from fraudsieve.llm.columns import let, sliding_ngrams, with_struct_fields
from fraudsieve.llm.quotas import sample_texts
from fraudsieve.sources.workspace import stage

UNDETERMINED = "und"
SAMPLE_BYTES = 32 << 20
MAX_NGRAM_LENGTH = 5

# Pseudocount for features unseen in a language, relative to the largest language sample.
_SMOOTHING_COUNT = 0.1
_WHOLE_WORDS = 0


@dataclass(frozen=True)
class Frequencies:
    """Sparse per-language frequency table for words or for n-grams of a single length.

    Entries ``starts[i]`` to ``starts[i + 1]`` belong to ``features[i]``. An entry's ``gain`` is the
    feature's log frequency in its ``language`` minus the log frequency of an unseen feature.
    """

    features: pa.Array
    starts: np.ndarray
    language: np.ndarray
    gain: np.ndarray
    language_count: int

    @classmethod
    def of(cls, counts: pa.Table, languages: pa.Array) -> "Frequencies":
        """Build a frequency table from ``feature, lang, count`` rows."""
        counts = counts.sort_by("feature")
        features = counts["feature"].combine_chunks().dictionary_encode()
        lang_indices = pc.index_in(counts["lang"], languages).to_numpy()
        feature_counts = counts["count"].to_numpy()
        totals = np.bincount(lang_indices, feature_counts)
        gain = np.log(
            feature_counts
            / totals[lang_indices]
            * totals.max(initial=1)
            / _SMOOTHING_COUNT
        )
        starts = lengths_to_offsets(np.bincount(features.indices.to_numpy()))
        return cls(
            features.dictionary,
            starts,
            lang_indices,
            gain.astype(np.float32),
            len(languages),
        )

    def mean_gains(
        self, features: pa.Array, word_indices: np.ndarray, num_words: int
    ) -> np.ndarray:
        """Return the mean gain of known features as a ``[word, language]`` array, 0 if none."""
        rows = pc.index_in(features, self.features).fill_null(-1).to_numpy()
        rows, word_indices = rows[rows >= 0], word_indices[rows >= 0]
        lengths = self.starts[rows + 1] - self.starts[rows]
        entries = ranges(self.starts[rows], lengths)
        flat_indices = (
            np.repeat(word_indices, lengths) * self.language_count
            + self.language[entries]
        )
        sums = np.bincount(
            flat_indices, self.gain[entries], num_words * self.language_count
        )
        known_counts = np.bincount(word_indices, minlength=num_words).clip(1)
        return sums.reshape(num_words, self.language_count) / known_counts[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Languages in code point order, with word frequencies and n-gram frequencies by length."""

    languages: pa.Array
    words: Frequencies
    ngrams: dict[int, Frequencies]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``lang_pred, score`` struct for each text."""
        word_ids, vocabulary = _tokenize_words_with_letters(texts)
        text_indices = get_parent_indices(word_ids)
        word_indices = word_ids.values.to_numpy()
        word_counts = word_ids.value_lengths().to_numpy()
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if len(self.languages):
            gains_by_lang = self.word_gains(vocabulary).T
            sums = np.array(
                [
                    np.bincount(text_indices, gains[word_indices], len(texts))
                    for gains in gains_by_lang
                ]
            )
            # Words are not independent, so confidence grows only with the square root of their count.
            logits = (sums - sums.max(axis=0)) / np.sqrt(word_counts.clip(1))
            predictions = np.where(word_counts, sums.argmax(axis=0), predictions)
            scores = np.where(word_counts, 1 / np.exp(logits).sum(axis=0), scores)
        labels = pa.concat_arrays([self.languages, pa.array([UNDETERMINED])])
        return pa.StructArray.from_arrays(
            [labels.take(predictions), scores], ["lang_pred", "score"]
        )

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """Return ``[word, language]`` gains. Unknown words back off to the longest known n-grams."""
        gains = self.words.mean_gains(words, np.arange(len(words)), len(words))
        for length in sorted(self.ngrams, reverse=True):
            unknown = np.flatnonzero(~gains.any(axis=1))
            if not len(unknown):
                break
            ngrams, word_indices = _extract_char_ngrams(words.take(unknown), length)
            gains[unknown] = self.ngrams[length].mean_gains(
                ngrams, word_indices, len(unknown)
            )
        return gains


def fit_language_model(
    labelled_docs: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    seed: int = 42,
) -> LanguageModel:
    """Fit a model on documents with a non-null ``lang`` and at least one letter in their text.

    A seeded sample of ``sample_bytes`` is split equally across languages, to within one text each,
    which bounds the model size. Sampled texts are deduplicated within each language.
    """
    valid_docs = labelled_docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    training_docs = valid_docs.select("doc_id", "text", col("lang").cast("string"))
    sample = (
        sample_texts(training_docs, col("lang"), sample_bytes, seed)
        .select("lang", "text")
        .distinct()
    )
    total_count = F.sum("count").alias("count")
    partial_counts = sample.mapInArrow(
        _count_words, "lang string, feature string, count long"
    )
    word_counts = stage(partial_counts.groupBy("lang", "feature").agg(total_count))

    lengths = range(1, max_ngram_length + 1)
    padded_chars = regexp_extract_all(
        concat(lit(" "), "feature", lit(" ")), lit("."), 0
    )
    ngrams = let(
        padded_chars,
        lambda chars: concat(*(sliding_ngrams(chars, n, "") for n in lengths)),
    )
    ngram_counts = (
        word_counts.select("lang", explode(ngrams).alias("feature"), "count")
        .filter(col("feature") != " ")
        .groupBy("lang", "feature")
        .agg(total_count)
        .withColumn("length", F.length("feature"))
    )
    counts = (
        word_counts.withColumn("length", lit(_WHOLE_WORDS))
        .unionByName(ngram_counts)
        .toArrow()
    )
    languages = counts["lang"].unique().sort().cast(pa.string())

    def build_frequencies(length: int) -> Frequencies:
        return Frequencies.of(
            counts.filter(pc.equal(counts["length"], length)), languages
        )

    return LanguageModel(
        languages,
        build_frequencies(_WHOLE_WORDS),
        {n: build_frequencies(n) for n in lengths},
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, using only each row's full text.

    Null texts and texts with no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties, such as for an unknown script, go to the first language in code point order,
    with the score split evenly. Rows are scored independently, so duplicates get identical results.
    """
    schema = "lang_pred string, score double"
    return with_struct_fields(docs, map_texts(docs.sparkSession, model.predict, schema))


def _tokenize_words_with_letters(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    """Apply ``tokenize_words`` and drop tokens with no letters, such as numbers, from the lists."""
    word_ids, vocabulary = tokenize_words(texts)
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").take(word_ids.values)
    return (
        replace_list_values(word_ids, pc.if_else(has_letter, word_ids.values, None)),
        vocabulary,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_bytes(batches):
        word_ids, vocabulary = _tokenize_words_with_letters(batch["text"])
        langs = batch["lang"].take(get_parent_indices(word_ids))
        words = vocabulary.take(word_ids.values)
        occurrences = pa.table({"lang": langs, "feature": words})
        counts = occurrences.group_by(["lang", "feature"]).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns({"count_all": "count"}).to_batches()


def _extract_char_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams of the space-padded words, and each n-gram's word index."""
    padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    padded_lengths = pc.utf8_length(words).to_numpy() + 2
    counts = (padded_lengths - length + 1).clip(0)
    starts = ranges(lengths_to_offsets(padded_lengths)[:-1], counts)
    ngrams = (
        code_points[starts[:, None] + np.arange(length)].view(f"<U{length}").ravel()
    )
    return pa.array(ngrams, pa.string()), np.repeat(np.arange(len(words)), counts)

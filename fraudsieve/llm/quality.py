"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from fraudsieve.functions.columns import ColumnOrName, alias_columns
from fraudsieve.llm.columns import (
    WORD_PATTERN,
    let,
    sliding_ngrams,
    with_struct_fields,
    words,
)

REPEAT_WINDOW_WORDS = 5

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    the be to of and that have with a in is it for was on as by are this at from
    der die das und in den von zu mit sich des auf für ist nicht im dem ein eine als
    le la les de des du et en un une que pour est par dans qui pas sur au avec
    el la los las de del que en y se por un una su con no para es al lo
    """.split())

COUNT_DESCRIPTIONS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of # * $ % & | < >",
    "n_capitals": "upper-case letters",
    "n_stop_words": "stop words, in any case and with any punctuation around them",
    "n_echo_words": "words equal to the word before",
    "n_repeat_words": "words in five-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier line",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

_SYMBOL = "[#*$%&|<>]"
_PUNCTUATION = ".,;:!?\"'()"
_BULLET_START = r"^\s*+[-*•‣◦]\s"
_ELLIPSIS_END = r"(\.\.\.|…)\s*+$"


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count in ``COUNT_DESCRIPTIONS``, or on its ratio to the ``per`` count.

    Texts with fewer than ``from_words`` words always pass, since their ratios are unreliable.
    Texts whose ``per`` count is zero also pass.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")
    from_words: int = 0

    def __post_init__(self) -> None:
        if unknown := {self.count, self.per or self.count} - COUNT_DESCRIPTIONS.keys():
            raise ValueError(
                f"Rule {self.name} names the unknown counts {sorted(unknown)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether the ``counts`` struct violates the rule; null for an undefined ratio."""
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        return (counts.n_words >= self.from_words) & ~value.between(
            self.at_least, self.at_most
        )


BASE_RULES = (
    Rule("length", "n_words", at_least=10),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    Rule(
        "word_length",
        "word_chars",
        per="n_words",
        at_least=2,
        at_most=12,
        from_words=20,
    ),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.2),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.5),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.02, from_words=50),
    Rule("echoed_words", "n_echo_words", per="n_words", at_most=0.3),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9, from_words=50),
    Rule(
        "ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5, from_words=50
    ),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNT_DESCRIPTIONS`` counts, ``broken_rules`` and ``kept`` for each full text.

    Null text is treated as empty: all its counts are 0, and the default rules reject it. Bounds
    are inclusive. Rows are evaluated independently, so ids and duplicates have no effect. Pass
    your own ``stop_words`` for languages other than the default four.
    """
    return with_struct_fields(docs, quality_report("text", rules, stop_words))


def drop_low_quality_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, unchanged."""
    return docs.filter(quality_report("text", rules, stop_words).kept)


def quality_report(
    text: ColumnOrName, rules: Sequence[Rule], stop_words: Sequence[str]
) -> Column:
    """Build a struct of the ``COUNT_DESCRIPTIONS`` counts, ``broken_rules`` and ``kept``."""

    def evaluate_rules(counts: Column) -> Column:
        def build_report(violations: Column) -> Column:
            result_fields = {"broken_rules": violations, "kept": size(violations) == 0}
            return struct(
                *alias_columns(
                    {name: counts[name] for name in COUNT_DESCRIPTIONS} | result_fields
                )
            )

        rule_results = array(
            *(when(rule.is_broken(counts), rule.name) for rule in rules)
        )
        return let(array_compact(rule_results.cast("array<string>")), build_report)

    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed_text = struct(words(text).alias("tokens"), lines.alias("lines"))
    return let(
        let(
            parsed_text,
            lambda parsed: _compute_quality_counts(
                text, parsed.tokens, parsed.lines, stop_words
            ),
        ),
        evaluate_rules,
    )


def _compute_quality_counts(
    text: Column, tokens: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def is_stop_word(word: Column) -> Column:
        return lower(btrim(word, lit(_PUNCTUATION))).isin(sorted(set(stop_words)))

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(F.filter(tokens, is_stop_word)),
        "n_echo_words": size(
            F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
        ),
        "n_repeat_words": let(
            sliding_ngrams(tokens, REPEAT_WINDOW_WORDS, " "),
            _count_repeated_phrase_words,
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(_BULLET_START),
        "n_ellipsis_lines": count_matching_lines(_ELLIPSIS_END),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_phrase_words(phrases: Column) -> Column:
    """Count the words covered by repeated phrases, sorting to make duplicates adjacent."""

    def find_duplicate_starts(sorted_phrases: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.phrase.isin(
                get(sorted_phrases, i - 1).phrase, get(sorted_phrases, i + 1).phrase
            )

        return sort_array(F.filter(sorted_phrases, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        window_size = lit(REPEAT_WINDOW_WORDS)
        new_word_counts = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), window_size)
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    indexed_phrases = transform(
        phrases,
        lambda phrase, i: struct(*alias_columns({"phrase": phrase, "start": i})),
    )
    all_distinct = size(array_distinct(phrases)) == size(phrases)
    return when(all_distinct, 0).otherwise(
        let(
            let(sort_array(indexed_phrases), find_duplicate_starts), count_covered_words
        )
    )

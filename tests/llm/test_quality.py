"""Tests for quality rules against brute-force counts and labelled documents."""

import random
import re
from collections import Counter

import pytest

from fraudsieve.llm.columns import WORD_PATTERN
from fraudsieve.llm.quality import Rule, assess_quality, drop_low_quality_documents
from fraudsieve.llm.queries import quality_verdicts, read_table
from tests.comparison import physical_plan, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def base_counts(text: str) -> dict[str, int]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "a\n", "#\t", "\r\n", "é😀 "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 6,
        generate_text(1, 100_000) + " " + generate_text(1, 700),
    ]

    rows_by_id = collect_by_doc_id(assess_quality(documents(spark, enumerate(texts))))

    for doc_id, text in enumerate(texts):
        expected = base_counts(text or "")
        assert {name: rows_by_id[doc_id][name] for name in expected} == expected


def test_each_rule_flags_only_its_own_violation(spark):
    clean = generate_text(3, 120)
    # Each variant of the synthetic text deliberately violates exactly one rule.
    invalid_texts = {
        "length": "the ba ke",
        "repeated_phrases": f"{clean} {clean[:300]}",
        "word_length": " ".join(
            f"the {word * 6}{i}" for i, word in enumerate(clean.split())
        ),
        "symbols": clean.replace(" ", " | "),
        "capitals": clean.upper(),
        "stop_words": re.sub(r"\b(the|of|and|to)\b", "zuzu", clean),
        "echoed_words": " ".join(f"{word} {word}" for word in clean.split()),
        "duplicate_lines": clean
        + "".join(f"\nyes\nhome\nback\nup\n{i}" for i in range(12)),
        "bullet_lines": "- " + clean.replace("\n", "\n- "),
        "ellipsis_lines": clean.replace("\n", "...\n"),
    }
    docs = documents(spark, enumerate([clean, *invalid_texts.values()]))
    results = collect_sorted_tuples(
        assess_quality(docs), "doc_id", "broken_rules", "kept"
    )
    assert results == [
        (0, [], True),
        *((doc_id, [name], False) for doc_id, name in enumerate(invalid_texts, 1)),
    ]
    assert collect_sorted_tuples(drop_low_quality_documents(docs)) == [(0, clean)]


def test_value_at_threshold_and_undefined_ratio_pass(spark):
    docs = documents(spark, enumerate(["# b c d e", "# # c d e", None]))
    rules = [Rule("symbols", "n_symbols", per="n_words", at_most=0.2)]
    assert collect_sorted_tuples(drop_low_quality_documents(docs, rules), "doc_id") == [
        (0,),
        (2,),
    ]
    assert drop_low_quality_documents(docs, []).count() == 3
    assert drop_low_quality_documents(docs).isEmpty()


def test_rule_rejects_unknown_metric():
    with pytest.raises(ValueError, match="n_vowels"):
        Rule("vowels", "n_vowels")


def test_quality_query_matches_labels_in_single_scan(spark, sample_dir):
    quality_df = quality_verdicts(spark, sample_dir)
    plan = physical_plan(quality_df)
    assert "Exchange" not in plan and plan.count("array_distinct") == 2
    for row in quality_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect():
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert row.kept == (row.quality == 1 and not row.base_failed)

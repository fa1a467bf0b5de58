"""Test every operator and stage on empty input, nulls, duplicates and conflicting column names."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit

from corpus_pipeline import STAGES
from fraudsieve.llm.decontamination import find_contamination
from fraudsieve.llm.html_extraction import extract_main_text
from fraudsieve.llm.language import fit_language_model, identify_language
from fraudsieve.llm.line_dedup import remove_repeated_lines
from fraudsieve.llm.mixing import assign_cyclic_weights, plan_mix
from fraudsieve.llm.quality import assess_quality
from fraudsieve.llm.sharding import assign_shards
from fraudsieve.llm.simhash import group_near_duplicates
from fraudsieve.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.comparison import physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

OPERATORS = {
    "lines": remove_repeated_lines,
    "toxicity": lambda docs: score_toxicity(docs, fit_toxicity_model(docs, docs)),
    "mixing": lambda docs: plan_mix(docs, assign_cyclic_weights(docs, [2, 1])),
    "quality": assess_quality,
    "language": lambda docs: identify_language(docs, fit_language_model(docs)),
    "sharding": lambda docs: assign_shards(docs, 3, "source", length("text")),
    "leaks": lambda docs: find_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "simhash": group_near_duplicates,
    "html": lambda docs: extract_main_text(docs.withColumn("html", col("text"))),
}
STEPS = [*OPERATORS, *dict(STAGES)]

# Column names that the operators add or use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """row fields document group draw size Score kept n_words point range load shard slot
    copies target weight cutoff count feature terms matches fingerprint first spans col _salt _block
    a.b""".split()

EXTRA_COLUMNS_SCHEMA = "lang string, source string, toxic int"
ROWS = [(i, generate_text(i, 40), "aa", "web", i % 2) for i in range(6)]
ROWS += [(10 + i, text, "bb", None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [ROWS[0], ROWS[0], (None, generate_text(7, 40), None, "web", 1), (None,) * 5]


class StepResults(NamedTuple):
    """A step's output for the baseline rows, conflicting columns, empty input and all-null text."""

    step: str
    usual: pa.Table
    crowded: pa.Table
    empty: pa.Table
    blank: pa.Table


@pytest.fixture(scope="module", params=STEPS)
def outcomes(request, spark, small_dir) -> StepResults:
    def run_step(docs):
        if request.param in OPERATORS:
            return OPERATORS[request.param](docs).toArrow()
        return dict(STAGES)[request.param](spark, docs, small_dir).toArrow()

    docs = documents(spark, ROWS, EXTRA_COLUMNS_SCHEMA)
    docs_with_conflicts = docs.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )
    null_text_docs = documents(spark, [(1, None, "aa", "web", 1)], EXTRA_COLUMNS_SCHEMA)
    inputs = [
        docs,
        docs_with_conflicts,
        documents(spark, [], EXTRA_COLUMNS_SCHEMA),
        null_text_docs,
    ]
    with ThreadPoolExecutor() as pool:
        return StepResults(request.param, *pool.map(run_step, inputs))


def test_empty_input_returns_same_columns(outcomes):
    assert len(outcomes.usual) and not len(outcomes.empty)
    assert outcomes.empty.column_names == outcomes.usual.column_names


def test_null_text_is_dropped_only_by_quality_rules_and_source_mixing(outcomes):
    assert len(outcomes.blank) == (
        outcomes.step not in ("quality_rules", "source_mixing")
    )


def test_conflicting_columns_pass_through_without_affecting_results(outcomes):
    step, baseline, with_conflicts, *_ = outcomes
    assert (
        len({name.lower() for name in with_conflicts.column_names})
        == with_conflicts.num_columns
    )
    projected = with_conflicts.select(baseline.column_names)
    assert sorted(map(repr, projected.to_pylist())) == sorted(
        map(repr, baseline.to_pylist())
    )
    if step not in ("simhash", "token_output"):
        passthrough_cols = [
            name
            for name in CONFLICTING_COLUMNS
            if name.lower() not in baseline.column_names
        ]
        assert {
            value
            for name in passthrough_cols
            for value in with_conflicts[name].to_pylist()
        } == {"mine"}


def test_operators_preserve_row_count_and_stages_preserve_columns(outcomes):
    step, baseline, *_ = outcomes
    if step in (*OPERATORS, "token_output"):
        assert len(baseline) == len(ROWS)
    else:
        assert baseline.column_names == ["doc_id", "text", "lang", "source", "toxic"]


@pytest.mark.parametrize("name", ["lines", "mixing", "quality", "sharding"])
def test_native_operators_avoid_python_execution_and_cross_joins(
    spark, name, monkeypatch
):
    docs = documents(spark, ROWS, EXTRA_COLUMNS_SCHEMA)
    for forbidden_api in ("rdd", "mapInArrow", "mapInPandas", "toArrow", "toPandas"):
        monkeypatch.setattr(type(docs), forbidden_api, None)
    plan = physical_plan(OPERATORS[name](docs))
    assert not any(
        node in plan for node in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )

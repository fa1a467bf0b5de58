"""End-to-end pipeline tests, using a corpus with a test case for each stage."""

from collections import Counter
from itertools import accumulate

import corpus_pipeline
from fraudsieve.sources.workspace import create_local_dataframe
from tests.comparison import collect_sorted_tuples
from tests.faults import losing_executor_data
from tests.llm.corpus import documents, generate_text


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_text(999, 30)
    clean_rows = [
        (i, generate_text(i, 200), "rare" if i < 5 else "web") for i in range(40)
    ]
    bad_rows = [
        (50, generate_text(50, 200).replace(" ", " ### ")),
        (51, None),
        (52, clean_rows[7][1].title()),
    ]
    bad_rows += [
        (53, f"{generate_text(53, 100)} {benchmark_text} {generate_text(54, 100)}")
    ]
    rows = clean_rows + [(*row, "rare") for row in bad_rows]
    documents(spark, rows, "source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark = create_local_dataframe(
        spark, [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    result = collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "start", "doc_id", "n_tokens"
    )

    offsets, doc_ids, token_counts = zip(*result, strict=True)
    doc_counts = Counter(doc_ids)
    assert list(doc_counts) == list(range(40))
    assert doc_counts.total() == 60 and all(doc_counts[i] == 2 for i in range(5))
    assert list(offsets) == [0, *accumulate(token_counts[:-1])]


def test_output_is_unchanged_after_executor_data_loss(spark, small_dir):
    expected = collect_sorted_tuples(corpus_pipeline.run(spark, small_dir))
    with losing_executor_data(spark, seconds=2.5):
        assert collect_sorted_tuples(corpus_pipeline.run(spark, small_dir)) == expected

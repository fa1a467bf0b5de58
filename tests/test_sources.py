"""Test readers, writers and stores for round trips and consistency after interrupted writes."""

import gzip
import math
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from fraudsieve.operators.joins import Lookup
from fraudsieve.schema import TRANSACTIONS
from fraudsieve.sources import filesystem, tables, text_files, workspace
from fraudsieve.sources.dated_table import DatedTable
from fraudsieve.sources.text_files import (
    TextFiles,
    first_lines,
    number_lines,
    collect_split_metadata,
)
from fraudsieve.sources.workspace import create_local_dataframe
from tests.comparison import physical_plan, collect_sorted_tuples
from tests.faults import stopped_at_commit


def test_first_lines_does_not_read_entire_file(spark, tmp_path):
    compressed = gzip.compress(
        b"\nfirst\n" + b"".join(b"%d\n" % i for i in range(3_000_000))
    )
    # Truncate the file so that reading it to the end would fail.
    (tmp_path / "a.csv.gz").write_bytes(compressed[:-1000])
    (tmp_path / "b.csv").write_text("other\nsecond\n")
    assert collect_sorted_tuples(first_lines(spark, str(tmp_path)), "line") == [
        ("first",),
        ("other",),
    ]


def test_lines_are_numbered_across_file_splits(strained_spark, tmp_path):
    lines = [
        "" if line_no % 50 == 0 else f"{line_no}{'.' * 80}"
        for line_no in range(1, 4000)
    ]
    (tmp_path / "a+b c.csv").write_text("\r\n".join(lines))
    lines_df = TextFiles(strained_spark, str(tmp_path)).scan()
    assert lines_df.select("split_start").distinct().count() > 3
    expected = [
        ("a+b c.csv", line_no, text) for line_no, text in enumerate(lines, start=1)
    ]
    assert collect_sorted_tuples(number_lines(lines_df)) == expected


def test_lines_are_numbered_across_file_chunks(spark, tmp_path):
    for chunk, text in (
        ("a.csv/02", "z\n"),
        ("a.csv/01", "x\ny\n"),
        ("b.csv/01", "w\n"),
    ):
        (tmp_path / chunk).parent.mkdir(exist_ok=True)
        (tmp_path / chunk).write_text(text)
    actual = collect_sorted_tuples(
        number_lines(TextFiles(spark, str(tmp_path), chunked=True).scan())
    )
    assert actual == [
        ("a.csv", 1, "x"),
        ("a.csv", 2, "y"),
        ("a.csv", 3, "z"),
        ("b.csv", 1, "w"),
    ]


def test_split_metadata_includes_first_lines_and_preserves_line_numbers(
    strained_spark, tmp_path
):
    long_line = "x" * 200_000
    chunks = {
        "blank.csv/01": "\nsecond\n",
        "empty.csv/01": "",
        "late.csv/01": "",
        "late.csv/02": "z\r\na\r\n",
        "late.csv/03": "a\nz\n",
        "long.csv/01": f"{long_line}\n" + f"{'a' * 500}\n" * 400,
    }
    for chunk, text in chunks.items():
        (tmp_path / chunk).parent.mkdir(exist_ok=True)
        (tmp_path / chunk).write_text(text)
    lines_df = TextFiles(strained_spark, str(tmp_path), chunked=True).scan()
    metadata_df = collect_split_metadata(lines_df)
    actual = collect_sorted_tuples(
        metadata_df.filter("line_no = 1"), "file_name", "line_text"
    )
    assert actual == [("blank.csv", ""), ("late.csv", "z"), ("long.csv", long_line)]
    assert collect_sorted_tuples(
        number_lines(lines_df, metadata_df)
    ) == collect_sorted_tuples(number_lines(lines_df))


def test_split_metadata_avoids_sort_in_scan_stage(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\ny\n")
    with patch.object(text_files, "materialize", lambda df: df):
        plan = physical_plan(
            collect_split_metadata(TextFiles(spark, str(tmp_path)).scan())
        )
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    scan_stage_operators = operators[: operators.index("Exchange")]
    assert (
        scan_stage_operators[-1].endswith("HashAggregate")
        and "Sort" not in scan_stage_operators
    )


@pytest.mark.parametrize(
    ("path", "names"),
    [
        ("", ["1/t.csv", "2/t.csv"]),
        ("*/t.csv", ["1/t.csv", "2/t.csv"]),
        ("2/t.csv", ["t.csv"]),
    ],
)
def test_file_names_are_relative_to_root(spark, tmp_path, path, names):
    for day in "12":
        (tmp_path / "in box" / day).mkdir(parents=True)
        (tmp_path / "in box" / day / "t.csv").write_text("x")
    files = TextFiles(spark, f"{tmp_path}/in box/{path}")
    for result_df in (files.listing(), files.scan()):
        assert collect_sorted_tuples(result_df, "file_name") == [*zip(names)]


def make_versioned_df(spark, *rows):
    return create_local_dataframe(spark, rows, "key int, version int, x string")


def test_partition_overwrite_is_atomic_and_preserves_other_dates(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), "x int, event_date date")
    first_date = date(1970, 1, 1)
    second_date = date(2024, 7, 1)
    assert collect_sorted_tuples(table.read()) == []
    table.replace(
        create_local_dataframe(
            spark, [(1, first_date), (2, second_date), (3, second_date)], table.schema
        )
    )
    correction_df = create_local_dataframe(spark, [(4, second_date)], table.schema)
    with stopped_at_commit():
        table.replace(correction_df)
    assert collect_sorted_tuples(table.read(second_date)) == [
        (2, second_date),
        (3, second_date),
    ]
    table.replace(correction_df)
    assert collect_sorted_tuples(table.read()) == [(1, first_date), (4, second_date)]
    table.replace(correction_df, [first_date])
    assert (
        collect_sorted_tuples(table.read()),
        collect_sorted_tuples(table.read(first_date)),
    ) == ([(4, second_date)], [])


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    workspace.materialize(spark.range(1, numPartitions=1))
    workspace.stage(spark.range(1, numPartitions=1))
    assert len(set(checkpoint_dir.rglob("part-*")) - existing_files) == 2


def test_scratch_cleanup_deletes_only_files_created_inside_context(spark):
    retained_df = workspace.stage(spark.range(1))
    with workspace.discarding_scratch(spark):
        discarded_df = workspace.stage(spark.range(1))
    assert all(filesystem.children(spark, file) for file in retained_df.inputFiles())
    assert not any(
        filesystem.children(spark, file) for file in discarded_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.application_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )

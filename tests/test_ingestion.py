"""Tests that ingestion, merges and backfills are idempotent and recover from interruptions."""

import gzip
import random

import pytest
from pyspark.sql.functions import col

from fraudsieve.plans.ingestion import merges
from fraudsieve.plans.ingestion.quarantine import quarantine_job
from fraudsieve.plans.ingestion.uploads import UploadStore, run_upload_ingestion
from fraudsieve.plans.scoring.saved_forests import (
    DATES_PER_COMMIT,
    daily_scores_table,
    run_backfill,
)
from fraudsieve.schema import TRANSACTIONS
from fraudsieve.sources import tables
from fraudsieve.specifications import load_specification
from fraudsieve.streaming.uploads import start_upload_ingestion, upload_store
from tests.builders import make_dirty_uploads
from tests.comparison import (
    assert_matches_sql,
    assert_same_table,
    collect_sorted_tuples,
)
from tests.faults import stopped_at_commit

# Synthetic CSV upload with deliberately malformed lines.
UPLOAD = """CURRENCY,note,frequency,flagged_fraud
"a ""b"", c",x,1,yes

CURRENCY,note,frequency,flagged_fraud
 eur ,,"",
usd,x,1.0,no
usd,x,2147483648,no
usd,x"y,1,no
usd,x,1
"""


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def test_each_line_is_skipped_rejected_or_accepted_once(spark, landing, tmp_path):
    (landing / "a.csv").write_text(UPLOAD)
    store = UploadStore(spark, f"{tmp_path}/store")
    with stopped_at_commit():
        run_upload_ingestion(spark, str(landing), store.path)
    assert store.transactions().isEmpty()

    for _ in range(2):
        loaded_df = run_upload_ingestion(spark, str(landing), store.path)
    assert collect_sorted_tuples(
        loaded_df, "line_no", "txn_id", "currency", "frequency", "flagged_fraud"
    ) == [
        (2, None, 'a "b", c', 1, "yes"),
        (5, None, " eur ", None, None),
    ]
    assert collect_sorted_tuples(store.quarantine()) == [
        ("a.csv", 6, "usd,x,1.0,no", "bad_number"),
        ("a.csv", 7, "usd,x,2147483648,no", "bad_number"),
        ("a.csv", 8, 'usd,x"y,1,no', "malformed"),
        ("a.csv", 9, "usd,x,1", "malformed"),
    ]
    assert collect_sorted_tuples(store.ledger()) == [("a.csv", 2, 4, 1, None)]


def test_streaming_ingestion_matches_batch_ingestion(strained_spark, landing, tmp_path):
    def run_stream() -> None:
        start_upload_ingestion(
            strained_spark, f"{landing}/*", f"{tmp_path}/job"
        ).awaitTermination()

    def write_uploads(day: str, files: dict[str, list[str]]) -> None:
        (landing / day).mkdir()
        for name, lines in files.items():
            (landing / day / name).write_text("\n".join(lines) + "\n")

    files = make_dirty_uploads(random.Random(4))
    files_by_day = {"monday": dict(list(files.items())[:3]), "tuesday": files}
    write_uploads("monday", files_by_day["monday"])
    with stopped_at_commit(just_after=True):
        run_stream()
    write_uploads("tuesday", files)
    run_stream()

    stream_store = upload_store(strained_spark, f"{tmp_path}/job")
    batch_df = run_upload_ingestion(strained_spark, str(landing), f"{tmp_path}/store")
    assert_same_table(stream_store.transactions().toArrow(), batch_df.toArrow())
    run_upload_ingestion(strained_spark, str(landing), stream_store.path)
    line_counts = stream_store.ledger().selectExpr(
        "file_name", "accepted_rows + rejected_lines"
    )
    assert collect_sorted_tuples(line_counts) == sorted(
        (f"{day}/{name}", sum(line not in ("", lines[0]) for line in lines))
        for day, day_files in files_by_day.items()
        for name, lines in day_files.items()
    )


def test_streaming_reads_each_file_once_to_count_and_once_to_parse(
    spark, landing, tmp_path
):
    (landing / "a.csv").write_text(UPLOAD)
    query = start_upload_ingestion(spark, str(landing), f"{tmp_path}/job")
    query.awaitTermination()
    assert sum(
        batch.numInputRows for batch in query.recentProgress
    ) == 2 * UPLOAD.count("\n")


def test_streaming_handles_empty_files_duplicates_and_bad_headers(
    strained_spark, landing, tmp_path
):
    # Synthetic files with deliberately malformed headers.
    files = {
        "bare.csv": "txn_id",
        "blank.csv": "\ntxn_id,currency\n1,usd\n",
        "empty.csv": "",
        "repeats.csv": "txn_id,flagged_fraud\r\n1,yes\r\n1,yes\r\n\r\n,\r\n",
        "unclosed.csv": '"txn_id\n1\n',
    }
    for name, text in files.items():
        (landing / name).write_text(text)
    start_upload_ingestion(
        strained_spark, str(landing), f"{tmp_path}/job"
    ).awaitTermination()
    store = upload_store(strained_spark, f"{tmp_path}/job")
    assert collect_sorted_tuples(store.transactions(), "line_no", "txn_id") == [
        (2, 1),
        (3, 1),
        (5, None),
    ]
    assert collect_sorted_tuples(store.ledger().drop("last_date")) == [
        ("bare.csv", 0, 0, 0),
        ("blank.csv", 0, 2, 0),
        ("repeats.csv", 3, 0, 2),
        ("unclosed.csv", 0, 1, 0),
    ]


def test_loads_files_with_same_name_and_skips_already_ingested_files(
    spark, landing, tmp_path
):
    for day, row_count in (("day1", 2), ("day2", 3)):
        (landing / day).mkdir()
        (landing / day / "t.csv.gz").write_bytes(
            gzip.compress(b"txn_id\n" + b"1\n" * row_count)
        )
        loaded_df = run_upload_ingestion(spark, str(landing), f"{tmp_path}/store")
        (landing / day / "t.csv.gz").write_text("deliberately unreadable from now on")
    counts_by_file = loaded_df.groupBy("file_name").count()
    assert collect_sorted_tuples(counts_by_file) == [
        ("day1/t.csv.gz", 2),
        ("day2/t.csv.gz", 3),
    ]


def test_union_of_quarantined_and_usable_rows_equals_input(spark, odd_dir, tmp_path):
    history = tables.history(spark, odd_dir)
    paths = (f"{tmp_path}/usable", f"{tmp_path}/bad")
    quarantine_job(history, *paths)
    assert_same_table(
        spark.read.schema(TRANSACTIONS).parquet(*paths).toArrow(), history.toArrow()
    )


def test_feed_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    table = merges.store_history(tables.history(spark, odd_dir), str(tmp_path))
    feed = tables.feed(spark, odd_dir)
    with stopped_at_commit():
        merges.merge_feed(table, feed)
    assert collect_sorted_tuples(table.read().select("outcome").distinct()) == [
        ("kept",)
    ]

    for batch_id in (2, 0, 1, 2):
        merges.merge_feed(table, feed.filter(col("message_id") % 3 == batch_id))
    merged_df = table.read().select(*TRANSACTIONS.names, "message_id", "outcome")
    assert_matches_sql(
        merged_df, load_specification("merge_feed_into_history"), odd_dir
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_older_verdict_never_overwrites_newer_verdict(
    spark, odd_dir, tmp_path, broadcast_bytes
):
    spark = spark.newSession()
    for config_key in (
        "spark.fraudsieve.broadcastBytes",
        "spark.sql.autoBroadcastJoinThreshold",
    ):
        spark.conf.set(config_key, broadcast_bytes)
    table = merges.store_labels(tables.history(spark, odd_dir), str(tmp_path))
    verdicts = tables.verdicts(spark, odd_dir)
    for batch_id in (2, 0, 1, 2):
        merges.merge_verdicts(table, verdicts.filter(col("verdict_id") % 3 == batch_id))
    assert_matches_sql(
        table.read(), load_specification("merge_verdicts_into_labels"), odd_dir
    )


def test_backfill_resumes_without_rewriting_finished_dates(spark, odd_dir, tmp_path):
    store = daily_scores_table(spark, str(tmp_path))
    with stopped_at_commit(2):
        run_backfill(spark, odd_dir, store.path)
    committed_files = set(store.read().inputFiles())
    assert len(store.finished_dates()) == DATES_PER_COMMIT

    resumed_df = run_backfill(spark, odd_dir, store.path)
    assert_matches_sql(resumed_df, load_specification("backfill_daily_scores"), odd_dir)
    assert set() < committed_files < set(store.read().inputFiles())

    files_before_rerun = set(tmp_path.rglob("*"))
    run_backfill(spark, odd_dir, store.path)
    assert set(tmp_path.rglob("*")) == files_before_rerun

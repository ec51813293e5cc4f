"""Tests that streams match batch results regardless of ordering, batching, restarts and replays."""

from dataclasses import dataclass
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom import Ledger, plain_sql, tables
from ledgerloom.defaults import QUARTER
from ledgerloom.plans.loads import load_delivery
from ledgerloom.plans.marts import fill_turnover
from ledgerloom.sources.deliveries import PathDelivery
from ledgerloom.sources.folder import TableFolder
from ledgerloom.streaming import alerts, intake, totals
from ledgerloom.streaming.runner import StreamRunner
from tests.support import file_model
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_reference_rows,
)
from tests.support.frames import arrow, read_audit_statuses, read_table, to_typed_rows


@dataclass(frozen=True)
class CrashingRunner(StreamRunner):
    """Runner that fails after applying a micro-batch but before committing it, forcing a replay."""

    def start(self, name, stream_df, apply_batch):
        def apply_then_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise OSError("cluster lost")

        return super().start(name, stream_df, apply_then_fail)


def run_stream_with_crash_recovery(warehouse, items, write_batch, start_query):
    """Shuffle `items` and stream them in three batches, one run each. The second run crashes."""
    Random(0).shuffle(items)
    write_batch(0, items[0::3])
    start_query(StreamRunner(warehouse)).awaitTermination()
    write_batch(1, items[1::3])
    with pytest.raises(StreamingQueryException, match="cluster lost"):
        start_query(CrashingRunner(warehouse)).awaitTermination()
    write_batch(2, items[2::3])
    start_query(StreamRunner(warehouse)).awaitTermination()


@pytest.fixture
def ledger(spark, awkward_dir):
    return Ledger.from_folder(spark, awkward_dir)


@pytest.fixture
def feed(spark, warehouse, awkward_dir, tmp_path):
    """Return a helper that streams a table from the edge-case dataset through a job."""

    def stream_table(table, job, *job_args):
        source_dir = tmp_path / f"{table.name}.parquet"
        source_dir.mkdir()
        run_stream_with_crash_recovery(
            warehouse,
            read_table(awkward_dir, table),
            lambda part, rows: pq.write_table(
                arrow(table, rows), source_dir / f"{part}.parquet"
            ),
            lambda runner: job(
                runner, TableFolder(spark, str(tmp_path)).stream(table), *job_args
            ),
        )

    return stream_table


@pytest.fixture
def expect(warehouse, awkward_dir):
    def assert_table_matches_sql(table, statement_name):
        actual_df = warehouse.read(table).drop("batch_id", "bucket")
        assert_matches_sql(
            actual_df, awkward_dir, plain_sql.load_statement(statement_name)
        )

    return assert_table_matches_sql


def test_each_posting_line_is_ingested_or_quarantined_once(
    warehouse, awkward_dir, feed, expect
):
    feed(tables.POSTING_EXTRACT, intake.ingest_postings)
    expect(intake.POSTING_INTAKE, "stream_posting_intake")

    valid_line_nos = {
        line_no
        for (line_no,) in get_reference_rows(
            awkward_dir, "good_posting_lines", "line_no"
        )
    }
    invalid_rows = [
        r
        for r in read_table(awkward_dir, tables.POSTING_EXTRACT)
        if r["line_no"] not in valid_line_nos
    ]
    quarantine_df = warehouse.read(intake.POSTING_QUARANTINE).filter("reason != ''")
    assert_same_rows(
        quarantine_df.drop("reason", "batch_id"),
        to_typed_rows(tables.POSTING_EXTRACT, invalid_rows),
    )


def test_balance_upsert_keeps_highest_line_number(warehouse, ledger, feed, expect):
    warehouse.overwrite(tables.SNAPSHOTS, ledger.snapshots)
    feed(tables.BALANCE_EXTRACT, intake.upsert_balances)
    expect(intake.LIVE_SNAPSHOTS, "stream_balance_upsert")
    live_snapshots_df = warehouse.read(intake.LIVE_SNAPSHOTS).drop("line_no")
    assert_same_rows(warehouse.read(tables.SNAPSHOTS), live_snapshots_df)


def test_turnover_matches_batch_result(ledger, feed, expect):
    feed(tables.POSTINGS, totals.maintain_turnover, ledger)
    expect(tables.TURNOVER, "stream_turnover")


def test_turnover_stream_continues_from_batch_loaded_mart(
    spark, warehouse, ledger, expect, tmp_path
):
    is_late = "credit_account_rk > 20"
    on_time_ledger = ledger.replacing(
        tables.POSTINGS, ledger.postings.filter(f"NOT {is_late}")
    )
    fill_turnover(warehouse, on_time_ledger)
    ledger.postings.filter(is_late).write.parquet(str(tmp_path / tables.POSTINGS.name))
    late_df = TableFolder(spark, str(tmp_path)).stream(tables.POSTINGS)
    runner = StreamRunner(warehouse)
    with pytest.raises(ValueError, match="only with postings it lacks"):
        totals.maintain_turnover(runner, late_df, ledger)
    totals.maintain_turnover(
        runner, late_df, ledger, continue_mart=True
    ).awaitTermination()
    expect(tables.TURNOVER, "stream_turnover")


@pytest.mark.parametrize(("batches_per_fold", "unfolded"), [(2, []), (100, [0, 1, 2])])
def test_account_balances_match_batch_result(
    warehouse, ledger, awkward_dir, feed, batches_per_fold, unfolded
):
    feed(
        tables.POSTINGS, totals.maintain_balances, ledger, QUARTER.eve, batches_per_fold
    )
    statement = plain_sql.load_statement("stream_account_balance")
    assert_matches_sql(totals.read_current_balances(warehouse), awkward_dir, statement)
    assert warehouse.numbers(totals.BALANCE_CHANGES) == unfolded
    assert warehouse.read(totals.LIVE_BALANCES).filter("legs > 0").isEmpty() == bool(
        unfolded
    )


def test_ledger_turnover_matches_batch_result(ledger, feed, expect):
    feed(tables.POSTINGS, totals.maintain_ledger_turnover, ledger)
    expect(totals.LIVE_LEDGER_TURNOVER, "stream_ledger_turnover")


@pytest.mark.parametrize(
    ("job", "arguments", "table"),
    [
        (totals.maintain_turnover, (), tables.TURNOVER),
        (totals.maintain_balances, (QUARTER.eve,), totals.BALANCE_CHANGES),
        (totals.maintain_ledger_turnover, (), totals.LIVE_LEDGER_TURNOVER),
    ],
    ids=["turnover", "balances", "ledger_turnover"],
)
def test_overwritten_source_is_rejected_without_changing_totals(
    spark, warehouse, ledger, tmp_path, job, arguments, table
):
    source = TableFolder(spark, str(tmp_path / "new postings"))

    def overwrite_and_stream():
        ledger.postings.write.mode("overwrite").parquet(
            f"{source.path}/{tables.POSTINGS.name}"
        )
        postings_df = source.stream(tables.POSTINGS)
        job(StreamRunner(warehouse), postings_df, ledger, *arguments).awaitTermination()

    overwrite_and_stream()
    rows_before = warehouse.read(table).collect()
    with pytest.raises(StreamingQueryException, match="would be added twice"):
        overwrite_and_stream()
    assert rows_before
    assert_same_rows(warehouse.read(table), rows_before)


def test_archived_folders_and_empty_files_are_not_treated_as_overwrites(
    spark, warehouse, tmp_path
):
    source_dir, seen_ids = tmp_path / "incoming", []

    def append_and_stream(day, row_id):
        spark.range(row_id, row_id + 1).write.mode("append").parquet(
            str(source_dir / day)
        )
        stream_df = spark.readStream.schema("id long").parquet(f"{source_dir}/*")
        StreamRunner(warehouse).start_adding(
            "numbers",
            stream_df,
            lambda df, _: seen_ids.extend(row.id for row in df.collect()),
        ).awaitTermination()

    append_and_stream("monday", 1)
    (source_dir / "monday" / "empty.parquet").touch()
    append_and_stream("monday", 2)
    append_and_stream("monday", 3)
    (source_dir / "monday").rename(tmp_path / "archived")
    append_and_stream("tuesday", 4)
    assert seen_ids == [1, 2, 3, 4]


def test_each_reversal_is_reported_once(feed, expect):
    feed(tables.POSTINGS, alerts.alert_on_reversals)
    expect(alerts.REVERSAL_ALERTS, "stream_reversal_alerts")


def test_failure_windows_count_late_rows(feed, expect):
    feed(tables.LOG_HISTORY, alerts.alert_on_load_failures)
    expect(alerts.FAILURE_WINDOWS, "stream_load_failures")


def test_each_account_file_is_applied_and_logged_once(
    warehouse, ledger, awkward_dir, tmp_path, configure
):
    configure("spark.sql.streaming.fileSource.log.compactInterval", "2")
    files = file_model.read_bundled_files(awkward_dir, tables.ACCOUNTS)

    def write_batch(_, batch_files):
        for file_no, content in batch_files:
            Path(tmp_path, f"{file_no}_new accounts.csv").write_bytes(content)

    def start_query(runner):
        return intake.watch_account_files(runner, str(tmp_path))

    warehouse.overwrite(tables.ACCOUNTS, ledger.accounts.rows)
    run_stream_with_crash_recovery(
        warehouse, list(files.items()), write_batch, start_query
    )

    parsed_files = {
        file_no: file_model.parse_file(content, tables.ACCOUNTS)
        for file_no, content in files.items()
    }
    updates = [
        row | {"file_no": file_no}
        for file_no, parsed in parsed_files.items()
        for row in parsed.updates
    ]
    rows = read_table(awkward_dir, tables.ACCOUNTS) + updates
    expected = {
        (row["data_actual_date"], row["account_rk"]): row for row in rows
    }.values()
    assert_same_rows(
        warehouse.read(intake.LIVE_ACCOUNTS),
        to_typed_rows(intake.LIVE_ACCOUNTS, expected),
    )
    assert_same_rows(
        warehouse.read(tables.ACCOUNTS), to_typed_rows(tables.ACCOUNTS, expected)
    )
    assert_same_rows(
        warehouse.read(tables.LOG_DETAIL).select("file_no", "file_name", "status"),
        [
            (
                file_no,
                f"{file_no}_new accounts.csv",
                "SUCCESS" if parsed.verdict == "good" else "FAILED",
            )
            for file_no, parsed in parsed_files.items()
        ],
    )


def test_streaming_batch_loaded_file_logs_separately_and_rewrites_only_its_partition(
    spark, warehouse, ledger, tmp_path
):
    csv_path = tmp_path / "md_account_d.csv"
    csv_path.write_text(
        ";".join(tables.ACCOUNTS.columns) + "\n2001-1-1;2001-1-2;1;2;A;3;643"
    )
    warehouse.overwrite(tables.ACCOUNTS, ledger.accounts.rows)
    load_delivery(warehouse, PathDelivery(tables.ACCOUNTS, spark, str(csv_path)))
    files_before = set(warehouse.read(tables.ACCOUNTS).inputFiles())

    intake.watch_account_files(
        StreamRunner(warehouse), str(tmp_path)
    ).awaitTermination()
    assert (
        read_audit_statuses(warehouse) == [(tables.ACCOUNTS.full_name, "SUCCESS")] * 2
    )
    (replaced_file,) = files_before - set(warehouse.read(tables.ACCOUNTS).inputFiles())
    assert "start_year=2001" in replaced_file

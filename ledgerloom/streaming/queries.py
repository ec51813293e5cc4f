"""Ready-made streaming queries over a folder of input tables.

Each query streams its input into the `runner`'s warehouse and returns the stored table when the
stream terminates. The default runner uses a scratch warehouse and stops when no input is left.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.defaults import QUARTER
from ledgerloom.ledger import Ledger
from ledgerloom.plans.layers import take_over
from ledgerloom.schema import ADDEND, TOTAL
from ledgerloom.sources.folder import TableFolder
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import alerts, intake, totals
from ledgerloom.streaming.runner import StreamRunner


def stream_posting_intake(
    spark: SparkSession, data_dir: str, runner: StreamRunner | None = None
) -> DataFrame:
    """Stream the posting extract and return its valid, typed rows with their arrival delay."""
    runner, source = _open(spark, data_dir, runner)
    intake.ingest_postings(
        runner, source.stream(tables.POSTING_EXTRACT)
    ).awaitTermination()
    return runner.warehouse.read(intake.POSTING_INTAKE).drop("batch_id")


def stream_balance_upsert(
    spark: SparkSession, data_dir: str, runner: StreamRunner | None = None
) -> DataFrame:
    """Upsert the streamed balance extract and return the updated snapshot table."""
    runner, source = _open(spark, data_dir, runner)
    take_over(runner.warehouse, source, [tables.SNAPSHOTS])
    intake.upsert_balances(
        runner, source.stream(tables.BALANCE_EXTRACT)
    ).awaitTermination()
    return runner.warehouse.read(intake.LIVE_SNAPSHOTS)


def stream_turnover(
    spark: SparkSession,
    data_dir: str,
    runner: StreamRunner | None = None,
    continue_mart: bool = False,
) -> DataFrame:
    """Stream postings and return the updated turnover mart."""
    runner, source = _open(spark, data_dir, runner)
    postings = source.stream(tables.POSTINGS)
    ledger = Ledger(source.read)
    totals.maintain_turnover(runner, postings, ledger, continue_mart).awaitTermination()
    return runner.warehouse.read(tables.TURNOVER)


def stream_account_balance(
    spark: SparkSession,
    data_dir: str,
    runner: StreamRunner | None = None,
    opening_day: date = QUARTER.eve,
) -> DataFrame:
    """Stream postings and return the current balance of each account."""
    runner, source = _open(spark, data_dir, runner)
    postings = source.stream(tables.POSTINGS)
    ledger = Ledger(source.read)
    totals.maintain_balances(runner, postings, ledger, opening_day).awaitTermination()
    return totals.read_current_balances(runner.warehouse)


def stream_ledger_turnover(
    spark: SparkSession, data_dir: str, runner: StreamRunner | None = None
) -> DataFrame:
    """Stream postings and return month-to-date turnover per ledger account."""
    runner, source = _open(spark, data_dir, runner)
    postings = source.stream(tables.POSTINGS)
    ledger = Ledger(source.read)
    totals.maintain_ledger_turnover(runner, postings, ledger).awaitTermination()
    table = totals.LIVE_LEDGER_TURNOVER
    total_columns = {
        f.name: F.col(f.name).cast(TOTAL) for f in table.fields if f.type == ADDEND
    }
    return runner.warehouse.read(table).withColumns(total_columns).drop("batch_id")


def stream_reversal_alerts(
    spark: SparkSession, data_dir: str, runner: StreamRunner | None = None
) -> DataFrame:
    """Stream postings and return alerts for those reversed within a week."""
    runner, source = _open(spark, data_dir, runner)
    alerts.alert_on_reversals(runner, source.stream(tables.POSTINGS)).awaitTermination()
    return runner.warehouse.read(alerts.REVERSAL_ALERTS).drop("batch_id")


def stream_load_failures(
    spark: SparkSession, data_dir: str, runner: StreamRunner | None = None
) -> DataFrame:
    """Stream the load log and return hourly windows with multiple failures for the same table."""
    runner, source = _open(spark, data_dir, runner)
    alerts.alert_on_load_failures(
        runner, source.stream(tables.LOG_HISTORY)
    ).awaitTermination()
    return runner.warehouse.read(alerts.FAILURE_WINDOWS)


def _open(
    spark: SparkSession, data_dir: str, runner: StreamRunner | None
) -> tuple[StreamRunner, TableFolder]:
    return runner or StreamRunner(Warehouse.scratch(spark)), TableFolder(
        spark, data_dir
    )

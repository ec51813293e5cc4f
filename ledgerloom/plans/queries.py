"""Query entry points that run warehouse jobs against a folder of input tables.

Each query runs in a temporary warehouse and returns the stored result. The input is never modified.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.defaults import MONTH, QUARTER, REPORT_DATE
from ledgerloom.ledger import Ledger
from ledgerloom.marts.form101 import facts_from_sources
from ledgerloom.marts.form_differences import diff_form_copy, find_restated_lines
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.operators.union import union_all
from ledgerloom.periods import ONE_DAY, Period
from ledgerloom.plans import as_written, form_files, layers, loads, marts, restatements
from ledgerloom.plans.close import calculate_month
from ledgerloom.plans.parallel import run_independently
from ledgerloom.schema import Table
from ledgerloom.sources.database import Database
from ledgerloom.sources.deliveries import (
    Delivery,
    get_bundle_delivery,
    list_pending_deliveries,
)
from ledgerloom.sources.folder import TableFolder
from ledgerloom.sources.validation import good_lines
from ledgerloom.sources.warehouse import Warehouse

# Two periods with the same start date, followed by a rerun of the first.
_OVERLAPPING_REPORT_DATES = (date(2018, 3, 31), date(2018, 3, 30), date(2018, 3, 31))


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the tables twice to exercise idempotency, then return their inventory."""
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        layers.create_layers(warehouse)
        layers.take_over(warehouse, TableFolder(spark, data_dir))
    return layers.get_table_inventory(warehouse)


def load_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the head office's files and return the currency table."""
    return _load_bundle(spark, data_dir, tables.CURRENCIES)


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the head office's new and corrected rates and return the exchange rate table."""
    return _load_bundle(spark, data_dir, tables.RATES)


def load_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert files containing a subset of columns and return the chart of accounts."""
    return _load_bundle(spark, data_dir, tables.CHART)


def load_branch_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert many small branch files and return the snapshot table."""
    return _load_bundle(spark, data_dir, tables.SNAPSHOTS)


def load_branch_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert many small branch files and return the account table."""
    return _load_bundle(spark, data_dir, tables.ACCOUNTS)


def load_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file a load would reject, with its first validation error as logged."""
    warehouse = Warehouse.scratch(spark)

    def get_rejected_files(pending_delivery: tuple[Table, Delivery]) -> DataFrame:
        source_table, delivery = pending_delivery
        error_columns = (
            "rule",
            "data_line",
            "column_name",
            "raw_value",
            "error_message",
        )
        file_columns = (
            F.lit(source_table.name).alias("source_table"),
            "file_no",
            "file_name",
        )
        return loads.find_rejected_files(warehouse, delivery).select(
            *file_columns, *error_columns
        )

    pending_deliveries = list_pending_deliveries(TableFolder(spark, data_dir))
    return union_all(run_independently(spark, get_rejected_files, pending_deliveries))


def opening_balance(
    spark: SparkSession, data_dir: str, day: date = MONTH.eve
) -> DataFrame:
    """Return the balance mart seeded from the snapshot for `day`, converted to roubles."""
    warehouse, ledger = _open(spark, data_dir)
    marts.seed_balances(warehouse, ledger, day)
    return warehouse.read(tables.BALANCES)


def account_turnover(
    spark: SparkSession, data_dir: str, day: date = MONTH.end
) -> DataFrame:
    """Compute the turnover mart for a single day."""
    return turnover_backfill(spark, data_dir, Period.day(day))


def turnover_backfill(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Backfill the turnover mart for a date range."""
    warehouse, ledger = _open(spark, data_dir)
    marts.fill_turnover(warehouse, ledger, period)
    return warehouse.read(tables.TURNOVER)


def account_balance(
    spark: SparkSession,
    data_dir: str,
    day: date = MONTH.end,
    opening_day: date = MONTH.eve,
) -> DataFrame:
    """Compute balances for `day` incrementally, after backfilling the preceding days."""
    warehouse, ledger = _open(spark, data_dir)
    period_to_date = Period(opening_day + ONE_DAY, day)
    current_period = Period.day(day)
    marts.seed_balances(warehouse, ledger, opening_day)
    marts.fill_turnover(warehouse, ledger, period_to_date)
    if period_to_date != current_period:
        marts.fill_balances(
            warehouse, ledger, Period(period_to_date.start, current_period.eve)
        )
    marts.fill_balances(warehouse, ledger, current_period)
    return warehouse.read(tables.BALANCES).filter(F.col("on_date") == day)


def balance_backfill(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Backfill the balance mart for a date range, with one row per open account per day."""
    warehouse, ledger = _open(spark, data_dir)
    _fill_marts(warehouse, ledger, period)
    return warehouse.read(tables.BALANCES).filter(period.contains("on_date"))


def form101(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute Form 101 for the month before `report_date` via the turnover and balance marts."""
    warehouse, ledger = _open(spark, data_dir)
    calculate_month(warehouse, ledger, report_date)
    return warehouse.read(tables.FORM)


def form101_quarter(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Compute Form 101 for each full month in `period` from one continuous balance history."""
    warehouse, ledger = _open(spark, data_dir)
    _fill_monthly_forms(warehouse, ledger, period)
    return warehouse.read(tables.FORM)


def form101_replace_period(
    spark: SparkSession,
    data_dir: str,
    report_dates: Sequence[date] = _OVERLAPPING_REPORT_DATES,
    opening_day: date = QUARTER.eve,
) -> DataFrame:
    """Return the form table after one run per report date, each overwriting only its exact period."""
    warehouse, ledger = _open(spark, data_dir)
    periods = [Period.reported_on(day) for day in report_dates]
    with StagedFrame(facts_from_sources(ledger, opening_day, periods)) as staged_facts:
        for report_date in report_dates:
            marts.fill_form101(warehouse, ledger, [report_date], staged_facts.rows)
    return warehouse.read(tables.FORM)


def form101_export(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Export Form 101 for the full months in `period` to one file and return its rows."""
    warehouse, ledger = _open(spark, data_dir)
    _fill_monthly_forms(warehouse, ledger, period)
    path = form_files.export_form(warehouse, f"{warehouse.root}/exports")
    return form_files.read_form_file(spark, path)


def form101_copy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the last valid edited export and the archived forms."""
    warehouse = Warehouse.scratch(spark)
    source = TableFolder(spark, data_dir)
    warehouse.overwrite(tables.FORM, source.read(tables.FORM_ARCHIVE))
    form_files.import_edited_forms(warehouse, source.read(tables.FORM_FILES))
    return diff_form_copy(warehouse.read(tables.FORM), warehouse.read(tables.FORM_COPY))


def opening_balance_as_written(
    spark: SparkSession, data_dir: str, day: date = MONTH.eve
) -> DataFrame:
    """Seed balances with the legacy logic, where overlapping rates duplicate account rows."""
    warehouse, ledger = _open(spark, data_dir)
    as_written.seed_balances(warehouse, ledger, day)
    return warehouse.read(tables.BALANCES)


def turnover_as_written(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Compute turnover with the legacy logic, which applies one daily rate to all currencies."""
    warehouse, ledger = _open(spark, data_dir)
    as_written.fill_turnover(warehouse, ledger, period)
    return warehouse.read(tables.TURNOVER)


def balance_as_written(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Compute balances with the legacy logic, which does not carry balances forward."""
    warehouse, ledger = _open(spark, data_dir)
    as_written.fill_balances(warehouse, ledger, period)
    return warehouse.read(tables.BALANCES)


def form101_as_written(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute Form 101 with the legacy logic, reproducing its overcounted totals."""
    warehouse, ledger = _open(spark, data_dir)
    as_written.fill_form101(warehouse, ledger, [report_date])
    return warehouse.read(tables.FORM_AS_WRITTEN)


def legacy_form_export(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Run the full month-end close with the legacy logic and return the exported rows."""
    warehouse, ledger = _open(spark, data_dir)
    path = as_written.close_month(
        warehouse, ledger, report_date, f"{warehouse.root}/exports"
    )
    return form_files.read_form_file(spark, path, tables.FORM_AS_WRITTEN)


def late_postings_restatement(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return the closed-period balances changed by valid late-arriving postings in the extract."""
    warehouse, ledger = _open(spark, data_dir)
    _fill_marts(warehouse, ledger, period)
    extract_df = TableFolder(spark, data_dir).read(tables.POSTING_EXTRACT)
    late_postings_df = StagedFrame(
        good_lines(extract_df, tables.POSTINGS).select(*tables.POSTINGS.columns)
    ).rows
    updated_ledger = ledger.replacing(
        tables.POSTINGS, ledger.postings.unionByName(late_postings_df)
    )
    return restatements.restate_late_postings(
        warehouse, updated_ledger, late_postings_df, period
    )


def rate_correction_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover rows changed by loading the head office's corrected rates."""
    warehouse, ledger = _open(spark, data_dir)
    source = TableFolder(spark, data_dir)
    layers.take_over(warehouse, source, [tables.RATES])
    marts.fill_turnover(warehouse, ledger)
    return restatements.restate_rates(
        warehouse, ledger, get_bundle_delivery(source, tables.RATES)
    )


def master_data_restatement(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return the closed-period form rows changed by pending master data and snapshot deliveries."""
    warehouse, ledger = _open(spark, data_dir)
    source = TableFolder(spark, data_dir)
    corrected_tables = (tables.SNAPSHOTS, tables.ACCOUNTS, tables.RATES, tables.CHART)
    layers.take_over(warehouse, source, corrected_tables)
    _fill_marts(warehouse, ledger, period)
    marts.fill_form101(warehouse, ledger, period.report_dates())
    original_form_df = StagedFrame(warehouse.read(tables.FORM)).rows

    deliveries = [
        d for _, d in list_pending_deliveries(source) if d.table in corrected_tables
    ]
    loads.load_detail_layer(warehouse, deliveries)
    updated_ledger = Ledger(warehouse.read).replacing(tables.POSTINGS, ledger.postings)
    restatements.refresh(warehouse, updated_ledger, period)
    return find_restated_lines(original_form_df, warehouse.read(tables.FORM))


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    day: date = MONTH.end,
    database: Database | None = None,
) -> DataFrame:
    """Write the account table to a database and query the versions effective on `day`."""
    database = database or Database.configured(spark)
    database.refill(tables.ACCOUNTS, TableFolder(spark, data_dir).read(tables.ACCOUNTS))
    as_of_query = (
        f"SELECT * FROM {tables.ACCOUNTS.name} WHERE CAST('{day.isoformat()}' AS date)"
        ' BETWEEN "data_actual_date" AND "data_actual_end_date"'
    )
    return database.query(as_of_query, split_by="account_rk")


def _open(spark: SparkSession, data_dir: str) -> tuple[Warehouse, Ledger]:
    return Warehouse.scratch(spark), Ledger.from_folder(spark, data_dir)


def _load_bundle(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    source = TableFolder(spark, data_dir)
    layers.take_over(warehouse, source, [table])
    loads.load_delivery(warehouse, get_bundle_delivery(source, table))
    return warehouse.read(table)


def _fill_marts(warehouse: Warehouse, ledger: Ledger, period: Period) -> None:
    marts.seed_balances(warehouse, ledger, period.eve)
    marts.fill_turnover(warehouse, ledger, period)
    marts.fill_balances(warehouse, ledger, period)


def _fill_monthly_forms(warehouse: Warehouse, ledger: Ledger, period: Period) -> None:
    facts_df = facts_from_sources(ledger, period.eve, period.months())
    marts.fill_form101(warehouse, ledger, period.report_dates(), facts_df)

"""Predefined report queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.defaults import MONTH, QUARTER
from ledgerloom.ledger import Ledger
from ledgerloom.marts import as_written
from ledgerloom.marts.form101 import form101_from_sources
from ledgerloom.periods import Period
from ledgerloom.reports import (
    balances,
    currency,
    directories,
    form_analysis,
    operations,
)
from ledgerloom.schema import Table
from ledgerloom.sources.folder import TableFolder
from ledgerloom.sources.validation import good_lines
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import LOG_HISTORY, POSTING_EXTRACT, POSTINGS


def accounts_on_date(
    spark: SparkSession, data_dir: str, day: date = MONTH.end
) -> DataFrame:
    """Return the account reference data as of `day`."""
    return directories.get_accounts_on_date(Ledger.from_folder(spark, data_dir), day)


def rate_calendar(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return daily currency rates for `period` and the day before, flagging defaults and overlaps."""
    ledger = Ledger.from_folder(spark, data_dir)
    return directories.build_rate_calendar(ledger, Period(period.eve, period.end))


def account_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve account versions into non-overlapping validity periods."""
    return directories.repair_history(Ledger.from_folder(spark, data_dir).accounts)


def daily_trial_balance(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return the trial balance for each day."""
    return balances.compute_daily_trial_balance(
        Ledger.from_folder(spark, data_dir), period
    )


def average_daily_balance(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return each account's average, minimum and maximum daily balance per month."""
    return balances.compute_average_daily_balances(
        Ledger.from_folder(spark, data_dir), period
    )


def balance_ageing(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Break down positive closing balances by origination date."""
    return balances.compute_balance_ageing(Ledger.from_folder(spark, data_dir), period)


def balance_periods(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Store and return the balance history as periods of constant balance."""
    periods_df = balances.balance_periods(Ledger.from_folder(spark, data_dir), period)
    return _stored(balances.BALANCE_PERIODS, periods_df)


def currency_position(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return the daily open position per currency."""
    return currency.compute_currency_position(
        Ledger.from_folder(spark, data_dir), period
    )


def currency_revaluation(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return each account's monthly gain or loss from exchange rate changes."""
    return currency.compute_currency_revaluation(
        Ledger.from_folder(spark, data_dir), period
    )


def form101_account_detail(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return account-level measures for each line of Form 101."""
    return form_analysis.compute_account_detail(
        Ledger.from_folder(spark, data_dir), period
    )


def form101_rollup(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return Form 101 with subtotals at each level of the chart of accounts."""
    ledger = Ledger.from_folder(spark, data_dir)
    return form_analysis.rollup(
        ledger, form101_from_sources(ledger, period.eve, [period]), period
    )


def form101_reclassifications(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return the account counts and amounts reclassified between lines of Form 101."""
    return form_analysis.find_reclassifications(
        Ledger.from_folder(spark, data_dir), period
    )


def form101_method_differences(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the line-by-line differences between the legacy and corrected Form 101."""
    ledger = Ledger.from_folder(spark, data_dir)
    corrected_df = form101_from_sources(ledger, period.eve, [period])
    return form_analysis.compute_method_differences(
        corrected_df, as_written.form101(ledger, period)
    )


def load_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the audit log by table and day."""
    return operations.compute_run_statistics(
        TableFolder(spark, data_dir).read(LOG_HISTORY)
    )


def load_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each table's consecutive failures into incidents, with their recovery times."""
    return operations.find_failure_incidents(
        TableFolder(spark, data_dir).read(LOG_HISTORY)
    )


def posting_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of each month's postings received, by days after month end."""
    extract_df = TableFolder(spark, data_dir).read(POSTING_EXTRACT)
    return operations.compute_arrival_lag(good_lines(extract_df, POSTINGS))


def _stored(table: Table, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.overwrite(table, df)
    return warehouse.read(table)

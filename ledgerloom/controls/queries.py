"""Built-in queries that run the data quality checks on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.controls import (
    balances,
    form,
    intake,
    master_data,
    postings,
    reversals,
)
from ledgerloom.defaults import QUARTER
from ledgerloom.ledger import Ledger
from ledgerloom.operators.union import union_all
from ledgerloom.periods import Period
from ledgerloom.reports.form_analysis import compute_account_detail
from ledgerloom.sources.deliveries import ExtractDelivery, get_bundle_delivery
from ledgerloom.sources.folder import TableFolder


def file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each branch file's encoding, line counts and any rejection reason."""
    source = TableFolder(spark, data_dir)
    reports = (
        intake.inspect_files(get_bundle_delivery(source, table))
        for table in (tables.SNAPSHOTS, tables.ACCOUNTS)
    )
    return union_all(reports)


def extract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field validation errors in the three extracts for the sender to fix."""
    source = TableFolder(spark, data_dir)
    violations = (
        intake.find_field_violations(source.read(extract), table).select(
            F.lit(extract.name).alias("source_table"),
            "line_no",
            "column_name",
            "file_name",
            "raw_value",
            "rule",
        )
        for table, extract in tables.EXTRACT_OF.items()
    )
    return union_all(violations)


def account_upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which keys the account extract would insert, update or leave unchanged."""
    source = TableFolder(spark, data_dir)
    delivery = ExtractDelivery(tables.ACCOUNTS, source.read(tables.ACCOUNT_EXTRACT))
    return intake.preview_upsert(delivery, source.read(tables.ACCOUNTS))


def version_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps and reversed date ranges in the four versioned tables."""
    ledger = Ledger.from_folder(spark, data_dir)
    versions_by_table = {
        tables.ACCOUNTS: ledger.accounts,
        tables.CURRENCIES: ledger.currencies,
        tables.RATES: ledger.rates,
        tables.CHART: ledger.chart,
    }
    violations = (
        master_data.find_interval_violations(versions).select(
            F.lit(table.name).alias("source_table"), "*"
        )
        for table, versions in versions_by_table.items()
    )
    return union_all(violations)


def account_master_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account versions inconsistent with the chart of accounts or the currency table."""
    return master_data.find_account_violations(Ledger.from_folder(spark, data_dir))


def double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's debits equal its credits in roubles."""
    return postings.double_entry_check(Ledger.from_folder(spark, data_dir))


def conversion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cross-currency postings and count those that deviate from official rates."""
    return postings.conversion_check(Ledger.from_folder(spark, data_dir))


def orphan_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posting legs whose account is unknown, not yet open, closed or between versions."""
    return postings.find_orphan_postings(Ledger.from_folder(spark, data_dir))


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings that may have been booked more than once."""
    return postings.duplicate_postings(Ledger.from_folder(spark, data_dir).postings)


def rate_gap_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report FX turnover converted at the default rate and its value at the last known rate."""
    return postings.compute_rate_gap_exposure(Ledger.from_folder(spark, data_dir))


def turnover_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an account's debits far exceed its rolling daily mean."""
    return postings.detect_turnover_spikes(Ledger.from_folder(spark, data_dir).postings)


def first_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first-digit distribution of debits with Benford's law, per ledger account."""
    return postings.run_benford_test(Ledger.from_folder(spark, data_dir))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match postings one-to-one with their reversals."""
    return reversals.match_reversals(Ledger.from_folder(spark, data_dir).postings)


def snapshot_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Reconcile reported balances with those computed from opening balances and postings."""
    return balances.reconcile_snapshots(Ledger.from_folder(spark, data_dir), period)


def snapshot_breaks(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Report when and by how much reported balances diverged from the postings."""
    return balances.find_snapshot_breaks(Ledger.from_folder(spark, data_dir), period)


def form101_balance_check(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Check that closing balance equals opening balance plus turnover on each monthly form line."""
    return form.compute_balance_residuals(
        compute_account_detail(Ledger.from_folder(spark, data_dir), period)
    )


def form101_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much monthly turnover maps to a Form 101 line, the null group or neither."""
    return form.reconcile_turnover(Ledger.from_folder(spark, data_dir))


def negative_balance_spells(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Find periods in which an account's balance was negative."""
    return balances.find_negative_balance_periods(
        Ledger.from_folder(spark, data_dir), period
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, day: date = QUARTER.end
) -> DataFrame:
    """Find open accounts with no postings in the last 60 days."""
    return balances.find_dormant_accounts(Ledger.from_folder(spark, data_dir), day)

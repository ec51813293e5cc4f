"""Query entry points that compute the estimates from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.estimates import activity, amounts
from ledgerloom.ledger import Ledger
from ledgerloom.sources.warehouse import Warehouse


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall distinct active accounts from stored daily summaries."""
    warehouse = Warehouse.scratch(spark)
    summaries_df = activity.summarize_daily_activity(
        Ledger.from_folder(spark, data_dir).postings
    )
    warehouse.overwrite(activity.DAILY_ACTIVITY, summaries_df)
    return activity.active_accounts(warehouse.read(activity.DAILY_ACTIVITY))


def approx_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct payees and payers per account and month."""
    return activity.counterparties(Ledger.from_folder(spark, data_dir).postings)


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which accounts have at least 0.1% of a month's posting legs."""
    return activity.estimate_busiest_accounts(
        Ledger.from_folder(spark, data_dir).postings
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper quantiles of amounts per ledger account, for review thresholds."""
    return amounts.estimate_amount_quantiles(Ledger.from_folder(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample about 500 postings for audit, with probability proportional to rouble value."""
    return amounts.draw_audit_sample(Ledger.from_folder(spark, data_dir), seed=seed)

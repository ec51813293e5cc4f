"""Query entry points that run the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.defaults import FORECAST_MONTH
from ledgerloom.ledger import Ledger
from ledgerloom.models.account_types import suggest_account_types
from ledgerloom.models.anomalies import score_postings
from ledgerloom.models.contra_accounts import suggest_contra_accounts
from ledgerloom.models.dormancy import predict_dormancy
from ledgerloom.models.forecast import forecast_turnover
from ledgerloom.models.segments import segment_accounts
from ledgerloom.periods import Period


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into up to eight segments by posting behaviour."""
    return segment_accounts(Ledger.from_folder(spark, data_dir).postings)


def account_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each posted account is an asset rather than a liability."""
    return suggest_account_types(Ledger.from_folder(spark, data_dir))


def dormancy_model(
    spark: SparkSession, data_dir: str, period: Period = FORECAST_MONTH
) -> DataFrame:
    """Predict each account's probability of having no postings in a month from prior postings."""
    return predict_dormancy(Ledger.from_folder(spark, data_dir).postings, period)


def turnover_forecast(
    spark: SparkSession, data_dir: str, period: Period = FORECAST_MONTH
) -> DataFrame:
    """Forecast each ledger account's daily debit turnover for a month from prior postings."""
    return forecast_turnover(Ledger.from_folder(spark, data_dir), period)


def contra_account_suggestions(
    spark: SparkSession, data_dir: str, period: Period = FORECAST_MONTH
) -> DataFrame:
    """Suggest three credit accounts per debit account, based on postings before `period`."""
    return suggest_contra_accounts(
        Ledger.from_folder(spark, data_dir).postings, period.start
    )


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each posting for audit review by its amount, weekday and pair of ledger accounts."""
    return score_postings(Ledger.from_folder(spark, data_dir))

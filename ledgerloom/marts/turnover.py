"""Daily debit and credit turnover per account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import (
    encode_amounts,
    zero_if_null,
    decode_amounts,
    to_roubles,
)
from ledgerloom.ledger import Ledger
from ledgerloom.operators.skew import repartition_by_row_count, find_hot_keys
from ledgerloom.periods import Period
from ledgerloom.schema import MONEY


def posting_legs(postings: DataFrame) -> DataFrame:
    """Explode each posting into a debit leg and a credit leg in a single scan.

    A leg's amount is in `debet_amount` or `credit_amount` (the other is null), and `net_debit`
    holds the signed amount. Only the side flag is exploded, so unused columns can be pruned.
    """
    return postings.selectExpr(
        "*", "explode(array(true, false)) AS is_debit"
    ).selectExpr(
        "oper_date AS on_date",
        "is_debit",
        "if(is_debit, debet_account_rk, credit_account_rk) AS account_rk",
        "if(is_debit, credit_account_rk, debet_account_rk) AS other_account_rk",
        "if(is_debit, debet_amount, -credit_amount) AS net_debit",
        "if(is_debit, debet_amount, NULL) AS debet_amount",
        "if(is_debit, NULL, credit_amount) AS credit_amount",
    )


def compute_native_turnover(
    postings: DataFrame, period: Period | None = None
) -> DataFrame:
    """Sum `credit_amount`, `debet_amount` and `net_debit` and count `legs` per day and account.

    Amounts are in the account's currency, and a side with no amounts is null, not 0. Map-side
    aggregation means even the busiest account shuffles only one row per task and day.
    """
    if period is not None:
        postings = postings.filter(period.contains("oper_date"))
    return (
        posting_legs(postings)
        .groupBy("on_date", "account_rk")
        .agg(
            F.sum("credit_amount").alias("credit_amount"),
            F.sum("debet_amount").alias("debet_amount"),
            zero_if_null(F.sum("net_debit")).alias("net_debit"),
            F.count("*").alias("legs"),
        )
    )


def with_rouble_turnover(turnover: DataFrame) -> DataFrame:
    """Convert aggregated daily debit and credit turnover to roubles at each row's `rate`."""
    amount_cols = ("credit_amount", "debet_amount")
    cast_turnover = turnover.withColumns(
        {name: F.col(name).cast(MONEY) for name in amount_cols}
    )
    return cast_turnover.withColumns(
        {f"{name}_rub": to_roubles(name) for name in amount_cols}
    )


def daily_turnover(
    ledger: Ledger, period: Period | None = None, dealt: bool = False
) -> DataFrame:
    """Build the turnover mart for `period` or all days, with each account's version and rate.

    Accounts with no effective version are kept, with a rate of 1.

    Args:
        dealt: Whether to count the legs first and repartition them by account into partitions of
            bounded size. The aggregation, lookup and write then reuse that single shuffle.
            The result omits `net_debit` and `legs`, which the mart does not store.
    """
    lookup = ledger.lookup if period is None else ledger.lookup_during(period)
    turnover = (_partition_turnover_by_account if dealt else compute_native_turnover)(
        ledger.postings, period
    )
    return with_rouble_turnover(lookup.with_account_rate(turnover))


def _partition_turnover_by_account(
    postings: DataFrame, period: Period | None
) -> DataFrame:
    """Sum native turnover partitioned by account, pre-aggregating hot keys before the shuffle."""
    if period is not None:
        postings = postings.filter(period.contains("oper_date"))
    keys = ["on_date", "account_rk", "is_debit"]
    legs = posting_legs(postings).selectExpr(
        *keys, "coalesce(debet_amount, credit_amount) amount"
    )
    leg_count = 2 * postings.count()
    if hot_keys := find_hot_keys(legs, "account_rk", leg_count):
        is_hot = F.col("account_rk").isin(*hot_keys).eqNullSafe(True)
        hot_totals = (
            legs.filter(is_hot).groupBy(*keys).agg(F.sum("amount").alias("amount"))
        )
        legs = legs.filter(~is_hot).unionByName(hot_totals)
    return (
        decode_amounts(
            repartition_by_row_count(
                encode_amounts(legs, "amount"), "account_rk", leg_count
            ),
            "amount",
        )
        .groupBy("on_date", "account_rk")
        .agg(
            F.expr("sum(if(is_debit, NULL, amount)) AS credit_amount"),
            F.expr("sum(if(is_debit, amount, NULL)) AS debet_amount"),
        )
    )

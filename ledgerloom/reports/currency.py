"""Foreign exchange exposure reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import ASSET, LIABILITY, month_start
from ledgerloom.functions.money import difference, total, total_to_roubles
from ledgerloom.ledger import Ledger
from ledgerloom.marts.balances import compute_balance_spans
from ledgerloom.operators.spans import explode_span_days
from ledgerloom.periods import Period
from ledgerloom.schema import MONEY, RATE


def compute_currency_position(ledger: Ledger, period: Period) -> DataFrame:
    """Compute each currency's daily open position (assets minus liabilities), native and in roubles."""

    def sum_balances(char_type: str) -> Column:
        return F.sum(F.when(F.col("char_type") == char_type, F.col("balance_out")))

    # Pre-aggregate accounts that share a span before exploding it into daily rows.
    spans_df = (
        compute_balance_spans(ledger, period)
        .filter("balance_out IS NOT NULL")
        .groupBy("currency_rk", "valid_from", "valid_to")
        .agg(
            sum_balances(ASSET).alias("assets"),
            sum_balances(LIABILITY).alias("liabilities"),
        )
    )
    positions_df = (
        explode_span_days(spans_df)
        .groupBy("on_date", "currency_rk")
        .agg(total("assets").alias("assets"), total("liabilities").alias("liabilities"))
        .withColumn("net", difference(F.col("assets"), F.col("liabilities")))
    )
    net_rub = total_to_roubles(F.col("net"), F.col("rate")).alias("net_rub")
    return (
        ledger.lookup_during(period)
        .with_rate(positions_df)
        .select(*positions_df.columns, net_rub)
    )


def compute_currency_revaluation(ledger: Ledger, period: Period) -> DataFrame:
    """Compute each account's monthly rouble change caused by exchange rates rather than postings.

    A day is included if the account has a balance on both that day and the previous day, and the
    rates differ. Its revaluation is the previous day's balance multiplied by the rate change.
    """
    account_window = Window.partitionBy("account_rk").orderBy("valid_from")
    lag_cols = ("valid_to", "balance_out", "currency_rk")
    spans_df = (
        compute_balance_spans(ledger, period)
        .filter("balance_out IS NOT NULL")
        .withColumns(
            {f"previous_{name}": F.lag(name).over(account_window) for name in lag_cols}
        )
    )
    daily_df = (
        explode_span_days(spans_df)
        .filter("on_date > valid_from OR previous_valid_to = date_sub(on_date, 1)")
        .selectExpr(
            "account_rk",
            "on_date",
            "currency_rk",
            "date_sub(on_date, 1) AS eve",
            "if(on_date > valid_from, currency_rk, previous_currency_rk) AS eve_currency_rk",
            "if(on_date > valid_from, balance_out, previous_balance_out) AS eve_balance",
        )
    )
    lookup = ledger.lookup_during(period)
    revaluation = (F.col("eve_balance") * F.expr("rate - eve_rate").cast(RATE)).cast(
        MONEY
    )
    return (
        lookup.with_rate(lookup.with_rate(daily_df), day="eve", prefix="eve_")
        .filter("rate != eve_rate")
        .groupBy("account_rk", month_start("on_date"))
        .agg(
            F.count("*").alias("revaluation_days"),
            total(revaluation).alias("revaluation_rub"),
        )
    )

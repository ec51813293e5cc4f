"""Balance history reports for a period whose opening balances come from a source snapshot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import ledger_prefix, month_start, net_debit
from ledgerloom.functions.money import zero_if_null, total
from ledgerloom.ledger import Ledger
from ledgerloom.marts.balances import (
    compute_balance_spans,
    carry_balances,
    compute_daily_balances,
)
from ledgerloom.marts.turnover import compute_native_turnover, with_rouble_turnover
from ledgerloom.operators.spans import merge_runs
from ledgerloom.periods import Period
from ledgerloom.schema import BIGINT, DATE, MONEY, Field, Table

BALANCE_PERIODS = Table(
    "dm",
    "dm_balance_periods",
    (
        Field("account_rk", BIGINT),
        Field("valid_from", DATE),
        Field("valid_to", DATE),
        Field("balance_out", MONEY),
    ),
    full_refresh=True,
)


def compute_daily_trial_balance(ledger: Ledger, period: Period) -> DataFrame:
    """Aggregate open accounts and rouble turnover and balance by day, ledger prefix and account type."""
    turnover_df = compute_native_turnover(ledger.postings, period).withColumn(
        "net_debit", net_debit()
    )
    spans_df = carry_balances(
        ledger, period, ledger.snapshot_on(period.eve), turnover_df
    )
    is_first_day = F.expr("on_date = valid_from")
    turnover_cols = {
        side: F.when(is_first_day, F.col(side))
        for side in ("debet_amount", "credit_amount")
    }
    return (
        with_rouble_turnover(
            compute_daily_balances(ledger, spans_df, period).withColumns(turnover_cols)
        )
        .groupBy("on_date", ledger_prefix().alias("prefix"), "char_type")
        .agg(
            F.count("*").alias("accounts"),
            total("debet_amount_rub").alias("turn_deb_rub"),
            total("credit_amount_rub").alias("turn_cre_rub"),
            total("balance_out_rub").alias("balance_out_rub"),
        )
    )


def compute_average_daily_balances(ledger: Ledger, period: Period) -> DataFrame:
    """Compute each account's monthly min, max and mean balance, excluding days with no balance."""
    spans_df = compute_balance_spans(ledger, period).filter("balance_out IS NOT NULL")
    return (
        compute_daily_balances(ledger, spans_df, period)
        .groupBy("account_rk", month_start("on_date"))
        .agg(
            F.count("*").alias("days"),
            F.min("balance_out").alias("min_balance"),
            F.max("balance_out").alias("max_balance"),
            _monthly_mean("balance_out").alias("avg_balance"),
            _monthly_mean("balance_out_rub").alias("avg_balance_rub"),
        )
    )


def balance_periods(ledger: Ledger, period: Period) -> DataFrame:
    """Merge each account's consecutive days with the same balance into a single period."""
    return merge_runs(
        compute_balance_spans(ledger, period), "account_rk", ["balance_out"]
    )


def compute_balance_ageing(ledger: Ledger, period: Period) -> DataFrame:
    """Break down each positive closing balance by origination date.

    Decreases settle the oldest amounts first (FIFO), so the closing balance is allocated to
    increases from newest to oldest until it is fully covered.
    """
    opening_df = ledger.snapshot_on(period.eve).selectExpr(
        "account_rk", "on_date AS arose_on", "balance_out AS increase"
    )
    movements_df = compute_balance_spans(ledger, period).select(
        "account_rk",
        F.col("valid_from").alias("arose_on"),
        F.greatest("movement", F.lit(0)).cast(MONEY).alias("increase"),
        F.when(F.col("valid_to") == period.end, F.col("balance_out")).alias("closing"),
    )
    newest_first_window = Window.partitionBy("account_rk").orderBy(F.desc("arose_on"))
    later_increases = F.sum("increase").over(
        newest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        movements_df.unionByName(opening_df, allowMissingColumns=True)
        .filter("increase > 0 OR closing > 0")
        .withColumn(
            "unexplained",
            F.first("closing").over(newest_first_window)
            - zero_if_null(later_increases),
        )
        .filter("increase > 0 AND unexplained > 0")
        .select(
            "account_rk",
            "arose_on",
            "increase",
            F.least("increase", "unexplained").cast(MONEY).alias("open_amount"),
            F.datediff(F.lit(period.end), "arose_on").alias("age_days"),
        )
    )


def _monthly_mean(balance_col: str) -> Column:
    """Compute the mean with decimal division so that a constant balance averages to its exact value."""
    month_sum = F.sum(balance_col).cast("decimal(38,21)")
    return (month_sum / F.count("*").cast("decimal(2,0)")).cast("double")

"""Data quality checks for balances and account activity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import difference, zero_if_null
from ledgerloom.ledger import Ledger
from ledgerloom.marts.balances import compute_balance_spans
from ledgerloom.marts.turnover import posting_legs
from ledgerloom.operators.spans import group_runs
from ledgerloom.periods import Period
from ledgerloom.schema import TOTAL


def reconcile_snapshots(ledger: Ledger, period: Period) -> DataFrame:
    """Compare each source system balance snapshot in `period` with the computed balance."""
    reported = ledger.snapshots.filter(period.contains("on_date")).selectExpr(
        "on_date", "account_rk", "balance_out AS reported"
    )
    computed = compute_balance_spans(ledger, period).selectExpr(
        "account_rk AS span_rk", "valid_from", "valid_to", "balance_out AS computed"
    )
    status = F.expr("""CASE WHEN reported IS NULL THEN 'not_reported'
                WHEN computed IS NULL THEN 'not_computed'
                WHEN reported = computed THEN 'match'
                ELSE 'differs' END AS status""")
    join_condition = F.expr(
        "account_rk = span_rk AND on_date BETWEEN valid_from AND valid_to"
    )
    # The spans are already sorted by account, so only the snapshots are shuffled.
    return reported.join(computed.hint("merge"), join_condition, "left").select(
        *reported.columns,
        "computed",
        F.expr("reported - computed").cast(TOTAL).alias("difference"),
        status,
    )


def find_snapshot_breaks(ledger: Ledger, period: Period) -> DataFrame:
    """Find changes between consecutive balance snapshots that postings do not explain.

    A missing posting makes every later snapshot of the account differ from the computed balance,
    but produces only one break. The `unexplained` amount arose in (`after_date`, `on_date`].
    """
    account_window = Window.partitionBy("account_rk").orderBy("on_date")
    prev_difference = zero_if_null(F.lag("difference").over(account_window))
    return (
        reconcile_snapshots(ledger, period)
        .filter("difference IS NOT NULL")
        .select(
            "account_rk",
            F.coalesce(F.lag("on_date").over(account_window), F.lit(period.eve)).alias(
                "after_date"
            ),
            "on_date",
            difference(F.col("difference"), prev_difference).alias("unexplained"),
        )
        .filter("unexplained != 0")
    )


def find_negative_balance_periods(ledger: Ledger, period: Period) -> DataFrame:
    """Find each account's contiguous negative balance periods and the minimum balance in each."""
    negative_spans = compute_balance_spans(ledger, period).filter("balance_out < 0")
    return (
        group_runs(negative_spans, "account_rk")
        .agg(
            F.min("valid_from").alias("first_date"),
            F.max("valid_to").alias("last_date"),
            F.min(F.struct("balance_out", "valid_from")).alias("lowest"),
        )
        .selectExpr(
            "account_rk",
            "first_date",
            "last_date",
            "bigint(datediff(last_date, first_date) + 1) AS days",
            "lowest.balance_out AS lowest_balance",
            "lowest.valid_from AS lowest_on",
            f"last_date = DATE '{period.end}' AS ongoing",
        )
    )


def find_dormant_accounts(
    ledger: Ledger, day: date, lookback_days: int = 60
) -> DataFrame:
    """Find accounts open on `day` with no postings in the `lookback_days` ending on that day.

    Accounts opened during the lookback window are too new to count as dormant.
    """
    lookback_start = day - timedelta(days=lookback_days - 1)
    eligible_accounts = ledger.accounts.rows.filter(
        F.col("data_actual_date") <= lookback_start
    )
    last_postings = (
        posting_legs(ledger.postings.filter(F.col("oper_date") <= day))
        .groupBy("account_rk")
        .agg(F.max("on_date").alias("last_posting_date"))
    )
    return (
        ledger.accounts.in_force(day)
        .join(eligible_accounts, "account_rk", "left_semi")
        .join(last_postings, "account_rk", "left")
        .filter(
            F.isnull("last_posting_date")
            | (F.col("last_posting_date") < lookback_start)
        )
        .select(
            "account_rk",
            "account_number",
            "last_posting_date",
            F.datediff(F.lit(day), "last_posting_date").alias("idle_days"),
        )
    )

"""Daily closing balances per account.

A balance changes only on days with postings or a new account version. Balances are therefore
computed as *spans* (date ranges with a constant balance) in a single shuffle of the turnover, and
exploded to daily rows only as a final, optional step. No step loops over days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import has_valid_type, movement
from ledgerloom.functions.money import (
    encode_amounts,
    zero_if_null,
    decode_amounts,
    to_roubles,
)
from ledgerloom.ledger import Ledger
from ledgerloom.marts.turnover import compute_native_turnover
from ledgerloom.operators.skew import repartition_by_row_count
from ledgerloom.operators.spans import explode_span_days
from ledgerloom.operators.union import union_all
from ledgerloom.periods import Period, explode_days
from ledgerloom.schema import MONEY
from ledgerloom.tables import BALANCES

_VERSION_COLUMNS = ("account_number", "char_type", "currency_rk")


def get_opening_balances(ledger: Ledger, snapshot_date: date) -> DataFrame:
    """Return the source snapshot, converting each row to roubles at its currency's rate."""
    return with_rouble_balance(
        ledger.lookup_on([snapshot_date]).with_rate(ledger.snapshot_on(snapshot_date))
    )


def compute_balance_spans(ledger: Ledger, period: Period) -> DataFrame:
    """Run `carry_balances` on the source postings and the snapshot from the day before `period`."""
    turnover = compute_native_turnover(ledger.postings, period)
    return carry_balances(ledger, period, ledger.snapshot_on(period.eve), turnover)


def carry_balances(
    ledger: Ledger, period: Period, opening: DataFrame, turnover: DataFrame
) -> DataFrame:
    """Compute each account's running balance from `opening` (default 0) and its daily `net_debit`.

    Returns non-overlapping spans, `valid_from` to `valid_to`, covering the days with an effective
    account version. Each span has that version's `account_number`, `char_type` and `currency_rk`,
    and a constant closing `balance_out`. `movement` and the remaining `turnover` columns apply to
    the span's first day only.

    The balance is null while the account type is unknown. Turnover on those days, and on days
    without an account version, is excluded from the running balance.
    """
    # `step` orders same-day events: opening balance, account version, then that version's turnover.
    opening_events_df = opening.selectExpr(
        "account_rk",
        f"DATE '{period.start}' AS on_date",
        "0 AS step",
        "balance_out AS opening",
    )
    version_events_df = (
        ledger.lookup_during(period)
        .accounts.changes(period)
        .selectExpr(
            "account_rk",
            "on_date",
            "1 AS step",
            "isnotnull(char_type) is_open",
            *_VERSION_COLUMNS,
        )
    )
    turnover_events_df = turnover.filter(period.contains("on_date")).selectExpr(
        "*", "2 AS step"
    )
    events_df = repartition_by_account(
        ledger,
        union_all([opening_events_df, version_events_df, turnover_events_df]),
        period,
        "net_debit",
    )

    # Turnover is aggregated daily, so the day count bounds each window, even for hot accounts.
    account_window = Window.partitionBy("account_rk").orderBy("on_date", "step")
    running_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled_cols = {
        name: F.last(name, ignorenulls=True).over(running_window)
        for name in ("is_open", *_VERSION_COLUMNS)
    }
    valid_to = F.coalesce(
        F.date_sub(F.lead("on_date").over(account_window), 1), F.lit(period.end)
    )
    return (
        events_df.withColumns({**forward_filled_cols, "valid_to": valid_to})
        .filter("step = 0 OR (is_open AND on_date <= valid_to)")
        .withColumn("movement", movement(zero_if_null("net_debit")))
        .withColumn(
            "balance", F.sum(F.coalesce("opening", "movement")).over(running_window)
        )
        .filter("step > 0")
        .select(
            "account_rk",
            F.col("on_date").alias("valid_from"),
            "valid_to",
            *_VERSION_COLUMNS,
            F.when(has_valid_type(), F.col("balance")).cast(MONEY).alias("balance_out"),
            "movement",
            *(
                name
                for name in turnover.columns
                if name not in ("account_rk", "on_date")
            ),
        )
    )


def repartition_by_account(
    ledger: Ledger, df: DataFrame, period: Period, amount_col: str
) -> DataFrame:
    """Repartition by account, sizing partitions for one row per account per day of `period`."""
    estimated_rows = ledger.accounts.count * len(period.days())
    return decode_amounts(
        repartition_by_row_count(
            encode_amounts(df, amount_col), "account_rk", estimated_rows
        ),
        amount_col,
    )


def compute_daily_balances(
    ledger: Ledger, spans_df: DataFrame, period: Period
) -> DataFrame:
    """Explode spans to one row per account and day, converted at that day's exchange rate."""
    return with_rouble_balance(
        ledger.lookup_during(period).with_rate(explode_span_days(spans_df))
    )


def compute_balances_as_of(
    ledger: Ledger,
    as_of_dates: Sequence[date],
    opening_date: date,
    turnover: DataFrame,
    also_sum: Sequence[str] = (),
) -> DataFrame:
    """Compute balances only for `as_of_dates`, a short ascending list after `opening_date`.

    Uses aggregation to avoid the sort in `carry_balances`. `turnover` must start after
    `opening_date` and include each day's `char_type`. Accounts with neither turnover nor a snapshot
    are omitted.

    The turnover columns in `also_sum` are summed over each interval between consecutive dates.
    """
    next_as_of_date = F.coalesce(
        *(F.when(F.col("on_date") <= day, day) for day in as_of_dates)
    )
    interval_totals_df = turnover.groupBy(
        "account_rk", next_as_of_date.alias("due")
    ).agg(
        F.sum(movement(F.col("net_debit"))).alias("change"),
        *(F.sum(name).alias(name) for name in also_sum),
    )
    opening_df = ledger.snapshot_on(opening_date).selectExpr(
        "account_rk", "on_date AS due", "balance_out AS change"
    )
    totals_df = (
        union_all([opening_df, interval_totals_df])
        .repartition("account_rk")
        .withColumn("on_date", explode_days(as_of_dates))
        .filter("due <= on_date")
        .groupBy("account_rk", "on_date")
        .agg(
            zero_if_null(F.sum("change")).alias("balance"),
            *(
                F.expr(f"sum({name}) FILTER (WHERE due = on_date) AS {name}")
                for name in also_sum
            ),
        )
    )
    balance = F.when(has_valid_type(), F.col("balance")).cast(MONEY)
    balances_df = (
        ledger.lookup_on(as_of_dates)
        .with_account_rate(totals_df)
        .withColumn("balance_out", balance)
    )
    return with_rouble_balance(balances_df).select(*BALANCES.columns, *also_sum)


def with_rouble_balance(balances_df: DataFrame) -> DataFrame:
    """Convert the full balance, not just the day's movement, to roubles at the row's `rate`."""
    return balances_df.withColumn("balance_out_rub", to_roubles("balance_out"))

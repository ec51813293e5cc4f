"""Legacy mart calculations, with bugs preserved for reconciliation with an existing warehouse.

The legacy method differs from the default in ways that affect the results:

- a single daily exchange rate is applied to all accounts, including rouble accounts;
- balances start from the previous day's source snapshot and are never carried forward;
- accounts have no balance on days without postings;
- overlapping rate, account or ledger account versions produce duplicate rows;
- Form 101 joins fan out across opening, turnover and closing rows, which inflates the totals.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import movement
from ledgerloom.functions.money import (
    zero_if_null,
    rate_or_one,
    multiply_by_count,
    total,
)
from ledgerloom.ledger import Ledger
from ledgerloom.marts.balances import with_rouble_balance
from ledgerloom.marts.form101 import assign_lines, aggregate_form_lines
from ledgerloom.marts.turnover import compute_native_turnover, with_rouble_turnover
from ledgerloom.periods import Period, explode_periods
from ledgerloom.schema import MONEY


def get_opening_balances(ledger: Ledger, snapshot_date: date) -> DataFrame:
    """Return the snapshot, repeating each row for every rate valid for its currency that day."""
    rates_df = ledger.rates.covering(Period.day(snapshot_date)).select(
        "currency_rk", "reduced_cource"
    )
    joined_df = ledger.snapshot_on(snapshot_date).join(rates_df, "currency_rk", "left")
    return with_rouble_balance(
        joined_df.withColumn("rate", rate_or_one("reduced_cource"))
    )


def daily_turnover(ledger: Ledger, period: Period) -> DataFrame:
    """Compute daily turnover, converting all accounts at the same daily exchange rate."""
    turnover_df = compute_native_turnover(ledger.postings, period)
    return with_rouble_turnover(_with_shared_rate(ledger, turnover_df, period))


def compute_daily_balances(ledger: Ledger, period: Period) -> DataFrame:
    """Add each day's movement to the previous day's snapshot, one row per valid account version."""
    previous_df = ledger.snapshots.filter(
        Period(period.eve, period.end).contains("on_date")
    ).select(
        F.date_add("on_date", 1).alias("on_date"),
        "account_rk",
        F.col("balance_out").alias("previous"),
    )
    balances_df = (
        compute_native_turnover(ledger.postings, period)
        .join(previous_df, ["on_date", "account_rk"], "left")
        .join(ledger.accounts.covering(period), "account_rk")
        .filter("on_date BETWEEN data_actual_date AND data_actual_end_date")
        .withColumn(
            "balance_out",
            (zero_if_null("previous") + movement(F.col("net_debit"))).cast(MONEY),
        )
    )
    return with_rouble_balance(_with_shared_rate(ledger, balances_df, period))


def form101(ledger: Ledger, period: Period) -> DataFrame:
    """Compute the legacy Form 101 without materialising its join fan-out.

    The legacy joins pair each opening row of an account with each of its turnover rows and with the
    closing rows of *all* accounts. Weighting each amount by the product of the other two row counts
    gives the same totals in linear rather than quadratic time.
    """
    closing_df = compute_daily_balances(ledger, Period.day(period.end))
    closing_count, closing_sum = closing_df.agg(
        F.count("*"), total("balance_out_rub")
    ).first()
    opening_df = (
        get_opening_balances(ledger, period.eve)
        .groupBy("account_rk")
        .agg(
            F.count("*").alias("opening_rows"),
            F.sum("balance_out_rub").alias("opening"),
        )
    )
    turnover_df = (
        daily_turnover(ledger, period)
        .groupBy("account_rk")
        .agg(
            F.count("*").alias("turnover_rows"),
            F.sum("debet_amount_rub").alias("debits"),
            F.sum("credit_amount_rub").alias("credits"),
        )
    )

    opening_fanout = F.coalesce("opening_rows", F.lit(1))
    turnover_fanout = F.coalesce("turnover_rows", F.lit(1))
    # Only accounts with an opening row join to the closing rows.
    closing_fanout = F.when(F.col("opening_rows") > 0, max(closing_count, 1)).otherwise(
        1
    )
    weighted_measures = {
        "balance_in": multiply_by_count(
            F.col("opening"), turnover_fanout * closing_fanout
        ),
        "turn_deb": multiply_by_count(F.col("debits"), opening_fanout * closing_fanout),
        "turn_cre": multiply_by_count(
            F.col("credits"), opening_fanout * closing_fanout
        ),
        "balance_out": multiply_by_count(
            F.lit(closing_sum), F.col("opening_rows") * turnover_fanout
        ),
    }
    account_versions_df = ledger.accounts.rows.select("*", explode_periods([period]))
    chart_versions_df = ledger.chart.rows.select("*", explode_periods([period]))
    accounts_df = (
        assign_lines(account_versions_df, chart_versions_df)
        .join(opening_df, "account_rk", "left")
        .join(turnover_df, "account_rk", "left")
        .withColumns(weighted_measures)
    )
    return aggregate_form_lines(accounts_df)


def _with_shared_rate(ledger: Ledger, df: DataFrame, period: Period) -> DataFrame:
    """Add one `rate` per day, taken from the lowest currency key and ignoring open-ended rates."""
    first_rate = F.min_by("reduced_cource", F.struct("currency_rk", "data_actual_date"))
    rates_df = (
        ledger.rates.each_covered_day(period)
        .filter("data_actual_end_date IS NOT NULL")
        .groupBy("on_date")
        .agg(first_rate.alias("reduced_cource"))
    )
    return df.join(rates_df, "on_date", "left").withColumn(
        "rate", rate_or_one("reduced_cource")
    )

"""Form 101, the trial balance by ledger account: opening, debit, credit and closing rouble amounts.

The form is aggregated from *facts*: rows with `on_date`, `account_rk` and either rouble turnover
(`debet_amount_rub`, `credit_amount_rub`), a closing balance (`balance_out_rub`) or both. Facts are
read from the persisted marts, or computed directly from the sources when only the form is needed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import (
    is_rouble,
    ledger_number,
    ledger_prefix,
    sum_by_currency_class,
)
from ledgerloom.ledger import Ledger
from ledgerloom.marts.balances import compute_balances_as_of, get_opening_balances
from ledgerloom.marts.turnover import daily_turnover
from ledgerloom.operators.union import union_all
from ledgerloom.periods import PERIOD_COLUMNS, ONE_DAY, Period, explode_periods
from ledgerloom.tables import BALANCES, FORM_LINE, FORM_MEASURES


def form101(
    ledger: Ledger, periods: Sequence[Period], facts_df: DataFrame
) -> DataFrame:
    """Compute Form 101 for each period in one pass over the facts. `periods` must be distinct."""
    return aggregate_form_lines(compute_account_measures(ledger, periods, facts_df))


def form101_from_sources(
    ledger: Ledger, opening_date: date, periods: Sequence[Period]
) -> DataFrame:
    """Compute Form 101 without persisted marts by rolling the `opening_date` snapshot forward."""
    return form101(ledger, periods, facts_from_sources(ledger, opening_date, periods))


def facts_from_marts(
    turnover_df: DataFrame, balances_df: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Filter the turnover and balance marts to the dates needed for `periods` and union them."""
    date_range = Period(min(p.start for p in periods), max(p.end for p in periods))
    boundary_balances_df = balances_df.filter(
        F.col("on_date").isin(_get_boundary_dates(periods))
    )
    return union_all(
        [turnover_df.filter(date_range.contains("on_date")), boundary_balances_df]
    )


def facts_from_sources(
    ledger: Ledger, opening_date: date, periods: Sequence[Period]
) -> DataFrame:
    """Build one fact per account and period boundary date in a single scan of the postings.

    Each fact contains that date's balance and the total turnover since the previous boundary date.
    """
    boundary_dates = [day for day in _get_boundary_dates(periods) if day > opening_date]
    turnover_df = daily_turnover(
        ledger, Period(opening_date + ONE_DAY, boundary_dates[-1])
    )
    rouble_cols = ["debet_amount_rub", "credit_amount_rub"]
    boundary_facts_df = compute_balances_as_of(
        ledger, boundary_dates, opening_date, turnover_df, also_sum=rouble_cols
    )
    return union_all(
        [
            get_opening_balances(ledger, opening_date).select(*BALANCES.columns),
            boundary_facts_df,
        ]
    )


def compute_account_measures(
    ledger: Ledger, periods: Sequence[Period], facts_df: DataFrame
) -> DataFrame:
    """Return the form line and four measures per period and account.

    Measures are null for accounts without facts. Facts are aggregated to one row per period and
    account before the join to avoid fan-out.
    """
    measures_df = (
        facts_df.select("*", explode_periods(periods))
        .filter("on_date BETWEEN date_sub(from_date, 1) AND to_date")
        .groupBy(*PERIOD_COLUMNS, "account_rk")
        .agg(
            F.expr(
                "sum(balance_out_rub) FILTER (WHERE on_date < from_date) AS balance_in"
            ),
            F.expr(
                "sum(debet_amount_rub) FILTER (WHERE on_date >= from_date) AS turn_deb"
            ),
            F.expr(
                "sum(credit_amount_rub) FILTER (WHERE on_date >= from_date) AS turn_cre"
            ),
            F.expr(
                "sum(balance_out_rub) FILTER (WHERE on_date = to_date) AS balance_out"
            ),
        )
    )
    # Use a sort-merge join: both sides scale with the number of accounts and are already
    # partitioned by the join keys.
    lines_df = get_account_lines(ledger, periods)
    return lines_df.join(
        measures_df.hint("merge"), [*PERIOD_COLUMNS, "account_rk"], "left"
    )


def get_account_lines(ledger: Ledger, periods: Sequence[Period]) -> DataFrame:
    """Map each account valid during a period to a form line, by its latest version in that period."""
    return assign_lines(
        ledger.accounts.latest_during(periods), ledger.chart.latest_during(periods)
    )


def assign_lines(accounts_df: DataFrame, chart_df: DataFrame) -> DataFrame:
    """Join accounts to the chart of accounts on period and prefix. Unmatched rows get a null line."""
    chart_lines_df = chart_df.select(*PERIOD_COLUMNS, "chapter", ledger_number())
    return (
        accounts_df.withColumn("prefix", ledger_prefix())
        .join(
            chart_lines_df.withColumn("prefix", F.col("ledger_account")),
            [*PERIOD_COLUMNS, "prefix"],
            "left",
        )
        .select(
            *PERIOD_COLUMNS,
            "chapter",
            "ledger_account",
            F.col("char_type").alias("characteristic"),
            "account_rk",
            is_rouble().alias("is_rouble"),
        )
    )


def aggregate_form_lines(account_measures_df: DataFrame) -> DataFrame:
    """Aggregate the four account-level measures into one row per period and form line."""
    agg_exprs = sum_by_currency_class(FORM_MEASURES, F.col("is_rouble"))
    return account_measures_df.groupBy(*PERIOD_COLUMNS, *FORM_LINE).agg(*agg_exprs)


def _get_boundary_dates(periods: Sequence[Period]) -> list[date]:
    return sorted({day for period in periods for day in (period.eve, period.end)})

"""Populate the marts. Each job computes its date range in one batch and overwrites only that."""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import has_valid_type, net_debit
from ledgerloom.ledger import Ledger
from ledgerloom.marts.balances import (
    carry_balances,
    compute_daily_balances,
    get_opening_balances,
)
from ledgerloom.marts.form101 import facts_from_marts, form101
from ledgerloom.marts.turnover import daily_turnover
from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.periods import ONE_DAY, Period, collect_distinct_days
from ledgerloom.plans.audit import audit_attempt
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import ACCOUNTS, BALANCES, FORM, POSTINGS, TURNOVER


class MissingUpstreamError(RuntimeError):
    """Raised when a job runs before an upstream job it depends on."""


def seed_balances(warehouse: Warehouse, ledger: Ledger, day: date) -> None:
    """Initialize the balance mart from the source system's snapshot for `day`."""
    with audit_attempt(warehouse, BALANCES.full_name):
        warehouse.replace_days(BALANCES, get_opening_balances(ledger, day), [day])


def fill_turnover(
    warehouse: Warehouse, ledger: Ledger, period: Period | None = None
) -> None:
    """Recompute turnover for `period` (default: the whole mart), clearing days without postings."""
    with audit_attempt(warehouse, TURNOVER.full_name):
        days = warehouse.days(TURNOVER) if period is None else period.days()
        turnover_df = daily_turnover(ledger, period, dealt=True)
        warehouse.replace_days(TURNOVER, turnover_df, days, dealt=True)


def recompute_turnover_days(
    warehouse: Warehouse, ledger: Ledger, days: Iterable[date]
) -> None:
    """Recompute turnover for one or more individual days, reading only their postings."""
    days = sorted(days)
    with audit_attempt(warehouse, TURNOVER.full_name):
        postings_df = ledger.postings.filter(F.col("oper_date").isin(days))
        period = Period(days[0], days[-1])
        turnover_df = daily_turnover(
            ledger.replacing(POSTINGS, postings_df), period, dealt=True
        )
        warehouse.replace_days(TURNOVER, turnover_df, days, dealt=True)


def fill_balances(warehouse: Warehouse, ledger: Ledger, period: Period) -> None:
    """Recompute balances for `period`. The seed and the period's turnover must already be stored.

    Splitting a period into consecutive runs gives the same result, so the daily run is this job
    with a one-day period.
    """
    with audit_attempt(warehouse, BALANCES.full_name):
        balances_df = compute_expected_balances(warehouse, ledger, period)
        warehouse.replace_days(BALANCES, balances_df, period.days(), dealt=True)


def compute_expected_balances(
    warehouse: Warehouse, ledger: Ledger, period: Period
) -> DataFrame:
    """Compute balances for `period` from the stored prior balances and the period's turnover."""
    _require_earlier_balances(warehouse, ledger, period)
    _require_turnover(warehouse, ledger, period.days())
    opening_df = read_latest_balances(warehouse, ledger, period)
    intervals_df = carry_balances(
        ledger, period, opening_df, read_net_debits(warehouse)
    )
    return compute_daily_balances(ledger, intervals_df, period)


def read_net_debits(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(TURNOVER).select(
        *TURNOVER.key, net_debit().alias("net_debit")
    )


def read_latest_balances(
    warehouse: Warehouse, ledger: Ledger, period: Period
) -> DataFrame:
    """Return the latest non-null `balance_out` before `period` for each account open during it.

    For most accounts this is on the last stored day. A new account can only have it in the seed,
    and a reopened account on the day its version history shows it closed, so no other days are read.
    """
    prior_days = [day for day in warehouse.days(BALANCES) if day < period.start]
    balances_df = warehouse.read(BALANCES).filter("balance_out IS NOT NULL")
    candidates_df = balances_df.filter(
        F.col("on_date") == max(prior_days, default=period.eve)
    )
    if len(prior_days) > 1:
        accounts_df = (
            ledger.accounts.covering(period)
            .filter(has_valid_type())
            .select("account_rk")
        )
        missing_accounts = StagedFrame(
            accounts_df.join(candidates_df, "account_rk", "left_anti")
        )
        if missing_accounts.count:
            missing_keys_df = broadcast_if_small(
                missing_accounts.rows, missing_accounts.count
            )
            versions_df = ledger.accounts.rows.join(
                missing_keys_df, "account_rk", "left_semi"
            )
            days = _find_latest_balance_days(
                ledger.replacing(ACCOUNTS, versions_df), prior_days
            )
            history_df = balances_df.filter(F.col("on_date").isin(days))
            candidates_df = candidates_df.unionByName(
                history_df.join(missing_keys_df, "account_rk", "left_semi")
            )
    latest_balance = F.max_by("balance_out", "on_date").alias("balance_out")
    return candidates_df.groupBy("account_rk").agg(latest_balance)


def _find_latest_balance_days(
    ledger: Ledger, stored_days: Sequence[date]
) -> list[date]:
    """Return the days to scan for the latest balances of accounts missing on the last stored day."""
    stored_period = Period(stored_days[0], stored_days[-1])
    next_change_date = F.lead("on_date").over(
        Window.partitionBy("account_rk").orderBy("on_date")
    )
    intervals_df = (
        ledger.lookup_during(stored_period)
        .accounts.changes(stored_period)
        .withColumn(
            "until",
            F.coalesce(F.date_sub(next_change_date, 1), F.lit(stored_period.end)),
        )
        .filter(has_valid_type() & F.expr("on_date <= until"))
    )
    end_dates = collect_distinct_days(intervals_df, "until")
    if stored_period.end in end_dates:
        # An account is open on the last stored day but has no balance, so its versions changed
        # after that run and cannot be used for pruning. Scan all earlier days.
        return list(stored_days[:-1])
    return sorted(
        {
            stored_days[0],
            *(stored_days[bisect_right(stored_days, end) - 1] for end in end_dates),
        }
    )


def fill_form101(
    warehouse: Warehouse,
    ledger: Ledger,
    report_dates: Iterable[date],
    facts_df: DataFrame | None = None,
) -> None:
    """Write Form 101 for the month before each report date, overwriting exactly matching periods.

    Facts are read from the stored marts unless source-derived `facts_df` is provided.
    """
    periods = [Period.reported_on(day) for day in sorted(set(report_dates))]
    with audit_attempt(warehouse, FORM.full_name):
        if facts_df is None:
            facts_df = read_form_facts(warehouse, ledger, periods)
        warehouse.replace_periods(FORM, form101(ledger, periods, facts_df), periods)


def read_form_facts(
    warehouse: Warehouse, ledger: Ledger, periods: Sequence[Period]
) -> DataFrame:
    """Read Form 101 facts for `periods` from the marts. Only days with no data may be missing."""
    _require_turnover(
        warehouse, ledger, (day for period in periods for day in period.days())
    )
    stored_days = warehouse.days(BALANCES)
    for period in periods:
        _require_earlier_balances(warehouse, ledger, period)
        has_prior_balances = any(day < period.eve for day in stored_days)
        for day in (period.eve, period.end) if has_prior_balances else (period.end,):
            if (
                day not in stored_days
                and not ledger.accounts.covering(Period.day(day)).isEmpty()
            ):
                raise MissingUpstreamError(f"compute the balances of {day} first")
    return facts_from_marts(warehouse.read(TURNOVER), warehouse.read(BALANCES), periods)


def _require_earlier_balances(
    warehouse: Warehouse, ledger: Ledger, period: Period
) -> None:
    """Raise unless balances are stored up to the start of `period`, ignoring days without postings."""
    last_stored_day = max(
        (day for day in warehouse.days(BALANCES) if day < period.start), default=None
    )
    if last_stored_day is None:
        if not ledger.snapshot_on(period.eve).isEmpty():
            raise MissingUpstreamError(f"seed the balances of {period.eve} first")
    elif last_stored_day < period.eve:
        _require_no_postings(
            ledger, Period(last_stored_day + ONE_DAY, period.eve).days(), "balances"
        )


def _require_turnover(
    warehouse: Warehouse, ledger: Ledger, days: Iterable[date]
) -> None:
    if missing_days := set(days) - set(warehouse.days(TURNOVER)):
        _require_no_postings(ledger, missing_days, "turnover")


def _require_no_postings(ledger: Ledger, days: Iterable[date], mart_name: str) -> None:
    if posting_days := collect_distinct_days(
        ledger.postings.filter(F.col("oper_date").isin(*days)), "oper_date"
    ):
        raise MissingUpstreamError(
            f"compute the {mart_name} of {posting_days[0]} to {posting_days[-1]} first"
        )

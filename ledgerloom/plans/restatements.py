"""Restate closed days after their inputs change and report the resulting differences."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.bookkeeping import movement
from ledgerloom.functions.money import difference, zero_if_null, total
from ledgerloom.ledger import Ledger
from ledgerloom.marts.balances import (
    repartition_by_account,
    carry_balances,
    compute_daily_balances,
    get_opening_balances,
)
from ledgerloom.marts.form101 import form101
from ledgerloom.marts.form_differences import find_changed_lines
from ledgerloom.marts.turnover import (
    daily_turnover,
    compute_native_turnover,
    with_rouble_turnover,
)
from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.operators.upsert import upsert_rows
from ledgerloom.periods import ONE_DAY, Period, collect_distinct_days, explode_days
from ledgerloom.plans.audit import audit_attempt
from ledgerloom.plans.loads import upsert_lines, validate_delivery, store
from ledgerloom.plans.marts import (
    compute_expected_balances,
    read_latest_balances,
    recompute_turnover_days,
    read_form_facts,
    read_net_debits,
)
from ledgerloom.schema import BIGINT, DATE, MONEY
from ledgerloom.sources.deliveries import Delivery
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import BALANCES, FORM, RATES, TURNOVER

BALANCE_CHANGES = (
    StructType()
    .add("on_date", DATE)
    .add("account_rk", BIGINT)
    .add("balance_before", MONEY)
    .add("balance_after", MONEY)
    .add("balance_after_rub", MONEY)
)

# Sample about one in this many accounts before running a full comparison.
_ACCOUNT_SAMPLE_SIZE = 32


@dataclass(frozen=True)
class RefreshResult:
    """The days rewritten in each mart and the form lines changed by a refresh."""

    turnover_days: list[date]
    balance_days: list[date]
    form_changes: DataFrame


def refresh(warehouse: Warehouse, ledger: Ledger, period: Period) -> RefreshResult:
    """Update the marts to match a fresh close after any input changes within `period`.

    Loads do not report their changes, so each step compares stored rows with expected rows. This
    covers the turnover for `period`, the opening balances if they are dated the day before it, and
    all later balances and forms. Only data that differs is rewritten, and an interrupted run can
    be completed by rerunning it.
    """
    if turnover_days := _find_differing_days(
        partial(find_stale_days, warehouse, ledger, period), period
    ):
        recompute_turnover_days(warehouse, ledger, turnover_days)
    balance_days = _refresh_balances(warehouse, ledger, period.start)
    return RefreshResult(
        turnover_days, balance_days, restate_forms(warehouse, ledger, period.start)
    )


def _refresh_balances(warehouse: Warehouse, ledger: Ledger, since: date) -> list[date]:
    stored_days = warehouse.days(BALANCES)
    rewritten_days = []
    if not stored_days:
        return rewritten_days
    known_days = [
        *stored_days,
        *(
            day
            for form_period in warehouse.periods(FORM)
            for day in (form_period.eve, form_period.end)
        ),
    ]
    opening_day = min(known_days)
    last_day = max(known_days)
    since = max(since, opening_day + ONE_DAY)
    with audit_attempt(warehouse, BALANCES.full_name):
        if since == opening_day + ONE_DAY:
            opening_df = get_opening_balances(ledger, opening_day)
            rewritten_days += _replace_stale_balances(
                warehouse, opening_df, Period.day(opening_day)
            )
        if since <= last_day:
            expected_df = compute_expected_balances(
                warehouse, ledger, period := Period(since, last_day)
            )
            rewritten_days += _replace_stale_balances(
                warehouse, expected_df, period, dealt=True
            )
    return rewritten_days


def _replace_stale_balances(
    warehouse: Warehouse, expected_df: DataFrame, period: Period, dealt: bool = False
) -> list[date]:
    """Overwrite and return the days whose stored balances differ from `expected_df`.

    Days are compared by XOR checksum, where identical rows cancel, to avoid shuffling daily rows.
    """
    stored_df = warehouse.read(BALANCES).filter(period.contains("on_date"))

    def find_checksum_mismatches(predicate: Column) -> DataFrame:
        return (
            stored_df.union(expected_df.select(*BALANCES.columns))
            .filter(predicate)
            .groupBy("on_date")
            .agg(F.bit_xor(F.xxhash64(*BALANCES.columns)).alias("difference"))
            .filter("difference != 0")
        )

    if stale_days := _find_differing_days(find_checksum_mismatches, period):
        warehouse.replace_days(
            BALANCES,
            expected_df.filter(F.col("on_date").isin(stale_days)),
            stale_days,
            dealt,
        )
    return stale_days


def _find_differing_days(
    find_differences: Callable[[Column], DataFrame], period: Period
) -> list[date]:
    """Return the days in `period` on which `find_differences` reports a mismatch.

    `find_differences` takes a predicate selecting the rows to compare. One mismatched account is
    enough to flag a day, so a sample of accounts is checked first and the full comparison runs
    only on the remaining days.
    """
    days, differing_days = period.days(), []
    if len(days) > 1:
        differing_days = collect_distinct_days(
            find_differences(F.xxhash64("account_rk") % _ACCOUNT_SAMPLE_SIZE == 0),
            "on_date",
        )
    if remaining_days := sorted(set(days) - set(differing_days)):
        differing_days += collect_distinct_days(
            find_differences(F.col("on_date").isin(remaining_days)), "on_date"
        )
    return sorted(differing_days)


def restate_late_postings(
    warehouse: Warehouse, ledger: Ledger, late_postings_df: DataFrame, period: Period
) -> DataFrame:
    """Update the marts for late-arriving postings in `period` that are already in `ledger`.

    Returns the changed balances, as `restate_days` does.
    """
    days = collect_distinct_days(
        late_postings_df.filter(period.contains("oper_date")), "oper_date"
    )
    return restate_days(warehouse, ledger, days)


def find_stale_days(
    warehouse: Warehouse, ledger: Ledger, period: Period, among: Column | None = None
) -> DataFrame:
    """Return the days in `period` whose stored turnover no longer matches `ledger`.

    `accounts` counts each day's missing, extra or mismatched rows. `credit_rub_diff` and
    `debet_rub_diff` are the amounts that recomputing the day would add to its totals.

    Args:
        among: Optional predicate on `on_date` and `account_rk` that limits the rows compared.
    """

    def pack_measures(turnover_df: DataFrame, alias: str) -> DataFrame:
        if among is not None:
            turnover_df = turnover_df.filter(among)
        return turnover_df.select(
            *TURNOVER.key, F.struct(*TURNOVER.value_columns).alias(alias)
        )

    def sum_rub_diff(side: str) -> Column:
        diff = zero_if_null(f"due.{side}_amount_rub") - zero_if_null(
            f"stored.{side}_amount_rub"
        )
        return total(diff).alias(f"{side}_rub_diff")

    stored_df = pack_measures(
        warehouse.read(TURNOVER).filter(period.contains("on_date")), "stored"
    )
    return (
        stored_df.join(
            pack_measures(daily_turnover(ledger, period), "due"),
            list(TURNOVER.key),
            "full",
        )
        .filter("stored IS DISTINCT FROM due")
        .groupBy("on_date")
        .agg(
            F.count("*").alias("accounts"),
            sum_rub_diff("credit"),
            sum_rub_diff("debet"),
        )
    )


def restate_days(
    warehouse: Warehouse, ledger: Ledger, days: Sequence[date]
) -> DataFrame:
    """Recompute the turnover for `days` and all stored balances from the earliest of them onward.

    Returns the changed balances with their before and after values. Turnover is written last so
    that retrying an interrupted run detects the same changes.
    """
    changes_df = warehouse.spark.createDataFrame([], BALANCE_CHANGES)
    if not days:
        return changes_df
    if affected_days := [day for day in warehouse.days(BALANCES) if day >= min(days)]:
        changes_df = _restate_balances(
            warehouse, ledger, days, Period(affected_days[0], affected_days[-1])
        )
    recompute_turnover_days(warehouse, ledger, days)
    return changes_df


def _restate_balances(
    warehouse: Warehouse, ledger: Ledger, days: Sequence[date], period: Period
) -> DataFrame:
    with audit_attempt(warehouse, BALANCES.full_name):
        spans_df = StagedFrame(
            _compute_restated_spans(warehouse, ledger, days, period), compression="zstd"
        ).rows
        restated_df = compute_daily_balances(
            ledger,
            repartition_by_account(ledger, spans_df, period, "balance_out"),
            period,
        )
        warehouse.replace_days(BALANCES, restated_df, period.days(), dealt=True)
    changes_df = compute_daily_balances(
        ledger, spans_df.filter("balance_out != balance_before"), period
    )
    column_mapping = {
        "balance_out": "balance_after",
        "balance_out_rub": "balance_after_rub",
    }
    return changes_df.withColumnsRenamed(column_mapping).select(*BALANCE_CHANGES.names)


def _compute_restated_spans(
    warehouse: Warehouse, ledger: Ledger, days: Sequence[date], period: Period
) -> DataFrame:
    """Compute balance spans using the current postings for `days`.

    `balance_before` holds the previously booked balance. Carrying both balances forward together
    avoids comparing two copies of the daily balances.
    """
    posted_df = compute_native_turnover(
        ledger.postings.filter(F.col("oper_date").isin(days))
    )
    booked_df = read_net_debits(warehouse).withColumnRenamed("net_debit", "booked")
    restated_net_debit = F.when(
        F.col("on_date").isin(days), F.col("net_debit")
    ).otherwise(F.col("booked"))
    turnover_df = (
        booked_df.filter(period.contains("on_date"))
        .join(posted_df, list(TURNOVER.key), "full")
        .select(
            *TURNOVER.key,
            restated_net_debit.alias("net_debit"),
            (zero_if_null(restated_net_debit) - zero_if_null("booked")).alias(
                "unbooked"
            ),
        )
    )
    opening_df = read_latest_balances(warehouse, ledger, period)
    account_window = Window.partitionBy("account_rk").orderBy("valid_from")
    cumulative_adjustment = F.sum(movement(zero_if_null("unbooked"))).over(
        account_window
    )
    return carry_balances(ledger, period, opening_df, turnover_df).select(
        "account_rk",
        "valid_from",
        "valid_to",
        "currency_rk",
        "balance_out",
        difference(F.col("balance_out"), cumulative_adjustment)
        .cast(MONEY)
        .alias("balance_before"),
    )


def restate_forms(warehouse: Warehouse, ledger: Ledger, since: date) -> DataFrame:
    """Recompute the stored forms that end on or after `since` from the restated marts.

    Returns the changed lines with the difference in each amount, as needed for an amended filing.
    """
    periods = [period for period in warehouse.periods(FORM) if period.end >= since]
    filed_df = warehouse.read(FORM).filter(F.col("to_date") >= since)
    if not periods:
        return find_changed_lines(filed_df, filed_df)
    with audit_attempt(warehouse, FORM.full_name):
        facts = read_form_facts(warehouse, ledger, periods)
        with StagedFrame(form101(ledger, periods, facts)) as staged_forms:
            staged_changes = StagedFrame(
                find_changed_lines(filed_df, staged_forms.rows),
                ends=F.collect_set("to_date"),
            )
            if end_dates := staged_changes.metrics["ends"]:
                restated_df = staged_forms.rows.filter(F.col("to_date").isin(end_dates))
                warehouse.replace_periods(
                    FORM, restated_df, (p for p in periods if p.end in end_dates)
                )
    return staged_changes.rows


def restate_rates(
    warehouse: Warehouse, ledger: Ledger, corrections: Delivery
) -> DataFrame:
    """Load corrected rates and revalue the stored turnover, balances and forms that they affect.

    Returns the turnover whose rouble amounts changed, with the rates and amounts before and after.
    Rates are written last so that retrying an interrupted run finds the same days to revalue.
    """
    with validate_delivery(warehouse, corrections) as validated:
        stored_rates_df = warehouse.read(RATES)
        balance_days = warehouse.days(BALANCES)
        corrected_ledger = ledger.replacing(
            RATES, upsert_lines(RATES, stored_rates_df, validated.lines)
        )
        days = sorted({*warehouse.days(TURNOVER), *balance_days})
        changed_rates_df = _find_changed_rates(
            ledger.replacing(RATES, stored_rates_df), corrected_ledger, days
        )
        changes_df = _revalue_turnover(warehouse, ledger, changed_rates_df)
        if balance_days and (
            changed_days := collect_distinct_days(changed_rates_df, "on_date")
        ):
            _refresh_balances(warehouse, corrected_ledger, changed_days[0])
            restate_forms(warehouse, corrected_ledger, changed_days[0])
        store(warehouse, validated)
    return changes_df.selectExpr(
        "on_date",
        "account_rk",
        "rate_before",
        "rate AS rate_after",
        "credit_rub_before",
        "credit_amount_rub AS credit_rub_after",
        "debet_rub_before",
        "debet_amount_rub AS debet_rub_after",
    )


def _find_changed_rates(
    old_ledger: Ledger, new_ledger: Ledger, days: list[date]
) -> DataFrame:
    """Return the currency-date pairs in `days` whose applied `rate` differs from `rate_before`."""
    currency_days_df = (
        new_ledger.rates.rows.select("currency_rk")
        .distinct()
        .withColumn("on_date", explode_days(days))
    )
    old_rates_df = (
        old_ledger.lookup_on(days)
        .with_rate(currency_days_df)
        .selectExpr(*currency_days_df.columns, "rate AS rate_before")
    )
    return (
        new_ledger.lookup_on(days).with_rate(old_rates_df).filter("rate != rate_before")
    )


def _revalue_turnover(
    warehouse: Warehouse, ledger: Ledger, changed_rates_df: DataFrame
) -> DataFrame:
    with (
        audit_attempt(warehouse, TURNOVER.full_name),
        StagedFrame(changed_rates_df, days=F.collect_set("on_date")) as staged_rates,
    ):
        days = staged_rates.metrics["days"]
        stored_df = warehouse.read(TURNOVER).filter(F.col("on_date").isin(days))
        flagged_df = ledger.sift_by_currency(stored_df, staged_rates.rows, "account_rk")
        with_rates_df = (
            ledger.lookup_on(days)
            .with_account(flagged_df.filter("may_match").drop("may_match"))
            .join(
                broadcast_if_small(staged_rates.rows, staged_rates.count),
                ["currency_rk", "on_date"],
            )
            .withColumnsRenamed(
                {
                    "credit_amount_rub": "credit_rub_before",
                    "debet_amount_rub": "debet_rub_before",
                }
            )
        )
        changes_df = StagedFrame(
            with_rouble_turnover(with_rates_df).filter(
                "credit_amount_rub != credit_rub_before OR debet_amount_rub != debet_rub_before"
            )
        ).rows
        warehouse.merge(TURNOVER, changes_df, partial(upsert_rows, key=TURNOVER.key))
    return changes_df

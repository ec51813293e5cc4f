"""Tests for data mart calculations, using ledgers small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from ledgerloom import Period
from ledgerloom.marts import as_written
from ledgerloom.marts.balances import (
    compute_balance_spans,
    compute_daily_balances,
    get_opening_balances,
)
from ledgerloom.marts.form101 import form101_from_sources
from ledgerloom.marts.form_differences import find_changed_lines
from ledgerloom.marts.turnover import daily_turnover
from ledgerloom.tables import BALANCES, FORM, TURNOVER
from tests.support import worked_example
from tests.support.compare import assert_same_rows
from tests.support.frames import make_dataframe, make_ledger, to_typed_rows

JANUARY = Period(date(2018, 1, 1), date(2018, 1, 31))


@pytest.fixture
def example(spark):
    return make_ledger(spark, **worked_example.TABLES)


def test_opening_balances_use_per_row_exchange_rate(example):
    opening_df = get_opening_balances(example, JANUARY.eve).select(
        "account_rk", "balance_out_rub"
    )
    assert_same_rows(opening_df, [(1, 1000), (2, 500), (3, 500)])


def test_turnover_is_null_for_side_without_postings(example):
    expected = [
        ("2018-01-01", 1, None, None, 100, 100),
        ("2018-01-01", 3, 100, 100, None, None),
        ("2018-01-02", 1, 120, 120, None, None),
        ("2018-01-02", 2, None, None, 2, 120),
        ("2018-01-31", 1, 30, 30, None, None),
        ("2018-01-31", 3, 7, 7, 30, 30),
        ("2018-01-31", 4, None, None, 7, 7),
    ]
    turnover_df = daily_turnover(example, JANUARY).select(*TURNOVER.columns)
    assert_same_rows(turnover_df, to_typed_rows(TURNOVER, expected))


def test_balances_carry_forward_on_days_without_postings(example):
    daily_df = compute_daily_balances(
        example, compute_balance_spans(example, JANUARY), JANUARY
    )
    assert daily_df.count() == 4 * 31
    closing_df = daily_df.filter("on_date = '2018-01-31'").select(*BALANCES.columns[1:])
    assert_same_rows(
        closing_df, [(1, 950, 950), (2, 12, 720), (3, 577, 577), (4, 7, 7)]
    )


def test_form101_matches_worked_example(example):
    form_df = form101_from_sources(example, JANUARY.eve, [JANUARY])
    assert_same_rows(form_df, to_typed_rows(FORM, worked_example.FORM))


def test_form101_as_written_matches_worked_example(example):
    form_df = as_written.form101(example, JANUARY)
    assert_same_rows(form_df, to_typed_rows(FORM, worked_example.FORM_AS_WRITTEN))


def test_form_diff_detects_updated_deleted_and_inserted_lines(spark):
    updated, unchanged, deleted = worked_example.FORM
    inserted = (*deleted[:4], "П", *[0] * 12)
    new_df = make_dataframe(
        spark, FORM, [(*updated[:-1], updated[-1] + 5), unchanged, inserted]
    )
    changes_df = find_changed_lines(
        make_dataframe(spark, FORM, worked_example.FORM), new_df
    )
    assert_same_rows(
        changes_df.select(
            "ledger_account", "characteristic", "presence", "balance_out_total"
        ),
        [
            ("30102", "А", "both", 5),
            (None, "А", "old_only", -7),
            (None, "П", "new_only", 0),
        ],
    )


def test_balances_exclude_postings_in_version_gaps_or_with_unknown_account_type(spark):
    ledger = make_ledger(
        spark,
        accounts=[
            ("2018-01-01", "2018-01-01", 1, "1", "А", 1, "643"),
            (
                "2018-01-03",
                "2018-01-03",
                1,
                "1",
                "\N{LATIN CAPITAL LETTER A}",
                1,
                "643",
            ),
            ("2018-01-04", "2018-01-05", 1, "1", "П", 1, "643"),
        ],
        postings=[(f"2018-01-0{day}", 9, 1, 0, 10**day) for day in (1, 2, 3, 4)],
    )
    daily_df = compute_daily_balances(
        ledger, compute_balance_spans(ledger, JANUARY), JANUARY
    )
    balances_df = daily_df.selectExpr("day(on_date)", "balance_out")
    assert_same_rows(balances_df, [(1, 10), (3, None), (4, -9990), (5, -9990)])


def test_postings_spanning_decades_join_to_effective_versions_and_rates(spark):
    years = range(1990, 2030)
    ledger = make_ledger(
        spark,
        accounts=[("2000-01-01", "9999-12-31", 1, "1", "А", 35, "840")],
        rates=[
            ("1995-01-01", None, 35, 2, None),
            ("2010-01-01", "2019-12-31", 35, 3, None),
        ],
        postings=[(date(year, 6, 1), 9, 1, 1, 1) for year in years],
    )
    turnover_df = daily_turnover(ledger).filter("account_rk = 1")
    rate_by_year = dict.fromkeys(years, 2)
    rate_by_year |= dict.fromkeys(range(1990, 2000), 1) | dict.fromkeys(
        range(2010, 2020), 3
    )
    assert_same_rows(
        turnover_df.selectExpr("year(on_date)", "debet_amount_rub"),
        rate_by_year.items(),
    )


def test_sums_have_no_floating_point_error(spark):
    postings = [("2018-01-01", 2, 1, None, amount) for amount in ("200000000.1", "0.2")]
    row = (
        daily_turnover(make_ledger(spark, postings=postings))
        .filter("account_rk = 1")
        .first()
    )
    assert row.debet_amount_rub == Decimal("200000000.3")


def test_turnover_raises_on_decimal_overflow(spark):
    ledger = make_ledger(spark, postings=[("2018-01-01", 2, 1, None, 9 * 10**14)] * 2)
    with pytest.raises(ArithmeticException):
        daily_turnover(ledger).collect()

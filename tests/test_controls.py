"""Tests for reconciliation checks, using small ledgers with known discrepancies."""

from ledgerloom.controls.balances import find_snapshot_breaks
from ledgerloom.controls.form import compute_balance_residuals
from ledgerloom.defaults import MONTH
from ledgerloom.reports.form_analysis import compute_account_detail
from ledgerloom.tables import CURRENCIES, DETAIL_TABLES
from tests.support import worked_example
from tests.support.compare import assert_same_rows
from tests.support.frames import make_ledger


def test_missing_posting_reports_one_break_regardless_of_later_snapshots(spark):
    reported_balances = [
        ("2018-01-05", 980),
        ("2018-01-08", None),
        ("2018-01-10", 985),
        ("2018-01-31", 955),
    ]
    snapshots = worked_example.SNAPSHOTS + [
        (day, 1, 34, amount) for day, amount in reported_balances
    ]
    ledger = make_ledger(spark, **worked_example.TABLES | {"snapshots": snapshots})
    (break_row,) = find_snapshot_breaks(ledger, MONTH).collect()
    assert (break_row.after_date.day, break_row.on_date.day, break_row.unexplained) == (
        5,
        10,
        5,
    )


def test_form_line_residual_equals_fx_revaluation(spark):
    detail_df = compute_account_detail(
        make_ledger(spark, **worked_example.TABLES), MONTH
    )
    residuals_df = compute_balance_residuals(detail_df).select(
        "ledger_account", "residual_rub", "residual_val"
    )
    # A 10 USD balance was held while the exchange rate rose by 10 RUB.
    assert_same_rows(residuals_df, [("30102", 0, 100), ("30109", 0, 0), (None, 0, 0)])

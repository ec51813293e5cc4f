"""Jobs that load the marts using the legacy logic. Run them against a separate warehouse."""

from collections.abc import Iterable
from datetime import date

from ledgerloom.ledger import Ledger
from ledgerloom.marts import as_written
from ledgerloom.periods import Period
from ledgerloom.plans.audit import audit_attempt
from ledgerloom.plans.form_files import export_form
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import BALANCES, FORM_AS_WRITTEN, TURNOVER


def close_month(
    warehouse: Warehouse, ledger: Ledger, report_date: date, export_folder: str
) -> str:
    """Load opening balances, both marts and Form 101, then export the form and return its path."""
    period = Period.reported_on(report_date)
    seed_balances(warehouse, ledger, period.eve)
    fill_turnover(warehouse, ledger, period)
    fill_balances(warehouse, ledger, period)
    fill_form101(warehouse, ledger, [report_date])
    return export_form(warehouse, export_folder, form=FORM_AS_WRITTEN)


def seed_balances(warehouse: Warehouse, ledger: Ledger, day: date) -> None:
    with audit_attempt(warehouse, BALANCES.full_name):
        warehouse.replace_days(
            BALANCES, as_written.get_opening_balances(ledger, day), [day]
        )


def fill_turnover(warehouse: Warehouse, ledger: Ledger, period: Period) -> None:
    with audit_attempt(warehouse, TURNOVER.full_name):
        warehouse.replace_days(
            TURNOVER, as_written.daily_turnover(ledger, period), period.days()
        )


def fill_balances(warehouse: Warehouse, ledger: Ledger, period: Period) -> None:
    with audit_attempt(warehouse, BALANCES.full_name):
        warehouse.replace_days(
            BALANCES, as_written.compute_daily_balances(ledger, period), period.days()
        )


def fill_form101(
    warehouse: Warehouse, ledger: Ledger, report_dates: Iterable[date]
) -> None:
    """Load the legacy Form 101 for each report date.

    Its inflated sums overflow the standard form's columns, so it uses a table with wider types.
    """
    with audit_attempt(warehouse, FORM_AS_WRITTEN.full_name):
        for period in map(Period.reported_on, report_dates):
            warehouse.replace_periods(
                FORM_AS_WRITTEN, as_written.form101(ledger, period), [period]
            )

"""Month-end close pipeline, from file ingestion to the Form 101 export.

Each stage is idempotent: it overwrites exactly what it computes and reads only what upstream stages
stored. An interrupted close can therefore be recovered by rerunning it. A failed stage stops the
pipeline.
"""

from collections.abc import Sequence
from datetime import date

from ledgerloom.ledger import Ledger
from ledgerloom.periods import Period
from ledgerloom.plans.form_files import export_form, import_form
from ledgerloom.plans.layers import create_layers
from ledgerloom.plans.loads import load_detail_layer
from ledgerloom.plans.marts import (
    fill_balances,
    fill_form101,
    fill_turnover,
    seed_balances,
)
from ledgerloom.sources.deliveries import Delivery
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import BALANCES


def close_month(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    report_date: date,
    export_folder: str,
) -> str:
    """Load deliveries, calculate and export the form, then import it into the copy table.

    Returns the export path. Rejected files are logged and do not fail the close.
    """
    create_layers(warehouse)
    load_detail_layer(warehouse, deliveries)
    calculate_month(warehouse, Ledger(warehouse.read), report_date)
    path = export_form(warehouse, export_folder)
    import_form(warehouse, path)
    return path


def calculate_month(
    warehouse: Warehouse, ledger: Ledger, report_date: date, days_per_step: int = 31
) -> None:
    """Populate the turnover and balance marts and Form 101 for the month before `report_date`.

    The warehouse's first month is seeded from the source snapshot; later ones continue from stored
    balances. Balances are written in batches of `days_per_step` days to limit job size.
    """
    period = Period.reported_on(report_date)
    if all(day >= period.eve for day in warehouse.days(BALANCES)):
        seed_balances(warehouse, ledger, period.eve)
    fill_turnover(warehouse, ledger, period)
    for batch_period in period.chunks(days_per_step):
        fill_balances(warehouse, ledger, batch_period)
    fill_form101(warehouse, ledger, [report_date])

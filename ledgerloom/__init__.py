"""A bank general ledger on Spark: ingestion, daily marts, Form 101 and related analytics."""

from ledgerloom.ledger import Ledger
from ledgerloom.periods import Period
from ledgerloom.sources.warehouse import Warehouse

__all__ = ["Ledger", "Period", "Warehouse"]

"""Warehouse ETL jobs. Each job is audited and idempotent."""

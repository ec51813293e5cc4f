"""Accounting and operational reports: reference data, statements, positions and totals."""

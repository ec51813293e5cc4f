"""Ledger graph analyses, where each posting is an edge from its debit to its credit account."""

"""Data quality checks for deliveries, master data, postings and balances.

Each check returns its findings as a DataFrame.
"""

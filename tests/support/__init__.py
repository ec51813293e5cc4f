"""Shared test helpers: small inputs, comparisons and brute-force reference implementations."""

"""Structured Streaming jobs that update tables incrementally as data arrives.

A ledger must never drop late data, so no job uses a watermark. State that grows with the number of
postings is kept in warehouse tables instead of Spark's state store, and micro-batch writes are
idempotent, so they can be safely replayed after a failure.
"""

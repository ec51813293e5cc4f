"""Column expressions for durations."""

from pyspark.sql import Column


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between TIMESTAMP_NTZ values, rounded to 2 places, ties away from zero."""
    return (end - start).cast("decimal(18,2)")

"""Non-overlapping date spans, `valid_from` to `valid_to`, as a compact form of one row per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def explode_span_days(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per day, with the date in `on_date`."""
    return spans.withColumn("on_date", F.explode(F.sequence("valid_from", "valid_to")))


def group_runs(
    spans: DataFrame, key: str, compare_cols: Sequence[str] = ()
) -> GroupedData:
    """Group each key's spans into contiguous runs with equal `compare_cols` (gaps and islands).

    Comparisons are null-safe. A key has at most one span per day, so the size of its window
    partition is bounded by the number of days.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    continues_run = (
        F.lag("valid_to").over(window).eqNullSafe(F.date_sub("valid_from", 1))
    )
    for name in compare_cols:
        continues_run &= F.lag(name).over(window).eqNullSafe(F.col(name))
    return (
        spans.withColumn("_starts_run", ~continues_run)
        .withColumn("_run", F.count_if("_starts_run").over(window))
        .groupBy(key, "_run", *compare_cols)
    )


def merge_runs(spans: DataFrame, key: str, compare_cols: Sequence[str]) -> DataFrame:
    """Merge each key's adjacent spans that have equal values in `compare_cols`."""
    return (
        group_runs(spans, key, compare_cols)
        .agg(
            F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
        .select(key, "valid_from", "valid_to", *compare_cols)
    )

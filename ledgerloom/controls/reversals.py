"""Match postings with their reversals, which have the debit and credit sides swapped."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.skew import get_shuffle_partitions

# Maps each posting column to its counterpart in the reversal.
MIRROR_COLUMN_MAP = {
    "credit_account_rk": "debet_account_rk",
    "debet_account_rk": "credit_account_rk",
    "credit_amount": "debet_amount",
    "debet_amount": "credit_amount",
}


def filter_reversible_postings(postings: DataFrame) -> DataFrame:
    """Return postings between two different accounts where both amounts are positive."""
    return postings.filter(
        "debet_account_rk != credit_account_rk AND debet_amount > 0 AND credit_amount > 0"
    )


def match_reversals(postings: DataFrame, pairs_per_task: int = 100_000) -> DataFrame:
    """Match the nth occurrence of a posting, by date, with the nth occurrence of its reversal.

    Returns the earlier posting of each pair (on a tie, the one debiting the lower account key), its
    `pair_no`, and the other posting's date as `reversal_date`. Extra occurrences stay unmatched.

    A posting can have very many duplicates, so occurrences are not numbered row by row. Instead,
    daily counts assign each day a range of sequence numbers. The ranges of the two directions are
    intersected and only then exploded into pairs, in chunks of `pairs_per_task`.
    """
    is_forward = F.expr("debet_account_rk < credit_account_rk")
    daily_counts = (
        filter_reversible_postings(postings)
        .select(
            *mirror_columns_unless(is_forward), is_forward.alias("forward"), "oper_date"
        )
        .groupBy(*MIRROR_COLUMN_MAP, "forward", "oper_date")
        .agg(F.count("*").alias("copies"))
    )

    key_window = Window.partitionBy(*MIRROR_COLUMN_MAP)
    date_window = key_window.orderBy("oper_date")

    def running_count(direction: str) -> Column:
        return F.sum(F.when(F.expr(direction), F.col("copies"))).over(date_window)

    def occurrence_date(direction: str) -> Column:
        descending_window = key_window.orderBy(F.desc("last_no"))
        return F.min(F.when(F.expr(direction), F.col("oper_date"))).over(
            descending_window
        )

    last_no = F.when(F.col("forward"), running_count("forward"))
    matched_ranges = (
        daily_counts.withColumn(
            "mirrored",
            F.min("forward").over(key_window) != F.max("forward").over(key_window),
        )
        .filter("mirrored")
        .withColumn("last_no", last_no.otherwise(running_count("NOT forward")))
        .withColumns(
            {
                "first_no": F.lead("last_no", 1, 0).over(
                    key_window.orderBy(F.desc("last_no"))
                )
                + 1,
                "forward_date": occurrence_date("forward"),
                "backward_date": occurrence_date("NOT forward"),
            }
        )
        .filter(
            "first_no <= last_no AND forward_date IS NOT NULL AND backward_date IS NOT NULL"
        )
    )
    chunk_starts = F.explode(F.sequence("first_no", "last_no", F.lit(pairs_per_task)))
    chunk_end = F.least(F.col("first_no") + (pairs_per_task - 1), F.col("last_no"))
    return (
        matched_ranges.withColumn("first_no", chunk_starts)
        .repartition(
            get_shuffle_partitions(postings.sparkSession),
            *MIRROR_COLUMN_MAP,
            "first_no",
        )
        .select(
            F.least("forward_date", "backward_date").alias("oper_date"),
            *mirror_columns_unless(F.expr("forward_date <= backward_date")),
            F.explode(F.sequence("first_no", chunk_end)).alias("pair_no"),
            F.greatest("forward_date", "backward_date").alias("reversal_date"),
        )
    )


def mirror_columns_unless(condition: Column) -> list[Column]:
    """Return account and amount columns, swapping debit and credit unless `condition` is true."""
    return [
        F.when(condition, F.col(name)).otherwise(F.col(opposite)).alias(name)
        for name, opposite in MIRROR_COLUMN_MAP.items()
    ]

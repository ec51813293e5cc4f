"""Approximate account counts and activity metrics."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import month_start
from ledgerloom.marts.turnover import posting_legs
from ledgerloom.schema import BIGINT, BINARY, DATE, Field, Table

DAILY_ACTIVITY = Table(
    "dm",
    "dm_daily_activity",
    (
        Field("on_date", DATE),
        Field("postings", BIGINT),
        Field("accounts_sketch", BINARY),
    ),
    key=("on_date",),
)

# HyperLogLog precision (2^n buckets). The standard errors are about 0.8% and 1.1% respectively,
# and estimates are nearly exact at low cardinality.
_ACCOUNT_SKETCH_BITS = 14
_COUNTERPARTY_SKETCH_BITS = 13
_SKETCH_MERGE_BUCKETS = 256


def summarize_daily_activity(postings: DataFrame) -> DataFrame:
    """Compute each day's posting count and an HLL sketch of its active accounts (at most 8 kB)."""
    return (
        posting_legs(postings)
        .groupBy("on_date")
        .agg(
            F.count_if("is_debit").alias("postings"),
            F.hll_sketch_agg("account_rk", _ACCOUNT_SKETCH_BITS).alias(
                "accounts_sketch"
            ),
        )
    )


def active_accounts(daily_summaries: DataFrame) -> DataFrame:
    """Roll up posting counts and estimated distinct active accounts by day, month and overall."""
    periods_expr = (
        "stack(3, 'day', on_date, 'month', trunc(on_date, 'month'), 'all', NULL)"
    )
    estimate = _estimate_distinct_count(F.hll_union_agg("accounts_sketch"))
    return (
        daily_summaries.selectExpr("*", f"{periods_expr} AS (level, period_start)")
        .groupBy("level", "period_start")
        .agg(F.sum("postings").alias("postings"), estimate.alias("active_accounts"))
    )


def counterparties(postings: DataFrame) -> DataFrame:
    """Estimate the number of distinct payees and payers per month and account."""

    def estimate_counterparties(condition: Column) -> Column:
        counterparty = F.when(condition, F.col("other_account_rk"))
        return _estimate_distinct_count(
            F.hll_sketch_agg(counterparty, _COUNTERPARTY_SKETCH_BITS)
        )

    return (
        posting_legs(postings.filter("debet_account_rk != credit_account_rk"))
        .groupBy(month_start("on_date"), "account_rk")
        .agg(
            F.count("*").alias("legs"),
            estimate_counterparties(F.col("is_debit")).alias("payees"),
            estimate_counterparties(~F.col("is_debit")).alias("payers"),
        )
    )


def estimate_busiest_accounts(
    postings: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find accounts with at least `min_share` of a month's posting legs and estimate their counts.

    A frequent-items sketch has an error below 4 / `num_counters` as a fraction of all legs,
    regardless of input order. Here that is a fifth of `min_share`, so a threshold of 75% of
    `min_share` returns every account that reaches `min_share` and none below half of it.
    """
    num_counters = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    # Merge the partial sketches in two stages so that no single task receives all of them.
    return (
        posting_legs(postings)
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .groupBy(month_start("on_date"), "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(account_rk, {num_counters}) AS sketch"),
            F.count("*").alias("legs"),
        )
        .groupBy("month_start")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("legs").alias("total_legs"),
        )
        .selectExpr(
            "month_start",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (account_rk, estimated_legs)",
            "total_legs",
        )
        .filter(F.col("estimated_legs") >= F.col("total_legs") * (0.75 * min_share))
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from an HLL sketch.

    An unmerged sketch's estimate depends on input order, so the sketch is first merged with itself.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

"""Account segmentation by posting behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.marts.turnover import compute_native_turnover, posting_legs
from ledgerloom.operators.skew import estimate_partitions
from ledgerloom.operators.staging import StagedFrame

_COUNT_COLUMNS = ("debits", "credits", "active_days", "counterparties")
_STATISTIC_DECIMALS = 9


def compute_account_activity(postings: DataFrame) -> DataFrame:
    """Count each account's `debits`, `credits`, `active_days` and distinct `counterparties`."""
    # Two distinct counts in one aggregation would triple the leg rows before the shuffle.
    counts = (
        posting_legs(postings)
        .groupBy("account_rk")
        .agg(
            F.expr("count_if(is_debit) AS debits"),
            F.expr("count_if(NOT is_debit) AS credits"),
            F.count_distinct(F.nullif("other_account_rk", "account_rk")).alias(
                "counterparties"
            ),
        )
    )
    active_days = (
        compute_native_turnover(postings)
        .groupBy("account_rk")
        .agg(F.count("*").alias("active_days"))
    )
    return counts.join(active_days.hint("merge"), "account_rk").select(
        "account_rk", *_COUNT_COLUMNS
    )


def segment_accounts(
    postings: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return `compute_account_activity` with a `segment` from k-means on standardised log counts.

    Many accounts share the same four counts, so the model trains on distinct profiles weighted by
    account count. Their partitioning and order are fixed so a given seed is reproducible.
    """
    accounts = StagedFrame(
        compute_account_activity(postings),
        **{f"mean_{name}": F.mean(F.log1p(name)) for name in _COUNT_COLUMNS},
        **{f"spread_{name}": F.stddev_pop(F.log1p(name)) for name in _COUNT_COLUMNS},
    )
    if not accounts.count:
        return accounts.rows.withColumn("segment", F.lit(0))

    def standardise(name: str) -> Column:
        mean = round(accounts.metrics[f"mean_{name}"], _STATISTIC_DECIMALS)
        stddev = round(accounts.metrics[f"spread_{name}"], _STATISTIC_DECIMALS)
        return (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)

    features = array_to_vector(F.array(*map(standardise, _COUNT_COLUMNS)))
    profiles = (
        accounts.rows.groupBy(*_COUNT_COLUMNS)
        .count()
        .repartition(
            estimate_partitions(postings.sparkSession, accounts.count), *_COUNT_COLUMNS
        )
        .sortWithinPartitions(*_COUNT_COLUMNS)
        .withColumn("features", features)
    )
    # The default block solver fails when there are fewer profiles than segments.
    estimator = KMeans(
        k=num_segments,
        seed=seed,
        tol=0.01,
        solver="row",
        weightCol="count",
        predictionCol="segment",
    )
    segmented = estimator.fit(profiles).transform(
        accounts.rows.withColumn("features", features)
    )
    return segmented.drop("features")

"""Approximate quantiles and weighted sampling of posting amounts in roubles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import ledger_prefix
from ledgerloom.ledger import Ledger
from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.tables import POSTINGS

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_DUPLICATE_BUCKETS = 2**16


def estimate_amount_quantiles(ledger: Ledger, accuracy: int = 2_000) -> DataFrame:
    """Estimate the `QUANTILES` of posting amounts in roubles for each debit ledger prefix.

    Each estimate is an actual amount of that prefix, with a relative rank error of at most
    1/`accuracy`. The sketch uses doubles, which cannot represent every amount, so a second pass
    maps each estimate back to its exact decimal value. Neither pass sorts the postings.
    """
    amounts_df = (
        ledger.valued_postings(["debet"])
        .filter("debet_amount IS NOT NULL")
        .select(ledger_prefix("debet_account_number"), "debet_amount_rub")
        .toDF("prefix", "value")
        .withColumn("coarse", F.col("value").cast("double"))
    )
    percentiles = F.lit(list(QUANTILES.values()))
    staged_estimates = StagedFrame(
        amounts_df.groupBy("prefix")
        .agg(
            F.count("*").alias("postings"),
            F.percentile_approx("coarse", percentiles, accuracy),
        )
        .toDF("sketched_prefix", "postings", "estimates")
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
    )
    estimates_df = broadcast_if_small(staged_estimates.rows, staged_estimates.count)

    # Amounts between two estimates only need a count, so group them under null, which sorts first.
    band = F.expr(" + ".join(f"int(coarse > {name})" for name in QUANTILES)).alias(
        "band"
    )
    candidate = F.expr(f"if(coarse IN ({', '.join(QUANTILES)}), value, NULL) AS value")
    rank_window = Window.partitionBy("prefix").orderBy("band", "value")

    def resolve_exact_amount(name: str) -> Column:
        matched = F.when(F.col("value").cast("double") == F.col(name), F.col("value"))
        reaches_quantile = F.col("rank") >= QUANTILES[name] * F.col("postings")
        return F.coalesce(
            F.min(F.when(reaches_quantile, matched)), F.max(matched)
        ).alias(name)

    return (
        amounts_df.join(estimates_df, F.expr("prefix <=> sketched_prefix"))
        .groupBy("prefix", "postings", *QUANTILES, band, candidate)
        .count()
        .withColumn("rank", F.sum("count").over(rank_window))
        .groupBy("prefix", "postings")
        .agg(*map(resolve_exact_amount, QUANTILES))
    )


def draw_audit_sample(
    ledger: Ledger, sample_size: int = 500, seed: int = 0
) -> DataFrame:
    """Sample postings with probability proportional to their absolute rouble value.

    A posting's `probability` is `sample_size` times its share of the total value, capped at 1.
    Selection uses a hash of the posting and the seed, so it does not depend on row order,
    partitioning or task retries. Duplicate postings are counted and sampled systematically, which
    gives each duplicate its own inclusion probability without assigning row numbers.
    """
    valued_df = (
        ledger.valued_postings(["debet"])
        .filter("debet_amount != 0")
        .select(*POSTINGS.columns, F.abs("debet_amount_rub").alias("value_rub"))
    )
    # Duplicates hash to the same bucket, so the largest bucket bounds any duplicate count.
    bucket = (
        F.xxhash64("oper_date", "credit_account_rk", "debet_account_rk")
        % _DUPLICATE_BUCKETS
    )
    total_roubles, max_duplicates = (
        valued_df.groupBy(bucket)
        .agg(F.sum("value_rub").alias("roubles"), F.count("*").alias("postings"))
        .agg(F.sum("roubles"), F.max("postings"))
        .first()
    )
    raw_probability = (F.col("value_rub") * sample_size).cast("double") / float(
        total_roubles or 1
    )
    random_offset = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *POSTINGS.columns), 16) / 2.0**48
    )

    def count_sampled(duplicate_count: Column) -> Column:
        return F.floor(duplicate_count * F.col("probability") + random_offset)

    # Prefilter on the upper bound so only the few candidate postings are shuffled and counted.
    return (
        valued_df.withColumn("probability", F.least(raw_probability, F.lit(1.0)))
        .filter(count_sampled(F.lit(max_duplicates or 0)) > 0)
        .groupBy(*valued_df.columns, "probability")
        .count()
        .withColumn("drawn", count_sampled(F.col("count")).cast("int"))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("drawn"))))
        .select(*valued_df.columns, "probability")
    )

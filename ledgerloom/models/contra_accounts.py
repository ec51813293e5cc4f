"""Contra account suggestions: which account to credit for a given debit account."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def suggest_contra_accounts(
    postings: DataFrame, cutoff_date: date, top_k: int = 3
) -> DataFrame:
    """Suggest the `top_k` most likely credit accounts per account debited before `cutoff_date`.

    The account's own counterparties rank first, by frequency and then recency. Any remaining slots
    are filled with the most frequently credited accounts in the ledger.
    """
    pairs = (
        postings.filter(F.col("oper_date") < cutoff_date)
        .filter("debet_account_rk != credit_account_rk")
        .groupBy(
            F.col("debet_account_rk").alias("account_rk"),
            F.col("credit_account_rk").alias("suggested_account_rk"),
        )
        .agg(F.count("*").alias("postings"), F.max("oper_date").alias("last_date"))
    )
    # Take one extra, since an account is excluded from its own suggestions.
    most_credited = (
        pairs.groupBy("suggested_account_rk")
        .agg(F.sum("postings").alias("postings"))
        .orderBy(F.desc("postings"), "suggested_account_rk")
        .take(top_k + 1)
    )
    popular = F.lit([row.suggested_account_rk for row in most_credited]).cast(
        "array<bigint>"
    )

    # Spark keeps only each task's `top_k` rows per account before this window's shuffle.
    rank_window = Window.partitionBy("account_rk").orderBy(
        F.desc("postings"), F.desc("last_date"), "suggested_account_rk"
    )
    ranked = (
        pairs.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_k)
        .groupBy("account_rk")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "suggested_account_rk"))
            ).alias("best")
        )
    )
    fallbacks = F.array_remove(popular, F.col("account_rk"))
    candidates = F.array_union("best.suggested_account_rk", fallbacks)
    return ranked.select(
        "account_rk", F.posexplode(F.slice(candidates, 1, top_k))
    ).selectExpr("account_rk", "pos + 1 AS place", "col AS suggested_account_rk")

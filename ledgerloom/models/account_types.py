"""Classification of accounts as assets or liabilities based on posting activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import ASSET, LIABILITY, has_valid_type
from ledgerloom.ledger import Ledger
from ledgerloom.marts.turnover import posting_legs
from ledgerloom.models.classifier import fit_logistic_regression
from ledgerloom.operators.staging import StagedFrame

_FEATURES = (
    "(debits + 1) / (debits + credits + 2)",
    "(debited + 1) / (debited + credited + 2)",
    "log1p(debits)",
    "log1p(credits)",
    "typical_size",
)


def suggest_account_types(ledger: Ledger, holdout_modulus: int = 5) -> DataFrame:
    """Predict each posted account's asset probability, even if its type is missing or invalid.

    `label` is the type of the account's latest version, if valid. Accounts whose key is divisible
    by `holdout_modulus` are held out for evaluation: they are scored but excluded from training.
    """
    abs_amount = "abs(double(coalesce(debet_amount, credit_amount, 0)))"
    account_stats = (
        posting_legs(ledger.postings)
        .selectExpr("account_rk", "is_debit", f"{abs_amount} AS size")
        .groupBy("account_rk")
        .agg(
            F.expr("count_if(is_debit) AS debits"),
            F.expr("count_if(NOT is_debit) AS credits"),
            F.expr("sum(if(is_debit, size, 0)) AS debited"),
            F.expr("sum(if(is_debit, 0, size)) AS credited"),
            F.expr("avg(log1p(size)) AS typical_size"),
        )
    )
    valid_type = F.when(has_valid_type(), F.col("char_type"))
    labels = ledger.accounts.latest().select("account_rk", valid_type.alias("label"))
    accounts = StagedFrame(
        account_stats.join(labels, "account_rk", "left").withColumn(
            "held_out", F.col("account_rk") % holdout_modulus == 0
        )
    ).rows
    probability = fit_logistic_regression(
        accounts.filter("label IS NOT NULL AND NOT held_out"),
        F.col("label") == ASSET,
        [F.expr(feature) for feature in _FEATURES],
    )
    return accounts.select(
        "account_rk",
        "label",
        "held_out",
        probability.alias("asset_probability"),
        F.when(probability >= 0.5, ASSET).otherwise(LIABILITY).alias("predicted"),
    )

"""Anomaly scoring for postings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import ledger_prefix
from ledgerloom.ledger import Ledger
from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.tables import POSTINGS

_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
# Pseudo-count used to smooth each route's statistics towards the ledger-wide averages.
_PRIOR_POSTINGS = 10
_MIN_VARIANCE = 0.01


def score_postings(ledger: Ledger) -> DataFrame:
    """Add an anomaly `score` to each posting: the sum of three surprisal terms, in nats.

    A posting's *route* is its pair of debit and credit ledger prefixes.

    - `route_surprise`: how rare the credit prefix is given the debit prefix.
    - `amount_surprise`: how far the rouble amount deviates from the route's mean, on a log scale.
      Null, zero and negative amounts fall far below any typical amount.
    - `day_surprise`: how rarely the route is used on that day of the week.
    """
    # Look up the credit side first, since it adds only a prefix to carry through the debit lookup.
    valued = ledger.by_prefix().valued_postings(["credit", "debet"])
    enriched = valued.select(
        *POSTINGS.columns,
        ledger_prefix("debet_account_number").alias("debet_prefix"),
        ledger_prefix("credit_account_number").alias("credit_prefix"),
        F.col("debet_amount_rub").alias("amount_rub"),
    )
    # Training and scoring both read the postings, so stage them to run the account lookups once.
    features = StagedFrame(enriched, compression="zstd").rows.selectExpr(
        "*",
        "coalesce(signum(amount_rub) * log1p(abs(amount_rub)), 0) AS size",
        "weekday(oper_date) AS weekday",
    )
    join_condition = F.expr(
        "debet_prefix <=> route_from AND credit_prefix <=> route_to"
    )
    return (
        features.join(_build_route_profiles(features), join_condition)
        .selectExpr(
            *enriched.columns,
            "ln(1 / route_share) AS route_surprise",
            "pow(size - mean, 2) / (2 * variance) AS amount_surprise",
            "ln(1 / day_shares[weekday]) AS day_surprise",
        )
        .withColumn("score", F.expr("route_surprise + amount_surprise + day_surprise"))
    )


def _build_route_profiles(features: DataFrame) -> DataFrame:
    """Compute per-route statistics, smoothing sparse routes towards the ledger-wide averages."""
    exprs = {"size": F.col("size"), "square": F.col("size") ** 2}
    exprs |= {
        day: F.expr(f"int(weekday = {index})") for index, day in enumerate(_WEEKDAYS)
    }
    aggs = [
        F.count("*").alias("postings"),
        *(F.sum(exprs[name]).alias(name) for name in exprs),
    ]
    routes = StagedFrame(
        features.groupBy("debet_prefix", "credit_prefix").agg(*aggs),
        **{name: F.sum(name) / F.sum("postings") for name in exprs},
    )

    def smoothed_mean(name: str) -> Column:
        prior = _PRIOR_POSTINGS * (routes.metrics[name] or 0.0)
        return (F.col(name) + prior) / (F.col("postings") + _PRIOR_POSTINGS)

    prefix_postings = F.sum("postings").over(Window.partitionBy("debet_prefix"))
    profiles = routes.rows.select(
        F.col("debet_prefix").alias("route_from"),
        F.col("credit_prefix").alias("route_to"),
        (F.col("postings") / prefix_postings).alias("route_share"),
        smoothed_mean("size").alias("mean"),
        F.greatest(
            smoothed_mean("square") - smoothed_mean("size") ** 2, F.lit(_MIN_VARIANCE)
        ).alias("variance"),
        F.array(*map(smoothed_mean, _WEEKDAYS)).alias("day_shares"),
    )
    return broadcast_if_small(profiles, routes.count)

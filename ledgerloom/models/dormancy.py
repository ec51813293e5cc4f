"""Account dormancy prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.marts.turnover import compute_native_turnover
from ledgerloom.models.classifier import fit_logistic_regression
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.periods import Period

# Cap inactivity at four weeks so the training month's shorter history covers the full range.
_FEATURES = (
    "least(datediff(cutoff, last_posting_date), 28) / 28",
    "log1p(days_in_week)",
    "log1p(days_in_fortnight)",
    "log1p(legs_in_four_weeks)",
)


def predict_dormancy(postings: DataFrame, month: Period) -> DataFrame:
    """Predict the probability that each previously active account has no postings in `month`.

    The model trains on features as of the start of the previous month and labels from that month,
    so no data from `month` or later leaks in. `idle` is the actual outcome, for evaluation.
    """
    horizons = ", ".join(
        f"named_struct('cutoff', DATE '{period.start}', 'horizon', DATE '{period.end}')"
        for period in (Period.reported_on(month.start), month)
    )
    snapshots = StagedFrame(
        compute_native_turnover(postings)
        .selectExpr("account_rk", "on_date", "legs", f"inline(array({horizons}))")
        .withColumn("age", F.datediff("cutoff", "on_date"))
        .groupBy("account_rk", "cutoff")
        .agg(
            F.expr("max(on_date) FILTER (WHERE age > 0) AS last_posting_date"),
            F.expr("count_if(age BETWEEN 1 AND 7) AS days_in_week"),
            F.expr("count_if(age BETWEEN 1 AND 14) AS days_in_fortnight"),
            F.expr("sum(if(age BETWEEN 1 AND 28, legs, 0)) AS legs_in_four_weeks"),
            F.expr("NOT bool_or(on_date BETWEEN cutoff AND horizon) AS idle"),
        )
        .filter("last_posting_date IS NOT NULL")
    ).rows
    probability = fit_logistic_regression(
        snapshots.filter(F.col("cutoff") < month.start),
        F.col("idle"),
        [F.expr(feature) for feature in _FEATURES],
    )
    return snapshots.filter(F.col("cutoff") == month.start).select(
        "account_rk", "last_posting_date", "idle", probability.alias("idle_probability")
    )

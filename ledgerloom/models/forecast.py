"""Daily debit turnover forecasts per ledger account, for liquidity planning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import ledger_prefix
from ledgerloom.functions.money import zero_if_null, total
from ledgerloom.ledger import Ledger
from ledgerloom.marts.turnover import daily_turnover
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.periods import Period

# `percentile` needs integer frequencies, so weights are scaled by this factor, with a minimum of 1.
_WEIGHT_SCALE = 10**9


def forecast_turnover(
    ledger: Ledger, horizon: Period, half_life_days: float = 42
) -> DataFrame:
    """Return `forecast_rub` and `actual_rub` per day of `horizon` and prefix with prior turnover.

    The forecast is the prefix's level times the bank-wide calendar factor for the day. Both are
    medians, which minimise absolute error and are robust to outliers. All days before the horizon
    are used, with weights that decay exponentially with a half-life of `half_life_days`.
    """
    staged = StagedFrame(
        daily_turnover(ledger)
        .filter("account_number IS NOT NULL")
        .groupBy(ledger_prefix().alias("prefix"), "on_date")
        .agg(total("debet_amount_rub").alias("actual_rub")),
        first_day=F.min("on_date"),
    )
    actuals = staged.rows
    first_day = staged.metrics["first_day"] or horizon.start
    is_past = F.col("on_date") < horizon.start
    weight = F.pow(0.5, F.datediff(F.lit(horizon.eve), "on_date") / half_life_days)
    series = (
        actuals.filter(is_past & (F.col("actual_rub") != 0))
        .select("prefix")
        .distinct()
        .withColumn(
            "on_date", F.explode(F.sequence(F.lit(first_day), F.lit(horizon.end)))
        )
        .join(actuals, ["prefix", "on_date"], "left")
        .withColumns(
            {"actual_rub": zero_if_null("actual_rub"), "weekday": F.weekday("on_date")}
        )
        .withColumn("weight", weight)
    )
    with_factor = _with_calendar_factor(series, history=series.filter(is_past))
    return (
        with_factor.filter(~is_past)
        .join(_estimate_levels(with_factor.filter(is_past)), "prefix", "left")
        .withColumn(
            "forecast_rub", F.greatest(F.col("level") * F.col("factor"), F.lit(0.0))
        )
        .select("prefix", "on_date", "actual_rub", "forecast_rub")
    )


def _with_calendar_factor(series: DataFrame, history: DataFrame) -> DataFrame:
    """Add `factor`: the bank-wide median turnover for the weekday, with a month-end uplift."""
    is_month_end = F.col("on_date") == F.last_day("on_date")
    weekday_median = _weighted_median(F.when(~is_month_end, F.col("roubles"))).over(
        Window.partitionBy("weekday")
    )
    profile, uplift = (
        history.groupBy("on_date", "weekday", "weight")
        .agg(F.sum("actual_rub").cast("double").alias("roubles"))
        .withColumn("usual", weekday_median)
        .agg(
            F.collect_set(F.struct("weekday", "usual")),
            _weighted_median(F.when(is_month_end, F.try_divide("roubles", "usual"))),
        )
        .first()
    )
    by_weekday = F.lit([dict(profile).get(weekday) or 0.0 for weekday in range(7)])
    factor = F.get(by_weekday, "weekday") * F.when(
        is_month_end, uplift or 1.0
    ).otherwise(1.0)
    return series.withColumn("factor", factor)


def _estimate_levels(history: DataFrame) -> DataFrame:
    """Estimate each prefix's level as the median of turnover / factor, also weighted by factor."""
    relative_factor = F.col("factor") / F.max("factor").over(
        Window.partitionBy("prefix")
    )
    return (
        history.filter("factor > 0")
        .withColumn("weight", F.col("weight") * relative_factor)
        .groupBy("prefix")
        .agg(_weighted_median(F.col("actual_rub") / F.col("factor")).alias("level"))
    )


def _weighted_median(value: Column) -> Column:
    """Return the median weighted by `weight`. The number of days bounds the aggregation buffer."""
    return F.percentile(value, 0.5, F.floor(F.col("weight") * _WEIGHT_SCALE) + 1)

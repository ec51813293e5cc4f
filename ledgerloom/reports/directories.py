"""Resolve versioned tables into flat reference tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import is_rouble, ledger_number, ledger_prefix
from ledgerloom.functions.money import rate_or_one
from ledgerloom.ledger import Ledger
from ledgerloom.operators.spans import merge_runs
from ledgerloom.operators.timeline import build_timeline
from ledgerloom.operators.versions import Versions
from ledgerloom.periods import Period


def get_accounts_on_date(ledger: Ledger, day: date) -> DataFrame:
    """Return accounts effective on `day` with their currency, rate and ledger account as of that day."""
    currencies_df = ledger.currencies.in_force(day).select(
        "currency_rk", "code_iso_char"
    )
    rates_df = ledger.rates.in_force(day).select("currency_rk", "reduced_cource")
    chart_df = ledger.chart.in_force(day).select(
        ledger_number(), "chapter", "ledger_account_name"
    )
    return (
        ledger.accounts.in_force(day)
        .join(currencies_df, "currency_rk", "left")
        .join(rates_df, "currency_rk", "left")
        .join(chart_df, ledger_prefix() == F.col("ledger_account"), "left")
        .select(
            "account_rk",
            "account_number",
            "char_type",
            "currency_code",
            is_rouble().alias("is_rouble"),
            "code_iso_char",
            rate_or_one("reduced_cource").alias("rate"),
            *chart_df.columns,
        )
    )


def build_rate_calendar(ledger: Ledger, period: Period) -> DataFrame:
    """Return the rate applied to each known currency on each day of `period`.

    `versions` counts the rate versions that cover the day, and `rate_date` is the start date of the
    effective version. `is_default` flags the days that fall back to a rate of 1.
    """
    quotes_df = (
        ledger.rates.each_covered_day(period)
        .groupBy("currency_rk", "on_date")
        .agg(
            F.max_by("reduced_cource", "data_actual_date").alias("quote"),
            F.max("data_actual_date").alias("rate_date"),
            F.count("*").alias("versions"),
        )
    )
    return (
        ledger.currencies.rows.select("currency_rk")
        .unionByName(ledger.rates.rows.select("currency_rk"))
        .distinct()
        .withColumn(
            "on_date", F.explode(F.sequence(F.lit(period.start), F.lit(period.end)))
        )
        .join(quotes_df, ["currency_rk", "on_date"], "left")
        .select(
            "currency_rk",
            "on_date",
            rate_or_one("quote").alias("rate"),
            "rate_date",
            F.coalesce("versions", F.lit(0)).alias("versions"),
            F.isnull("quote").alias("is_default"),
        )
    )


def repair_history(versions: Versions) -> DataFrame:
    """Resolve overlapping and duplicate versions into maximal non-overlapping validity periods.

    Loads never close a version, so an older version becomes effective again when a later one ends.
    """
    return merge_runs(build_timeline(versions), versions.key, versions.attributes)

"""Data quality checks for postings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import is_rouble, ledger_prefix, month_start
from ledgerloom.functions.money import difference, zero_if_null, total, total_to_roubles
from ledgerloom.ledger import Ledger
from ledgerloom.marts.turnover import compute_native_turnover
from ledgerloom.operators.union import union_all
from ledgerloom.schema import TOTAL

_ACCOUNT_KEY_COLUMNS = ("debet_account_rk", "credit_account_rk")


def double_entry_check(ledger: Ledger) -> DataFrame:
    """Compare daily debit and credit totals in roubles and count double-entry violations.

    A posting is `incomplete` if either amount is null, and `unequal` if its amounts differ although
    both accounts use the same currency.

    Accounts are looked up only if the amounts differ or an exchange rate other than 1 may apply.
    """
    non_par_rates = ledger.rates.rows.filter("reduced_cource != 1")
    flagged = ledger.sift_by_currency(
        ledger.postings, non_par_rates, *_ACCOUNT_KEY_COLUMNS
    )
    needs_lookup = F.expr("may_match OR (debet_amount != credit_amount) IS TRUE")
    converted = ledger.valued_postings(
        only=flagged.filter(needs_lookup).drop("may_match")
    )
    at_par = flagged.filter(~needs_lookup).selectExpr(
        "*", "debet_amount AS debet_amount_rub", "credit_amount AS credit_amount_rub"
    )
    is_unequal = F.expr(
        "debet_amount != credit_amount AND debet_currency_rk = credit_currency_rk"
    )
    return (
        union_all([converted, at_par])
        .groupBy("oper_date")
        .agg(
            F.count("*").alias("postings"),
            F.count_if(F.isnull("debet_amount") | F.isnull("credit_amount")).alias(
                "incomplete"
            ),
            F.count_if(is_unequal).alias("unequal"),
            total("debet_amount_rub").alias("debet_rub"),
            total("credit_amount_rub").alias("credit_rub"),
        )
        .withColumn(
            "difference_rub", difference(F.col("debet_rub"), F.col("credit_rub"))
        )
    )


def conversion_check(ledger: Ledger, tolerance_percent: int = 1) -> DataFrame:
    """Check cross-currency postings against official exchange rates, per month and currency pair.

    Both legs of a conversion should have the same rouble value. `off_rate` counts postings whose
    legs differ by more than `tolerance_percent` of the debit.

    Every conversion has a leg outside the most common currency, so other postings skip the lookup.
    """
    accounts = ledger.accounts.rows
    (most_common_currency,) = accounts.agg(F.mode("currency_rk")).first()
    other_currency_accounts = accounts.filter(
        F.col("currency_rk") != F.lit(most_common_currency)
    )
    flagged = ledger.sift_by_currency(
        ledger.postings, other_currency_accounts, *_ACCOUNT_KEY_COLUMNS
    )
    abs_diff = F.abs(F.col("debet_amount_rub") - F.col("credit_amount_rub"))
    return (
        ledger.valued_postings(only=flagged.filter("may_match").drop("may_match"))
        .filter(
            "debet_currency_rk != credit_currency_rk AND debet_amount > 0 AND credit_amount > 0"
        )
        .groupBy(month_start("oper_date"), "debet_currency_rk", "credit_currency_rk")
        .agg(
            F.count("*").alias("postings"),
            F.count_if(
                abs_diff * 100 > F.col("debet_amount_rub") * tolerance_percent
            ).alias("off_rate"),
            total("debet_amount_rub").alias("debet_rub"),
            total("credit_amount_rub").alias("credit_rub"),
        )
    )


def find_orphan_postings(ledger: Ledger) -> DataFrame:
    """Summarize posting legs with no effective account version, per account and `reason`.

    These legs are not reflected in any balance.
    """
    account_lifetimes = (
        ledger.accounts.covering()
        .groupBy("account_rk")
        .agg(
            F.min("data_actual_date").alias("opened"),
            F.max("data_actual_end_date").alias("closed"),
        )
    )
    reason = F.expr("""CASE WHEN opened IS NULL THEN 'unknown'
                WHEN on_date < opened THEN 'before_opening'
                WHEN on_date > closed THEN 'after_closing'
                ELSE 'gap' END AS reason""")
    return (
        ledger.lookup.with_account(compute_native_turnover(ledger.postings))
        .filter("account_number IS NULL")
        .join(account_lifetimes, "account_rk", "left")
        .groupBy("account_rk", reason)
        .agg(
            F.sum("legs").alias("legs"),
            F.min("on_date").alias("first_date"),
            F.max("on_date").alias("last_date"),
            total("debet_amount").alias("debet_amount"),
            total("credit_amount").alias("credit_amount"),
        )
    )


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Find duplicate postings. They may be legitimate, so they are reported rather than dropped."""
    return (
        postings.groupBy(*postings.columns)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def compute_rate_gap_exposure(ledger: Ledger) -> DataFrame:
    """Sum foreign currency turnover converted at the default rate of 1, per currency and day.

    `amount_at_last_rate` revalues it at the currency's last known rate, even if that has expired.
    """
    exposure = (
        ledger.lookup.with_account_rate(compute_native_turnover(ledger.postings))
        .filter(~is_rouble() & F.col("is_default_rate"))
        .groupBy("currency_rk", "on_date")
        .agg(
            F.sum("legs").alias("legs"),
            total(zero_if_null("debet_amount") + zero_if_null("credit_amount")).alias(
                "amount"
            ),
        )
    )
    currency_window = Window.partitionBy("currency_rk").orderBy("data_actual_date")
    quotes = ledger.rates.rows.filter("reduced_cource IS NOT NULL").select(
        F.col("currency_rk").alias("quoted_rk"),
        F.col("reduced_cource").alias("last_rate"),
        F.col("data_actual_date").alias("last_rate_date"),
        F.lead("data_actual_date").over(currency_window).alias("superseded_on"),
    )
    as_of_condition = F.expr(
        "currency_rk = quoted_rk AND on_date >= last_rate_date"
        " AND (superseded_on IS NULL OR on_date < superseded_on)"
    )
    return exposure.join(quotes, as_of_condition, "left").select(
        *exposure.columns,
        "last_rate",
        "last_rate_date",
        total_to_roubles(F.col("amount"), F.col("last_rate")).alias(
            "amount_at_last_rate"
        ),
    )


def detect_turnover_spikes(
    postings: DataFrame, factor: int = 10, lookback_days: int = 30, min_history: int = 5
) -> DataFrame:
    """Find days on which an account's debits exceed `factor` times its rolling daily mean.

    The mean covers days with positive debits in the preceding `lookback_days` and requires at least
    `min_history` such days. The comparison uses exact decimal arithmetic.
    """
    lookback_window = (
        Window.partitionBy("account_rk")
        .orderBy(F.unix_date("on_date"))
        .rangeBetween(-lookback_days, -1)
    )
    multiplier_type = "decimal(4,0)"
    scaled_daily = F.col("debet_amount") * F.col("history_days").cast(multiplier_type)
    scaled_history = F.col("history_amount").cast("decimal(33,8)") * F.lit(factor).cast(
        multiplier_type
    )
    return (
        postings.groupBy(
            F.expr("debet_account_rk AS account_rk"), F.expr("oper_date AS on_date")
        )
        .agg(F.sum("debet_amount").alias("debet_amount"))
        .filter("debet_amount > 0")
        .withColumns(
            {
                "history_days": F.count("*").over(lookback_window),
                "history_amount": F.sum("debet_amount").over(lookback_window),
            }
        )
        .filter(
            (F.col("history_days") >= min_history) & (scaled_daily > scaled_history)
        )
        .withColumn("debet_amount", F.col("debet_amount").cast(TOTAL))
    )


def run_benford_test(ledger: Ledger) -> DataFrame:
    """Compare the first-digit distribution of debits with Benford's law, per ledger prefix."""
    first_digit = F.expr("int(left(trim(LEADING '-0.' FROM string(debet_amount)), 1))")
    digit_counts = F.array(
        *(F.count_if(F.col("digit") == digit) for digit in range(1, 10))
    )
    return (
        ledger.valued_postings(["debet"])
        .filter("debet_amount != 0")
        .select(
            ledger_prefix("debet_account_number").alias("prefix"),
            first_digit.alias("digit"),
        )
        .groupBy("prefix")
        .agg(F.count("*").alias("prefix_postings"), digit_counts.alias("counts"))
        .selectExpr(
            "prefix", "prefix_postings", "posexplode(counts) AS (position, postings)"
        )
        .selectExpr(
            "prefix",
            "position + 1 AS digit",
            "postings",
            "postings / prefix_postings AS observed_share",
            "log10(1 + 1 / (position + 1)) AS expected_share",
        )
    )

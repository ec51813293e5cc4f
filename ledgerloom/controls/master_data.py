"""Data quality checks for versioned master data tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import (
    has_valid_type,
    ledger_number,
    ledger_prefix,
)
from ledgerloom.ledger import Ledger
from ledgerloom.operators.versions import Versions


def find_interval_violations(versions: Versions) -> DataFrame:
    """Find versions that would duplicate or drop rows in a naive point-in-time join.

    A version is `reversed` if it ends before it starts. Other versions are compared with the latest
    end date of the entity's earlier versions to detect an `overlap` or a `gap` of `gap_days`.
    """
    start = F.col(versions.start)
    is_reversed = versions.last_day < start
    preceding_window = (
        Window.partitionBy(versions.key)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_prev_end = F.max(F.when(~is_reversed, versions.last_day)).over(preceding_window)
    gap_days = F.col("uncovered")
    violation_type = (
        F.when(is_reversed, "reversed")
        .when(gap_days < 0, "overlap")
        .when(gap_days > 0, "gap")
    )
    return (
        versions.rows.withColumn("uncovered", F.datediff(start, max_prev_end) - 1)
        .select(
            F.col(versions.key).alias("entity_key"),
            start.alias("start_date"),
            F.col(versions.end).alias("end_date"),
            violation_type.alias("problem"),
            F.when(violation_type == "gap", gap_days).alias("gap_days"),
        )
        .filter("problem IS NOT NULL")
    )


def find_account_violations(ledger: Ledger) -> DataFrame:
    """Return one row per account version and violated `rule` that would misclassify it in Form 101.

    Accounts are validated against the latest version of their ledger account and all versions of
    their currency. String comparisons are exact.
    """
    chart = ledger.chart.latest().select(ledger_number(), "characteristic")
    # A currency has at most one version, and therefore one code, per calendar day.
    currencies = ledger.currencies.rows.groupBy("currency_rk").agg(
        F.collect_set("currency_code").alias("codes")
    )
    violation_conditions = {
        "number_format": ~F.col("account_number").rlike(r"\A\d{20}\z"),
        "char_type": ~has_valid_type(),
        "no_ledger": F.expr("ledger_account IS NULL"),
        "type_mismatch": F.expr("characteristic != char_type"),
        "no_currency": F.expr("codes IS NULL"),
        "code_mismatch": F.expr(
            "size(codes) > 0 AND NOT array_contains(codes, currency_code)"
        ),
    }
    violations = F.array(
        *(F.when(condition, rule) for rule, condition in violation_conditions.items())
    )
    return (
        ledger.accounts.rows.join(
            chart, ledger_prefix() == F.col("ledger_account"), "left"
        )
        .join(currencies, "currency_rk", "left")
        .select("account_rk", "data_actual_date", F.explode(violations).alias("rule"))
        .filter("rule IS NOT NULL")
    )

"""Drill-down and reconciliation reports for Form 101."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import ledger_number
from ledgerloom.functions.money import zero_if_null, total
from ledgerloom.ledger import Ledger
from ledgerloom.marts.balances import compute_balances_as_of
from ledgerloom.marts.form101 import (
    compute_account_measures,
    get_account_lines,
    facts_from_sources,
)
from ledgerloom.marts.form_differences import subtract_forms
from ledgerloom.marts.turnover import compute_native_turnover
from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.periods import Period
from ledgerloom.schema import MONEY
from ledgerloom.tables import FORM_LINE, FORM_MEASURES

# Chart of accounts levels, from the top down, mapped to the grouping column each one adds.
_ROLLUP_LEVELS = {
    "total": "characteristic",
    "chapter": "chapter",
    "section": "section_number",
    "ledger1_account": "ledger1_account",
    "ledger_account": "ledger_account",
}


def compute_account_detail(ledger: Ledger, period: Period) -> DataFrame:
    """Compute account-level rouble measures for each line of the monthly forms in `period`."""
    months = period.months()
    measures_df = compute_account_measures(
        ledger, months, facts_from_sources(ledger, period.eve, months)
    )
    return measures_df.withColumns(
        {measure: zero_if_null(measure).cast(MONEY) for measure in FORM_MEASURES}
    )


def rollup(ledger: Ledger, form_df: DataFrame, period: Period) -> DataFrame:
    """Roll up the form totals for `period` to every chart of accounts level, by account type.

    `level` distinguishes nulls in subtotal rows from nulls for accounts not mapped in the chart.
    """
    chart_df = ledger.chart.latest(period)
    parents_df = chart_df.select(ledger_number(), "section_number", "ledger1_account")
    total_cols = [f"{measure}_total" for measure in FORM_MEASURES]
    characteristic_col, *hierarchy_cols = _ROLLUP_LEVELS.values()
    depth = (len(_ROLLUP_LEVELS) - F.bit_count(F.grouping_id())).alias("depth")
    level = F.element_at(F.lit(list(_ROLLUP_LEVELS)), F.col("depth")).alias("level")
    return (
        form_df.join(parents_df, "ledger_account", "left")
        .rollup(characteristic_col, *hierarchy_cols)
        .agg(depth, *(total(name).alias(name) for name in total_cols))
        .filter("depth > 0")
        .select(level, *hierarchy_cols, characteristic_col, *total_cols)
    )


def find_reclassifications(ledger: Ledger, period: Period) -> DataFrame:
    """Return the account counts and rouble balances reclassified between form lines each month.

    Reclassifications explain why a line's opening balance can differ from the previous month's
    closing balance. They are rare, so the affected accounts are identified first and only their
    postings are aggregated.
    """
    months = period.months()
    account_window = Window.partitionBy("account_rk").orderBy("from_date")
    staged_changes = StagedFrame(
        get_account_lines(ledger, months)
        .select("account_rk", "from_date", "to_date", F.struct(*FORM_LINE).alias("new"))
        .withColumn("old", F.lag("new").over(account_window))
        .withColumn("on_date", F.lag("to_date").over(account_window))
        .filter("on_date = date_sub(from_date, 1) AND old IS DISTINCT FROM new")
    )
    reclassified_keys_df = broadcast_if_small(
        staged_changes.rows.select("account_rk"), staged_changes.count
    )
    turnover_df = ledger.lookup_during(period).with_account(
        compute_native_turnover(ledger.postings, period).join(
            reclassified_keys_df, "account_rk", "left_semi"
        )
    )
    closing_df = compute_balances_as_of(
        ledger, [month.end for month in months], period.eve, turnover_df
    )
    line_cols = (
        F.col(version)[name].alias(f"{version}_{name}")
        for version in ("old", "new")
        for name in FORM_LINE
    )
    return (
        staged_changes.rows.join(closing_df, ["account_rk", "on_date"], "left")
        .groupBy("from_date", *line_cols)
        .agg(
            F.count("*").alias("accounts"), total("balance_out_rub").alias("moved_rub")
        )
    )


def compute_method_differences(
    corrected_df: DataFrame, legacy_df: DataFrame
) -> DataFrame:
    """Compute legacy minus corrected totals for each line in either form, for a single period."""
    diff_exprs = (f"{measure}_total AS {measure}_diff" for measure in FORM_MEASURES)
    differences_df = subtract_forms(
        corrected_df, legacy_df, names=("corrected", "as_written")
    )
    return differences_df.selectExpr(*FORM_LINE, "presence", *diff_exprs)

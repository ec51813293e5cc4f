"""Pre-submission checks for Form 101."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import (
    has_valid_type,
    ledger_prefix,
    month_start,
    movement,
    net_debit,
    sum_by_currency_class,
)
from ledgerloom.functions.money import total
from ledgerloom.ledger import Ledger
from ledgerloom.marts.form101 import assign_lines
from ledgerloom.marts.turnover import daily_turnover
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.periods import PERIOD_COLUMNS
from ledgerloom.tables import FORM_LINE


def compute_balance_residuals(account_detail: DataFrame) -> DataFrame:
    """Compute closing balance minus opening balance and net turnover per asset or liability line.

    For foreign currency accounts (`residual_val`), the residual is mostly revaluation. For rouble
    accounts (`residual_rub`), it should be 0; otherwise an account was closed with a balance,
    changed type or currency, or received a posting while it had no effective version.
    """
    net_turnover = movement(net_debit("turn_deb", "turn_cre"), "characteristic")
    return (
        account_detail.filter(has_valid_type("characteristic"))
        .withColumn(
            "residual", F.col("balance_out") - F.col("balance_in") - net_turnover
        )
        .groupBy(*PERIOD_COLUMNS, *FORM_LINE)
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(F.col("residual") != 0).alias("accounts_with_residual"),
            *sum_by_currency_class(["residual"], F.col("is_rouble")),
        )
    )


def reconcile_turnover(ledger: Ledger) -> DataFrame:
    """Break down monthly turnover by its Form 101 destination and whether it affects a balance.

    `destination` is `ledger_line`, `null_group` for accounts with an unknown prefix, or `left_out`
    for accounts with no version in the month. `in_balance` indicates whether the account had a
    valid type on the posting date. Each posting leg is counted exactly once.
    """
    in_balance = F.coalesce(has_valid_type(), F.lit(False)).alias("in_balance")
    monthly_turnover = StagedFrame(
        daily_turnover(ledger)
        .groupBy(month_start("on_date"), "account_rk", in_balance)
        .agg(
            F.sum("legs").alias("legs"),
            *(
                F.sum(f"{side}_amount_rub").alias(f"{side}_rub")
                for side in ("debet", "credit")
            ),
        )
    ).rows.withColumns(
        {"from_date": F.col("month_start"), "to_date": F.last_day("month_start")}
    )

    accounts = ledger.accounts.latest_for(monthly_turnover)
    chart_keys = accounts.withColumn(
        "ledger_account", ledger_prefix().try_cast("bigint")
    )
    account_lines = assign_lines(accounts, ledger.chart.latest_for(chart_keys))
    destination = (
        F.when(F.isnull("characteristic"), "left_out")
        .when(F.isnull("ledger_account"), "null_group")
        .otherwise("ledger_line")
    )
    return (
        monthly_turnover.join(account_lines, [*PERIOD_COLUMNS, "account_rk"], "left")
        .groupBy("month_start", destination.alias("destination"), "in_balance")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("legs").alias("legs"),
            total("debet_rub").alias("debet_rub"),
            total("credit_rub").alias("credit_rub"),
        )
    )

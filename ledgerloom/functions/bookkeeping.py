"""Bookkeeping rules for account types, rouble accounts and ledger accounts."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.money import zero_if_null, total

# Account types are the Cyrillic letters U+0410 and U+041F. Latin look-alikes do not match.
ASSET = "А"
LIABILITY = "П"
# Legacy and current numeric currency codes for the rouble.
ROUBLE_CODES = ("810", "643")
PREFIX_LENGTH = 5

DEBIT = "debit"
CREDIT = "credit"


def is_rouble(currency_code_col: str = "currency_code") -> Column:
    """Check for a rouble code. A null code returns null, so it is neither rouble nor foreign."""
    return F.col(currency_code_col).isin(*ROUBLE_CODES)


def ledger_prefix(account_number_col: str = "account_number") -> Column:
    """Return the account number prefix that identifies the ledger account."""
    return F.substring(account_number_col, 1, PREFIX_LENGTH)


def ledger_number() -> Column:
    """Cast the chart's `ledger_account` to an unpadded string to match account prefixes."""
    return F.col("ledger_account").cast("string").alias("ledger_account")


def month_start(date_col: str) -> Column:
    return F.trunc(date_col, "month").alias("month_start")


def has_valid_type(account_type_col: str = "char_type") -> Column:
    return F.col(account_type_col).isin(ASSET, LIABILITY)


def net_debit(
    debit_col: str = "debet_amount", credit_col: str = "credit_amount"
) -> Column:
    """Return debits minus credits, treating nulls as 0."""
    return zero_if_null(debit_col) - zero_if_null(credit_col)


def movement(net: Column, account_type_col: str = "char_type") -> Column:
    """Return the change in account balance caused by the net debit `net`.

    Debits increase assets and credits increase liabilities. Other account types return null.
    """
    account_type = F.col(account_type_col)
    return F.when(account_type == ASSET, net).when(account_type == LIABILITY, -net)


def sum_by_currency_class(
    measures: Iterable[str], is_rouble_account: Column
) -> list[Column]:
    """Sum each measure over rouble (`_rub`), foreign (`_val`) and all (`_total`) accounts."""
    return [
        total(amount).alias(f"{measure}_{suffix}")
        for measure in measures
        for suffix, amount in (
            ("rub", F.when(is_rouble_account, F.col(measure))),
            ("val", F.when(~is_rouble_account, F.col(measure))),
            ("total", measure),
        )
    ]

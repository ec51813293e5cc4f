"""Exact decimal arithmetic for monetary amounts.

Spark caps decimal precision at 38 digits by silently reducing the scale: a plain
`sum(amount) * rate` has a scale of 6. The casts here keep every intermediate result within the
limit, so an amount is rounded once, to 8 decimal places, with ties away from zero. In ANSI mode
an overflow raises an error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.schema import ADDEND, MONEY, RATE, TOTAL

_CENTS_SUFFIX = "_in_cents"


def zero_if_null(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def rate_or_one(rate_col: str) -> Column:
    """Default a missing exchange rate to 1, which also covers amounts already in roubles."""
    return F.coalesce(rate_col, F.lit(1).cast(RATE))


def total(amount: Column | str) -> Column:
    """Sum the amounts as a TOTAL, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def difference(minuend: Column, subtrahend: Column) -> Column:
    return minuend.cast(ADDEND) - subtrahend.cast(ADDEND)


def to_roubles(amount_col: str, rate_col: str = "rate") -> Column:
    """Multiply MONEY by RATE, skipping the expensive multiplication for the common rate of 1."""
    dtype = MONEY.simpleString()
    return F.expr(
        f"if({rate_col} = 1, {amount_col}, CAST({amount_col} * {rate_col} AS {dtype}))"
    )


def total_to_roubles(amount: Column, rate: Column) -> Column:
    """Multiply a total that may exceed the MONEY range by a RATE."""
    whole, fraction = _split(amount)
    return (whole.cast("decimal(23,0)") * rate).cast(ADDEND) + (fraction * rate).cast(
        MONEY
    )


def multiply_by_count(amount: Column, count: Column) -> Column:
    """Multiply a total of any size by an integer count."""
    whole, fraction = _split(amount)
    count = count.cast("decimal(19,0)")
    return (whole * count).cast(ADDEND) + fraction * count


def encode_amounts(df: DataFrame, *amount_cols: str) -> DataFrame:
    """Losslessly encode amount columns to reduce shuffle size. Reverse with `decode_amounts`.

    A high-precision decimal takes three 8-byte words per row, even when null. Amounts in whole
    cents are encoded in one word, and all others are encoded as strings.
    """
    for name in amount_cols:
        amount = F.col(name)
        metadata = {"type": df.schema[name].dataType.simpleString()}
        cents = amount.try_cast("decimal(18,2)")
        is_exact = cents.eqNullSafe(amount)
        df = df.withColumns(
            {
                name + _CENTS_SUFFIX: F.when(is_exact, cents),
                name: F.when(~is_exact, amount.cast("string")),
            }
        ).withMetadata(name, metadata)
    return df


def decode_amounts(df: DataFrame, *amount_cols: str) -> DataFrame:
    """Restore amount columns encoded by `encode_amounts`."""
    for name in amount_cols:
        original_type = df.schema[name].metadata["type"]
        parts = (
            F.col(part).cast(original_type) for part in (name + _CENTS_SUFFIX, name)
        )
        df = df.withColumn(name, F.coalesce(*parts)).drop(name + _CENTS_SUFFIX)
    return df


def _split(amount: Column) -> tuple[Column, Column]:
    """Split an amount into signed integer and fractional parts that each multiply exactly."""
    amount = amount.cast(ADDEND)
    fraction = (amount % 1).cast("decimal(8,8)")
    return (amount - fraction).cast("decimal(29,0)"), fraction

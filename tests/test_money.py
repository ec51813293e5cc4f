"""Tests that arithmetic on large monetary totals preserves all eight decimal places."""

from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

from pyspark.sql import functions as F

from ledgerloom.functions.money import difference, multiply_by_count, total_to_roubles
from ledgerloom.schema import BIGINT, RATE, TOTAL, Field, Table
from tests.support.frames import make_dataframe

OPERANDS = Table(
    "", "", (Field("amount", TOTAL), Field("rate", RATE), Field("copies", BIGINT))
)


def test_large_decimal_arithmetic_matches_high_precision_reference(spark):
    rng = Random(0)

    def random_decimal(digits):
        return Decimal(f"{rng.randrange(-(10**digits), 10**digits)}e-8")

    rows = [
        (random_decimal(rng.randrange(1, 30)), random_decimal(14), rng.randrange(10**7))
        for _ in range(500)
    ]
    rows += [
        ("0.00000001", "0.5", 0),
        ("-1.00000001", "0.5", 1),
        ("0.99999999", "999999.5", 3),
    ]
    amount, rate = F.col("amount"), F.col("rate")
    result_df = make_dataframe(spark, OPERANDS, rows).select(
        "*",
        total_to_roubles(amount, rate).alias("roubles"),
        multiply_by_count(amount, F.col("copies")).alias("multiple"),
        difference(amount, rate).alias("less"),
    )
    assert {
        result_df.schema[name].dataType for name in ("roubles", "multiple", "less")
    } == {TOTAL}
    with localcontext(prec=80):
        for row in result_df.collect():
            assert row.roubles == (row.amount * row.rate).quantize(
                Decimal("1e-8"), ROUND_HALF_UP
            )
            assert row.multiple == row.amount * row.copies
            assert row.less == row.amount - row.rate

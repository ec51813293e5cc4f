"""Column expressions for parsing raw text into typed values.

Spark's casts are too lenient for ledger data (they accept tabs around numbers, dates with a time
and non-ASCII digits), so every cast is guarded by a regex. Text that does not match becomes null.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from ledgerloom.schema import BIGINT, DATE, INT, DateLayout, Field

# Placeholders that spreadsheets and data tools use for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

CURRENCY_CODE_LENGTH = 3

_UNSIGNED_NUMBER = r"(?:\d++\.?\d*+|\.\d++)"
_DATE_PART_PATTERNS = {"d": r"\d{1,2}", "M": r"\d{1,2}", "yyyy": r"(?!0000)\d{4}"}


def normalize_nulls(text: Column) -> Column:
    return F.when(~text.isin(*NULL_MARKERS), text)


def parse_date(text: Column, layout: DateLayout) -> Column:
    """Parse a date with a one- or two-digit day and month. Invalid dates become null."""
    pattern = re.sub(
        "d|M|yyyy", lambda match: _DATE_PART_PATTERNS[match[0]], re.escape(layout.value)
    )
    return F.when(_is_full_match(text, pattern), F.try_to_date(text, layout.value))


def parse_integer(text: Column, integer_type: DataType) -> Column:
    return F.when(_is_full_match(text, r" *[+-]?\d+ *"), text.try_cast(integer_type))


def parse_decimal(text: Column, decimal_type: DataType) -> Column:
    """Parse a number with an optional decimal point and exponent, rounding to the type's scale."""
    mantissa = rf" *[+-]?{_UNSIGNED_NUMBER}"
    # Spark reports 0e99 as an overflow, and would build a huge power of ten to round 1e-999999999.
    zero_pattern = (
        rf"(?: *[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d+|{mantissa}[eE]-0*[1-9]\d{{5,}}) *"
    )
    value = text.try_cast(decimal_type)
    return (
        F.when(_is_full_match(text, rf"{mantissa} *"), value)
        .when(_is_full_match(text, zero_pattern), F.lit(0).cast(decimal_type))
        .when(_is_full_match(text, rf"{mantissa}[eE][+-]?0*\d{{1,5}} *"), value)
    )


def normalize_currency_code(text: Column) -> Column:
    """Normalize codes reformatted by spreadsheets: `36` becomes `036` and `643.0` becomes `643`.

    Non-numeric text is truncated to three characters. Malformed numbers, such as `6-43`, become
    null. Significant integer digits are never truncated, so `1234` fails the width check.
    """
    digits = F.regexp_extract(text, r"^-?0*(\d*)", 1)
    is_negative = text.startswith("-") & (digits != "")

    def zero_pad(width: int) -> Column:
        return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")

    code = F.when(
        is_negative, F.concat(F.lit("-"), zero_pad(CURRENCY_CODE_LENGTH - 1))
    ).otherwise(zero_pad(CURRENCY_CODE_LENGTH))
    looks_numeric = _is_full_match(text, r"[.-]*+\d[\d.-]*+")
    return F.when(_is_full_match(text, rf"-?{_UNSIGNED_NUMBER}"), code).when(
        ~looks_numeric, F.substring(text, 1, CURRENCY_CODE_LENGTH)
    )


def parse_field(text: Column, field: Field, layout: DateLayout) -> Column:
    """Parse `text` according to the `field` definition, returning null if parsing fails."""
    if field.type == DATE:
        return parse_date(text, layout)
    if field.type in (INT, BIGINT):
        return parse_integer(text, field.type)
    if isinstance(field.type, DecimalType):
        return parse_decimal(text, field.type)
    if field.name == "currency_code":
        return normalize_currency_code(text)
    return text


def get_violated_rule(text: Column, value: Column, field: Field) -> Column:
    """Return the violated rule (`unreadable`, `too_long` or `required`), or null if valid.

    An unparseable date is treated as missing, so it only fails validation in a required column.
    """
    checks = []
    if field.type != DATE:
        checks.append(F.when(text.isNotNull() & value.isNull(), "unreadable"))
    if field.width is not None:
        checks.append(F.when(F.length(value) > field.width, "too_long"))
    if field.required:
        checks.append(F.when(value.isNull(), "required"))
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")

"""Tests for parsing raw text fields into typed values."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.functions.fields import NULL_MARKERS
from ledgerloom.schema import (
    BIGINT,
    DATE,
    INT,
    MONEY,
    RATE,
    TEXT,
    DateLayout,
    Field,
    Table,
)
from ledgerloom.sources.validation import conform_to_schema
from tests.support.file_model import parse_field
from tests.support.frames import make_dataframe

UNREADABLE = (None, "unreadable")
CURRENCY_CODE_FIELD = Field("currency_code", TEXT, width=3)


def read(spark, field, texts, layout=DateLayout.YEAR_FIRST):
    raw_df = make_dataframe(
        spark, Table("", "", (Field(field.name, TEXT),)), [(text,) for text in texts]
    )
    conformed_df = conform_to_schema(
        raw_df, Table("", "", (field,), date_layout=layout)
    )
    columns = (f"raw_{field.name}", field.name, f"rule_{field.name}")
    return {
        text: (value, rule)
        for text, value, rule in conformed_df.select(*columns).collect()
    }


def test_parses_currency_codes(spark):
    expected = {
        "36": ("036", None),
        "643.0": ("643", None),
        "0643": ("643", None),
        "8.9": ("008", None),
        "-5": ("-05", None),
        "-0.5": ("000", None),
        "USDX": ("USD", None),
        " 36": (" 36", None),
        "руб.": ("руб", None),
        "-": ("-", None),
        "1234": ("1234", "too_long"),
        "-123": ("-123", "too_long"),
        "6-43": UNREADABLE,
        "1.2.3": UNREADABLE,
    }
    assert read(spark, CURRENCY_CODE_FIELD, expected) == expected


def test_parses_dates(spark):
    invalid_dates = [
        "31.02.2018",
        "1.2.18",
        "1-2-2018",
        " 1.2.2018",
        "1.2.2018\n",
        "1.1.0000",
    ]
    expected = dict.fromkeys(invalid_dates, (None, "required"))
    expected |= dict.fromkeys(["1.2.2018", "01.02.2018"], (date(2018, 2, 1), None))
    field = Field("day", DATE, required=True)
    assert read(spark, field, expected, DateLayout.DAY_FIRST_DOTTED) == expected


def test_parses_decimals(spark):
    expected = {
        "4.05E+03": (4050, None),
        " +.5 ": (Decimal("0.5"), None),
        "-0.000000005": (Decimal("-0.00000001"), None),
        "0e99": (0, None),
        "1e-999999999": (0, None),
        "999999999999999.99999999": (Decimal("999999999999999.99999999"), None),
    }
    invalid = [
        "999999999999999.999999995",
        "1e999999999999",
        "1,5",
        "1 000",
        "\t1",
        "Infinity",
        " ",
    ]
    expected |= dict.fromkeys(invalid, UNREADABLE)
    assert read(spark, Field("amount", MONEY), expected) == expected


def test_parses_integers(spark):
    expected = {" +007 ": (7, None), str(-(2**63)): (-(2**63), None)}
    expected |= dict.fromkeys([str(2**63), "7.0", "7L", "٧", "1e3"], UNREADABLE)
    assert read(spark, Field("key", BIGINT), expected) == expected


def test_null_markers_require_exact_match(spark):
    expected = dict.fromkeys([*NULL_MARKERS, None], (None, "required"))
    expected |= {text: (text, None) for text in ("Null", "NA ", "яяяя")}
    assert (
        read(spark, Field("name", TEXT, required=True, width=4), expected) == expected
    )


def test_long_malformed_value_does_not_cause_stack_overflow(spark):
    long_text = "1" * 200_000 + "x"
    assert read(spark, Field("amount", MONEY), [long_text]) == {long_text: UNREADABLE}
    assert read(spark, CURRENCY_CODE_FIELD, [long_text]) == {long_text: ("111", None)}


@pytest.mark.parametrize(
    "field",
    [Field("day", DATE), Field("flag", INT), Field("rate", RATE), CURRENCY_CODE_FIELD],
    ids=lambda field: field.name,
)
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from([*"0019--..+e ", "12", "31", "2018-"]), max_size=6
        ).map("".join),
        min_size=150,
    )
)
def test_parsing_arbitrary_text_matches_reference_parser(spark, field, texts):
    expected = {text: parse_field(text, field, DateLayout.YEAR_FIRST) for text in texts}
    assert read(spark, field, texts) == expected

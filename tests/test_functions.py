"""Tests for scalar SQL expressions. The malformed values are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.functions import money, text, times
from nightledger.functions.literals import literal
from nightledger.operators.frames import create_local_df
from nightledger.schemas import TEXT, build_schema

CASES = {
    text.strip: {
        "\u00a0\t a b\u3000\x1f": "a b",
        "\u2009": "",
        "\u200ba": "\u200ba",
        "007": "007",
        None: None,
    },
    text.split_fields: {
        'a;"b;c";;""': ["a", "b;c", None, None],
        '"say ""hi""" ;x"y; ': ['say "hi" ', 'x"y', " "],
        '"open;b;': ['"open', "b", None],
        f'"{"x" * 200_000}"': ["x" * 200_000],
    },
    money.parse_amount: {
        "1046,40": Decimal("1046.40"),
        "-0.005": Decimal("-0.01"),
        "2,00499999999999999999999999999999999999999": Decimal("2.00"),
        "999999999999999,995": Decimal(10**15),
        **dict.fromkeys(
            ["1000000000000000", "1.046,40", "1e3", "+1", ",5", "5,", "٣", "", None]
        ),
    },
    times.parse_timestamp: {
        "2024-02-29 23:59:59.5": datetime(2024, 3, 1),
        "2024-03-10 02:30:00.4999999999": datetime(2024, 3, 10, 2, 30),
        "1960-01-01 00:00:00.6": datetime(1960, 1, 1, 0, 0, 1),
        **dict.fromkeys(
            [
                "2023-02-29 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01",
                "2024-1-1 0:0:0",
                "",
                None,
            ]
        ),
        **dict.fromkeys(
            ["2024-01-01T00:00:00", "2024-01-01 00:00:60", "0000-01-01 00:00:00"]
        ),
    },
    times.parse_date_serial: {
        "45350": datetime(2024, 2, 28),
        "4.535075E4": datetime(2024, 2, 28, 18),
        "45350.999999": datetime(2024, 2, 29),
        "-1": datetime(1899, 12, 29),
        **dict.fromkeys(["3000000", "1e300", "NaN", None]),
    },
    times.file_date: {
        "terminals_o1.v2_29022024.xlsx": datetime(2024, 2, 29),
        "terminals_01032024": datetime(2024, 3, 1),
        **dict.fromkeys(
            [
                "terminals_30022024.xlsx",
                "terminals_01032024_final.xlsx",
                "terminals01032024.xlsx",
            ]
        ),
    },
}


def evaluate_function(spark, function, values: list) -> list:
    df = create_local_df(
        spark, [(value,) for value in values], build_schema(value=TEXT)
    )
    return [result for (result,) in df.selectExpr(function("value")).collect()]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_returns_expected_values(spark, function):
    assert evaluate_function(spark, function, list(CASES[function])) == list(
        CASES[function].values()
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ;"я\\'), min_size=2, max_size=8), min_size=1, max_size=40
    ),
    st.booleans(),
)
def test_split_fields_parses_csv_writer_output(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=";", quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert (
        evaluate_function(spark, text.split_fields, buffer.getvalue().splitlines())
        == expected
    )


def test_sql_literals_round_trip(spark):
    values = (
        "it's a \\ path",
        -(2**63),
        datetime(2024, 3, 10, 2, 30, 0, 5),
        datetime.max.date(),
        times.MICROSECOND,
    )
    assert tuple(spark.range(1).selectExpr(*map(literal, values)).first()) == values

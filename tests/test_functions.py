import csv
import io
import math
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from slotledger import functions
from slotledger.functions.cells import split_cells
from slotledger.schema import MONEY_TYPE
from slotledger.sources.tables import create_small_df
from tests.support import march


@pytest.fixture(scope="module")
def evaluate(spark):
    def apply_to_values(column_fn, values, data_type="string"):
        df = create_small_df(spark, enumerate(values), f"place int, value {data_type}")
        return [
            row[1]
            for row in sorted(df.select("place", column_fn(F.col("value"))).collect())
        ]

    return apply_to_values


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_cases(column_fn, cases, data_type="string"):
        assert dict(zip(cases, evaluate(column_fn, cases, data_type))) == cases

    return assert_cases


def test_device_type_is_mobile_only_for_exact_prefix(check):
    mobile = dict.fromkeys(["无线端", "无线端-APP", "无线端视频"], "M")
    check(
        functions.device_type,
        mobile | dict.fromkeys(["x无线端-APP", " 无线端", "", None], "PC"),
    )


def test_collapse_media_type_matches_subchannel_marker_at_any_position(check):
    unchanged = {text: text for text in ["无线端视频", "无线端－APP", "portal", None]}
    collapsed = dict.fromkeys(["无线端", "无线端-APP", "x无线端-APP"], "无线端")
    check(functions.collapse_media_type, unchanged | collapsed)


def test_coerce_date_accepts_only_valid_dates_in_two_formats(check):
    valid = dict.fromkeys(["2018-03-01", "2018/3/1", " 2018-3-01 "], march(1))
    invalid = [
        "2018-02-29",
        "2018-03",
        "2018-03/01",
        "18-3-1",
        "2018-03-01 10:00",
        "2018-03-01\n",
    ]
    valid["2016/2/29"] = date(2016, 2, 29)
    check(
        functions.coerce_date,
        valid | dict.fromkeys([*invalid, "0000-01-01", "junk", "", None]),
    )


def test_parse_number_accepts_integers_formatted_as_floats(check):
    valid = {"1001.0": 1001, " -7 ": -7, " 007.00 ": 7, str(-(2**63)): -(2**63)}
    invalid = [
        "1001.5",
        "1.",
        ".0",
        "+5",
        "1e3",
        "１２",
        "\t5",
        "1,200",
        str(2**63),
        "",
        None,
    ]
    check(
        lambda col: functions.parse_number(col, LongType()),
        valid | dict.fromkeys(invalid),
    )


def test_parse_number_returns_exact_decimal_or_null(check):
    valid = {
        text: Decimal(text)
        for text in ["12.5", " -3.2500 ", "9999999999999999.99", "0012"]
    }
    invalid = ["1.005", "10000000000000000", "1.", "1e2", "¥5"]
    check(
        lambda col: functions.parse_number(col, MONEY_TYPE),
        valid | dict.fromkeys(invalid),
    )


def test_clean_placeholder_replaces_only_all_hyphen_values(check):
    unchanged = {text: text for text in ["-5", "5-", "- -", "－", "", None]}
    check(functions.clean_placeholder, {"-": "0", " -- ": "0"} | unchanged)


def test_estimate_parsing_handles_numbers_placeholders_blanks_and_invalid_text(check):
    valid = {"-": 0.0, "--": 0.0, "-5": -5.0, " 12.5 ": 12.5, "": None, " ": None}
    invalid = ["abc", "1,200", "1e3", "NaN", "Infinity", "5\n", "5d"]
    check(functions.parse_estimate, valid | dict.fromkeys(invalid))
    expected_flags = dict.fromkeys(valid, False) | dict.fromkeys(invalid, True)
    check(functions.is_unreadable_estimate, expected_flags)


def test_zero_is_converted_to_null(check):
    check(functions.zero_to_null, {0: None, -1: -1, None: None}, "bigint")


def test_day_predicates_are_never_null(check):
    cases = {march(1): True, march(2): False}
    check(
        lambda _: functions.on_days([march(1)], "value"), cases | {None: False}, "date"
    )
    check(
        lambda _: functions.on_days([march(1), None], "value"),
        cases | {None: True},
        "date",
    )
    check(
        lambda _: functions.on_days([], "value"), {march(1): False, None: False}, "date"
    )


def test_non_finite_doubles_are_formatted_as_null(evaluate):
    values = [math.nan, math.inf, -math.inf, None]
    assert evaluate(functions.plain_decimal, values, "double") == [None] * 4


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=30))
def test_formatted_doubles_round_trip(evaluate, values):
    values = [*values, 1e7, 1e-3, 9.99e-4, 123456789012.5]
    formatted = evaluate(functions.plain_decimal, values, "double")
    assert evaluate(functions.parse_estimate, formatted) == values


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.text('a,"\\ 曝$1'), min_size=2), min_size=30), st.booleans()
)
def test_split_cells_parses_csv_writer_output(evaluate, rows, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(rows)
    assert evaluate(split_cells, buffer.getvalue().splitlines()) == rows


def test_split_cells_returns_null_for_malformed_quoting(check):
    check(
        split_cells,
        dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"', '"a" ,b', 'a,"""', '"a""']),
    )


def test_split_cells_handles_very_long_fields_and_lines(evaluate):
    fields = ['x",' * 100_000, *["y"] * 20_000]
    line = ",".join('"' + field.replace('"', '""') + '"' for field in fields)
    assert evaluate(split_cells, [line]) == [fields]

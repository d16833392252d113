"""Tests for text cleaning, date parsing and calendar functions. The malformed inputs are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tallyworks.functions import dates, text
from tallyworks.functions.columns import bucketize, decode
from tallyworks.functions.numeric import is_finite, money_ratio, percent_change
from tests.helpers import session_settings


def check(spark, column_fn, data_type: str, cases: dict) -> None:
    """Assert that a column function maps each input in `cases` to its expected value."""
    df = spark.createDataFrame(
        [(input_value,) for input_value in cases], f"given {data_type}"
    )
    assert [row[0] for row in df.select(column_fn("given")).collect()] == list(
        cases.values()
    )


def test_placeholders_become_null(spark):
    cases = {
        " Late ": "Late",
        "NULL": None,
        " nan ": None,
        "  ": None,
        None: None,
        "nullable": "nullable",
    }
    check(spark, text.value_or_null, "string", cases)


def test_first_number_ignores_units(spark):
    cases = {
        "20km": 20.0,
        "23.4 km": 23.4,
        "15 minute": 15.0,
        "ca. 3. or 4": 3.0,
        "٣": None,
        "null": None,
        None: None,
    }
    check(spark, text.first_number, "string", cases)


def test_list_entries_preserves_duplicates_and_inner_spaces(spark):
    cases = {
        " Roast  Garlic ,leek,, NaN,LEEK": ["roast  garlic", "leek", "leek"],
        "a": ["a"],
        " , ": [],
        None: [],
    }
    check(spark, text.list_entries, "string", cases)


def test_canonical_label(spark):
    cases = {
        "U.P.I.": "UPI",
        " upi": "UPI",
        "netbanking": "Net Banking",
        "UPI\t": None,
        "cheque": None,
        None: None,
    }
    check(
        spark,
        lambda col: text.canonical_label(col, ["UPI", "Net Banking"]),
        "string",
        cases,
    )


def test_first_keyword_matches_in_list_order(spark):
    cases = {"Rose LOTION": "lotion", "Tulip": "lip", "Rosé": None, None: None}
    check(
        spark,
        lambda col: text.first_keyword(col, ["lotion", "lip", "rose"]),
        "string",
        cases,
    )


@pytest.mark.parametrize("parser_policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_parses_mixed_date_formats(spark, parser_policy):
    valid = [
        "2025-07-01",
        " 2025-7-1 ",
        "01/07/2025",
        "07-01-2025",
        "01-jul-2025",
        "JULY 1, 2025",
        "1-July-2025",
    ]
    invalid = [
        "2025-02-29",
        "13-01-2025",
        "1/7/25",
        "Jul 1, 2025",
        "2025-07-01\n",
        "2025-07-01 10:00",
        "",
        None,
    ]
    cases = {**dict.fromkeys(valid, date(2025, 7, 1)), **dict.fromkeys(invalid)}
    with session_settings(spark, {"spark.sql.legacy.timeParserPolicy": parser_policy}):
        check(spark, dates.parse_typed_date, "string", cases)


def test_two_digit_years_parse_as_2000s(spark):
    check(
        spark,
        dates.parse_short_date,
        "string",
        {"1/2/99": date(2099, 2, 1), "30/2/20": None, "1/2/2020": None},
    )
    check(
        spark,
        dates.parse_month_label,
        "string",
        {"Jan-70": date(2070, 1, 1), "JAN-26": None, "Foo-26": None},
    )


def test_ntz_timestamps_ignore_daylight_saving(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    invalid = [
        "2024-03-10 24:00:00",
        "2024-03-10 10:00:60",
        "2024-03-10T02:30:00",
        "0000-01-01 00:00:00",
    ]
    cases = {" 2024-03-10 02:30:00 ": dst_gap_time, **dict.fromkeys(invalid)}
    check(spark, dates.parse_wall_time, "string", cases)
    start = lit("2024-03-10 01:00:00").cast("timestamp_ntz")
    expected_minutes = {
        dst_gap_time: 90.0,
        datetime(2024, 3, 10, 4): 180.0,
        datetime(2024, 3, 10, 0, 59, 30): -0.5,
    }
    check(
        spark,
        lambda col: dates.minutes_between(start, col),
        "timestamp_ntz",
        expected_minutes,
    )


def test_calendar_functions_match_python_across_year_boundaries(spark):
    days = [
        date(year, 12, 24) + timedelta(days=offset)
        for year in range(2015, 2029)
        for offset in range(18)
    ]
    origin = date(2026, 1, 1)

    def expected_sunday_week(day: date) -> int:
        return int(day.strftime("%U")) + (day.replace(month=1, day=1).isoweekday() != 7)

    function_pairs = [
        (dates.iso_year, lambda day: day.isocalendar().year),
        (dates.sunday_week_of_year, expected_sunday_week),
        (dates.monday_of, lambda day: day - timedelta(days=day.weekday())),
        (
            lambda col: dates.relative_week_number(col, origin),
            lambda day: (day - origin).days // 7 + 1,
        ),
        (
            lambda col: dates.month_from_number(dates.month_number(col)),
            lambda day: day.replace(day=1),
        ),
        (
            lambda col: dates.weekday_name(dates.weekday_number(col)),
            lambda day: day.strftime("%A"),
        ),
    ]
    for column_fn, reference_fn in function_pairs:
        check(
            spark,
            column_fn,
            "date",
            {None: None, **{day: reference_fn(day) for day in days}},
        )


def test_bucketize_has_no_gaps_between_buckets(spark):
    cases = {
        -1.0: "low",
        9.99: "low",
        10.0: "middle",
        19.5: "middle",
        20.0: "high",
        None: None,
    }
    check(
        spark,
        lambda col: bucketize(col, "low", {20: "high", 10: "middle"}),
        "double",
        cases,
    )


def test_decode_falls_back_for_unknown_and_null_codes(spark):
    check(
        spark,
        lambda col: decode(col, {1: "one"}, "other"),
        "bigint",
        {1: "one", 2: "other", None: "other"},
    )


def test_is_finite_rejects_nan_and_infinity(spark):
    cases = {
        1.5: True,
        float("nan"): False,
        float("inf"): False,
        float("-inf"): False,
        None: None,
    }
    check(spark, is_finite, "double", cases)


def test_percent_change_from_zero_is_null(spark):
    check(
        spark,
        lambda col: percent_change(lit(6), col),
        "int",
        {4: 50.0, 0: None, None: None},
    )


def test_money_ratio_is_identical_for_equivalent_fractions(spark):
    rows = [(Decimal("0.10") * count, count) for count in range(1, 50)]
    df = spark.createDataFrame(rows, "total decimal(22,2), people bigint")
    assert {row[0] for row in df.select(money_ratio("total", "people")).collect()} == {
        0.1
    }

"""Tests for column expressions, using hand-calculated expected values."""

import datetime as dt

import pytest
from pyspark.sql.functions import col, transform

from tests.awkward import DST_END_DATE, DST_START_DATE
from tests.compare import collect_rows
from tests.rows import april, period_start
from wattledger.functions import clock, parsing


def assert_function_outputs(
    spark, function, cases: dict, input_type: str = "string"
) -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {input_type}"
    )
    results = [row[0] for row in collect_rows(input_df.select(function(col("value"))))]
    assert dict(zip(cases, results, strict=True)) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(request, spark, settings):
    settings({"spark.sql.ansi.enabled": request.param})
    return spark


def test_parse_number(any_mode):
    valid_cases = {"7": 7.0, " -7.5 ": -7.5, "1.2e+02": 120.0, ".5": 0.5, "+5.": 5.0}
    invalid_inputs = (
        "",
        " ",
        "-",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "1f",
        "0x10",
        "12abc",
        "1,234.5",
        "1 2",
        "7\n",
        "７",
        None,
    )
    assert_function_outputs(
        any_mode, parsing.parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_period(any_mode):
    valid_cases = {"3": 3, "3.0": 3, " 51 ": 51, "-1": -1, "1e1": 10}
    assert_function_outputs(
        any_mode,
        parsing.parse_period,
        valid_cases | dict.fromkeys(("3.7", "x", "3000000000", None)),
    )


def test_parse_iso_day_ignores_time_and_utc_offset(any_mode):
    valid_cases = dict.fromkeys(
        ("2026-04-01", "2026-04-01T23:59:00-08:00", "2026-04-01 junk"), april(1)
    )
    invalid_inputs = (
        "2026-02-29",
        "2026-4-1",
        "2026",
        " 2026-04-01",
        "0000-01-01",
        "04/01/2026",
        None,
    )
    assert_function_outputs(
        any_mode, parsing.parse_iso_day, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_quote_day_uses_month_first_format(any_mode):
    valid_cases = dict.fromkeys(
        ("04/03/2026", "4/3/2026", "2026-04-03T08:00:00"), april(3)
    )
    invalid_inputs = (
        "13/04/2026",
        "02/30/2026",
        "4/3/26",
        "4/3/2026 10:00",
        "End of export",
        None,
    )
    assert_function_outputs(
        any_mode, parsing.parse_quote_day, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_splits_and_unquotes_csv_fields(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        ',"1,234.5", " x " ': ["", "1,234.5", "x"],
        '"say ""hi"", twice",2': ['say "hi", twice', "2"],
        '"unclosed,2': ['"unclosed', "2"],
        '"' + "x" * 200_000 + '",1': ["x" * 200_000, "1"],
    }
    assert_function_outputs(
        spark,
        lambda line: transform(parsing.split_csv_line(line), parsing.unquote),
        cases,
    )


def test_days_have_46_48_or_50_periods(spark):
    assert_function_outputs(
        spark,
        clock.periods_in_day,
        {DST_START_DATE: 46, april(1): 48, DST_END_DATE: 50, None: None},
        "date",
    )


def test_days_start_at_london_midnight(spark):
    days = (
        dt.date(1969, 12, 31),
        DST_START_DATE,
        april(-1),
        DST_END_DATE,
        dt.date(2026, 1, 1),
    )
    expected_starts = {day: period_start(day, 1).replace(tzinfo=None) for day in days}
    assert_function_outputs(
        spark,
        lambda day: clock.slot_start(clock.first_slot(day)),
        expected_starts,
        "date",
    )


def test_bst_timestamp_before_utc_midnight_maps_to_next_settlement_date(spark):
    timestamp = dt.datetime(2026, 4, 1, 23, tzinfo=dt.UTC)
    assert_function_outputs(
        spark, clock.settlement_date_at, {timestamp: april(2)}, "timestamp"
    )
    assert_function_outputs(spark, clock.utc_date, {timestamp: april(1)}, "timestamp")

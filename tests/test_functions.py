"""Tests for column expressions against hand-computed expected values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from macroloom.functions import clock, json_text, parsing, periods, text, units
from tests.tables import day, make_df


def assert_function_outputs(
    spark, function, expected: dict, input_type: str = "string"
) -> None:
    input_df = make_df(spark, f"given {input_type}", [(value,) for value in expected])
    assert (
        dict(input_df.select("given", function(F.col("given"))).collect()) == expected
    )


def test_to_number_accepts_only_finite_decimals(spark):
    expected = {
        "1065.9": 1065.9,
        " +3.10 ": 3.1,
        "1.2E+03": 1200.0,
        "-.5": -0.5,
        "7.": 7.0,
    }
    invalid_inputs = [
        ".",
        "NA",
        "NaN",
        "",
        None,
        "1,234.5",
        "12.5p",
        "1d",
        "0x10",
        "1e999",
        "Infinity",
        "5\n",
    ]
    assert_function_outputs(
        spark, parsing.to_number, expected | dict.fromkeys(invalid_inputs)
    )


def test_to_day_rejects_invalid_dates_and_extra_characters(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2020-1-5": date(2020, 1, 5),
        "9999-12-31": date.max,
    }
    invalid_inputs = [
        "2023-02-29",
        "2023-13-01",
        "2023-01",
        " 2023-01-01",
        "2023-01-01T00:00:00",
        "0000-01-01",
    ]
    assert_function_outputs(
        spark, parsing.to_day, expected | dict.fromkeys(invalid_inputs)
    )


def test_to_first_day_parses_partial_dates_as_period_start(spark):
    expected = {
        "1931": date(1931, 1, 1),
        "1931-04": date(1931, 4, 1),
        "1931-4": None,
        "undated": None,
    }
    assert_function_outputs(spark, parsing.to_first_day, expected)


def test_to_instant_normalizes_both_timestamp_formats_to_utc(spark):
    expected = {
        "2024-03-05 08:30:00-06": datetime(2024, 3, 5, 14, 30),
        "2024-03-05T14:30:00Z": datetime(2024, 3, 5, 14, 30),
        # This wall-clock time falls in the DST gap of the session time zone.
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "1969-12-31 23:59:59+01": datetime(1969, 12, 31, 22, 59, 59),
        "2024-03-05 08:30:00": None,
        "2024-03-05T24:00:00Z": None,
    }
    assert_function_outputs(spark, parsing.to_instant, expected)


def test_to_clock_zero_pads_valid_times(spark):
    expected = {
        "8:5": "08:05",
        "23:59": "23:59",
        "0:00": "00:00",
        "24:00": None,
        "12:60": None,
    }
    assert_function_outputs(spark, parsing.to_clock, expected)


def test_timestamp_conversions_preserve_microseconds_and_wall_clock_time(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 59, 999_999)
    assert_function_outputs(
        spark, clock.epoch_micros, {timestamp: 1_710_037_859_999_999}, "timestamp_ntz"
    )
    assert_function_outputs(
        spark, clock.clock_text, {timestamp: "02:30"}, "timestamp_ntz"
    )
    assert_function_outputs(
        spark, clock.day_text, {timestamp: "2024-03-10"}, "timestamp_ntz"
    )


def test_json_validation_requires_single_complete_object(spark):
    malformed_inputs = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}]',
        "{},{}",
        "{}{}",
        '{"a":1',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1},1] junk',
        '{"a":1},0]',
    ]
    expected = {' {"a": [1, {}]}\n': True, "{}": True} | dict.fromkeys(
        [*malformed_inputs, "[{}]", "", None], False
    )
    assert_function_outputs(spark, json_text.is_json_object, expected)
    assert_function_outputs(
        spark, lambda col: json_text.to_json_object(col).isNotNull(), expected
    )


def test_period_label_of_thursday_for_each_frequency(spark):
    expected = {
        "d": "2024-08-15",
        "w": "2024-08-18",
        "wesu": "2024-08-18",
        "wem": "2024-08-19",
        "wetu": "2024-08-20",
        "wew": "2024-08-21",
        "weth": "2024-08-15",
        "wef": "2024-08-16",
        "wesa": "2024-08-17",
        "bw": "2024-08-18",
        "bwem": "2024-08-19",
        "bwew": "2024-08-21",
        "m": "2024-08-01",
        "q": "2024-07-01",
        "sa": "2024-07-01",
        "a": "2024-01-01",
    }
    labels = {code: day(label) for code, label in expected.items()} | {"y": None}
    assert_function_outputs(
        spark, lambda code: periods.period_label(lit(date(2024, 8, 15)), code), labels
    )


def test_biweekly_period_label_handles_dates_before_anchor(spark):
    period_ends = {
        day("1993-12-19"): day("1993-12-19"),
        day("1993-12-20"): day("1994-01-02"),
    }
    assert_function_outputs(
        spark, lambda col: periods.period_label(col, lit("bw")), period_ends, "date"
    )


def test_calendar_aliases_ignore_case(spark):
    assert_function_outputs(
        spark,
        periods.calendar_alias,
        {"a": "Y", "SA": "2Q", "WeTh": "W-THU", "monthly": None},
    )
    assert set(periods.CALENDAR_ALIASES) == set(periods.FREQUENCY_CODES)


@pytest.mark.parametrize(
    ("value", "base", "per_year", "expected"),
    [
        (
            110.0,
            100.0,
            4,
            [110, 10, 10, 10, 10, 46.41, 9.531018, 38.124072, math.log(110)],
        ),
        (5.0, 0.0, 4, [5, 5, 5, None, None, None, None, None, math.log(5)]),
        (-2.0, 1.0, 1, [-2, -3, -3, -300, -300, -300, None, None, None]),
        (
            1e3,
            1.0,
            260,
            [
                1e3,
                999,
                999,
                99_900,
                99_900,
                None,
                690.775528,
                179_601.637,
                math.log(1e3),
            ],
        ),
        (1.0, None, 12, [1, None, None, None, None, None, None, None, 0]),
    ],
)
def test_convert_units_returns_null_when_undefined(
    spark, value, base, per_year, expected
):
    input_cols = lit(value), lit(base).cast("double"), lit(per_year)
    expected_by_code = dict(
        zip(units.UNIT_CODES, map(pytest.approx, expected), strict=True)
    )
    assert_function_outputs(
        spark, lambda code: units.convert_units(code, *input_cols), expected_by_code
    )


def test_tokenization_lowercases_strips_punctuation_and_preserves_accents(spark):
    expected = {
        "CAFÉ, cafe Café: 2-way": ["2", "cafe", "café", "way"],
        "?!": [],
        None: None,
    }
    assert_function_outputs(spark, text.words, expected)


def test_matches_wildcard_treats_only_asterisk_as_special(spark):
    expected = {"m*sl": True, "M_2*": True, "*": True, "**2**": True, "m_2sl*": True}
    expected |= dict.fromkeys(["m__sl", "m%", "m.2sl", "m_2", "", "m\\_2sl"], False)
    assert_function_outputs(
        spark, lambda pattern: text.matches_wildcard(lit("M_2SL"), pattern), expected
    )


def test_tag_list_round_trip_sorts_and_deduplicates(spark):
    expected = {"b;a c;b": "a c;b", "": ""}
    assert_function_outputs(
        spark, lambda col: text.join_terms(text.split_terms(col)), expected
    )

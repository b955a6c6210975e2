"""Tests for the text, number and date column functions. Edge-case strings are synthetic."""

import math
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, timestamp_seconds

from tallyline.functions import dates, numbers, text
from tests.support import make_df

FEW_EXAMPLES = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def text_lists(alphabet, max_size):
    return st.lists(st.text(alphabet, max_size=max_size), min_size=100, max_size=100)


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert apply_column_function(spark, column_fn, expected, data_type) == expected


@FEW_EXAMPLES
@given(texts=text_lists("a: |😀", 8), separator=st.sampled_from(["::", "|"]))
def test_split_drops_all_or_only_trailing_empty_fields(spark, texts, separator):
    def drop_trailing_empty(fields):
        return drop_trailing_empty(fields[:-1]) if fields[-1:] == [""] else fields

    expected_strict = {
        line: list(filter(None, line.split(separator))) for line in texts
    }
    expected_loose = {
        line: drop_trailing_empty(line.split(separator)) for line in texts
    }
    assert_maps(
        spark, lambda line: text.split_drop_empty(line, separator), expected_strict
    )
    assert_maps(
        spark, lambda line: text.split_drop_trailing(line, separator), expected_loose
    )


@FEW_EXAMPLES
@given(texts=text_lists("a! \t\x00\x1f\x7f 😀", 5))
def test_trim_strips_spaces_and_c0_control_characters(spark, texts):
    assert_maps(
        spark, text.trimmed, {value: value.strip(text.BLANK_CHARS) for value in texts}
    )


@FEW_EXAMPLES
@given(texts=text_lists("0019+-.e \x00\x7f٣f", 5))
def test_number_parsers_match_regex_reference(spark, texts):
    texts = [
        *texts,
        "2147483647",
        "2147483648",
        "-2147483648",
        "9" * 10,
        "0" * 11,
        "1e999",
    ]

    def build_expected(pattern, convert, in_range):
        trimmed = {value: value.strip(text.BLANK_CHARS) for value in texts}
        parsed = {
            raw: convert(token)
            for raw, token in trimmed.items()
            if re.fullmatch(pattern, token)
        }
        return dict.fromkeys(texts) | {
            value: n for value, n in parsed.items() if in_range(n)
        }

    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    assert_maps(
        spark,
        numbers.parse_int,
        build_expected("[+-]?[0-9]+", int, lambda n: -(2**31) <= n < 2**31),
    )
    assert_maps(
        spark, numbers.parse_count, build_expected("[0-9]{1,10}", int, math.isfinite)
    )
    assert_maps(
        spark,
        numbers.parse_decimal,
        build_expected(decimal_pattern, float, math.isfinite),
    )


def test_field_supports_positive_and_negative_indexes(spark):
    fields = lit(["a", "b", "c"])
    row = (
        spark.range(1)
        .select(*(text.field(fields, index) for index in (1, 3, -1, -3, 4, -4)))
        .first()
    )
    assert tuple(row) == ("a", "c", "c", "a", "", "")


def test_null_is_formatted_as_empty_field(spark):
    df = make_df(spark, [("a", None, 3)], "x string, y int, z int")
    formatted_df = df.select(
        text.format_key_value_line(["x", "y"], ["y", "z"]),
        text.format_tuple_line("x", "y", "z"),
    )
    assert tuple(formatted_df.first()) == ("a,\t,3", "(a,,3)")


def test_format_ratio_uses_exact_half_up_rounding(spark):
    pairs = [(total, n) for total in range(-45, 90) for n in (1, 4, 20, 33)] + [
        (2**62 + 1, 4)
    ]
    ratio_col = numbers.format_ratio(col("total"), col("n"), 1)
    rows = (
        make_df(spark, [*pairs, (0, 0)], "total bigint, n bigint")
        .select(ratio_col)
        .collect()
    )
    expected = [
        (Decimal(total) / n).quantize(Decimal("0.1"), ROUND_HALF_UP) + 0
        for total, n in pairs
    ]
    assert [row[0] for row in rows] == [*map(str, expected), None]


def test_format_mean_removes_floating_point_error_before_rounding(spark):
    expected = {
        4.03125: "4.0313",
        4.031249999999: "4.0313",
        4.0312499: "4.0312",
        1234567.0: "1234567.0000",
        -0.00001: "0.0000",
        None: None,
    }
    assert_maps(spark, lambda mean: numbers.format_mean(mean, 4), expected, "double")


def test_mean_of_large_doubles_does_not_overflow(spark):
    df = make_df(spark, [(1.5e308,), (0.5e308,), (None,)], "value double")
    assert df.agg(numbers.finite_mean(col("value"))).first()[0] == 1e308


def test_parse_date_is_lenient_and_rolls_over(spark):
    valid_dates = {
        "1/8/2015": date(2015, 1, 8),
        " \t01/08/2015 0:11": date(2015, 1, 8),
        "1/8/2015/9": date(2015, 1, 8),
        "2/30/2015": date(2015, 3, 2),
        "13/1/2015": date(2016, 1, 1),
        "0/0/2022": date(2021, 11, 30),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid_dates = [
        "2015-01-08",
        "1/8/15",
        "1/8/20155",
        "001/8/2015",
        "1/ 8/2015",
        "+1/8/2015",
        "",
        None,
    ]
    assert_maps(spark, dates.parse_date, valid_dates | dict.fromkeys(invalid_dates))


def test_weeks_start_on_sunday_and_null_date_has_no_weekday(spark):
    week = [date(2015, 1, day) for day in range(4, 11)]
    labels = dict(zip([*week, None], "SUN MON TUE WED THR FRI SAT 0".split()))
    assert_maps(
        spark, lambda day: dates.weekday_label(dates.weekday_index(day)), labels, "date"
    )
    assert_maps(spark, dates.week_start, dict.fromkeys(week, week[0]), "date")


def test_utc_date_ignores_session_time_zone(spark):
    expected = {86_399: date(1970, 1, 1), 86_400: date(1970, 1, 2)}
    assert_maps(
        spark,
        lambda seconds: dates.utc_date(timestamp_seconds(seconds)),
        expected,
        "bigint",
    )

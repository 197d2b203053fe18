"""Test column expressions against hand-computed values and Python's own parsers.

The malformed inputs are synthetic test data.
"""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tallyhouse.functions import dates, fields, numbers, text
from tests.support import make_df, collect_rows


def evaluate_expression(spark, expression, inputs, *types):
    """Evaluate the expression on each input: a string, or a value or tuple matching ``types``."""
    schema = ", ".join(
        f"c{i} {data_type}" for i, data_type in enumerate(types or ["STRING"])
    )
    df = make_df(
        spark, [value if len(types) > 1 else (value,) for value in inputs], schema
    )
    return [
        value for (value,) in collect_rows(df.select(expression(*map(col, df.columns))))
    ]


def assert_cases(spark, expression, cases, *types):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, *types))) == cases
    )


def null_cases(*inputs):
    return dict.fromkeys([*inputs, "", None])


def test_parse_integer_accepts_only_sign_digits_and_spaces(spark):
    valid = {" +07 ": 7, "-2147483648": -(2**31), "0" * 40 + "1": 1}
    invalid = null_cases("2147483648", "1.0", "1e2", "\t1", "1\n", "- 1", "٣")
    assert_cases(
        spark, lambda value: numbers.parse_integer(value, "int"), valid | invalid
    )


def test_parse_identifier_accepts_only_digits(spark):
    assert_cases(
        spark,
        numbers.parse_identifier,
        {"9" * 18: 10**18 - 1} | null_cases("1" * 19, "+1", " 1"),
    )


def test_parse_finite_rejects_non_finite_values_and_java_literals(spark):
    valid = {"1.": 1.0, " -.5e1 ": -5.0, "1e-999": 0.0}
    assert_cases(
        spark,
        numbers.parse_finite,
        valid | null_cases("NaN", "inf", "1e999", "1d", "0x1p3", "."),
    )


def test_first_number(spark):
    assert_cases(
        spark,
        numbers.first_number,
        {"about 76 min 3": 76, "-2": 2} | null_cases("none", "9" * 10),
    )


def test_truncated_quotient_rounds_toward_zero(spark):
    cases = {(7, 2): 3, (-7, 2): -3, (7, 0): None, (2**62 + 1, 1): 2**62 + 1}
    assert_cases(spark, numbers.truncated_quotient, cases, "BIGINT", "BIGINT")


def test_rounded_quotient_rounds_half_away_from_zero(spark):
    cases = {(201, 200): Decimal("1.01"), (-201, 200): Decimal("-1.01"), (1, 0): None}
    assert_cases(
        spark, lambda a, b: numbers.rounded_quotient(a, b, 2), cases, "BIGINT", "BIGINT"
    )


def test_round_half_even_matches_numpy(spark):
    values = [n / 1000 for n in range(-2005, 2006, 5)]
    cases = dict(zip(values, np.round(values, 2)))
    assert_cases(
        spark, lambda value: numbers.round_half_even(value, 2), cases, "DOUBLE"
    )


def test_date_differences_count_calendar_boundaries(spark):
    year_boundary = (date(2023, 12, 31), date(2024, 1, 1))
    whole_year = (date(2024, 1, 1), date(2024, 12, 31))
    assert_cases(
        spark, dates.months_crossed, {year_boundary: 1, whole_year: 11}, "DATE", "DATE"
    )
    assert_cases(
        spark, dates.years_crossed, {year_boundary: 1, whole_year: 0}, "DATE", "DATE"
    )


def test_parse_date_requires_valid_date_in_allowed_format(spark):
    leap_day = {"2024-02-29": date(2024, 2, 29)}
    invalid = null_cases("2023-02-29", "2024", "2024-02-29 10:00", "0000-01-01")
    assert_cases(
        spark,
        dates.parse_date,
        leap_day | invalid | null_cases("2024-3-7", "March 7, 2024"),
    )
    lenient = (
        leap_day
        | invalid
        | dict.fromkeys(["2024-3-7", "March 7, 2024"], date(2024, 3, 7))
    )
    assert_cases(
        spark, lambda value: dates.parse_date(value, False, ["MMMM d, yyyy"]), lenient
    )


def test_parse_ctime_round_trips_including_dst_gap(spark):
    timestamps = [
        datetime(2024, month, 10 - month % 2, 2, 30, 59) for month in range(1, 13)
    ]
    valid = {ts.ctime(): ts for ts in [*timestamps, datetime(2024, 3, 10, 2, 30)]}
    invalid = null_cases(
        "Fri Feb 30 10:00:00 2024", "Feb 1 10:00:00 2024", "Fri Feb 1 1:00:00 2024"
    )
    assert_cases(spark, dates.parse_ctime, valid | invalid)


def test_parse_short_timestamp_maps_two_digit_years_to_2000s(spark):
    valid = {"12/31/99 23:59": datetime(2099, 12, 31, 23, 59)}
    assert_cases(
        spark,
        dates.parse_short_timestamp,
        valid | null_cases("1/31/99 23:59", "13/01/24 00:00"),
    )


def test_hour_start_ignores_session_time_zone(spark):
    cases = {
        datetime(2024, 3, 10, hour, 59, 59): datetime(2024, 3, 10, hour)
        for hour in range(24)
    }
    assert_cases(spark, dates.hour_start, cases, "TIMESTAMP_NTZ")


def test_list_items_trims_whitespace_and_drops_empty_items(spark):
    assert_cases(
        spark,
        text.list_items,
        {" a b ,,\tc\xa0\n, ,a": ["a b", "c", "a"], "": [], None: None},
    )


def test_full_name_coalesces_or_propagates_nulls(spark):
    assert_cases(
        spark,
        text.full_name,
        {("A", None): "A ", (None, None): " "},
        "STRING",
        "STRING",
    )
    strict = {("A", "B"): "A B", ("A", None): None}
    assert_cases(
        spark, lambda a, b: text.full_name(a, b, False), strict, "STRING", "STRING"
    )


def test_locate_ignore_case_returns_position_in_original_string(spark):
    cases = {"İİMIchel": 3, "mic": 1, "Míc": 0, None: None}
    assert_cases(spark, lambda name: text.locate_ignore_case("Mic", name), cases)


def test_address_city(spark):
    cases = {"1 St,  Port Town , QA 1": "Port Town  (QA)", "a,b,": "b  ()"}
    assert_cases(spark, text.address_city, cases | null_cases("1 St, Town"))


def test_first_matching_label_uses_first_true_condition(spark):
    def classify_size(value):
        return text.first_matching_label(
            {"small": value < 10, "medium": value < 100}, "other"
        )

    assert_cases(
        spark,
        classify_size,
        {1: "small", 10: "medium", 100: "other", None: "other"},
        "INT",
    )


def test_parse_json_object_requires_single_complete_object(spark):
    cases = {' {"a": 1, "b": [2]}\r': {"a": "1"}, '{"b": "NaN"}': {"a": None}}
    cases |= null_cases(
        '{"b": NaN}', '{"a": 1},"x":1', '{"a": 1},"ended":true}', '{"a": 1}]'
    )
    invalid = null_cases(
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1}}',
        '{"a": 1',
        "{'a': 1}",
        "[{}]",
        "1",
        "null",
    )
    assert_cases(
        spark, lambda body: fields.parse_json_object(body, "a STRING"), cases | invalid
    )


def decoded_fields(record):
    return transform(fields.split_csv_fields(record), fields.unquote)


def test_stray_quotes_preserve_csv_field_boundaries(spark):
    assert_cases(
        spark,
        decoded_fields,
        {'24" screen,"a,b" ,"c"\n': ['24" screen', "a,b ", "c\n"]},
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.text('ab ,"\r\n\\é'), min_size=2), min_size=10))
def test_csv_parsing_round_trips_python_csv_output(spark, records):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(records)

    def parse(csv_text):
        return transform(fields.split_csv_records(csv_text), decoded_fields)

    assert evaluate_expression(spark, parse, [buffer.getvalue()]) == [records]


def test_csv_parsing_handles_long_fields_and_wide_records(spark):
    long_field_record = '"' + 'x""' * 100_000 + '",end'
    wide_record = "," * 50_000
    assert evaluate_expression(
        spark, decoded_fields, [long_field_record, wide_record]
    ) == [
        ['x"' * 100_000, "end"],
        [""] * 50_001,
    ]

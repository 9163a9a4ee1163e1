"""Tests for column expressions. The malformed timestamps, addresses and CSV lines are synthetic."""

import hashlib
import math
from datetime import datetime

from flowloom.functions.addresses import clean_address, node_id, subnet_key
from flowloom.functions.csv_fields import (
    parse_header,
    if_present,
    split_fields,
    suffix_duplicate_names,
)
from flowloom.functions.numbers import (
    coerce_numeric,
    is_number_text,
    read_number,
    zero_non_finite,
)
from flowloom.functions.text import short_key, stripped
from flowloom.functions.times import (
    day_first_time,
    epoch_micros,
    floor_time,
    month_first_time,
)
from flowloom.operators.sessions import binary_label
from tests.support import evaluate_column_function


def assert_column_results(spark, function, cases, input_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, function, list(cases), input_type),
            )
        )
        == cases
    )


def test_strips_only_leading_and_trailing_unicode_whitespace(spark):
    assert_column_results(
        spark,
        stripped,
        {"\t a b \r\n": "a b", "\u3000 ": "", "\u200ba": "\u200ba", None: None},
    )


def test_parses_day_first_timestamps(spark):
    cases = {
        "3/7/2017 8:55": datetime(2017, 7, 3, 8, 55),
        " 24/07/2015 04:09:48 PM ": datetime(2015, 7, 24, 16, 9, 48),
        "1/2/2024 12:00:01 am": datetime(2024, 2, 1, 0, 0, 1),
        "1/2/2024 12:12:12 Pm": datetime(2024, 2, 1, 12, 12, 12),
        "12/12/2024 1:12:12 AM": datetime(2024, 12, 12, 1, 12, 12),
        "29/2/2024 12:30": datetime(2024, 2, 29, 12, 30),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    assert_column_results(spark, day_first_time, cases)


def test_invalid_and_unsupported_timestamps_parse_to_null(spark):
    out_of_range = [
        "31/02/2017 8:55",
        "29/2/2023 1:00",
        "1/13/2024 1:00",
        "1/1/2024 24:00",
        "1/1/2024 1:00:60",
    ]
    invalid_am_pm = ["1/1/2024 0:00:00 AM", "1/1/2024 13:00:00 PM", "1/1/2024 1:00 PM"]
    unsupported = [
        "2024-03-10",
        "2024",
        "2024-3-1 1:00:00",
        "2024-03-10T01:00:00",
        "1/1/24 1:00",
        "now",
        "",
        None,
    ]
    assert_column_results(
        spark, day_first_time, dict.fromkeys(out_of_range + invalid_am_pm + unsupported)
    )


def test_parses_month_first_timestamps(spark):
    cases = {
        "6/13/2010 23:57": datetime(2010, 6, 13, 23, 57),
        "06/03/2010 9:05:41\t": datetime(2010, 6, 3, 9, 5, 41),
        "2010-06-13 09:05:41": datetime(2010, 6, 13, 9, 5, 41),
        "13/6/2010 23:57": None,
        "6/13/2010 9:05:41 PM": None,
    }
    assert_column_results(spark, month_first_time, cases)


def test_floor_time_aligns_to_window_start_including_before_epoch(spark):
    cases = {
        datetime(2024, 3, 10, 2, 0, 19, 999_999): datetime(2024, 3, 10, 2, 0, 0),
        datetime(2024, 3, 10, 2, 0, 20): datetime(2024, 3, 10, 2, 0, 20),
        datetime(1960, 1, 1, 23, 59, 39): datetime(1960, 1, 1, 23, 59, 20),
    }
    assert_column_results(spark, lambda ts: floor_time(ts, 20), cases, "timestamp_ntz")


def test_epoch_micros_preserves_fractional_seconds(spark):
    assert_column_results(
        spark,
        epoch_micros,
        {datetime(1970, 1, 1, 0, 0, 2, 5): 2_000_005},
        "timestamp_ntz",
    )


def test_node_id_is_md5_prefix(spark):
    cases = {
        address: int(hashlib.md5(address.encode()).hexdigest()[:15], 16)
        for address in ("", "nan", "hôte")
    }
    assert_column_results(spark, node_id, {"10.0.0.1": 112830761024292518, **cases})


def test_null_and_blank_addresses_are_distinct_hosts(spark):
    assert_column_results(
        spark, clean_address, {None: "nan", " ": "", "\t10.0.0.1": "10.0.0.1"}
    )


def test_subnet_keys(spark):
    cases = {
        "10.0.1.3": "10.0.1",
        "010.00.1": "10.0.1",
        "999.1.2.x": "999.1.2",
        "+1.-2.-0": "1.-2.0",
    }
    overflow_cases = {"9" * 30 + ".1.2": "9" * 30 + ".1.2"}
    fallback_cases = dict.fromkeys(
        ["a.b.c.d", "1.2", "fe80::1", "1..2.3", "1.2.3x", "nan", ""], "0.0.0"
    )
    assert_column_results(spark, subnet_key, cases | overflow_cases | fallback_cases)


def test_binary_label_treats_everything_except_normal_as_attack(spark):
    assert_column_results(
        spark, binary_label, {" NORMAL ": 0, "Attack": 1, "": 1, None: 1}
    )


def test_non_finite_values_become_zero(spark):
    values = [-5.0, None, math.nan, math.inf, -math.inf]
    assert evaluate_column_function(spark, zero_non_finite, values, "double") == [
        -5,
        0,
        0,
        0,
        0,
    ]


def test_parses_numeric_strings(spark):
    numbers = {
        "1": 1.0,
        " -2.5e3 ": -2500.0,
        ".5": 0.5,
        "7.": 7.0,
        "INF": math.inf,
        "-Infinity": -math.inf,
    }
    assert_column_results(spark, read_number, numbers)
    non_numeric = ["1f", "0x10", ".", "1e", "NAN", " "]
    assert_column_results(
        spark,
        is_number_text,
        dict.fromkeys(numbers, True) | dict.fromkeys(non_numeric, False),
    )
    assert_column_results(
        spark,
        coerce_numeric,
        {
            "80.0": 80,
            " 22": 22,
            "0x1f90": 0,
            "1d": 0,
            "-": 0,
            "-inf": -math.inf,
            None: 0,
        },
    )


def test_lines_split_at_commas_outside_quotes(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b",c': ["a,b", "c"],
        ',"say ""hi""","",': ["", 'say "hi"', "", ""],
        'a,"left, open': ["a", '"left, open'],
    }
    assert_column_results(spark, split_fields, cases)


def test_very_long_quoted_field_is_parsed_intact(spark):
    field = 'x,"' * 100_000
    assert evaluate_column_function(
        spark, split_fields, ['"' + field.replace('"', '""') + '",end']
    ) == [[field, "end"]]


def test_missing_value_tokens_are_matched_exactly(spark):
    assert_column_results(
        spark,
        if_present,
        {"": None, "N/A": None, "null": None, "NONE": "NONE", " NA": " NA"},
    )


def test_headers_are_renamed_before_duplicates_are_suffixed(spark):
    cases = {
        ' Source IP,Src IP, a ,"a",A,a': ["Src IP", "Src IP.1", "a", "a.1", "A", "a.2"]
    }
    assert_column_results(
        spark,
        lambda header: suffix_duplicate_names(
            parse_header(header, {"Source IP": "Src IP"})
        ),
        cases,
    )


def test_short_key_distinguishes_long_strings_with_common_prefix(spark):
    keys = evaluate_column_function(
        spark, short_key, ["tcp", "x" * 50_000 + "a", "x" * 50_000 + "b"]
    )
    assert keys[0] == "tcp" and keys[1] != keys[2] and len(keys[1]) == 64

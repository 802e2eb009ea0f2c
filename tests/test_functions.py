"""Test the column functions. The unparsable input strings are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support.rows import at, column, create_df
from wardworks.functions import dates, numbers, parsing, text

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"

TEXT_CASES = {
    text.trim_spaces: {
        " a b ": "a b",
        f"{NBSP} é{EM_SPACE}": "é",
        "\ta\n": "\ta\n",
        "  ": "",
        None: None,
    },
    text.blank_to_null: {" 01 ": "01", "": None, f" {NBSP}": None, "\t": "\t"},
    text.clean_label: {
        " open ": "OPEN",
        " ": "",
        f"großé{NBSP}": "GROẞÉ",
        "ﬁᾳŉ": "ﬁᾼŉ",
        None: None,
    },
    parsing.parse_timestamp: {
        "2024-02-29": at("2024-02-29"),
        " 2024-03-10 02:30:00 ": at("2024-03-10 02:30"),
        f"{NBSP}2024-01-02T03:04:05.678901": at("2024-01-02 03:04:05.678901"),
        "1582-10-10": at("1582-10-10"),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024",
                "2024-1-2",
                "2024-01-02 03:04",
                "0000-01-01",
                "now",
                "",
                None,
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-02 24:00:00",
                "2024-01-02T03:04:05Z",
                "2024-01-02\n",
                "2024-01-02 03:04:05.1234567",
            ]
        ),
    },
    parsing.parse_int: {
        **{
            "12": 12,
            "12.0": 12,
            "12.5": 13,
            "-12.5": -13,
            f" +7{NBSP}": 7,
            "1e2": 100,
            ".5": 1,
            "5.": 5,
        },
        **{
            "2147483647.4": 2**31 - 1,
            "-2147483648": -(2**31),
            "0.4999999999999999999999": 0,
            "1e-999999999": 0,
        },
        **dict.fromkeys(
            [
                "2147483647.5",
                "99999999999",
                "1e999999999",
                "n/a",
                "1 2",
                "٣",
                "1\t",
                "0x1F",
                "",
                None,
            ]
        ),
    },
    parsing.parse_double: {
        **{"-87.5": -87.5, f"{EM_SPACE}41 ": 41.0, "+.5E1": 5.0},
        **dict.fromkeys(
            [
                "41,83",
                "NaN",
                "Infinity",
                "1e999",
                "1d",
                "1.2.3",
                ".",
                "-",
                "0x1p3",
                "1\n",
                "",
                None,
            ]
        ),
    },
    parsing.parse_boolean: {
        **dict.fromkeys(["true", "T", " Yes", "y", "1"], True),
        **dict.fromkeys(["False", "f", f"NO{NBSP}", "n", "0"], False),
        **dict.fromkeys(["maybe", "2", "true\t", "", None]),
    },
    parsing.twelve_hour_to_iso: {
        "03/04/2025 05:05:09 PM": "2025-03-04 17:05:09",
        " 03/09/2025 02:30:00 AM": "2025-03-09 02:30:00",
        "03/04/2025 12:00:00 AM": "2025-03-04 00:00:00",
        "03/04/2025 12:00:00 PM": "2025-03-04 12:00:00",
        **{
            unchanged: unchanged
            for unchanged in ["03/04/2025 13:00:00 PM", " 2025-03-04", "", None]
        },
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_is_cleaned_and_parsed_with_ansi_on_and_off(spark, function, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    input_df = create_df(
        session, [(value,) for value in TEXT_CASES[function]], "text string"
    ).repartition(1)
    assert (
        dict(input_df.select("text", function(col("text"))).collect())
        == TEXT_CASES[function]
    )


def test_hour_and_day_diffs_count_boundaries_and_ignore_dst(spark):
    cases = [
        (at("2024-01-01 23:59"), at("2024-01-02 00:01"), 1, 1),
        (at("2024-01-01 10:00"), at("2024-01-01 10:59"), 0, 0),
        (at("2024-01-02 00:01"), at("2024-01-01 23:59"), -1, -1),
        (at("2021-03-14 01:30"), at("2021-03-14 02:30"), 1, 0),
        (at("1969-12-31 23:30"), at("1970-01-01 00:30"), 1, 1),
        (at("2024-01-01"), None, None, None),
    ]
    input_df = create_df(
        spark, [case[:2] for case in cases], "start timestamp_ntz, end timestamp_ntz"
    )
    result_df = input_df.select(
        "*",
        dates.hours_between(input_df.start, input_df.end),
        dates.days_between(input_df.start, input_df.end),
    )
    assert [tuple(row) for row in result_df.collect()] == cases


def test_rounding_uses_binary_value_and_rounds_exact_halves_away_from_zero(spark):
    hours_df = create_df(spark, [(-3.0,), (3.0,), (5235.0,), (6770.5,)], "hours double")
    days_df = hours_df.withColumn(
        "days", numbers.round_scaled(hours_df.hours, 2, unit=24)
    )
    assert column(days_df, "days", "hours") == [-0.13, 0.13, 218.13, 282.1]
    assert (
        hours_df.select(
            numbers.round_scaled(numbers.safe_divide(lit(57), lit(800)), 4)
        ).first()[0]
        == 0.0712
    )


def test_composite_key_is_null_if_any_part_is_null(spark):
    df = create_df(
        spark,
        [(7, "2023_MAP"), (None, "2023_MAP"), (7, None)],
        "ward int, version string",
    )
    assert [
        row[0] for row in df.select(text.composite_key(df.ward, df.version)).collect()
    ] == [
        "7_2023_MAP",
        None,
        None,
    ]

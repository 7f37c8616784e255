"""Unit tests for the conversion functions. The malformed inputs are synthetic."""

from __future__ import annotations

import calendar
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.functions import contacts, dates, numbers
from orderloom.functions.catalog import register_functions
from orderloom.functions.sql import quoted
from tests.awkward import AMOUNT_TEXTS, TEXTS
from tests.support import session_settings, collect_tuples

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def apply_sql_function(spark, function, inputs) -> dict:
    df = spark.createDataFrame(pa.table({"text": pa.array(list(inputs), pa.string())}))
    return dict(collect_tuples(df.selectExpr("text", f"{function('text')} AS result")))


def check(spark, function, expected: dict) -> None:
    assert apply_sql_function(spark, function, expected) == expected


def test_order_number_keeps_only_ascii_digits(spark):
    expected = {
        "PO123": 123,
        "PO001-1": 11,
        "po 48-2": 482,
        "-1.5": 15,
        "0" * 30 + "7": 7,
    }
    unparseable = dict.fromkeys([None, "", "PO", "１２", "9223372036854775808"])
    check(spark, numbers.order_number, expected | unparseable)


def test_clean_amount_does_not_correct_malformed_values(spark):
    expected = {
        "Zk 3,410.75": "3410.75",
        "-80": "80",
        "4O5": "45",
        "Zk. 700": "0.7",
        "1.234,56": "1.23456",
        "1e3": "13",
        "5.": "5",
        "0.0000005": "0.000001",
    }
    unparseable = dict.fromkeys(
        [None, "", ".", "7.1.4", "n/a", "999999999999999999.9999995"]
    )
    check(
        spark,
        numbers.clean_amount,
        {k: Decimal(v) for k, v in expected.items()} | unparseable,
    )


def test_formatted_amounts_have_fixed_width(spark):
    expected = {
        "10000": "10,000.00",
        "0": "0.00",
        "-0.004": "0.00",
        "1.005": "1.01",
        " -1234.5 ": "-1,234.50",
        "1.5E+3": "1,500.00",
        "0e400": "0.00",
        "-999999999.994": "-999,999,999.99",
        "999999999.995": "#" * 15,
        "1e99999999999": "#" * 15,
    }
    unparseable = dict.fromkeys([None, "", "10,000", "abc", "1d", "NaN", "12\n", "1e"])
    padded = {text: formatted.rjust(15) for text, formatted in expected.items()}
    check(spark, numbers.format_amount_text, padded | unparseable)


@few_examples
@given(
    st.lists(
        st.from_regex(r"\A[+-]?[0-9]{1,11}\.[0459]{0,30}(e-?[0-9])?\Z"), min_size=30
    )
)
def test_formatted_amounts_match_decimal_arithmetic(spark, texts):
    def format_expected(text: str) -> str:
        with localcontext(prec=80):
            rounded = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
        return "#" * 15 if abs(rounded) >= 10**9 else f"{rounded:15,}"

    check(
        spark,
        numbers.format_amount_text,
        {text: format_expected(text) for text in texts},
    )


def test_conversions_do_not_depend_on_ansi_mode(spark):
    for function in (
        numbers.order_number,
        numbers.clean_amount,
        numbers.format_amount_text,
    ):
        ansi_results = apply_sql_function(spark, function, AMOUNT_TEXTS)
        with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
            check(spark, function, ansi_results)


def test_dates_are_parsed_day_first(spark):
    date_strings = [
        "06-07-2024",
        "6/7/2024",
        "6 July 2024",
        "2024-JUL-06",
        "06072024",
        "06jul2024",
    ]
    edge_cases = {
        "20240706": date(2024, 7, 6),
        "20121213": date(1213, 12, 20),
        "29-02-2024": date(2024, 2, 29),
        "10-10-1582": date(1582, 10, 10),
    }
    check(
        spark,
        dates.parse_date,
        dict.fromkeys(date_strings, date(2024, 7, 6)) | edge_cases,
    )


def test_invalid_dates_parse_to_null(spark):
    invalid = "29-02-2023 07-13-2024 06-07-24 01-01-0000 06-07-2024. 06-MAYMAY-2024 2024-07 soon"
    check(
        spark,
        dates.parse_date,
        dict.fromkeys([*invalid.split(), "06-07-2024 10:00", "", None]),
    )


@few_examples
@given(st.lists(st.dates(), min_size=20), st.text("-/., é\n", min_size=1, max_size=3))
def test_supported_date_formats_round_trip(spark, days, separator):
    expected = {}
    for day in days:
        year = f"{day.year:04}"
        month_name = calendar.month_name[day.month]
        for month in (
            str(day.month),
            f"{day.month:02}",
            month_name,
            month_name[:3].upper(),
        ):
            expected[separator.join([str(day.day), month, year])] = day
            expected[separator.join([year, month, f"{day.day:02}"])] = day
        expected[f"{day.day:02}{day.month:02}{year}"] = day
    check(spark, dates.parse_date, expected)

    def round_trip(text: str) -> str:
        return dates.parse_date(dates.day_text(f"date({text})"))

    check(spark, round_trip, {day.isoformat(): day for day in days})


@pytest.mark.parametrize(
    ("function", "shown"),
    [
        (dates.day_text, "06-MAY-2024"),
        (dates.period, "2024-05"),
        (dates.month_label, "May       2024"),
    ],
)
def test_date_output_formats(spark, function, shown):
    check(
        spark, lambda text: function(f"date({text})"), {"2024-05-06": shown, None: None}
    )


def test_formatting_preserves_date_skipped_by_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        check(
            spark,
            lambda text: dates.day_text(f"date({text})"),
            {"2011-12-30": "30-DEC-2011"},
        )


def test_unknown_date_format_warns_and_returns_null(spark):
    with pytest.warns(UserWarning, match="Invalid Format Specifier: MM/DD"):
        check(
            spark, lambda text: dates.format_date(text, "MM/DD"), {"2024-05-06": None}
        )


def test_extracts_address_parts(spark):
    expected = {
        "12-A, Main Road, -, Northton, Freedonia": [
            "12A Main Road ",
            "Northton",
            "Freedonia",
        ],
        "7,,Quay,Shed 2,Avlo,Brenia": [None, "Avlo", "Brenia"],
        "a,b,c,d,e,f": ["abc", "d", "e"],
        "-,-,-, ,X": [None, None, "X"],
        "Dock 4, Harbour": [None, None, None],
        None: [None, None, None],
    }
    extractors = contacts.ADDRESS_PARTS.values()
    check(
        spark,
        lambda text: f"array({', '.join(extract(text) for extract in extractors)})",
        expected,
    )


def test_contact_number_matches_substring_of_longer_number(spark):
    expected = {"6048-1927": "048-1927", "212 3456": "N/A", None: "N/A"}
    check(
        spark,
        lambda text: contacts.contact_number(text, contacts.SHORT_PHONE_PATTERN),
        expected,
    )


def test_title_case_treats_punctuation_as_word_boundary(spark):
    name = "o'neil-smith &  co.ltd 3COM A_B ÉCOLE"
    check(
        spark,
        contacts.title_case,
        {name: "O'Neil-Smith &  Co.Ltd 3com A_B École", None: None},
    )


def test_match_keys_are_null_for_placeholders(spark):
    check(spark, contacts.name_key, {" A-b. É1": "abÉ1", "...": None})
    check(spark, contacts.email_key, {" A@É.Example ": "a@É.example", "n/a": None})
    check(
        spark,
        contacts.phone_key,
        {"Tel 012-3456": "0123456", "000-0000": None, "12-3456": None},
    )


def test_quoted_string_literals_round_trip(spark):
    values = [text for text in TEXTS if text is not None] + ["it's", r"\'"]
    assert list(spark.sql(f"SELECT {', '.join(map(quoted, values))}").first()) == values


def test_registered_sql_functions(spark):
    register_functions(spark)
    result_df = spark.sql(
        """SELECT to_order_number('PO123'), format_amount('10000'), format_amount(2.675),
                  convert_date('06-07-2024', 'DD-MON-YYYY'),
                  convert_date(DATE '2024-07-06', 'YYYY-MM'),
                  convert_date('06-07-2024', 'other'), clean_amount('1,5'), title_case('a-b')"""
    )
    actual = [
        value.lstrip() if isinstance(value, str) else value
        for value in result_df.first()
    ]
    assert actual == [
        123,
        "10,000.00",
        "2.68",
        "06-JUL-2024",
        "2024-07",
        None,
        15,
        "A-B",
    ]

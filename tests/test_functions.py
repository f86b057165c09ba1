"""Test column expressions against hand-picked cases and plain Python reference implementations."""

import csv
import io
import string
from datetime import date, timedelta

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from doseledger.functions import dates, parsing, ratios, text
from tests.records import make_dataframe


def check(spark, column_fn, input_types: str, expected: dict) -> None:
    """Check ``column_fn`` against ``expected``, which maps each argument or tuple of arguments to its result."""
    schema = ", ".join(
        f"c{index} {data_type}" for index, data_type in enumerate(input_types.split())
    )
    df = make_dataframe(
        spark,
        schema,
        [case if isinstance(case, tuple) else (case,) for case in expected],
    )
    results = df.select(column_fn(*[F.col(column) for column in df.columns])).collect()
    assert dict(zip(expected, [row[0] for row in results])) == expected


def test_names_are_trimmed_and_title_cased(spark):
    expected = {
        " aLEX ": "Alex",
        "smith-jones": "Smith-Jones",
        "O'BRIEN": "O'brien",
        "GP": "Gp",
        "mobile/outreach": "Mobile/Outreach",
        "\télodie\tmay": "\tÉlodie\tMay",
        "3RD st": "3rd St",
        "  ": "",
        None: None,
    }
    check(spark, text.tidy_name, "string", expected)


@given(st.lists(st.text("abZQ9éÉ' -_/.\t\n’😀", max_size=8), min_size=40, max_size=80))
def test_title_case_capitalises_only_first_letter_of_each_word(spark, values):
    delimiters = set(string.whitespace + string.punctuation) - {"'"}
    expected = {
        value: "".join(
            char.upper() if prev in delimiters else char
            for prev, char in zip(f" {value}", value.lower())
        )
        for value in values
    }
    check(spark, text.title_case, "string", expected)


def test_full_name_preserves_case_and_propagates_nulls(spark):
    expected = {
        (" aLEX ", "smith-jones"): "aLEX smith-jones",
        ("Ada", None): None,
        (" ", "Moss"): " Moss",
    }
    check(spark, text.full_name, "string string", expected)


def test_parse_date_accepts_only_valid_year_month_day_dates(spark):
    valid = dict.fromkeys(["2024-01-05", "2024-1-5", " 2024-01-05 "], date(2024, 1, 5))
    invalid = [
        "2024-02-30",
        "05/01/2024",
        "2024",
        "2024-01",
        "24-01-05",
        "20240105",
        "0000-01-01",
        "",
        None,
    ]
    with_extra_chars = [
        "2024-01-05 09:30",
        "2024-01-05T",
        "\t2024-01-05",
        "2024-01-05\n",
        "+2024-01-05",
        "12024-01-05",
    ]
    check(
        spark,
        parsing.parse_date,
        "string",
        valid | dict.fromkeys(invalid + with_extra_chars),
    )


def test_numbers_are_rounded_half_away_from_zero(spark):
    valid = {
        " 2 ": 2,
        "01": 1,
        "2.0": 2,
        "2.5": 3,
        "-2.5": -3,
        "+.4": 0,
        "2.49999999999999999999": 2,
    }
    invalid = ["x", "1e2", "1 2", ".", "NaN", "9" * 30, "", None]
    check(spark, parsing.parse_whole_number, "string", valid | dict.fromkeys(invalid))


def test_rates_are_rounded_from_the_exact_quotient(spark):
    check(
        spark,
        ratios.ratio,
        "bigint bigint",
        {(201, 200): 1.01, (1, 0): None, (10**17, 3 * 10**15): 33.33},
    )
    check(
        spark,
        ratios.percentage,
        "bigint bigint",
        {(1, 800): 0.13, (0, 0): None, (10**13 - 1, 8 * 10**15): 0.12},
    )
    half_even_cases = {(1, 800): 0.12, (3, 800): 0.38, (10**12 + 1, 8 * 10**14): 0.13}
    check(
        spark,
        lambda part, total: ratios.percentage(part, total, half_even=True),
        "bigint bigint",
        half_even_cases,
    )
    check(spark, ratios.point_difference, "double double", {(94.9, 95.0): -0.1})


def test_age_bands_count_calendar_boundaries(spark):
    birth_date = date(2023, 1, 31)
    expected = {
        (birth_date, date(2020, 1, 1)): "Infant (<1yr)",
        (birth_date, date(2023, 12, 31)): "Infant (<1yr)",
        (birth_date, date(2024, 1, 1)): "Toddler (1-2yr)",
        (birth_date, date(2025, 1, 1)): "Preschool (2-5yr)",
        (birth_date, date(2028, 1, 1)): "Child (5-12yr)",
        (birth_date, date(2035, 1, 1)): "Adolescent (12-18yr)",
        (birth_date, date(2041, 1, 1)): "Adult (18-65yr)",
        (birth_date, date(2088, 1, 1)): "Senior (65+yr)",
        (None, date(2024, 1, 1)): "Senior (65+yr)",
    }
    check(spark, dates.age_band, "date date", expected)


def test_milestone_upper_bound_is_inclusive(spark):
    birth_date = date(2019, 3, 15)
    expected = {
        (birth_date, date(2020, 3, 14)): None,
        (birth_date, date(2020, 3, 15)): "1 Year",
        (birth_date, date(2021, 3, 15)): "1 Year",
        (birth_date, date(2021, 3, 16)): "2 Years",
        (birth_date, date(2024, 3, 15)): "2 Years",
        (birth_date, date(2024, 3, 16)): "5 Years",
        (date(2020, 2, 29), date(2021, 2, 28)): "1 Year",
        (None, birth_date): None,
    }
    check(spark, dates.milestone_on, "date date", expected)


def test_working_days_match_numpy_for_every_start_weekday(spark):
    day = timedelta(days=1)
    start_dates = [date(1969, 12, 27) + day * offset for offset in range(7)]
    date_ranges = [
        (start, start + day * length) for start in start_dates for length in range(23)
    ]
    expected = {
        (start, end): int(np.busday_count(start + day, end + day))
        for start, end in date_ranges
    }
    check(spark, dates.working_days_between, "date date", expected)

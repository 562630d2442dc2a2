"""Tests for column expressions. Malformed values are synthetic test data."""

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loanstrata.functions.annuity import (
    implied_log_growth,
    level_installment,
    months_to_repay,
    scheduled_balance,
)
from loanstrata.functions.dates import (
    cohort_month,
    to_utc_ntz,
    month_index,
    month_label,
    resolve_run_time,
)
from loanstrata.functions.numbers import percent
from loanstrata.functions.parsing import parse_as, parse_number, parse_timestamp
from loanstrata.functions.risk import arrears_bucket, balance_at_risk, is_in_default
from loanstrata.functions.rules import all_rules, matching_condition_names
from loanstrata.functions.text import (
    WHITE_SPACE,
    is_blank,
    normal_name,
    normalize_name,
    tidy,
)
from tests.builders import events, table


def assert_column_function(spark, function, cases: dict) -> None:
    """Assert that a column function maps each key of ``cases`` to its expected value."""
    df = table(spark, "value string", *((text,) for text in cases))
    assert dict(df.select("value", function(F.col("value"))).collect()) == cases


def test_tidy_strips_unicode_whitespace_and_converts_nan_to_null(spark):
    padded = f"{WHITE_SPACE}a b{WHITE_SPACE}"
    assert_column_function(
        spark,
        tidy,
        {
            padded: "a b",
            " nan ": None,
            "banana": "banana",
            " ": "",
            "None": "None",
            None: None,
        },
    )


def test_blank_tokens_are_case_sensitive(spark):
    assert_column_function(
        spark,
        is_blank,
        {
            None: True,
            "\t": True,
            " nan": True,
            "None": True,
            "NONE": False,
            "NaN": False,
        },
    )


def test_name_normalization_matches_in_spark_and_python(spark):
    names = {
        " Loan ID ": "loan_id",
        "Int. Rate": "int_rate",
        "City/Region": "city_region",
        "\xa0AÑO  1": "año__1",
    }
    assert_column_function(spark, normal_name, names)
    assert {header: normalize_name(header) for header in names} == names


def test_parses_numbers_and_nulls_invalid_values(spark):
    valid = {
        "1,234.50": 1234.5,
        "007": 7,
        "1,5": 15,
        "1e3": 1000,
        "+.5": 0.5,
        "5.": 5,
        ", 5\xa0": 5,
        "1e308": 1e308,
    }
    invalid = (
        "30d",
        "1f",
        "NaN",
        "inf",
        "1e999",
        "0x1F",
        "1 2",
        ".",
        "-",
        "",
        "1e",
        "\N{FULLWIDTH DIGIT ONE}",
        None,
    )
    assert_column_function(
        spark, lambda col: parse_as(col, "double"), valid | dict.fromkeys(invalid)
    )
    assert_column_function(spark, parse_number, {"1,234.50": None, "-2\n": -2})
    assert_column_function(
        spark, lambda col: parse_number(col).cast("string"), {"-0.00": "0.0"}
    )


def test_parses_integers_with_full_64_bit_precision(spark):
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "0" * 30 + "1": 1,
    }
    assert_column_function(
        spark,
        lambda col: parse_as(col, "bigint"),
        boundary_cases | {"+1,000": 1000, "1.0": None, "1e3": None},
    )


def test_parses_booleans_and_nulls_invalid_values(spark):
    assert_column_function(
        spark,
        lambda col: parse_as(col, "boolean"),
        {" tRUE": True, "False": False, "yes": None, "1": None},
    )


def test_parses_timestamps_and_nulls_invalid_values(spark):
    valid = {
        "2024-1-5": datetime(2024, 1, 5),
        "01/02/2024": datetime(2024, 1, 2),
        "\t2024/2/29 7:05:09 ": datetime(2024, 2, 29, 7, 5, 9),
        "2024-01-05T10:00Z": datetime(2024, 1, 5, 10),
        "2024-01-05T10:00:00+02:00": datetime(2024, 1, 5, 8),
        "2024-12-31 23:45:00.25-00:30": datetime(2025, 1, 1, 0, 15, 0, 250_000),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
    }
    invalid = (
        "2020",
        "10:30",
        "2024-13-01",
        "2025-02-29",
        "0000-01-01",
        "2024-01-05 24:00",
        "2024/1/5T10:00",
        "2024-01",
    )
    assert_column_function(spark, parse_timestamp, valid | dict.fromkeys(invalid))
    assert_column_function(
        spark,
        lambda col: parse_timestamp(col, day_first=True),
        {"01/02/2024": datetime(2024, 2, 1)},
    )


def test_derives_month_labels_from_timestamps(spark):
    months = {"2024-12-31 23:59:59": "2024-12", "1969-01-01": "1969-01"}
    assert_column_function(
        spark, lambda col: cohort_month(parse_timestamp(col)), months | {None: "NaT"}
    )
    assert_column_function(
        spark, lambda col: month_label(month_index(parse_timestamp(col))), months
    )


def test_converts_timezone_aware_timestamps_to_utc(spark):
    dst_overlap_case = {"2025-11-02 01:30:00-08:00": datetime(2025, 11, 2, 9, 30)}
    assert_column_function(
        spark, lambda col: to_utc_ntz(col.cast("timestamp")), dst_overlap_case
    )
    assert resolve_run_time(
        datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2024, 12, 31, 23)


def test_percent_rounds_half_to_even(spark):
    counts_df = table(
        spark,
        "part bigint, whole bigint",
        (1, 800),
        (3, 800),
        (203, 20_000),
        (5, 0),
        (10**15, 3 * 10**15),
    )
    actual = counts_df.select(percent(F.col("part"), F.col("whole"))).collect()
    assert [row[0] for row in actual] == [0.12, 0.38, 1.02, 0.0, 33.33]


def test_loan_is_in_default_when_over_30_days_past_due(spark):
    overrides = [{"days_past_due": days} for days in (30, 31, None, -1)]
    events_df = events(
        spark, *overrides, {"days_past_due": 91, "outstanding_balance": None}
    )
    assert events_df.select(
        is_in_default(), balance_at_risk(), arrears_bucket()
    ).collect() == [
        (False, 0, "1_30"),
        (True, 100, "31_60"),
        (False, 0, "unknown"),
        (False, 0, "unknown"),
        (True, None, "over_90"),
    ]


def test_range_rules_allow_nulls_and_boundary_values(spark):
    overrides = [{"interest_rate": rate} for rate in (-0.01, 0.0, 1.0, 1.01, None)]
    events_df = events(spark, *overrides, {"days_past_due": -1, "loan_id": None})
    reasons = [
        row[0]
        for row in events_df.select(matching_condition_names(all_rules())).collect()
    ]
    assert reasons == [
        "invalid_interest",
        "",
        "",
        "invalid_interest",
        "",
        "invalid_dpd,null_loan_id",
    ]


def test_level_installment_fully_amortizes_loan_over_term(spark):
    loans_df = table(spark, "rate double", (0.0,), (1e-12,), (0.02,))
    principal, rate = lit(1000.0), F.col("rate")
    installment = level_installment(principal, rate, lit(24))
    result_df = loans_df.select(
        months_to_repay(principal, installment, rate),
        scheduled_balance(principal, installment, rate, lit(23))
        * (1 + rate)
        / installment,
        scheduled_balance(principal, installment, rate, lit(30)),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        pytest.approx((24, 1, 0))
    ] * 3


def test_implied_rate_converges_for_extreme_loan_terms(spark):
    terms = [
        (principal, installment, months)
        for principal in (0.01, 1200.0, 1200.0001, 1e12)
        for installment in (1e-6, 100.0, 1e9)
        for months in (1, 2, 12, 360, 20_000)
    ]
    loans_df = table(
        spark, "principal double, installment double, months bigint", *terms
    )
    for principal, installment, months, log_growth in loans_df.select(
        "*", implied_log_growth(*loans_df)
    ).collect():
        present_value = math.fsum(
            installment * math.exp(-log_growth * month)
            for month in range(1, months + 1)
        )
        assert present_value == pytest.approx(principal, rel=1e-9)

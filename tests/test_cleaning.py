"""Tests for type inference and cleaning. Malformed values are synthetic test data."""

from collections import Counter
from datetime import datetime

from loanstrata.operators.cleaning import clean_table, coerce_numbers, normalize_columns
from loanstrata.operators.profile import (
    TypeInferenceRules,
    infer_types,
    profile_columns,
)
from loanstrata.schema import to_ddl
from tests.builders import to_multiset, table

_SAMPLE_DATE = "2024-01-05"
_TYPE_INFERENCE_CASES = {
    "nine_numbers": (["1"] * 9 + ["x", " "], "bigint", "numeric_ratio"),
    "eight_numbers": (["1"] * 8 + ["x", "y", None], "string", "text"),
    "one_fraction": (["1"] * 10 + ["1e3"], "double", "numeric_ratio"),
    "too_long": (["1"] * 10 + [str(2**63)], "double", "numeric_ratio"),
    "eight_due": (
        [_SAMPLE_DATE] * 8 + ["x", "y", "nan"],
        "timestamp",
        "timestamp_ratio",
    ),
    "seven_due": ([_SAMPLE_DATE] * 7 + ["x", "y", "z", ""], "string", "text"),
    "fecha_pago": ([_SAMPLE_DATE] + ["x"] * 10, "timestamp", "name_keyword"),
    "comments": ([_SAMPLE_DATE] + ["x"] * 10, "string", "text"),
    "due_date": (["x"] * 11, "string", "text"),
    "wait_time": (["10.75"] * 11, "double", "numeric_ratio"),
    "flag": (["TRUE", " false"] * 5 + ["None"], "boolean", "true_false"),
    "filler": ([" "] + [None] * 10, "string", "all_blank"),
    "unused": ([None] * 11, "dropped", "all_null"),
    "postcode": (["007"] * 11, "string", "declared"),
}


def test_infer_types_uses_first_matching_rule(spark):
    rows = zip(*(values for values, *_ in _TYPE_INFERENCE_CASES.values()), strict=True)
    raw_df = table(spark, to_ddl(dict.fromkeys(_TYPE_INFERENCE_CASES, "string")), *rows)
    inferred_types_df = infer_types(
        raw_df, TypeInferenceRules(keep_as_text=["postcode"])
    )
    expected = [
        (name, dtype, reason)
        for name, (_, dtype, reason) in _TYPE_INFERENCE_CASES.items()
    ]
    assert to_multiset(
        inferred_types_df, "column_name", "inferred_type", "reason"
    ) == Counter(expected)


def test_colliding_columns_are_coalesced_left_to_right(spark):
    raw_df = table(
        spark,
        "`Loan ID` string, `Int. Rate` double, loan_id bigint",
        ("a", 0.1, 1),
        (None, 0.2, 2),
    )
    normalized_df = normalize_columns(raw_df)
    assert normalized_df.columns == ["loan_id", "int_rate"]
    assert normalized_df.collect() == [("a", 0.1), ("2", 0.2)]


def test_clean_table_drops_blanks_and_deduplicates_per_file(spark):
    raw_df = table(
        spark,
        "`Amount` string, `Odd ``Name` string, unused string, source_file string",
        ("1,000", " a", None, "one.csv"),
        ("1000 ", "a\t", None, "one.csv"),
        ("1000", "a", None, "two.csv"),
        ("nan", " None ", None, "two.csv"),
    )
    cleaned_df = clean_table(raw_df)
    assert cleaned_df.dtypes == [
        ("amount", "bigint"),
        ("odd_`name", "string"),
        ("source_file", "string"),
    ]
    assert to_multiset(cleaned_df) == Counter(
        [(1000, "a", "one.csv"), (1000, "a", "two.csv")]
    )
    assert to_multiset(clean_table(cleaned_df)) == to_multiset(cleaned_df)


def test_typed_and_nested_columns_pass_through(spark):
    row = (10.75, datetime(2024, 1, 5), [1, 2], {"a": 1, "b": 2})
    raw_df = table(
        spark,
        "balance_ts double, at timestamp_ntz, parts array<int>, tags map<string, int>",
        row,
        row,
    )
    assert clean_table(raw_df).collect() == [row]


def test_empty_table_preserves_schema(spark):
    empty_df = table(spark, "amount string, source_file string")
    assert clean_table(empty_df).dtypes == empty_df.dtypes
    profile_df = profile_columns(empty_df).select(
        "column_name", "non_null", "null_pct", "numeric_ratio"
    )
    assert profile_df.collect() == [("amount", 0, 0.0, None)]


def test_coerce_numbers_skips_missing_columns_and_nulls_non_finite_values(spark):
    raw_df = table(
        spark,
        "text string, real double, whole bigint",
        ("30d", float("nan"), 1),
        (" 2 ", float("inf"), None),
    )
    coerced_df = coerce_numbers(raw_df, ["text", "real", "whole", "absent"])
    assert coerced_df.dtypes == [
        ("text", "double"),
        ("real", "double"),
        ("whole", "bigint"),
    ]
    assert coerced_df.collect() == [(None, None, 1), (2.0, None, None)]

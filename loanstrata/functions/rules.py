"""Data quality rules for events. Each rule is a named condition that is true for rows that violate it."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, isnull, lit, when

Rules = Mapping[str, Column]

CRITICAL_FIELDS = ("loan_id", "customer_id", "event_time")


def range_rules() -> dict[str, Column]:
    """Return rules that flag out-of-range values. Nulls pass."""
    return {
        "invalid_dpd": col("days_past_due") < 0,
        "invalid_balance": col("outstanding_balance") < 0,
        "invalid_interest": ~col("interest_rate").between(0, 1),
    }


def not_null_rules() -> dict[str, Column]:
    """Return rules that flag nulls in critical fields."""
    return {f"null_{name}": isnull(name) for name in CRITICAL_FIELDS}


def all_rules() -> dict[str, Column]:
    """Return the range rules followed by the not-null rules."""
    return range_rules() | not_null_rules()


def violates_any(rules: Rules) -> Column:
    """Return whether a row violates at least one rule. Never null."""
    return coalesce(reduce(operator.or_, rules.values()), lit(False))


def matching_condition_names(conditions: Rules) -> Column:
    """Return the comma-separated names of the conditions a row matches, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def failure_counts(rules: Rules) -> list[Column]:
    """Return one aggregate per rule that counts violating rows, aliased to the rule name."""
    return [count_if(condition).alias(name) for name, condition in rules.items()]

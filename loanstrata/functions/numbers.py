"""Sums, fractions and percentages, following the library's conventions for empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, count, count_if, lit, try_divide


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows, from 0 to 1, that match the condition."""
    return try_divide(count_if(condition), count("*"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, or 0 if the denominator is 0.

    Rounds half to even at two decimal places. Uses decimal division so that exact ties round correctly.
    """
    percentage = try_divide(
        (numerator * 100).cast("decimal(20, 0)"), denominator.cast("decimal(20, 0)")
    )
    return coalesce(bround(percentage, 2).cast("double"), lit(0.0))

"""Deduplication to one row per key.

Uses an aggregate instead of a window to get partial aggregation before the shuffle: even a key that
accounts for a third of the table shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from loanstrata.functions.text import quoted


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row per key, comparing ``by`` first and then the other columns in schema order.

    Nulls sort lowest, and null keys form their own group. Every column acts as a tiebreaker, so the result
    is independent of input order and partitioning.
    """
    return _select_row_per_key(df, keys, by, "max")


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum row per key, using the same ordering as :func:`max_row_per_key`."""
    return _select_row_per_key(df, keys, by, "min")


def get_ordering_columns(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> list[str]:
    """Return the sort columns within a key: ``by``, then the other non-key columns in schema order."""
    return [*by, *(name for name in df.columns if name not in (*keys, *by))]


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], agg_func: str
) -> DataFrame:
    order_by = get_ordering_columns(df, keys, by)
    orderable_cols = [
        name for name in order_by if _is_orderable(df.schema[name].dataType)
    ]
    row, sort_key = (
        f"struct({', '.join(map(quoted, names))})"
        for names in (order_by, orderable_cols)
    )
    agg_expr = (
        f"{agg_func}({row})" if row == sort_key else f"{agg_func}_by({row}, {sort_key})"
    )
    deduped_df = df.groupBy(*map(quoted, keys)).agg(expr(agg_expr).alias("_row"))
    return deduped_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )


def _is_orderable(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return all(_is_orderable(field.dataType) for field in dtype)
    if isinstance(dtype, ArrayType):
        return _is_orderable(dtype.elementType)
    return not isinstance(dtype, MapType | VariantType)

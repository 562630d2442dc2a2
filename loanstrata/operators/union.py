"""DataFrame unions that handle schema drift."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from loanstrata.functions.text import quoted


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, casting columns to their :func:`common_type` and filling missing ones with null."""
    types_by_column = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            types_by_column[field.name.lower()].add(field.dataType)
    common_types = {
        name: common_type(dtypes) for name, dtypes in types_by_column.items()
    }
    widened_dfs = (
        df.select(
            *(
                col(quoted(name)).cast(common_types[name.lower()]).alias(name)
                for name in df.columns
            )
        )
        for df in dfs
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        widened_dfs,
    )


def common_type(dtypes: set[DataType]) -> DataType:
    """Return a type that all of the given types can be widened to.

    Mixed integral and fractional types widen to double, mixed dates and timestamps to timestamp, and incompatible
    types to string. Spark's default type coercion would cast strings to numbers and fail.
    """
    dtypes = dtypes - {NullType()} or {StringType()}
    if len(dtypes) == 1:
        return dtypes.pop()
    if all(isinstance(dtype, IntegralType) for dtype in dtypes):
        return LongType()
    if all(isinstance(dtype, NumericType) for dtype in dtypes):
        return DoubleType()
    if dtypes == {DateType(), TimestampNTZType()}:
        return TimestampNTZType()
    if dtypes <= {DateType(), TimestampNTZType(), TimestampType()}:
        return TimestampType()
    return StringType()

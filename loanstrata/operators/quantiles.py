"""Distributed exact quantiles. Spark's built-in exact percentile collects a group's distinct values in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, isnotnull, lit, when

from loanstrata.operators.lookup import LookupTable
from loanstrata.operators.running import (
    SUM,
    before,
    assign_range_buckets,
    with_running_aggregates,
)
from loanstrata.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame, key: str, value_col: str, num_bins: int
) -> DataFrame:
    """Return the ``edges`` that split the non-null values of each ``key`` into ``num_bins`` equal-frequency bins.

    Edge ``j`` is the smallest value whose cumulative frequency is at least ``j / num_bins``.
    """
    histogram = materialize(
        df.where(isnotnull(value_col))
        .groupBy(key, value_col)
        .agg(count("*").alias("_count"))
    )
    bucketed_df = assign_range_buckets(histogram, [key], [value_col])
    cumulative_df = with_running_aggregates(
        bucketed_df, [key], [value_col], _below=before(SUM, col("_count"))
    )
    group_sizes = histogram.groupBy(key).agg(F.sum("_count").alias("_size"))

    scaled_rank = (coalesce("_below", lit(0)) + col("_count")) * num_bins
    edges = (
        F.min(when(scaled_rank >= col("_size") * j, col(value_col)))
        for j in range(1, num_bins)
    )
    return (
        LookupTable(group_sizes, key)
        .join(cumulative_df)
        .groupBy(key)
        .agg(array(*edges).alias("edges"))
    )

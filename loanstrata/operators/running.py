"""Running aggregates over ordered groups of any size.

A window partitioned by loan sends all of a loan's rows to one task, and an unpartitioned window sends the
whole table to one task. This module avoids both bottlenecks in two steps:

1. :func:`assign_range_buckets` splits skewed groups into range buckets of similar size. Small groups are not split.
2. :func:`with_running_aggregates` runs a regular window within each bucket, then merges in the partial
   aggregates of the group's other buckets. This requires one summary row per bucket.

The input rows are shuffled only once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    get,
    greatest,
    isnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    rand,
    struct,
    transform,
    when,
)

from loanstrata.operators.skew import (
    split_points_to_array,
    sample_split_points,
    is_skewed_group,
)
from loanstrata.sources.scratch import materialize

# Whether a row's group was split and, if so, its bucket ID, which increases with the sort order.
_IS_CUT, _SLICE = "_is_cut", "_slice"


def assign_range_buckets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tie_order: Sequence[str] | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Assign range buckets within each ``keys`` group, sorted by ``order_by`` ascending with nulls first.

    Rows that tie on ``order_by`` share a bucket unless ``tie_order`` lists the remaining sort columns (it may
    be empty). In that case, ties too large for one bucket are also split, even if the rows are identical.
    ``sample_from`` is an alternative sampling source with the same keys and order that is cheaper to read than ``df``.
    """
    split_points = sample_split_points(
        df if sample_from is None else sample_from, keys, order_by
    )
    if tie_order is not None and len(set(split_points)) < len(split_points):
        # Materialize the random tiebreaker so it is stable across later reads and retries.
        df = materialize(df.withColumn("_tiebreak", rand()))
        order_by = [*order_by, *tie_order, "_tiebreak"]
        split_points = sample_split_points(df, keys, order_by)

    boundaries = split_points_to_array(split_points, df.select(*keys, *order_by).schema)
    bucket_id = _bisect_right(boundaries, len(split_points), struct(*keys, *order_by))
    is_skewed = is_skewed_group(keys, split_points)
    return df.withColumns(
        {_IS_CUT: is_skewed, _SLICE: when(is_skewed, bucket_id)}
    ).drop("_tiebreak")


def _bisect_right(boundaries: Column, size: int, value: Column) -> Column:
    """Count the sorted ``boundaries`` less than or equal to ``value``, using binary search."""
    strides = lit([2**level for level in reversed(range(size.bit_length() or 1))])

    def search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(boundaries, index + stride) <= target, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(-1), advance) + 1

    # Wrap the value in an array so it is evaluated once instead of at every step.
    return transform(array(value), search)[0]


@dataclass(frozen=True)
class Aggregator:
    """An aggregate function whose partial results can be merged. Null represents empty input."""

    over_rows: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: coalesce(left + right, left, right))
MAX = Aggregator(F.max, greatest)
MIN = Aggregator(F.min, least)
NEAREST_NON_NULL = Aggregator(lambda value: last(value, ignorenulls=True), coalesce)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the non-null values preceding or following each row. Create with :func:`before` or :func:`after`."""

    fold: Aggregator
    value: Column
    looks_back: bool

    def over(
        self, value: Column, window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        """Return the aggregate as a window expression."""
        # Reverse the sort to aggregate following rows, since an unbounded following frame takes quadratic time.
        ordered_window = window.orderBy(
            *map(asc if self.looks_back else desc, order_by)
        )
        return self.fold.over_rows(value).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return the aggregate expression for an entire bucket."""
        if self.fold is not NEAREST_NON_NULL:
            return self.fold.over_rows(self.value)
        agg_func = max_by if self.looks_back else min_by
        return agg_func(self.value, when(self.value.isNotNull(), struct(*order_by)))


def before(aggregator: Aggregator, value: Column) -> RunningAggregate:
    """Aggregate ``value`` over the group's preceding rows. The result is null if they have no non-null values."""
    return RunningAggregate(aggregator, value, looks_back=True)


def after(aggregator: Aggregator, value: Column) -> RunningAggregate:
    """Aggregate ``value`` over the group's following rows. The result is null if they have no non-null values."""
    return RunningAggregate(aggregator, value, looks_back=False)


def with_running_aggregates(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to the output of :func:`assign_range_buckets`. ``order_by`` is the full sort order."""
    bucket_window = Window.partitionBy(*keys, _SLICE)
    partial_df = bucketed_df.withColumns(
        {
            name: agg.over(agg.value, bucket_window, order_by)
            for name, agg in columns.items()
        }
    )
    # Each split point adds at most two buckets, so MAX_SPLIT_POINTS bounds the broadcast size.
    other_buckets_df = broadcast(
        _aggregate_other_buckets(bucketed_df, keys, order_by, columns)
    )
    join_conditions = [
        equal_null(_SLICE, "_of.slice"),
        *(equal_null(key, f"_of.group.{key}") for key in keys),
    ]
    merged_cols = {
        name: agg.fold.join(col(name), col(f"_far.{name}"))
        for name, agg in columns.items()
    }
    return (
        partial_df.join(other_buckets_df, join_conditions, "left")
        .withColumns(merged_cols)
        .drop("_of", "_far", _IS_CUT, _SLICE)
    )


def _aggregate_other_buckets(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    """Return each bucket's key (``_of``) and the aggregates of its group's preceding or following buckets (``_far``)."""
    # The constant keeps the struct non-empty when there are no keys.
    group_key = struct(lit(0), *keys)
    summaries = (
        bucketed_df.where(_IS_CUT)
        .groupBy(
            struct(group_key.alias("group"), col(_SLICE).alias("slice")).alias("_of")
        )
        .agg(*(agg.summary(order_by).alias(name) for name, agg in columns.items()))
    )
    group_window = Window.partitionBy("_of.group")
    running_cols = (
        agg.over(col(name), group_window, ["_of.slice"]).alias(name)
        for name, agg in columns.items()
    )
    return summaries.select("_of", struct(*running_cols).alias("_far"))


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number, per group or globally, sorted by ``order_by`` ascending with nulls last."""
    null_flags = {
        f"_no_{index}": isnull(column) for index, column in enumerate(order_by)
    }
    nulls_last = [
        column for pair in zip(null_flags, order_by, strict=True) for column in pair
    ]
    # Two columns and their null flags are almost always enough for bucketing, and keep the summary scan narrow.
    bucketed_df = assign_range_buckets(
        df.withColumns(null_flags), keys, nulls_last[:4], tie_order=nulls_last[4:]
    )
    cumulative_df = with_running_aggregates(
        bucketed_df, keys, nulls_last, _earlier=before(SUM, lit(1))
    )
    return cumulative_df.withColumn(name, coalesce("_earlier", lit(0)) + 1).drop(
        "_earlier", *null_flags
    )

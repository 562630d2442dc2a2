"""Joins between a large, possibly skewed DataFrame and a lookup table with few rows per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    equal_null,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, NumericType, StructField

from loanstrata.functions.numbers import total
from loanstrata.functions.text import quoted
from loanstrata.operators.skew import sample_split_points, group_bucket_count
from loanstrata.operators.union import common_type

BROADCAST_BYTES = 64 << 20
# Per-row hash table overhead, excluding the values themselves.
_ROW_OVERHEAD_BYTES = 64
_NUMBER_BYTES = 8
_STREAM_SALT_BUCKETS = 16


def fits_broadcast(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Check whether the table fits in ``max_bytes``. Scans the rows, since compressed file sizes are misleading."""
    return (
        table.agg(
            total(
                sum(map(_estimate_value_bytes, table.schema), lit(_ROW_OVERHEAD_BYTES))
            )
        ).first()[0]
        <= max_bytes
    )


def _estimate_value_bytes(field: StructField) -> Column:
    value = col(quoted(field.name))
    dtype = field.dataType
    if isinstance(dtype, NumericType):
        return lit(_NUMBER_BYTES)
    is_numeric_array = isinstance(dtype, ArrayType) and isinstance(
        dtype.elementType, NumericType
    )
    size = (
        array_size(value) * _NUMBER_BYTES
        if is_numeric_array
        else octet_length(value.cast("string"))
    )
    return coalesce(size, lit(0)).cast("bigint")


class LookupTable:
    """A lookup table for null-safe joins on ``key``.

    The table is broadcast only if :func:`fits_broadcast` passes; set ``is_small`` to reuse an earlier result
    of that check. Otherwise it is joined with a shuffle, salting any skewed keys.
    Spark's skew join optimization is not relied on, as it is skipped when an aggregation shares the join key.
    """

    def __init__(self, table: DataFrame, key: str, is_small: bool | None = None):
        self.table = table
        self.key = key
        self._is_small = fits_broadcast(table) if is_small is None else is_small

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        condition: Column | None = None,
        sample_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join a batch or streaming ``df`` to the lookup table on the key and an optional extra ``condition``.

        ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. The join key appears once; other overlapping columns
        get the suffixes ``_x`` (``df``) and ``_y`` (lookup table). ``sample_from`` is an alternative source for
        skew sampling that has the same keys as ``df`` but is cheaper to read.
        """
        shared_cols = set(df.columns) & set(self.table.columns) - {self.key}
        key_type = common_type(
            {side.schema.toNullable()[self.key].dataType for side in (df, self.table)}
        )
        key = col(quoted(self.key)).cast(key_type)
        left = df.withColumnsRenamed(
            {name: f"{name}_x" for name in shared_cols}
        ).withColumn("_wanted", key)
        right = self.table.withColumnsRenamed(
            {name: f"{name}_y" for name in shared_cols}
        )
        right = right.withColumn("_offered", key).drop(self.key)

        join_conditions = [
            equal_null("_wanted", "_offered"),
            *([] if condition is None else [condition]),
        ]
        if self._is_small:
            right = broadcast(right)
        else:
            left, right = _salt_skewed_keys(
                left,
                right,
                left if sample_from is None else sample_from.withColumn("_wanted", key),
            )
            join_conditions.append(col("_salt") == col("_copy"))
        return left.join(right, join_conditions, how).drop(
            "_wanted", "_offered", "_salt", "_copy"
        )


def _salt_skewed_keys(
    df: DataFrame, table: DataFrame, sample_from: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed keys in proportion to their row counts, and replicate the lookup rows once per salt value."""
    if df.isStreaming:
        # Streams cannot be sampled, so salt every key with a small, fixed number of buckets.
        left_salt_count = right_salt_count = lit(_STREAM_SALT_BUCKETS)
    else:
        split_points = sample_split_points(sample_from, ["_wanted"])
        left_salt_count, right_salt_count = (
            group_bucket_count([key], split_points) for key in ("_wanted", "_offered")
        )
    # Salting by partition ID spreads even identical rows and, unlike a random salt, is stable across retries.
    return (
        df.withColumn("_salt", spark_partition_id() % left_salt_count),
        table.withColumn("_copy", explode(sequence(lit(0), right_salt_count - 1))),
    )

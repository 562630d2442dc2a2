"""Detection of skewed keys that have too many rows for one task.

Detection uses a sample whose size does not grow with the input. The sample only affects how work is
partitioned, never the results.
"""

import json
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    from_json,
    lit,
    map_from_entries,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

MAX_SPLIT_POINTS = 16_384
_SPLIT_POINTS_PER_TASK = 16
_SAMPLES_PER_SPLIT_POINT = 16
_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def shuffle_tasks(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> list[Row]:
    """Sample up to :data:`MAX_SPLIT_POINTS` sorted, evenly spaced split points within skewed ``keys`` groups.

    Each row contains ``group`` (the hash of the keys) and ``point`` (the key and ``order_by`` columns as JSON).
    """
    columns = [*keys, *order_by]
    sample_size = (
        min(shuffle_tasks(df) * _SPLIT_POINTS_PER_TASK, MAX_SPLIT_POINTS // 2)
        * _SAMPLES_PER_SPLIT_POINT
    )
    sample = (
        df.select(*columns)
        .sample(sample_size / max(df.count(), sample_size), seed=0)
        .orderBy(*columns)
        .limit(2 * sample_size)
        .select(
            _group_hash(keys).alias("group"),
            to_json(struct(*columns), _MICROSECOND_TIMESTAMP_FORMATS).alias("point"),
        )
        .collect()
    )
    groups = (
        list(group_rows) for _, group_rows in groupby(sample, key=lambda row: row.group)
    )
    return [
        row
        for group_rows in groups
        for row in group_rows[_SAMPLES_PER_SPLIT_POINT::_SAMPLES_PER_SPLIT_POINT]
    ]


def split_points_to_array(
    split_points: Sequence[Row], point_schema: StructType
) -> Column:
    """Convert the output of :func:`sample_split_points` to a literal array of structs."""
    points_json = ",".join(row.point for row in split_points)
    return from_json(
        lit(f"[{points_json}]"), ArrayType(point_schema), _MICROSECOND_TIMESTAMP_FORMATS
    )


def is_skewed_group(keys: Sequence[str], split_points: Sequence[Row]) -> Column:
    """Check whether a row's group contains a split point from :func:`sample_split_points`."""
    return _group_hash(keys).isin(sorted({row.group for row in split_points}))


def group_bucket_count(keys: Sequence[str], split_points: Sequence[Row]) -> Column:
    """Return the number of buckets in a row's group, given the output of :func:`sample_split_points`."""
    bucket_counts = [
        {"group": group, "pieces": count + 1}
        for group, count in Counter(row.group for row in split_points).items()
    ]
    counts_by_group = map_from_entries(
        from_json(
            lit(json.dumps(bucket_counts)), "array<struct<group: bigint, pieces: int>>"
        )
    )
    return when(
        is_skewed_group(keys, split_points), counts_by_group[_group_hash(keys)]
    ).otherwise(1)


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)

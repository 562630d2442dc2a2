"""Trailing-window behaviour metrics for each loan and event time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lag,
    lit,
    unix_date,
    when,
)

from loanstrata.functions.dates import days
from loanstrata.functions.risk import is_in_default
from loanstrata.operators.events import get_loan_timeline
from loanstrata.operators.running import (
    MAX,
    SUM,
    after,
    before,
    assign_range_buckets,
    with_running_aggregates,
)
from loanstrata.sources.extract import Extract

_AGGREGATIONS = {
    "events": SUM,
    "default_events": SUM,
    "max_dpd": MAX,
    "max_balance": MAX,
}
_PARTITION_KEYS = ("loan_id", "block")
_ORDER_COLUMNS = ("at", "is_own")


def compute_trailing_behaviour(
    events_df: DataFrame, period_days: int = 90
) -> DataFrame:
    """Compute counts and maxima per loan over the trailing window ending at each event time.

    The window start is exclusive. ``previous_time`` is the loan's previous event time, even if outside the window.

    A sliding window frame would take quadratic time for loans with many events. Instead, time is split into
    blocks of ``period_days``, so each window is the head of one block plus the tail of the previous block.
    Each row gets an expiry row one period later. The head is then a running aggregate over the preceding original
    rows, and the tail is a running aggregate over the following expiry rows.
    """
    timeline_df = get_loan_timeline(events_df).withColumn(
        "block", floor(unix_date(col("event_time").cast("date")) / period_days)
    )
    metrics_df = timeline_df.groupBy(*_PARTITION_KEYS, "event_time").agg(
        count("*").alias("events"),
        count_if(is_in_default()).alias("default_events"),
        F.max("days_past_due").alias("max_dpd"),
        F.max("outstanding_balance").alias("max_balance"),
    )
    expanded_df = _add_expiry_rows(metrics_df, period_days).unionByName(
        _build_block_start_rows(timeline_df), allowMissingColumns=True
    )
    bucketed_df = assign_range_buckets(
        expanded_df,
        _PARTITION_KEYS,
        _ORDER_COLUMNS,
        sample_from=_add_expiry_rows(timeline_df, period_days),
    )

    is_original = col("is_own")
    running_df = with_running_aggregates(
        bucketed_df,
        _PARTITION_KEYS,
        _ORDER_COLUMNS,
        previous_time=before(
            MAX, when(is_original, col("event_time")).otherwise(col("before_block"))
        ),
        **{
            f"head_{name}": before(agg, when(is_original, col(name)))
            for name, agg in _AGGREGATIONS.items()
        },
        **{
            f"tail_{name}": after(agg, when(~is_original, col(name)))
            for name, agg in _AGGREGATIONS.items()
        },
    )

    def merge_partial_aggregates(name: str) -> Column:
        merge = _AGGREGATIONS[name].join
        return merge(col(name), merge(col(f"head_{name}"), col(f"tail_{name}"))).alias(
            name
        )

    return running_df.where(is_original).select(
        "loan_id",
        "event_time",
        *map(merge_partial_aggregates, _AGGREGATIONS),
        "previous_time",
    )


def _add_expiry_rows(df: DataFrame, period_days: int) -> DataFrame:
    """Emit each row twice, with ``at`` set to its event time and to its window expiry time in the next block."""
    is_original = col("is_own")
    event_time = col("event_time")
    return df.withColumn("is_own", explode(lit([True, False]))).withColumns(
        {
            "block": col("block") + (~is_original).cast("int"),
            "at": when(is_original, event_time).otherwise(
                event_time + days(period_days)
            ),
        }
    )


def _build_block_start_rows(timeline_df: DataFrame) -> DataFrame:
    """Build seed rows that sort first in each block, with the loan's previous event time in ``before_block``."""
    blocks_df = timeline_df.groupBy(*_PARTITION_KEYS).agg(
        F.max("event_time").alias("last_time")
    )
    previous_time = lag("last_time").over(
        Window.partitionBy("loan_id").orderBy("block")
    )
    return blocks_df.select(
        *_PARTITION_KEYS, previous_time.alias("before_block")
    ).where(isnotnull("before_block"))


def trailing_loan_behaviour(
    spark: SparkSession, data_dir: str, period_days: int = 90
) -> DataFrame:
    """Compute early-warning metrics per loan and event time over a trailing window (90 days by default)."""
    return compute_trailing_behaviour(Extract(spark, data_dir).events(), period_days)

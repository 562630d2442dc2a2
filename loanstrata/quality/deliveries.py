"""Data quality and timeliness metrics for deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, isnotnull, when

from loanstrata.functions.dates import month_index, month_label
from loanstrata.functions.numbers import percent, total
from loanstrata.functions.rules import (
    all_rules,
    violates_any,
    failure_counts,
    not_null_rules,
    range_rules,
)
from loanstrata.operators.lookup import LookupTable
from loanstrata.sources.extract import Extract
from loanstrata.sources.scratch import materialize

LATE_AFTER_DAYS = 7
_DELIVERY_KEYS = ("ingest_date", "source_file")


def delivery_scorecard(events: DataFrame) -> DataFrame:
    """Count rule failures, null critical fields and duplicate IDs per ingest date and source file.

    ``repeated_in_file`` counts the rows after the first for each event ID within a delivery.
    ``seen_before`` counts the rows whose ID appeared in an earlier ingest run.
    """
    checks = range_rules() | {
        "null_critical": violates_any(not_null_rules()),
        "failed_rows": violates_any(all_rules()),
    }
    failures = events.groupBy(*_DELIVERY_KEYS).agg(
        F.count("*").alias("row_count"), *failure_counts(checks)
    )

    # Most IDs are unique and affect neither count. Null IDs compare equal but never count toward seen_before.
    duplicate_ids = (
        events.groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            F.min("ingest_timestamp").alias("first_ingest"),
        )
        .where(col("copies") > 1)
    )
    seen_before = isnotnull("event_id") & (
        col("ingest_timestamp") > col("first_ingest")
    )
    duplicate_counts = (
        LookupTable(materialize(duplicate_ids), "event_id")
        .join(events, "inner")
        .groupBy(*_DELIVERY_KEYS, "event_id")
        .agg(
            (F.count("*") - 1).alias("repeated_in_file"),
            count_if(seen_before).alias("seen_before"),
        )
    )

    def sum_columns(*names: str) -> list[Column]:
        return [total(name).alias(name) for name in names]

    return (
        failures.unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy(*_DELIVERY_KEYS)
        .agg(
            *sum_columns("row_count", *checks),
            percent(total("failed_rows"), total("row_count")).alias("failed_pct"),
            *sum_columns("repeated_in_file", "seen_before"),
        )
    )


def arrival_lags(
    events: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Compute exact event-to-ingest lag percentiles and early and late event counts per event month.

    Percentiles use the nearest-rank method. Lags are whole days, so percentiles are computed from a
    histogram whose size is bounded by the date range.
    """
    lag, count = col("lag"), col("count")
    histogram = (
        events.where(isnotnull("event_time"))
        .groupBy(
            month_index("event_time").alias("month"),
            datediff("ingest_date", "event_time").cast("bigint").alias("lag"),
        )
        .count()
    )
    month_window = Window.partitionBy("month")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum(count).over(month_window.orderBy(lag)),
            "all": F.sum(count).over(month_window),
        }
    )

    def lag_percentile(pct: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("all") * pct, lag))

    monthly_stats = cumulative.groupBy("month").agg(
        F.sum(count).alias("events"),
        total(when(lag < 0, count)).alias("early_events"),
        total(when(lag > late_after_days, count)).alias("late_events"),
        lag_percentile(50).alias("median_lag"),
        lag_percentile(95).alias("p95_lag"),
        lag_percentile(99).alias("p99_lag"),
        F.max(lag).alias("max_lag"),
    )
    return monthly_stats.select(month_label("month").alias("cohort_month"), "*").drop(
        "month"
    )


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule failures, null critical fields and duplicates per delivery."""
    return delivery_scorecard(Extract(spark, data_dir).events())


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag per event month to decide how long a month must stay open for late data."""
    return arrival_lags(Extract(spark, data_dir).events())

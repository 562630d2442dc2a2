"""Distribution checks for the event feed: drift, percentiles and hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    try_element_at,
    when,
)

from loanstrata.functions.dates import cohort_month, month_index, month_label
from loanstrata.operators.profile import cells
from loanstrata.operators.quantiles import exact_quantiles
from loanstrata.sources.extract import Extract

DRIFT_COLUMNS = ("principal_amount", "outstanding_balance", "interest_rate")
PERCENTILE_COLUMNS = ("outstanding_balance", "days_past_due")
PERCENTILES = (25, 50, 75, 90, 99)
KEY_COLUMNS = ("loan_id", "customer_id", "region")


def population_stability_index(
    events: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS, bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) per column and month, with the full history as the baseline.

    Bin edges are exact quantiles of the history, with an extra bin for nulls. Counts are smoothed by adding
    0.5 so that an empty bin does not make the index infinite. A PSI above 0.25 is commonly considered a
    large shift.
    """
    values = (
        events.where(isnotnull("event_time"))
        .select(
            month_index("event_time").alias("month"),
            *(col(name).cast("double") for name in columns)
        )
        .unpivot("month", None, "column_name", "value")
    )
    bin_index = when(isnull("value"), bins)
    for name, edges in exact_quantiles(values, "column_name", "value", bins).collect():
        edges_below = sum((col("value") > edge).cast("int") for edge in edges)
        bin_index = bin_index.when(col("column_name") == name, edges_below)

    bin_counts = values.groupBy("month", "column_name", bin_index.alias("bin")).count()
    all_bins = (
        bin_counts.groupBy("month", "column_name")
        .agg(
            F.sum("count").alias("events"),
            map_from_entries(collect_list(struct("bin", "count"))).alias("of"),
        )
        .withColumn("bin", explode(sequence(lit(0), lit(bins))))
        .withColumn("count", coalesce(try_element_at("of", "bin"), lit(0)))
    )

    def smoothed_share(count: Column, total_count: Column) -> Column:
        return (count + 0.5) / (total_count + 0.5 * (bins + 1))

    bin_window = Window.partitionBy("column_name", "bin")
    shares = all_bins.withColumns(
        {
            "actual": smoothed_share(col("count"), col("events")),
            "expected": smoothed_share(
                F.sum("count").over(bin_window), F.sum("events").over(bin_window)
            ),
        }
    )
    actual = col("actual")
    expected = col("expected")
    return shares.groupBy(
        month_label("month").alias("cohort_month"), "column_name", "events"
    ).agg(F.sum((actual - expected) * log(actual / expected)).alias("psi"))


def monthly_percentiles(
    events: DataFrame,
    columns: Sequence[str] = PERCENTILE_COLUMNS,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles per column and month in a single pass using bounded-size sketches.

    Each ``estimate`` is an observed value with a relative rank error of at most ``rank_error``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    monthly_stats = (
        events.select(
            cohort_month().alias("cohort_month"),
            *(col(name).cast("double") for name in columns)
        )
        .unpivot("cohort_month", None, "column_name", "value")
        .where(isnotnull("value"))
        .groupBy("cohort_month", "column_name")
        .agg(
            F.count("*").alias("value_count"),
            percentile_approx("value", fractions, round(1 / rank_error)).alias(
                "estimate"
            ),
        )
    )
    estimates = arrays_zip(
        lit(list(percentiles)).cast("array<bigint>").alias("percentile"), "estimate"
    )
    by_percentile = monthly_stats.select(
        "cohort_month", "column_name", "value_count", inline(estimates)
    )
    return by_percentile.select(
        "cohort_month", "column_name", "percentile", "value_count", "estimate"
    )


def find_heavy_hitters(
    events: DataFrame, columns: Sequence[str] = KEY_COLUMNS, min_share: float = 0.01
) -> DataFrame:
    """Find the non-null values of each column that occur in at least ``min_share`` of all rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per column, with possible false positives
    but no false negatives. Only the candidates are counted, which avoids shuffling the full key set.
    """
    frequent_items = events.freqItems(list(columns), min_share / 2).first()
    candidates = events.select(
        *(
            when(col(name).isin(items), col(name)).alias(name)
            for name, items in zip(columns, frequent_items, strict=True)
        )
    )
    counts = (
        cells(candidates, columns)
        .groupBy("column_name", col("value").alias("key_value"))
        .count()
    )
    with_total = counts.withColumn(
        "total_rows", F.sum("count").over(Window.partitionBy("column_name"))
    )
    is_heavy_hitter = isnotnull("key_value") & (
        col("count") / col("total_rows") >= min_share
    )
    return with_total.where(is_heavy_hitter).select(
        "column_name", "key_value", "total_rows", col("count").alias("approx_rows")
    )


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in amounts and rates relative to the full history."""
    return population_stability_index(Extract(spark, data_dir).events())


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of balance and days past due to show the spread that sums and means hide."""
    return monthly_percentiles(Extract(spark, data_dir).events())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot loan, customer and region keys in the event feed that skew the cohort mart."""
    return find_heavy_hitters(Extract(spark, data_dir).events())

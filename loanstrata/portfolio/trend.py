"""Monthly balance at risk per macro region: period-over-period comparisons and a linear forecast."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    regr_slope,
    sequence,
    struct,
    try_element_at,
)

from loanstrata.functions.dates import month_index, month_label
from loanstrata.functions.numbers import total
from loanstrata.operators.events import enrich_events
from loanstrata.sources.extract import Extract


def build_risk_series(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Sum ``balance_at_risk`` by macro region and ``month`` index, zero-filled over the full event date range."""
    dated_events = events.where(isnotnull("event_time"))
    calendar = dated_events.agg(
        sequence(month_index(F.min("event_time")), month_index(F.max("event_time")))
    ).scalar()
    monthly_risk = (
        enrich_events(dated_events, regions)
        .groupBy("macro_region", month_index("event_time").alias("month"))
        .agg(total("balance_at_risk").alias("risk"))
    )
    return (
        monthly_risk.groupBy("macro_region")
        .agg(map_from_entries(collect_list(struct("month", "risk"))).alias("by_month"))
        .withColumn("calendar", calendar)
        .withColumn("month", explode_outer("calendar"))
        .select(
            "macro_region",
            "month",
            coalesce(try_element_at("by_month", "month"), lit(0.0)).alias(
                "balance_at_risk"
            ),
        )
    )


def with_period_comparisons(series: DataFrame) -> DataFrame:
    """Add the values from one month and one year earlier, and a three-month moving average."""
    region_window = Window.partitionBy("macro_region").orderBy("month")
    return series.select(
        "macro_region",
        month_label("month").alias("cohort_month"),
        "balance_at_risk",
        lag("balance_at_risk", 1).over(region_window).alias("previous_month"),
        lag("balance_at_risk", 12).over(region_window).alias("previous_year"),
        avg("balance_at_risk")
        .over(region_window.rowsBetween(-2, 0))
        .alias("moving_mean"),
    )


def extrapolate_trend(series: DataFrame, months_ahead: int) -> DataFrame:
    """Extrapolate each series with a least-squares linear fit. A single-month series gives a flat forecast."""
    trends = series.groupBy("macro_region").agg(
        coalesce(regr_slope("balance_at_risk", "month"), lit(0.0)).alias("slope"),
        avg("balance_at_risk").alias("mean_risk"),
        avg("month").alias("middle"),
        F.max("month").alias("last"),
    )
    future_months = trends.withColumn(
        "month", explode(sequence(col("last") + 1, col("last") + months_ahead))
    )
    return future_months.select(
        "macro_region",
        month_label("month").alias("forecast_month"),
        (col("mean_risk") + col("slope") * (col("month") - col("middle"))).alias(
            "forecast"
        ),
        "slope",
    )


def risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each macro region's balance at risk with the prior month, the prior year and a moving average."""
    extract = Extract(spark, data_dir)
    return with_period_comparisons(
        build_risk_series(extract.events(), extract.regions())
    )


def risk_forecast(
    spark: SparkSession, data_dir: str, months_ahead: int = 3
) -> DataFrame:
    """Forecast each macro region's monthly balance at risk from its linear trend."""
    extract = Extract(spark, data_dir)
    return extrapolate_trend(
        build_risk_series(extract.events(), extract.regions()), months_ahead
    )

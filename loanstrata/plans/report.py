"""Run report tables: row counts per layer, data quality metrics and balance at risk by month.

The report is informational only. A failed rule neither stops the run nor removes rows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from loanstrata.functions.dates import resolve_run_time, timestamp
from loanstrata.functions.numbers import percent, total
from loanstrata.functions.rules import CRITICAL_FIELDS, range_rules
from loanstrata.lake import Lake
from loanstrata.plans.bronze import read_bronze
from loanstrata.plans.gold import build_marts, read_events
from loanstrata.schema import COHORT_MART, EVENTS, STATE_MART
from loanstrata.session import run_concurrently
from loanstrata.sources.extract import RUN_TIME, Extract
from loanstrata.sources.tables import read_table, replace_table, store

SUMMARY = "run_summary"
QUALITY = "quality_summary"
MONTHLY_RISK = "risk_by_month"


def summarize_run(
    bronze: DataFrame, silver: DataFrame, quarantine: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return the run metrics as rows of ``section``, ``metric`` and ``value``."""
    row_count = count("*")
    bronze_metrics = _compute_metrics(
        bronze.groupBy("ingest_date", "source_file").count(),
        execution={
            "micro_batches": count_distinct("ingest_date"),
            "source_files": count_distinct("source_file"),
        },
        layers={"bronze_rows": total("count")},
    )
    quality_metrics = _compute_metrics(
        silver,
        quality={
            name: count_if(is_violated) for name, is_violated in range_rules().items()
        },
        null_pct={
            name: percent(count_if(isnull(name)), row_count) for name in CRITICAL_FIELDS
        },
    )
    gold_metrics = _compute_metrics(gold, layers={"gold_rows": row_count})
    return (
        bronze_metrics.union(record_counts(silver, quarantine))
        .union(quality_metrics)
        .union(gold_metrics)
    )


def record_counts(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count Silver, quarantined and duplicate rows (all but one per event id, treating null ids as equal)."""
    silver_metrics = _compute_metrics(
        silver.groupBy("event_id").count(),
        layers={"silver_rows": total("count")},
        quality={"duplicate_rows": total(col("count") - 1)},
    )
    return silver_metrics.union(
        _compute_metrics(quarantine, layers={"quarantine_rows": count("*")})
    )


def _compute_metrics(df: DataFrame, **sections: dict[str, Column]) -> DataFrame:
    """Compute all metrics in a single aggregation and unpivot them to one row per metric."""
    agg_exprs = (
        expr.cast("double").alias(f"{section}/{metric}")
        for section, metrics in sections.items()
        for metric, expr in metrics.items()
    )
    unpivoted = df.agg(*agg_exprs).unpivot([], None, "name", "value")
    return unpivoted.selectExpr(
        "split_part(name, '/', 1) AS section",
        "split_part(name, '/', 2) AS metric",
        "value",
    )


def record_categories(metrics: DataFrame) -> DataFrame:
    """Return valid, duplicate and quarantined record counts from :func:`record_counts` or a full run summary.

    Valid here means only that a record is not a duplicate.
    """

    def get_metric(name: str) -> Column:
        return F.max(when(col("metric") == name, col("value"))).cast("bigint")

    return metrics.agg(
        (get_metric("silver_rows") - get_metric("duplicate_rows")).alias("valid"),
        get_metric("duplicate_rows").alias("duplicate"),
        get_metric("quarantine_rows").alias("quarantined"),
    ).unpivot([], None, "category", "row_count")


def monthly_risk(cohort_mart: DataFrame) -> DataFrame:
    """Sum balance at risk per month, with each month's chronological ``position``. Undated events sort last."""
    monthly_totals = cohort_mart.groupBy("cohort_month").agg(
        total("balance_at_risk").alias("balance_at_risk")
    )
    sorted_months = monthly_totals.agg(
        sort_array(collect_list(struct("*"))).alias("calendar")
    )
    return sorted_months.select(posexplode("calendar")).selectExpr(
        "col.cohort_month", "pos + 1L AS position", "col.balance_at_risk"
    )


def write_summary(
    spark: SparkSession, lake: Lake, run_time: datetime | None = None
) -> DataFrame:
    """Write and return a summary of the stored layers, including the run time and layer paths.

    A missing Bronze or quarantine table is treated as empty. If the current-state mart does not exist yet,
    its row count falls back to the number of distinct loans in Silver.
    """
    silver = read_events(spark, lake)
    try:
        gold = read_table(spark, lake.mart(STATE_MART))
    except FileNotFoundError:
        gold = silver.select("loan_id").distinct()
    metrics = summarize_run(
        read_bronze(spark, lake, EVENTS, optional=True),
        silver,
        _read_quarantine(spark, lake),
        gold,
    )
    run_metadata = {
        "run_time": timestamp(resolve_run_time(run_time)),
        "bronze_path": lit(lake.bronze(EVENTS)),
        "silver_path": lit(lake.silver(EVENTS)),
        "gold_path": lit(lake.mart(STATE_MART)),
    }
    return store(metrics.withColumns(run_metadata), lake.report(SUMMARY))


def write_report(
    spark: SparkSession, lake: Lake, run_time: datetime | None = None
) -> DataFrame:
    """Write the run summary and the tables for the quality and risk charts, and return the summary."""
    summary = write_summary(spark, lake, run_time)
    chart_tables = {
        QUALITY: record_categories(summary),
        MONTHLY_RISK: monthly_risk(read_table(spark, lake.mart(COHORT_MART))),
    }
    run_concurrently(
        spark,
        lambda name: replace_table(chart_tables[name], lake.report(name)),
        chart_tables,
    )
    return summary


def _read_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.quarantine(EVENTS), if_missing="event_id bigint")


def run_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report batches, rows per layer, duplicates, rule failures and the null rates of critical fields."""
    lake = Extract(spark, data_dir).lake("bronze", "silver", "quarantine")
    return write_summary(spark, lake, run_time).select("section", "metric", "value")


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, duplicate and quarantined records."""
    lake = Extract(spark, data_dir).lake("silver", "quarantine")
    return record_categories(
        record_counts(read_events(spark, lake), _read_quarantine(spark, lake))
    )


def risk_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored cohort mart's balance at risk per month, in month order."""
    lake = Extract(spark, data_dir).lake("silver")
    build_marts(spark, lake, [COHORT_MART])
    return monthly_risk(read_table(spark, lake.mart(COHORT_MART)))

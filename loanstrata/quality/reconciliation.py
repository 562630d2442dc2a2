"""Reconciliation of row counts and balances across the Bronze, Silver and Gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from loanstrata.functions.dates import cohort_month
from loanstrata.functions.numbers import total
from loanstrata.functions.parsing import parse_as
from loanstrata.operators.cleaning import all_blank, clean_table
from loanstrata.operators.lookup import LookupTable
from loanstrata.operators.profile import payload_columns
from loanstrata.plans.gold import conform_events
from loanstrata.sources.extract import Extract
from loanstrata.sources.tables import ensure_parallelism


def count_removed_rows(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the Bronze rows that are blank, duplicated or retained in Silver for each ingest date."""
    bronze_counts = bronze.groupBy("ingest_date").agg(
        count_distinct("source_file").alias("source_files"),
        count("*").alias("rows_before"),
        count_if(all_blank(payload_columns(bronze))).alias("blank_rows"),
    )
    rows_after = coalesce("count", lit(0))
    return bronze_counts.join(
        silver.groupBy("ingest_date").count(), "ingest_date", "left"
    ).select(
        *bronze_counts.columns,
        (col("rows_before") - col("blank_rows") - rows_after).alias("duplicate_rows"),
        rows_after.alias("rows_after"),
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return row counts and balances per event month in Bronze, in Silver and after the region join."""
    bronze_metrics = bronze.select(
        cohort_month(parse_as(col("event_time"), "timestamp")).alias("cohort_month"),
        lit(1).alias("bronze_rows"),
        parse_as(col("outstanding_balance"), "double").alias("bronze_balance"),
    )
    match_counts = regions.groupBy("region").agg(count("*").alias("_matches"))
    fanout = coalesce("_matches", lit(1))
    balance = col("outstanding_balance").cast("double")
    silver_gold_metrics = (
        LookupTable(match_counts, "region")
        .join(conform_events(silver))
        .select(
            cohort_month().alias("cohort_month"),
            lit(1).alias("silver_rows"),
            fanout.alias("gold_rows"),
            balance.alias("silver_balance"),
            (balance * fanout).alias("gold_balance"),
        )
    )
    metric_columns = [
        f"{layer}_{metric}"
        for metric in ("rows", "balance")
        for layer in ("bronze", "silver", "gold")
    ]
    combined = bronze_metrics.unionByName(silver_gold_metrics, allowMissingColumns=True)
    return combined.groupBy("cohort_month").agg(
        *(total(name).alias(name) for name in metric_columns)
    )


def cleaning_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every Bronze row that cleaning removes, by table and ingest date."""

    def audit_table(table_name: str, bronze: DataFrame) -> DataFrame:
        counts = count_removed_rows(bronze, clean_table(ensure_parallelism(bronze)))
        return counts.select(lit(table_name).alias("table_name"), "*")

    extract = Extract(spark, data_dir)
    return audit_table("bronze_events", extract.bronze_events()).union(
        audit_table("bronze_regions", extract.bronze_regions())
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and balances from Bronze to Gold, across cleaning and join fan-out."""
    extract = Extract(spark, data_dir)
    bronze = extract.bronze_events()
    return reconcile_layers(
        bronze, clean_table(ensure_parallelism(bronze)), extract.regions()
    )

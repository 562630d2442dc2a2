"""Gold layer: the cohort mart and the current-state mart."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_distinct

from loanstrata.functions.numbers import fraction_where, total
from loanstrata.lake import Lake
from loanstrata.operators.cleaning import add_missing_columns
from loanstrata.operators.events import conform_events, enrich_events, get_latest_events
from loanstrata.operators.pick import max_row_per_key
from loanstrata.schema import (
    COHORT_KEYS,
    COHORT_MART,
    EVENTS,
    MEASURES,
    REGION_COLUMNS,
    REGIONS,
    STATE_MART,
)
from loanstrata.session import run_concurrently
from loanstrata.sources.extract import Extract
from loanstrata.sources.tables import read_table, replace_table


def read_events(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the Silver events and conform them to the schema the marts expect."""
    return conform_events(read_table(spark, lake.silver(EVENTS)))


def read_regions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the Silver region lookup table, restoring any all-null columns dropped during cleaning."""
    return add_missing_columns(
        read_table(spark, lake.silver(REGIONS)), dict.fromkeys(REGION_COLUMNS, "string")
    )


def cohort_measures() -> list[Column]:
    """Return the cohort mart's aggregate expressions, to be applied to enriched events."""
    return [count_distinct("loan_id").alias("loans"), *event_measures()]


def event_measures() -> list[Column]:
    """Return the cohort mart's aggregate expressions that do not require tracking distinct loans."""
    return [
        total("outstanding_balance").cast("double").alias("total_balance"),
        total("balance_at_risk").alias("balance_at_risk"),
        avg("days_past_due").alias("avg_dpd"),
        fraction_where(col("is_in_default")).alias("default_rate"),
    ]


def cohort_metrics(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute loan count, balances, average days past due and default rate by month, macro region and risk segment.

    Cohorts use the event month, not the loan's origination month. Every event is included: a loan is counted
    in each month in which it has an event, and its balance is added once per event.
    """
    return enrich_events(events, regions).groupBy(*COHORT_KEYS).agg(*cohort_measures())


def current_state(
    events: DataFrame, regions: DataFrame, undated_wins: bool = True
) -> DataFrame:
    """Return the full latest event for each loan, enriched with region lookup and risk columns."""
    # Selecting the latest event before the join gives the same result as after it, for a tenth of the work.
    return enrich_events(
        get_latest_events(events, undated_wins=undated_wins),
        max_row_per_key(regions, ["region"]),
    )


MARTS = {COHORT_MART: cohort_metrics, STATE_MART: current_state}


def build_marts(
    spark: SparkSession, lake: Lake, marts: Collection[str] = tuple(MARTS)
) -> None:
    """Rebuild the given marts (both by default) from the Silver event and region tables."""
    events = read_events(spark, lake)
    regions = read_regions(spark, lake)
    run_concurrently(
        spark,
        lambda name: replace_table(MARTS[name](events, regions), lake.mart(name)),
        marts,
    )


def loan_cohort_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort mart: loans, balances and default rate by month, macro region and risk segment."""
    return _build_and_read_mart(spark, data_dir, COHORT_MART)


def loan_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-state mart: the latest event of each loan, with region and risk columns."""
    return _build_and_read_mart(spark, data_dir, STATE_MART)


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events enriched with region attributes, cohort month, default flag and balance at risk."""
    extract = Extract(spark, data_dir)
    return enrich_events(extract.events(), extract.regions())


def coerce_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw event's timestamp and numeric columns to the mart types. Failed casts return null."""
    events = conform_events(Extract(spark, data_dir).bronze_events())
    return events.select(
        "event_id",
        "source_file",
        "event_time",
        *(m for m in MEASURES if m in events.columns)
    )


def _build_and_read_mart(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    lake = Extract(spark, data_dir).lake("silver")
    build_marts(spark, lake, [mart])
    return read_table(spark, lake.mart(mart))

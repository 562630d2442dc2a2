"""The SCD Type 2 region dimension and point-in-time cohort metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    struct,
)

from loanstrata.functions.text import blank_to_null
from loanstrata.operators.events import with_risk_columns
from loanstrata.operators.lookup import LookupTable
from loanstrata.operators.pick import max_row_per_key
from loanstrata.plans.gold import cohort_measures
from loanstrata.schema import COHORT_KEYS, REGION_ATTRIBUTES, REGION_COLUMNS
from loanstrata.sources.extract import Extract
from loanstrata.sources.tables import store

REGION_HISTORY = "region_history"


def build_region_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a region's attributes.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null for the current version. A region missing
    from a snapshot is left unchanged, and reloading a snapshot adds no version. If a snapshot has conflicting
    rows for a region, the row with the highest attribute values is kept.
    """
    cleaned = snapshots.select(
        *(blank_to_null(name).alias(name) for name in REGION_COLUMNS),
        "ingest_timestamp",
    )
    deduplicated = max_row_per_key(
        cleaned.where(isnotnull("region")), ["region", "ingest_timestamp"]
    )

    # After deduplication, each region has one row per ingest run.
    region_window = Window.partitionBy("region").orderBy("ingest_timestamp")
    attributes = struct(*REGION_ATTRIBUTES)
    changes = deduplicated.withColumn(
        "is_new", ~attributes.eqNullSafe(lag(attributes).over(region_window))
    ).where("is_new")
    return changes.select(
        *REGION_COLUMNS,
        row_number().over(region_window).cast("bigint").alias("version"),
        col("ingest_timestamp").alias("valid_from"),
        lead("ingest_timestamp").over(region_window).alias("valid_to"),
    )


def join_region_attributes_as_of(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each event to the region version that was valid at its event time, if any."""
    event_time = col("event_time")
    is_effective = (event_time >= col("valid_from")) & (
        isnull("valid_to") | (event_time < col("valid_to"))
    )
    return LookupTable(versions, "region").join(events, condition=is_effective)


def region_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the region snapshots as an SCD Type 2 history table, and return it."""
    extract = Extract(spark, data_dir)
    return store(
        build_region_history(extract.bronze_regions()),
        extract.lake().silver(REGION_HISTORY),
    )


def point_in_time_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort totals using the region attributes as of each event's time."""
    events = join_region_attributes_as_of(
        Extract(spark, data_dir).events(), region_history(spark, data_dir)
    )
    cohorts = (
        with_risk_columns(events)
        .groupBy(*COHORT_KEYS)
        .agg(count("*").alias("events"), *cohort_measures())
    )
    return cohorts.drop("avg_dpd", "default_rate")

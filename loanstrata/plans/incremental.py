"""Incremental loads: update tables from new batches without a full rebuild."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from loanstrata.functions.dates import cohort_month
from loanstrata.lake import Lake
from loanstrata.operators.events import EVENT_ORDER, LOAN_KEYS
from loanstrata.operators.union import union_by_name
from loanstrata.plans.gold import cohort_metrics, current_state
from loanstrata.schema import COHORT_MART, EVENTS, LINEAGE_COLUMNS, STATE_MART
from loanstrata.sources.extract import Extract
from loanstrata.sources.files import StoragePath
from loanstrata.sources.keyed import KeyedTable
from loanstrata.sources.staging import prepare_to_write, rewrite
from loanstrata.sources.tables import (
    append_to_table,
    has_data,
    read_table,
    overwrite_partitions,
    replace_table,
)

STATE_OVERVIEW_COLUMNS = (
    "loan_id",
    "event_id",
    "customer_id",
    "event_time",
    "region",
    "macro_region",
    "risk_segment",
    "outstanding_balance",
    "days_past_due",
    "is_in_default",
    "balance_at_risk",
)


def iter_deliveries(events: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch of events per ingest date, oldest first."""
    for (ingest_date,) in sorted(events.select("ingest_date").distinct().collect()):
        yield events.where(col("ingest_date") == ingest_date)


def event_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the Silver events table, keyed by event id."""
    return KeyedTable(spark, lake.silver(EVENTS), ["event_id"], by=["ingest_timestamp"])


def merge_events(lake: Lake, batch: DataFrame) -> None:
    """Upsert a batch into the Silver events table, keeping the latest version of each event id.

    The first batch creates the table, or migrates the one written by a full rebuild. Rows with a null id
    cannot be merged and go to the reject table. Batches can be replayed, applied out of order or retried.
    New columns and different types widen the table schema.
    """
    spark = batch.sparkSession
    table = event_table(spark, lake)
    prepare_to_write(spark, table.path)
    if has_data(spark, table.path) and not table.is_keyed():
        existing = table.read()
        _append_rejected_rows(
            union_by_name([existing, batch]).where("event_id IS NULL"),
            lake.rejects(EVENTS),
        )
        table.load(union_by_name([existing, batch]).where("event_id IS NOT NULL"))
    else:
        _append_rejected_rows(batch.where("event_id IS NULL"), lake.rejects(EVENTS))
        table.upsert(batch.where("event_id IS NOT NULL"))


def _append_rejected_rows(rejected: DataFrame, path: str) -> None:
    """Append the rows that are not already in the reject table."""
    prepare_to_write(rejected.sparkSession, path)
    existing = read_table(
        rejected.sparkSession, path, if_missing=rejected.schema.toNullable().toDDL()
    )
    aligned_existing = union_by_name([existing, rejected.limit(0)])
    aligned_incoming = union_by_name([existing.limit(0), rejected])
    if aligned_existing.dtypes == existing.dtypes:
        append_to_table(aligned_incoming.exceptAll(aligned_existing), path)
    else:
        rewrite(
            aligned_existing.union(aligned_incoming.exceptAll(aligned_existing)), path
        )


def state_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the current-state mart, keyed by loan."""
    return KeyedTable(
        spark, lake.mart(STATE_MART), LOAN_KEYS, by=["event_time IS NULL", *EVENT_ORDER]
    )


def read_state_overview(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the columns that downstream consumers need from the keyed current-state mart."""
    return state_table(spark, lake).read().select(*STATE_OVERVIEW_COLUMNS)


def update_current_state(lake: Lake, batch: DataFrame, regions: DataFrame) -> None:
    """Upsert a batch into the current-state mart without reading the event history.

    A late-arriving event never replaces a newer one, so the result matches a full rebuild. The first batch creates
    the mart, or migrates the one written by a full rebuild. Batches can be replayed, applied out of order or retried.
    """
    table = state_table(batch.sparkSession, lake)
    # Drop lineage columns found only in the lookup table, as they would be mistaken for the event's lineage.
    region_lookup = regions.drop(
        *(name for name in LINEAGE_COLUMNS if name not in batch.columns)
    )
    table.upsert(current_state(batch, region_lookup))


def refresh_cohort_months(
    lake: Lake, events: DataFrame, new_events: DataFrame, regions: DataFrame
) -> list[str]:
    """Recompute the cohort mart for the months affected by ``new_events``, and return those months.

    ``events`` is the full history, including the new events. Distinct loan counts are not additive, so each
    affected month is recomputed from all its events; older events are filtered out at the scan.
    An unpartitioned mart from a full rebuild is first partitioned by month. The refresh is idempotent and restartable.
    """
    spark = events.sparkSession
    mart_path = lake.mart(COHORT_MART)
    prepare_to_write(spark, mart_path)
    if any(StoragePath(spark, mart_path).glob("*.parquet")):
        rewrite(read_table(spark, mart_path), mart_path, "cohort_month")

    affected_months = sorted(
        row[0] for row in new_events.select(cohort_month()).distinct().collect()
    )
    if affected_months:
        start_time = lit(f"{affected_months[0]}-01").try_cast("timestamp_ntz")
        recent_events = events.where(
            (col("event_time") >= start_time) | isnull("event_time")
        )
        refreshed_metrics = cohort_metrics(
            recent_events.where(cohort_month().isin(affected_months)), regions
        )
        overwrite_partitions(refreshed_metrics, mart_path, "cohort_month")
    return affected_months


def silver_event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming batches into the Silver events by event id, and return the table."""
    extract = Extract(spark, data_dir)
    lake = extract.lake()
    for batch in (extract.events(), *iter_deliveries(extract.incoming_events())):
        merge_events(lake, batch)
    return event_table(spark, lake).read()


def current_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-state mart, upsert each incoming batch, and return the mart."""
    extract = Extract(spark, data_dir)
    lake, regions = extract.lake(), extract.regions()
    for batch in (extract.events(), *iter_deliveries(extract.incoming_events())):
        update_current_state(lake, batch, regions)
    return read_state_overview(spark, lake)


def cohort_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort mart, refresh the months affected by incoming events, and flag them as ``refreshed``."""
    extract = Extract(spark, data_dir)
    lake = extract.lake()
    events = extract.events()
    new_events = extract.incoming_events()
    regions = extract.regions()
    initial_metrics = cohort_metrics(events, regions)
    replace_table(initial_metrics, lake.mart(COHORT_MART), "cohort_month")
    refreshed_months = refresh_cohort_months(
        lake, events.unionByName(new_events), new_events, regions
    )
    mart = spark.read.schema(initial_metrics.schema).parquet(lake.mart(COHORT_MART))
    return mart.select(
        *initial_metrics.columns,
        col("cohort_month").isin(refreshed_months).alias("refreshed"),
    )

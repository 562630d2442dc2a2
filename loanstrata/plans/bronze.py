"""Bronze layer: raw records stored as strings with lineage columns, partitioned by ingest date.

No casting, trimming or filtering happens here, so downstream layers can always be rebuilt with different rules.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from loanstrata.functions.dates import resolve_run_time, timestamp
from loanstrata.lake import Lake
from loanstrata.operators.cleaning import add_missing_columns
from loanstrata.schema import (
    EVENT_COLUMNS,
    EVENTS,
    INGEST_TYPES,
    LINEAGE_COLUMNS,
    LINEAGE_TYPES,
    REGION_COLUMNS,
    REGIONS,
    to_ddl,
)
from loanstrata.sources.extract import RUN_TIME, Extract, restore_landing
from loanstrata.sources.landing import read_landing
from loanstrata.sources.scratch import scratch_scope
from loanstrata.sources.staging import prepare_to_write
from loanstrata.sources.tables import (
    has_data,
    read_with_schema_drift,
    overwrite_partitions,
    replace_table,
)

log = logging.getLogger(__name__)

PARTITION = "ingest_date"
BACKFILL_RUN_TIMES = (
    datetime(2025, 6, 30, 12),
    datetime(2026, 1, 29, 0),
    datetime(2026, 1, 29, 23),
)


def with_lineage(
    records: DataFrame, source: str, ingest_type: str, ingest_time: Column
) -> DataFrame:
    """Add the remaining lineage columns to parsed records, which already have ``source_file``."""
    lineage = {
        "ingest_timestamp": ingest_time,
        "ingest_date": ingest_time.cast("date"),
        "source_system": lit(source),
        "ingest_type": lit(ingest_type),
    }
    return records.withColumns(lineage).selectExpr(
        "* EXCEPT (source_file)", "source_file"
    )


def ingest(
    spark: SparkSession,
    lake: Lake,
    source: str,
    ingest_type: str,
    run_time: datetime | None = None,
) -> bool:
    """Ingest all CSV files in a source's landing folder and return whether any were found.

    Each run overwrites only the partition for its ingest date, so reruns are idempotent.
    Raises an error if the landing folder does not exist.
    """
    with scratch_scope(spark):
        records = read_landing(spark, lake.landing(source))
        if records is None:
            log.info("No CSV files to ingest for %s", source)
            return False
        ingest_time = resolve_run_time(run_time)
        bronze = with_lineage(records, source, ingest_type, timestamp(ingest_time))
        partition_path = f"{lake.bronze(source)}/{_partition_dir(ingest_time.date())}"
        if has_data(spark, partition_path) and bronze.isEmpty():
            # A dynamic partition overwrite with no rows would leave the existing partition in place.
            prepare_to_write(spark, lake.bronze(source))
            replace_table(bronze.drop(PARTITION), partition_path)
        else:
            overwrite_partitions(bronze, lake.bronze(source), PARTITION)
    return True


def read_bronze(
    spark: SparkSession,
    lake: Lake,
    table: str,
    ingest_date: date | None = None,
    optional: bool = False,
) -> DataFrame:
    """Read a Bronze table, or a single ingest date, handling schema drift across files.

    If the table has no files, return an empty DataFrame when ``optional`` is set and raise an error otherwise.
    """
    fallback_schema = to_ddl(LINEAGE_TYPES) if optional else None
    bronze = read_with_schema_drift(
        spark,
        lake.bronze(table),
        fallback_schema,
        ingest_date and _partition_dir(ingest_date),
    )
    return (
        bronze.withColumn(PARTITION, col(PARTITION).try_cast("date"))
        if PARTITION in bronze.columns
        else bronze
    )


def _partition_dir(ingest_date: date) -> str:
    return f"{PARTITION}={ingest_date}"


def bronze_rows(
    spark: SparkSession, lake: Lake, source: str, columns: Sequence[str]
) -> DataFrame:
    """Select the given columns and the lineage columns from a Bronze table, filling missing columns with null."""
    bronze = read_bronze(spark, lake, source, optional=True)
    return add_missing_columns(bronze, dict.fromkeys(columns, "string")).select(
        *columns, *LINEAGE_COLUMNS
    )


def bronze_ingest_events(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the landed loan-event files, and return the Bronze rows."""
    lake = Extract(spark, data_dir).landed(EVENTS)
    ingest(spark, lake, EVENTS, INGEST_TYPES[EVENTS], run_time)
    return bronze_rows(spark, lake, EVENTS, EVENT_COLUMNS)


def bronze_ingest_regions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the landed region files, and return the Bronze rows."""
    lake = Extract(spark, data_dir).landed(REGIONS)
    ingest(spark, lake, REGIONS, INGEST_TYPES[REGIONS], run_time)
    return bronze_rows(spark, lake, REGIONS, REGION_COLUMNS)


def bronze_partition_rerun(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = BACKFILL_RUN_TIMES,
) -> DataFrame:
    """Backfill a series of ingest runs and return Bronze row counts per ingest date and source file.

    Each run reads the files that arrived by its run time. The landing folder is never cleared, so early
    files appear in several partitions. If two runs share a date, the later one overwrites the earlier.
    """
    extract = Extract(spark, data_dir)
    lake = extract.lake()
    pending_files = extract.landing_files()
    for run_time in sorted(run_times):
        has_arrived = col("arrived_at") <= timestamp(run_time)
        restore_landing(pending_files.where(has_arrived), lake.landing(EVENTS))
        pending_files = pending_files.where(~has_arrived)
        ingest(spark, lake, EVENTS, INGEST_TYPES[EVENTS], run_time)
    bronze = read_bronze(spark, lake, EVENTS, optional=True)
    return bronze.groupBy(PARTITION, "source_file", "ingest_timestamp").agg(
        count("*").alias("row_count")
    )

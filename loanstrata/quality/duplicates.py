"""Detection and removal of duplicate events that Silver retains because their lineage differs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, struct

from loanstrata.functions.rules import matching_condition_names
from loanstrata.operators.lookup import LookupTable
from loanstrata.schema import EVENT_COLUMNS, LINEAGE_COLUMNS
from loanstrata.sources.extract import Extract
from loanstrata.sources.scratch import materialize


def find_conflicting_versions(
    events: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Return the number of distinct ``versions`` and the conflicting columns for each duplicate event ID.

    A single version means the rows are exact duplicates. Lineage is ignored, and comparisons are null-safe.
    """
    # Find the few duplicate IDs first so that the distinct counts skip the wide rows of all other events.
    id_counts = events.where(isnotnull("event_id")).groupBy("event_id").count()
    duplicate_ids = materialize(id_counts.where(col("count") > 1).select("event_id"))
    conflict_flags = {
        name: F.min(struct(name)) != F.max(struct(name)) for name in columns
    }
    return (
        LookupTable(duplicate_ids, "event_id")
        .join(events, "semi")
        .groupBy("event_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("source_files"),
            count_distinct(struct(*columns)).alias("versions"),
            matching_condition_names(conflict_flags).alias("differing_columns"),
            F.min("ingest_timestamp").alias("first_ingest"),
            F.max("ingest_timestamp").alias("last_ingest"),
        )
    )


def deduplicate_by_payload(
    events: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Return one row per distinct payload, with the lineage of its first delivery and its number of ``copies``."""
    deduplicated = events.groupBy(*columns).agg(
        F.min(struct(*LINEAGE_COLUMNS)).alias("first"), count("*").alias("copies")
    )
    return deduplicated.select(*columns, "first.*", "copies")


def duplicate_event_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicate event ID with its version count and any conflicting columns."""
    return find_conflicting_versions(Extract(spark, data_dir).events())


def dedup_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events across files and ingest runs, keeping the first delivery."""
    return deduplicate_by_payload(Extract(spark, data_dir).events())

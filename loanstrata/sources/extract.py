"""Input extracts for the built-in queries, which all take ``(spark, data_dir)``.

An extract is a flat directory with one Parquet table per input dataset, at ``<data_dir>/<name>.parquet``. A lake
root can be used instead. Both are treated as read-only: queries that need to write data use a new lake in
scratch space.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanstrata.lake import Lake
from loanstrata.operators.cleaning import add_missing_columns
from loanstrata.operators.events import conform_events
from loanstrata.schema import EVENT_TYPES, EVENTS, LEDGER, REGION_COLUMNS, REGIONS
from loanstrata.sources.files import StoragePath
from loanstrata.sources.landing import landing_files
from loanstrata.sources.scratch import scratch_path
from loanstrata.sources.tables import read_with_schema_drift
from loanstrata.sources.task_files import write_to_files

# Default run timestamp for the built-in queries, fixed so that results are reproducible.
RUN_TIME = datetime(2026, 2, 2, 6)

_LANDING_ARCHIVES = {EVENTS: "landing_event_files", REGIONS: "landing_region_files"}
# For each layer, maps extract table names to their relative paths in a lake.
_LAYERS = {
    "landing": {
        name: f"landing/{source}" for source, name in _LANDING_ARCHIVES.items()
    },
    "bronze": {
        "bronze_events": f"bronze/{EVENTS}",
        "bronze_regions": f"bronze/{REGIONS}",
    },
    "silver": {
        name: f"silver/{name}" for name in (EVENTS, REGIONS, LEDGER, "incoming_events")
    },
    "quarantine": {"quarantined_events": f"silver/quarantine/{EVENTS}"},
}
_TABLE_PATHS = {
    name: lake_path for tables in _LAYERS.values() for name, lake_path in tables.items()
}
_TYPED_EVENT_TABLES = (EVENTS, "incoming_events", "quarantined_events")


@dataclass(frozen=True)
class Extract:
    """Read-only access to the tables of an extract."""

    spark: SparkSession
    folder: str

    @cached_property
    def is_lake(self) -> bool:
        """Whether ``folder`` is the root of a lake."""
        return any(
            (StoragePath(self.spark, self.folder) / layer).exists()
            for layer in ("landing", "bronze", "silver")
        )

    def events(self) -> DataFrame:
        """Read the typed but unvalidated loan events, as stored in Silver."""
        return self.table(EVENTS)

    def incoming_events(self) -> DataFrame:
        """Read the incoming batches that have not yet been merged into the events table."""
        return self.table("incoming_events")

    def quarantined_events(self) -> DataFrame:
        """Read the events quarantined by a data quality check."""
        return self.table("quarantined_events")

    def ledger(self) -> DataFrame:
        """Read the typed but unvalidated write-offs and recoveries."""
        return self.table(LEDGER)

    def regions(self) -> DataFrame:
        """Read the cleaned region lookup."""
        return self.table(REGIONS)

    def bronze_events(self) -> DataFrame:
        """Read the raw events: string columns plus lineage metadata."""
        return self.table("bronze_events")

    def bronze_regions(self) -> DataFrame:
        """Read all raw ingested batches of the region lookup."""
        return self.table("bronze_regions")

    def landing_files(self, source: str = EVENTS) -> DataFrame:
        """Return one row per landing file of a source, including its ``arrived_at``."""
        name = _LANDING_ARCHIVES[source]
        return (
            landing_files(self.spark, self.path(name))
            if self.is_lake
            else self.table(name)
        )

    def lake(self, *layers: str) -> Lake:
        """Create a scratch lake that mounts the given input layers (bronze, silver, quarantine) from this extract."""
        mounts = {
            lake_path: self.path(name)
            for layer in layers
            for name, lake_path in _LAYERS[layer].items()
        }
        return Lake(scratch_path(self.spark, "lake"), mounts)

    def landed(self, *sources: str) -> Lake:
        """Create a scratch lake whose landing directories contain the files of the given sources."""
        if self.is_lake:
            return self.lake("landing")
        lake = self.lake()
        for source in sources:
            restore_landing(self.landing_files(source), lake.landing(source))
        return lake

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return (
            f"{self.folder}/{_TABLE_PATHS[name]}"
            if self.is_lake
            else f"{self.folder}/{name}.parquet"
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return StoragePath(self.spark, self.path(name)).exists()

    def table(self, name: str) -> DataFrame:
        """Read a table by name. For lake tables, restore the columns and types that may have been lost in cleaning."""
        if not self.is_lake:
            return self.spark.read.parquet(self.path(name))
        df = read_with_schema_drift(self.spark, self.path(name))
        if name in _TYPED_EVENT_TABLES:
            return conform_events(add_missing_columns(df, EVENT_TYPES))
        return (
            add_missing_columns(df, dict.fromkeys(REGION_COLUMNS, "string"))
            if name == REGIONS
            else df
        )


def restore_landing(files: DataFrame, landing_dir: str) -> None:
    """Write each row of a landing archive table as a file in ``landing_dir``."""
    write_expr = write_to_files(
        files.sparkSession, landing_dir, col("file_name"), col("csv_text")
    )
    files.select(write_expr).write.format("noop").mode("append").save()

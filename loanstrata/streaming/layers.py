"""Streaming jobs for the medallion layers: landing to Bronze, Bronze to Silver, Silver to the current-state mart."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from loanstrata.functions.dates import to_utc_ntz, resolve_run_time
from loanstrata.lake import Lake
from loanstrata.operators.cleaning import drop_blank_rows, parse_columns
from loanstrata.operators.records import parse_files
from loanstrata.plans.bronze import PARTITION, ingest, with_lineage
from loanstrata.plans.gold import read_regions
from loanstrata.plans.incremental import read_state_overview, update_current_state
from loanstrata.plans.silver import clean
from loanstrata.schema import (
    EVENT_COLUMNS,
    EVENT_TYPES,
    EVENTS,
    INGEST_TYPES,
    LINEAGE_TYPES,
    REGIONS,
    STATE_MART,
    to_ddl,
)
from loanstrata.session import preferred_settings
from loanstrata.sources.extract import Extract
from loanstrata.sources.landing import is_csv_file
from loanstrata.streaming.arrivals import start_file_stream
from loanstrata.streaming.runner import (
    FILES_PER_BATCH,
    append_stream,
    files_per_replay_batch,
    await_query,
    for_each_batch,
    replay,
    read_table_stream,
)

OTHER_FIELDS = "other_fields"
# By default each task reads at most 32 files, regardless of how small they are, and writes its own output file.
_SMALL_FILE_CONFIG = {"spark.sql.files.openCostInBytes": "16k"}
_RAW_EVENT_TYPES = dict.fromkeys(EVENT_COLUMNS, "string")


def start_bronze_stream(
    spark: SparkSession,
    lake: Lake,
    source: str,
    ingest_type: str,
    columns: Sequence[str],
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each landing CSV file to Bronze exactly once, using the micro-batch timestamp as the ingest time.

    Streams require a fixed schema, so the table has the given ``columns``. Any other fields are stored as
    JSON in ``other_fields``, so no data is lost when a source adds a column.
    """
    checkpoint = lake.checkpoint(f"bronze_{source}")

    def start_ingest(files: DataFrame) -> StreamingQuery:
        records = parse_files(files, columns, rest=OTHER_FIELDS)
        # In a stream, current_timestamp() is the micro-batch timestamp, which is stable across replays.
        bronze_df = with_lineage(
            records, source, ingest_type, to_utc_ntz(current_timestamp())
        )
        return append_stream(
            bronze_df, lake.bronze(source), checkpoint, interval, PARTITION
        )

    return start_file_stream(
        spark,
        lake.landing(source),
        checkpoint,
        files_per_batch,
        start_ingest,
        interval is not None,
    )


def follow_bronze_events(
    lake: Lake, bronze: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Cast Bronze events to their declared types, deduplicate them and append them to Silver.

    Lineage columns are dropped, so duplicates are removed across files and runs. Corrections are retained.
    """
    typed_df = parse_columns(
        drop_blank_rows(bronze, EVENT_COLUMNS), EVENT_TYPES
    ).select(*EVENT_COLUMNS)
    events = _deduplicate_within_partitions(typed_df).dropDuplicates()
    return append_stream(
        events, lake.silver(EVENTS), lake.checkpoint(f"silver_{EVENTS}"), interval
    )


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch to reduce skew, as streaming deduplication shuffles identical rows to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def follow_current_state(
    lake: Lake, events: DataFrame, regions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the loans in each micro-batch into the current-state mart, which is the stream's only state."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        update_current_state(lake, batch_df, regions)

    return for_each_batch(events, process_batch, lake.checkpoint(STATE_MART), interval)


def start_all_layer_streams(
    spark: SparkSession,
    lake: Lake,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Load the regions, then stream the landing events through Bronze and Silver into the mart.

    Each layer is a query with its own checkpoint that reads the upstream layer. With an ``interval``, all three
    keep running. Otherwise they process the available data sequentially and terminate before this returns.
    """
    run_time = resolve_run_time()
    if ingest(spark, lake, REGIONS, INGEST_TYPES[REGIONS], run_time):
        clean(spark, lake, REGIONS, run_time.date())

    def start_layers() -> Iterator[StreamingQuery]:
        yield start_bronze_stream(
            spark,
            lake,
            EVENTS,
            INGEST_TYPES[EVENTS],
            EVENT_COLUMNS,
            files_per_batch,
            interval,
        )
        bronze = read_table_stream(
            spark,
            lake.bronze(EVENTS),
            files_per_batch,
            to_ddl(_RAW_EVENT_TYPES | {PARTITION: "date"}),
        )
        yield follow_bronze_events(lake, bronze, interval)
        silver = read_table_stream(
            spark, lake.silver(EVENTS), files_per_batch, to_ddl(EVENT_TYPES)
        )
        yield follow_current_state(lake, silver, read_regions(spark, lake), interval)

    queries = []
    for query in start_layers():
        queries.append(query)
        if interval is None:
            await_query(query)
    return queries


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each landing event file into Bronze exactly once and return the Bronze rows."""
    extract = Extract(spark, data_dir)
    lake = extract.landed(EVENTS)
    with preferred_settings(spark, _SMALL_FILE_CONFIG):
        await_query(
            start_bronze_stream(
                spark,
                lake,
                EVENTS,
                INGEST_TYPES[EVENTS],
                EVENT_COLUMNS,
                _get_replay_batch_size(extract),
            )
        )
    column_types = _RAW_EVENT_TYPES | LINEAGE_TYPES
    return (
        spark.read.schema(to_ddl(column_types))
        .parquet(lake.bronze(EVENTS))
        .select(*column_types)
    )


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze events into Silver, deduplicating across all files and runs, and return the Silver rows."""
    lake = replay(Extract(spark, data_dir), follow_bronze_events, "bronze_events")
    return spark.read.schema(to_ddl(EVENT_TYPES)).parquet(lake.silver(EVENTS))


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return each loan's current state from a stream of out-of-order events."""
    extract = Extract(spark, data_dir)
    lake = replay(
        extract,
        lambda lake, events: follow_current_state(lake, events, extract.regions()),
    )
    return read_state_overview(spark, lake)


def stream_landing_to_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files through all layers and return the current-state mart."""
    extract = Extract(spark, data_dir)
    lake = extract.landed(EVENTS, REGIONS)
    with preferred_settings(spark, _SMALL_FILE_CONFIG):
        start_all_layer_streams(spark, lake, _get_replay_batch_size(extract))
    return read_state_overview(spark, lake)


def _get_replay_batch_size(extract: Extract) -> int:
    return files_per_replay_batch(extract.landing_files().where(is_csv_file()).count())

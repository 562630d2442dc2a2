"""Helpers for reading directories as streams and running streaming queries."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from loanstrata.lake import Lake
from loanstrata.schema import EVENTS
from loanstrata.session import preferred_settings, configure_listing_parallelism
from loanstrata.sources.extract import Extract
from loanstrata.sources.files import StoragePath
from loanstrata.sources.scratch import scratch_path, scratch_scope
from loanstrata.sources.staging import is_stream_sink
from loanstrata.sources.tables import list_data_files, has_data, read_table, store

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3
_MAX_FILES_PER_REPLAY_BATCH = 10_000


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a file stream reader, overriding Spark's default of skipping files a week older than the newest."""
    configure_listing_parallelism(spark)
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
    schema: str | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream. ``schema`` is required if the table has no files yet."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema or read_table(spark, path).schema)
        .parquet(path)
    )


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. Otherwise it stops after
    processing the available data, and the next run resumes from the checkpoint.
    """
    spark = df.sparkSession
    if not is_stream_sink(spark, path) and has_data(spark, path):
        raise FileExistsError(
            f"{path} was written in batch; a stream's log would hide those files from readers"
        )
    writer = df.writeStream.format("parquet").option("path", path)
    return _start_query(
        spark,
        writer.partitionBy(partition_by) if partition_by else writer,
        checkpoint,
        interval,
    )


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, as a restart may replay the last batch."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = df.writeStream.outputMode(mode).foreachBatch(process_with_cleanup)
    return _start_query(df.sparkSession, writer, checkpoint, interval)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with preferred_settings(spark):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


def accumulate(
    changes: DataFrame,
    batch_id: int,
    state_dir: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge a batch's ``changes`` into the running totals, then write and return the new totals.

    Batches alternate between two tables (double buffering), so a replayed batch starts from the same totals.
    """
    if batch_id > 0:
        changes = changes.unionByName(
            read_table(changes.sparkSession, f"{state_dir}/{(batch_id - 1) % 2}")
        )
    return store(merge_fn(changes), f"{state_dir}/{batch_id % 2}")


def await_query(query: StreamingQuery) -> None:
    """Wait for a query to terminate, stopping it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def files_per_replay_batch(num_files: int) -> int:
    """Return a batch size that splits ``num_files`` into at least :data:`REPLAY_BATCHES` micro-batches if possible."""
    even_batch_size = math.ceil(num_files / REPLAY_BATCHES)
    max_batch_size = (num_files - 1) // (REPLAY_BATCHES - 1)
    return max(min(even_batch_size, max_batch_size, _MAX_FILES_PER_REPLAY_BATCH), 1)


def replay(
    extract: Extract,
    start_query: Callable[[Lake, DataFrame], StreamingQuery],
    table: str = EVENTS,
) -> Lake:
    """Backfill a streaming job from a stored table in several micro-batches and return the output lake.

    An extract table with enough files is streamed in place. Other tables are first range-partitioned in ingest order.
    """
    spark = extract.spark
    path = extract.path(table)
    lake = extract.lake()
    source_df = extract.table(table)
    num_files = (
        0
        if extract.is_lake or not StoragePath(spark, path).is_folder()
        else list_data_files(spark, path).count()
    )
    if num_files < REPLAY_BATCHES:
        num_files = REPLAY_BATCHES * spark.sparkContext.defaultParallelism
        path = scratch_path(spark, "replay")
        indexed_df = source_df.withColumn("_line", monotonically_increasing_id())
        indexed_df.repartitionByRange(num_files, "ingest_timestamp", "_line").drop(
            "_line"
        ).write.parquet(path)
    with preferred_settings(spark):
        await_query(
            start_query(
                lake,
                read_table_stream(
                    spark,
                    path,
                    files_per_replay_batch(num_files),
                    source_df.schema.toDDL(),
                ),
            )
        )
    return lake

"""Crash-safe rewrites of a table from its own data.

Spark's overwrite deletes the old files before the new ones are committed, so a failure in between would lose
the only copy of the data. The new rows are therefore first staged next to the table and marked as ready.
The overwrite can then be retried until it succeeds: the table's next writer retries it, and reads fail
until then. Only one writer per table is supported at a time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanstrata.sources.files import OwnFolder, StoragePath

_READY_MARKER = "ready.json"
_PUBLISHED_MARKER = "published.json"

LayoutTransform = Callable[[DataFrame], DataFrame]


class IncompleteRewriteError(RuntimeError):
    """Raised when a table may be missing rows because a rewrite is in progress or was interrupted."""


def is_stream_sink(spark: SparkSession, path: str) -> bool:
    """Return whether the table is a streaming file sink, whose readers see only the files in its metadata log."""
    return StoragePath(spark, f"{path}/_spark_metadata").exists()


def prepare_to_read(spark: SparkSession, path: str) -> None:
    """Raise :class:`IncompleteRewriteError` if the table has an unfinished rewrite."""
    if _list_unpublished_stages(spark, path):
        raise IncompleteRewriteError(
            f"{path} is half rewritten; if its writer has stopped, run that job again"
        )


def prepare_to_write(spark: SparkSession, path: str) -> None:
    """Complete any interrupted rewrite, and reject tables that are streaming sinks.

    The interrupted run's staging directory is marked as published and is not deleted.
    """
    if is_stream_sink(spark, path):
        raise FileExistsError(
            f"{path} is written by a stream, whose log lists its files"
        )
    for stage in _list_unpublished_stages(spark, path):
        _publish(spark, stage, path)
        (stage / _PUBLISHED_MARKER).write_json(True)


def rewrite(
    rows: DataFrame | Sequence[DataFrame],
    path: str,
    partition_by: str | None = None,
    partitions: Sequence[object] | None = None,
    arrange: LayoutTransform | None = None,
) -> None:
    """Overwrite the given ``partitions`` with ``rows``, or the whole table if ``partitions`` is None.

    Call :func:`prepare_to_write` before reading the table. ``arrange`` can repartition the staged rows to
    control the output file layout. A single partition's rows may be passed as several DataFrames, each
    written with its own schema.
    """
    dfs = [rows] if isinstance(rows, DataFrame) else rows
    spark = dfs[0].sparkSession
    stage = OwnFolder(spark, _staging_area(path), "rewrite")
    for index, df in enumerate(dfs):
        df.write.parquet(f"{stage}/rows-{index}", partitionBy=partition_by)
    to_replace = None if partitions is None else [str(value) for value in partitions]
    schemas = [df.schema.jsonValue() for df in dfs]
    (stage / _READY_MARKER).write_json(
        {"schemas": schemas, "partition_by": partition_by, "partitions": to_replace}
    )
    _publish(spark, stage, path, arrange)
    stage.remove(first=_READY_MARKER)


def overwrite(
    rows: DataFrame, path: str, partition_by: str | None, whole_table: bool
) -> None:
    """Overwrite the whole table (static mode) or only the partitions present in ``rows`` (dynamic mode)."""
    overwrite_mode = "static" if whole_table else "dynamic"
    rows.write.option("partitionOverwriteMode", overwrite_mode).parquet(
        path, "overwrite", partition_by
    )


def _publish(
    spark: SparkSession,
    stage: StoragePath,
    path: str,
    arrange: LayoutTransform | None = None,
) -> None:
    manifest = (stage / _READY_MARKER).read_json()
    column = manifest["partition_by"]
    partitions = manifest["partitions"]
    for index, schema in enumerate(manifest["schemas"]):
        staged_df = spark.read.schema(StructType.fromJson(schema)).parquet(
            f"{stage}/rows-{index}"
        )
        output_df = arrange(staged_df) if arrange else staged_df
        if index:
            output_df.write.parquet(path, "append", column)
        else:
            overwrite(output_df, path, column, whole_table=partitions is None)

    # Dynamic overwrite skips partitions with no new rows, so clear their stale data explicitly.
    staged_values = {
        partition_dir.rpartition("=")[2] for partition_dir in stage.glob("rows-*/*=*")
    }
    for stale_path in (
        f"{path}/{column}={value}"
        for value in partitions or ()
        if value not in staged_values
    ):
        if StoragePath(spark, stale_path).exists():
            overwrite(
                staged_df.drop(column).limit(0), stale_path, None, whole_table=True
            )


def _list_unpublished_stages(spark: SparkSession, path: str) -> list[StoragePath]:
    markers = StoragePath(spark, _staging_area(path)).glob(f"*/{_READY_MARKER}")
    stages = (
        StoragePath(spark, marker.removesuffix(f"/{_READY_MARKER}"))
        for marker in markers
    )
    return [stage for stage in stages if not (stage / _PUBLISHED_MARKER).exists()]


def _staging_area(path: str) -> str:
    return f"{path.rstrip('/')}.staging"

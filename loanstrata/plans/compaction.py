"""Small-file compaction: rewrite partitions into fewer, larger files without changing the data."""

from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    floor,
    lit,
    map_from_arrays,
    pmod,
)

from loanstrata.lake import Lake
from loanstrata.operators.cleaning import add_missing_columns
from loanstrata.plans.bronze import PARTITION, read_bronze
from loanstrata.sources.scratch import materialize
from loanstrata.sources.staging import prepare_to_write, rewrite
from loanstrata.sources.tables import list_data_files, scans_by_schema, try_merge_schema

TARGET_FILE_BYTES = 128 << 20
# Rows are assigned to output files in chunks of this size, keeping adjacent rows together for compression.
_RUN_LENGTH = 1_000


def compact(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    partition_by: str = PARTITION,
) -> list:
    """Compact partitions that have too many files for their size and return their partition values.

    Files with conflicting column types are never merged, so no values are cast.
    An interrupted run is completed by the next one, and an already compacted table is not rewritten.
    """
    prepare_to_write(spark, path)
    all_compacted = set()
    # Compaction shrinks a partition, which can lower its target file count, so repeat until nothing changes.
    while compacted := _compact_partitions(
        spark,
        path,
        partition_by,
        _find_partitions_to_compact(spark, path, partition_by, target_bytes),
    ):
        all_compacted |= compacted
    return sorted(all_compacted)


def _find_partitions_to_compact(
    spark: SparkSession, path: str, partition_by: str, target_bytes: int
) -> list[Row]:
    """Return each partition (``value``) whose file count (``files``) exceeds its target (``wanted``)."""
    file_stats = get_partition_file_stats(spark, path, partition_by).withColumn(
        "wanted", ceil(col("bytes") / target_bytes)
    )
    return (
        file_stats.where("files > wanted")
        .select(col(partition_by).alias("value"), "files", "wanted")
        .collect()
    )


def _compact_partitions(
    spark: SparkSession, path: str, partition_by: str, partitions: list[Row]
) -> set:
    """Compact the partitions together if their schemas are compatible, otherwise per partition and schema."""
    if not partitions:
        return set()
    target_file_counts = {partition.value: partition.wanted for partition in partitions}
    partition_paths = [f"{path}/{partition_by}={value}" for value in target_file_counts]
    scans = try_merge_schema(
        lambda: spark.read.options(basePath=path, mergeSchema=True).parquet(
            *partition_paths
        )
    )
    if scans is None and len(partitions) > 1:
        return set().union(
            *(
                _compact_partitions(spark, path, partition_by, [partition])
                for partition in partitions
            )
        )
    if scans is None:
        scans = scans_by_schema(spark, path, partition_paths[0])
        if partitions[0].files <= partitions[0].wanted * len(scans):
            return set()
    rewrite(
        scans,
        path,
        partition_by,
        list(target_file_counts),
        partial(_repartition_by_output_file, partition_by, target_file_counts),
    )
    return set(target_file_counts)


def _repartition_by_output_file(
    partition_by: str, wanted: dict[object, int], rows: DataFrame
) -> DataFrame:
    def lookup_by_partition(values: list[int]) -> Column:
        return map_from_arrays(lit(list(wanted)), lit(values))[col(partition_by)]

    *task_offsets, num_tasks = accumulate(wanted.values(), initial=0)
    chunk_hash = F.hash(
        "_metadata.file_path", floor(col("_metadata.row_index") / _RUN_LENGTH)
    )
    task_id = lookup_by_partition(task_offsets) + pmod(
        chunk_hash, lookup_by_partition(list(wanted.values()))
    )
    return (
        rows.withColumn("_task", task_id)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def get_partition_file_stats(
    spark: SparkSession, path: str, partition_by: str = PARTITION
) -> DataFrame:
    """Return the file count (``files``) and size (``bytes``) of each partition, using only the file listing."""
    files = add_missing_columns(list_data_files(spark, path), {partition_by: "date"})
    return files.groupBy(partition_by).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact_bronze(
    spark: SparkSession, lake: Lake, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a Bronze table and return row, source file and before/after data file counts per ingest date."""
    path = lake.bronze(table)
    prepare_to_write(spark, path)
    files_before = materialize(
        get_partition_file_stats(spark, path).select(
            PARTITION, col("files").alias("files_before")
        )
    )
    compact(spark, path, target_bytes)
    files_after = get_partition_file_stats(spark, path).select(
        PARTITION, col("files").alias("files_after")
    )
    partition_stats = (
        read_bronze(spark, lake, table, optional=True)
        .groupBy(PARTITION)
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("source_files"),
        )
    )
    return partition_stats.join(files_before, PARTITION).join(files_after, PARTITION)

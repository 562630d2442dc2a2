"""Read and write Parquet tables, including reads that handle schema drift."""

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    regexp_replace,
    spark_partition_id,
    when,
)

from loanstrata.functions.text import quoted
from loanstrata.operators.union import union_by_name
from loanstrata.sources.changes import apply_pending_changes
from loanstrata.sources.files import StoragePath
from loanstrata.sources.staging import overwrite, prepare_to_read, prepare_to_write
from loanstrata.sources.task_files import read_parquet_schemas


def read_table(
    spark: SparkSession, path: str, if_missing: str | None = None, **options: str
) -> DataFrame:
    """Read a Parquet table, applying pending changes if it is a keyed table.

    If there are no data files, return an empty DataFrame with the ``if_missing`` schema, or raise if none is given.
    """
    prepare_to_read(spark, options.get("basePath", path))
    try:
        if StoragePath(spark, path).exists():
            return apply_pending_changes(
                spark.read.options(**options).parquet(path), path
            )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if if_missing is None:
        raise FileNotFoundError(f"No Parquet files under {path}")
    return spark.createDataFrame([], if_missing).limit(0)


def read_with_schema_drift(
    spark: SparkSession,
    path: str,
    if_missing: str | None = None,
    partition: str | None = None,
) -> DataFrame:
    """Read a table, or one ``partition`` directory, whose files may differ in columns, column order and types.

    Spark's schema merging handles differing columns but not conflicting types. On a type conflict, files are
    grouped by schema, read separately and combined with :func:`union_by_name`, which widens the types.
    """
    folder, options = (
        (f"{path}/{partition}", {"basePath": path}) if partition else (path, {})
    )
    merged_df = try_merge_schema(
        lambda: read_table(spark, folder, if_missing, mergeSchema="true", **options)
    )
    return (
        union_by_name(scans_by_schema(spark, path, folder))
        if merged_df is None
        else merged_df
    )


def try_merge_schema(read_fn: Callable[[], DataFrame]) -> DataFrame | None:
    """Run a ``mergeSchema`` read and return its result, or None if the files have conflicting column types."""
    try:
        return read_fn()
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    return None


def scans_by_schema(spark: SparkSession, path: str, folder: str) -> list[DataFrame]:
    """Return one DataFrame per distinct file schema in a ``folder`` of the table at ``path``."""
    return [
        spark.read.option("basePath", path).parquet(*paths)
        for paths in _group_paths_by_schema(spark, folder)
    ]


def _group_paths_by_schema(spark: SparkSession, path: str) -> list[list[str]]:
    """Group paths by schema, listing a directory if all its files share a schema and individual files otherwise."""
    files = read_parquet_schemas(list_data_files(spark, path), path)
    files = files.withColumn("folder", regexp_replace("path", "/[^/]*$", ""))
    folders = files.groupBy("folder").agg(
        (F.min("shape") == F.max("shape")).alias("is_uniform")
    )
    scan_path = when(col("is_uniform"), col("folder")).otherwise(col("path"))
    groups = (
        files.join(folders, "folder")
        .groupBy("shape")
        .agg(collect_set(scan_path).alias("paths"))
    )
    return sorted(sorted(group.paths) for group in groups.collect())


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains any non-hidden file or partition."""
    return any(StoragePath(spark, path).glob("[!_.]*"))


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and partition values of a table's files without opening them."""
    return (
        spark.read.format("binaryFile").load(path).drop("content", "modificationTime")
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few non-empty partitions before costly per-row work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if parallelism / 2 <= num_partitions <= parallelism * 2:
        # Parquet only splits at row group boundaries, so some partitions may be empty.
        num_partitions = len(df.select(spark_partition_id()).distinct().collect())
    return df.repartition(parallelism) if 2 * num_partitions < parallelism else df


def replace_table(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite an entire table. ``rows`` must not be derived from that table."""
    prepare_to_write(rows.sparkSession, path)
    overwrite(rows, path, partition_by, whole_table=True)


def overwrite_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite the partitions present in ``rows``, leaving the files of other partitions untouched."""
    prepare_to_write(rows.sparkSession, path)
    overwrite(rows, path, partition_by, whole_table=False)


def append_to_table(rows: DataFrame, path: str) -> None:
    """Append rows to an unpartitioned table."""
    prepare_to_write(rows.sparkSession, path)
    if any(StoragePath(rows.sparkSession, path).glob("*=*")):
        raise ValueError(
            f"{path} is partitioned, so its readers would not see rows added beside the partitions"
        )
    rows.write.parquet(path, mode="append")


def store(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite an entire table and read it back with the schema and column order of ``rows``."""
    replace_table(rows, path, partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*map(quoted, rows.columns))
    )

"""Read landing directories of CSV files of any size, each with its own header.

A file is ingested if it is directly under the directory and its name ends in ``.csv``. No other name filter applies.
"""

from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
)

from loanstrata.operators.records import parse_files, with_headers
from loanstrata.sources.csv_blocks import scan_quotes
from loanstrata.sources.files import StoragePath
from loanstrata.sources.scratch import materialize
from loanstrata.sources.task_files import FileRow, describe_files, list_files

CSV_SUFFIX = ".csv"
# Target bytes parsed per task. Larger files are split across tasks, which does not affect the parsed records.
SPLIT_BYTES = 128 << 20
# Minimum number of small files that justifies the overhead of a task.
_FILES_PER_TASK = 32


def is_csv_file() -> Column:
    """Return a case-sensitive predicate for whether ``file_name`` ends in ``.csv``."""
    return col("file_name").endswith(CSV_SUFFIX)


def landing_files(spark: SparkSession, path: str) -> DataFrame:
    """List all files in a landing directory, or a single file, as a DataFrame partitioned across all cores."""
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"No landing folder at {path}")
    return list_files(spark, path).repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    )


def read_landing(
    spark: SparkSession, landing_dir: str, piece_bytes: int = SPLIT_BYTES
) -> DataFrame | None:
    """Read the CSV files in a landing directory with :func:`read_csv_files`."""
    return read_csv_files(
        landing_files(spark, landing_dir).where(is_csv_file()), piece_bytes
    )


def read_csv_files(
    files: DataFrame, piece_bytes: int = SPLIT_BYTES, with_places: bool = False
) -> DataFrame | None:
    """Parse the files from :func:`landing_files` using the union of their headers. Returns None if there are no files.

    The first pass reads the headers and the second parses the records. Neither shuffles file contents.
    """
    files = materialize(with_headers(files).drop("header"))
    header_stats = (
        files.groupBy("names")
        .agg(count("*"), F.sum("length"), F.max("length"))
        .collect()
    )
    if not header_stats:
        return None
    headers, counts, sizes, max_sizes = zip(*header_stats, strict=True)
    headers_by_frequency = sorted(zip(counts, headers, strict=True), reverse=True)
    columns = list(
        dict.fromkeys(name for _, names in headers_by_frequency for name in names)
    )

    cores = files.sparkSession.sparkContext.defaultParallelism
    tasks = (
        max(
            sum(sizes) // piece_bytes,
            min(sum(counts) // _FILES_PER_TASK + sum(sizes) // (1 << 20), cores - 1),
        )
        + 1
    )
    splits = files.drop("names")
    if max(max_sizes) > piece_bytes:
        is_large = col("length") > piece_bytes
        large_file_splits = _split_at_record_boundaries(
            splits.where(is_large), piece_bytes, tasks
        )
        splits = splits.where(~is_large).unionByName(
            large_file_splits, allowMissingColumns=True
        )
    return parse_files(splits.repartition(tasks), columns, with_places=with_places)


def _split_at_record_boundaries(
    files: DataFrame, piece_bytes: int, tasks: int
) -> DataFrame:
    """Split files into byte ranges (``start`` to ``stop``) aligned to record boundaries.

    Whether a line starts a record depends on all preceding quotes. Each task therefore scans its byte range for
    both initial quote states, and a sequential pass over these few results resolves the actual boundaries.
    """

    def scan_range(
        file: FileRow, stream: BinaryIO
    ) -> tuple[list[tuple[int | None, bool]]]:
        return (
            [
                scan_quotes(stream, file["offset"], file["offset"] + piece_bytes, state)
                for state in (False, True)
            ],
        )

    def resolve_boundary(acc: Column, next_range: Column) -> Column:
        scan = next_range.cases[acc.is_inside.cast("int")]
        return struct(
            scan.ends_inside.alias("is_inside"),
            array_append(acc.starts, scan.start).alias("starts"),
        )

    ranges = files.withColumn(
        "offset", explode(sequence(lit(0), col("length") - 1, lit(piece_bytes)))
    )
    scan_schema = "cases array<struct<start: bigint, ends_inside: boolean>>"
    sorted_scans = sort_array(collect_list(struct("offset", "cases")))
    boundaries = aggregate(
        sorted_scans,
        expr("struct(false AS is_inside, array(0L) AS starts)"),
        resolve_boundary,
    )
    splits_expr = "inline(transform(starts, (start, at) -> struct(start AS start, get(starts, at + 1) AS stop)))"
    return materialize(
        describe_files(ranges.repartition(tasks), scan_range, scan_schema)
        .groupBy(*files.columns)
        .agg(array_distinct(array_compact(boundaries.starts)).alias("starts"))
        .selectExpr(*files.columns, splits_expr)
    )

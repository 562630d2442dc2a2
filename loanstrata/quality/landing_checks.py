"""Pre-ingestion checks for landing files.

Each check takes a DataFrame of files with an ``arrived_at`` column, such as the directory listing returned by
:func:`loanstrata.sources.landing.landing_files`.
"""

from collections import Counter
from collections.abc import Sequence
from hashlib import file_digest
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    least,
    lit,
    min_by,
    nullif,
    regexp_extract,
    struct,
    when,
)

from loanstrata.functions.text import normal_name
from loanstrata.operators.lookup import LookupTable
from loanstrata.operators.records import normalize_header, with_headers
from loanstrata.operators.running import (
    MAX,
    MIN,
    after,
    before,
    assign_range_buckets,
    with_running_aggregates,
)
from loanstrata.schema import EVENTS, REQUIRED_COLUMNS
from loanstrata.sources.csv_blocks import read_header, read_records
from loanstrata.sources.extract import Extract
from loanstrata.sources.landing import is_csv_file
from loanstrata.sources.scratch import materialize
from loanstrata.sources.task_files import FileRow, describe_files


def find_header_variants(files: DataFrame) -> DataFrame:
    """List each raw header name with its normalized column name, file count and that column's number of variants."""
    headers = (
        with_headers(files.where(is_csv_file()))
        .groupBy("header")
        .agg(
            F.count("*").alias("files"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
    )
    variants = (
        headers.withColumn("raw_name", explode(array_distinct("header")))
        .where(col("raw_name") != "")
        .groupBy("raw_name", normal_name("raw_name").alias("column_name"))
        .agg(
            F.sum("files").alias("files"),
            F.min("first").alias("first_arrival"),
            F.max("last").alias("last_arrival"),
        )
    )
    return variants.withColumn(
        "spellings", F.count("*").over(Window.partitionBy("column_name"))
    )


def validate_files(
    files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return each file's status, record counts, missing required columns and the file it duplicates, if any.

    ``status`` is the first match among ``ignored`` (not a CSV file), ``empty``, ``copy``,
    ``missing_columns``, ``malformed`` (a record with too few or too many fields) and ``ok``.
    """

    def profile_file(_: FileRow, content: BinaryIO) -> tuple[bytes, int, int, int, str]:
        digest = file_digest(content, "sha256").digest()
        header = normalize_header(read_header(content))
        widths = Counter(
            len(record) for records in read_records(content) for record in records
        )
        short_count = sum(
            count for width, count in widths.items() if width < len(header)
        )
        missing_columns = ",".join(name for name in required if name not in header)
        return (
            digest,
            widths.total(),
            short_count,
            widths.total() - short_count - widths[len(header)],
            missing_columns,
        )

    # Only the content hash is passed downstream for duplicate detection.
    schema = "digest binary, records bigint, short_records bigint, long_records bigint, missing_columns string"
    file_stats = materialize(
        describe_files(files.where(is_csv_file()), profile_file, schema)
    )
    originals = (
        file_stats.groupBy("digest")
        .agg(
            min_by("file_name", struct("arrived_at", "file_name")).alias("original"),
            F.count("*").alias("n"),
        )
        .where(col("n") > 1)
    )
    status = (
        when(col("records") == 0, "empty")
        .when(isnotnull("copy_of"), "copy")
        .when(col("missing_columns") != "", "missing_columns")
        .when(col("short_records") + col("long_records") > 0, "malformed")
        .otherwise("ok")
    )
    results = (
        LookupTable(originals, "digest")
        .join(file_stats)
        .withColumn("copy_of", nullif("original", "file_name"))
        .withColumn("status", status)
        .select(
            "file_name",
            "status",
            "records",
            "short_records",
            "long_records",
            "missing_columns",
            "copy_of",
        )
    )
    ignored = files.where(~is_csv_file()).select(
        "file_name", lit("ignored").alias("status")
    )
    return results.unionByName(ignored, allowMissingColumns=True)


def missing_batches(files: DataFrame, source: str) -> DataFrame:
    """Find the ranges of batch numbers missing from the source's file names, from 0 to the highest received.

    ``noticed_at`` is the earliest arrival of any later batch, which is when the gap became detectable.
    """
    digits = regexp_extract("file_name", rf"\A\Q{source}\E_batch_(\d{{1,18}})_", 1)
    batch_files = files.where(is_csv_file() & (digits != "")).withColumn(
        "number", digits.cast("bigint")
    )
    batches = batch_files.groupBy("number").agg(F.min("arrived_at").alias("arrived_at"))
    with_previous = with_running_aggregates(
        assign_range_buckets(batches, [], ["number"], sample_from=batch_files),
        [],
        ["number"],
        previous=before(MAX, col("number")),
        later_arrival=after(MIN, col("arrived_at")),
    )
    first_missing = coalesce(col("previous") + 1, lit(0))
    return with_previous.where(first_missing < col("number")).select(
        first_missing.alias("first_missing"),
        (col("number") - 1).alias("last_missing"),
        (col("number") - first_missing).alias("missing_batches"),
        least("arrived_at", "later_arrival").alias("noticed_at"),
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map landing file header variants to normalized column names to show schema drift and name collisions."""
    return find_header_variants(Extract(spark, data_dir).landing_files())


def landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check landing files for missing columns, malformed records, and empty or duplicate content."""
    return validate_files(Extract(spark, data_dir).landing_files())


def landing_batch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing event batches from the sequence numbers in the file names."""
    return missing_batches(Extract(spark, data_dir).landing_files(), EVENTS)

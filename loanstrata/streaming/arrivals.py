"""Stream the names of CSV files as they arrive in a landing directory.

Spark's file source reports each new file once but skips hidden files, whose names start with ``.`` or ``_``. These
are discovered separately and recorded in a small manifest table, which is also streamed.
"""

from collections.abc import Callable
from contextlib import suppress
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count, substring_index
from pyspark.sql.streaming import StreamingQuery

from loanstrata.sources.files import StoragePath
from loanstrata.sources.landing import CSV_SUFFIX, is_csv_file, landing_files
from loanstrata.sources.task_files import to_arrow_uri
from loanstrata.streaming.runner import create_file_stream_reader, read_table_stream

HIDDEN_NAME_POLL_SECONDS = 30
_IS_HIDDEN = "file_name RLIKE '^[._]'"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_NAME_SCHEMA = "file_name string"


def start_file_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    files_per_batch: int,
    start_query: Callable[[DataFrame], StreamingQuery],
    enable_polling: bool,
) -> StreamingQuery:
    """Call ``start_query`` on a streaming file listing that contains each CSV file in ``landing_dir`` exactly once."""
    manifest_path = f"{checkpoint}/hidden_names"

    def register_hidden_files() -> None:
        hidden_files = (
            landing_files(spark, landing_dir)
            .where(is_csv_file())
            .where(_IS_HIDDEN)
            .select("file_name")
        )
        StoragePath(spark, manifest_path).make_folder()
        new_files = hidden_files.subtract(
            spark.read.schema(_NAME_SCHEMA).parquet(manifest_path)
        )
        if not new_files.isEmpty():
            new_files.write.parquet(manifest_path, mode="append")

    def poll_hidden_files() -> None:
        # Query failures are reported to the caller that owns the query, so this thread can ignore them.
        with suppress(StreamingQueryException):
            while not query.awaitTermination(HIDDEN_NAME_POLL_SECONDS):
                register_hidden_files()

    register_hidden_files()
    hidden_names = read_table_stream(
        spark, manifest_path, files_per_batch, _NAME_SCHEMA
    )
    file_names = _stream_visible_file_names(spark, landing_dir, files_per_batch).union(
        hidden_names
    )
    query = start_query(
        file_names.withColumn(
            "folder", lit(to_arrow_uri(str(StoragePath(spark, landing_dir))))
        )
    )
    if enable_polling:
        Thread(target=poll_hidden_files, daemon=True).start()
    return query


def _stream_visible_file_names(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    # Without recursiveFileLookup, Spark reads a micro-batch twice if any of its file names contains a bracket.
    options = {"pathGlobFilter": f"*{CSV_SUFFIX}", "recursiveFileLookup": True}
    files = (
        create_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(landing_dir, **options)
    )
    depth = len(list(filter(None, str(StoragePath(spark, landing_dir)).split("/")))) + 1
    top_level_files = files.where(regexp_count("path", lit("[^/]+")) == depth)
    return top_level_files.select(
        substring_index("path", "/", -1).alias("file_name")
    ).where(f"NOT {_IS_HIDDEN}")

"""Split a large table or raw CSV files into numbered CSV batch files for a landing folder."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    lit,
    regexp_extract,
    struct,
    to_csv,
    when,
)

from loanstrata.functions.dates import resolve_run_time
from loanstrata.functions.numbers import total
from loanstrata.functions.text import normalize_name, quoted
from loanstrata.operators.records import ARRIVAL, LINE, PIECE, parse_files
from loanstrata.operators.running import with_row_number
from loanstrata.schema import EVENT_COLUMNS, EVENTS
from loanstrata.sources.extract import RUN_TIME, Extract
from loanstrata.sources.files import StoragePath
from loanstrata.sources.landing import is_csv_file, landing_files, read_csv_files
from loanstrata.sources.scratch import materialize
from loanstrata.sources.task_files import write_to_files

BATCH_SIZE = 500

_ARRIVAL_ORDER = (ARRIVAL, "source_file", PIECE, LINE)
# By default Spark's writer escapes with a backslash, trims whitespace and drops microseconds.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def export_batches(
    rows: DataFrame,
    folder: str,
    source: str,
    batch_size: int = BATCH_SIZE,
    run_time: datetime | None = None,
    order_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    **figures: Column,
) -> DataFrame:
    """Write ``<source>_batch_<number>_<time>.csv`` files of ``batch_size`` rows, and return their manifest.

    Rows are sorted by ``order_by`` and then by all other columns, nulls last, so the output is deterministic.
    Files contain the given ``columns`` (all by default). Only the last batch may have fewer rows. Lines are
    streamed, so there is no limit on batch size. The manifest has ``batch_id``, ``batch_label`` (the file name),
    ``row_count`` and the aggregates passed as ``figures``.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    columns = columns or rows.columns
    sort_columns = [quoted(name) for name in dict.fromkeys([*order_by, *rows.columns])]
    batch_id = expr(f"(_position - 1) div {batch_size:d}")
    numbered = with_row_number(rows, sort_columns, name="_position").withColumn(
        "_batch", batch_id
    )

    # In single-column output, write nulls as NULL because readers would skip an empty line.
    options = _CSV_OPTIONS | {"nullValue": "NULL" if len(columns) == 1 else ""}
    header = when(
        (col("_position") - 1) % batch_size == 0,
        to_csv(struct(*map(lit, columns)), options),
    )
    lines = concat_ws(
        "\n", header, to_csv(struct(*map(quoted, columns)), options), lit("")
    )
    file_name = concat(
        lit(f"{source}_batch_"),
        "_batch",
        lit(f"_{resolve_run_time(run_time):%Y%m%dT%H%M%S}.csv"),
    )
    written = (
        numbered.repartition("_batch")
        .sortWithinPartitions("_position")
        .withColumn(
            "_is_written", write_to_files(rows.sparkSession, folder, file_name, lines)
        )
    )
    batch_stats = written.groupBy("_batch").agg(
        count_if("_is_written").alias("row_count"),
        *(agg_expr.alias(name) for name, agg_expr in figures.items()),
    )
    manifest = batch_stats.select(
        col("_batch").alias("batch_id"),
        file_name.alias("batch_label"),
        "row_count",
        *figures,
    )
    return materialize(manifest)


def raw_files(spark: SparkSession, path: str) -> DataFrame:
    """List the input files for :func:`split_csv`: a single file with any name, or the CSV files in a folder."""
    files = landing_files(spark, path)
    return files.where(is_csv_file()) if StoragePath(spark, path).is_folder() else files


def split_csv(
    files: DataFrame,
    folder: str,
    source: str,
    batch_size: int = BATCH_SIZE,
    run_time: datetime | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Export the files listed by :func:`raw_files` with :func:`export_batches`, normalizing all column names.

    Records keep their arrival order: file arrival time, then file name, then position in the file.
    Any ``order_by`` columns take precedence and are sorted as strings.
    """
    records = read_csv_files(files, with_places=True)
    if records is None:
        raise FileNotFoundError("There are no CSV files to split")
    sort_columns = [*map(normalize_name, order_by), *_ARRIVAL_ORDER]
    data_columns = [name for name in records.columns if name not in _ARRIVAL_ORDER]
    return export_batches(
        materialize(records),
        folder,
        source,
        batch_size,
        run_time,
        sort_columns,
        data_columns,
    )


def csv_batch_export(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Export the events as numbered CSV batch files, and return a manifest with control totals."""
    extract = Extract(spark, data_dir)
    return export_batches(
        extract.events().select(*EVENT_COLUMNS),
        extract.lake().landing(EVENTS),
        EVENTS,
        batch_size,
        run_time,
        min_event_id=F.min("event_id"),
        max_event_id=F.max("event_id"),
        total_balance=total("outstanding_balance"),
    )


def raw_csv_split(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Split the landed event files into fixed-size batches in arrival order, and return the records written."""
    extract = Extract(spark, data_dir)
    # Restored files have new modification times, so use the original arrival times from the extract.
    arrival_times = extract.landing_files().select("file_name", "arrived_at")
    files = (
        raw_files(spark, extract.landed(EVENTS).landing(EVENTS))
        .drop("arrived_at")
        .join(arrival_times, "file_name")
    )
    folder = extract.lake().landing(EVENTS)
    split_csv(files, folder, EVENTS, batch_size, run_time)
    return parse_files(
        landing_files(spark, folder).where(is_csv_file()),
        EVENT_COLUMNS,
        with_places=True,
    ).select(
        regexp_extract("source_file", r"_batch_(\d+)_", 1)
        .cast("bigint")
        .alias("batch_id"),
        col(LINE).alias("position"),
        col("source_file").alias("batch_label"),
        *EVENT_COLUMNS,
    )

"""Executor-side file I/O through Arrow, for operations that Spark's sources and sinks do not support.

A *file listing* is a DataFrame with one row per file, containing its ``file_name`` and either its parent ``folder``
or its full content as ``csv_text``.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache
from io import BufferedReader, BytesIO
from itertools import pairwise
from typing import Any, BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyarrow.parquet import read_schema
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, substr
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from loanstrata.sources.files import StoragePath

FileRow = dict[str, Any]

_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "arrived_at": pa.timestamp("us"),
        "length": pa.int64(),
        "folder": pa.string(),
    }
)
_LISTING_BATCH_SIZE = 10_000
_READ_BUFFER_BYTES = 64 << 10


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a non-recursive file listing for a directory or single file, with ``arrived_at`` and ``length``.

    Unlike Spark's file sources, this includes empty files and does not filter by file name.
    """
    uri = to_arrow_uri(str(StoragePath(spark, path)))

    def build_listing(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = FileSystem.from_uri(uri)
        root_info = storage.get_file_info(root)
        folder = uri.rpartition("/")[0] if root_info.is_file else uri
        entries = (
            [root_info]
            if root_info.is_file
            else storage.get_file_info(FileSelector(root))
        )
        rows = [
            (entry.base_name, entry.mtime, entry.size, folder)
            for entry in entries
            if entry.is_file
        ]
        yield from pa.Table.from_struct_array(
            pa.array(rows, pa.struct(_LISTING_SCHEMA))
        ).to_batches(_LISTING_BATCH_SIZE)

    return spark.range(1, numPartitions=1).mapInArrow(
        build_listing, from_arrow_schema(_LISTING_SCHEMA, prefer_timestamp_ntz=True)
    )


def read_files(
    files: DataFrame,
    read_fn: Callable[[FileRow, BinaryIO], Iterable[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Call ``read_fn`` with each file's listing row and content, and return the resulting rows as a DataFrame."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_uri = cache(FileSystem.from_uri)

        def open_file(file: FileRow) -> BinaryIO:
            if "csv_text" in file:
                return BytesIO(file["csv_text"].encode())
            storage, root = resolve_uri(file["folder"])
            return BufferedReader(
                storage.open_input_file(f"{root}/{file['file_name']}"),
                _READ_BUFFER_BYTES,
            )

        for file in (file for batch in batches for file in batch.to_pylist()):
            with open_file(file) as content:
                yield from read_fn(file, content)

    return files.mapInArrow(read_partition, schema)


def describe_files(
    files: DataFrame,
    describe_fn: Callable[[FileRow, BinaryIO], tuple],
    metadata_ddl: str,
) -> DataFrame:
    """Add the ``metadata_ddl`` columns computed by ``describe_fn`` to a file listing, and drop ``csv_text``."""
    metadata_schema = StructType.fromDDL(metadata_ddl)
    schema = StructType([*files.drop("csv_text").schema.toNullable(), *metadata_schema])
    arrow_schema = to_arrow_schema(schema)

    def describe_file(file: FileRow, content: BinaryIO) -> list[pa.RecordBatch]:
        row = file | dict(
            zip(metadata_schema.names, describe_fn(file, content), strict=True)
        )
        return [pa.RecordBatch.from_pylist([row], arrow_schema)]

    return read_files(files, describe_file, schema)


def write_to_files(
    spark: SparkSession, folder: str, name: Column, text: Column
) -> Column:
    """Return a column that writes each row's ``text`` to the UTF-8 file named exactly ``name`` and evaluates to true.

    Rows for the same file must be contiguous within one partition. Each file is written under a temporary name and
    then renamed, so readers never see a partial file and task retries are safe.
    """
    output_dir = StoragePath(spark, folder)
    output_dir.make_folder()
    uri = to_arrow_uri(str(output_dir))

    @arrow_udf("boolean")
    def write(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        storage, root = FileSystem.from_uri(uri)
        current_name = None
        with ExitStack() as stack:
            for names, texts in batches:
                for start, end in pairwise(
                    [0, *pc.run_end_encode(names).run_ends.to_pylist()]
                ):
                    if names[start].as_py() != current_name:
                        stack.close()
                        current_name = names[start].as_py()
                        stream = stack.enter_context(
                            contextmanager(_create_file)(storage, root, current_name)
                        )
                    stream.write(b"".join(texts[start:end].to_pylist()))
                yield pa.repeat(True, len(names))

    return write.asNondeterministic()(name, text.cast("binary"))


def _create_file(
    storage: FileSystem, folder: str, name: str
) -> Iterator[pa.NativeFile]:
    if "/" in name:
        raise ValueError(f"Not a plain file name: {name!r}")
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    with storage.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    storage.move(temp_path, f"{folder}/{name}")


def read_parquet_schemas(files: DataFrame, folder: str) -> DataFrame:
    """Return the ``path`` and ``shape`` (sorted column names and types) of each Parquet file under ``folder``."""
    prefix = str(StoragePath(files.sparkSession, folder))
    relative_path = substr("path", lit(len(prefix) + 2))

    def read_schema_fields(_: FileRow, content: BinaryIO) -> tuple[list[str]]:
        return (
            sorted(f"{field.name}: {field.type}" for field in read_schema(content)),
        )

    listing_df = files.select(
        "path",
        relative_path.alias("file_name"),
        lit(to_arrow_uri(prefix)).alias("folder"),
    )
    return describe_files(listing_df, read_schema_fields, "shape array<string>").select(
        "path", "shape"
    )


def to_arrow_uri(hadoop_path: str) -> str:
    """Convert a fully qualified Hadoop path to an Arrow filesystem URI."""
    return quote(re.sub(r"^s3[an]:", "s3:", hadoop_path), safe=":/@")

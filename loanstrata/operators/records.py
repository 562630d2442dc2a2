"""CSV parsing that maps fields to columns using each file's own header.

A column is null if it is missing from the header or record, or contains a missing-value token. Duplicate
column names are coalesced from left to right, and fields beyond the header are ignored.
"""

import json
from collections.abc import Iterator, Sequence
from math import inf
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from loanstrata.functions.text import normalize_name
from loanstrata.schema import LINEAGE_COLUMNS
from loanstrata.sources.csv_blocks import read_header, read_records
from loanstrata.sources.task_files import FileRow, describe_files, read_files

# Tokens that spreadsheets, databases and DataFrame libraries write for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# Record position columns: file arrival time, file split offset and zero-based record index within the split.
# The names contain a space, so they cannot collide with normalized source column names.
ARRIVAL = "file arrival"
PIECE = "piece start"
LINE = "record number"


def normalize_header(header: Sequence[str]) -> list[str]:
    """Return the normalized column name for each header field.

    Unnamed fields are named by position, and names that collide with a lineage column get the
    prefix ``raw_``.
    """
    names = (
        normalize_name(field) or f"unnamed_{index}"
        for index, field in enumerate(header)
    )
    return [f"raw_{name}" if name in LINEAGE_COLUMNS else name for name in names]


def with_headers(files: DataFrame) -> DataFrame:
    """Add each file's raw ``header`` and normalized column ``names``. Only the start of each file is read."""

    def parse_header(_: FileRow, stream: BinaryIO) -> tuple[list[str], list[str]]:
        header = read_header(stream)
        return header, normalize_header(header)

    return describe_files(
        files, parse_header, "header array<string>, names array<string>"
    )


def parse_files(
    files: DataFrame,
    columns: Sequence[str],
    rest: str | None = None,
    with_places: bool = False,
) -> DataFrame:
    """Parse a batch or streaming DataFrame of files into one row per record, with ``columns`` and ``source_file``.

    A row of ``files`` with ``start`` and ``stop`` offsets represents a file split. ``rest`` names an extra
    column that stores all unselected fields as a JSON object. ``with_places`` adds :data:`ARRIVAL`,
    :data:`PIECE` and :data:`LINE`. Each task holds one block of records in memory, regardless of file size.
    """
    string_fields = dict.fromkeys(
        [*columns, *([rest] if rest else []), "source_file"], pa.string()
    )
    position_fields = {ARRIVAL: pa.timestamp("us"), PIECE: pa.int64(), LINE: pa.int64()}
    schema = pa.schema(string_fields | (position_fields if with_places else {}))

    def parse_file(file: FileRow, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
        names = normalize_header(read_header(stream))
        start = file.get("start") or 0
        record_index = 0
        for records in read_records(stream, start, file.get("stop") or inf):
            count, arrays_by_name = len(records), _records_to_columns(records, names)
            arrays = [
                arrays_by_name.pop(name, pa.nulls(count, pa.string()))
                for name in columns
            ]
            arrays += [_to_json_array(arrays_by_name, count)] if rest else []
            arrays.append(pa.repeat(file["file_name"], count))
            if with_places:
                arrays += [
                    pa.repeat(file["arrived_at"], count),
                    pa.repeat(start, count),
                    np.arange(record_index, record_index + count),
                ]
            yield pa.record_batch(arrays, schema=schema)
            record_index += count

    return read_files(
        files, parse_file, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def _records_to_columns(
    records: list[list[str]], names: Sequence[str]
) -> dict[str, pa.Array]:
    list_array = pa.array(records, pa.list_(pa.string()))
    fields = pc.if_else(
        pc.is_in(list_array.values, pa.array(MISSING_TOKENS)), None, list_array.values
    )
    offsets = list_array.offsets.to_numpy()
    indices = offsets[:-1] + np.arange(len(names))[:, None]
    column_major = fields.take(
        pa.array(indices.ravel(), mask=(indices >= offsets[1:]).ravel())
    )
    arrays_by_name = {}
    for position, name in enumerate(names):
        values = column_major.slice(position * len(records), len(records))
        arrays_by_name[name] = (
            pc.coalesce(arrays_by_name[name], values)
            if name in arrays_by_name
            else values
        )
    return arrays_by_name


def _to_json_array(columns: dict[str, pa.Array], count: int) -> pa.Array:
    """Serialize each record's non-null values as a JSON object, or null if there are none."""
    objects = [{} for _ in range(count)]
    for name, values in columns.items():
        for fields, value in zip(
            objects, values.to_numpy(zero_copy_only=False), strict=True
        ):
            if value is not None:
                fields[name] = value
    encode = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
    return pa.array(
        [encode(fields) if fields else None for fields in objects], pa.string()
    )

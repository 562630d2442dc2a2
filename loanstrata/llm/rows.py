"""Helpers for building row keys and joining computed results back to the input rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from loanstrata.functions.text import quoted
from loanstrata.operators.lookup import LookupTable, fits_broadcast

# These jobs chain many joins, so several broadcasts can be in memory at once.
BROADCAST_BYTES = 16 << 20


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting any special characters."""
    return col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(column(name), lit("")))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies a document even if ids are null or duplicated. Keys sort by id, nulls last."""
    doc_id = column(id_column)
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(column(text_column)).alias("hash"),
    )


def digest(value: Column | str) -> Column:
    """Compute a 128-bit hash. A 64-bit hash would produce collisions across billions of rows."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used inside a loop over an array."""
    return transform(array(value), lambda computed: func(computed))[0]


def is_small(table: DataFrame) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    return fits_broadcast(table, BROADCAST_BYTES)


def lookup(table: DataFrame, key: str) -> LookupTable:
    """Build a lookup table that uses a broadcast join if it is small, and salts hot keys otherwise."""
    return LookupTable(table, key, is_small(table))


def pack_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_columns``."""
    row_struct = struct(*(column(name).alias(name) for name in df.columns))
    return df.select(
        row_struct.alias("row"),
        *(value.alias(name) for name, value in extra_columns.items())
    )


def unpack_columns(packed: DataFrame, **extra_columns: Column) -> DataFrame:
    """Restore the columns nested by :func:`pack_columns`, and add ``extra_columns``."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    return packed.select(
        *(
            columns
            | {name.lower(): value.alias(name) for name, value in extra_columns.items()}
        ).values()
    )


def join_results(packed: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join the input rows to materialized results that have one row per ``key``.

    Detecting hot keys would require another scan of all texts. Rows with the same key do not need to be
    co-located here, so adaptive query execution handles the skew instead.
    """
    return packed.join(broadcast(results) if is_small(results) else results, "key", how)

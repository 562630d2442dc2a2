"""Schema-agnostic data cleaning transformations."""

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit
from pyspark.sql.types import (
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from loanstrata.functions.dates import to_utc_ntz
from loanstrata.functions.parsing import (
    non_finite_to_null,
    parse_as,
    parse_number,
    parse_timestamp,
)
from loanstrata.functions.text import is_blank, normalize_name, quoted
from loanstrata.operators.profile import TypeInferenceRules, infer_types


@dataclass(frozen=True)
class Typing:
    """The result of type inference for one table."""

    rows: int
    types: dict[str, str]
    dropped: list[str]
    day_first: bool

    @classmethod
    def infer(
        cls, table: DataFrame, rules: TypeInferenceRules = TypeInferenceRules()
    ) -> "Typing":
        """Infer column types by profiling all rows. An empty table keeps its columns unchanged."""
        column_profiles = (
            infer_types(table, rules)
            .select("column_name", "inferred_type", "rows")
            .collect()
        )
        row_count = column_profiles[0].rows
        types = {
            name: dtype if row_count else "string" for name, dtype, _ in column_profiles
        }
        dropped_cols = [name for name, dtype in types.items() if dtype == "dropped"]
        retained_types = {
            name: types[name]
            for name in table.columns
            if name in types and name not in dropped_cols
        }
        return cls(row_count, retained_types, dropped_cols, rules.day_first)

    def clean(self, table: DataFrame) -> DataFrame:
        """Drop null columns and blank rows, apply the inferred types and remove exact duplicates."""
        return (
            table.drop(*self.dropped)
            .transform(drop_blank_rows, list(self.types))
            .transform(parse_columns, self.types, self.day_first)
            .transform(distinct_rows)
        )


def normalize_columns(table: DataFrame) -> DataFrame:
    """Normalize column names. Columns whose normalized names collide are coalesced from left to right."""
    names = [normalize_name(name) for name in table.columns]
    if len(set(names)) == len(names):
        return table.toDF(*names)

    positional_table = table.toDF(*(f"_{position}" for position in range(len(names))))
    fields_by_name = defaultdict(list)
    for name, field in zip(names, positional_table.schema, strict=True):
        fields_by_name[name].append(field)

    def coalesce_fields(fields: list[StructField]) -> Column:
        dtypes = {field.dataType for field in fields}
        dtype = dtypes.pop() if len(dtypes) == 1 else StringType()
        return coalesce(*(col(field.name).cast(dtype) for field in fields))

    return positional_table.select(
        *(
            coalesce_fields(fields).alias(name)
            for name, fields in fields_by_name.items()
        )
    )


def all_blank(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of the given columns are null or blank."""
    blank_checks = (
        is_blank(expr(f"CAST({quoted(name)} AS STRING)")) for name in columns
    )
    return reduce(operator.and_, blank_checks, lit(True))


def drop_blank_rows(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows that are null or blank in all of the given columns."""
    return table.where(~all_blank(columns))


def parse_columns(
    table: DataFrame, types: Mapping[str, str], day_first: bool = False
) -> DataFrame:
    """Parse string columns as the given types, trimming those that remain strings. Supports streaming DataFrames."""
    string_cols = [
        field.name
        for field in table.schema
        if field.name in types and field.dataType == StringType()
    ]
    return table.withColumns(
        {
            name: parse_as(col(quoted(name)), types[name], day_first)
            for name in string_cols
        }
    )


def distinct_rows(table: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns. Unlike ``distinct()``, this supports map columns."""
    return (
        table.groupBy(*map(quoted, table.columns))
        .agg(count("*").alias("_copies"))
        .drop("_copies")
    )


def clean_table(
    table: DataFrame, rules: TypeInferenceRules = TypeInferenceRules()
) -> DataFrame:
    """Normalize column names, drop empty rows and columns, infer types, trim strings and remove exact duplicates.

    Deduplication includes lineage columns, so identical records from different files are all retained.
    """
    normalized = normalize_columns(table)
    return Typing.infer(normalized, rules).clean(normalized)


def add_missing_columns(table: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add each column in ``types`` that is missing from the table as a typed null column."""
    existing_cols = set(table.columns)
    return table.withColumns(
        {
            name: lit(None).cast(dtype)
            for name, dtype in types.items()
            if name not in existing_cols
        }
    )


def coerce_numbers(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coerce the given columns, if present, to numeric types. Unparseable and non-finite values become null.

    Strings are parsed as doubles, and thousands separators are not accepted. Integers and decimals are unchanged.
    """
    coerced = {}
    for field in table.schema:
        if field.name not in columns or isinstance(
            field.dataType, IntegralType | DecimalType
        ):
            continue
        value = col(quoted(field.name))
        is_float = isinstance(field.dataType, FractionalType)
        coerced[field.name] = (
            non_finite_to_null(value)
            if is_float
            else parse_number(value.cast("string"))
        )
    return table.withColumns(coerced)


def coerce_timestamps(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coerce the given columns, if present, to ``timestamp_ntz`` in UTC. Unparseable values become null."""
    coerced = {}
    for field in table.schema:
        if field.name not in columns or field.dataType == TimestampNTZType():
            continue
        value = col(quoted(field.name))
        has_timezone = field.dataType == TimestampType()
        coerced[field.name] = (
            to_utc_ntz(value) if has_timezone else parse_timestamp(value.cast("string"))
        )
    return table.withColumns(coerced)

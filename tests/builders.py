"""Builders for small test DataFrames and landing directories. All data is synthetic."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
from pyarrow.parquet import read_metadata
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanstrata import Lake
from loanstrata.schema import EVENT_TYPES, EVENTS, LINEAGE_TYPES, REGION_COLUMNS, to_ddl

EVENT_HEADER = ",".join(EVENT_TYPES)
_DEFAULT_EVENT = {
    "loan_id": 1,
    "customer_id": 1,
    "event_time": datetime(2025, 1, 15),
    "region": "NORTH",
    "principal_amount": 1000.0,
    "installment_amount": 90.0,
    "outstanding_balance": 100.0,
    "interest_rate": 0.12,
    "days_past_due": 0,
    "term_months": 12,
    "ingest_timestamp": datetime(2025, 12, 1, 3),
    "ingest_date": date(2025, 12, 1),
    "source_system": EVENTS,
    "ingest_type": "FACT",
    "source_file": "a.csv",
}


def table(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows, strict=True)) or [[] for _ in arrow_schema]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema), schema)


def events(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one event per dict of overrides to the default event, with event IDs starting at 1."""
    rows = [
        {"event_id": event_id} | _DEFAULT_EVENT | override
        for event_id, override in enumerate(overrides, start=1)
    ]
    return table(
        spark,
        to_ddl(EVENT_TYPES | LINEAGE_TYPES),
        *(tuple(row.values()) for row in rows)
    )


def regions(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a region lookup table from the given rows, falling back to the default event's region."""
    return table(
        spark,
        to_ddl(dict.fromkeys(REGION_COLUMNS, "string")),
        *(rows or [("NORTH", "COAST", "LOW")])
    )


def write_landing_files(lake: Lake, source: str, files: dict[str, str]) -> None:
    """Write the given file contents verbatim to a source's landing directory."""
    landing_dir = Path(lake.landing(source))
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (landing_dir / name).write_bytes(text.encode())


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def list_parquet_files(path: str) -> set[str]:
    """Return the relative paths of the Parquet files under ``path``. Every write generates new file names."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("*.parquet")}


def count_rows_in_files(path: str, files: set[str]) -> int:
    """Count the rows in a subset of the files returned by :func:`list_parquet_files`."""
    return sum(read_metadata(Path(path, file)).num_rows for file in files)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

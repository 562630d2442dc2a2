"""Preview of Silver type inference and the values that would fail to cast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_distinct, lit, when

from loanstrata.functions.parsing import infer_text_type
from loanstrata.functions.text import strip
from loanstrata.operators.cleaning import Typing
from loanstrata.operators.profile import (
    TypeInferenceRules,
    cells,
    infer_types,
    payload_columns,
    profile_columns,
)
from loanstrata.sources.extract import Extract
from loanstrata.sources.tables import ensure_parallelism


def find_cast_failures(
    bronze: DataFrame, rules: TypeInferenceRules = TypeInferenceRules()
) -> DataFrame:
    """Find non-blank values that become null when cast to their column's inferred numeric or timestamp type.

    Type inference tolerates a fraction of unparseable values. Each is reported with its row count, file count
    and ingest date range so that it can be fixed at the source.
    """
    types = Typing.infer(bronze, rules).types
    numeric_cols = [
        name for name, dtype in types.items() if dtype in ("bigint", "double")
    ]
    timestamp_cols = [name for name, dtype in types.items() if dtype == "timestamp"]
    column = col("column_name")
    value = col("value")
    allowed_types = when(
        column.isin(numeric_cols), lit(["null", "blank", "integer", "fraction"])
    ).when(column.isin(timestamp_cols), lit(["null", "blank", "time"]))
    return (
        cells(
            bronze,
            numeric_cols + timestamp_cols or payload_columns(bronze),
            keep=["source_file", "ingest_date"],
        )
        .where(~array_contains(allowed_types, infer_text_type(value, rules.day_first)))
        .groupBy(column, strip(value).alias("lost_value"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("source_files"),
            F.min("ingest_date").alias("first_date"),
            F.max("ingest_date").alias("last_date"),
        )
    )


def parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw event column's completeness and its numeric and timestamp parse rates."""
    profile = profile_columns(_read_raw_events(spark, data_dir))
    return profile.select(
        "column_name",
        "non_null",
        "null_pct",
        "non_blank",
        "numeric_ratio",
        "timestamp_ratio",
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred Silver type of each raw event column and the rule that determined it."""
    return infer_types(_read_raw_events(spark, data_dir)).select(
        "column_name", "inferred_type", "reason"
    )


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that become null when cast to their inferred Silver type."""
    return find_cast_failures(_read_raw_events(spark, data_dir))


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(Extract(spark, data_dir).bronze_events())

"""Silver layer: Bronze data cleaned and cast to inferred types, with no declared schema required."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanstrata.lake import Lake
from loanstrata.operators.cleaning import Typing, normalize_columns
from loanstrata.operators.profile import TypeInferenceRules
from loanstrata.plans.bronze import read_bronze
from loanstrata.schema import EVENTS, REGIONS
from loanstrata.session import preferred_settings
from loanstrata.sources.extract import Extract
from loanstrata.sources.tables import read_table, store, ensure_parallelism

log = logging.getLogger(__name__)


class RowCounts(NamedTuple):
    """Row counts of a table before and after cleaning."""

    before: int
    after: int


def clean(
    spark: SparkSession,
    lake: Lake,
    table: str,
    ingest_date: date | None = None,
    rules: TypeInferenceRules = TypeInferenceRules(),
) -> RowCounts:
    """Rebuild a Silver table from its full Bronze history, or from one ingest date.

    The first scan infers column types from all rows; the second casts the columns and removes exact duplicates.
    Rows that violate business rules are kept. Raises an error if the Bronze table has no files.
    """
    bronze = normalize_columns(
        ensure_parallelism(read_bronze(spark, lake, table, ingest_date))
    )
    inferred_types = Typing.infer(bronze, rules)
    with preferred_settings(spark):
        silver = store(inferred_types.clean(bronze), lake.silver(table))
    counts = RowCounts(inferred_types.rows, silver.count())
    log.info("Cleaned %s: %d rows before, %d after", table, *counts)
    return counts


def silver_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the Bronze events, and return the Silver rows."""
    return _build_and_read_silver(spark, data_dir, EVENTS)


def silver_clean_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all Bronze region snapshots, and return the Silver rows."""
    return _build_and_read_silver(spark, data_dir, REGIONS)


def _build_and_read_silver(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    lake = Extract(spark, data_dir).lake("bronze")
    clean(spark, lake, table)
    return read_table(spark, lake.silver(table))

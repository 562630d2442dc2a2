"""End-to-end pipeline from landed CSV files to the marts and the report."""

from collections.abc import Collection, Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loanstrata.functions.dates import resolve_run_time
from loanstrata.lake import Lake
from loanstrata.operators.profile import TypeInferenceRules
from loanstrata.plans.bronze import ingest, read_bronze
from loanstrata.plans.gold import build_marts
from loanstrata.plans.report import SUMMARY, write_report
from loanstrata.plans.silver import clean
from loanstrata.schema import COHORT_MART, INGEST_TYPES, REGIONS
from loanstrata.session import preferred_settings, run_concurrently
from loanstrata.sources.extract import RUN_TIME, Extract
from loanstrata.sources.tables import read_table


def ingest_sources(
    spark: SparkSession,
    lake: Lake,
    run_time: datetime | None = None,
    sources: Mapping[str, str] = INGEST_TYPES,
) -> None:
    """Ingest ``sources`` (source name to ingest type; both sources by default) with a shared run timestamp."""
    run_timestamp = resolve_run_time(run_time)
    run_concurrently(
        spark,
        lambda source: ingest(spark, lake, source, sources[source], run_timestamp),
        sources,
    )


def clean_tables(
    spark: SparkSession,
    lake: Lake,
    ingest_date: date | None = None,
    rules: TypeInferenceRules = TypeInferenceRules(),
    tables: Collection[str] = tuple(INGEST_TYPES),
) -> None:
    """Rebuild the given Silver tables (both by default) from Bronze."""
    with preferred_settings(spark):
        run_concurrently(
            spark, lambda table: clean(spark, lake, table, ingest_date, rules), tables
        )


def run_all_layers(
    spark: SparkSession,
    lake: Lake,
    run_time: datetime | None = None,
    rules: TypeInferenceRules = TypeInferenceRules(),
) -> DataFrame:
    """Ingest and clean both sources, build both marts, write the report and return the run summary.

    Every step overwrites its own output, so the pipeline is safe to rerun after a failure in any layer.
    Silver is built only from this run's ingest date: the landing directories are never cleared, so earlier
    dates contain the same records and would duplicate rows on both sides of the region join.
    """
    run_timestamp = resolve_run_time(run_time)

    def ingest_and_clean(source: str) -> None:
        if not ingest(spark, lake, source, INGEST_TYPES[source], run_timestamp):
            raise FileNotFoundError(f"No CSV files in {lake.landing(source)}")
        clean(spark, lake, source, run_timestamp.date(), rules)

    with preferred_settings(spark):
        run_concurrently(spark, ingest_and_clean, INGEST_TYPES)
    build_marts(spark, lake)
    return write_report(spark, lake, run_timestamp)


def full_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all layers over the landed files of both sources, and return the cohort mart."""
    lake = Extract(spark, data_dir).landed(*INGEST_TYPES)
    run_all_layers(spark, lake, run_time)
    return read_table(spark, lake.mart(COHORT_MART))


def layer_by_layer_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the lake with one command per layer, and return the report plus row counts for the tables it omits."""
    lake = Extract(spark, data_dir).landed(*INGEST_TYPES)
    ingest_sources(spark, lake, run_time)
    clean_tables(spark, lake)
    build_marts(spark, lake)
    write_report(spark, lake, run_time)

    unreported_tables = {
        "bronze_region_rows": read_bronze(spark, lake, REGIONS),
        "silver_region_rows": read_table(spark, lake.silver(REGIONS)),
        "cohort_rows": read_table(spark, lake.mart(COHORT_MART)),
    }
    row_counts = (
        df.selectExpr("'layers'", f"'{metric}'", "double(count(*))")
        for metric, df in unreported_tables.items()
    )
    return reduce(
        DataFrame.union,
        row_counts,
        read_table(spark, lake.report(SUMMARY)).select("section", "metric", "value"),
    )

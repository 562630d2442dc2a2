"""Command-line interface: ``python -m loanstrata <command>``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from loanstrata.catalog import find_queries
from loanstrata.lake import Lake
from loanstrata.operators.profile import TypeInferenceRules
from loanstrata.plans.all_layers import clean_tables, ingest_sources, run_all_layers
from loanstrata.plans.compaction import TARGET_FILE_BYTES, compact_bronze
from loanstrata.plans.export import BATCH_SIZE, export_batches, raw_files, split_csv
from loanstrata.plans.gold import build_marts
from loanstrata.plans.report import write_report
from loanstrata.quality.quarantine import quarantine_events
from loanstrata.schema import EVENTS, INGEST_TYPES
from loanstrata.session import build_session
from loanstrata.sources.keyed import fold
from loanstrata.sources.tables import read_table
from loanstrata.streaming.layers import start_all_layer_streams
from loanstrata.streaming.runner import FILES_PER_BATCH

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, if any."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in find_queries().items():
            print(f"{name:30}{_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanstrata").setLevel(logging.INFO)
    result_df = options.command(build_session(options.master), options)
    if result_df is not None:
        result_df.show(truncate=False)


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run all layers: landing files to Bronze, Silver, both marts and the report."""
    return _select_metrics(
        run_all_layers(
            spark, options.root, options.run_time, _build_type_rules(options)
        )
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest CSV files from the landing directories into Bronze."""
    ingest_types = {
        source: options.type or INGEST_TYPES.get(source, "FACT")
        for source in options.source
    }
    ingest_sources(spark, options.root, options.run_time, ingest_types)


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the Silver tables from Bronze."""
    clean_tables(
        spark,
        options.root,
        options.ingest_date,
        _build_type_rules(options),
        options.table,
    )


def _marts(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the cohort mart and the current-state mart from Silver."""
    build_marts(spark, options.root)


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the run summary and the data for the quality and risk charts."""
    return _select_metrics(write_report(spark, options.root, options.run_time))


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Split the Silver events into valid and quarantined rows."""
    quarantine_events(spark, options.root)


def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact the small files in a Bronze table."""
    return compact_bronze(spark, options.root, options.table, options.target_mb << 20)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream landing files through Bronze and Silver into the current-state mart."""
    start_all_layer_streams(
        spark, options.root, options.files_per_batch, options.interval
    )
    if options.interval:
        spark.streams.awaitAnyTermination()


def _fold(spark: SparkSession, options: Namespace) -> None:
    """Merge a table's pending updates into its data files, making them visible to external readers."""
    fold(spark, options.path)


def _export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Split a CSV file, a directory of CSV files or a Parquet table into numbered CSV batch files."""
    read, export = (
        (raw_files, split_csv)
        if options.format == "csv"
        else (read_table, export_batches)
    )
    input_df = read(spark, options.input)
    return export(
        input_df,
        options.out,
        options.source,
        options.batch_size,
        options.run_time,
        options.order_by,
    )


def _query(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a built-in query on a lake or an extract."""
    query = find_queries()[options.name]
    result_df = query(
        spark,
        options.data,
        **{name: getattr(options, name) for name in _get_query_parameters(query)},
    )
    if options.out is None:
        return result_df
    result_df.write.parquet(options.out)
    return None


def _get_query_parameters(query: Callable) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(query).parameters.items())[2:])


def _add_query_options(options: ArgumentParser, query: Callable) -> None:
    """Add the input and output path options, plus one option per query parameter."""
    options.add_argument(
        "--data",
        "--root",
        required=True,
        help="root folder of a lake, or folder of an extract",
    )
    options.add_argument(
        "--out",
        help="store the result here as Parquet, instead of showing its first rows",
    )
    for name, parameter in _get_query_parameters(query).items():
        is_list = get_origin(parameter.annotation) is Sequence
        arg_type = (*get_args(parameter.annotation), parameter.annotation)[0]
        options.add_argument(
            f"--{name.replace('_', '-')}",
            type=datetime.fromisoformat if arg_type is datetime else arg_type,
            nargs="+" if is_list else None,
            default=parameter.default,
            help="default: %(default)s",
        )


def _build_type_rules(options: Namespace) -> TypeInferenceRules:
    return TypeInferenceRules(
        day_first=options.day_first, keep_as_text=options.keep_as_text
    )


def _select_metrics(summary_df: DataFrame) -> DataFrame:
    return summary_df.select("section", "metric", "value").orderBy("section", "metric")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    lake_parser, run_time_parser, type_rules_parser = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    lake_parser.add_argument(
        "--root", type=Lake, required=True, help="root folder of the lake"
    )
    run_time_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time of the run (default: now, UTC)",
    )
    type_rules_parser.add_argument(
        "--day-first", action="store_true", help="read 1/2/2024 as 1 February"
    )
    type_rules_parser.add_argument(
        "--keep-as-text",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="columns not to type",
    )

    parser = ArgumentParser(
        prog="loanstrata",
        description="Loan events from CSV drops to credit-risk marts.",
    )
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, or this machine)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run, lake_parser, run_time_parser, type_rules_parser)

    command_parser = add_command("ingest", _ingest, lake_parser, run_time_parser)
    command_parser.add_argument(
        "--source",
        nargs="+",
        default=list(INGEST_TYPES),
        help="default: events and regions",
    )
    command_parser.add_argument("--type", choices=["FACT", "DIMENSION"])

    command_parser = add_command("clean", _clean, lake_parser, type_rules_parser)
    command_parser.add_argument(
        "--table",
        nargs="+",
        default=list(INGEST_TYPES),
        help="default: events and regions",
    )
    command_parser.add_argument(
        "--ingest-date",
        type=date.fromisoformat,
        help="clean this date only (default: all)",
    )

    add_command("marts", _marts, lake_parser)
    add_command("report", _report, lake_parser, run_time_parser)
    add_command("quarantine", _quarantine, lake_parser)

    command_parser = add_command("compact", _compact, lake_parser)
    command_parser.add_argument("--table", default=EVENTS)
    command_parser.add_argument(
        "--target-mb", type=int, default=TARGET_FILE_BYTES >> 20
    )

    add_command("fold", _fold).add_argument("path", help="folder of the table")

    command_parser = add_command("stream", _stream, lake_parser)
    command_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    command_parser.add_argument(
        "--interval",
        help="keep running at this pace, e.g. '30 seconds' (default: catch up and end)",
    )

    command_parser = add_command("export", _export, run_time_parser)
    command_parser.add_argument("--input", required=True)
    command_parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    command_parser.add_argument(
        "--out", required=True, help="folder for the batch files"
    )
    command_parser.add_argument("--source", default=EVENTS)
    command_parser.add_argument("--batch-size", type=int, default=BATCH_SIZE)
    command_parser.add_argument(
        "--order-by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="default for CSV: as it came",
    )

    query_subparsers = add_command("query", _query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in find_queries().items():
        _add_query_options(
            query_subparsers.add_parser(
                name, description=_get_docstring_summary(query)
            ),
            query,
        )

    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser

"""Quarantine and replay of events that fail data quality rules."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from loanstrata.functions.rules import (
    Rules,
    all_rules,
    violates_any,
    matching_condition_names,
)
from loanstrata.functions.text import quoted
from loanstrata.lake import Lake
from loanstrata.operators.events import get_latest_versions
from loanstrata.operators.lookup import LookupTable
from loanstrata.plans.gold import read_events
from loanstrata.plans.incremental import event_table
from loanstrata.schema import EVENTS
from loanstrata.sources.extract import Extract
from loanstrata.sources.scratch import materialize
from loanstrata.sources.staging import prepare_to_write, rewrite
from loanstrata.sources.tables import append_to_table, read_table, replace_table


def split_by_rules(events: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split events into valid and invalid rows, listing each invalid row's failed rules in ``reasons``."""
    is_invalid = violates_any(rules)
    return events.where(~is_invalid), events.where(is_invalid).withColumn(
        "reasons", matching_condition_names(rules)
    )


def quarantine_events(
    spark: SparkSession, lake: Lake, rules: Rules | None = None
) -> None:
    """Split the Silver events into the valid and quarantine tables, overwriting both."""
    valid, invalid = split_by_rules(read_events(spark, lake), rules or all_rules())
    replace_table(valid, lake.valid(EVENTS))
    replace_table(invalid, lake.quarantine(EVENTS))


def with_replay_outcome(
    quarantine: DataFrame, loaded: DataFrame, rules: Rules
) -> DataFrame:
    """Add a replay ``outcome`` to each quarantined row, using the first case that matches:

    ``already_loaded``: its event ID is in the loaded table. ``still_invalid``: it has no ID or fails a
    rule. ``released``: it is the latest valid version of its ID. ``superseded``: any other valid row.

    Outcomes are materialized eagerly so that later writes to either table do not change them.
    """
    quarantined_ids = quarantine.select("event_id").dropna().distinct()
    matched = materialize(
        LookupTable(quarantined_ids, "event_id")
        .join(loaded.select("event_id"), "semi")
        .distinct()
    )
    initial_outcome = when(col("_known"), "already_loaded").when(
        isnull("event_id") | violates_any(rules), "still_invalid"
    )
    # The materialized row ID distinguishes exact duplicates so that only one of them is released.
    classified = materialize(
        LookupTable(matched.withColumn("_known", lit(True)), "event_id")
        .join(quarantine)
        .select(
            *map(quoted, quarantine.columns),
            initial_outcome.alias("outcome"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    released = get_latest_versions(classified.where(isnull("outcome"))).select(
        "_serial", lit("released").alias("_released")
    )
    outcome = coalesce("outcome", "_released", lit("superseded"))
    return (
        classified.join(released, "_serial", "left")
        .withColumn("outcome", outcome)
        .drop("_serial", "_released")
    )


def replay_quarantine(
    spark: SparkSession, lake: Lake, rules: Rules | None = None, into: str | None = None
) -> DataFrame:
    """Release quarantined events that now pass validation to Silver, or to the table at ``into``.

    Only rows that are still invalid stay quarantined. Released rows are written before the quarantine is
    rewritten, so reruns and restarts are idempotent. Returns each row with its outcome.
    """
    target = replace(event_table(spark, lake), path=into or lake.silver(EVENTS))
    source_path = lake.quarantine(EVENTS)
    for path in (target.path, source_path):
        prepare_to_write(spark, path)
    loaded = target.read()
    outcomes = with_replay_outcome(
        read_table(spark, source_path), loaded, rules or all_rules()
    )
    released = outcomes.where(col("outcome") == "released").to(loaded.schema)
    if target.is_keyed():
        target.upsert(released)
    else:
        append_to_table(released, target.path)
    rewrite(
        outcomes.where(col("outcome") == "still_invalid").drop("outcome"), source_path
    )
    return outcomes


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split events by the data quality rules and return the quarantined rows with their failure reasons."""
    lake = Extract(spark, data_dir).lake("silver")
    quarantine_events(spark, lake)
    return read_table(spark, lake.quarantine(EVENTS))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined events against a copy of Silver and return each row's outcome."""
    extract = Extract(spark, data_dir)
    lake = extract.lake()
    replace_table(extract.events(), lake.silver(EVENTS))
    replace_table(extract.quarantined_events(), lake.quarantine(EVENTS))
    return replay_quarantine(spark, lake).select(
        "event_id",
        "loan_id",
        "event_time",
        "outstanding_balance",
        "days_past_due",
        "ingest_timestamp",
        "source_file",
        "outcome",
    )

"""Small running aggregate tables: the cohort mart, the quality monitor and sliding-window risk.

Each uses a single streaming aggregation, so rows are partially aggregated before the shuffle and a micro-batch
only updates the state of the keys it contains.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    current_timestamp,
    grouping,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from loanstrata.functions.numbers import fraction_where, total
from loanstrata.functions.rules import all_rules, failure_counts
from loanstrata.lake import Lake
from loanstrata.operators.events import enrich_events
from loanstrata.plans.gold import event_measures
from loanstrata.schema import COHORT_KEYS, COHORT_MART
from loanstrata.sources.extract import Extract
from loanstrata.sources.tables import read_table, replace_table
from loanstrata.streaming.runner import accumulate, for_each_batch, replay

QUALITY_MONITOR = "quality_monitor"
SLIDING_RISK = "sliding_risk"


def follow_cohort_metrics(
    lake: Lake, events: DataFrame, regions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally maintain the cohort mart so that it matches a full rebuild from all events received.

    Streaming does not support exact distinct counts, so the state has one row per cohort, with its measures, and
    one per loan in the cohort. A loan row first seen in the current batch increments the cohort's loan count.
    """
    checkpoint = lake.checkpoint(COHORT_MART)
    keys = list(COHORT_KEYS)
    running_measures = struct(count("*").alias("events"), *event_measures())
    updates = (
        enrich_events(events, regions)
        .withColumn("batch", current_timestamp())
        .groupingSets([keys, [*keys, "loan_id"]], *keys, "loan_id")
        .agg(
            (F.min("batch") == F.max("batch")).alias("is_new"),
            when(grouping("loan_id") == 1, running_measures).alias("so_far"),
        )
        .select(
            *keys,
            (col("is_new") & isnotnull("loan_id")).cast("bigint").alias("loans"),
            "so_far.*",
        )
    )

    def merge_totals(df: DataFrame) -> DataFrame:
        # Aggregate the many loan-level rows first, as their measures are all null. Then keep each cohort's
        # latest measures, which are those with the highest event count.
        measure_columns = [name for name in df.columns if name not in (*keys, "loans")]
        versions = df.groupBy(*keys, *measure_columns).agg(
            F.sum("loans").alias("loans")
        )
        latest = versions.groupBy(*keys).agg(
            F.sum("loans").alias("loans"),
            F.max(struct(measure_columns)).alias("so_far"),
        )
        return latest.select(*keys, "loans", "so_far.*")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = accumulate(batch_df, batch_id, f"{checkpoint}/totals", merge_totals)
        replace_table(totals.drop("events"), lake.mart(COHORT_MART))

    return for_each_batch(updates, process_batch, checkpoint, interval, mode="update")


def follow_quality(
    lake: Lake, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain row, rule failure and duplicate counts per ingest date.

    Each event ID counts as one original on its earliest ingest date; all its other rows are duplicates. The
    state has one row per date, with its counts, and one per ID, with its distinct (ingest date, batch) pairs
    regardless of row count. If an ID later arrives with an earlier date, its original is reassigned to that date.
    """
    checkpoint = lake.checkpoint(QUALITY_MONITOR)
    rules = all_rules()
    batch_timestamp = current_timestamp()
    state_df = (
        events.withColumn(
            "arrival", struct("ingest_date", batch_timestamp.alias("batch"))
        )
        .groupingSets([["ingest_date"], ["event_id"]], "ingest_date", "event_id")
        .agg(
            (grouping("event_id") == 0).alias("is_id"),
            collect_set("arrival").alias("arrivals"),
            struct(count("*").alias("row_count"), *failure_counts(rules)).alias(
                "so_far"
            ),
        )
    )
    # ID rows emit +1 original for the earliest date and -1 for the previous earliest, if any. Date rows emit counts.
    previous_earliest_date = array_min(
        F.filter("arrivals", lambda arrival: arrival["batch"] != batch_timestamp)
    )["ingest_date"]
    earliest_date = array_min("arrivals")["ingest_date"]

    def build_delta(ingest_date: Column, delta: int) -> Column:
        return struct(
            ingest_date.alias("ingest_date"),
            lit(delta).cast("bigint").alias("originals"),
        )

    deltas = when(
        col("is_id"),
        array(build_delta(earliest_date, 1), build_delta(previous_earliest_date, -1)),
    ).otherwise(array(build_delta(col("ingest_date"), 0)))
    updates = state_df.select(
        inline(deltas), when(~col("is_id"), col("so_far")).alias("so_far")
    )
    count_columns = ["row_count", *rules]

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("ingest_date").agg(
            F.sum("originals").alias("originals"),
            *(F.max(name).alias(name) for name in count_columns),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.where(isnotnull("ingest_date")).select(
            "ingest_date", "originals", "so_far.*"
        )
        totals = accumulate(changes, batch_id, f"{checkpoint}/totals", merge_totals)
        duplicate_count = (col("row_count") - col("originals")).alias("duplicate_rows")
        replace_table(
            totals.select("ingest_date", *count_columns, duplicate_count),
            lake.report(QUALITY_MONITOR),
        )

    return for_each_batch(updates, process_batch, checkpoint, interval, mode="update")


def follow_sliding_risk(
    lake: Lake,
    events: DataFrame,
    regions: DataFrame,
    weeks: int = 4,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the default rate and balance at risk per macro region over sliding windows starting each Monday."""
    # Windows are aligned to the Unix epoch, a Thursday, so offset by four days to start on Monday.
    sliding_window = window(
        "event_time", f"{weeks} weeks", "1 week", startTime="4 days"
    )
    window_metrics = (
        enrich_events(events, regions)
        .groupBy(sliding_window, "macro_region")
        .agg(
            count("*").alias("events"),
            fraction_where(col("is_in_default")).alias("default_rate"),
            total("balance_at_risk").alias("balance_at_risk"),
        )
        .selectExpr("window.start AS period_start", "* EXCEPT (window)")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        replace_table(batch_df, lake.mart(SLIDING_RISK))

    return for_each_batch(
        window_metrics,
        process_batch,
        lake.checkpoint(SLIDING_RISK),
        interval,
        mode="complete",
    )


def stream_cohort_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into the cohort mart and return it. Late events update earlier months."""
    extract = Extract(spark, data_dir)
    lake = replay(
        extract,
        lambda lake, events: follow_cohort_metrics(lake, events, extract.regions()),
    )
    return read_table(spark, lake.mart(COHORT_MART))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events through the quality monitor and return its counts per ingest date."""
    lake = replay(Extract(spark, data_dir), follow_quality)
    return read_table(spark, lake.report(QUALITY_MONITOR))


def stream_sliding_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return the default rate and balance at risk over four-week windows that slide weekly."""
    extract = Extract(spark, data_dir)
    lake = replay(
        extract,
        lambda lake, events: follow_sliding_risk(lake, events, extract.regions()),
    )
    return read_table(spark, lake.mart(SLIDING_RISK))

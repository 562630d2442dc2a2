"""Alerts that depend on the order of a loan's events and can be invalidated by late events.

Loan history is unbounded, so it is not kept in streaming state. Instead, each micro-batch is appended to a
timeline table and only the loans in that batch are reprocessed, starting from their earliest new event.
Only potentially affected rows are written. Every step is idempotent when a batch is replayed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    isnull,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from loanstrata.functions.dates import days
from loanstrata.functions.risk import is_in_default
from loanstrata.lake import Lake
from loanstrata.operators.events import (
    LOAN_KEYS,
    along_timeline,
    get_event_order_columns,
    get_loan_timeline,
)
from loanstrata.operators.pick import max_row_per_key
from loanstrata.operators.running import MIN, NEAREST_NON_NULL, after, before
from loanstrata.sources.extract import Extract
from loanstrata.sources.keyed import KeyedTable, before_revision, revision
from loanstrata.sources.scratch import materialize
from loanstrata.sources.tables import read_table
from loanstrata.streaming.runner import accumulate, for_each_batch, replay
from loanstrata.streaming.timeline import append_to_timeline

DEFAULT_ALERTS = "default_alerts"
SILENT_LOANS = "silent_loans"
INACTIVITY_THRESHOLD_DAYS = 45

_ALERT_KEYS = (*LOAN_KEYS, "event_time")
_GAP_KEYS = (*LOAN_KEYS, "last_seen")
_ALERT_DETAILS = ("event_id", "days_past_due", "outstanding_balance")


def alert_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table of currently valid default alerts, keyed by loan and event time."""
    return KeyedTable(spark, lake.mart(DEFAULT_ALERTS), _ALERT_KEYS)


def follow_default_alerts(
    lake: Lake, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each event at which a loan ``entered`` default or was ``cured``.

    Events with null or negative days past due are ignored. Only the last event per loan and timestamp is used.
    """
    checkpoint = lake.checkpoint(DEFAULT_ALERTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts = alert_table(batch_df.sparkSession, lake)
        first_default = F.min(when(is_in_default(), col("event_time")))
        timeline_tails = append_to_timeline(
            batch_df, batch_id, f"{checkpoint}/timeline", first_default=first_default
        )
        # Ignore this batch's own changes on replay, as an interrupted attempt may have left a partial write.
        stored_alerts = alerts.read_to_update(
            lambda df: timeline_tails.of_loans(before_revision(batch_id, df))
        )
        existing_alerts = stored_alerts and materialize(stored_alerts)
        affected_tails = timeline_tails.narrowed(
            _find_affected_loans(timeline_tails.summary, existing_alerts)
        )
        stale_alerts = existing_alerts and existing_alerts.where("event_time >= since")
        alerts.upsert(
            revision(batch_id, _detect_alerts(affected_tails.events), stale_alerts)
        )

    return for_each_batch(
        get_loan_timeline(events).where(col("days_past_due") >= 0),
        process_batch,
        checkpoint,
        interval,
    )


def _find_affected_loans(
    batch_summary: DataFrame, existing_alerts: DataFrame | None
) -> DataFrame:
    """Return loans whose alerts may change, with a start time (``since``) and initial status (``starts_in_default``).

    If a loan was not in default before its earliest new event and has no alerts from then on, nothing changes
    until its first new event in default. If there is no such event, its history does not need to be read.
    """
    defaulting_loans = batch_summary.where("first_default IS NOT NULL")
    if existing_alerts is None:
        return defaulting_loans.selectExpr(
            *LOAN_KEYS, "first_default AS since", "false AS starts_in_default"
        )
    event_time = col("event_time")
    # The last alert before `since` gives the loan's default status without reading its earlier events.
    last_status = max_by(is_in_default(), when(event_time < col("since"), event_time))
    return (
        defaulting_loans.unionByName(existing_alerts, allowMissingColumns=True)
        .groupBy(*LOAN_KEYS, "since")
        .agg(
            F.min("first_default").alias("first_default"),
            F.max(event_time).alias("last_alert"),
            coalesce(last_status, lit(False)).alias("starts_in_default"),
        )
        .withColumn(
            "since",
            expr("if(starts_in_default OR last_alert >= since, since, first_default)"),
        )
        .where("since IS NOT NULL")
        .select(*LOAN_KEYS, "since", "starts_in_default")
    )


def _detect_alerts(events: DataFrame) -> DataFrame:
    deduplicated_df = max_row_per_key(
        events, _ALERT_KEYS, get_event_order_columns(events)[1:]
    ).select(*_ALERT_KEYS, *_ALERT_DETAILS, "starts_in_default")
    status_df = along_timeline(
        materialize(deduplicated_df),
        was_in_default=before(NEAREST_NON_NULL, is_in_default()),
    )
    transitions = status_df.where(
        is_in_default() != coalesce("was_in_default", "starts_in_default")
    )
    alert_type = when(is_in_default(), "entered").otherwise("cured")
    return transitions.select(*_ALERT_KEYS, alert_type.alias("alert"), *_ALERT_DETAILS)


def follow_silences(
    lake: Lake,
    events: DataFrame,
    silent_after_days: int = INACTIVITY_THRESHOLD_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a row for each inactivity gap longer than ``silent_after_days`` on a loan with a positive balance.

    ``resumed_at`` is null while the gap is open. Open gaps are measured against the high watermark (the latest
    event time across all loans), so a loan can become inactive without receiving an event.
    """
    checkpoint = lake.checkpoint(SILENT_LOANS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        gap_table, inactivity_table = (
            KeyedTable(spark, path, _GAP_KEYS)
            for path in (f"{checkpoint}/gaps", lake.mart(SILENT_LOANS))
        )
        timeline_tails = append_to_timeline(
            batch_df, batch_id, f"{checkpoint}/timeline", latest=F.max("event_time")
        )
        previous_watermark, current_watermark = _advance_high_watermark(
            timeline_tails.summary, batch_id, f"{checkpoint}/clock"
        )
        existing_gaps = gap_table.read_to_update(timeline_tails.of_loans)
        stale_gaps = existing_gaps and materialize(
            existing_gaps.where("resumed_at IS NULL OR resumed_at >= since")
        )
        updated_gaps = materialize(
            _detect_gaps(timeline_tails.events, stale_gaps, silent_after_days)
        )

        def filter_inactive(df: DataFrame) -> DataFrame:
            return df.where(
                _is_inactivity_gap(
                    coalesce("resumed_at", current_watermark), silent_after_days
                )
            )

        changes = revision(
            2 * batch_id + 1,
            filter_inactive(updated_gaps),
            stale_gaps and filter_inactive(stale_gaps),
        )
        crosses_threshold = col("last_seen").between(
            previous_watermark - days(silent_after_days),
            current_watermark - days(silent_after_days),
        )
        if candidate_gaps := gap_table.read_to_update(
            lambda df: df.where(crosses_threshold)
        ):
            changes = changes.union(
                revision(2 * batch_id, filter_inactive(candidate_gaps))
            )
        # Write the gap table last, because a replay of this batch reads it as its starting state.
        inactivity_table.upsert(changes)
        gap_table.upsert(revision(batch_id, updated_gaps, stale_gaps))

    balance_events = get_loan_timeline(events).select(
        *_ALERT_KEYS, "outstanding_balance"
    )
    return for_each_batch(balance_events, process_batch, checkpoint, interval)


def _advance_high_watermark(
    batch_summary: DataFrame, batch_id: int, state_dir: str
) -> tuple[Column, Column]:
    """Update the stored maximum event time and return its values before and after the batch."""

    def merge_watermarks(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "max(if(is_new, NULL, now)) AS then", "max(now) AS now", "false AS is_new"
        )

    batch_watermark = batch_summary.selectExpr(
        "max(latest) AS then", "max(latest) AS now", "true AS is_new"
    )
    previous, current = (
        accumulate(batch_watermark, batch_id, state_dir, merge_watermarks)
        .selectExpr("string(then)", "string(now)")
        .first()
    )
    return lit(previous).cast("timestamp_ntz"), lit(current).cast("timestamp_ntz")


def _detect_gaps(
    events: DataFrame, stale_gaps: DataFrame | None, silent_after_days: int
) -> DataFrame:
    """Return closed inactivity gaps and the open gap after each loan's latest event."""
    spans = _aggregate_activity_spans(events, silent_after_days)
    if stale_gaps is not None:
        # New events can only shorten gaps, so gaps already discarded as too short need no reprocessing.
        earlier_gaps = stale_gaps.where("last_seen < since")
        spans = spans.union(
            earlier_gaps.selectExpr(
                *LOAN_KEYS, "last_seen AS first_seen", "last_seen", "balance"
            )
        )
    return (
        along_timeline(
            spans,
            has_large_loans=silent_after_days <= 0,
            resumed_at=after(MIN, col("first_seen")),
        )
        .select(
            "loan_id", col("event_time").alias("last_seen"), "resumed_at", "balance"
        )
        .where(
            isnull("resumed_at")
            | _is_inactivity_gap(col("resumed_at"), silent_after_days)
        )
    )


def _aggregate_activity_spans(events: DataFrame, silent_after_days: int) -> DataFrame:
    """Return ``first_seen`` and the last event time and balance per loan and time bucket.

    Buckets are too short to contain an inactivity gap. A loan has at most one row per bucket at any event rate.
    """
    event_time = col("event_time")
    time_bucket = (
        floor(unix_date(event_time.cast("date")) / silent_after_days)
        if silent_after_days > 0
        else event_time
    )
    last_event = F.max(struct(event_time, col("outstanding_balance").alias("balance")))
    spans = events.groupBy(*LOAN_KEYS, time_bucket.alias("period")).agg(
        F.min(event_time).alias("first_seen"), last_event.alias("last")
    )
    return spans.select(*LOAN_KEYS, "first_seen", "last.*")


def _is_inactivity_gap(gap_end: Column, silent_after_days: int) -> Column:
    return (col("balance") > 0) & (gap_end > col("last_seen") + days(silent_after_days))


def stream_default_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return alerts for loans entering or leaving default, corrected for late events."""
    return alert_table(
        spark, replay(Extract(spark, data_dir), follow_default_alerts)
    ).read()


def stream_silent_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inactive loans with an outstanding balance, and close each flag when the loan's events resume."""
    return read_table(
        spark, replay(Extract(spark, data_dir), follow_silences).mart(SILENT_LOANS)
    )

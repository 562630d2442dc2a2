"""Month-end and point-in-time loan snapshots, and the state transitions between them.

Events are first reduced to one per loan and month, so the per-loan window partitions contain at most one row
per calendar month, regardless of how many events a loan has.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from loanstrata.functions.dates import month_label, timestamp
from loanstrata.functions.numbers import total
from loanstrata.functions.risk import arrears_bucket, is_in_default, is_repaid
from loanstrata.operators.events import (
    LOAN_KEYS,
    by_month,
    get_event_order_columns,
    next_month_value,
    latest_month_index,
    get_loan_timeline,
    get_month_end_events,
)
from loanstrata.operators.pick import get_ordering_columns
from loanstrata.sources.extract import Extract
from loanstrata.sources.tables import store

SNAPSHOT_MART = "month_end_snapshots"
CLOSING_DATE = datetime(2025, 7, 1)
_STATE_COLUMNS = ("event_id", "event_time", "outstanding_balance", "days_past_due")


def get_state_as_of(events_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return each loan's latest event before ``as_of``, both as known now and as known at that time.

    The ``known_`` columns use only events ingested before ``as_of``. A loan is flagged as ``restated`` if
    late-arriving events or corrections make the two states differ.
    """
    cutoff = timestamp(as_of)
    prior_events_df = get_loan_timeline(events_df).where(col("event_time") < cutoff)
    event_struct = struct(
        *get_ordering_columns(
            prior_events_df, LOAN_KEYS, get_event_order_columns(prior_events_df)
        )
    )
    states_df = prior_events_df.groupBy(*LOAN_KEYS).agg(
        F.max(event_struct).alias("now"),
        F.max(when(col("ingest_timestamp") < cutoff, event_struct)).alias("known"),
    )
    current_state, known_state = (
        struct(*(f"{state}.{name}" for name in _STATE_COLUMNS))
        for state in ("now", "known")
    )
    return states_df.select(
        *LOAN_KEYS,
        *(f"now.{name}" for name in _STATE_COLUMNS),
        *(col(f"known.{name}").alias(f"known_{name}") for name in _STATE_COLUMNS),
        (current_state != known_state).alias("restated"),
    )


def _build_state_intervals(events_df: DataFrame) -> DataFrame:
    """Return the month-end events with ``until``, the last month of each state's validity interval (inclusive)."""
    timeline_df = get_loan_timeline(events_df)
    month_end_df = get_month_end_events(timeline_df).withColumn(
        "next_month", lead("month").over(by_month())
    )
    return month_end_df.withColumn(
        "until", coalesce(col("next_month") - 1, latest_month_index(timeline_df))
    )


def build_monthly_snapshots(events_df: DataFrame) -> DataFrame:
    """Build one row per loan and month, from the loan's first month to the latest month across all loans.

    Months without events are forward-filled from the last known state, unless the loan is repaid.
    ``months_stale`` is the age of that state.
    """
    month = col("month")
    snapshot_months = sequence(month, when(is_repaid(), month).otherwise(col("until")))
    return (
        _build_state_intervals(events_df)
        .withColumn("snapshot", explode(snapshot_months))
        .select(
            "loan_id",
            month_label("snapshot").alias("snapshot_month"),
            "event_id",
            "outstanding_balance",
            "days_past_due",
            is_in_default().alias("is_in_default"),
            (col("snapshot") - month).cast("bigint").alias("months_stale"),
        )
    )


def compute_roll_rates(events_df: DataFrame) -> DataFrame:
    """Compute month-over-month transition counts and roll rates between arrears buckets.

    Repaid loans are labelled ``closed``, and loans with no event in the next month are labelled ``unreported``.
    """
    timeline_df = get_loan_timeline(events_df)
    bucket = when(is_repaid(), "closed").otherwise(arrears_bucket())
    transitions_df = (
        get_month_end_events(timeline_df)
        .withColumns(
            {
                "from_bucket": bucket,
                "to_bucket": coalesce(next_month_value(bucket), lit("unreported")),
            }
        )
        .groupBy("month", "from_bucket", "to_bucket")
        .agg(count("*").alias("loans"), total("outstanding_balance").alias("balance"))
        .where(col("month") < latest_month_index(timeline_df))
    )
    return transitions_df.select(
        month_label("month").alias("from_month"),
        "from_bucket",
        "to_bucket",
        "loans",
        "balance",
        (
            col("loans")
            / F.sum("loans").over(Window.partitionBy("month", "from_bucket"))
        ).alias("roll_rate"),
    )


def build_risk_bridge(events_df: DataFrame) -> DataFrame:
    """Reconcile each month's opening and closing balance at risk, using each loan's last known state.

    ``closing_risk = opening_risk + new_defaults - cures + increases - decreases``.
    """
    # Risk is null for loans not in default, which excludes them from increases and decreases.
    risk = col("risk")
    previous_risk = col("previous")
    states_df = (
        _build_state_intervals(events_df)
        .withColumn(
            "risk", when(is_in_default(), coalesce("outstanding_balance", lit(0.0)))
        )
        .withColumn("previous", lag("risk").over(by_month()))
    )
    movements = {
        "new_defaults": when(previous_risk.isNull(), risk),
        "cures": when(risk.isNull(), previous_risk),
        "increases": when(risk > previous_risk, risk - previous_risk),
        "decreases": when(risk < previous_risk, previous_risk - risk),
    }
    # Pre-aggregate by validity interval so that only a few totals are exploded into monthly rows.
    interval_totals_df = states_df.groupBy("month", "until").agg(
        *(
            F.sum(amount).alias(name)
            for name, amount in (
                movements | {"risk": risk, "previous": previous_risk}
            ).items()
        )
    )
    monthly_df = interval_totals_df.withColumn(
        "report", explode(sequence("month", "until"))
    )
    is_interval_start = col("report") == col("month")
    return monthly_df.groupBy(month_label("report").alias("report_month")).agg(
        total(when(is_interval_start, previous_risk).otherwise(risk)).alias(
            "opening_risk"
        ),
        *(total(when(is_interval_start, col(name))).alias(name) for name in movements),
        total(risk).alias("closing_risk"),
    )


def loan_state_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOSING_DATE
) -> DataFrame:
    """Reproduce each loan's state at a past closing date, as it was known then and as it is known now."""
    return get_state_as_of(Extract(spark, data_dir).events(), as_of)


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the month-end snapshot mart, with one row per loan and month."""
    extract = Extract(spark, data_dir)
    snapshots_df = build_monthly_snapshots(extract.events()).hint(
        "rebalance", "snapshot_month"
    )
    return store(
        snapshots_df, extract.lake().mart(SNAPSHOT_MART), partition_by="snapshot_month"
    )


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how loans move between arrears buckets from one month to the next."""
    return compute_roll_rates(Extract(spark, data_dir).events())


def risk_movement_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each month's change in balance at risk by new defaults, cures and changes of balance."""
    return build_risk_bridge(Extract(spark, data_dir).events())

"""Event table transformations shared by marts and analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lead, lit, when

from loanstrata.functions.dates import cohort_month, month_index
from loanstrata.functions.risk import balance_at_risk, is_in_default
from loanstrata.operators.cleaning import (
    coerce_numbers,
    coerce_timestamps,
    add_missing_columns,
)
from loanstrata.operators.lookup import LookupTable
from loanstrata.operators.pick import max_row_per_key, get_ordering_columns
from loanstrata.operators.running import (
    RunningAggregate,
    assign_range_buckets,
    with_running_aggregates,
)
from loanstrata.schema import (
    EVENT_TYPES,
    LINEAGE_COLUMNS,
    MEASURES,
    REGION_COLUMNS,
    REQUIRED_COLUMNS,
)

LOAN_KEYS = ("loan_id",)
# The region join adds the _x suffix to the event's ingest timestamp.
EVENT_ORDER = ("event_time", "event_id", "ingest_timestamp", "ingest_timestamp_x")


def conform_events(events: DataFrame) -> DataFrame:
    """Cast events to the types the marts expect, regardless of the types inferred in Silver.

    Values that cannot be cast become null. Missing optional columns are not added. Missing required columns
    are added as nulls, since Silver drops all-null columns.
    """
    complete_df = add_missing_columns(
        events, {name: EVENT_TYPES[name] for name in REQUIRED_COLUMNS}
    )
    return coerce_timestamps(coerce_numbers(complete_df, MEASURES), ["event_time"])


def get_event_order_columns(events: DataFrame) -> list[str]:
    """Return the sort columns for a loan's events. The other columns break any remaining ties."""
    return [name for name in EVENT_ORDER if name in events.columns]


def drop_lineage_columns(events: DataFrame) -> DataFrame:
    """Drop lineage columns to reduce shuffle size, keeping the ingest timestamp to order corrections."""
    return events.drop(
        *(name for name in LINEAGE_COLUMNS if name != "ingest_timestamp")
    )


def get_latest_events(
    events: DataFrame, keys: Sequence[str] = LOAN_KEYS, undated_wins: bool = True
) -> DataFrame:
    """Return the latest event row for each loan. Events with a null loan ID form a single group.

    Events with a null event time rank as the latest, or as the earliest if ``undated_wins=False``.
    """
    flagged_df = events.withColumn("_wins", isnull("event_time") & lit(undated_wins))
    return max_row_per_key(
        flagged_df, keys, ["_wins", *get_event_order_columns(events)]
    ).drop("_wins")


def get_latest_versions(
    df: DataFrame, keys: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Deduplicate by key, keeping the last ingested row so that corrections supersede earlier versions."""
    return max_row_per_key(df, keys, ["ingest_timestamp"])


def open_loans(events: DataFrame) -> DataFrame:
    """Return each loan's latest event, if it has a positive outstanding balance."""
    loan_events = drop_lineage_columns(events).where(col("loan_id").isNotNull())
    return get_latest_events(loan_events).where(col("outstanding_balance") > 0)


def get_loan_timeline(events: DataFrame) -> DataFrame:
    """Return the events with a non-null loan ID and event time."""
    return drop_lineage_columns(events).where(
        isnotnull("loan_id") & isnotnull("event_time")
    )


def get_month_end_events(timeline: DataFrame) -> DataFrame:
    """Return the last event per loan and ``month`` (a month index), omitting months without events.

    The result has at most one row per loan and calendar month, so it is safe to window by loan.
    """
    monthly_df = timeline.withColumn("month", month_index("event_time"))
    return max_row_per_key(
        monthly_df, [*LOAN_KEYS, "month"], get_event_order_columns(timeline)
    )


def by_month() -> WindowSpec:
    """Return a window for :func:`get_month_end_events`, partitioned by loan and ordered by month."""
    return Window.partitionBy(*LOAN_KEYS).orderBy("month")


def next_month_value(value: Column) -> Column:
    """Return the next calendar month's value in :func:`get_month_end_events`, or null if the loan has no event then."""
    return when(
        lead("month").over(by_month()) == col("month") + 1, lead(value).over(by_month())
    )


def latest_month_index(timeline: DataFrame) -> Column:
    """Return the month index of the latest event as a scalar subquery."""
    return timeline.agg(month_index(F.max("event_time"))).scalar()


def along_timeline(
    timeline: DataFrame, *, has_large_loans: bool = True, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each loan's ordered events, handling skew from loans with many events.

    Bucketing skewed loans and merging their partial aggregates costs three extra scans. If the timeline cannot be
    skewed (e.g. one row per loan and calendar period), pass ``has_large_loans=False`` to scan it only once.
    """
    event_order = get_event_order_columns(timeline)
    order_by = get_ordering_columns(timeline, LOAN_KEYS, event_order)
    sample_source = timeline if has_large_loans else timeline.limit(0)
    bucketed_df = assign_range_buckets(
        timeline,
        LOAN_KEYS,
        event_order,
        tie_order=order_by[len(event_order) :],
        sample_from=sample_source,
    )
    return with_running_aggregates(bucketed_df, LOAN_KEYS, order_by, **columns)


def with_risk_columns(events: DataFrame) -> DataFrame:
    """Add ``cohort_month``, ``is_in_default`` and ``balance_at_risk``."""
    return events.withColumns(
        {
            "cohort_month": cohort_month(),
            "is_in_default": is_in_default(),
            "balance_at_risk": balance_at_risk(),
        }
    )


def enrich_events(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Left join events to the region lookup and add the risk columns.

    The join is null-safe and matches region strings exactly. Duplicate regions in the lookup fan out
    their events, and unmatched events get null attributes.
    """
    return with_risk_columns(LookupTable(regions, "region").join(events))


def with_region_attributes(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``macro_region`` and ``risk_segment``, using the maximum lookup row per region to avoid fan-out."""
    return LookupTable(
        max_row_per_key(regions.select(*REGION_COLUMNS), ["region"]), "region"
    ).join(df)

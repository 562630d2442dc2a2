"""Event timeline operations: replay ordering, forward fill and change detection for stable attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import FractionalType

from loanstrata.operators.events import along_timeline, get_loan_timeline
from loanstrata.operators.running import NEAREST_NON_NULL, before, with_row_number
from loanstrata.sources.extract import Extract

REPLAY_ORDER = ("event_time", "event_id", "loan_id")
FORWARD_FILL_COLUMNS = ("customer_id", "region", "outstanding_balance", "days_past_due")
STABLE_COLUMNS = (
    "customer_id",
    "region",
    "principal_amount",
    "interest_rate",
    "term_months",
)


def with_previous_values(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``previous_<column>``: the loan's last non-null value before each event, with unbounded lookback."""
    previous = {
        f"previous_{name}": before(NEAREST_NON_NULL, col(name)) for name in columns
    }
    return along_timeline(get_loan_timeline(events), **previous)


def fill_forward(
    events: DataFrame, columns: Sequence[str] = FORWARD_FILL_COLUMNS
) -> DataFrame:
    """Forward-fill nulls in ``columns`` within each loan; ``filled`` counts the values filled per row."""
    filled_count = sum(
        (isnull(name) & isnotnull(f"previous_{name}")).cast("bigint")
        for name in columns
    )
    return with_previous_values(events, columns).select(
        "event_id",
        "loan_id",
        "event_time",
        *(coalesce(name, f"previous_{name}").alias(name) for name in columns),
        filled_count.alias("filled"),
    )


def summarize_attribute_changes(
    events: DataFrame, columns: Sequence[str] = STABLE_COLUMNS
) -> DataFrame:
    """Return the change count, distinct value count and time range per loan and changed column, ignoring nulls."""

    def detect_change(name: str) -> Column:
        pair = [col(name), col(f"previous_{name}")]
        if isinstance(events.schema[name].dataType, FractionalType):
            # Add zero to normalize -0.0 to 0.0 before casting to string.
            pair = [value + 0 for value in pair]
        details = struct(
            lit(name).alias("column_name"),
            array(pair).cast("array<string>").alias("pair"),
        )
        return when(pair[0] != pair[1], details)

    # Every value of a changed column is the old or new value of some change, so the distinct count is complete.
    change_values = (
        with_previous_values(events, columns)
        .select(
            "loan_id",
            "event_time",
            explode(array(*map(detect_change, columns))).alias("change"),
        )
        .select(
            "loan_id",
            "event_time",
            "change.column_name",
            posexplode("change.pair").alias("side", "value"),
        )
    )
    return change_values.groupBy("loan_id", "column_name").agg(
        count_if(col("side") == 0).alias("changes"),
        count_distinct("value").alias("distinct_values"),
        F.min("event_time").alias("first_change"),
        F.max("event_time").alias("last_change"),
    )


def sort_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a global row number in time order, for replay. Null event times sort last."""
    events = Extract(spark, data_dir).events().select(*REPLAY_ORDER)
    return with_row_number(events, REPLAY_ORDER).select("position", *REPLAY_ORDER)


def fill_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the missing fields of each event from the same loan's earlier events."""
    return fill_forward(Extract(spark, data_dir).events())


def loan_history_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the loans whose supposedly stable attributes change from one event to the next."""
    return summarize_attribute_changes(Extract(spark, data_dir).events())

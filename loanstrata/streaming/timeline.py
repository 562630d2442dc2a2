"""Event history for every loan seen by a stream, stored as a table because it grows without bound.

The table is partitioned by month and sorted by loan within each file. Readers can therefore use Parquet statistics
to fetch recent events for all loans, or old events for a few loans, without a full scan.
"""

from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loanstrata.functions.dates import month_index
from loanstrata.operators.events import LOAN_KEYS
from loanstrata.operators.lookup import LookupTable, fits_broadcast
from loanstrata.plans.compaction import get_partition_file_stats
from loanstrata.sources.scratch import materialize
from loanstrata.sources.staging import prepare_to_write, rewrite

# Maximum number of loans per batch that get their own key predicate. Those with the oldest new events are chosen.
LOANS_BY_KEY = 64
# A month partition is compacted once it has this many more files than its size requires.
SPARE_FILES = 32
_TARGET_FILE_BYTES = 8 << 20


@dataclass(frozen=True)
class Tails:
    """A batch's ``loans``, each with its earliest new event time (``since``), and their ``events`` from that time."""

    loans: LookupTable
    loans_are_few: bool
    summary: DataFrame
    candidates: DataFrame
    is_in_range: Column

    @cached_property
    def events(self) -> DataFrame:
        """Each loan's existing and new events at or after ``since``, with any extra columns from ``loans``."""
        return self.loans.join(
            self.candidates, "inner", col("event_time") >= col("since")
        ).drop("since")

    def of_loans(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to these loans and add the ``since`` column."""
        return self.loans.join(rows.where(self.is_in_range), "inner")

    def narrowed(self, loans: DataFrame) -> "Tails":
        """Return a copy restricted to a subset of these loans, each with the same or a later ``since``."""
        # A subset of a broadcastable table is also broadcastable, so its size check can be skipped.
        return replace(
            self,
            loans=LookupTable(loans, "loan_id", is_small=self.loans_are_few or None),
        )


def append_to_timeline(
    batch_df: DataFrame, batch_id: int, path: str, **aggregates: Column
) -> Tails:
    """Append a batch of events that have a loan ID and event time, then read back the affected history.

    The result's ``summary`` has one row per loan, with ``since`` and the given ``aggregates`` over its new events.
    A replayed batch is appended twice, which is safe for readers that deduplicate by loan and event time.
    """
    spark = batch_df.sparkSession
    # Spark pushes date predicates down to Parquet, but not TIMESTAMP_NTZ predicates.
    dated_df = batch_df.withColumns(
        {"day": col("event_time").cast("date"), "month": month_index("event_time")}
    )
    prepare_to_write(spark, path)
    dated_df.hint("rebalance", "month").sortWithinPartitions(
        "month", *LOAN_KEYS
    ).write.parquet(path, "append", "month")
    if (batch_id + 1) % SPARE_FILES == 0:
        _compact(spark.read.schema(dated_df.schema).parquet(path), path)

    loan_id = col("loan_id")
    event_time = col("event_time")
    day = col("day")
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    summary = materialize(
        batch_df.groupBy(*LOAN_KEYS).agg(F.min(event_time).alias("since"), *extra_aggs)
    )
    affected_loans = summary.select(*LOAN_KEYS, "since")
    first_month, *id_range = affected_loans.agg(
        month_index(F.min("since")), F.min(loan_id), F.max(loan_id)
    ).first()
    is_in_range = loan_id.between(*map(lit, id_range))
    oldest = (
        affected_loans.orderBy("since", *LOAN_KEYS).limit(LOANS_BY_KEY + 1).collect()
    )
    predicates = [
        (loan_id == row.loan_id) & (day >= row.since.date())
        for row in oldest[:LOANS_BY_KEY]
    ]
    predicates += [
        is_in_range & (day >= row.since.date()) for row in oldest[LOANS_BY_KEY:]
    ]

    pruned_df = (
        spark.read.schema(dated_df.schema)
        .parquet(path)
        .where(col("month") >= lit(first_month))
    )
    candidates = pruned_df.where(reduce(or_, predicates, lit(False))).drop(
        "day", "month"
    )
    can_broadcast = fits_broadcast(affected_loans)
    return Tails(
        LookupTable(affected_loans, "loan_id", can_broadcast),
        can_broadcast,
        summary,
        candidates,
        is_in_range,
    )


def _compact(timeline_df: DataFrame, path: str) -> None:
    file_stats = get_partition_file_stats(timeline_df.sparkSession, path, "month")
    fragmented_partitions = file_stats.where(
        col("files") > col("bytes") / _TARGET_FILE_BYTES + SPARE_FILES
    )
    if months := [row.month for row in fragmented_partitions.collect()]:
        rewrite(
            timeline_df.where(col("month").isin(months)),
            path,
            "month",
            months,
            _cluster_by_month_and_loan,
        )


def _cluster_by_month_and_loan(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange(
        "month", *LOAN_KEYS, "event_time"
    ).sortWithinPartitions("month", *LOAN_KEYS)

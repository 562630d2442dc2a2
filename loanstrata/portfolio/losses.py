"""Realized losses and projected recoveries for written-off loans."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    product,
    sequence,
    when,
)

from loanstrata.functions.dates import month_index, month_label
from loanstrata.lake import Lake
from loanstrata.operators.events import (
    LOAN_KEYS,
    get_event_order_columns,
    get_loan_timeline,
    with_region_attributes,
)
from loanstrata.operators.ledger import (
    RECOVERY,
    get_valid_entries,
    get_invalid_entries,
    aggregate_write_offs,
)
from loanstrata.operators.lookup import LookupTable
from loanstrata.operators.pick import max_row_per_key
from loanstrata.schema import LEDGER, REGION_ATTRIBUTES
from loanstrata.sources.extract import Extract
from loanstrata.sources.scratch import materialize
from loanstrata.sources.tables import replace_table, store

LOSS_MART = "realized_loan_losses"


def compute_realized_losses(
    ledger: DataFrame, events: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute each written-off loan's loss net of recoveries, with its region as of the first write-off."""
    loans = materialize(aggregate_write_offs(get_valid_entries(ledger)))
    write_offs = LookupTable(loans.select(*LOAN_KEYS, "written_off_at"), "loan_id")
    history = write_offs.join(
        get_loan_timeline(events), "semi", col("event_time") <= col("written_off_at")
    )
    states = with_region_attributes(
        max_row_per_key(history, LOAN_KEYS, get_event_order_columns(history)), regions
    )
    net_loss = col("written_off") - col("recovered")
    return loans.join(
        states.select(*LOAN_KEYS, *REGION_ATTRIBUTES), "loan_id", "left"
    ).select(
        *LOAN_KEYS,
        "written_off_at",
        *REGION_ATTRIBUTES,
        "written_off",
        "recovered",
        net_loss.alias("net_loss"),
        when(col("written_off") > 0, net_loss / col("written_off")).alias("loss_rate"),
    )


def build_loss_mart(
    lake: Lake, ledger: DataFrame, events: DataFrame, regions: DataFrame
) -> DataFrame:
    """Overwrite the ledger quarantine and the :func:`compute_realized_losses` mart, and return the mart."""
    replace_table(get_invalid_entries(ledger), lake.quarantine(LEDGER))
    return store(compute_realized_losses(ledger, events, regions), lake.mart(LOSS_MART))


def project_recoveries(ledger: DataFrame) -> DataFrame:
    """Project cumulative recoveries per write-off month to the oldest cohort's age using the chain-ladder method.

    Each monthly development factor is estimated from all older cohorts observed at that age.
    After the initial aggregations, all steps operate on one row per cohort and development month.
    """
    entries = materialize(
        get_valid_entries(ledger).select(
            *LOAN_KEYS, "entry_time", "entry_type", "amount"
        )
    )
    loans = materialize(
        aggregate_write_offs(entries).withColumn(
            "cohort", month_index("written_off_at")
        )
    )
    payments = entries.where(col("entry_type") == RECOVERY)
    recoveries = LookupTable(loans.select(*LOAN_KEYS, "cohort"), "loan_id").join(
        payments, "inner"
    )
    months_since = greatest(month_index("entry_time") - col("cohort"), lit(0))
    received = recoveries.groupBy("cohort", months_since.alias("months_since")).agg(
        F.sum("amount").alias("received")
    )

    last_month = entries.agg(month_index(F.max("entry_time"))).scalar()
    cohorts = loans.groupBy("cohort").agg(F.sum("written_off").alias("written_off"))
    first_month = loans.agg(F.min("cohort")).scalar()
    with_age = cohorts.withColumns(
        {"age": last_month - col("cohort"), "oldest": last_month - first_month}
    )
    grid = with_age.withColumn("months_since", explode(sequence(lit(0), "oldest")))

    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    age_window = Window.partitionBy("months_since")
    is_projected = col("months_since") > col("age")
    observed = grid.join(received, ["cohort", "months_since"], "left").select(
        "*",
        coalesce(F.sum("received").over(cohort_window), lit(0.0)).alias("by_now"),
        F.sum("received")
        .over(cohort_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("month_before"),
    )
    current_total, previous_total = (
        F.sum(when(~is_projected, col(name))).over(age_window)
        for name in ("by_now", "month_before")
    )
    development_factor = when(
        is_projected & (previous_total > 0), current_total / previous_total
    ).otherwise(1.0)
    with_factors = observed.withColumn("factor", development_factor)
    recovered = col("by_now") * product("factor").over(cohort_window)
    return with_factors.select(
        month_label("cohort").alias("write_off_month"),
        col("months_since").cast("bigint"),
        is_projected.alias("projected"),
        "written_off",
        recovered.alias("recovered"),
        when(col("written_off") > 0, recovered / col("written_off")).alias(
            "recovery_rate"
        ),
    )


def realized_loan_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of net losses per written-off loan and quarantine invalid ledger entries."""
    extract = Extract(spark, data_dir)
    return build_loss_mart(
        extract.lake(), extract.ledger(), extract.events(), extract.regions()
    )


def recovery_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project recoveries for each write-off month from the recovery history of older cohorts."""
    return project_recoveries(Extract(spark, data_dir).ledger())

"""Default timing and duration: default episodes, vintage curves and survival curves by risk segment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    product,
    sequence,
    struct,
    when,
)

from loanstrata.functions.dates import month_index, month_label
from loanstrata.functions.numbers import total
from loanstrata.functions.risk import is_in_default
from loanstrata.operators.events import (
    LOAN_KEYS,
    along_timeline,
    get_event_order_columns,
    latest_month_index,
    get_loan_timeline,
    with_region_attributes,
)
from loanstrata.operators.pick import get_ordering_columns
from loanstrata.operators.running import NEAREST_NON_NULL, SUM, before, with_row_number
from loanstrata.sources.extract import Extract
from loanstrata.sources.scratch import materialize


def find_default_episodes(events_df: DataFrame) -> DataFrame:
    """Group each loan's consecutive in-default events into episodes, numbered per loan in ``episode``.

    ``cured_at`` is the time of the next event, or null if the episode is still open. Events with null or
    negative days past due neither extend nor end an episode.
    """
    in_default = is_in_default()
    running_df = along_timeline(
        get_loan_timeline(events_df).where(col("days_past_due") >= 0),
        healthy_before=before(SUM, (~in_default).cast("int")),
        follows_default=before(NEAREST_NON_NULL, in_default),
    )

    def when_in_default(col_name: str) -> Column:
        return when(in_default, col(col_name))

    # Gaps and islands: an episode and its cure event share the same count of preceding non-default events.
    episodes_df = materialize(
        running_df.where(in_default | col("follows_default"))
        .groupBy("loan_id", coalesce("healthy_before", lit(0)).alias("spell"))
        .agg(
            F.min(when_in_default("event_time")).alias("started_at"),
            F.max(when(~in_default, col("event_time"))).alias("cured_at"),
            count_if(in_default).alias("events"),
            F.max(when_in_default("days_past_due")).alias("max_dpd"),
            F.max(when_in_default("outstanding_balance")).alias("peak_balance"),
        )
    )
    numbered_df = with_row_number(episodes_df, ["spell"], LOAN_KEYS, name="episode")
    return numbered_df.select(
        "loan_id",
        "episode",
        "started_at",
        "cured_at",
        "events",
        "max_dpd",
        "peak_balance",
    )


def _months_to_default() -> Column:
    """Return an aggregate expression for the calendar months from a loan's first event to its first default."""
    first_default_time = F.min(when(is_in_default(), col("event_time")))
    return month_index(first_default_time) - month_index(F.min("event_time"))


def compute_vintage_curves(events_df: DataFrame) -> DataFrame:
    """Compute the cumulative default rate by origination month and months on book."""
    timeline_df = get_loan_timeline(events_df)
    loans_df = timeline_df.groupBy(*LOAN_KEYS).agg(
        month_index(F.min("event_time")).alias("first_month"),
        _months_to_default().alias("age_at_default"),
    )
    counts_by_age_df = (
        loans_df.groupBy("first_month", "age_at_default")
        .count()
        .withColumn(
            "age_now",
            (latest_month_index(timeline_df) - col("first_month")).cast("bigint"),
        )
        .withColumn("months_on_book", explode(sequence(lit(0), "age_now")))
    )
    cumulative_defaults = total(
        when(col("age_at_default") <= col("months_on_book"), col("count"))
    )
    return counts_by_age_df.groupBy(
        month_label("first_month").alias("vintage"), "months_on_book"
    ).agg(
        F.sum("count").alias("loans"),
        cumulative_defaults.alias("defaulted"),
        (cumulative_defaults / F.sum("count")).alias("default_rate"),
    )


def compute_survival_curves(events_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of default-free survival by risk segment and ``duration`` in months.

    Each loan is assigned the segment of its first event. Loans that never default are ``censored`` at their last
    event, whether they are recently originated, repaid or no longer reported.
    """
    timeline_df = get_loan_timeline(events_df)
    loans_df = timeline_df.groupBy(*LOAN_KEYS).agg(
        F.min(
            struct(
                *get_ordering_columns(
                    timeline_df, LOAN_KEYS, get_event_order_columns(timeline_df)
                )
            )
        )["region"].alias("region"),
        _months_to_default().alias("to_default"),
        (month_index(F.max("event_time")) - month_index(F.min("event_time"))).alias(
            "observed"
        ),
    )
    outcomes_df = (
        with_region_attributes(loans_df, regions_df)
        .groupBy(
            "risk_segment",
            coalesce("to_default", "observed").cast("bigint").alias("duration"),
        )
        .agg(count("*").alias("loans"), count("to_default").alias("defaults"))
    )
    segment_window = Window.partitionBy("risk_segment")
    at_risk_df = outcomes_df.withColumn(
        "at_risk", F.sum("loans").over(segment_window.orderBy(desc("duration")))
    )
    return at_risk_df.select(
        "risk_segment",
        "duration",
        "at_risk",
        "defaults",
        (col("loans") - col("defaults")).alias("censored"),
        product(1 - col("defaults") / col("at_risk"))
        .over(segment_window.orderBy("duration"))
        .alias("survival"),
    )


def default_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each loan's default episodes, with their severity and cure status."""
    return find_default_episodes(Extract(spark, data_dir).events())


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cumulative default rates across origination months by months on book."""
    return compute_vintage_curves(Extract(spark, data_dir).events())


def time_to_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long the loans of each risk segment survive without default."""
    extract = Extract(spark, data_dir)
    return compute_survival_curves(extract.events(), extract.regions())

"""Cumulative default probability curves estimated from observed monthly state transitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count_if,
    element_at,
    explode,
    isnotnull,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from loanstrata.functions.risk import is_in_default, is_repaid
from loanstrata.operators.events import (
    next_month_value,
    get_loan_timeline,
    get_month_end_events,
)
from loanstrata.sources.extract import Extract

START_STATES = ("current", "late")


def build_monthly_transitions(events: DataFrame) -> DataFrame:
    """Return ``region``, ``state`` and ``next_state`` for each loan and pair of consecutive months with events."""
    state = (
        when(is_in_default(), "default")
        .when(is_repaid(), "closed")
        .when(col("days_past_due") > 0, "late")
        .otherwise("current")
    )
    month_end_events = get_month_end_events(
        get_loan_timeline(events).where(col("days_past_due") >= 0)
    )
    transitions = month_end_events.select(
        "region", state.alias("state"), next_month_value(state).alias("next_state")
    )
    return transitions.where(isnotnull("next_state"))


def compute_default_curves(transitions: DataFrame, months: int) -> DataFrame:
    """Compute the cumulative default probability by region and start state for each ``horizon`` up to ``months``.

    Each region's transitions define a Markov chain. Default and closure are absorbing states, as is any state
    with no observed outgoing transitions.
    """

    def estimate_probability(state: str, next_state: str) -> Column:
        is_source_state = col("state") == state
        probability = try_divide(
            count_if(is_source_state & (col("next_state") == next_state)),
            count_if(is_source_state),
        )
        return coalesce(probability, lit(0.0)).alias(f"{state}_to_{next_state}")

    transition_probs = (
        transitions.where(col("state").isin(*START_STATES))
        .groupBy("region")
        .agg(
            collect_set("state").alias("start_states"),
            *(
                estimate_probability(state, next_state)
                for state in START_STATES
                for next_state in (*START_STATES, "default")
            ),
        )
    )

    def extend_curve(curve: Column, _: Column) -> Column:
        """Append month n: the probability of defaulting in one step, or transitioning and defaulting within n - 1."""
        prev_probs = element_at(curve, -1)

        def compute_default_probability(state: str) -> Column:
            later_default_prob = sum(
                col(f"{state}_to_{next_state}") * prev_probs[next_state]
                for next_state in START_STATES
            )
            return (col(f"{state}_to_default") + later_default_prob).alias(state)

        return array_append(
            curve, struct(*map(compute_default_probability, START_STATES))
        )

    initial_curve = array(struct(*(lit(0.0).alias(state) for state in START_STATES)))
    curve = aggregate(sequence(lit(1), lit(months)), initial_curve, extend_curve)
    curve_points = transition_probs.select(
        "region", "start_states", posexplode(curve).alias("horizon", "from")
    )
    return (
        curve_points.where(col("horizon") > 0)
        .withColumn("start_state", explode("start_states"))
        .select(
            "region",
            "start_state",
            col("horizon").cast("bigint"),
            when(col("start_state") == "late", col("from.late"))
            .otherwise(col("from.current"))
            .alias("default_probability"),
        )
    )


def lifetime_default_probability(
    spark: SparkSession, data_dir: str, months: int = 60
) -> DataFrame:
    """Project each region's cumulative default probability over 1 to 60 months from its monthly transitions."""
    return compute_default_curves(
        build_monthly_transitions(Extract(spark, data_dir).events()), months
    )

"""Default prediction for performing loans and cure prediction for defaulted loans.

History before the cutoff is split into periods the length of the horizon. Each recently reported loan yields one
example per period end, with features from its events to date and a label from the next period. A logistic
regression trained on all earlier examples scores the examples at the cutoff. All training labels are observed
before the cutoff, so later events cannot leak into the predictions.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnull,
    last,
    least,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from loanstrata.functions.dates import days_between, timestamp
from loanstrata.functions.risk import DEFAULT_AFTER_DAYS, is_in_default
from loanstrata.operators.events import (
    LOAN_KEYS,
    get_event_order_columns,
    get_loan_timeline,
    with_region_attributes,
)
from loanstrata.operators.pick import get_ordering_columns
from loanstrata.sources.extract import Extract
from loanstrata.sources.scratch import materialize

CUTOFF = datetime(2025, 10, 1)
HORIZON_DAYS = 90
STALE_AFTER_DAYS = 45

# Periods are indexed relative to the cutoff: period -1 ends at it, and period 0 holds the outcomes to predict.
_SCORING_PERIOD = -1


def predict_default(
    events: DataFrame, regions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the default ``probability`` and actual ``defaulted`` label for each loan performing at the cutoff."""
    examples = _build_examples(events, cutoff, outcome=is_in_default()).where(
        ~is_in_default()
    )
    return _fit_and_score(examples, regions).withColumnRenamed("outcome", "defaulted")


def predict_cure(events: DataFrame, regions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the cure ``probability`` and actual ``cured`` label for each loan in default at the cutoff."""
    is_cured = col("days_past_due").between(0, DEFAULT_AFTER_DAYS)
    examples = _build_examples(events, cutoff, outcome=is_cured).where(is_in_default())
    return _fit_and_score(examples, regions).withColumnRenamed("outcome", "cured")


def _build_examples(events: DataFrame, cutoff: datetime, outcome: Column) -> DataFrame:
    """Return the latest event, history aggregates and label for each open, recently reported loan at each period end."""
    days_from_cutoff = days_between(timestamp(cutoff), col("event_time"))
    timeline = get_loan_timeline(events).where(days_from_cutoff < HORIZON_DAYS)
    arrears = col("days_past_due")
    rate = col("interest_rate")
    period_stats = timeline.groupBy(
        *LOAN_KEYS, floor(days_from_cutoff / HORIZON_DAYS).alias("period")
    ).agg(
        F.max(
            struct(
                *get_ordering_columns(
                    timeline, LOAN_KEYS, get_event_order_columns(timeline)
                )
            )
        ).alias("state"),
        count_if(outcome).alias("outcomes"),
        count("*").alias("recent_events"),
        count_if(arrears > 0).alias("recent_late"),
        count_if(is_in_default()).alias("recent_defaults"),
        F.max(arrears).alias("recent_worst"),
        F.max(when(rate.between(0, 1), rate)).alias("recent_rate"),
    )

    loan_window = Window.partitionBy(*LOAN_KEYS).orderBy("period")
    examples = period_stats.select(
        *LOAN_KEYS,
        "period",
        "state.*",
        "recent_events",
        "recent_late",
        "recent_defaults",
        "recent_worst",
        F.sum("recent_events").over(loan_window).alias("all_events"),
        F.sum("recent_late").over(loan_window).alias("all_late"),
        F.sum("recent_defaults").over(loan_window).alias("all_defaults"),
        last("recent_rate", ignorenulls=True).over(loan_window).alias("valid_rate"),
        (
            coalesce(F.sum("outcomes").over(loan_window.rangeBetween(1, 1)), lit(0)) > 0
        ).alias("outcome"),
    )
    days_since_report = (col("period") + 1) * HORIZON_DAYS - days_from_cutoff
    return examples.where(
        (col("period") <= _SCORING_PERIOD)
        & (days_since_report <= STALE_AFTER_DAYS)
        & (col("outstanding_balance") > 0)
    )


def _build_features() -> dict[str, Column]:
    """Return the feature expressions. Each is bounded or log-scaled so a corrupt value cannot dominate the fit."""

    def log_scale(value: Column | str) -> Column:
        return log1p(greatest(value, lit(0)))

    arrears = coalesce(
        when(col("days_past_due") >= 0, col("days_past_due")), "recent_worst"
    )
    return {
        "is_late": arrears > 0,
        "log_arrears": log_scale(arrears),
        "recent_late_share": col("recent_late") / col("recent_events"),
        "recent_default_share": col("recent_defaults") / col("recent_events"),
        "log_punctual_events": log_scale(col("all_events") - col("all_late")),
        "log_late_events": log_scale(col("all_late") - col("all_defaults")),
        "log_default_events": log_scale("all_defaults"),
        "rate": col("valid_rate"),
        "rate_unknown": isnull("valid_rate"),
        "log_balance": log_scale("outstanding_balance"),
        "share_outstanding": least(
            F.abs(try_divide("outstanding_balance", "principal_amount")), lit(1)
        ),
        "installments_left": least(
            F.abs(try_divide("outstanding_balance", "installment_amount")), lit(4)
        ),
    }


def _fit_and_score(examples: DataFrame, regions: DataFrame) -> DataFrame:
    features = _build_features()
    dataset = materialize(
        with_region_attributes(examples, regions)
        .select(
            *LOAN_KEYS,
            "period",
            "outcome",
            "risk_segment",
            *(expr.cast("double").alias(name) for name, expr in features.items()),
        )
        .fillna(0.0, list(features))
    )
    is_train = col("period") < _SCORING_PERIOD
    segment_counts = (
        dataset.where(is_train)
        .groupBy("risk_segment")
        .agg(count_if("outcome"), count("*"))
        .collect()
    )
    positives, total = (sum(row[index] for row in segment_counts) for index in (1, 2))
    base_rate = (positives + 0.5) / (total + 1)
    if positives in (0, total):
        return dataset.where(~is_train).select(
            *LOAN_KEYS, "outcome", lit(base_rate).alias("probability")
        )

    segments = sorted(
        row.risk_segment for row in segment_counts if row.risk_segment is not None
    )
    indicators = {
        f"segment_{index}": col("risk_segment").eqNullSafe(name)
        for index, name in enumerate(segments)
    }
    assembler = VectorAssembler(
        inputCols=[*features, *indicators], outputCol="features"
    )
    dataset = assembler.transform(
        dataset.withColumns(indicators | {"label": col("outcome").cast("double")})
    )
    model = LogisticRegression(regParam=0.003, maxIter=50).fit(dataset.where(is_train))
    # Round for reproducibility: further digits depend on the floating-point summation order during fitting.
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(dataset.where(~is_train)).select(
        *LOAN_KEYS, "outcome", probability.alias("probability")
    )


def default_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict which loans performing at the cutoff will default within 90 days."""
    extract = Extract(spark, data_dir)
    return predict_default(extract.events(), extract.regions(), cutoff)


def cure_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict which loans in default at the cutoff will cure within 90 days."""
    extract = Extract(spark, data_dir)
    return predict_cure(extract.events(), extract.regions(), cutoff)

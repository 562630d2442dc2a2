"""Anomaly detection for events that pass all validation rules.

Each event gets a set of signals that compare it with its own loan terms and with adjacent events in the loan's
history. Signal baselines are computed over all distinct events using quantiles, which are robust to the anomalies
themselves. An event's score is the largest deviation of any signal above its baseline. Duplicate deliveries of an
event do not affect any score.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile,
    struct,
    when,
)

from loanstrata.functions.annuity import level_installment
from loanstrata.functions.dates import days_between
from loanstrata.functions.rules import all_rules, violates_any
from loanstrata.operators.events import along_timeline, get_loan_timeline
from loanstrata.operators.lookup import LookupTable
from loanstrata.operators.pick import max_row_per_key
from loanstrata.operators.running import (
    NEAREST_NON_NULL,
    after,
    before,
    with_row_number,
)
from loanstrata.sources.extract import Extract
from loanstrata.sources.scratch import materialize

ANOMALY_THRESHOLD = 8.0

_OUTPUT_COLUMNS = (
    "event_id",
    "loan_id",
    "event_time",
    "outstanding_balance",
    "principal_amount",
    "days_past_due",
)
_LOAN_TIME_KEYS = ("loan_id", "event_time")
_AMOUNT_COLUMNS = ("outstanding_balance", "principal_amount")
# A signal's scale is the distance from its median to this quantile, divided by the quantile's z-score.
_TAIL, _TAIL_DEVIATIONS = 0.975, 1.96
# Minimum scale for signals that are almost always zero, so a difference of 0.1 never scores above 1.
_MIN_SPREAD = 0.1


def compute_event_signals(events: DataFrame) -> DataFrame:
    """Return the valid events with a ``signals`` struct of log ratios. Higher values are more anomalous."""
    valid_events = (
        get_loan_timeline(events)
        .where(~violates_any(all_rules()))
        .drop("ingest_timestamp")
    )
    join_key = struct(*_LOAN_TIME_KEYS).alias("point")
    adjacent_lookup = LookupTable(
        _get_adjacent_values(valid_events)
        .withColumn("point", join_key)
        .drop(*_LOAN_TIME_KEYS),
        "point",
        is_small=False,
    )
    enriched_events = adjacent_lookup.join(valid_events.select("*", join_key))

    installment = col("installment_amount")
    expected_installment = level_installment(
        col("principal_amount"), col("interest_rate") / 12, col("term_months")
    )
    expected_installment = when(
        col("term_months") <= 0, col("principal_amount")
    ).otherwise(expected_installment)
    elapsed_days = days_between(col("last_arrears.event_time"), col("event_time")).cast(
        "double"
    )
    signals = {
        "balance_above_principal": _log_ratio(
            col("outstanding_balance"), col("principal_amount"), 1
        ),
        "balance_spike": _spike_score("outstanding_balance"),
        "principal_spike": _spike_score("principal_amount"),
        "installment_mismatch": F.abs(_log_ratio(installment, expected_installment, 1)),
        "arrears_jump": _log_ratio(
            col("days_past_due"), col("last_arrears.days_past_due") + elapsed_days, 30
        ),
    }
    return enriched_events.select(
        *_OUTPUT_COLUMNS,
        struct(*(expr.alias(name) for name, expr in signals.items())).alias("signals"),
    )


def _get_adjacent_values(events: DataFrame) -> DataFrame:
    """Return the previous and next values per loan and timestamp, so an event is never compared with its duplicate."""
    deduplicated = materialize(
        max_row_per_key(
            events.select(
                *_LOAN_TIME_KEYS, "event_id", *_AMOUNT_COLUMNS, "days_past_due"
            ),
            _LOAN_TIME_KEYS,
        )
    )
    arrears = when(isnotnull("days_past_due"), struct("days_past_due", "event_time"))
    columns = {"last_arrears": before(NEAREST_NON_NULL, arrears)}
    for name in _AMOUNT_COLUMNS:
        columns |= {
            f"last_{name}": before(NEAREST_NON_NULL, col(name)),
            f"next_{name}": after(NEAREST_NON_NULL, col(name)),
        }
    return along_timeline(deduplicated, **columns).select(*_LOAN_TIME_KEYS, *columns)


def _log_ratio(value: Column, expected: Column, smoothing: Column | int) -> Column:
    """Return the log ratio of ``value`` to ``expected``. Additive smoothing dampens ratios of small numbers."""
    return log(value + smoothing) - log(expected + smoothing)


def _spike_score(amount_col: str) -> Column:
    """Measure how far an amount falls outside the range of its previous and next values. Level shifts are not spikes.

    A loan's latest event is only checked for an increase, since a decrease may be a repayment.
    """
    smoothing = greatest("installment_amount", lit(1))
    prev_ratio, next_ratio = (
        _log_ratio(col(amount_col), col(f"{prefix}_{amount_col}"), smoothing)
        for prefix in ("last", "next")
    )
    upward_spike = least(prev_ratio, next_ratio)
    downward_spike = -greatest(prev_ratio, next_ratio)
    return when(next_ratio.isNull(), prev_ratio).when(
        prev_ratio.isNotNull(), greatest(upward_spike, downward_spike)
    )


def score_events(events: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score and rank the events that pass validation; ``position`` 1 is the most anomalous.

    ``anomaly_score`` is a robust z-score, ``reason`` is the signal that produced it, and
    ``is_anomaly`` flags scores at or above the threshold.
    """
    event_signals = materialize(compute_event_signals(events))
    signal_names = event_signals.select("signals.*").columns
    baselines = _compute_signal_baselines(event_signals.distinct().select("signals.*"))

    def score_signal(
        name: str, median: float = 0.0, upper_quantile: float = 0.0
    ) -> Column:
        scale = max((upper_quantile - median) / _TAIL_DEVIATIONS, _MIN_SPREAD)
        score = greatest((col(f"signals.{name}") - median) / scale, lit(0.0))
        return struct(
            score.alias("anomaly_score"), when(score > 0, name).alias("reason")
        )

    top_signal = greatest(
        *(score_signal(name, *baselines.get(name, ())) for name in signal_names)
    )
    scored = event_signals.withColumn("furthest", top_signal).select(
        *_OUTPUT_COLUMNS, "furthest.*"
    )
    ranked = with_row_number(
        scored.withColumn("plausibility", -col("anomaly_score")),
        ["plausibility", *_OUTPUT_COLUMNS],
    )
    return ranked.select(
        "position",
        *scored.columns,
        (col("anomaly_score") >= threshold).alias("is_anomaly"),
    )


def _compute_signal_baselines(signals: DataFrame) -> dict[str, list[float]]:
    """Compute each signal's exact median and upper quantile from counts of its values rounded to three decimals."""
    values = signals.unpivot([], None, "signal", "value").where(
        F.abs("value") < float("inf")
    )
    counts = values.groupBy("signal", F.round("value", 3).alias("value")).count()
    return dict(
        counts.groupBy("signal")
        .agg(percentile("value", [0.5, _TAIL], col("count")))
        .collect()
    )


def event_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the events that pass validation by anomaly score, with the reason for each score."""
    return score_events(Extract(spark, data_dir).events())

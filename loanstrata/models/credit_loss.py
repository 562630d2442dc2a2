"""Expected credit loss model. Default, exposure and recovery are estimated from loan histories and the loss ledger.

* Default and write-off: loans transition monthly between the states in :mod:`loanstrata.models.loan_states`, at
  the rates observed in their risk segment. A cured loan may default again.
* Exposure: a loan amortizes on schedule until it stops paying. The remaining balance is written off at the median
  write-off ratio observed in the ledger.
* Recovery: the cumulative fraction of a write-off recovered by each subsequent month.
"""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    make_ym_interval,
    median,
    min_by,
    nanvl,
    sequence,
    size,
    when,
)

from loanstrata.functions.annuity import months_to_repay, scheduled_balance
from loanstrata.functions.dates import timestamp
from loanstrata.functions.risk import is_in_default
from loanstrata.models.loan_states import (
    DEFAULT_GRADES,
    GRADES,
    REPAID,
    WRITTEN_OFF,
    get_as_of_time,
    build_grade_transitions,
    build_monthly_reports,
    months_ago,
)
from loanstrata.models.loss_chain import (
    DORMANT_AFTER_MONTHS,
    STATES,
    LossProjection,
    to_transition_probabilities,
    count_transitions,
    project_losses,
)
from loanstrata.operators.events import LOAN_KEYS, open_loans, with_region_attributes
from loanstrata.operators.ledger import (
    LEDGER_SCHEMA,
    RECOVERY,
    WRITE_OFF,
    sum_entry_amounts,
    get_valid_entries,
    aggregate_write_offs,
)
from loanstrata.operators.lookup import LookupTable
from loanstrata.schema import LEDGER, REGION_ATTRIBUTES
from loanstrata.sources.extract import Extract
from loanstrata.sources.scratch import materialize

# Fallback remaining life, in months, when it cannot be derived from the loan's terms.
ASSUMED_LIFE_MONTHS = 36
# A balance above this multiple of the principal is treated as a unit error and replaced with the principal.
IMPLAUSIBLE_MULTIPLE = 10
BACKTEST_CUTOFF = datetime(2025, 7, 1)
BACKTEST_MONTHS = 6

# Pseudo-count per state used to smooth each segment's transitions towards the portfolio-wide rates.
_PRIOR_STEPS = 20
_CURVE_SCHEMA = pa.schema(
    {
        "risk_segment": pa.string(),
        "curve_grade": pa.string(),
        "curve_silence": pa.int64(),
    }
    | dict.fromkeys(LossProjection._fields, pa.list_(pa.float64()))
)


@dataclass(frozen=True)
class History:
    """Portfolio history as of ``clock``: monthly loan ``reports`` and valid ledger entries (``booked``)."""

    clock: Column
    reports: DataFrame
    booked: DataFrame
    write_offs: DataFrame

    @classmethod
    def of(cls, events: DataFrame, ledger: DataFrame | None = None) -> "History":
        """Build the history. Without a ledger, losses are inferred only from defaulted loans that never report again."""
        as_of_time = get_as_of_time(events)
        valid_entries = materialize(
            get_valid_entries(
                ledger or events.sparkSession.createDataFrame([], LEDGER_SCHEMA)
            )
        )
        return cls(
            as_of_time,
            materialize(build_monthly_reports(events, as_of_time)),
            valid_entries,
            materialize(aggregate_write_offs(valid_entries)),
        )


@dataclass(frozen=True)
class LossModel:
    """Monthly transition matrices by risk segment (``chances``), the write-off ratio and the recovery curve."""

    chances: dict[str | None, np.ndarray]
    written_off_share: float
    recovered: np.ndarray

    def curves(self, months: int, is_lifetime: bool) -> pa.Table:
        """Return the :class:`~loanstrata.models.loss_chain.LossProjection` curves for each segment and state."""
        rows = []
        for segment, transition_matrix in self.chances.items():
            curves = project_losses(
                transition_matrix, self.recovered, months, is_lifetime
            )
            rows += [
                (segment, *state, *(curve[:, index] for curve in curves))
                for index, state in enumerate(STATES)
            ]
        return pa.table(list(zip(*rows, strict=True)), schema=_CURVE_SCHEMA)


def fit_loss_model(history: History, regions: DataFrame) -> LossModel:
    """Fit the model from loan transitions. Only aggregates by segment, grade and month are collected to the driver."""
    balance = col("outstanding_balance")
    # Scoring already ends each loan at its scheduled maturity, so only prepayment is modelled as a transition.
    is_scheduled_payoff = col("outcome").eqNullSafe(REPAID) & (
        _remaining_months(balance) <= col("gap")
    )
    transitions = build_grade_transitions(
        history.reports, history.write_offs, history.clock
    ).where(~is_scheduled_payoff)
    count_rows = (
        with_region_attributes(transitions, regions)
        .groupBy("risk_segment", "grade", "gap", "outcome")
        .count()
        .collect()
    )
    segments = {
        None,
        *(row[0] for row in regions.select("risk_segment").distinct().collect()),
    }
    counts_by_segment = {
        segment: count_transitions(row[1:] for row in count_rows if row[0] == segment)
        for segment in segments
    }
    prior = _PRIOR_STEPS * to_transition_probabilities(sum(counts_by_segment.values()))

    write_offs = transitions.where((col("outcome") == WRITTEN_OFF) & (balance > 0))
    write_off_ratio = write_offs.agg(
        median(F.round(col("written_off") / balance, 3))
    ).first()[0]
    transition_matrices = {
        segment: to_transition_probabilities(counts + prior)
        for segment, counts in counts_by_segment.items()
    }
    return LossModel(
        transition_matrices,
        1.0 if write_off_ratio is None else max(write_off_ratio, 0.0),
        _fit_recovery_curve(history),
    )


def _fit_recovery_curve(history: History) -> np.ndarray:
    """Estimate the cumulative recovery rate by month since write-off. Each month uses write-offs at least that old."""
    write_offs = history.write_offs.select(
        *LOAN_KEYS,
        "written_off",
        months_ago("written_off_at", history.clock).alias("age"),
    )
    recoveries = LookupTable(write_offs, "loan_id").join(
        history.booked.where(col("entry_type") == RECOVERY), "inner"
    )
    age_at_recovery = greatest(
        col("age") - months_ago("entry_time", history.clock), lit(0)
    )
    recovered_by_age = dict(recoveries.groupBy(age_at_recovery).sum("amount").collect())
    written_off_by_age = dict(write_offs.groupBy("age").sum("written_off").collect())

    ages = range(max(written_off_by_age, default=0) + 1)
    eligible_amounts = np.cumsum(
        [written_off_by_age.get(age, 0.0) for age in reversed(ages)]
    )[::-1]
    return np.cumsum(
        [
            (
                recovered_by_age.get(age, 0.0) / eligible_amounts[age]
                if eligible_amounts[age] > 0
                else 0.0
            )
            for age in ages
        ]
    ).clip(0, 1)


def _monthly_rate() -> Column:
    return when(
        col("interest_rate").between(0, 1), col("interest_rate") / 12
    ).otherwise(0.0)


def _installment() -> Column:
    return greatest("installment_amount", lit(0.0))


def _remaining_months(balance: Column) -> Column:
    payoff_months = ceil(months_to_repay(balance, _installment(), _monthly_rate()))
    term = col("term_months")
    remaining_life = coalesce(
        least(payoff_months, when(term > 0, term)), lit(ASSUMED_LIFE_MONTHS)
    )
    return greatest(remaining_life, lit(1)).cast("bigint")


def estimate_loan_losses(
    loans: DataFrame,
    history: History,
    regions: DataFrame,
    model: LossModel,
    horizon: int | None = None,
) -> DataFrame:
    """Estimate losses over ``horizon`` months or each loan's lifetime. ``loans`` holds the latest event per loan.

    With a horizon, ``default_probability`` is the probability that the loan reports a default, and the amounts
    are the expected ledger postings. For lifetime estimates, defaulted loans have a probability of 1, and the
    amounts are discounted at the loan's interest rate and capped at its exposure.
    """
    latest_states = history.reports.groupBy(*LOAN_KEYS).agg(
        min_by("grade", when(col("grade") != REPAID, col("ago"))).alias("state"),
        F.min("ago").cast("bigint").alias("months_silent"),
    )
    reported_balance = col("outstanding_balance")
    principal = col("principal_amount")
    balance = when(
        (principal > 0) & (reported_balance > IMPLAUSIBLE_MULTIPLE * principal),
        principal,
    ).otherwise(reported_balance)
    loans_with_state = loans.join(latest_states, "loan_id").fillna({"state": GRADES[0]})
    terms = {
        "owed": balance,
        "rate": _monthly_rate(),
        "installment": _installment(),
        "months_left": _remaining_months(balance),
    }
    enriched_loans = materialize(
        with_region_attributes(loans_with_state, regions).withColumns(terms)
    )

    months = horizon or enriched_loans.agg(F.max("months_left")).first()[0] or 1
    curves = LookupTable(
        loans.sparkSession.createDataFrame(model.curves(months, horizon is None)),
        "risk_segment",
    )
    join_condition = expr(
        f"state = curve_grade AND least(months_silent, {DORMANT_AFTER_MONTHS}) = curve_silence"
    )
    is_defaulted = col("state").isin(*DEFAULT_GRADES)
    last_month = size("defaults") - 1
    payment_months = least("months_left", last_month).cast("int")

    def compute_expected_amount(curve_col: str) -> Column:
        def add_month(acc: Column, month: Column) -> Column:
            exposure = scheduled_balance(
                col("owed"), col("installment"), col("rate"), month
            )
            discount = lit(1) if horizon else F.pow(1 + col("rate"), month)
            return acc + get(curve_col, month) * nanvl(exposure / discount, col("owed"))

        amount = (
            aggregate(sequence(lit(0), payment_months - 1), lit(0.0), add_month)
            * model.written_off_share
        )
        return amount if horizon else least(amount, reported_balance)

    default_probability = least(
        get("defaults", when(is_defaulted, last_month).otherwise(payment_months)),
        lit(1.0),
    )
    return curves.join(enriched_loans, condition=join_condition).select(
        *LOAN_KEYS,
        *REGION_ATTRIBUTES,
        "state",
        "months_silent",
        reported_balance.alias("exposure"),
        "months_left",
        when(is_defaulted & lit(horizon is None), 1.0)
        .otherwise(default_probability)
        .alias("default_probability"),
        compute_expected_amount("write_offs").alias("expected_write_off"),
        least(compute_expected_amount("losses"), "expected_write_off").alias(
            "expected_loss"
        ),
    )


def aggregate_losses(losses: DataFrame) -> DataFrame:
    """Aggregate :func:`estimate_loan_losses` by macro region and risk segment, weighting probability by exposure."""
    exposure = F.sum("exposure")
    return losses.groupBy(*REGION_ATTRIBUTES).agg(
        count("*").alias("loans"),
        exposure.alias("exposure"),
        (F.sum(col("default_probability") * col("exposure")) / exposure).alias(
            "default_probability"
        ),
        *(F.sum(name).alias(name) for name in ("expected_write_off", "expected_loss")),
        (F.sum("expected_loss") / exposure).alias("coverage"),
    )


def backtest(
    events: DataFrame,
    ledger: DataFrame,
    regions: DataFrame,
    cutoff: datetime,
    horizon: int,
) -> DataFrame:
    """Fit and score on data ingested before ``cutoff``, then join the actuals for the next ``horizon`` months."""
    if horizon < 1:
        raise ValueError("The horizon is at least one month")
    start = timestamp(cutoff)
    train_events, train_ledger = (
        df.where(col("ingest_timestamp") < start) for df in (events, ledger)
    )
    history = History.of(train_events, train_ledger)
    model = fit_loss_model(history, regions)

    # Late-arriving ledger entries are used only to exclude loans already written off, never for the estimates.
    valid_entries = materialize(get_valid_entries(ledger))
    prior_write_offs = aggregate_write_offs(
        valid_entries.where(col("entry_time") < start)
    )
    loans = open_loans(train_events.where(col("event_time") < start))
    estimates = estimate_loan_losses(
        loans.join(prior_write_offs, "loan_id", "anti"),
        history,
        regions,
        model,
        horizon,
    )

    def is_in_horizon(time_col: str) -> Column:
        return (col(time_col) >= start) & (
            col(time_col) < start + make_ym_interval(months=lit(horizon))
        )

    defaults = events.where(is_in_horizon("event_time") & is_in_default()).select(
        *LOAN_KEYS, lit(True).alias("defaulted")
    )
    losses = (
        valid_entries.where(is_in_horizon("entry_time"))
        .groupBy(*LOAN_KEYS)
        .agg(
            sum_entry_amounts(WRITE_OFF).alias("written_off"),
            (sum_entry_amounts(WRITE_OFF) - sum_entry_amounts(RECOVERY)).alias(
                "realized_loss"
            ),
        )
    )
    fill_values = {"defaulted": False, "written_off": 0.0, "realized_loss": 0.0}
    comparison = (
        estimates.join(defaults.distinct(), "loan_id", "left")
        .join(losses, "loan_id", "left")
        .fillna(fill_values)
    )
    return comparison.select(
        *LOAN_KEYS,
        *fill_values,
        "default_probability",
        "expected_write_off",
        "expected_loss",
    )


def loan_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lifetime expected loss of each open loan, as a loan-level breakdown of the provision."""
    extract = Extract(spark, data_dir)
    events = extract.events()
    regions = extract.regions()
    history = History.of(events, extract.ledger() if extract.has(LEDGER) else None)
    loans = open_loans(events).join(history.write_offs, "loan_id", "anti")
    return estimate_loan_losses(
        loans, history, regions, fit_loss_model(history, regions)
    )


def expected_credit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lifetime expected loss of open loans by macro region and risk segment."""
    return aggregate_losses(loan_expected_loss(spark, data_dir))


def credit_loss_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = BACKTEST_CUTOFF,
    horizon: int = BACKTEST_MONTHS,
) -> DataFrame:
    """Fit the loss model at a past cutoff and compare each open loan's estimates with actual outcomes."""
    extract = Extract(spark, data_dir)
    return backtest(
        extract.events(), extract.ledger(), extract.regions(), cutoff, horizon
    )

"""Cash flow projections and implied interest rates for loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, explode, least, lit, sequence

from loanstrata.functions.annuity import implied_log_growth, scheduled_balance
from loanstrata.functions.numbers import total
from loanstrata.functions.risk import is_in_default
from loanstrata.operators.events import (
    LOAN_KEYS,
    get_event_order_columns,
    get_loan_timeline,
    open_loans,
)
from loanstrata.operators.pick import min_row_per_key
from loanstrata.sources.extract import Extract


def project_cash_flows(loans: DataFrame, horizon: int) -> DataFrame:
    """Project monthly interest, payments and closing balance for performing open loans.

    Each month, a loan accrues interest at 1/12 of its annual rate and pays its installment, capped at the amount
    owed. Loans in default, or without a positive installment and a valid rate, are excluded.
    """
    installment = col("installment_amount")
    rate = col("interest_rate") / 12
    performing = loans.where(
        ~is_in_default() & (installment > 0) & col("interest_rate").between(0, 1)
    )
    schedule = performing.withColumn(
        "month_ahead", explode(sequence(lit(1), lit(horizon)))
    )
    schedule = schedule.withColumn(
        "opening",
        scheduled_balance(
            col("outstanding_balance"), installment, rate, col("month_ahead") - 1
        ),
    )
    amount_owed = col("opening") + col("opening") * rate
    cash_flows = {
        "interest": col("opening") * rate,
        "payments": least(installment, amount_owed),
        "closing_balance": amount_owed - least(installment, amount_owed),
    }
    month_spine = loans.sparkSession.range(1, horizon + 1, numPartitions=1).toDF(
        "month_ahead"
    )
    return (
        schedule.withColumns(cash_flows)
        .unionByName(month_spine, allowMissingColumns=True)
        .groupBy("month_ahead")
        .agg(*(total(name).alias(name) for name in cash_flows))
    )


def compute_implied_rates(events: DataFrame) -> DataFrame:
    """Compute the ``annual_factor`` (1 + effective annual rate) implied by each loan's original terms.

    Terms come from the first event with a positive principal, installment and term. Fees included in the
    installment make the factor higher than the ``stated_rate`` suggests.
    """
    terms = [
        col(name) for name in ("principal_amount", "installment_amount", "term_months")
    ]
    with_terms = get_loan_timeline(events).where(
        (terms[0] > 0) & (terms[1] > 0) & (terms[2] > 0)
    )
    return min_row_per_key(
        with_terms, LOAN_KEYS, get_event_order_columns(with_terms)
    ).select(
        "loan_id",
        col("interest_rate").alias("stated_rate"),
        exp(12 * implied_log_growth(*terms)).alias("annual_factor"),
    )


def cash_flow_projection(
    spark: SparkSession, data_dir: str, horizon: int = 12
) -> DataFrame:
    """Project monthly interest, payments and run-off for performing loans."""
    return project_cash_flows(open_loans(Extract(spark, data_dir).events()), horizon)


def implied_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for each loan's effective annual rate from its principal, installment and term."""
    return compute_implied_rates(Extract(spark, data_dir).events())

"""Amortization formulas for loans repaid in equal monthly installments. All rates are monthly."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    struct,
    try_divide,
    when,
)

_NEWTON_STEPS = 64


def scheduled_balance(
    balance: Column, installment: Column, rate: Column, months: Column
) -> Column:
    """Return the outstanding balance after ``months`` months of interest accrual and installment payments."""
    accumulation_factor = when(rate == 0, months).otherwise(
        expm1(months * log1p(rate)) / rate
    )
    return greatest(
        balance + (balance * rate - installment) * accumulation_factor, lit(0.0)
    )


def months_to_repay(balance: Column, installment: Column, rate: Column) -> Column:
    """Return the months needed to repay the balance, or null if the installment does not cover the interest."""
    zero_rate_months = try_divide(balance, installment)
    return when(rate == 0, zero_rate_months).otherwise(
        -log1p(-rate * zero_rate_months) / log1p(rate)
    )


def level_installment(principal: Column, rate: Column, months: Column) -> Column:
    """Return the installment that amortizes the principal over ``months``, or null if the term is not positive."""
    annuity_factor = when(rate == 0, months).otherwise(
        -expm1(-months * log1p(rate)) / rate
    )
    return when(months > 0, principal / annuity_factor)


def implied_log_growth(
    principal: Column, installment: Column, months: Column
) -> Column:
    """Return ``ln(1 + rate)`` for the rate at which the installments' present value equals the principal.

    All inputs must be positive. The log present value is convex and decreasing in ``ln(1 + rate)``, so Newton's
    method converges monotonically from a lower bound, without overshooting or overflowing.
    """
    term = months.cast("double")
    target_log_pv = log(principal) - log(installment)

    def newton_step(state: Column, _: Column) -> Column:
        growth = state["growth"]
        abs_growth = F.abs(growth)
        is_near_zero = abs_growth * term < 1e-7
        # For a negative rate, reverse the payment order and scale the sum by a known factor.
        log_pv = when(is_near_zero, log(term) - growth * (term + 1) / 2).otherwise(
            log(expm1(-term * abs_growth) / expm1(-abs_growth))
            + greatest(-growth, -growth * term)
        )
        duration = when(is_near_zero, (term + 1) / 2).otherwise(
            -1 / expm1(-growth) - term / expm1(term * growth)
        )
        next_state = struct(
            (growth + (log_pv - target_log_pv) / duration).alias("growth"),
            growth.alias("last"),
        )
        return when((growth - state["last"]) * term < 1e-9, state).otherwise(next_state)

    lower_bound = 2 * (log(term) - target_log_pv) / (term + 1)
    initial_state = struct(
        lower_bound.alias("growth"), lit(None).cast("double").alias("last")
    )
    return aggregate(sequence(lit(1), lit(_NEWTON_STEPS)), initial_state, newton_step)[
        "growth"
    ]

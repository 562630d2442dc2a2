"""A Markov chain over loan states, used to project defaults and write-offs.

The chain has a few dozen states, regardless of portfolio size.
"""

from collections.abc import Iterable
from itertools import product
from typing import NamedTuple

import numpy as np

from loanstrata.models.loan_states import DEFAULT_GRADES, GRADES, REPAID, WRITTEN_OFF

# Reporting gaps of this many months or more share one state per grade.
DORMANT_AFTER_MONTHS = 6
STATES = list(product(GRADES, range(DORMANT_AFTER_MONTHS + 1)))

_STATE_INDEX = {
    state: index for index, state in enumerate([*STATES, (REPAID, 0), (WRITTEN_OFF, 0)])
}
_MONTHS_SINCE_REPORT = np.array([report_age for _, report_age in STATES])
_IS_DEFAULT = np.array([grade in DEFAULT_GRADES for grade, _ in STATES])
_IS_PAYING = ~_IS_DEFAULT & (_MONTHS_SINCE_REPORT == 0)
_IS_DORMANT = _MONTHS_SINCE_REPORT == DORMANT_AFTER_MONTHS
_EPSILON = 1e-9


class LossProjection(NamedTuple):
    """Projected default and loss curves, indexed by months ahead (rows) and starting state (columns).

    ``defaults`` is the cumulative probability of reporting a default. ``write_offs`` is the probability that the
    loan makes its last payment in that month and is later written off; ``losses`` is the same net of recoveries.
    """

    defaults: np.ndarray
    write_offs: np.ndarray
    losses: np.ndarray


def count_transitions(
    transitions: Iterable[tuple[str, int, str | None, int]],
) -> np.ndarray:
    """Build the monthly transition count matrix from (grade, gap in months, outcome, count) tuples."""
    counts = np.zeros((len(STATES), len(_STATE_INDEX)))
    for grade, gap, outcome, count in transitions:
        path = [
            _STATE_INDEX[grade, min(report_age, DORMANT_AFTER_MONTHS)]
            for report_age in range(gap + 1)
        ]
        np.add.at(
            counts,
            (
                path[:-1],
                [*path[1:-1], _STATE_INDEX[outcome, 0]] if outcome else path[1:],
            ),
            count,
        )
    return counts


def to_transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Normalize each row of counts to probabilities. Loans in unobserved states are assumed not to report."""
    no_report_transitions = count_transitions(
        (grade, DORMANT_AFTER_MONTHS + 1, None, 1) for grade in GRADES
    )
    row_totals = counts.sum(axis=1, keepdims=True)
    return np.where(
        row_totals > 0,
        counts / np.where(row_totals > 0, row_totals, 1),
        no_report_transitions,
    )


def project_losses(
    transition_matrix: np.ndarray,
    recovery_curve: np.ndarray,
    months: int,
    is_lifetime: bool,
) -> LossProjection:
    """Project the chain ``months`` ahead. ``recovery_curve`` is the cumulative recovery rate by month since write-off.

    A fixed-horizon projection includes only the write-offs and recoveries within the horizon. A lifetime projection
    includes all of them, and treats dormant defaulted loans as written off even if no write-off is booked.
    """
    open_transitions = transition_matrix[:, : len(STATES)]
    write_off_probs = transition_matrix[:, _STATE_INDEX[WRITTEN_OFF, 0]]
    nonpaying_transitions = open_transitions * ~_IS_PAYING
    if is_lifetime:
        is_dormant_default = _IS_DORMANT & _IS_DEFAULT
        immediate_probs = np.where(is_dormant_default, 1, write_off_probs)
        absorption_probs = np.linalg.lstsq(
            np.eye(len(STATES)) - nonpaying_transitions * ~is_dormant_default[:, None],
            immediate_probs,
        )[0].clip(0, 1)
        loss_rates = np.broadcast_to(
            [absorption_probs, absorption_probs * (1 - recovery_curve[-1])],
            (months + 1, 2, len(STATES)),
        )
    else:
        marginal_probs = np.array(
            [
                np.linalg.matrix_power(nonpaying_transitions, lag) @ write_off_probs
                for lag in range(months)
            ]
        )
        unrecovered = 1 - recovery_curve.take(np.arange(months), mode="clip")
        loss_rates = [
            (
                marginal_probs[:months_left].sum(axis=0),
                unrecovered[:months_left][::-1] @ marginal_probs[:months_left],
            )
            for months_left in range(months, -1, -1)
        ]

    is_reported_default = _IS_DEFAULT & (_MONTHS_SINCE_REPORT == 0)
    rows, state_probs, default_probs = (
        [(np.zeros(len(STATES)), *loss_rates[0])],
        np.eye(len(STATES)),
        np.zeros(len(STATES)),
    )
    for month in range(1, months + 1):
        state_probs, default_probs = (
            state_probs @ open_transitions,
            open_transitions @ np.where(is_reported_default, 1, default_probs),
        )
        rows.append(
            (
                default_probs,
                *((state_probs * _IS_PAYING) @ rates for rates in loss_rates[month]),
            )
        )
        if state_probs[:, ~_IS_DORMANT].max() < _EPSILON:
            break
    return LossProjection(*np.array(rows).swapaxes(0, 1))

"""Tests for the ML queries, using held-out outcomes and synthetic portfolios with known ground truth."""

from collections import Counter
from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from loanstrata.functions.dates import timestamp
from loanstrata.functions.rules import all_rules, violates_any
from loanstrata.models.anomalies import event_anomaly_scores, score_events
from loanstrata.models.credit_loss import (
    BACKTEST_CUTOFF,
    History,
    backtest,
    credit_loss_backtest,
    expected_credit_loss,
    fit_loss_model,
    loan_expected_loss,
    estimate_loan_losses,
)
from loanstrata.models.outcomes import (
    CUTOFF,
    cure_prediction,
    default_prediction,
    predict_default,
)
from loanstrata.models.segments import (
    FEATURE_COLUMNS,
    assign_segments,
    loan_segments,
    loan_traits,
)
from loanstrata.operators.events import open_loans
from loanstrata.operators.ledger import LEDGER_SCHEMA
from loanstrata.sources.extract import Extract
from loanstrata.statements import load_statement
from tests.builders import to_multiset, events, regions, table
from tests.compare import assert_same_table, run_sql, sample_extract_path

_NON_AMORTIZING_TERMS = {
    "outstanding_balance": 1000.0,
    "installment_amount": 0.0,
    "interest_rate": 0.0,
}


def _compute_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    negative_scores = np.sort(scores[~labels])
    negatives_below = (
        sum(
            np.searchsorted(negative_scores, scores[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    return negatives_below.mean() / len(negative_scores)


@pytest.mark.parametrize(
    ("query", "outcome", "least_area", "bias"),
    [
        (default_prediction, "defaulted", 0.68, 0.05),
        (cure_prediction, "cured", 0.66, 0.08),
    ],
)
def test_predictions_meet_auc_and_calibration_thresholds(
    spark, query, outcome, least_area, bias
):
    scored = query(spark, sample_extract_path("sf0.1")).toPandas()
    assert scored.probability.between(0, 1).all()
    assert (
        _compute_auc(scored[outcome].to_numpy(), scored.probability.to_numpy())
        >= least_area
    )
    assert scored.probability.mean() == pytest.approx(scored[outcome].mean(), abs=bias)


def test_scored_loans_and_labels_match_reference_sql(spark):
    data_dir = sample_extract_path("sf0.01")
    outcomes_sql = load_statement("outcomes_after_cutoff")
    performing = run_sql(
        f"SELECT loan_id, defaulted FROM ({outcomes_sql}) WHERE NOT is_in_default",
        data_dir,
    )
    in_default = run_sql(
        f"SELECT loan_id, cured FROM ({outcomes_sql}) WHERE is_in_default", data_dir
    )
    assert_same_table(
        default_prediction(spark, data_dir).drop("probability"), performing
    )
    assert_same_table(cure_prediction(spark, data_dir).drop("probability"), in_default)


def test_events_on_or_after_cutoff_do_not_leak_into_predictions(spark):
    extract = Extract(spark, sample_extract_path("sf0.01"))
    is_past = col("event_time") < timestamp(CUTOFF)
    altered_df = extract.events().withColumn(
        "days_past_due", when(is_past, col("days_past_due")).otherwise(500)
    )
    original, changed = (
        predict_default(df, extract.regions(), CUTOFF)
        for df in (extract.events(), altered_df)
    )
    assert to_multiset(original, "loan_id", "probability") == to_multiset(
        changed, "loan_id", "probability"
    )
    assert to_multiset(original, "defaulted") != to_multiset(changed, "defaulted")


def test_default_probability_is_one_half_without_history(spark):
    single_event_df = events(spark, {"event_time": datetime(2025, 9, 1)})
    assert predict_default(single_event_df, regions(spark), CUTOFF).collect() == [
        (1, False, 0.5)
    ]


def test_segments_are_compact_and_match_nearest_centroid(spark):
    data_dir = sample_extract_path("sf0.01")
    segmented_df = loan_segments(spark, data_dir)
    assert_same_table(
        segmented_df.drop("segment"), run_sql(load_statement("loan_traits"), data_dir)
    )

    loans = segmented_df.toPandas()
    features = loans[list(FEATURE_COLUMNS)].to_numpy()
    segments = loans.segment.to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = np.array(
        [
            ((scaled - scaled[segments == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )
    assert set(segments) == set(range(5))
    assert (distances.argmin(axis=0) == segments).mean() >= 0.95
    assert segments.choose(distances).sum() <= 0.45 * (scaled**2).sum()


@pytest.mark.parametrize("loans", [0, 1, 3])
def test_too_few_distinct_loans_fall_into_one_segment(spark, loans):
    df = events(
        spark,
        *({"loan_id": loan_id} for loan_id in range(loans)),
        {"loan_id": 9, "interest_rate": None},
    )
    assert to_multiset(assign_segments(loan_traits(df)), "segment") == Counter(
        [(0,)] * loans
    )


def _build_amortizing_events(num_loans: int) -> list[dict]:
    return [
        {
            "loan_id": loan_id,
            "event_time": datetime(2025, month, 1),
            "outstanding_balance": 1080.0 - 80 * month,
        }
        for loan_id in range(num_loans)
        for month in range(1, 12)
    ]


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    rows = _build_amortizing_events(60)
    anomalies = {
        4: ({"outstanding_balance": 68_000.0}, "balance_spike"),
        11: ({"outstanding_balance": 100_000.0}, "balance_above_principal"),
        26: ({"outstanding_balance": 6.8}, "balance_spike"),
        48: ({"installment_amount": 0.0}, "installment_mismatch"),
        70: ({"days_past_due": 400}, "arrears_jump"),
    }
    for index, (overrides, _) in anomalies.items():
        rows[index] |= overrides
    rows += [
        {"loan_id": 99, "outstanding_balance": -5e9},
        {"loan_id": 99, "outstanding_balance": None},
    ]

    scored = score_events(events(spark, *rows)).orderBy("position").collect()
    assert [row.position for row in scored] == list(range(1, len(rows)))
    assert {row.event_id - 1: row.reason for row in scored[:5]} == {
        i: reason for i, (_, reason) in anomalies.items()
    }
    assert [row.position for row in scored if row.is_anomaly] == [1, 2, 3, 4, 5]


def test_redelivered_events_do_not_change_anomaly_scores(spark):
    rows = [
        row | {"event_id": event_id}
        for event_id, row in enumerate(_build_amortizing_events(30))
    ]
    rows[26] |= {"outstanding_balance": 6.8}
    rows += [rows[40] | {"outstanding_balance": 500.0, "days_past_due": 20}]
    duplicates = [
        row | {"ingest_timestamp": datetime(2025, 12, 8)}
        for row in [*rows[20:50], *[rows[26]] * 200]
    ]

    base_df, redelivered_df = (
        score_events(events(spark, *batch)).drop("position")
        for batch in (rows, rows + duplicates)
    )

    assert to_multiset(base_df).keys() == to_multiset(redelivered_df).keys()
    assert to_multiset(redelivered_df.where("is_anomaly"), "event_id", "reason") == {
        (26, "balance_spike"): 202
    }


def test_inflated_balances_in_sample_are_flagged(spark):
    scored = event_anomaly_scores(spark, sample_extract_path("sf0.01")).toPandas()
    inflated = scored[scored.outstanding_balance > 10 * scored.principal_amount]
    assert len(inflated) > 0 and inflated.is_anomaly.all()
    assert scored.is_anomaly.mean() < 0.01


def test_every_valid_event_has_finite_anomaly_score(spark, tangled):
    scores = event_anomaly_scores(spark, tangled).toPandas().anomaly_score
    assert (
        len(scores)
        == Extract(spark, tangled).events().where(~violates_any(all_rules())).count()
    )
    assert np.isfinite(scores).all()


@pytest.fixture(scope="module")
def known_process(spark):
    """Simulate events and a ledger with a 5% monthly default rate among performing loans.

    A month after default, 40% stop reporting and the rest cure. Loans that stop reporting are written off
    two months after default, and 25% of the write-off is recovered a month later.
    """
    rng, rows, ledger_entries = Random(3), [], []
    for loan_id in range(3_000):
        in_default = False
        for month in range(1, 13):
            event = {
                "loan_id": loan_id,
                "event_time": datetime(2025, month, 1),
                "days_past_due": 45 * in_default,
            }
            rows.append(_NON_AMORTIZING_TERMS | event)
            if in_default and rng.random() < 0.4:
                for lag_months, entry_type, amount in (
                    (2, "WRITE_OFF", 1000.0),
                    (3, "RECOVERY", 250.0),
                ):
                    if month + lag_months <= 12:
                        posted_at = datetime(2025, month + lag_months, 1)
                        ledger_entries.append(
                            (
                                len(ledger_entries),
                                loan_id,
                                posted_at,
                                entry_type,
                                amount,
                                posted_at,
                            )
                        )
                break
            in_default = not in_default and rng.random() < 0.05
    return events(spark, *rows), table(spark, LEDGER_SCHEMA, *ledger_entries)


def _collect_loan_losses(spark, model, *overrides, horizon=None):
    df = events(
        spark,
        *(
            _NON_AMORTIZING_TERMS | {"event_time": datetime(2025, 12, 1)} | row
            for row in overrides
        ),
    )
    return (
        estimate_loan_losses(
            open_loans(df), History.of(df), regions(spark), model, horizon
        )
        .orderBy("loan_id")
        .collect()
    )


@pytest.mark.parametrize(("has_ledger", "lost"), [(False, 1000), (True, 750)])
def test_loss_model_recovers_simulation_parameters(
    spark, known_process, has_ledger, lost
):
    model = fit_loss_model(History.of(*known_process[: 1 + has_ledger]), regions(spark))
    in_default = {"days_past_due": 45, "term_months": 1}

    performing, defaulted, silent, unknown_status, long_term = _collect_loan_losses(
        spark,
        model,
        {"term_months": 2},
        in_default | {"loan_id": 2},
        in_default | {"loan_id": 3, "event_time": datetime(2025, 8, 1)},
        in_default | {"loan_id": 4, "event_time": datetime(2025, 11, 1)},
        in_default | {"loan_id": 4, "days_past_due": None},
        {"loan_id": 5, "term_months": 600},
    )

    assert performing.default_probability == pytest.approx(1 - 0.95**2, rel=0.1)
    assert performing.expected_loss == pytest.approx(
        (1 - 0.95**2) * 0.4 * lost, rel=0.15
    )
    assert (defaulted.default_probability, defaulted.expected_loss) == pytest.approx(
        (1, 0.4 * lost), rel=0.1
    )
    assert (
        silent.months_silent,
        silent.expected_write_off,
        silent.expected_loss,
    ) == pytest.approx((4, 1000, lost))
    assert unknown_status[1:] == defaulted[1:]
    assert (long_term.months_left, long_term.expected_loss) == pytest.approx(
        (600, lost), rel=1e-3
    )


def test_loss_estimate_includes_only_amounts_booked_within_horizon(
    spark, known_process
):
    model = fit_loss_model(History.of(*known_process), regions(spark))
    actual = [
        _collect_loan_losses(spark, model, {"days_past_due": 45}, horizon=months)[0][
            -2:
        ]
        for months in (1, 2, 3)
    ]
    assert actual == [
        pytest.approx(amounts, rel=0.1) for amounts in ((0, 0), (400, 400), (400, 300))
    ]


def test_backtest_matches_realized_defaults_and_losses(spark):
    data_dir = sample_extract_path("sf0.1")
    cutoff_state = run_sql(load_statement("loan_state_as_of"), data_dir).to_pandas()
    loans = (
        credit_loss_backtest(spark, data_dir)
        .toPandas()
        .merge(cutoff_state, on="loan_id")
    )
    totals = loans.sum(numeric_only=True)
    performing = loans[loans.known_days_past_due <= 30]

    assert (
        _compute_auc(
            performing.defaulted.to_numpy(), performing.default_probability.to_numpy()
        )
        >= 0.7
    )
    assert loans.default_probability.mean() == pytest.approx(
        loans.defaulted.mean(), abs=0.05
    )
    assert totals.expected_loss == pytest.approx(totals.realized_loss, rel=0.3)
    severity = totals.expected_loss / totals.expected_write_off
    assert severity == pytest.approx(
        totals.realized_loss / totals.written_off, abs=0.12
    )
    assert (
        loans.nlargest(len(loans) // 10, "expected_loss").realized_loss.sum()
        >= 0.8 * totals.realized_loss
    )


@pytest.mark.parametrize("source", ["sample", "tangled"])
def test_backtest_matches_reference_outcomes_without_lookahead_bias(
    spark, tangled, source
):
    extract = Extract(
        spark, sample_extract_path("sf0.01") if source == "sample" else tangled
    )
    result = credit_loss_backtest(spark, extract.folder)
    estimate_columns = ["default_probability", "expected_loss"]
    assert_same_table(
        result.select(result.columns[:4]),
        run_sql(load_statement("losses_after_cutoff"), extract.folder),
    )
    is_in_bounds = "default_probability BETWEEN 0 AND 1 AND expected_loss BETWEEN 0 AND expected_write_off"
    assert result.where(is_in_bounds).count() == result.count() > 0

    ingested_before_cutoff = col("ingest_timestamp") < timestamp(BACKTEST_CUTOFF)
    as_of_inputs = (
        df.where(ingested_before_cutoff) for df in (extract.events(), extract.ledger())
    )
    as_of_df = backtest(*as_of_inputs, extract.regions(), BACKTEST_CUTOFF, 6).join(
        result, "loan_id", "semi"
    )
    # Late-arriving ledger entries may still change which loans count as written off at the cutoff.
    full_history_df = result.join(as_of_df.select("loan_id"), "loan_id", "semi")
    assert_same_table(
        as_of_df.select("loan_id", *estimate_columns),
        full_history_df.select("loan_id", *estimate_columns),
    )


@pytest.mark.parametrize("source", ["sample", "tangled"])
def test_expected_losses_cover_open_loans_and_do_not_exceed_exposure(
    spark, tangled, source
):
    data_dir = sample_extract_path("sf0.01") if source == "sample" else tangled
    open_loans_sql = load_statement("open_loans")
    written_off_sql = load_statement("realized_loan_losses")
    not_written_off_sql = (
        f"FROM ({open_loans_sql}) ANTI JOIN ({written_off_sql}) USING (loan_id)"
    )
    portfolio = run_sql(not_written_off_sql, data_dir).to_pandas()
    loans, totals = (
        query(spark, data_dir).toPandas()
        for query in (loan_expected_loss, expected_credit_loss)
    )

    assert sorted(loans.loan_id) == sorted(portfolio.loan_id)
    assert loans.expected_loss.between(0, loans.exposure).all()
    assert loans.default_probability.between(0, 1).all()
    assert totals.exposure.sum() == pytest.approx(portfolio.outstanding_balance.sum())
    assert totals.expected_loss.sum() == pytest.approx(loans.expected_loss.sum())

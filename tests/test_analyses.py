"""Tests for the analyses, using small hand-computed cases and non-default parameters."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, when

from loanstrata.history.behaviour import compute_trailing_behaviour
from loanstrata.history.defaults import find_default_episodes, compute_survival_curves
from loanstrata.history.snapshots import (
    build_monthly_snapshots,
    build_risk_bridge,
    get_state_as_of,
)
from loanstrata.plans.region_versions import build_region_history
from loanstrata.portfolio.book import compute_concentration
from loanstrata.portfolio.borrowers import find_connected_customers
from loanstrata.portfolio.cash_flows import project_cash_flows
from loanstrata.portfolio.cohorts import find_restatements
from loanstrata.portfolio.trend import extrapolate_trend, build_risk_series
from loanstrata.quality.landing_checks import missing_batches, validate_files
from loanstrata.sources.landing import landing_files
from tests.builders import to_multiset, events, write_landing_files, regions, table


def month(month_number: int) -> datetime:
    return datetime(2025, month_number, 1)


def reports(loan_id: int, *states: tuple[int, int | None, float]) -> list[dict]:
    """Build a loan's events from (month, days past due, balance) tuples."""
    return [
        {
            "loan_id": loan_id,
            "event_time": month(month_number),
            "days_past_due": dpd,
            "outstanding_balance": balance,
        }
        for month_number, dpd, balance in states
    ]


def test_trailing_window_excludes_lower_bound(spark):
    start = datetime(1969, 12, 28)
    week = timedelta(days=7)
    times = [
        start,
        start + week - timedelta(microseconds=1),
        start + week,
        start + 50 * week,
    ]
    events_df = events(
        spark,
        *(
            {"event_time": time, "days_past_due": 40 - i}
            for i, time in enumerate(times)
        ),
    )
    result_df = (
        compute_trailing_behaviour(events_df, period_days=7)
        .orderBy("event_time")
        .select("events", "max_dpd", "previous_time")
    )
    assert result_df.collect() == [
        (1, 40, None),
        (2, 40, times[0]),
        (2, 39, times[1]),
        (1, 37, times[2]),
    ]


def test_default_episodes_ignore_null_days_past_due(spark):
    events_df = events(
        spark,
        *reports(
            1, (1, 31, 5.0), (2, None, 9.0), (3, 60, 7.0), (4, 30, 7.0), (5, 45, 6.0)
        ),
    )
    expected_episodes = [
        (1, 1, month(1), month(4), 2, 60, 7),
        (1, 2, month(5), None, 1, 45, 6),
    ]
    assert to_multiset(find_default_episodes(events_df)) == Counter(expected_episodes)


def test_censoring_reduces_risk_set_but_not_survival_probability(spark):
    loan_events = [
        *reports(1, (1, 0, 1.0)),
        *reports(2, (1, 0, 1.0), (2, 40, 1.0)),
        *reports(3, (1, 0, 1.0), (4, 0, 1.0)),
    ]
    curve_df = (
        compute_survival_curves(events(spark, *loan_events), regions(spark))
        .orderBy("duration")
        .drop("risk_segment")
    )
    assert curve_df.collect() == [
        (0, 3, 0, 1, 1.0),
        (1, 2, 1, 0, 0.5),
        (3, 1, 0, 1, 0.5),
    ]


def test_snapshots_forward_fill_stale_loans_but_not_repaid_loans(spark):
    events_df = events(
        spark,
        *reports(1, (1, 40, 10.0)),
        *reports(2, (1, 50, 5.0), (2, 0, 0.0)),
        *reports(3, (3, 31, 2.0)),
    )
    assert to_multiset(
        build_monthly_snapshots(events_df), "loan_id", "months_stale"
    ) == Counter([(1, 0), (1, 1), (1, 2), (2, 0), (2, 0), (3, 0)])
    assert build_risk_bridge(events_df).orderBy("report_month").collect() == [
        ("2025-01", 0, 15, 0, 0, 0, 15),
        ("2025-02", 15, 0, 5, 0, 0, 10),
        ("2025-03", 10, 2, 0, 0, 0, 12),
    ]


def test_late_arriving_event_restates_as_of_state(spark):
    on_time_event = {"event_time": month(1), "ingest_timestamp": month(2)}
    late_event = {"event_time": month(2)}
    state_df = get_state_as_of(
        events(spark, on_time_event, late_event, {"event_time": month(3)}),
        as_of=month(3),
    )
    assert state_df.select("event_id", "known_event_id", "restated").collect() == [
        (2, 1, True)
    ]


def test_event_time_correction_removes_old_cohort_and_adds_new_cohort(spark):
    published_df = events(spark, {"event_time": month(1)}, {"event_time": month(5)})
    later_ingestion = {"ingest_timestamp": datetime(2026, 1, 1)}
    incoming_df = events(
        spark,
        later_ingestion | {"event_time": month(2)},
        later_ingestion | {"event_time": month(5)},
    )
    changes = to_multiset(
        find_restatements(published_df, incoming_df, regions(spark)),
        "cohort_month",
        "change",
    )
    assert changes == Counter([("2025-01", "removed"), ("2025-02", "added")])


def test_reloading_unchanged_region_adds_no_version(spark):
    schema = "region string, macro_region string, risk_segment string, ingest_timestamp timestamp_ntz"
    original_rows = [
        ("A", "COAST", segment, month(month_number))
        for month_number, segment in ((1, None), (2, " "), (3, "HIGH"))
    ]
    reloaded_rows = [*original_rows, (" A", "COAST", "HIGH", month(4))]
    expected = Counter(
        [
            ("A", "COAST", None, 1, month(1), month(3)),
            ("A", "COAST", "HIGH", 2, month(3), None),
        ]
    )
    assert (
        to_multiset(
            build_region_history(table(spark, schema, *original_rows, *reloaded_rows))
        )
        == expected
    )


def test_final_payment_is_capped_at_remaining_balance_plus_interest(spark):
    cash_flows = (
        project_cash_flows(events(spark, {}), horizon=3)
        .orderBy("month_ahead")
        .collect()
    )
    expected = [(1, 1, 90, 11), (2, 0.11, 11.11, 0), (3, 0, 0, 0)]
    assert list(map(tuple, cash_flows)) == list(map(pytest.approx, expected))


def test_concentration_of_two_customers(spark):
    events_df = events(
        spark,
        {"outstanding_balance": 25.0},
        {"customer_id": 2, "outstanding_balance": 75.0},
    )
    assert compute_concentration(events_df, regions(spark)).collect() == [
        ("COAST", 2, 100, 0.625, 0.75, 0.25)
    ]


def test_single_month_history_produces_flat_forecast(spark):
    series_df = build_risk_series(
        events(spark, *reports(1, (12, 40, 8.0))), regions(spark)
    )
    assert extrapolate_trend(series_df, months_ahead=1).collect() == [
        ("COAST", "2026-01", 8, 0)
    ]


def test_connects_customers_on_skewed_loan_id_but_not_null_loan_ids(spark):
    customer_loans_df = spark.range(1, 6_001).select(
        col("id").alias("customer_id"), when(col("id") > 3, 7).alias("loan_id")
    )
    groups = to_multiset(
        find_connected_customers(customer_loans_df),
        "group_id",
        "group_customers",
        "group_loans",
    )
    assert groups == {(1, 1, 0): 1, (2, 1, 0): 1, (3, 1, 0): 1, (4, 5_997, 1): 5_997}


def test_landing_checks_validate_files_on_disk(spark, lake):
    # The second file is malformed on purpose.
    write_landing_files(
        lake,
        "a.b",
        {
            "a.b_batch_1_.csv": "x\n1\n",
            "a.b_batch_4_.csv": "X\n1,2\n",
            "axb_batch_9_.csv": "y\n1\n",
        },
    )
    write_landing_files(lake, "a.b", {"nothing.csv": "", "notes 10:30.txt": "x"})
    files_df = landing_files(spark, lake.landing("a.b"))
    validation_df = validate_files(files_df, required=["x"])
    assert to_multiset(validation_df, "status") == Counter(
        [("ok",), ("malformed",), ("missing_columns",), ("empty",), ("ignored",)]
    )
    assert to_multiset(
        missing_batches(files_df, "a.b"), "first_missing", "last_missing"
    ) == Counter([(0, 0), (2, 3)])

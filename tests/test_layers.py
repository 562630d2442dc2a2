"""Tests for Silver, Gold, reporting and the end-to-end pipeline. Malformed files are synthetic test data."""

from collections import Counter
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, create_map, lit, when

from loanstrata.plans import all_layers
from loanstrata.plans.all_layers import run_all_layers
from loanstrata.plans.bronze import ingest
from loanstrata.plans.gold import build_marts, cohort_metrics
from loanstrata.plans.report import (
    MONTHLY_RISK,
    QUALITY,
    record_categories,
    record_counts,
    write_summary,
)
from loanstrata.plans.silver import clean
from loanstrata.schema import COHORT_MART, EVENTS, OPTIONAL_COLUMNS, REGIONS, STATE_MART
from loanstrata.sources.extract import Extract
from loanstrata.sources.tables import read_table, replace_table
from tests.builders import (
    EVENT_HEADER,
    to_multiset,
    events,
    write_landing_files,
    physical_plan,
    regions,
)
from tests.faults import SimulatedCrash

MONDAY = datetime(2025, 3, 3, 6)
TUESDAY = datetime(2025, 3, 4, 6)
_EVENTS_CSV = f"""{EVENT_HEADER}
1,10,5,2025-01-10, NORTH ,1000,90,"1,000.50",0.1,0,12
2,10,5,2/10/2025,NORTH,1000,90,900.25,0.1,45,12
2,10,5,2025-02-10,NORTH,1000,90,900.25,0.1,045,12
3,11,,2025-02-11,WEST,500,50,400,12,-3,12
,,,,,,,,,,
"""
_EXPECTED_MART_ROWS = Counter(
    [
        ("2025-01", "COAST", "LOW", 1, 1000.5, 0.0, 0.0, 0.0),
        ("2025-02", "COAST", "LOW", 1, 900.25, 900.25, 45.0, 1.0),
        ("2025-02", None, None, 1, 400.0, 0.0, -3.0, 0.0),
    ]
)


@pytest.fixture
def landed(lake):
    write_landing_files(lake, EVENTS, {"a.csv": _EVENTS_CSV})
    write_landing_files(
        lake, REGIONS, {"r.csv": "Region,Macro/Region,Risk Segment\nNORTH,COAST,LOW\n"}
    )
    return lake


def test_pipeline_builds_marts_and_report_and_supports_next_day_rerun(spark, landed):
    run_all_layers(spark, landed, MONDAY)
    summary_df = run_all_layers(spark, landed, TUESDAY)

    assert (
        to_multiset(read_table(spark, landed.mart(COHORT_MART))) == _EXPECTED_MART_ROWS
    )
    assert to_multiset(
        read_table(spark, landed.mart(STATE_MART)), "loan_id", "event_id"
    ) == Counter([(10, 2), (11, 3)])
    assert dict(summary_df.select("metric", "value").collect()) == {
        "micro_batches": 2,
        "source_files": 1,
        "bronze_rows": 10,
        "silver_rows": 3,
        "quarantine_rows": 0,
        "gold_rows": 2,
        "duplicate_rows": 0,
        "invalid_dpd": 1,
        "invalid_balance": 0,
        "invalid_interest": 1,
        "loan_id": 0,
        "customer_id": 33.33,
        "event_time": 0,
    }
    assert set(to_multiset(summary_df, "run_time", "silver_path")) == {
        (TUESDAY, landed.silver(EVENTS))
    }
    assert dict(read_table(spark, landed.report(QUALITY)).collect()) == {
        "valid": 3,
        "duplicate": 0,
        "quarantined": 0,
    }
    assert to_multiset(read_table(spark, landed.report(MONTHLY_RISK))) == Counter(
        [("2025-01", 1, 0), ("2025-02", 2, 900.25)]
    )


def test_pipeline_recovers_after_crash_in_each_layer(spark, landed):
    for step in ("clean", "build_marts", "write_report"):
        with patch.object(all_layers, step, side_effect=SimulatedCrash), pytest.raises(
            SimulatedCrash
        ):
            run_all_layers(spark, landed, MONDAY)
    run_all_layers(spark, landed, MONDAY)
    assert (
        to_multiset(read_table(spark, landed.mart(COHORT_MART))) == _EXPECTED_MART_ROWS
    )


def test_clean_reads_all_partitions_by_default_and_returns_row_counts(spark, landed):
    with pytest.raises(FileNotFoundError):
        clean(spark, landed, EVENTS)
    for run_time in (MONDAY, TUESDAY):
        ingest(spark, landed, EVENTS, "FACT", run_time)
    assert clean(spark, landed, EVENTS) == (10, 6)
    assert clean(spark, landed, EVENTS, TUESDAY.date()) == (5, 3)


def test_marts_coerce_strings_skip_optional_columns_and_preserve_extra_columns(
    spark, lake
):
    column_overrides = {
        "loan_id": lit("L-1"),
        "event_time": when(col("event_id") == 1, "1/31/2025").otherwise("soon"),
        "days_past_due": when(col("event_id") == 1, " 31").otherwise("NaN"),
        "tags": create_map(lit("id"), "event_id"),
    }
    replace_table(
        events(spark, {}, {}).drop(*OPTIONAL_COLUMNS).withColumns(column_overrides),
        lake.silver(EVENTS),
    )
    replace_table(regions(spark), lake.silver(REGIONS))
    build_marts(spark, lake)

    cohorts_df = read_table(spark, lake.mart(COHORT_MART))
    assert to_multiset(
        cohorts_df, "cohort_month", "avg_dpd", "default_rate"
    ) == Counter([("2025-01", 31, 1), ("NaT", None, 0)])
    state_df = read_table(spark, lake.mart(STATE_MART))
    assert state_df.select("loan_id", "event_time", "tags").collect() == [
        ("L-1", None, {"id": 2})
    ]
    assert not set(OPTIONAL_COLUMNS) & set(state_df.columns)


def test_cohort_mart_prunes_columns_and_broadcasts_lookup(spark, tangled):
    extract = Extract(spark, tangled)
    plan = physical_plan(cohort_metrics(extract.events(), extract.regions()))
    assert "BroadcastHashJoin" in plan
    assert not [
        name
        for name in ("event_id", "customer_id", "principal_amount", "source_file")
        if name in plan
    ]


def test_summary_treats_missing_bronze_and_quarantine_as_empty(spark, lake):
    replace_table(events(spark), lake.silver(EVENTS))
    assert to_multiset(write_summary(spark, lake), "value") == {(0,): 13}


def test_repeated_null_event_ids_count_as_duplicates(spark):
    silver_df = events(
        spark, *({"event_id": event_id} for event_id in (1, 1, None, None))
    )
    categories_df = record_categories(
        record_counts(silver_df, quarantine=silver_df.limit(1))
    )
    assert dict(categories_df.collect()) == {
        "valid": 2,
        "duplicate": 2,
        "quarantined": 1,
    }

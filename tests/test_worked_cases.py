"""Test queries on small synthetic datasets against manually calculated results."""

from collections import Counter
from datetime import date, datetime
from math import log

import pytest

from loanstrata.catalog import find_queries
from loanstrata.operators.ledger import LEDGER_SCHEMA
from loanstrata.portfolio.losses import build_loss_mart
from loanstrata.schema import (
    EVENT_COLUMNS,
    LEDGER,
    LINEAGE_TYPES,
    REGION_COLUMNS,
    to_ddl,
)
from loanstrata.sources.tables import read_table
from tests.builders import to_multiset, events, table

JAN, FEB, MAR, APR = (datetime(2025, month, 15) for month in range(1, 5))
RUN = datetime(2025, 12, 1, 3)
LATER_RUN = datetime(2025, 12, 8, 3)
LATER_RUN_LINEAGE = {
    "ingest_timestamp": LATER_RUN,
    "ingest_date": LATER_RUN.date(),
    "source_file": "b.csv",
}
NORTH = ("NORTH", "COAST", "LOW")
SOUTH = ("SOUTH", "HILLS", "HIGH")


def report(
    loan_id, event_time, days_past_due=0, outstanding_balance=100.0, **overrides
):
    measures = {
        "days_past_due": days_past_due,
        "outstanding_balance": outstanding_balance,
    }
    return {"loan_id": loan_id, "event_time": event_time} | measures | overrides


def create_bronze_df(spark, columns, *rows):
    """Create a DataFrame of string columns plus lineage columns. A row may end with its ingest timestamp."""
    run_times = [row[len(columns)] if len(row) > len(columns) else RUN for row in rows]
    bronze_rows = (
        (*row[: len(columns)], ts, ts.date(), "feed", "FACT", "a.csv")
        for row, ts in zip(rows, run_times)
    )
    return table(
        spark, to_ddl(dict.fromkeys(columns, "string") | LINEAGE_TYPES), *bronze_rows
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given events, a two-region lookup and any other tables."""

    def run_query(query_name, *event_overrides, **tables):
        lookup_df = create_bronze_df(spark, REGION_COLUMNS, NORTH, SOUTH)
        default_tables = {
            "credit_events": events(spark, *event_overrides),
            "region_reference": lookup_df,
        }
        for table_name, df in (default_tables | tables).items():
            df.coalesce(1).write.parquet(str(tmp_path / f"{table_name}.parquet"))
        return find_queries()[query_name](spark, str(tmp_path))

    return run_query


def assert_rows_equal(result, *expected, columns=()):
    def to_rounded_multiset(rows):
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    assert to_rounded_multiset(
        to_multiset(result, *columns).elements()
    ) == to_rounded_multiset(expected)


def test_roll_rate_matrix(run):
    history = [report(1, JAN.replace(day=2), 95), report(1, JAN), report(1, FEB, 31)]
    result = run(
        "roll_rate_matrix",
        *history,
        report(2, JAN, 0, None),
        report(3, JAN, 30, 7.0),
        report(3, FEB, 99, 0.0),
    )
    assert_rows_equal(
        result,
        ("2025-01", "current", "31_60", 1, 100.0, 0.5),
        ("2025-01", "current", "unreported", 1, 0.0, 0.5),
        ("2025-01", "1_30", "closed", 1, 7.0, 1.0),
    )


def test_vintage_default_curves(run):
    loans = [
        report(1, JAN),
        report(1, FEB, 31),
        report(1, MAR),
        report(2, JAN, None),
        report(3, MAR, 40),
    ]
    assert_rows_equal(
        run("vintage_default_curves", *loans, report(None, APR, 99)),
        ("2025-01", 0, 2, 0, 0.0),
        ("2025-01", 1, 2, 1, 0.5),
        ("2025-01", 2, 2, 1, 0.5),
        ("2025-03", 0, 1, 1, 1.0),
    )


def test_fill_event_gaps(run):
    gaps = [
        report(1, JAN, None, -5.0, region=""),
        report(1, FEB, 9, None, region=None),
        report(1, MAR, None, None),
    ]
    assert_rows_equal(
        run("fill_event_gaps", *gaps, report(2, APR, None)),
        (1, 1, JAN, 1, "", -5.0, None, 0),
        (2, 1, FEB, 1, "", -5.0, 9, 2),
        (3, 1, MAR, 1, "NORTH", -5.0, 9, 2),
        (4, 2, APR, 1, "NORTH", 100.0, None, 0),
    )


def test_loan_history_conflicts(run):
    region_changes = [
        report(1, JAN),
        report(1, FEB, region="north", term_months=None),
        report(1, MAR, region=None),
    ]
    assert_rows_equal(
        run("loan_history_conflicts", *region_changes, report(1, APR)),
        (1, "region", 2, 2, FEB, APR),
    )


def test_portfolio_aging(run):
    loans = [
        report(1, JAN, 99),
        report(1, FEB),
        report(2, APR),
        report(2, None, 60, 300.0),
        report(3, JAN, 5, 0.0),
    ]
    assert_rows_equal(
        run("portfolio_aging", *loans, report(4, JAN, -1, region="WEST")),
        ("COAST", "LOW", "current", 1, 100.0, 0.25),
        ("COAST", "LOW", "31_60", 1, 300.0, 0.75),
        (None, None, "unknown", 1, 100.0, 1.0),
    )


def test_customer_exposure(run):
    with_customer_id = [
        report(1, JAN, 31, 10.0),
        report(2, JAN, 30),
        report(5, JAN, None, customer_id=2),
    ]
    without_customer_id = [
        report(3, JAN, 40, customer_id=None),
        report(4, JAN, customer_id=None),
    ]
    assert_rows_equal(
        run("customer_exposure", *with_customer_id, *without_customer_id),
        (1, 2, 1, 110.0, 10.0, 100.0, 31),
        (None, 2, 1, 200.0, 100.0, 0.0, 40),
        (2, 1, 0, 100.0, 0.0, 0.0, None),
    )


def test_top_loans_at_risk(run):
    tied = [report(loan_id, JAN, 31) for loan_id in range(1, 23)]
    result = run(
        "top_loans_at_risk",
        *tied,
        report(30, JAN, 99, 101.0),
        report(31, JAN, 30, 999.0),
        report(1, FEB),
    )
    assert_rows_equal(
        result,
        (1, 30),
        *((rank, rank) for rank in range(2, 21)),
        columns=("position", "loan_id"),
    )


def test_cohort_rollup(run):
    result = run(
        "cohort_rollup",
        report(1, JAN, 40),
        report(1, None, None, 50.0),
        report(2, JAN, 2, region="SOUTH"),
    )
    assert_rows_equal(
        result.where("grain IN ('total', 'cohort_month', 'risk_segment')"),
        ("total", None, None, None, 2, 250.0, 100.0, 21.0, 1 / 3),
        ("cohort_month", "2025-01", None, None, 2, 200.0, 100.0, 21.0, 0.5),
        ("cohort_month", "NaT", None, None, 1, 50.0, 0.0, None, 0.0),
        ("risk_segment", None, None, "LOW", 1, 150.0, 100.0, 40.0, 0.5),
        ("risk_segment", None, None, "HIGH", 1, 100.0, 0.0, 2.0, 0.0),
    )


def test_validated_cohort_metrics(spark, run):
    invalidated_by_update = [
        report(1, JAN),
        report(1, JAN, -1, event_id=1, **LATER_RUN_LINEAGE),
    ]
    other_events = [
        report(2, JAN, 40),
        report(3, JAN, None, None),
        report(4, JAN, interest_rate=12.0),
    ]
    lookup_df = create_bronze_df(
        spark, REGION_COLUMNS, NORTH, ("NORTH", "BAY", "LOW", LATER_RUN)
    )
    result = run(
        "validated_cohort_metrics",
        *invalidated_by_update,
        *other_events,
        region_reference=lookup_df,
    )
    assert_rows_equal(result, ("2025-01", "BAY", "LOW", 2, 100.0, 100.0, 40.0, 0.5))


def test_risk_trend(run):
    result = run(
        "risk_trend",
        report(1, JAN.replace(year=2024), 31, 30.0),
        report(1, JAN, 31, 60.0),
        report(2, JAN),
    )
    assert result.count() == 13
    assert_rows_equal(
        result.where("cohort_month IN ('2024-01', '2024-02', '2024-03', '2025-01')"),
        ("COAST", "2024-01", 30.0, None, None, 30.0),
        ("COAST", "2024-02", 0.0, 30.0, None, 15.0),
        ("COAST", "2024-03", 0.0, 0.0, None, 10.0),
        ("COAST", "2025-01", 60.0, 0.0, 30.0, 20.0),
    )


def test_point_in_time_cohorts(spark, run):
    versions_df = create_bronze_df(
        spark,
        REGION_COLUMNS,
        (" NORTH", "COAST ", "nan", FEB),
        ("NORTH", "BAY", "LOW", APR),
    )
    assert_rows_equal(
        run(
            "point_in_time_cohorts",
            *(report(1, ts, 31) for ts in (JAN, MAR, APR)),
            bronze_regions=versions_df,
        ),
        ("2025-01", None, None, 1, 1, 100.0, 100.0),
        ("2025-03", "COAST", None, 1, 1, 100.0, 100.0),
        ("2025-04", "BAY", "LOW", 1, 1, 100.0, 100.0),
    )


def test_population_stability(run):
    def psi_term(month_count, overall_count):
        p = (month_count + 0.5) / 6.5
        q = (overall_count + 0.5) / 8.5
        return (p - q) * log(p / q)

    result = run(
        "population_stability",
        report(1, JAN, 0, 1.0),
        report(1, FEB, 0, 2.0),
        report(1, MAR, 0, None),
    )
    assert_rows_equal(
        result.where("cohort_month = '2025-03' AND column_name != 'interest_rate'"),
        (
            "2025-03",
            "outstanding_balance",
            1,
            psi_term(1, 1) + 2 * psi_term(0, 1) + 8 * psi_term(0, 0),
        ),
        ("2025-03", "principal_amount", 1, psi_term(1, 3) + 10 * psi_term(0, 0)),
    )


def test_arrival_lag_profile(run):
    arrivals = [
        report(1, JAN.replace(hour=23), ingest_date=date(2025, 1, day))
        for day in (14, 16, 22, 23)
    ]
    assert_rows_equal(
        run("arrival_lag_profile", *arrivals, report(1, None)),
        ("2025-01", 4, 1, 1, 1, 8, 8, 8),
    )


def test_file_quality_scorecard(run):
    file_a = [
        report(None, JAN, -1),
        report(1, JAN, event_id=None),
        report(1, JAN, None, event_id=None),
    ]
    file_b = [
        report(1, JAN, event_id=1, interest_rate=1.5, **LATER_RUN_LINEAGE),
        report(1, JAN, event_id=None, **LATER_RUN_LINEAGE),
    ]
    assert_rows_equal(
        run("file_quality_scorecard", *file_a, *file_b),
        (RUN.date(), "a.csv", 3, 1, 0, 0, 1, 1, 33.33, 1, 0),
        (LATER_RUN.date(), "b.csv", 2, 0, 0, 1, 0, 1, 50.0, 0, 1),
    )


def test_duplicate_event_conflicts(run):
    versions = [
        {"event_id": 2},
        {"event_id": 2, "days_past_due": None, "region": "north"},
    ]
    assert_rows_equal(
        run(
            "duplicate_event_conflicts",
            {},
            {"event_id": 1} | LATER_RUN_LINEAGE,
            *versions,
            {},
            *[{"event_id": None}] * 2,
        ),
        (1, 2, 2, 1, "", RUN, LATER_RUN),
        (2, 2, 1, 2, "region,days_past_due", RUN, RUN),
    )


def test_dedup_across_files(run):
    duplicates = [
        LATER_RUN_LINEAGE,
        {"event_id": 1, "source_file": "z.csv"},
        {"event_id": 1, "days_past_due": None} | LATER_RUN_LINEAGE,
    ]
    result = run("dedup_across_files", *duplicates)
    assert_rows_equal(
        result,
        (0, "z.csv", 2),
        (None, "b.csv", 1),
        columns=("days_past_due", "source_file", "copies"),
    )


def test_region_join_audit(spark, run):
    lookup_df = create_bronze_df(
        spark, REGION_COLUMNS, NORTH, NORTH, SOUTH, (None, "COAST", "LOW")
    )
    regions = ("NORTH", None, " nouth", "WESTERN")
    assert_rows_equal(
        run(
            "region_join_audit",
            *({"region": region} for region in regions),
            region_reference=lookup_df,
        ),
        ("NORTH", 1, 100.0, 2, "multiplied", None),
        ("SOUTH", 0, 0.0, 1, "unused", None),
        (None, 1, 100.0, 1, "matched", None),
        (" nouth", 1, 100.0, 0, "unmatched", "NORTH"),
        ("WESTERN", 1, 100.0, 0, "unmatched", None),
    )


def test_normalize_headers(spark, run):
    files = [
        ("a.csv", JAN, "\N{BYTE ORDER MARK}Int. Rate,,x\r\n1"),
        ("b.csv", MAR, " int/rate,x,x"),
    ]
    files += [("c.CSV", APR, "x")]
    landing_df = table(
        spark,
        "file_name string, arrived_at timestamp_ntz, csv_text string",
        *files,
        ("d.csv", APR, ""),
    )
    assert_rows_equal(
        run("normalize_headers", landing_event_files=landing_df),
        ("Int. Rate", "int_rate", 1, JAN, JAN, 2),
        (" int/rate", "int_rate", 1, MAR, MAR, 2),
        ("x", "x", 2, JAN, MAR, 1),
    )


def test_cast_loss_audit(spark, run):
    rows = [("1,000", "1", "2025-1-2")] * 18 + [
        (" 30d", "x", "soon", LATER_RUN),
        ("30d", "y", None),
        ("nan", "z", ""),
    ]
    assert_rows_equal(
        run(
            "cast_loss_audit",
            bronze_events=create_bronze_df(spark, ("days", "code", "due"), *rows),
        ),
        ("days", "30d", 2, 1, RUN.date(), LATER_RUN.date()),
        ("due", "soon", 1, 1, LATER_RUN.date(), LATER_RUN.date()),
    )


def test_cleaning_row_audit(spark, run):
    bronze_df = create_bronze_df(
        spark,
        ("a", "b"),
        ("1000", "x"),
        ("1,000", " x"),
        (" nan", None),
        ("1000", "x", LATER_RUN),
    )
    assert_rows_equal(
        run(
            "cleaning_row_audit",
            bronze_events=bronze_df,
            bronze_regions=create_bronze_df(spark, REGION_COLUMNS, NORTH, NORTH),
        ),
        ("bronze_events", RUN.date(), 1, 3, 1, 1, 1),
        ("bronze_events", LATER_RUN.date(), 1, 1, 0, 0, 1),
        ("bronze_regions", RUN.date(), 1, 2, 0, 1, 1),
    )


def test_layer_reconciliation(spark, run):
    def make_row(event_time, region, balance):
        return "1", "1", "1", event_time, region, "1", "1", balance, "0.1", "0", "12"

    rows = [
        make_row("2025-01-02", "NORTH", "1,000"),
        make_row("1/2/2025", "NORTH ", "1000"),
        make_row("2025-01-03", "WEST", "-5"),
    ]
    bronze_df = create_bronze_df(spark, EVENT_COLUMNS, *rows, ("",) * 11)
    lookup_df = create_bronze_df(spark, REGION_COLUMNS, *[NORTH] * 3)
    assert_rows_equal(
        run(
            "layer_reconciliation", bronze_events=bronze_df, region_reference=lookup_df
        ),
        ("2025-01", 3, 2, 4, 1995.0, 995.0, 2995.0),
        ("NaT", 1, 0, 0, 0.0, 0.0, 0.0),
    )


def test_approx_hot_keys(run):
    rows = [{"loan_id": max(i, 3), "customer_id": None} for i in range(400)]
    assert_rows_equal(
        run("approx_hot_keys", *rows),
        ("loan_id", "3", 400, 4),
        ("region", "NORTH", 400, 400),
    )


def test_lifetime_default_probability(run):
    defaulting_loan = [report(1, JAN), report(1, FEB, 5), report(1, MAR, 35, 0.0)]
    result = run(
        "lifetime_default_probability",
        *defaulting_loan,
        report(2, JAN),
        report(2, FEB),
        report(2, APR, 99),
    )
    assert_rows_equal(
        result.where("horizon IN (1, 3)"),
        ("NORTH", "current", 1, 0.0),
        ("NORTH", "current", 3, 0.75),
        ("NORTH", "late", 1, 1.0),
        ("NORTH", "late", 3, 1.0),
    )


def test_raw_csv_split(spark, run):
    first_csv = "Loan ID\r\n" + "".join(f"{loan_id}\n" for loan_id in range(499, 0, -1))
    files = [("z.csv", JAN, first_csv), ("b.csv", FEB, "loan_id\nlast")]
    files += [("_a.csv", FEB, 'x,loan_id\n1,"a,\r\n"\n2,b\r\r\n')]
    landing_df = table(
        spark, "file_name string, arrived_at timestamp_ntz, csv_text string", *files
    )
    result = run("raw_csv_split", landing_event_files=landing_df)
    first_file_rows = ((0, position, str(499 - position)) for position in range(499))
    remaining_rows = [(0, 499, "a,\r\n"), (1, 0, "b\r"), (1, 1, "last")]
    assert_rows_equal(
        result,
        *first_file_rows,
        *remaining_rows,
        columns=("batch_id", "position", "loan_id"),
    )


def test_layer_by_layer_run(spark, run):
    schema = "file_name string, arrived_at timestamp_ntz, csv_text string"
    header = "event_id,loan_id,days_past_due\n"
    first_csv = f"{header}1,1,-1\n1,1,-1\n,,\n2,,0\n"
    event_files_df = table(
        spark, schema, ("a.csv", JAN, first_csv), ("b.csv", JAN, f"{header}1,1,0")
    )
    region_files_df = table(
        spark, schema, ("r.csv", JAN, "region\nNORTH\n NORTH\nSOUTH")
    )
    metrics_df = run(
        "layer_by_layer_run",
        landing_event_files=event_files_df,
        landing_region_files=region_files_df,
    )
    assert dict(metrics_df.select("metric", "value").collect()) == {
        **{
            "micro_batches": 1,
            "source_files": 2,
            "bronze_rows": 5,
            "silver_rows": 3,
            "quarantine_rows": 0,
        },
        **{
            "gold_rows": 2,
            "cohort_rows": 1,
            "bronze_region_rows": 3,
            "silver_region_rows": 2,
        },
        **{
            "duplicate_rows": 1,
            "invalid_dpd": 1,
            "invalid_balance": 0,
            "invalid_interest": 0,
        },
        **{"loan_id": 33.33, "customer_id": 100, "event_time": 100},
    }


def test_realized_loan_losses(spark, lake):
    entries = [
        (1, 1, FEB, "WRITE_OFF", 80.0),
        (2, 1, APR, "WRITE_OFF", 20.0),
        (3, 1, JAN, "RECOVERY", 25.0),
    ]
    entries += [
        (4, 2, JAN, "WRITE_OFF", -5.0),
        (5, 3, JAN, "RECOVERY", 1.0),
        (6, 4, JAN, "WRITE_OFF", 9.0),
    ]
    invalid_entries = [
        (6, 4, JAN, "write_off", 9.0, LATER_RUN),
        (None, 1, JAN, "RECOVERY", 1.0, RUN),
    ]
    ledger_df = table(
        spark,
        LEDGER_SCHEMA,
        *((*entry, RUN) for entry in entries * 2),
        *invalid_entries,
    )
    history_df = events(
        spark,
        report(1, JAN),
        report(1, FEB, region="SOUTH"),
        report(1, MAR),
        report(2, FEB),
    )

    for _ in range(2):
        mart_df = build_loss_mart(
            lake,
            ledger_df,
            history_df,
            create_bronze_df(spark, REGION_COLUMNS, NORTH, SOUTH, (None, "X", "X")),
        )

    assert_rows_equal(
        mart_df,
        (1, FEB, "HILLS", "HIGH", 100.0, 25.0, 75.0, 0.75),
        (2, JAN, None, None, -5.0, 0.0, -5.0, None),
    )
    assert_rows_equal(read_table(spark, lake.quarantine(LEDGER)), *invalid_entries)


def test_recovery_projection(spark, run):
    entries = [
        (1, JAN, "WRITE_OFF", 100.0),
        (1, FEB, "RECOVERY", 10.0),
        (1, MAR, "RECOVERY", 20.0),
    ]
    entries += [(2, MAR, "WRITE_OFF", 50.0), (2, JAN, "RECOVERY", 5.0)]
    ledger_df = table(
        spark,
        LEDGER_SCHEMA,
        *((entry_id, *entry, RUN) for entry_id, entry in enumerate(entries)),
    )
    assert_rows_equal(
        run("recovery_projection", loss_ledger=ledger_df),
        ("2025-01", 0, False, 100.0, 0.0, 0.0),
        ("2025-01", 1, False, 100.0, 10.0, 0.1),
        ("2025-01", 2, False, 100.0, 30.0, 0.3),
        ("2025-03", 0, False, 50.0, 5.0, 0.1),
        ("2025-03", 1, True, 50.0, 5.0, 0.1),
        ("2025-03", 2, True, 50.0, 15.0, 0.3),
    )

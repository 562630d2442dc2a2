"""Streaming tests for out-of-order events and failure recovery. The malformed input files are synthetic."""

import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from loanstrata import Lake
from loanstrata.operators.events import along_timeline
from loanstrata.operators.running import MIN, after
from loanstrata.plans.bronze import ingest, read_bronze
from loanstrata.plans.incremental import read_state_overview
from loanstrata.schema import COHORT_MART, EVENTS, REGIONS, STATE_MART
from loanstrata.session import preferred_settings
from loanstrata.sources.keyed import revision
from loanstrata.sources.tables import read_table
from loanstrata.statements import load_statement
from loanstrata.streaming.aggregates import (
    QUALITY_MONITOR,
    SLIDING_RISK,
    follow_cohort_metrics,
    follow_quality,
    follow_sliding_risk,
    stream_sliding_risk,
)
from loanstrata.streaming.alerts import (
    DEFAULT_ALERTS,
    SILENT_LOANS,
    alert_table,
    follow_default_alerts,
    follow_silences,
)
from loanstrata.streaming.layers import (
    start_all_layer_streams,
    follow_bronze_events,
    follow_current_state,
    start_bronze_stream,
    stream_ingest,
)
from loanstrata.streaming.runner import accumulate, await_query, read_table_stream
from loanstrata.streaming.timeline import append_to_timeline
from tests.builders import (
    to_multiset,
    events,
    write_landing_files,
    physical_plan,
    count_rows_in_files,
    list_parquet_files,
    table,
)
from tests.compare import assert_same_table, run_sql
from tests.faults import drop_last_commit

# Stream name -> (start function, whether it takes the regions lookup, output layer, output table name).
_STREAM_CASES = {
    "stream_silver_clean": (follow_bronze_events, False, Lake.silver, EVENTS),
    "stream_cohort_metrics": (follow_cohort_metrics, True, Lake.mart, COHORT_MART),
    "stream_current_state": (follow_current_state, True, Lake.mart, STATE_MART),
    "stream_quality_monitor": (follow_quality, False, Lake.report, QUALITY_MONITOR),
    "stream_sliding_risk": (follow_sliding_risk, True, Lake.mart, SLIDING_RISK),
    "stream_default_alerts": (follow_default_alerts, False, Lake.mart, DEFAULT_ALERTS),
    "stream_silent_loans": (follow_silences, False, Lake.mart, SILENT_LOANS),
}


def ingest_and_run_stream(lake, df, start_stream, *args) -> None:
    """Append ``df`` to the source directory, start the stream and wait for it to process all available data."""
    source_dir = f"{lake.root}/inbox"
    df.write.parquet(source_dir, mode="append")
    await_query(
        start_stream(lake, read_table_stream(df.sparkSession, source_dir), *args)
    )


def delete_last_checkpoint_commits(lake) -> None:
    for checkpoint in Path(lake.checkpoint("")).iterdir():
        drop_last_commit(str(checkpoint))


def test_stream_joins_lookup_too_large_to_broadcast(spark, tangled, monkeypatch):
    monkeypatch.setattr("loanstrata.operators.lookup.fits_broadcast", lambda _: False)
    assert_same_table(
        stream_sliding_risk(spark, tangled),
        run_sql(load_statement("stream_sliding_risk"), tangled),
    )


def test_late_events_retract_and_update_alerts(spark, lake):
    def ingest_and_read_alerts(*rows: tuple[int, int]) -> Counter:
        overrides = (
            {"event_time": datetime(2025, month, 1), "days_past_due": days}
            for month, days in rows
        )
        ingest_and_run_stream(
            lake,
            events(spark, *overrides).withColumn("event_id", lit(next(ids))),
            follow_default_alerts,
        )
        return to_multiset(
            alert_table(spark, lake).read().select(F.month("event_time"), "alert")
        )

    ids = iter(range(3))
    assert ingest_and_read_alerts((3, 40), (5, 0)) == Counter(
        [(3, "entered"), (5, "cured")]
    )
    assert ingest_and_read_alerts((2, 35)) == Counter([(2, "entered"), (5, "cured")])
    assert ingest_and_read_alerts((2, 0), (3, 0)) == Counter()


def reports(spark, *rows: tuple):
    """Build a DataFrame of 2025 events from ``(loan_id, month, days_past_due)`` tuples."""
    overrides = (
        {
            "loan_id": loan_id,
            "event_time": month and datetime(2025, month, 1),
            "days_past_due": days,
        }
        for loan_id, month, days in rows
    )
    return events(spark, *overrides)


def read_active_alerts(spark, lake) -> Counter:
    return to_multiset(
        alert_table(spark, lake)
        .read()
        .select("loan_id", F.month("event_time"), "alert")
    )


@pytest.fixture
def ordered_points(monkeypatch) -> list[Counter]:
    """Record how many rows per loan each micro-batch passes to ``along_timeline`` for sorting."""
    batch_counts = []

    def spy_along_timeline(df, **kwargs):
        batch_counts.append(Counter(row.loan_id for row in df.collect()))
        return along_timeline(df, **kwargs)

    monkeypatch.setattr(
        "loanstrata.streaming.alerts.along_timeline", spy_along_timeline
    )
    return batch_counts


@pytest.mark.parametrize("loans_are_few", [True, False])
def test_reprocesses_only_events_that_can_change_alerts(
    spark, lake, monkeypatch, ordered_points, loans_are_few
):
    for module in ("streaming.timeline", "operators.lookup"):
        monkeypatch.setattr(
            f"loanstrata.{module}.fits_broadcast", lambda _: loans_are_few
        )
    performing, cured, redefaulting, curing, corrected = range(5)
    invalid = [
        (None, 2, 40),
        (performing, None, 40),
        (performing, 2, None),
        (performing, 3, -1),
    ]
    episodes = [
        (loan, *event)
        for loan in (cured, redefaulting, corrected)
        for event in ((1, 0), (2, 40), (4, 0))
    ]
    ingest_and_run_stream(
        lake,
        reports(spark, (performing, 1, 30), (curing, 2, 31), *episodes, *invalid),
        follow_default_alerts,
    )
    in_order = [(loan, 5, 0) for loan in (performing, cured, redefaulting, curing)]
    second_batch_df = reports(
        spark, *in_order, (redefaulting, 6, 40), (corrected, 3, 0), *invalid
    )
    ingest_and_run_stream(
        lake, second_batch_df.union(second_batch_df), follow_default_alerts
    )

    defaults = [
        (cured, 2),
        (redefaulting, 2),
        (redefaulting, 6),
        (curing, 2),
        (corrected, 2),
    ]
    cures = [(cured, 4), (redefaulting, 4), (curing, 5), (corrected, 3)]
    expected = [(*loan_month, "entered") for loan_month in defaults] + [
        (*loan_month, "cured") for loan_month in cures
    ]
    assert read_active_alerts(spark, lake) == Counter(expected)
    assert ordered_points == [
        {cured: 2, redefaulting: 2, curing: 1, corrected: 2},
        {redefaulting: 1, curing: 1, corrected: 2},
    ]


def test_replay_emits_alerts_missing_from_partially_written_batch(
    spark, lake, monkeypatch
):
    def retract_only(version, rows, removed):
        return revision(version, rows.limit(0), removed)

    ingest_and_run_stream(
        lake, reports(spark, (1, 2, 40), (1, 3, 70)), follow_default_alerts
    )
    with monkeypatch.context() as patch:
        patch.setattr("loanstrata.streaming.alerts.revision", retract_only)
        correction_df = reports(spark, (1, 2, 0)).withColumn(
            "event_id", col("event_id") + 2
        )
        ingest_and_run_stream(lake, correction_df, follow_default_alerts)
    assert read_active_alerts(spark, lake) == Counter()

    delete_last_checkpoint_commits(lake)
    await_query(
        follow_default_alerts(lake, read_table_stream(spark, f"{lake.root}/inbox"))
    )
    assert read_active_alerts(spark, lake) == Counter([(1, 3, "entered")])


def test_reporting_gap_opens_on_inactivity_and_closes_on_next_event(spark, lake):
    def ingest_and_read_gaps(loan_id: int, month: int) -> Counter:
        ingest_and_run_stream(
            lake,
            events(spark, {"loan_id": loan_id, "event_time": datetime(2025, month, 1)}),
            follow_silences,
        )
        gaps_df = read_table(spark, lake.mart(SILENT_LOANS))
        return to_multiset(
            gaps_df.select("loan_id", F.month("last_seen"), F.month("resumed_at"))
        )

    assert ingest_and_read_gaps(loan_id=1, month=1) == Counter()
    assert ingest_and_read_gaps(loan_id=2, month=3) == Counter([(1, 1, None)])
    assert ingest_and_read_gaps(loan_id=1, month=3) == Counter([(1, 1, 3)])
    assert ingest_and_read_gaps(loan_id=1, month=2) == Counter()


def test_max_event_time_is_tracked_without_scanning_timeline(spark, lake, monkeypatch):
    def spy_accumulate(latest_df, *args):
        scanned_files.extend(latest_df.inputFiles())
        return accumulate(latest_df, *args)

    scanned_files = []
    monkeypatch.setattr("loanstrata.streaming.alerts.accumulate", spy_accumulate)
    ingest_and_run_stream(lake, events(spark, {}), follow_silences)
    assert scanned_files and not [
        file for file in scanned_files if "/timeline/" in file
    ]


def test_high_volume_loan_is_aggregated_by_period_before_sorting(
    spark, lake, ordered_points
):
    hourly_events = (
        {"event_time": datetime(2025, 1, 1) + timedelta(hours=hour)}
        for hour in range(24 * 90)
    )
    ingest_and_run_stream(
        lake,
        events(spark, *hourly_events, {"event_time": datetime(2025, 9, 1)}),
        follow_silences,
    )
    expected_gap = (1, datetime(2025, 3, 31, 23), datetime(2025, 9, 1), 100.0)
    assert to_multiset(read_table(spark, lake.mart(SILENT_LOANS))) == Counter(
        [expected_gap]
    )
    assert ordered_points[0].total() <= 4


def test_timeline_without_high_volume_loans_is_scanned_once(spark, lake):
    events(
        spark, *({"event_time": datetime(year, 1, 1)} for year in range(1980, 2025))
    ).write.parquet(lake.root)
    next_time = after(MIN, col("event_time"))
    timeline_df = spark.read.parquet(lake.root)
    actual_df = along_timeline(timeline_df, has_large_loans=False, next_time=next_time)
    assert physical_plan(actual_df).count("FileScan") == 1
    assert to_multiset(actual_df) == to_multiset(
        along_timeline(timeline_df, next_time=next_time)
    )


@pytest.mark.parametrize("limit", [0, 1, 45])
def test_reporting_gap_threshold_is_exact_for_any_start_date(spark, lake, limit):
    rows, expected = [], []
    for loan_id in range(46):
        start = datetime(2025, 2, 1) + timedelta(days=loan_id)
        on_time = start + timedelta(days=limit)
        overdue = on_time + timedelta(days=limit, microseconds=1)
        balances = [
            (start, 1.0),
            (on_time, None),
            (on_time, 7.0),
            (on_time, 7.0),
            (on_time, 3.0),
            (overdue, None),
        ]
        rows += [(loan_id, *event) for event in balances] + [
            (loan_id, None, 9.0),
            (None, start, 9.0),
        ]
        expected.append((loan_id, on_time, overdue, 7.0))
    overrides = [
        dict(zip(("loan_id", "event_time", "outstanding_balance"), row, strict=True))
        for row in rows
    ]
    for batch in (overrides[1::2], overrides[::2]):
        ingest_and_run_stream(lake, events(spark, *batch), follow_silences, limit)
    assert to_multiset(read_table(spark, lake.mart(SILENT_LOANS))) == Counter(expected)


def build_loan_history(spark, num_loans: int):
    """Build twelve events per loan, two months apart, alternating between performing and in default."""
    base_df = events(spark, {}).drop("loan_id", "event_time", "days_past_due")
    return (
        base_df.selectExpr("*", f"explode(sequence(1L, {num_loans})) AS loan_id")
        .selectExpr(
            "*",
            "explode(sequence(TIMESTAMP_NTZ '2024-01-01', TIMESTAMP_NTZ '2025-11-01', INTERVAL 2 MONTHS)) AS event_time",
        )
        .withColumn("days_past_due", expr("bigint(month(event_time) % 4 * 20)"))
    )


@pytest.mark.parametrize(
    ("follow", "mart"),
    [(follow_default_alerts, DEFAULT_ALERTS), (follow_silences, SILENT_LOANS)],
)
def test_late_event_appends_few_rows_without_rewriting_files(spark, lake, follow, mart):
    history_df = build_loan_history(spark, 300)
    ingest_and_run_stream(lake, history_df, follow)
    old_files = list_parquet_files(lake.root)

    ingest_and_run_stream(
        lake,
        events(spark, {"loan_id": 7, "event_time": datetime(2024, 2, 1)}).select(
            *history_df.columns
        ),
        follow,
    )

    assert (
        old_files < list_parquet_files(lake.root)
        and count_rows_in_files(lake.root, list_parquet_files(lake.root) - old_files)
        < 40
    )
    assert read_table(spark, lake.mart(mart)).count() > 3_000


def test_late_event_does_not_scan_history_of_other_loans(spark, lake):
    def count_scanned_rows(df) -> int:
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        return sum(
            leaves.apply(i).metrics().apply("numOutputRows").value()
            for i in range(leaves.size())
        )

    history_df = build_loan_history(spark, 10_000).select("loan_id", "event_time")
    in_order_df = spark.range(1, 1_001).selectExpr(
        "id AS loan_id", "TIMESTAMP_NTZ '2025-12-01' AS event_time"
    )
    late_df = table(
        spark, "loan_id bigint, event_time timestamp_ntz", (5_000, datetime(2024, 2, 1))
    )
    with preferred_settings(
        spark,
        {"parquet.page.row.count.limit": "100", "spark.sql.adaptive.enabled": "false"},
    ):
        append_to_timeline(history_df, 0, lake.root)
        tails = append_to_timeline(in_order_df.union(late_df), 1, lake.root)
        assert tails.events.count() == 1_000 + 12
        assert count_scanned_rows(tails.events) < 0.05 * history_df.count()


def test_timeline_is_compacted(spark, lake, monkeypatch):
    monkeypatch.setattr("loanstrata.streaming.timeline.SPARE_FILES", 2)
    for batch_id in range(4):
        tails = append_to_timeline(
            events(spark, {"event_id": batch_id}), batch_id, lake.root
        )
    assert len(list_parquet_files(lake.root)) == 1 and tails.events.count() == 4


@pytest.mark.parametrize("follow", [follow_default_alerts, follow_silences])
def test_batches_without_valid_events_do_not_affect_output(spark, lake, follow):
    later_event = {"event_time": datetime(2025, 6, 1)}
    for overrides in (
        {"loan_id": None},
        {"days_past_due": 40},
        {"event_time": None},
        later_event,
    ):
        ingest_and_run_stream(lake, events(spark, overrides), follow)
    expected = {
        follow_default_alerts: (DEFAULT_ALERTS, 2),
        follow_silences: (SILENT_LOANS, 1),
    }[follow]
    assert read_table(spark, lake.mart(expected[0])).count() == expected[1]


def test_running_stream_ingests_underscore_prefixed_files(spark, lake, monkeypatch):
    monkeypatch.setattr("loanstrata.streaming.arrivals.HIDDEN_NAME_POLL_SECONDS", 1)
    write_landing_files(lake, "feed", {"a.csv": "x\n1\n"})
    query = start_bronze_stream(spark, lake, "feed", "FACT", ["x"], interval="1 second")
    try:
        query.processAllAvailable()
        write_landing_files(lake, "feed", {"b.tmp": "x\n2\n"})
        os.rename(f"{lake.landing('feed')}/b.tmp", f"{lake.landing('feed')}/_b.csv")
        for _ in range(60):
            if (
                query.awaitTermination(1)
                or read_bronze(spark, lake, "feed").count() > 1
            ):
                break
    finally:
        query.stop()
    assert to_multiset(read_bronze(spark, lake, "feed"), "source_file") == Counter(
        [("a.csv",), ("_b.csv",)]
    )


def test_streaming_ingest_matches_batch_except_for_ingest_time(spark, tangled):
    start_time = datetime.now(UTC).replace(tzinfo=None) - timedelta(seconds=1)
    streamed_df = stream_ingest(spark, tangled)
    time_columns = ["ingest_timestamp", "ingest_date"]
    assert_same_table(
        streamed_df.drop(*time_columns),
        run_sql(load_statement("bronze_ingest_events"), tangled).drop_columns(
            time_columns
        ),
    )

    ingest_times = set(to_multiset(streamed_df, "source_file", *time_columns))
    assert len(ingest_times) == len({file for file, *_ in ingest_times})
    assert len({ts for _, ts, _ in ingest_times}) > 1
    assert all(
        start_time <= ts < start_time + timedelta(hours=1) and ts.date() == day
        for _, ts, day in ingest_times
    )


def test_each_file_is_ingested_once_and_new_columns_are_kept(spark, lake):
    def ingest_and_read_bronze() -> Counter:
        await_query(start_bronze_stream(spark, lake, "feed", "FACT", ["x"]))
        return to_multiset(
            read_bronze(spark, lake, "feed"), "source_file", "x", "other_fields"
        )

    write_landing_files(lake, "feed", {"a.csv": "x\n1\n"})
    assert ingest_and_read_bronze() == Counter([("a.csv", "1", None)])
    delete_last_checkpoint_commits(lake)
    write_landing_files(lake, "feed", {"old.csv": "New Field,X,unused\nhello,2,\n"})
    os.utime(f"{lake.landing('feed')}/old.csv", (10**9, 10**9))
    for _ in range(2):
        assert ingest_and_read_bronze() == Counter(
            [("a.csv", "1", None), ("old.csv", "2", '{"new_field":"hello"}')]
        )


def test_cluster_ingest_does_not_launch_one_task_per_file(spark, lake, monkeypatch):
    monkeypatch.setattr("loanstrata.session.is_local", lambda _: False)
    write_landing_files(lake, "feed", {f"{i}.csv": f"x\n{i}\n" for i in range(300)})

    query = start_bronze_stream(
        spark.newSession(), lake, "feed", "FACT", ["x"], files_per_batch=150
    )
    await_query(query)

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    assert (
        0
        < sum(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        < 100
    )
    assert to_multiset(read_bronze(spark, lake, "feed"), "x") == Counter(
        (str(i),) for i in range(300)
    )


def test_batch_and_stream_cannot_share_bronze_table(spark, lake):
    for source in ("batch", "stream"):
        write_landing_files(lake, source, {"a.csv": "x\n1\n"})
    ingest(spark, lake, "batch", "FACT")
    await_query(start_bronze_stream(spark, lake, "stream", "FACT", ["x"]))
    with pytest.raises(FileExistsError):
        start_bronze_stream(spark, lake, "batch", "FACT", ["x"])
    with pytest.raises(FileExistsError):
        ingest(spark, lake, "stream", "FACT")


def test_all_layers_resume_from_checkpoint_and_process_new_files(spark, lake):
    header = "loan_id,event_time,region,days_past_due\n"
    write_landing_files(
        lake, REGIONS, {"r.csv": "region,macro_region,risk_segment\nNORTH,COAST,LOW\n"}
    )
    write_landing_files(lake, EVENTS, {"a.csv": f"{header}1,2025-02-01,NORTH,0\n"})
    start_all_layer_streams(spark, lake)
    delete_last_checkpoint_commits(lake)

    queries = start_all_layer_streams(spark, lake, interval="1 second")
    try:
        write_landing_files(
            lake,
            EVENTS,
            {
                ".b": f"{header}1,2025-02-01, NORTH,00\n1,2025-03-01,NORTH,31\n2,2025-01-01,,0\n"
            },
        )
        os.rename(f"{lake.landing(EVENTS)}/.b", f"{lake.landing(EVENTS)}/b.csv")
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    assert read_bronze(spark, lake, EVENTS).count() == 4
    assert read_table(spark, lake.silver(EVENTS)).count() == 3
    state = to_multiset(
        read_state_overview(spark, lake), "loan_id", "macro_region", "is_in_default"
    )
    assert state == Counter([(1, "COAST", True), (2, None, False)])

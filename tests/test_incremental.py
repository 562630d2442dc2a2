"""Tests for incremental updates: affected rows and files, idempotency and crash recovery."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from loanstrata.operators.events import get_latest_versions
from loanstrata.plans.gold import MARTS, build_marts, cohort_metrics, read_events
from loanstrata.plans.incremental import (
    event_table,
    merge_events,
    refresh_cohort_months,
    read_state_overview,
    update_current_state,
)
from loanstrata.quality.quarantine import quarantine_events, replay_quarantine
from loanstrata.schema import COHORT_MART, EVENTS, REGIONS, STATE_MART
from loanstrata.sources.extract import Extract
from loanstrata.sources.keyed import KeyedTable, fold, revision
from loanstrata.sources.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    get_checkpoint_dir,
)
from loanstrata.sources.staging import IncompleteRewriteError
from loanstrata.sources.tables import read_table, replace_table
from tests.builders import (
    to_multiset,
    events,
    regions,
    count_rows_in_files,
    list_parquet_files,
    table,
)
from tests.compare import assert_same_table
from tests.faults import SimulatedCrash, stop_while_publishing

LATER_RUN_TIME = datetime(2025, 12, 8)


@pytest.fixture
def keyed(spark, lake):
    """Return a compacted 800-row keyed table whose initial load had a single row."""
    keyed_table = KeyedTable(spark, lake.silver("things"), ["id"])
    for row_count in (1, 800):
        keyed_table.upsert(spark.range(row_count).withColumn("version", lit(1)))
    fold(spark, keyed_table.path)
    return keyed_table


@pytest.mark.parametrize("changes_are_few", [True, False])
def test_upsert_of_scattered_keys_writes_only_incoming_rows(
    spark, keyed, changes_are_few, monkeypatch
):
    monkeypatch.setattr(
        "loanstrata.sources.changes.fits_broadcast", lambda _: changes_are_few
    )
    files_before = list_parquet_files(keyed.path)
    keyed.upsert(
        spark.range(0, 1_000, 50).selectExpr("id", "if(id = 0, 0, 2) AS version")
    )

    assert (
        files_before < list_parquet_files(keyed.path)
        and count_rows_in_files(
            keyed.path, list_parquet_files(keyed.path) - files_before
        )
        == 20
    )
    assert to_multiset(keyed.read(), "version") == {(1,): 785, (2,): 19}


def test_repeated_upserts_trigger_compaction(spark, keyed, monkeypatch):
    monkeypatch.setattr("loanstrata.sources.keyed._NEGLIGIBLE_COST", 0)
    for version in range(2, 10):
        keyed.upsert(table(spark, "id bigint, version int", (version, version)))
    assert len(list_parquet_files(keyed.path)) < 8 and not list_parquet_files(
        f"{keyed.path}.staging"
    )
    assert spark.read.parquet(keyed.path).where("version > 1").count() >= 4
    assert keyed.read().where("version > 1").count() == 8


def test_next_upsert_completes_interrupted_compaction(spark, keyed):
    keyed.upsert(table(spark, "id bigint, version int", (5, 2)))
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        fold(spark, keyed.path)
    assert spark.read.parquet(keyed.path).count() < 800
    with pytest.raises(IncompleteRewriteError):
        keyed.read()

    for version in (3, 4):
        keyed.upsert(table(spark, "id bigint, version int", (version, version)))
    assert to_multiset(keyed.read(), "version") == {
        (1,): 797,
        (2,): 1,
        (3,): 1,
        (4,): 1,
    }


def test_revision_deletes_and_replaces_rows(spark, keyed):
    deletes_df = spark.range(400).withColumn("version", lit(1))
    keyed.upsert(
        revision(0, table(spark, "id bigint, version int", (399, 0)), deletes_df)
    )
    for _ in range(2):
        assert to_multiset(keyed.read(), "version") == {(1,): 400, (0,): 1}
        fold(spark, keyed.path)
    assert spark.read.parquet(keyed.path).columns == ["id", "version"]


def test_upsert_supports_string_keys_null_keys_and_empty_initial_load(spark, lake):
    keyed_table = KeyedTable(spark, lake.silver("things"), ["id"])
    for rows in ([], [("a", 1), (None, 1)], [("b", 1), (None, 2), ("a", 0)]):
        keyed_table.upsert(table(spark, "id string, version int", *rows))
    assert to_multiset(keyed_table.read()) == Counter([("a", 1), ("b", 1), (None, 2)])


def test_upsert_rejects_key_type_change_before_writing(spark, keyed):
    files_before = list_parquet_files(keyed.path)
    with pytest.raises(TypeError, match="cannot change its type"):
        keyed.upsert(table(spark, "id double, version int", (1.0, 2)))
    assert list_parquet_files(keyed.path) == files_before


def test_schema_evolution_supports_type_changes_and_new_columns(spark, lake):
    first_df = events(spark, {}, {"loan_id": 2}, {"event_id": None})
    first_df = first_df.withColumn(
        "principal_amount", col("principal_amount").cast("bigint")
    )
    second_df = events(
        spark,
        {"event_id": 7, "principal_amount": 0.5},
        {"event_id": None, "principal_amount": 1.5},
    )
    second_df = second_df.withColumn("channel", lit("app"))
    for batch_df in (first_df, second_df, second_df):
        merge_events(lake, batch_df)
        update_current_state(lake, batch_df, regions(spark))
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        fold(spark, lake.silver(EVENTS))
    merge_events(lake, first_df)

    columns = ("event_id", "principal_amount", "channel")
    assert to_multiset(read_events(spark, lake), *columns) == Counter(
        [(1, 1000, None), (2, 1000, None), (7, 0.5, "app")]
    )
    assert to_multiset(read_table(spark, lake.rejects(EVENTS)), *columns) == Counter(
        [(None, 1000, None), (None, 1.5, "app")]
    )
    assert to_multiset(read_table(spark, lake.mart(STATE_MART)), *columns) == Counter(
        [(2, 1000, None), (7, 0.5, "app")]
    )


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_merge_events_is_order_independent_and_idempotent(spark, lake, order):
    correction = {
        "event_id": 1,
        "ingest_timestamp": LATER_RUN_TIME,
        "outstanding_balance": None,
    }
    batches = [events(spark, {}, {}), events(spark, correction, {"event_id": None}, {})]
    for index in order:
        merge_events(lake, batches[index])
    merged_df = event_table(spark, lake).read()
    assert to_multiset(merged_df, "event_id", "outstanding_balance") == Counter(
        [(1, None), (2, 100), (3, 100)]
    )
    assert to_multiset(read_table(spark, lake.rejects(EVENTS)), "event_id") == {
        (None,): 1
    }


def test_late_event_does_not_overwrite_newer_state(spark, lake):
    update_current_state(lake, events(spark, {}, {"loan_id": 2}), regions(spark))
    late_event = {
        "event_id": 8,
        "event_time": datetime(2024, 1, 1),
        "ingest_timestamp": LATER_RUN_TIME,
    }
    newer_event = {
        "event_id": 9,
        "loan_id": 2,
        "event_time": LATER_RUN_TIME,
        "days_past_due": 40,
    }
    update_current_state(
        lake, events(spark, late_event, newer_event, {"loan_id": None}), regions(spark)
    )
    state = to_multiset(
        read_state_overview(spark, lake), "loan_id", "event_id", "balance_at_risk"
    )
    assert state == Counter([(1, 1, 0), (2, 9, 100), (None, 3, 0)])


def test_cohort_refresh_rewrites_only_affected_partitions(spark, lake):
    mart_path = lake.mart(COHORT_MART)
    history_df = events(
        spark, *({"event_time": datetime(2025, month, 1)} for month in (1, 2, 3))
    )
    incoming_df = events(
        spark,
        {"loan_id": 2},
        {"event_time": datetime(2025, 3, 31)},
        {"event_time": None},
    )
    replace_table(cohort_metrics(history_df, regions(spark)), mart_path, "cohort_month")
    files_before = list_parquet_files(mart_path)
    for _ in range(2):
        assert refresh_cohort_months(
            lake, history_df.union(incoming_df), incoming_df, regions(spark)
        ) == ["2025-01", "2025-03", "NaT"]

    assert {
        Path(file).parent.name for file in files_before & list_parquet_files(mart_path)
    } == {"cohort_month=2025-02"}
    rebuilt_df = cohort_metrics(history_df.union(incoming_df), regions(spark))
    assert to_multiset(
        read_table(spark, mart_path), *rebuilt_df.columns
    ) == to_multiset(rebuilt_df)


def test_incremental_updates_after_batch_run_match_full_rebuild(spark, lake, tangled):
    extract = Extract(spark, tangled)
    history_df = extract.events()
    incoming_df = extract.incoming_events()
    regions_df = extract.regions()
    all_events_df = history_df.union(incoming_df)
    replace_table(history_df, lake.silver(EVENTS))
    replace_table(regions_df, lake.silver(REGIONS))
    build_marts(spark, lake)

    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        merge_events(lake, incoming_df)
    merge_events(lake, incoming_df)
    assert_same_table(
        read_events(spark, lake),
        get_latest_versions(all_events_df.where("event_id IS NOT NULL")),
    )
    assert_same_table(
        read_table(spark, lake.rejects(EVENTS)), all_events_df.where("event_id IS NULL")
    )

    update_current_state(lake, incoming_df, regions_df)
    refresh_cohort_months(lake, all_events_df, incoming_df, regions_df)
    for name, build_mart in MARTS.items():
        rebuilt_df = build_mart(all_events_df, regions_df)
        assert_same_table(
            read_table(spark, lake.mart(name)).select(*rebuilt_df.columns), rebuilt_df
        )


def test_valid_and_quarantined_rows_reconcile_with_input(spark, lake, tangled):
    silver_df = Extract(spark, tangled).events()
    replace_table(silver_df, lake.silver(EVENTS))
    for _ in range(2):
        quarantine_events(spark, lake)
    quarantined_df = read_table(spark, lake.quarantine(EVENTS)).drop("reasons")
    assert to_multiset(read_table(spark, lake.valid(EVENTS))) + to_multiset(
        quarantined_df
    ) == to_multiset(silver_df)


@pytest.mark.parametrize("silver_is_keyed", [False, True])
def test_quarantine_replay_is_idempotent_after_crash(spark, lake, silver_is_keyed):
    quarantined_events = [
        {"event_id": 1},
        {"event_id": 2},
        {"event_id": 2},
        {"days_past_due": -1},
        {"event_id": None},
    ]
    replace_table(events(spark, {}), lake.silver(EVENTS))
    if silver_is_keyed:
        merge_events(lake, events(spark))
    replace_table(events(spark, *quarantined_events), lake.quarantine(EVENTS))
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        replay_quarantine(spark, lake)
    for _ in range(2):
        replay_quarantine(spark, lake)
    assert to_multiset(read_table(spark, lake.silver(EVENTS)), "event_id") == Counter(
        [(1,), (2,)]
    )
    assert to_multiset(
        read_table(spark, lake.quarantine(EVENTS)), "event_id"
    ) == Counter([(4,), (None,)])


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    assert get_checkpoint_dir(spark).removeprefix("file:") in scratch_path(spark, "any")
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file, *_ = materialize(spark.range(3)).inputFiles()
    assert not Path(scoped_file.removeprefix("file://")).exists()
    assert unscoped_df.count() == 3

"""Tests for Bronze ingestion, export, schema drift and compaction. Malformed files are synthetic test data."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, sha1, spark_partition_id, when

from loanstrata.operators.cleaning import parse_columns
from loanstrata.plans.bronze import ingest, read_bronze
from loanstrata.plans.compaction import compact, get_partition_file_stats
from loanstrata.plans.export import export_batches, raw_files, split_csv
from loanstrata.schema import EVENT_COLUMNS, EVENT_TYPES, LINEAGE_COLUMNS
from loanstrata.sources.extract import Extract
from loanstrata.sources.landing import read_landing
from loanstrata.sources.staging import IncompleteRewriteError
from loanstrata.streaming.layers import start_bronze_stream
from loanstrata.streaming.runner import await_query
from tests.builders import (
    to_multiset,
    write_landing_files,
    physical_plan,
    list_parquet_files,
    table,
)
from tests.faults import SimulatedCrash, stop_while_publishing

MONDAY = datetime(2025, 1, 6, 23, 59)
TUESDAY = datetime(2025, 1, 7, 6)


@pytest.mark.parametrize("piece_bytes", [1 << 20, 30, 1])
def test_read_landing_uses_per_file_headers(spark, lake, piece_bytes):
    special_filename = "b c+d é [1] 50%.csv"
    files = {
        "plain.csv": 'x,y\n1,"a ""b"",\nc"\n\n#2\n3,NA,surplus\n',
        special_filename: '\N{BYTE ORDER MARK} Y,"X"\r\n back\\,4\r\n',
        "clash.csv": "X,x,,source_file\n,5,6,7\n",
        "header.csv": "x,z",
        "empty.csv": "",
        "upper.CSV": "x\n9\n",
        "partial.csv.tmp": "x\n9\n",
    }
    write_landing_files(lake, "feed", files)
    write_landing_files(lake, "feed/year=2024", {"archived.csv": "x\n9\n"})
    landing_df = read_landing(spark, lake.landing("feed"), piece_bytes)
    assert to_multiset(
        landing_df, "source_file", "x", "y", "z", "unnamed_2", "raw_source_file"
    ) == Counter(
        [
            ("plain.csv", "1", 'a "b",\nc', None, None, None),
            ("plain.csv", "#2", None, None, None, None),
            ("plain.csv", "3", None, None, None, None),
            (special_filename, "4", " back\\", None, None, None),
            ("clash.csv", "5", None, None, "6", "7"),
        ]
    )
    assert "Exchange" not in physical_plan(landing_df).partition("MapInArrow")[0]


def test_large_file_with_mixed_line_endings_matches_across_batch_stream_and_export(
    spark, lake
):
    values = [
        (str(i), f'say "{"x" * 1_000}",\r\n\n' * (i % 3) or None) for i in range(36_000)
    ]
    quoted_rows = ((x, '"' + (y or "NA").replace('"', '""') + '"') for x, y in values)
    text = "x,y\r\n" + "".join(
        ",".join(row) + ("\r\n" if i % 10 else "\n")
        for i, row in enumerate(quoted_rows)
    )
    write_landing_files(lake, "feed", {"large.csv": text})

    await_query(start_bronze_stream(spark, lake, "feed", "FACT", ["x", "y"]))
    split_csv(
        raw_files(spark, lake.landing("feed")),
        lake.landing("split"),
        "feed",
        batch_size=30_000,
    )

    chunked_df = read_landing(spark, lake.landing("feed"), piece_bytes=1 << 20)
    assert len(to_multiset(chunked_df.select(spark_partition_id()))) > 8
    for df in (
        chunked_df,
        read_bronze(spark, lake, "feed"),
        read_landing(spark, lake.landing("split")),
    ):
        assert to_multiset(df, "x", "y") == Counter(values)


def test_rerun_overwrites_only_its_date_partition(spark, lake):
    write_landing_files(lake, "feed", {"a.csv": "x\n1\n"})
    ingest(spark, lake, "feed", "FACT", MONDAY)
    monday_files = list_parquet_files(lake.bronze("feed"))
    ingest(spark, lake, "feed", "FACT", TUESDAY.replace(hour=1))
    write_landing_files(lake, "feed", {"b.csv": "y\n2\n"})
    ingest(spark, lake, "feed", "FACT", TUESDAY)

    assert monday_files < list_parquet_files(lake.bronze("feed"))
    assert to_multiset(
        read_bronze(spark, lake, "feed"), "x", "y", *LINEAGE_COLUMNS
    ) == Counter(
        [
            ("1", None, MONDAY, MONDAY.date(), "feed", "FACT", "a.csv"),
            ("1", None, TUESDAY, TUESDAY.date(), "feed", "FACT", "a.csv"),
            (None, "2", TUESDAY, TUESDAY.date(), "feed", "FACT", "b.csv"),
        ]
    )


@pytest.mark.parametrize("last_text", ["x\n", ""])
def test_rerun_without_records_clears_its_date_partition(spark, lake, last_text):
    for text, run_time in (
        ("x\n1\n", MONDAY),
        ("x\n2\n", TUESDAY),
        (last_text, TUESDAY),
    ):
        write_landing_files(lake, "feed", {"a.csv": text})
        ingest(spark, lake, "feed", "FACT", run_time)
    assert to_multiset(read_bronze(spark, lake, "feed"), "x", "ingest_date") == Counter(
        [("1", MONDAY.date())]
    )


def test_ingests_any_csv_filename_and_ignores_other_files(spark, lake):
    filenames = [
        "_a.csv",
        ".b.csv",
        "c.csv",
        "_d=1.csv",
        "_metadata.csv",
        "e 10:30.csv",
    ]
    for source in ("batch", "stream"):
        write_landing_files(
            lake,
            source,
            dict.fromkeys([*filenames, "notes 10:30.txt", "_notes"], "x\n1\n"),
        )
    ingest(spark, lake, "batch", "FACT")
    for _ in range(2):
        await_query(start_bronze_stream(spark, lake, "stream", "FACT", ["x"]))
    for source in ("batch", "stream"):
        assert to_multiset(read_bronze(spark, lake, source), "source_file") == Counter(
            zip(filenames)
        )


def test_ingest_raises_on_missing_directory_and_writes_nothing_without_csv_files(
    spark, lake
):
    with pytest.raises(FileNotFoundError):
        ingest(spark, lake, "feed", "FACT")
    write_landing_files(lake, "feed", {"notes.txt": "x\n1\n"})
    assert not ingest(spark, lake, "feed", "FACT")
    assert not Path(lake.bronze("feed")).exists()


@pytest.mark.parametrize("has_folder", [False, True])
def test_read_bronze_without_files_raises_unless_optional(spark, lake, has_folder):
    if has_folder:
        Path(lake.bronze("feed")).mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        read_bronze(spark, lake, "feed")
    assert read_bronze(spark, lake, "feed", optional=True).isEmpty()


def test_read_bronze_handles_type_drift_across_and_within_partitions(spark, lake):
    files = [
        ("2025-01-06", "id bigint, days bigint", (2**62 + 1, 1)),
        ("2025-01-07", "days double, id string", (2.5, "A-7")),
        ("2025-01-07", "id int, term int", (3, 12)),
    ]
    for day, schema, row in files:
        table(spark, schema, row).write.parquet(
            f"{lake.bronze('feed')}/ingest_date={day}", mode="append"
        )
    assert to_multiset(
        read_bronze(spark, lake, "feed"), "id", "days", "term", "ingest_date"
    ) == Counter(
        [
            (str(2**62 + 1), 1.0, None, MONDAY.date()),
            ("A-7", 2.5, None, TUESDAY.date()),
            ("3", None, 12, TUESDAY.date()),
        ]
    )
    partition_df = read_bronze(spark, lake, "feed", TUESDAY.date())
    assert to_multiset(partition_df, "id", "days", "term") == Counter(
        [("A-7", 2.5, None), ("3", None, 12)]
    )


def test_single_partition_read_merges_file_schemas(spark, lake):
    for name in "ab":
        table(spark, f"{name} string", (name,)).write.parquet(
            f"{lake.bronze('feed')}/ingest_date=2025-01-06", "append"
        )
    assert to_multiset(
        read_bronze(spark, lake, "feed", MONDAY.date()), "a", "b"
    ) == Counter([("a", None), (None, "b")])


def test_compaction_does_not_cast_values_even_if_interrupted(spark, lake):
    path, large_int = lake.bronze("feed"), 2**62 + 1

    def append_three_files(day: date, dtype: str, value: float) -> None:
        for _ in range(3):
            table(spark, f"n {dtype}", (value,)).coalesce(1).write.parquet(
                f"{path}/ingest_date={day}", "append"
            )

    append_three_files(TUESDAY.date(), "double", 0.5)
    append_three_files(TUESDAY.date(), "bigint", large_int)
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        compact(spark, path)
    append_three_files(MONDAY.date(), "bigint", large_int)

    assert compact(spark, path) == [MONDAY.date(), TUESDAY.date()]
    assert compact(spark, path) == []
    contents = (
        tuple(row.n for row in spark.read.parquet(f"{path}/{file}").collect())
        for file in list_parquet_files(path)
    )
    assert Counter(contents) == {(large_int,) * 3: 2, (0.5,) * 3: 1}


def test_export_ingest_round_trip_preserves_rows(spark, lake, tangled):
    events_df = Extract(spark, tangled).events().select(*EVENT_COLUMNS)
    manifest_df = export_batches(events_df, lake.landing("feed"), "feed", 100, MONDAY)
    ingest(spark, lake, "feed", "FACT")
    bronze_df = read_bronze(spark, lake, "feed")

    assert to_multiset(bronze_df.groupBy("source_file").count()) == to_multiset(
        manifest_df, "batch_label", "row_count"
    )
    assert {file.name for file in Path(lake.landing("feed")).iterdir()} == {
        f"feed_batch_{batch_id}_20250106T235900.csv"
        for batch_id in range(-(-events_df.count() // 100))
    }
    typed_df = parse_columns(
        bronze_df,
        {name: dtype for name, dtype in EVENT_TYPES.items() if dtype != "string"},
    )
    assert to_multiset(typed_df, *EVENT_COLUMNS) == to_multiset(
        events_df.replace("", None)
    )


@pytest.mark.parametrize(
    ("order_by", "second_batch"),
    [((), "0499\n0498\n"), (["Int. Rate"], "0500\n0501\n")],
)
def test_split_csv_writes_full_batches_and_remainder(
    spark, tmp_path, order_by, second_batch
):
    input_path = tmp_path / "all.txt"
    output_dir = tmp_path / "out"
    input_path.write_text(
        "Int. Rate\n" + "".join(f"{i:04d}\n" for i in reversed(range(1_000))) + "NA\n"
    )
    manifest_df = split_csv(
        raw_files(spark, str(input_path)),
        str(output_dir),
        "feed",
        run_time=MONDAY,
        order_by=order_by,
    )
    assert to_multiset(manifest_df, "batch_id", "row_count") == Counter(
        [(0, 500), (1, 500), (2, 1)]
    )
    assert (
        (output_dir / "feed_batch_1_20250106T235900.csv")
        .read_text()
        .startswith(f"int_rate\n{second_batch}")
    )
    assert read_landing(spark, str(output_dir)).count() == 1_001


def test_export_streams_large_batch_to_file(spark, tmp_path):
    df = spark.range(3_000_000).selectExpr(
        "repeat('x', 100) AS padding", "id", "-id AS descending"
    )
    export_batches(
        df,
        str(tmp_path),
        "feed",
        5_000_000,
        MONDAY,
        order_by=["descending"],
        columns=["id", "padding"],
    )
    with (tmp_path / "feed_batch_0_20250106T235900.csv").open() as file:
        assert [line.partition(",")[0] for line in file] == [
            "id",
            *map(str, reversed(range(3_000_000))),
        ]


@pytest.fixture
def fragmented(spark, lake):
    """Write a Bronze table with a large and a small date partition of 12 files each, plus a single-file partition."""
    row_id = col("id")
    day = (
        when(row_id == 1, date(2025, 1, 8))
        .when(row_id % 500 == 0, MONDAY.date())
        .otherwise(TUESDAY.date())
    )
    df = spark.range(24_000, numPartitions=12).select(
        sha1((row_id / 2).cast("int").cast("string")).alias("text"),
        day.alias("ingest_date"),
    )
    df.write.parquet(lake.bronze("feed"), partitionBy="ingest_date")
    return df


def test_compaction_uses_target_file_size_and_is_idempotent(spark, lake, fragmented):
    path = lake.bronze("feed")
    assert compact(spark, path, target_bytes=200_000) == [MONDAY.date(), TUESDAY.date()]
    file_counts = dict(
        get_partition_file_stats(spark, path).select("ingest_date", "files").collect()
    )
    assert file_counts == {MONDAY.date(): 1, TUESDAY.date(): 3, date(2025, 1, 8): 1}
    assert to_multiset(read_bronze(spark, lake, "feed")) == to_multiset(fragmented)

    compacted_files = list_parquet_files(path)
    assert compact(spark, path, target_bytes=200_000) == []
    assert list_parquet_files(path) == compacted_files


def test_interrupted_compaction_recovers_without_data_loss(spark, lake, fragmented):
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        compact(spark, lake.bronze("feed"))
    assert spark.read.parquet(lake.bronze("feed")).count() < fragmented.count()
    with pytest.raises(IncompleteRewriteError):
        read_bronze(spark, lake, "feed")

    compact(spark, lake.bronze("feed"))
    assert to_multiset(read_bronze(spark, lake, "feed")) == to_multiset(fragmented)
    assert len(list_parquet_files(lake.bronze("feed"))) == 3


def test_compaction_recovery_does_not_overwrite_later_ingest(spark, lake, fragmented):
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        compact(spark, lake.bronze("feed"))
    write_landing_files(lake, "feed", {"a.csv": "text\nnew\n"})
    ingest(spark, lake, "feed", "FACT", TUESDAY)
    compact(spark, lake.bronze("feed"))

    other_partition_rows = to_multiset(
        fragmented.where(col("ingest_date") != TUESDAY.date())
    )
    actual = to_multiset(read_bronze(spark, lake, "feed"), "text", "ingest_date")
    assert actual == other_partition_rows + Counter([("new", TUESDAY.date())])

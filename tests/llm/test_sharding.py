import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanstrata.llm.sharding import SlotMap, assign_shards, write_shards
from tests.builders import to_multiset, physical_plan
from tests.llm.corpora import documents, create_documents, with_conflicting_columns


@pytest.fixture
def docs(spark):
    """Return a skewed corpus in which a third of the documents have identical text."""
    return spark.range(9_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', repeat('é', int(id % 500))) AS text"
    )


def shard_bytes(sharded_df):
    return [
        size
        for _, size in sharded_df.groupBy("shard")
        .agg(F.sum("size"))
        .orderBy("shard")
        .collect()
    ]


def assert_contiguous_positions(sharded_df):
    positions_by_shard = defaultdict(list)
    for shard, position in sharded_df.select("shard", "position").collect():
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_have_balanced_sizes_and_contiguous_positions(spark, docs, tmp_path):
    sharded_df = assign_shards(docs, 16, str(tmp_path / "map"))

    sizes = shard_bytes(sharded_df)
    assert len(sizes) == 16 and max(sizes) <= 1.001 * min(sizes)
    assert sum(sizes) == sum(len(row.text.encode()) + 1 for row in docs.collect())
    assert_contiguous_positions(sharded_df)
    assert to_multiset(sharded_df) == to_multiset(
        assign_shards(docs.repartition(7), 16, str(tmp_path / "other"))
    )
    assert (
        "Python" not in physical_plan(sharded_df)
        and physical_plan(sharded_df).count("Exchange") <= 2
    )


def test_adding_shard_limits_data_movement_and_retains_previous_map(
    spark, docs, tmp_path
):
    map_dir = str(tmp_path / "map")
    initial_df, rerun_df, resharded_df = (
        assign_shards(docs, num_shards, map_dir) for num_shards in (16, 16, 17)
    )

    assert [df.first().map_version for df in (initial_df, rerun_df, resharded_df)] == [
        1,
        1,
        2,
    ]
    assert (
        SlotMap.load(spark, map_dir, 1).shards,
        SlotMap.load(spark, map_dir).shards,
    ) == (16, 17)
    sizes = shard_bytes(resharded_df)
    assert len(sizes) == 17 and max(sizes) <= 1.021 * min(sizes)
    moved_df = resharded_df.join(
        initial_df.select("doc_id", "virtual_slot", "shard"),
        ["doc_id", "virtual_slot", "shard"],
        "anti",
    )
    assert sum(shard_bytes(moved_df)) <= 1.1 * sum(sizes) / 17


@given(
    st.lists(st.integers(0, 1_000), min_size=8, max_size=200),
    st.integers(1, 8),
    st.integers(1, 8),
    st.randoms(),
)
def test_rebalancing_limits_skew_to_twice_the_largest_slot(
    slot_bytes, num_shards, new_num_shards, rng
):
    initial_map = SlotMap(0, 0, [-1] * len(slot_bytes)).rebalanced(
        slot_bytes, num_shards, 0
    )
    rng.shuffle(slot_bytes)

    rebalanced_map = initial_map.rebalanced(slot_bytes, new_num_shards, 0)

    shard_sizes = [0] * new_num_shards
    for shard, size in zip(rebalanced_map.owners, slot_bytes, strict=True):
        shard_sizes[shard] += size
    assert min(rebalanced_map.owners) >= 0 and max(shard_sizes) - min(
        shard_sizes
    ) <= 2 * max(slot_bytes)
    assert rebalanced_map.rebalanced(slot_bytes, new_num_shards, 0) is rebalanced_map


def test_handles_edge_case_rows(spark, tmp_path):
    long_text = "".join(random.Random(8).choices("ab ", k=1_000_000))
    rows = [
        (None, None),
        (None, "é"),
        (1, ""),
        (2, None),
        (3, long_text),
        *[(4, "again")] * 500,
    ]

    sharded_df = assign_shards(
        with_conflicting_columns(create_documents(spark, *rows)),
        4,
        str(tmp_path / "map"),
    )

    expected_sizes = {
        (None, 1): 1,
        (None, 3): 1,
        (1, 1): 1,
        (2, 1): 1,
        (3, 1_000_001): 1,
        (4, 6): 500,
    }
    assert to_multiset(sharded_df, "doc_id", "size") == expected_sizes
    assert len(to_multiset(sharded_df.where("doc_id = 4"), "shard", "key")) == 1
    assert_contiguous_positions(sharded_df)


def test_writes_shard_rows_in_position_order(spark, docs, tmp_path):
    sharded_df = assign_shards(docs, 3, str(tmp_path / "map"))
    write_shards(sharded_df, str(tmp_path / "shards"))

    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    written_ids = [
        row.doc_id for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert written_ids == [
        row.doc_id
        for row in sharded_df.where("shard = 1").orderBy("position").collect()
    ]


def test_handles_empty_input(spark, tmp_path):
    assert (
        assign_shards(documents(spark, []), 4, str(tmp_path), slots=8).collect() == []
    )
    assert SlotMap.load(spark, str(tmp_path)).owners == [0, 1, 2, 3] * 2

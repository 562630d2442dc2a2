"""Tests for the DataFrame operators, covering parity with brute-force results and behavior under data skew."""

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, last, levenshtein, lit, spark_partition_id

from loanstrata.operators.components import least_connected
from loanstrata.operators.events import get_latest_events
from loanstrata.operators.fuzzy import fuzzy_join
from loanstrata.operators.lookup import LookupTable, fits_broadcast
from loanstrata.operators.pick import max_row_per_key, min_row_per_key
from loanstrata.operators.quantiles import exact_quantiles
from loanstrata.operators.running import (
    MAX,
    MIN,
    NEAREST_NON_NULL,
    SUM,
    after,
    before,
    assign_range_buckets,
    with_row_number,
    with_running_aggregates,
)
from loanstrata.operators.top import top_n_per_key
from loanstrata.operators.union import union_by_name
from loanstrata.session import preferred_settings
from tests.builders import to_multiset, events, physical_plan, table


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with unique ``step`` values where key 0 and the null key each hold about a third of rows."""
    rng = Random(1)
    rows = [
        (
            rng.choice([0, None, rng.randrange(1, 300)]),
            step,
            rng.choice([None] * 60 + [-3, 1, 8]),
        )
        for step in rng.sample(range(6_000), 6_000)
    ]
    return table(spark, "key bigint, step bigint, value bigint", *rows)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, keys):
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("step")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    cases = [
        (before(SUM, value), F.sum(value).over(preceding)),
        (before(MAX, value), F.max(value).over(preceding)),
        (
            before(NEAREST_NON_NULL, value),
            last(value, ignorenulls=True).over(preceding),
        ),
        (after(SUM, value), F.sum(value).over(following)),
        (after(MIN, value), F.min(value).over(following)),
        (
            after(NEAREST_NON_NULL, value),
            first(value, ignorenulls=True).over(following),
        ),
    ]
    aggregates = {
        f"run_{index}": aggregate for index, (aggregate, _) in enumerate(cases)
    }
    actual_df = with_running_aggregates(
        assign_range_buckets(skewed, keys, ["step"]), keys, ["step"], **aggregates
    )
    assert to_multiset(actual_df) == to_multiset(
        skewed.select("*", *(window_expr for _, window_expr in cases))
    )


def _get_max_slice_size(bucketed_df) -> int:
    return max(to_multiset(bucketed_df.drop("step", "value")).values())


def test_range_bucket_size_is_bounded_under_skew(skewed):
    assert _get_max_slice_size(assign_range_buckets(skewed, ["key"], ["step"])) < 300


def test_duplicate_rows_are_split_across_buckets(spark):
    df = table(
        spark, "key bigint, step bigint", *[(1, 5)] * 4_000, (1, None), (1, 9), (1, 2)
    )
    assert (
        _get_max_slice_size(assign_range_buckets(df, ["key"], ["step"], tie_order=[]))
        < 300
    )

    numbered_rows = with_row_number(df, ["step"]).orderBy("position").collect()
    assert [row.position for row in numbered_rows] == list(range(1, 4_004))
    assert [row.step for row in numbered_rows] == [2, *[5] * 4_000, 9, None]


def test_duplicate_microsecond_timestamps_are_split_across_buckets(spark):
    df = table(
        spark,
        "step timestamp_ntz",
        *[(datetime(2025, 3, 9, 2, 30, 0, 123_456),)] * 4_000,
    )
    assert (
        _get_max_slice_size(assign_range_buckets(df, [], ["step"], tie_order=[])) < 300
    )


def test_row_number_handles_many_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr("loanstrata.operators.skew.shuffle_tasks", lambda _: 4_000)
    numbered_df = with_row_number(
        spark.range(200_000).selectExpr("-id AS step"), ["step"]
    )
    assert numbered_df.count() == 200_000
    assert numbered_df.where("position != step + 200000").isEmpty()


def test_row_number_handles_empty_input(spark):
    assert with_row_number(table(spark, "step bigint"), ["step"]).collect() == []


@pytest.mark.parametrize("limit", [3, 1_500])
def test_top_n_per_key_matches_brute_force(skewed, limit):
    steps = defaultdict(list)
    for key, step, _ in skewed.collect():
        steps[key].append(step)
    expected = [
        (key, step, rank)
        for key in steps
        for rank, step in enumerate(sorted(steps[key])[:limit], start=1)
    ]
    assert to_multiset(
        top_n_per_key(skewed, ["key"], ["step"], limit, "rank"), "key", "step", "rank"
    ) == Counter(expected)


def test_top_n_per_key_applies_limit_before_shuffle(skewed):
    after_shuffle, before_shuffle = physical_plan(
        top_n_per_key(skewed, ["key"], ["step"], 3, "rank")
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


def test_exact_quantiles(spark):
    groups = {"few": [5, 1], "tied": [1] * 70 + [2] * 30, None: list(range(997))}
    df = table(
        spark,
        "key string, value bigint",
        *((key, v) for key in groups for v in groups[key]),
        ("few", None),
    )
    expected = {
        key: [
            sorted(values)[-(-len(values) * decile // 10) - 1]
            for decile in range(1, 10)
        ]
        for key, values in groups.items()
    }
    assert dict(exact_quantiles(df, "key", "value", 10).collect()) == expected


def test_min_and_max_row_per_key_return_whole_rows_including_maps(spark):
    schema = "key int, rank int, `a.b` string, tags map<string, int>"
    df = table(
        spark,
        schema,
        (None, 1, "z", {"x": 1}),
        (None, 2, None, {"x": 2}),
        (None, None, "y", None),
    )
    assert max_row_per_key(df, ["key"]).collect() == [(None, 2, None, {"x": 2})]
    assert max_row_per_key(df, ["key"], by=["a.b"]).collect() == [
        (None, 1, "z", {"x": 1})
    ]
    assert min_row_per_key(df, ["key"]).collect() == [(None, None, "y", None)]


def test_null_event_time_is_treated_as_latest_by_default(spark):
    df = events(
        spark,
        {"event_time": None},
        {"event_time": datetime(2025, 2, 1)},
        {},
        {"loan_id": 2},
        {"loan_id": 2},
    )
    assert to_multiset(get_latest_events(df), "loan_id", "event_id") == Counter(
        [(1, 1), (2, 5)]
    )
    assert to_multiset(
        get_latest_events(df, undated_wins=False), "loan_id", "event_id"
    ) == Counter([(1, 2), (2, 5)])


@pytest.mark.parametrize("is_small", [True, False])
def test_lookup_join_handles_null_keys_duplicate_keys_and_column_collisions(
    spark, is_small
):
    fact_df = table(
        spark, "key string, note string", ("a", "f1"), (None, "f2"), ("A", "f3")
    )
    dim_df = table(
        spark,
        "key string, note string, size int",
        ("a", "d1", 1),
        ("a", "d2", 2),
        (None, "d3", 3),
    )
    joined_df = LookupTable(dim_df, "key", is_small).join(fact_df)
    assert joined_df.columns == ["key", "note_x", "note_y", "size"]
    expected = [
        ("a", "f1", "d1", 1),
        ("a", "f1", "d2", 2),
        (None, "f2", "d3", 3),
        ("A", "f3", None, None),
    ]
    assert to_multiset(joined_df) == Counter(expected)


def test_fits_broadcast_checks_table_size(spark):
    assert fits_broadcast(spark.range(1_000))
    assert fits_broadcast(spark.range(100_000))
    assert not fits_broadcast(spark.range(2_000_000))


def test_highly_compressed_large_table_is_not_broadcast(spark, tmp_path):
    spark.range(400_000, numPartitions=1).select(lit("x" * 200)).write.parquet(
        str(tmp_path / "table")
    )
    assert sum(file.stat().st_size for file in (tmp_path / "table").iterdir()) < 60_000
    assert not fits_broadcast(spark.read.parquet(str(tmp_path / "table")))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_broadcast_join(spark, skewed, how):
    fact_df = skewed.repartition(8)
    dim_df = table(
        spark,
        "key int, size int",
        (0, 1),
        (0, 2),
        (None, 3),
        *((key, 4) for key in range(1, 99)),
    )
    salted_df, broadcast_df = (
        LookupTable(dim_df, "key", is_small).join(fact_df, how)
        for is_small in (False, True)
    )
    assert to_multiset(salted_df) == to_multiset(broadcast_df)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    fact_df = spark.range(40_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    dim_df = spark.range(40_000).toDF("key").hint("merge")
    with preferred_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = (
            LookupTable(dim_df, "key", is_small=False)
            .join(fact_df)
            .withColumn("task", spark_partition_id())
        )
        assert max(to_multiset(joined_df).values()) <= 10_000


def test_union_widens_conflicting_types(spark):
    first_df = table(
        spark, "n int, x bigint, t bigint, d date", (1, 2, 3, date(2025, 1, 1))
    )
    second_df = table(
        spark,
        "T string, x double, n bigint, d timestamp_ntz, more int",
        ("a", 0.5, 2**40, None, 7),
    )
    expected = [(1, 2.0, "3", datetime(2025, 1, 1), None), (2**40, 0.5, "a", None, 7)]
    assert to_multiset(union_by_name([first_df, second_df])) == Counter(expected)


@pytest.mark.parametrize("is_small", [True, False])
def test_connected_components_of_chains_stars_and_cycles(spark, monkeypatch, is_small):
    monkeypatch.setattr(
        "loanstrata.operators.components.fits_broadcast", lambda _: is_small
    )
    shuffled_nodes = Random(2).sample(range(1_000, 1_200), 200)
    edges = [
        *pairwise(range(100)),
        *pairwise(shuffled_nodes),
        *((2_500, leaf) for leaf in range(2_000, 2_400)),
    ]
    edges += [
        (3_001, 3_002),
        (3_002, 3_000),
        (3_000, 3_001),
        (4_000, 4_000),
        (4_001, None),
    ]
    components = (
        range(100),
        range(1_000, 1_200),
        [*range(2_000, 2_400), 2_500],
        range(3_000, 3_003),
    )
    expected = [(node, nodes[0]) for nodes in components for node in nodes[1:]]
    assert to_multiset(
        least_connected(table(spark, "one bigint, other bigint", *edges))
    ) == Counter(expected)


def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark):
    words = [
        ("".join(letters),)
        for length in range(7)
        for letters in product("añ", repeat=length)
    ]
    texts_df = table(spark, "text string", *words)
    candidates_df = table(spark, "candidate string", *words)
    pairs_df = table(
        spark,
        "text string, candidate string",
        *(left + right for left, right in product(words, words)),
    )
    expected = pairs_df.withColumn("distance", levenshtein("text", "candidate")).where(
        "distance <= 2"
    )
    assert to_multiset(
        fuzzy_join(texts_df, "text", candidates_df, "candidate", 2).distinct()
    ) == to_multiset(expected)

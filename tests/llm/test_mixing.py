import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanstrata.llm.mixing import (
    assign_round_robin_weights,
    fit_budget,
    mix,
    plan_mix,
    word_count,
)
from tests.builders import to_multiset, table
from tests.llm.corpora import with_conflicting_columns

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, tokens bigint"
HISTOGRAMS = st.dictionaries(
    st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=4
)


def weights(spark, *rows):
    return table(spark, "source string, weight double", *rows)


def collect_totals_by_source(plan_df):
    totals_df = plan_df.groupBy("source", "target").agg(
        F.sum(col("size") * col("copies"))
    )
    return {
        source: (target, sampled_size)
        for source, target, sampled_size in totals_df.collect()
    }


@given(HISTOGRAMS, st.integers(0, 300), st.integers())
def test_fit_budget_finds_closest_subset_sum(histogram, budget, seed):
    sizes, counts = np.array(list(histogram.items())).T
    quotas = fit_budget(sizes, counts, budget, seed)

    subset_sums = {
        sizes @ choice for choice in product(*(range(count + 1) for count in counts))
    }
    assert sizes @ quotas == min(
        subset_sums, key=lambda value: (abs(value - budget), value)
    )
    assert ((0 <= quotas) & (quotas <= counts)).all()


def test_fit_budget_meets_large_budget_and_preserves_size_distribution():
    sizes = np.arange(1, 20_001)
    counts = 10**9 // sizes**2 + 1
    budget = int(sizes @ counts * 0.37)

    quotas = fit_budget(sizes, counts, budget)

    assert sizes @ quotas == budget
    for size_range in (slice(0, 100), slice(100, 5_000), slice(15_000, None)):
        assert quotas[size_range].sum() / counts[size_range].sum() == pytest.approx(
            0.37, abs=0.02
        )


def test_redistributes_excess_budget_until_targets_are_within_caps(spark, either_join):
    rng = random.Random(7)
    sizes = {
        "a": [1, 2, 7],
        "b": [10] * 9,
        "c": [3, 5, 8, 9] * 36,
        "hot": [4] * 900 + [1, 2, 3, 394],
    }
    rows = [(source, size) for source in sizes for size in sizes[source]]
    docs = table(
        spark,
        TOKEN_COUNT_SCHEMA,
        *((doc_id, *row) for doc_id, row in enumerate(rng.sample(rows, len(rows)))),
    )

    plan_df = plan_mix(
        docs,
        weights(spark, ("a", 90.0), ("b", 5.0), ("c", 2.0), ("hot", 3.0)),
        col("tokens"),
    )

    assert collect_totals_by_source(plan_df) == {
        "a": (30, 30),
        "b": (270, 270),
        "c": (1_880, 1_880),
        "hot": (2_820, 2_820),
    }
    assert plan_df.agg(F.max("copies")).first()[0] == 3


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "'a' AS source", "id % 7 + 1 AS tokens"
    )

    def collect_sample(df, seed):
        return to_multiset(
            mix(df, weights(spark, ("a", 1.0)), col("tokens"), budget=700, seed=seed)
        )

    assert (
        collect_sample(docs, 1)
        == collect_sample(docs.repartition(5), 1)
        != collect_sample(docs, 2)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, 4),
        (2, None, None),
        (3, "empty", 0),
        (4, "unlisted", 9),
        (5, "negative", -3),
        (6, "nan", 7),
    ]
    docs = table(
        spark,
        TOKEN_COUNT_SCHEMA,
        *rows,
        *[(None, "same", 2)] * 10,
        *[(7, "same", 2)] * 10,
    )
    weights_df = weights(
        spark,
        (None, 1.0),
        ("empty", 1.0),
        ("same", 1.5),
        ("same", 1.5),
        ("nan", float("nan")),
    )

    plan_df = plan_mix(
        with_conflicting_columns(docs), weights_df, col("tokens"), budget=32
    )

    zero_totals = dict.fromkeys(["empty", "unlisted", "negative", "nan"], (0, 0))
    assert (
        collect_totals_by_source(plan_df)
        == {None: (8, 8), "same": (24, 24)} | zero_totals
    )
    assert to_multiset(plan_df, "key", "row") == {("mine", "mine"): 26}


def test_mix_preserves_input_columns(spark):
    rows = [
        (1, "a", "one\ttwo\xa0too\n"),
        (2, "b", " x" * 100_000),
        (3, "a", None),
        (4, "b", ""),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id bigint, source string, text string", *rows)
    )

    mixed_df = mix(docs, weights(spark, ("a", 1.0), ("b", 1.0)), word_count("text"))

    assert to_multiset(mixed_df, "doc_id") == {(1,): 3, (2,): 1, (3,): 3}
    assert mixed_df.columns == docs.columns


def test_assigns_round_robin_weights_in_code_point_order_with_nulls_last(spark):
    sources = [None, "\U0001f600", "\uffff", "a", "B", "a"]
    weights_df = assign_round_robin_weights(
        table(spark, "source string", *zip(sources)), (5, 2, 1)
    )
    assert dict(weights_df.collect()) == {
        "B": 5,
        "a": 2,
        "\uffff": 1,
        "\U0001f600": 5,
        None: 2,
    }


def test_handles_empty_input(spark):
    docs = table(spark, TOKEN_COUNT_SCHEMA)
    assert (
        mix(docs, assign_round_robin_weights(docs, [1]), col("tokens")).collect() == []
    )

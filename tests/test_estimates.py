"""Tests that compare sketches and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc

from loanstrata.operators.events import with_risk_columns
from loanstrata.portfolio.cohorts import SKETCH_GRAINS, approx_cohort_loans
from loanstrata.quality.distributions import (
    PERCENTILE_COLUMNS,
    PERCENTILES,
    approx_balance_quantiles,
)
from loanstrata.quality.sampling import (
    AUDIT_COLUMNS,
    AUDIT_STRATA,
    audit_sample,
    stratified_sample,
)
from loanstrata.schema import COHORT_KEYS
from loanstrata.sources.extract import Extract
from loanstrata.statements import load_statement
from tests.builders import to_multiset, table
from tests.compare import run_sql, sample_extract_path


@pytest.fixture(params=["sample", "tangled"])
def data_dir(request, tangled):
    return sample_extract_path("sf0.01") if request.param == "sample" else tangled


def test_approx_loan_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    loan_ids = defaultdict(list)
    for event in run_sql(load_statement("enriched_events"), data_dir).to_pylist():
        for grain, keys in SKETCH_GRAINS.items():
            loan_ids[
                grain, *(event[key] if key in keys else None for key in COHORT_KEYS)
            ].append(event["loan_id"])

    estimates = approx_cohort_loans(spark, data_dir).collect()
    assert len(estimates) == len(loan_ids)
    for *group_key, event_count, approx_loans in estimates:
        assert event_count == len(loan_ids[tuple(group_key)])
        assert approx_loans == pytest.approx(
            len(set(loan_ids[tuple(group_key)]) - {None}), rel=0.03
        )


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for event in with_risk_columns(Extract(spark, data_dir).events()).collect():
        for name in PERCENTILE_COLUMNS:
            if event[name] is not None:
                values[event.cohort_month, name].append(event[name])

    estimates = approx_balance_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(values) * len(PERCENTILES)
    for month, name, percentile, count, estimate in estimates:
        ordered = sorted(values[month, name])
        min_rank = bisect_left(ordered, estimate) + 1
        max_rank = bisect_right(ordered, estimate)
        tolerance = 0.001 * count + 1
        assert count == len(ordered) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_audit_sample_is_stratified_and_weights_sum_to_stratum_size(spark, data_dir):
    events_df = with_risk_columns(Extract(spark, data_dir).events())
    sample_df = audit_sample(spark, data_dir)
    assert to_multiset(sample_df, *AUDIT_STRATA, *AUDIT_COLUMNS) <= to_multiset(
        events_df, *AUDIT_STRATA, *AUDIT_COLUMNS
    )
    assert to_multiset(
        sample_df, *AUDIT_STRATA, "draw", "stratum_rows", "weight"
    ) == Counter(
        (*stratum, draw, size, size / min(size, 25))
        for stratum, size in to_multiset(events_df, *AUDIT_STRATA).items()
        for draw in range(1, min(size, 25) + 1)
    )


def test_stratified_sample_is_uniform_over_duplicates_and_order_independent(spark):
    values = [-1] * 30 + [-2] * 10 + list(range(60))
    df = table(
        spark,
        "stratum int, value int",
        *((stratum, value) for stratum in range(300) for value in values),
    )
    sample_df = stratified_sample(df, ["stratum"], 10)
    value_counts = to_multiset(sample_df, "value")
    assert value_counts[(-1,)] == pytest.approx(900, abs=75) and value_counts[
        (-2,)
    ] == pytest.approx(300, abs=50)
    assert to_multiset(
        stratified_sample(df.orderBy(desc("value")).repartition(7), ["stratum"], 10)
    ) == to_multiset(sample_df)
    assert to_multiset(stratified_sample(df, ["stratum"], 10, seed=1)) != to_multiset(
        sample_df
    )

"""Additional views of the cohort mart: subtotals, sketches, validated metrics and restatements."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    equal_null,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from loanstrata.functions.numbers import total
from loanstrata.functions.rules import all_rules, violates_any, matching_condition_names
from loanstrata.operators.events import (
    enrich_events,
    get_latest_versions,
    drop_lineage_columns,
)
from loanstrata.operators.pick import get_ordering_columns
from loanstrata.operators.union import union_by_name
from loanstrata.plans.gold import cohort_metrics
from loanstrata.schema import COHORT_KEYS, REGION_ATTRIBUTES
from loanstrata.sources.extract import Extract
from loanstrata.sources.tables import store

SKETCH_MART = "loan_cohort_sketches"
SKETCH_GRAINS = {
    "cohort": COHORT_KEYS,
    "month": ("cohort_month",),
    "macro_region": ("macro_region",),
    "total": (),
}
# 2 ** 14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_subtotals(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute cohort metrics for every grouping set of the cohort keys, labeled by ``grain``.

    Distinct loan counts and rates are non-additive, so they cannot be rolled up from the mart. A cube would
    shuffle each event eight times, so events are pre-aggregated into sums per cohort and months per loan.
    """
    enriched = enrich_events(events, regions)
    cohort_sums = enriched.groupBy(*COHORT_KEYS).agg(
        count("*").alias("events"),
        count_if("is_in_default").alias("defaults"),
        F.sum("outstanding_balance").alias("balance"),
        F.sum("balance_at_risk").alias("risk"),
        F.sum(col("days_past_due").cast("double")).alias("days"),
        count("days_past_due").alias("with_days"),
    )
    loan_months = enriched.groupBy("loan_id", *REGION_ATTRIBUTES).agg(
        collect_set("cohort_month").alias("months")
    )
    loans_by_grain = (
        _expand_grouping_sets(
            loan_months.where(isnotnull("loan_id")), REGION_ATTRIBUTES
        )
        .groupBy(
            "loan_id", *REGION_ATTRIBUTES, *(f"by_{key}" for key in REGION_ATTRIBUTES)
        )
        .agg(array_distinct(flatten(collect_list("months"))).alias("months"))
        .withColumn(
            "cohort_month", explode(array_append("months", lit(None).cast("string")))
        )
        .withColumn("by_cohort_month", isnotnull("cohort_month"))
    )

    grouping_flags = {key: col(f"by_{key}") for key in COHORT_KEYS}
    totals = (
        _expand_grouping_sets(cohort_sums, COHORT_KEYS)
        .unionByName(loans_by_grain, allowMissingColumns=True)
        .groupBy(*grouping_flags.values(), *COHORT_KEYS)
        .agg(
            count("loan_id").alias("loans"),
            total("balance").alias("total_balance"),
            total("risk").alias("balance_at_risk"),
            try_divide(F.sum("days"), F.sum("with_days")).alias("avg_dpd"),
            (F.sum("defaults") / F.sum("events")).alias("default_rate"),
        )
    )
    grain = coalesce(
        nullif(matching_condition_names(grouping_flags), lit("")), lit("total")
    )
    return totals.select(grain.alias("grain"), *totals.columns[len(grouping_flags) :])


def _expand_grouping_sets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replicate each row for every subset of ``keys``. Excluded keys are null and their ``by_<key>`` is false."""
    for key in keys:
        df = df.withColumn(f"by_{key}", explode(lit([True, False])))
        df = df.withColumn(key, when(col(f"by_{key}"), col(key)))
    return df


def build_loan_sketches(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the event count and a mergeable HyperLogLog ``sketch`` of loan IDs for each cohort."""
    return (
        enrich_events(events, regions)
        .groupBy(*COHORT_KEYS)
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("loan_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_loans(
    sketches: DataFrame, grains: Mapping[str, Sequence[str]] = SKETCH_GRAINS
) -> DataFrame:
    """Roll up cohort sketches into event counts and approximate distinct loan counts at each grain."""

    def aggregate_at_grain(grain: str, keys: Sequence[str]) -> DataFrame:
        approx_loans = hll_sketch_estimate(hll_union_agg("sketch"))
        return sketches.groupBy(*keys).agg(
            lit(grain).alias("grain"),
            total("events").alias("events"),
            approx_loans.alias("approx_loans"),
        )

    estimates = union_by_name(
        [aggregate_at_grain(grain, keys) for grain, keys in grains.items()]
    )
    keys = [key for key in COHORT_KEYS if key in estimates.columns]
    return estimates.select("grain", *keys, "events", "approx_loans")


def trusted_cohort_metrics(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute cohort metrics from the latest event and region versions, excluding events that fail validation."""
    latest = get_latest_versions(
        drop_lineage_columns(events).where(isnotnull("event_id"))
    )
    return cohort_metrics(
        latest.where(~violates_any(all_rules())),
        get_latest_versions(regions, ["region"]),
    )


def find_restatements(
    published: DataFrame, incoming: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return cohorts whose loan count, balance or balance at risk changes when ``incoming`` is upserted by event ID.

    ``change`` is ``added``, ``removed`` or ``restated``. Amounts are rounded to cents before comparison.
    """
    per_loan = (
        enrich_events(_get_effective_versions(published, incoming), regions)
        .groupBy(*COHORT_KEYS, "loan_id")
        .agg(*_loan_measures("before"), *_loan_measures("after"))
    )
    metrics = [
        f"{metric}_{side}"
        for metric in ("loans", "balance", "risk")
        for side in ("before", "after")
    ]
    cohorts = per_loan.groupBy(*COHORT_KEYS).agg(
        *(F.round(F.sum(name), 2).alias(name) for name in metrics)
    )
    change_type = (
        when(isnull("loans_before"), "added")
        .when(isnull("loans_after"), "removed")
        .when(array(metrics[0::2]) != array(metrics[1::2]), "restated")
    )
    return cohorts.select(*COHORT_KEYS, change_type.alias("change"), *metrics).where(
        isnotnull("change")
    )


def _get_effective_versions(published: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the event versions in effect before (``counts_before``) or after (``counts_after``) the merge.

    Uses a single shuffle. An unchanged event yields one row, so it contributes identically to both sides.
    """
    combined = published.withColumn("is_published", lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )
    version = struct(
        *get_ordering_columns(
            drop_lineage_columns(published), ["event_id"], ["ingest_timestamp"]
        )
    )
    version_pairs = (
        combined.where(isnotnull("event_id"))
        .groupBy("event_id")
        .agg(
            F.max(when(col("is_published"), version)).alias("before"),
            F.max(version).alias("after"),
        )
    )
    versions = version_pairs.withColumn(
        "version", explode(array("after", nullif("before", "after")))
    )
    return versions.where(isnotnull("version")).select(
        "version.*",
        *(
            equal_null("version", side).alias(f"counts_{side}")
            for side in ("before", "after")
        ),
    )


def _loan_measures(side: str) -> list[Column]:
    """Build per-loan cohort aggregates for one side of the merge; null if the loan has no events on that side."""

    def value_for_side(value: Column) -> Column:
        return when(col(f"counts_{side}"), coalesce(value, lit(0)))

    return [
        F.max(value_for_side(isnotnull("loan_id").cast("bigint"))).alias(
            f"loans_{side}"
        ),
        F.sum(value_for_side(col("outstanding_balance"))).alias(f"balance_{side}"),
        F.sum(value_for_side(col("balance_at_risk"))).alias(f"risk_{side}"),
    ]


def cohort_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all cohort mart subtotals, including non-additive distinct loan counts and rates."""
    extract = Extract(spark, data_dir)
    return compute_subtotals(extract.events(), extract.regions())


def approx_cohort_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-cohort loan sketches and use them to estimate distinct loan counts at coarser grains."""
    extract = Extract(spark, data_dir)
    sketches = store(
        build_loan_sketches(extract.events(), extract.regions()),
        extract.lake().mart(SKETCH_MART),
    )
    return estimate_distinct_loans(sketches)


def validated_cohort_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort mart from deduplicated events and regions, excluding events that fail validation."""
    extract = Extract(spark, data_dir)
    return trusted_cohort_metrics(extract.events(), extract.regions())


def cohort_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published cohort metrics change when incoming deliveries and corrections are merged."""
    extract = Extract(spark, data_dir)
    return find_restatements(
        extract.events(), extract.incoming_events(), extract.regions()
    )

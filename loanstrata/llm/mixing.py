"""Mix sources by weight, sampling whole documents to meet exact token targets."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from loanstrata.functions.numbers import total
from loanstrata.llm.rows import (
    column,
    join_results,
    lookup,
    pack_columns,
    unpack_columns,
)
from loanstrata.operators.running import with_row_number
from loanstrata.sources.scratch import materialize, materialized

# Token budget reserved for the knapsack solver. Its DP table has this many entries, plus the largest document size.
KNAPSACK_TOKENS = 1 << 16


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights for :func:`plan_mix` round-robin to the sources in code point order, nulls last."""
    ranked = with_row_number(
        materialize(docs.select(column(source_column).alias("source")).distinct()),
        ["source"],
    )
    weight = lit([float(value) for value in weight_cycle])[
        (col("position") - 1) % len(weight_cycle)
    ]
    return materialize(ranked.select("source", weight.alias("weight")))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add the number of ``copies`` of each row in the mix, along with ``size``, ``source_size`` and ``target``.

    ``weights`` has ``source`` and ``weight`` columns, and ``size`` is a document's token count. ``budget`` is the
    number of tokens to allocate across sources and defaults to the corpus size. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight. Each source is repeated for as
    many full epochs as fit its target. For the remainder, :func:`fit_budget` sets how many documents of each size
    to sample, and ``seed`` determines which ones.

    - Null is treated as a regular source. Sources without a positive weight are excluded, and duplicate weight
      entries for a source are summed.
    - Null or negative sizes are treated as 0. These documents are included only in full epochs of their source.
    - With unique ids, the result is deterministic for the given rows and seed. Rows with duplicate or null ids
      are sampled individually in input order.
    """
    size = greatest(size.cast("bigint"), lit(0))
    sampling_key = struct(
        xxhash64(lit(seed), column(id_column)).alias("lot"),
        monotonically_increasing_id().alias("place"),
    )
    packed = pack_columns(
        docs,
        key=struct(column(source_column).alias("source"), size.alias("size")),
        draw=sampling_key,
    )
    plan = _plan_by_size(packed.drop("row"), weights, budget, max_epochs, seed)
    is_sampled = coalesce(col("draw") <= col("last_draw"), lit(False))
    return unpack_columns(
        join_results(packed, plan),
        size=col("key.size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=col("epochs") + is_sampled.cast("bigint"),
    )


def mix(
    docs: DataFrame, weights: DataFrame, size: Column, **options: object
) -> DataFrame:
    """Repeat each row by its ``copies`` count from :func:`plan_mix`. Accepts the same options."""
    column_mapping = {
        "doc_id": options.pop("id_column", "doc_id"),
        "source": options.pop("source_column", "source"),
    }
    packed = pack_columns(
        docs,
        size=size,
        **{alias: column(name) for alias, name in column_mapping.items()},
    )
    planned = plan_mix(packed, weights, col("size"), **options)
    return unpack_columns(
        planned.select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )


@materialized
def _plan_by_size(
    draws: DataFrame,
    weights: DataFrame,
    budget: float | None,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Build a sampling plan with one row per source and document size.

    Documents up to and including the ``last_draw`` cutoff get one extra copy on top of ``epochs``. The plan is
    small, so joining it does not shuffle document text.
    """
    draws = materialize(draws)
    histogram = materialize(draws.groupBy("key").count().select("key.*", "count"))
    targets = _compute_source_targets(histogram, weights, budget, max_epochs)
    quotas = _with_quotas(lookup(targets, "source").join(histogram), seed)
    keyed_quotas = materialize(
        quotas.withColumn("key", struct("source", "size")).drop(
            "source", "size", "count"
        )
    )
    ranked = with_row_number(draws.select("key", "draw.*"), ["lot", "place"], ["key"])
    cutoffs = lookup(keyed_quotas, "key").join(
        ranked, "inner", expr("position = greatest(quota, 1)"), sample_from=draws
    )
    cutoff_key = when(col("quota") > 0, struct("lot", "place"))
    return cutoffs.select(
        "key", "source_size", "target", "epochs", cutoff_key.alias("last_draw")
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Allocate token targets by weighted water-filling until the budget is exhausted or every source is capped."""
    is_valid_weight = (col("weight") > 0) & (col("weight") < float("inf"))
    valid_weights = (
        weights.where(is_valid_weight)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = histogram.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    sources = materialize(
        lookup(valid_weights, "source").join(source_sizes).fillna({"weight": 0.0})
    )
    token_cap = col("source_size") * max_epochs
    weight = col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = token_cap <= weight * tokens_per_weight
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            total("source_size"),
            total(when(is_capped, token_cap)),
            total(when(~is_capped, weight)),
        ).first()
        next_rate = (
            uncapped_weight
            and ((total_tokens if budget is None else budget) - capped_tokens)
            / uncapped_weight
        )
        if next_rate <= tokens_per_weight:
            return sources.select(
                "source",
                "source_size",
                least(token_cap, weight * tokens_per_weight).alias("target"),
            )
        tokens_per_weight = next_rate


def _with_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Add the number of full ``epochs`` per source and the ``quota`` of extra documents to sample per size.

    A source of n tokens has at most sqrt(2 n) distinct sizes, so even a large source's histogram fits in one task.
    """

    def compute_source_quotas(size_counts: pa.Table) -> pa.Table:
        size_counts = size_counts.sort_by("size")
        source_size, target = (
            size_counts[name][0].as_py() for name in ("source_size", "target")
        )
        epochs, remainder = divmod(round(target), source_size or 1)
        quotas = fit_budget(
            size_counts["size"].to_numpy(),
            size_counts["count"].to_numpy(),
            remainder,
            seed,
        )
        return size_counts.append_column(
            "epochs", [np.full(len(quotas), epochs)]
        ).append_column("quota", [quotas])

    schema = histogram.selectExpr(
        "*", "0L AS epochs", "0L AS quota"
    ).schema.toNullable()
    return histogram.groupBy("source").applyInArrow(compute_source_quotas, schema)


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size to sample, up to ``counts``, so their sizes sum to ``budget``.

    All but the last :data:`KNAPSACK_TOKENS` tokens are allocated proportionally to preserve the size
    distribution. A bounded knapsack then fills the remaining budget as closely as possible from the unselected
    documents, breaking ties in favor of the lower total.
    """
    rng = np.random.default_rng(seed % 2**64)
    counts = np.where(sizes > 0, counts, 0)
    proportional_budget = max(budget - KNAPSACK_TOKENS, 0)
    fractional_quotas = counts * min(proportional_budget / max(sizes @ counts, 1), 1)
    # Stochastic rounding avoids bias against rare sizes. Undo round-ups that exceed the proportional budget.
    quotas = np.minimum(
        (fractional_quotas + rng.random(len(sizes))).astype(np.int64), counts
    )
    rounded_up = rng.permutation(np.flatnonzero(quotas > fractional_quotas))
    reclaimed_tokens = np.cumsum(sizes[rounded_up]) - sizes[rounded_up]
    quotas[rounded_up[reclaimed_tokens < sizes @ quotas - proportional_budget]] -= 1
    return quotas + _solve_knapsack(
        sizes, counts - quotas, int(budget - sizes @ quotas), rng
    )


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total size is closest to the budget, using subset-sum dynamic programming."""
    max_sum = budget + min(budget, int(sizes.max(initial=0)))
    bundles = [
        (size_index, n_docs)
        for size_index, count in enumerate(counts.tolist())
        for n_docs in _bundle_sizes(count)
    ]
    rng.shuffle(bundles)
    is_reachable = np.arange(max_sum + 1) == 0
    backpointers = np.zeros(max_sum + 1, np.int32)
    for bundle_index, (size_index, n_docs) in enumerate(bundles):
        if is_reachable[budget]:
            break
        if (tokens := sizes[size_index] * n_docs) <= max_sum:
            new_sums = (
                np.flatnonzero(is_reachable[:-tokens] & ~is_reachable[tokens:]) + tokens
            )
            is_reachable[new_sums], backpointers[new_sums] = True, bundle_index

    sums = np.flatnonzero(is_reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros_like(counts)
    while remaining:
        size_index, n_docs = bundles[backpointers[remaining]]
        selected_counts[size_index] += n_docs
        remaining -= sizes[size_index] * n_docs
    return selected_counts


def _bundle_sizes(count: int) -> Iterator[int]:
    """Split ``count`` into powers of two plus a remainder, so every integer up to ``count`` is a subset sum."""
    bundle_size = 1
    while count > 0:
        yield min(bundle_size, count)
        count -= bundle_size
        bundle_size *= 2

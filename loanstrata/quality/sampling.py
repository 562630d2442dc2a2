"""Reproducible random sampling for manual audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from loanstrata.operators.events import with_risk_columns
from loanstrata.operators.top import top_n_per_key
from loanstrata.sources.extract import Extract

AUDIT_STRATA = ("cohort_month", "is_in_default")
AUDIT_COLUMNS = ("event_id", "loan_id", "event_time", "outstanding_balance")


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows uniformly from each stratum without replacement.

    Each row gets a sample key from a hash of its values, and the rows with the smallest keys are selected, so the
    sample depends only on the data and the seed. Adds ``draw`` (rank within the stratum), ``stratum_rows``
    (stratum size) and ``weight`` (the number of rows that each sampled row represents).
    """
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    row_hash = xxhash64(lit(seed), *df.columns, *map(isnull, df.columns))
    candidates = row_counts.withColumn("_ticket", row_hash).withColumn(
        "_lot", explode(_smallest_sample_keys(col("_ticket"), col("_copies"), size))
    )
    sampled = top_n_per_key(candidates, strata, ["_lot", "_ticket"], size, "draw")

    sizes = (
        df.groupBy(*strata)
        .count()
        .select(struct(*strata).alias("_stratum"), col("count").alias("_rows"))
    )
    return sampled.join(sizes, struct(*strata) == col("_stratum")).select(
        *strata,
        "draw",
        col("_rows").alias("stratum_rows"),
        (col("_rows") / least("_rows", lit(size))).alias("weight"),
        *(name for name in df.columns if name not in strata),
    )


def _smallest_sample_keys(row_hash: Column, num_copies: Column, size: int) -> Column:
    """Return up to ``size`` of the smallest values among ``num_copies`` independent sample keys.

    The keys are exponentially distributed, so the spacings between the order statistics of ``n`` keys are also
    exponential, with rates ``n``, ``n - 1`` and so on. The cost therefore depends on ``size``, however many
    duplicates a row has.
    """

    def draw_spacing(rank: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(row_hash, rank), 11) + 1) / float(2**53)
        return -log(uniform) / (num_copies - rank + 1)

    def compute_sample_key(rank: Column) -> Column:
        return aggregate(
            sequence(lit(1), rank), lit(0.0), lambda acc, i: acc + draw_spacing(i)
        )

    sample_keys = transform(
        sequence(lit(1), least(num_copies, lit(size)).cast("int")), compute_sample_key
    )
    return when(num_copies == 1, array(draw_spacing(lit(1)))).otherwise(sample_keys)


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted sample of events, stratified by month and default status."""
    events = with_risk_columns(Extract(spark, data_dir).events())
    return stratified_sample(
        events.select(*AUDIT_STRATA, *AUDIT_COLUMNS), AUDIT_STRATA, size, seed
    )

"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number

from loanstrata.operators.running import with_row_number


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Rows are sorted by ``order_by`` ascending with nulls last. For small limits, Spark applies the per-key limit
    in each task before the shuffle. Above its window group limit threshold it would send each entire group
    to a single task, so range bucketing is used instead.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*keys).orderBy(*map(asc_nulls_last, order_by))
        ranked_df = df.withColumn(rank_col, row_number().over(window))
    else:
        ranked_df = with_row_number(df, order_by, keys, rank_col)
    return ranked_df.where(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )

"""Merge-on-read of a table's pending, uncompacted changes. See :mod:`loanstrata.sources.keyed`."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, equal_null, struct

from loanstrata.functions.text import quoted
from loanstrata.operators.lookup import fits_broadcast
from loanstrata.operators.pick import max_row_per_key
from loanstrata.operators.union import union_by_name
from loanstrata.sources.files import StoragePath

CHANGES_DIR = "_changes"
MERGE_RULE_FILE = f"{CHANGES_DIR}/rule.json"
# Columns present only in change records: the revision number, and a flag that is false for tombstones.
REVISION, IS_LIVE = "_revision", "_is_live"


class MergeRule(NamedTuple):
    """Rule for deduplicating on ``keys``: keep the greatest row by the SQL expressions ``by``, then by all columns."""

    keys: Sequence[str]
    by: Sequence[str]

    def winners(self, df: DataFrame) -> DataFrame:
        """Return the top-ranked row per key, including tombstones. Ordering columns missing from ``df`` are ignored."""
        ordering = {
            expr if expr.isidentifier() else f"_rank_{i}": expr
            for i, expr in enumerate(self.by)
        }
        derived = {
            name: F.expr(expr) for name, expr in ordering.items() if name != expr
        }
        ranked = df.withColumns(derived)
        return max_row_per_key(
            ranked, self.keys, [name for name in ordering if name in ranked.columns]
        ).drop(*derived)


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the change metadata columns."""
    return (
        df.where(f"{IS_LIVE} IS NOT FALSE").drop(REVISION, IS_LIVE)
        if IS_LIVE in df.columns
        else df
    )


def read_pending_changes(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read a table's pending changes as one DataFrame per schema."""
    schema_dirs = sorted(StoragePath(spark, path).glob(f"{CHANGES_DIR}/schema-*"))
    return [
        spark.read.parquet(folder)
        for folder in schema_dirs
        if any(StoragePath(spark, folder).glob("*.parquet"))
    ]


def apply_pending_changes(base_df: DataFrame, path: str) -> DataFrame:
    """Merge pending changes into a table. Unchanged rows are not shuffled if the changed keys can be broadcast."""
    spark = base_df.sparkSession
    if not (changes := read_pending_changes(spark, path)):
        return base_df
    rule = MergeRule(*(StoragePath(spark, path) / MERGE_RULE_FILE).read_json())
    versions = union_by_name([base_df, *changes])
    changed_keys = union_by_name(changes).select(
        struct(*map(quoted, rule.keys)).alias("_changed")
    )
    if not fits_broadcast(changed_keys):
        return drop_tombstones(rule.winners(versions))
    join_condition = [
        equal_null(quoted(key), col("_changed")[key]) for key in rule.keys
    ]
    unchanged, changed = (
        versions.join(broadcast(changed_keys), join_condition, how)
        for how in ("anti", "semi")
    )
    return drop_tombstones(unchanged.union(rule.winners(changed)))

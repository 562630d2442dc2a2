"""Parquet tables with upserts by key, whose cost scales with the size of the update rather than the table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import IntegralType

from loanstrata.operators.union import union_by_name
from loanstrata.sources.changes import (
    CHANGES_DIR,
    IS_LIVE,
    REVISION,
    MERGE_RULE_FILE,
    MergeRule,
    read_pending_changes,
    drop_tombstones,
)
from loanstrata.sources.files import StoragePath
from loanstrata.sources.staging import prepare_to_write, rewrite
from loanstrata.sources.tables import has_data, read_table, replace_table

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPEN_COST_BYTES = 4 << 20
_NEGLIGIBLE_COST = 64 * _OPEN_COST_BYTES


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per value of ``keys``: the greatest by the SQL expressions ``by``.

    An upsert only appends rows under ``_changes``, and :func:`~loanstrata.sources.tables.read_table` deduplicates
    them. The merge is idempotent and order-independent, so upserts can be retried, reordered or interrupted at any
    point. They may also add columns or change types, which readers widen. Changes are compacted once they cost as
    much to read as the base table. Other tools see a plain Parquet table as of the last compaction (:func:`fold`).
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    by: Sequence[str] = (REVISION, IS_LIVE)

    def is_keyed(self) -> bool:
        """Return whether the table is known to have one row per key."""
        return self._rule_file().exists()

    def read(self) -> DataFrame:
        """Read the table with pending changes applied."""
        return read_table(self.spark, self.path)

    def read_to_update(
        self, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | None:
        """Read and merge only the keys selected by ``key_filter``. Returns None before the initial load."""
        prepare_to_write(self.spark, self.path)
        if not has_data(self.spark, self.path):
            return None
        versions = union_by_name(
            [
                self.spark.read.parquet(self.path),
                *read_pending_changes(self.spark, self.path),
            ]
        )
        return drop_tombstones(self._winners(key_filter(versions)))

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by key. The initial load creates the table, or converts a plain table at the same path."""
        prepare_to_write(self.spark, self.path)
        if not has_data(self.spark, self.path):
            self.load(df)
            return
        base_df = self.spark.read.parquet(self.path)
        self._refuse_other_keys(base_df, df)
        if not self.is_keyed():
            self.load(union_by_name([base_df, df]))
            return
        schema_hash = sha256(df.schema.simpleString().encode()).hexdigest()[:16]
        self._winners(df).write.parquet(
            f"{self.path}/{CHANGES_DIR}/schema-{schema_hash}", mode="append"
        )
        pending_cost = self._read_cost(f"{self.path}/{CHANGES_DIR}")
        if pending_cost > max(
            self._read_cost(self.path) - pending_cost, _NEGLIGIBLE_COST
        ):
            fold(self.spark, self.path)

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, deduplicated by key. ``df`` may be derived from the table itself."""
        write = rewrite if has_data(self.spark, self.path) else replace_table
        write(drop_tombstones(self._winners(df)), self.path)
        self._rule_file().write_json(MergeRule(self.keys, self.by))

    def _winners(self, df: DataFrame) -> DataFrame:
        return MergeRule(self.keys, self.by).winners(df)

    def _refuse_other_keys(self, base_df: DataFrame, updates_df: DataFrame) -> None:
        for key in self.keys:
            key_types = {df.schema[key].dataType for df in (base_df, updates_df)}
            if len(key_types) > 1 and not all(
                isinstance(key_type, IntegralType) for key_type in key_types
            ):
                raise TypeError(
                    f"The key {key} of {self.path} cannot change its type, as that could merge rows"
                )

    def _read_cost(self, path: str) -> int:
        file_count, total_bytes = StoragePath(self.spark, path).usage()
        return total_bytes + file_count * _OPEN_COST_BYTES

    def _rule_file(self) -> StoragePath:
        return StoragePath(self.spark, self.path) / MERGE_RULE_FILE


def revision(
    revision_number: int, upserts: DataFrame, deletes: DataFrame | None = None
) -> DataFrame:
    """Build a change set for a :class:`KeyedTable` that uses the default ``by``.

    The change set deletes the keys in ``deletes``, then applies ``upserts``. It supersedes all lower revisions.
    """
    changes = upserts.withColumn(IS_LIVE, lit(True))
    if deletes is not None:
        changes = changes.union(deletes.select(*upserts.columns, lit(False)))
    return changes.withColumn(REVISION, lit(revision_number).cast("bigint"))


def before_revision(revision_number: int, versions: DataFrame) -> DataFrame:
    """Exclude pending changes at or after ``revision_number``. For use with :meth:`KeyedTable.read_to_update`."""
    if REVISION not in versions.columns:
        return versions
    return versions.where(isnull(REVISION) | (col(REVISION) < revision_number))


def fold(spark: SparkSession, path: str) -> None:
    """Compact pending changes into the table at ``path``. The next writer completes an interrupted compaction."""
    prepare_to_write(spark, path)
    if read_pending_changes(spark, path):
        rule_file = StoragePath(spark, path) / MERGE_RULE_FILE
        rule = rule_file.read_json()
        rewrite(read_table(spark, path), path)
        rule_file.write_json(rule)

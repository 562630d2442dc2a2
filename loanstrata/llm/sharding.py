"""Size-balanced sharding over a fixed ring of virtual slots, using only DataFrame operations.

A record's slot is determined by its hash and never changes. A small, versioned map assigns slots to shards.
When the data or the shard count changes, a few slots are reassigned to other shards, and all other records
stay in place.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from loanstrata.llm.rows import column, pack_columns, unpack_columns
from loanstrata.operators.running import with_row_number
from loanstrata.operators.skew import shuffle_tasks
from loanstrata.sources.files import StoragePath

NUM_SLOTS = 8192


@dataclass(frozen=True)
class SlotMap:
    """A versioned assignment of slots to ``shards`` shards: slot ``i`` belongs to shard ``owners[i]``."""

    version: int
    shards: int
    owners: list[int]

    @staticmethod
    def load(
        spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load the given version, by default the latest. Return None if it does not exist."""
        paths = StoragePath(spark, folder).glob(
            "v*.json" if version is None else _version_file_name(version)
        )
        path = max(paths, default=None)
        return SlotMap(**StoragePath(spark, path).read_json()) if path else None

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version. Earlier versions are retained for the shards that were written with them."""
        path = StoragePath(spark, folder) / _version_file_name(self.version)
        if path.exists():
            raise FileExistsError(f"{path} was written by another run")
        path.write_json(asdict(self))

    def rebalanced(
        self, slot_bytes: Sequence[int], num_shards: int, tolerance: float
    ) -> "SlotMap":
        """Return the next version, rebalanced for the given slot sizes, or ``self`` if nothing changes.

        Unassigned slots go to the least loaded shards, largest slot first. Then, while any shard deviates from the
        mean by more than the fraction ``tolerance``, the least loaded shard receives a slot from the most loaded
        shard that has a small enough one.
        """
        shard_slots = [[] for _ in range(num_shards)]
        unassigned = []
        for slot, owner in enumerate(self.owners):
            (shard_slots[owner] if 0 <= owner < num_shards else unassigned).append(slot)
        _assign_slots_greedily(
            sorted(unassigned, key=slot_bytes.__getitem__, reverse=True),
            shard_slots,
            slot_bytes,
        )
        _rebalance_shards(shard_slots, slot_bytes, tolerance)
        owners = [
            shard
            for _, shard in sorted(
                (slot, shard)
                for shard, slots in enumerate(shard_slots)
                for slot in slots
            )
        ]
        return (
            self
            if (num_shards, owners) == (self.shards, self.owners)
            else SlotMap(self.version + 1, num_shards, owners)
        )


def _version_file_name(version: int) -> str:
    return f"v{version:08d}.json"


def _compute_shard_loads(
    shard_slots: list[list[int]], slot_bytes: Sequence[int]
) -> list[int]:
    return [sum(slot_bytes[slot] for slot in slots) for slots in shard_slots]


def _assign_slots_greedily(
    slots: list[int], shard_slots: list[list[int]], slot_bytes: Sequence[int]
) -> None:
    load_heap = [
        (load, shard)
        for shard, load in enumerate(_compute_shard_loads(shard_slots, slot_bytes))
    ]
    heapify(load_heap)
    for slot in slots:
        load, least_loaded = load_heap[0]
        heapreplace(load_heap, (load + slot_bytes[slot], least_loaded))
        # Distribute empty slots round-robin, since future records will hash to them.
        shard_slots[
            least_loaded if slot_bytes[slot] else slot % len(shard_slots)
        ].append(slot)


def _rebalance_shards(
    shard_slots: list[list[int]], slot_bytes: Sequence[int], tolerance: float
) -> None:
    loads = _compute_shard_loads(shard_slots, slot_bytes)
    mean = sum(loads) / len(loads)
    while max(max(loads) - mean, mean - min(loads)) > tolerance * mean:
        target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
        for source in reversed(sources):
            load_gap = loads[source] - loads[target]
            if movable_slots := [
                slot
                for slot in shard_slots[source]
                if 0 < 2 * slot_bytes[slot] <= load_gap
            ]:
                break
        else:
            return
        slot = max(movable_slots, key=slot_bytes.__getitem__)
        shard_slots[source].remove(slot)
        shard_slots[target].append(slot)
        loads[source] -= slot_bytes[slot]
        loads[target] += slot_bytes[slot]


def record_bytes(text: Column | str) -> Column:
    """Return the text's size in UTF-8 bytes (0 for null), plus one byte for the record terminator."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    map_folder: str,
    key_columns: Sequence[str] = ("doc_id", "text"),
    text_column: str = "text",
    slots: int = NUM_SLOTS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard``, ``position`` (0-based, within the shard) and ``map_version``.

    If needed, the latest map in ``map_folder`` is rebalanced to bring every shard's size within the fraction
    ``tolerance`` of the mean, and saved as a new version. ``slots`` applies only to the first version, and should
    be a few hundred times the maximum expected shard count. One aggregate row per slot is collected to the driver.

    - Rows with equal ``key_columns`` share a slot and get consecutive positions. Null is treated as a regular
      value. With the default key, copies of a text spread across all shards, as do texts that share an id.
    - Slots are never split, so balance is limited by the largest slot: a very long text or a heavily duplicated
      row can make its shard larger than the others.
    - An empty input saves a map that distributes the slots evenly.
    """
    spark = docs.sparkSession
    previous_map = SlotMap.load(spark, map_folder) or SlotMap(0, 0, [-1] * slots)
    slots = len(previous_map.owners)
    if not 1 <= num_shards <= slots:
        raise ValueError(f"The number of shards must be from 1 to {slots}")

    record_hash = xxhash64(*map(column, key_columns))
    hashed = pack_columns(
        docs, size=record_bytes(column(text_column)), hash=record_hash
    )
    with_slot = hashed.withColumn("slot", pmod("hash", lit(slots)).cast("int"))
    slot_bytes = [0] * slots
    slot_row_counts = [0] * slots
    for slot, size, row_count in (
        with_slot.groupBy("slot").agg(F.sum("size"), count("*")).collect()
    ):
        slot_bytes[slot], slot_row_counts[slot] = size, row_count

    current_map = previous_map.rebalanced(slot_bytes, num_shards, tolerance)
    if current_map is not previous_map:
        current_map.save(spark, map_folder)
    return unpack_columns(
        _number_rows_in_slot(with_slot, slot_row_counts),
        size=col("size"),
        virtual_slot=col("slot"),
        shard=_lookup_by_slot(current_map.owners).cast("int"),
        position=_lookup_by_slot(_compute_slot_offsets(current_map, slot_row_counts))
        + col("number")
        - 1,
        map_version=lit(current_map.version),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard, with files in position order."""
    ordered = sharded.repartitionByRange("shard", "position").sortWithinPartitions(
        "shard", "position"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _number_rows_in_slot(df: DataFrame, slot_row_counts: Sequence[int]) -> DataFrame:
    """Add a 1-based row ``number`` within each slot. Skewed slots too large for one task are numbered in slices."""
    rows_per_task = sum(slot_row_counts) / min(shuffle_tasks(df), len(slot_row_counts))
    if max(slot_row_counts) > 2 * rows_per_task + 1:
        return with_row_number(df, ["hash"], ["slot"], "number")
    return df.withColumn(
        "number", row_number().over(Window.partitionBy("slot").orderBy("hash"))
    )


def _compute_slot_offsets(
    slot_map: SlotMap, slot_row_counts: Sequence[int]
) -> list[int]:
    shard_row_counts = [0] * slot_map.shards
    offsets = []
    for shard, row_count in zip(slot_map.owners, slot_row_counts, strict=True):
        offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += row_count
    return offsets


def _lookup_by_slot(values: Sequence[int]) -> Column:
    """Look up ``values[slot]`` for each row. The list is embedded in the query plan as a single literal."""
    return from_json(lit(json.dumps(values)), "array<bigint>")[col("slot")]

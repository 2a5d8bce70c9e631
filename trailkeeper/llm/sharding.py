"""Sharding through fixed virtual slots.

Unless its key is hot, a record's slot depends only on that key and never changes. A small versioned map assigns
each slot to a shard, so rebalancing updates the map and moves only the records in reassigned slots. Records
are processed with DataFrame functions only; just one row per slot is collected to the driver.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailkeeper.llm.floods import SkewedKeys
from trailkeeper.llm.runtime import unique_column_name
from trailkeeper.sources.filesystem import FileSystem

VIRTUAL_SLOTS = 8192


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map: `owners[slot]` is the shard that owns the slot."""

    version: int
    shards: int
    owners: list[int]


class SlotMapStore:
    """Stores each version of a slot map as an immutable JSON file in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = FileSystem(spark, path)
        self._path = path

    def latest(self) -> SlotMap | None:
        version_paths = self._files.glob(f"{self._path}/slots-*.json")
        return self._load(max(version_paths)) if version_paths else None

    def read(self, version: int) -> SlotMap:
        return self._load(self._file(version))

    def publish(self, slot_map: SlotMap) -> None:
        """Store a new version. If two writers publish the same version, the second fails."""
        self._files.publish_text(
            self._file(slot_map.version), json.dumps(asdict(slot_map))
        )

    def _file(self, version: int) -> str:
        return f"{self._path}/slots-{version:010d}.json"

    def _load(self, path: str) -> SlotMap:
        return SlotMap(**json.loads(self._files.read_text(path)))


def shard_records(
    records: DataFrame,
    keys: Sequence[str],
    size_col: str,
    num_shards: int,
    store: SlotMapStore,
    num_slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.01,
    hot_key_threshold: int = 32,
) -> DataFrame:
    """Add `virtual_slot`, `shard`, `position` (consecutive from 0 within each shard) and `map_version`.

    `size_col` is summed per slot, and the stored map is rebalanced so that shard totals are nearly equal; see
    `rebalance`. A changed map is stored as the next version. `num_slots` applies only to a new store.

    Records with equal `keys` share a slot and get adjacent positions. A key is hot if its record count exceeds both
    `hot_key_threshold` and a millionth of the total; its records are salted across all slots, even if they are exact
    duplicates. Null keys are hashed like other values, and a null size counts as zero. Empty input produces a
    round-robin map. The new columns replace any of the same name.
    """
    stored_map = store.latest()
    num_slots = len(stored_map.owners) if stored_map else num_slots
    if not 1 <= num_shards <= num_slots:
        raise ValueError(f"shards must be between 1 and the {num_slots} slots")
    salt_col = unique_column_name(records, "salt")
    records = SkewedKeys(records, keys, hot_key_threshold).salted(salt_col)
    slot = F.pmod(F.xxhash64(*keys, salt_col), F.lit(num_slots)).cast("int")
    sizes, counts = [0] * num_slots, [0] * num_slots
    for slot_id, total_size, row_count in (
        records.groupBy(slot).agg(F.sum(size_col), F.count("*")).collect()
    ):
        sizes[slot_id], counts[slot_id] = total_size or 0, row_count

    slot_map = rebalance(stored_map, sizes, num_shards, tolerance)
    if slot_map is not stored_map:
        store.publish(slot_map)
    position_in_slot = (
        F.row_number().over(Window.partitionBy(slot).orderBy(*keys, salt_col)) - 1
    )
    return records.withColumns(
        {
            "virtual_slot": slot,
            "shard": _slot_lookup(slot_map.owners)[slot].cast("int"),
            "position": _slot_lookup(_slot_start_offsets(slot_map, counts))[slot]
            + position_in_slot,
            "map_version": F.lit(slot_map.version),
        }
    ).drop(salt_col)


def rebalance(
    previous: SlotMap | None,
    sizes: Sequence[int],
    num_shards: int,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return the next version of the map, or `previous` itself if it is already balanced or cannot be improved.

    No slots move if the shard count is unchanged and no shard exceeds the mean load by more than `tolerance`. Otherwise
    each shard keeps the slots that fit within the mean, and the rest go, largest first, to the least-loaded shard.
    """
    mean_load = sum(sizes) / num_shards
    same_shard_count = previous is not None and previous.shards == num_shards
    if same_shard_count and _max_shard_load(previous.owners, sizes) <= mean_load * (
        1 + tolerance
    ):
        return previous

    owners = list(previous.owners) if previous else [num_shards] * len(sizes)
    loads, unassigned_slots = [0] * num_shards, []
    for slot in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        owner = owners[slot]
        if not sizes[slot]:
            owners[slot] = owner if owner < num_shards else slot % num_shards
        elif owner < num_shards and (
            not loads[owner] or loads[owner] + sizes[slot] <= mean_load
        ):
            loads[owner] += sizes[slot]
        else:
            unassigned_slots.append(slot)

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[slot], owners[slot]))
    if same_shard_count and _max_shard_load(owners, sizes) >= _max_shard_load(
        previous.owners, sizes
    ):
        return previous
    return SlotMap(previous.version + 1 if previous else 1, num_shards, owners)


def _max_shard_load(owners: Sequence[int], sizes: Sequence[int]) -> int:
    loads = [0] * (max(owners) + 1)
    for owner, size in zip(owners, sizes):
        loads[owner] += size
    return max(loads)


def _slot_start_offsets(slot_map: SlotMap, counts: Sequence[int]) -> list[int]:
    """Return each slot's start offset in its shard, so records can be numbered without a shard-wide window."""
    shard_counts, offsets = [0] * slot_map.shards, []
    for owner, row_count in zip(slot_map.owners, counts):
        offsets.append(shard_counts[owner])
        shard_counts[owner] += row_count
    return offsets


def _slot_lookup(values: Sequence[int]) -> Column:
    """Build a constant array. Constant-folding a split string is far faster than passing thousands of literals."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")

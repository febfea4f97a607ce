"""Sharding by hierarchical weighted rendezvous hashing.

A key is routed from region to rack to shard. At each level, every child draws an exponential waiting time
from a hash of the key and its own name, with its weight as the rate, and the minimum is selected. Draws are
independent across children, so changing weights only moves keys into or out of the affected subtrees.

A plain tree has one drawback: adding a shard increases the weight of its whole region, and the keys that move
there also spread over the region's existing shards. To avoid this, a tree may contain *reserved* shards, which
have weight but reject keys. On rejection, the region draws its next waiting time and selection is retried. Load
stays proportional to the weights of the active shards, and activating a shard only moves keys into that shard.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.errors import InvalidSettingError
from caseflow.functions.sql import identifier
from caseflow.llm.arrays import hash_integers, hash_texts
from caseflow.llm.records import unwrap_records, wrap_records
from caseflow.llm.tasks import with_computed
from caseflow.operators.ordering import FINE_SEGMENT_ROWS, OrderedGroups
from caseflow.schema import SEED
from caseflow.storage.scratch import materialize


class Shard(NamedTuple):
    """A leaf of the shard tree. Rack names are scoped to their region."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    is_reserved: bool = False


class _Level:
    """One tree level, stored as a matrix with a row of children per parent. Padding entries have zero weight."""

    def __init__(self, shards: Sequence[Shard], depth: int):
        weights: dict[tuple, float] = Counter()
        for shard in shards:
            weights[shard[:depth]] += shard.weight
        children_by_parent = defaultdict(list)
        for node, path in enumerate(weights):
            children_by_parent[path[:-1]].append(node)
        max_children = max(map(len, children_by_parent.values()))
        self.children = np.array(
            [
                nodes + [-1] * (max_children - len(nodes))
                for nodes in children_by_parent.values()
            ]
        )
        self._names = hash_texts(pa.array(map(repr, weights), pa.string()))[
            self.children
        ]
        self._mean_waits = np.array(
            [*(1 / weight for weight in weights.values()), np.inf]
        )[self.children]

    def waits(self, keys: np.ndarray, parents: np.ndarray) -> np.ndarray:
        """For each key, return the exponential waiting time of every child of its parent node."""
        bits = hash_integers(keys[:, None] ^ self._names[parents]) >> np.uint64(12)
        return -np.log((bits + 0.5) / 2**52) * self._mean_waits[parents]

    def choose(self, keys: np.ndarray, parents: np.ndarray) -> np.ndarray:
        """For each key, select the child of its parent node with the shortest waiting time."""
        return self.children[parents, self.waits(keys, parents).argmin(axis=1)]


class ShardTree:
    """A hierarchy of regions, racks and shards. A region's or rack's weight is the sum of its shard weights."""

    def __init__(self, shards: Sequence[Shard]):
        if all(shard.is_reserved for shard in shards) or not all(
            shard.weight > 0 for shard in shards
        ):
            raise InvalidSettingError(
                "a shard tree needs an open shard, and weights above 0"
            )
        if len({shard.number for shard in shards}) < len(shards):
            raise InvalidSettingError("shard numbers must be unique")
        shards = sorted(shards)
        self._levels = [_Level(shards, depth) for depth in (1, 2, 3)]
        self._is_reserved = np.array([shard.is_reserved for shard in shards])
        self._places = pa.array(
            [shard[:3] for shard in shards],
            pa.struct(
                {"region": pa.string(), "rack": pa.string(), "shard": pa.int32()}
            ),
        )

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 4
    ) -> ShardTree:
        """Build a tree of equally weighted shards 0 to ``num_shards`` - 1, filling racks and regions in order.

        The rest of the last region is reserved. For any shard count, adding a shard only moves keys into that shard.
        """
        region_size = shards_per_rack * racks_per_region
        return cls(
            [
                Shard(
                    f"region-{n // region_size}",
                    f"rack-{n % region_size // shards_per_rack}",
                    n,
                    1.0,
                    n >= num_shards,
                )
                for n in range(num_shards + -num_shards % region_size)
            ]
        )

    def locate(self, hashes: pa.Array) -> pa.Array:
        """Return the region, rack and shard of each hashed key."""
        regions, racks, shards = self._levels
        keys = hashes.to_numpy().view(np.uint64)
        root = np.zeros(len(keys), int)
        leaves = np.zeros(len(keys), int)
        pending = np.arange(len(keys))
        arrival_times = regions.waits(keys, root)
        # Each region has its own hash chain, so rejections in one region do not affect the others.
        seeds = np.repeat(keys[:, None], arrival_times.shape[1], axis=1)
        while len(pending):
            region = arrival_times[pending].argmin(axis=1)
            seed = seeds[pending, region]
            leaves[pending] = shards.choose(seed, racks.choose(seed, region))
            is_rejected = self._is_reserved[leaves[pending]]
            pending = pending[is_rejected]
            region = region[is_rejected]
            seed = hash_integers(seed[is_rejected])
            seeds[pending, region] = seed
            arrival_times[pending, region] += regions.waits(seed, root[pending])[
                np.arange(len(pending)), region
            ]
        return self._places.take(leaves)


def assign_shards(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", seed: int = SEED
) -> DataFrame:
    """Add or replace the ``region``, ``rack`` and ``shard`` columns without a shuffle.

    The assignment depends only on the key, tree and seed, so rows with the same key, including null, are
    co-located regardless of their text. Empty input gives empty output.
    """
    hashed = wrap_records(df, hashed=f"xxhash64({seed}, {identifier(key)})")
    assigned = with_computed(
        hashed, "place", tree.locate, "hashed", "region string, rack string, shard int"
    )
    return unwrap_records(
        assigned, region="place.region", rack="place.rack", shard="place.shard"
    )


def number_slots(sharded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``slot``, a contiguous zero-based row number within each shard, ordered by a hash of the key.

    Rows with the same key get adjacent slots. Numbering is distributed across tasks, so shards can be any size.
    """
    wrapped = wrap_records(
        sharded,
        shard="shard",
        turn=f"xxhash64({identifier(key)})",
        tie="monotonically_increasing_id()",
    )
    ordered = OrderedGroups(
        materialize(wrapped, "sharded"), ["shard"], ["turn", "tie"], FINE_SEGMENT_ROWS
    )
    return unwrap_records(ordered.numbered("place"), slot="place - 1")


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by region, rack and shard. Each file holds a sorted range of slots."""
    partition_columns = ["region", "rack", "shard"]
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        *partition_columns, "slot"
    )
    ordered.write.partitionBy(*partition_columns).parquet(path)

"""Find MinHash LSH band buckets that contain at least two nodes.

Nearly every band key is unique, and one Spark row per key would be larger than the texts themselves. Keys are
therefore shuffled to their shards in compressed blocks, and only colliding keys become rows. The full set of keys
is never joined.

When several nodes share a bucket within one input batch, only one is sent to that bucket's shard. The others are
already known to collide and are salted to spread them evenly, so a skewed bucket never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from optionbook.llm.arrays import Batches, lists_to_matrix, mix64, run_offsets
from optionbook.llm.word_routes import (
    BLOCK_SCHEMA,
    RoutedBlocks,
    ShuffleStage,
    blocks_to_batch,
    group_blocks_by_shard,
    relayed,
    route,
)
from optionbook.llm.word_shards import Block, compress_columns, unpack
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

SHARD_ENTRIES = 500_000

# Keys that match in this many bits share a bucket. A false positive only adds a candidate that is rejected later.
_KEY_BITS = 48

# An entry's role within its bucket in one batch: the only entry, the first of several, or a subsequent one.
_ALONE, _FIRST, _FURTHER = range(3)


def _assign_roles(buckets: np.ndarray) -> np.ndarray:
    order = np.argsort(buckets, kind="stable")
    duplicate_positions = np.flatnonzero(np.diff(buckets[order]) == 0)
    roles = np.full(len(buckets), _ALONE, np.int8)
    roles[order[duplicate_positions]] = _FIRST
    roles[order[duplicate_positions + 1]] = _FURTHER
    return roles


class _BucketEntries(NamedTuple):
    bucket: np.ndarray
    node: np.ndarray
    role: np.ndarray

    @staticmethod
    def of(sketches: pa.RecordBatch) -> _BucketEntries:
        keys = lists_to_matrix(sketches["bands"]) & ((1 << _KEY_BITS) - 1)
        n_bands = keys.shape[1]
        buckets = (keys * n_bands + np.arange(n_bands)).ravel()
        return _BucketEntries(
            buckets,
            np.repeat(np.asarray(sketches["node"]), n_bands),
            _assign_roles(buckets),
        )

    @staticmethod
    def unpacked(blocks: Iterable[Block]) -> _BucketEntries:
        parts = (
            (bucket, np.cumsum(node_deltas), role)
            for bucket, node_deltas, role in map(unpack, blocks)
        )
        return _BucketEntries(*map(np.concatenate, zip(*parts)))

    def packed(self) -> Block:
        return compress_columns(self.bucket, np.diff(self.node, prepend=0), self.role)

    def by_range(
        self, n_shards: int, width: int
    ) -> Iterator[tuple[int, _BucketEntries]]:
        """Yield each shard range's index and its entries, sorted by node."""
        salted_keys = self.bucket ^ np.where(self.role == _FURTHER, self.node, 0)
        range_ids = mix64(salted_keys.view(np.uint64)) % n_shards // width
        order = np.lexsort((self.node, range_ids))
        for start, end in pairwise(run_offsets(range_ids[order])):
            yield int(range_ids[order[start]]), _BucketEntries(
                *(column[order[start:end]] for column in self)
            )

    def dealt(self, stage: ShuffleStage) -> RoutedBlocks:
        return ((task, part.packed()) for task, part in stage.deal(self))


def find_shared_buckets(sketches: DataFrame, n_nodes: int, n_bands: int) -> DataFrame:
    """Return ``bucket``, ``band`` and ``node`` for every band in which a node collides with another.

    ``sketches`` has at most ``n_nodes`` rows, each with a unique non-negative ``node`` and ``n_bands`` ``bands``.
    """
    parallelism = sketches.sparkSession.sparkContext.defaultParallelism
    n_shards = max(-(-n_nodes * n_bands // SHARD_ENTRIES), parallelism)
    stages = route(np.ones(n_shards), n_shards)

    def partition_entries(batches: Batches) -> Batches:
        return (
            blocks_to_batch(_BucketEntries.of(batch).dealt(stages[0]))
            for batch in filter(len, batches)
        )

    def find_collisions(batches: Batches) -> Batches:
        for _, blocks in group_blocks_by_shard(batches):
            bucket, node, role = _BucketEntries.unpacked(blocks)
            is_shared = (role != _ALONE) | (_assign_roles(bucket) != _ALONE)
            yield pa.record_batch(
                {"bucket": bucket[is_shared], "node": node[is_shared]}
            )

    # Sort for determinism: a retried task builds the same batches and so sends each shard the same entries.
    blocks_df = (
        sketches.select("node", "bands")
        .sortWithinPartitions("node")
        .mapInArrow(partition_entries, BLOCK_SCHEMA)
    )
    shuffled_df = stages[-1].deliver(
        relayed(
            blocks_df,
            stages,
            lambda blocks, stage: _BucketEntries.unpacked(blocks).dealt(stage),
        )
    )
    collisions_df = shuffled_df.mapInArrow(find_collisions, "bucket long, node long")
    return collisions_df.selectExpr(
        "bucket", f"int(bucket % {n_bands}) AS band", "node"
    )

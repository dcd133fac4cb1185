"""Multi-stage shuffle that routes word count blocks from the tasks reading the texts to the tasks of their shards.

Splitting a slice of text across a million shards would send one block per word, so no task splits its counts
more than ``FAN_OUT`` ways. With more shards than that, blocks are first shuffled to shard ranges, where a task
merges the blocks of many slices and repartitions them into narrower ranges. Blocks stay large at any scale,
and three shuffles reach sixteen million shards.

Routing is deterministic: a count's destination depends only on its word and its source partition, never on
row order. A task retried after an executor loss therefore sends each receiver the same counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from optionbook.llm.arrays import Batches, lengths_to_offsets
from optionbook.llm.word_shards import Block, get_decompressed_size
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

FAN_OUT = 256
RELAY_BYTES = 4 << 20

BLOCK_SCHEMA = "shard int, block array<binary>"

RoutedBlocks = Iterable[tuple[int, Block]]


class Shardable(Protocol):
    """Data that can be partitioned by shard range."""

    def by_range(
        self, n_shards: int, width: int
    ) -> Iterator[tuple[int, Shardable]]: ...


def blocks_to_batch(blocks: RoutedBlocks) -> pa.RecordBatch:
    shards, data = zip(*blocks)
    return pa.record_batch(
        {
            "shard": pa.array(shards, pa.int32()),
            "block": pa.array(data, pa.list_(pa.binary())),
        }
    )


def group_blocks_by_shard(batches: Batches) -> Iterator[tuple[int, Iterator[Block]]]:
    rows = (
        (shard.as_py(), block)
        for batch in batches
        for shard, block in zip(batch["shard"], batch["block"])
    )
    for shard, group in groupby(rows, itemgetter(0)):
        yield shard, (block.as_py() for _, block in group)


def current_partition_id() -> int:
    return TaskContext.get().partitionId()


class ShuffleStage(NamedTuple):
    """One shuffle into ranges of ``width`` shards. The tasks for range ``r`` start at ``first_task[r]``."""

    n_shards: int
    width: int
    first_task: np.ndarray

    def tasks(self, number: int) -> range:
        return range(*self.first_task[number : number + 2])

    def deal(self, counts: Shardable) -> Iterator[tuple[int, Shardable]]:
        """Partition ``counts`` by shard range and yield (target task, counts) pairs."""
        for range_id, part in counts.by_range(self.n_shards, self.width):
            tasks = self.tasks(range_id)
            yield tasks[current_partition_id() % len(tasks)], part

    def deliver(self, blocks: DataFrame) -> DataFrame:
        return blocks.repartitionById(int(self.first_task[-1]), "shard")


def route(shard_loads: np.ndarray, n_tasks: int) -> list[ShuffleStage]:
    """Plan the shuffle stages down to individual shards. Each stage allocates tasks to ranges in proportion to load."""
    stages, width = [], 1
    while True:
        range_loads = np.add.reduceat(
            shard_loads, np.arange(0, len(shard_loads), width)
        )
        task_counts = np.maximum(
            np.round(range_loads / max(range_loads.sum(), 1) * n_tasks), 1
        ).astype(np.int64)
        stages.insert(
            0, ShuffleStage(len(shard_loads), width, lengths_to_offsets(task_counts))
        )
        if len(range_loads) <= FAN_OUT:
            return stages
        width *= FAN_OUT


def _iter_bounded_batches(blocks: Iterable[Block]) -> Iterator[list[Block]]:
    batch, batch_bytes = [], 0
    for block in blocks:
        batch.append(block)
        batch_bytes += get_decompressed_size(block)
        if batch_bytes >= RELAY_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def relayed(
    blocks: DataFrame,
    stages: list[ShuffleStage],
    reroute: Callable[[list[Block], ShuffleStage], RoutedBlocks],
) -> DataFrame:
    """Run the intermediate shuffles, turning blocks routed for the first stage into blocks routed for the last."""

    def reroute_partition(batches: Batches, next_stage: ShuffleStage) -> Batches:
        for _, shard_blocks in group_blocks_by_shard(batches):
            yield from (
                blocks_to_batch(reroute(batch, next_stage))
                for batch in _iter_bounded_batches(shard_blocks)
            )

    for stage, next_stage in pairwise(stages):
        blocks = stage.deliver(blocks).mapInArrow(
            partial(reroute_partition, next_stage=next_stage), BLOCK_SCHEMA
        )
    return blocks

from collections import Counter

import numpy as np
from pyspark.sql.functions import asc, desc

from optionbook.llm import word_routes
from optionbook.llm.arrays import mix64
from optionbook.llm.word_routes import BLOCK_SCHEMA, blocks_to_batch, relayed, route
from optionbook.llm.word_shards import WordCounts, merge_word_counts


def test_route_reaches_millions_of_shards_in_few_hops_and_allocates_tasks_by_load():
    assert [hop.width for hop in route(np.ones(256), 256)] == [1]
    loads, hot_shard = np.ones(3_000_000), 1_234_567
    loads[hot_shard] = 1_500_000
    hops = route(loads, 900_000)
    assert [hop.width for hop in hops] == [65_536, 256, 1]
    assert all(len(hop.tasks(hot_shard // hop.width)) >= 300_000 for hop in hops)


def test_counts_per_task_are_independent_of_input_order_and_batching(
    spark, monkeypatch
):
    monkeypatch.setattr(word_routes, "FAN_OUT", 2)
    hops = route(np.array([6.0, 1, 1, 1, 1]), 8)

    def partition_counts(counts, hop):
        return [(task, part.packed()) for task, part in hop.deal(counts)]

    def merge_and_repartition(blocks, hop):
        return partition_counts(
            merge_word_counts([WordCounts.unpacked(block) for block in blocks]), hop
        )

    def collect_counts_per_task(sort_order, n_slices):
        def count_words(batches):
            for ids in (
                ids
                for batch in batches
                for ids in np.array_split(np.asarray(batch["id"]), n_slices)
            ):
                words = (mix64((ids % 50).view(np.uint64)) >> np.uint64(1)).view(
                    np.int64
                )
                yield blocks_to_batch(
                    partition_counts(WordCounts.of(words, ids % 7), hops[0])
                )

        blocks_df = (
            spark.range(0, 600, 1, 3)
            .sortWithinPartitions(sort_order)
            .mapInArrow(count_words, BLOCK_SCHEMA)
        )
        totals = Counter()
        for task, block in relayed(blocks_df, hops, merge_and_repartition).collect():
            part = WordCounts.unpacked(block)
            for word, label, n in zip(part.words[part.word], part.label, part.count):
                totals[task, word, label] += n
        return totals

    baseline_counts = collect_counts_per_task(asc("id"), 2)
    assert (
        baseline_counts.total() == 600
        and baseline_counts == collect_counts_per_task(desc("id"), 7)
    )

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from optionbook.llm import band_buckets, word_routes
from optionbook.session import session_setting


def collect_shared_buckets(spark, keys):
    sketches_df = spark.createDataFrame(
        list(enumerate(keys.tolist())), "node long, bands array<long>"
    ).repartition(3)
    buckets_df = band_buckets.find_shared_buckets(sketches_df, *keys.shape).withColumn(
        "task", spark_partition_id()
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 100):
        return buckets_df.collect()


@pytest.mark.parametrize("fan_out", [256, 3], ids=["direct", "relayed twice"])
def test_buckets_match_in_memory_grouping(spark, monkeypatch, fan_out):
    monkeypatch.setattr(word_routes, "FAN_OUT", fan_out)
    monkeypatch.setattr(band_buckets, "SHARD_ENTRIES", 300)
    rng = np.random.default_rng(4)
    keys = rng.choice(rng.integers(-(2**63), 2**63, 1_500), (1_000, 3))
    expected = defaultdict(set)
    actual = defaultdict(set)
    for (node, band), key in np.ndenumerate(keys):
        expected[band, key].add((band, node))
    rows = collect_shared_buckets(spark, keys)
    for row in rows:
        actual[row.bucket].add((row.band, row.node))
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(group) for group in expected.values() if len(group) > 1
    )
    assert len(rows) == sum(map(len, actual.values()))


def test_skewed_bucket_is_distributed_across_shards(spark, monkeypatch):
    monkeypatch.setattr(band_buckets, "SHARD_ENTRIES", 200)
    rows_per_task = Counter(
        row.task for row in collect_shared_buckets(spark, np.full((2_000, 1), -7))
    )
    assert rows_per_task.total() == 2_000 and max(rows_per_task.values()) < 300

"""Batching, round-robin balance, routing and byte-balanced shards."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shardpack.operators.shards import (
    assign_shards, batch_size, batch_uris, byte_balanced_shards, explode_batches, route_to_shards,
)


def _lines(spark, n):
    return spark.createDataFrame([(i, f"/u/{i % 17}") for i in range(n)], "ordinal long, uri string")


def test_batch_size_rule():
    assert batch_size(7, 3) == 3
    assert batch_size(0, 5) == 1
    assert batch_size(1000, 0) == 1001
    with pytest.raises(ValueError):
        batch_size(-1, 3)


def test_explode_inverts_batching(spark):
    lines = _lines(spark, 100)
    batches = batch_uris(lines, 20, 3)
    assert {r.n_uris for r in batches.collect()} == {7, 2}
    back = explode_batches(batches).withColumn("ordinal", F.col("batch_id") * 7 + F.col("pos"))
    assert sorted((r.ordinal, r.uri) for r in back.collect()) == sorted((r.ordinal, r.uri) for r in lines.collect())


def test_round_robin_sizes_differ_by_at_most_one_and_route_exactly(spark):
    for n in (1, 3, 7, 16):
        routed = route_to_shards(assign_shards(_lines(spark, 101), n), n)
        assert routed.rdd.getNumPartitions() == n
        per = routed.groupBy("shard", F.spark_partition_id().alias("p")).count().collect()
        assert all(r.shard == r.p for r in per)
        sizes = [r["count"] for r in per]
        assert max(sizes) - min(sizes) <= 1


def test_shard_count_below_one_means_one(spark):
    assert {r.shard for r in assign_shards(_lines(spark, 5), -3).collect()} == {0}


def test_byte_balanced_bound(spark):
    sizes = [(i, (i * 7919) % 5000 + (200_000 if i % 97 == 0 else 0)) for i in range(400)]
    df = spark.createDataFrame(sizes, "ordinal long, n_bytes long")
    for n in (1, 4, 9):
        out = byte_balanced_shards(df, n).collect()
        assert len(out) == len(sizes)
        total = sum(s for _, s in sizes)
        biggest = max(s for _, s in sizes)
        per = {}
        for r in out:
            assert 0 <= r.shard < n
            per[r.shard] = per.get(r.shard, 0) + r.n_bytes
        assert max(per.values()) <= total / n + biggest
